"""Tests for CSV splitting and file listing, using synthetic files that exercise parser edge cases."""

import csv
import io
import random
from functools import partial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carelake.sources import listing
from carelake.sources.csv_files import read_csv
from carelake.sources.csv_splits import quote_state_at_line_ends
from carelake.sources.listing import list_files
from tests.support import assert_rows, rows_of


def _generate_edge_case_csv(num_rows: int, ending: str, seed: int) -> str:
    rng = random.Random(seed)
    lines = ["\ufeffFirst Note,n,last"]
    for row_no in range(num_rows):
        first, last = (
            "".join(rng.choices(['""', ",", ending, "é", " "], k=rng.randrange(12)))
            for _ in range(2)
        )
        lines.append(
            rng.choice(
                [
                    f'"{first}",{row_no},"{last}"',
                    f'5" nail,{row_no},',
                    f',{row_no},""',
                    "",
                ]
            )
        )
    lines.insert(num_rows // 2, f'"{(ending + "a,1,b") * 400}",-1,{"x" * 2000}')
    return ending.join(lines)


@settings(max_examples=500, deadline=None, database=None)
@given(st.text('"",\na', max_size=30))
def test_record_boundaries_match_stdlib_csv_reader(text):
    reader = csv.reader(io.StringIO(f'{text}\nend"\n'))
    record_end_lines = [reader.line_num for _ in reader]
    _, quote_states = quote_state_at_line_ends(f'{text}\nend"\n'.encode(), False)
    assert [
        line_no for line_no, in_quotes in enumerate(quote_states, 1) if not in_quotes
    ] == record_end_lines


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_split_read_matches_unsplit_read_with_quoted_newlines(spark, tmp_path, ending):
    (tmp_path / "b é.csv").write_bytes(
        _generate_edge_case_csv(300, ending, 1).encode() + ending.encode()
    )
    (tmp_path / "a.csv").write_bytes(
        _generate_edge_case_csv(20, ending, 2).encode()
        + f"{ending}no,0,ending".encode()
    )
    (tmp_path / "empty.csv").touch()
    read = partial(
        read_csv, spark, str(tmp_path), "n int, first_note string, last string"
    )
    assert read(split_bytes=700).rdd.getNumPartitions() > 15
    unsplit_rows = rows_of(read(line_numbers=True))
    assert (
        len(unsplit_rows) > 200
        and rows_of(read(line_numbers=True, split_bytes=700)) == unsplit_rows
    )


def test_split_read_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a,b\n" + "1,2\n" * 9)
    (tmp_path / "other.csv").write_text("b,a\n2,1\n")
    with pytest.raises(ValueError, match="different headers"):
        read_csv(spark, str(tmp_path), "a int, b int", split_bytes=20)


def test_distributed_listing_matches_spark_listing(spark, tmp_path, monkeypatch):
    file_sizes = {"top": 1, "a %20+é/empty": 0, "a %20+é/b/c/deep": 3, "d/x": 4}
    for name, size in (file_sizes | {"_SUCCESS": 0, ".hidden/y": 1}).items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(b"x" * size)
    (tmp_path / "nothing").mkdir()
    expected = [(f"{tmp_path}/{name}", size) for name, size in file_sizes.items()]
    with monkeypatch.context() as patch:
        patch.setattr(type(spark.range(0)), "inputFiles", None)
        assert_rows(list_files(spark, str(tmp_path)), "*", *expected)
        assert_rows(list_files(spark, f"file://{tmp_path}/top"), "*", expected[0])
        assert_rows(list_files(spark, f"{tmp_path}/nothing"), "*")
    monkeypatch.setattr(listing, "tasks_can_open", lambda *_: False)
    assert_rows(list_files(spark, str(tmp_path)), "*", *expected)

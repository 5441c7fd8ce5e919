import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from carelake.llm import queries, sql
from carelake.llm.exact_dedup import DedupStream, drop_exact_duplicates
from carelake.sources.filesystem import Folder
from tests.llm.corpus import EDGE_CASE_ROWS, LONG_TEXT, documents
from tests.support import assert_rows, assert_same_table, data_folder, run_sql

DECISION_COLUMNS = "doc_id keep_id group_size kept"


@pytest.fixture
def land(spark, tmp_path):
    return lambda *rows: documents(spark, rows).write.parquet(
        str(tmp_path / "documents.parquet"), mode="append"
    )


@pytest.fixture
def stream(spark, tmp_path):
    return lambda **options: DedupStream(
        spark, tmp_path / "documents.parquet", tmp_path / "state", **options
    )


def test_query_matches_reference_sql_on_single_file_and_edge_cases(
    spark, tmp_path, land
):
    variants = [
        "a b",
        "a\tb",
        "a \r\n\x0b\x0c b",
        " a b",
        "a b ",
        "A b",
        "a\xa0b",
        "ab",
        " ",
        LONG_TEXT,
        f"{LONG_TEXT}.",
    ]
    land(
        *EDGE_CASE_ROWS,
        *enumerate(variants),
        (None, "a b"),
        *((doc_id, "hot") for doc_id in range(400, 100, -1)),
    )
    for folder in (data_folder("sf0.001"), str(tmp_path)):
        result = queries.exact_duplicate_documents(spark, folder).toArrow()
        assert_same_table(result, run_sql(folder, sql.EXACT_DUPLICATE_DOCUMENTS))


def test_state_is_stored_in_rocksdb_and_survives_restart(land, stream):
    land((5, "one text"), (6, "one  text"), (7, "other"))
    stream().catch_up()
    land((1, "one\ntext"), (2, "new"))
    query = stream().start()
    query.awaitTermination()
    (state,) = query.lastProgress["stateOperators"]
    assert state["numRowsTotal"] == 3 and any(
        name.startswith("rocksdb") for name in state["customMetrics"]
    )
    expected = [
        (5, 5, 3, True),
        (6, 5, 3, False),
        (1, 5, 3, False),
        (7, 7, 1, True),
        (2, 2, 1, True),
    ]
    assert_rows(stream().catch_up().decisions(), DECISION_COLUMNS, *expected)


def test_hash_collisions_do_not_merge_distinct_texts(land, stream):
    colliding_stream = stream(
        digest=lambda text: F.length(text).cast("string").cast("binary")
    )
    land((1, "aa"), (2, "bb"), (3, "bb"), (4, "aa"))
    colliding_stream.catch_up()
    land((0, "bb"), (5, "cc"))
    expected = [
        (1, 1, 2, True),
        (4, 1, 2, False),
        (2, 2, 3, True),
        (3, 2, 3, False),
        (0, 2, 3, False),
        (5, 5, 1, True),
    ]
    assert_rows(colliding_stream.catch_up().decisions(), DECISION_COLUMNS, *expected)


@pytest.mark.parametrize("after_commit", [False, True])
def test_failed_batch_is_counted_exactly_once(land, stream, monkeypatch, after_commit):
    def failing_create_file(
        folder, name, text, original_create_file=Folder.create_file
    ):
        if after_commit:
            original_create_file(folder, name, text)
        raise OSError("made-up failure")

    land((1, "same"), (2, "same"))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Folder, "create_file", failing_create_file)
        stream().catch_up()
    land((0, "same"))
    assert_rows(
        stream().catch_up().decisions(),
        DECISION_COLUMNS,
        (1, 1, 3, True),
        (2, 1, 3, False),
        (0, 1, 3, False),
    )


def test_drop_exact_duplicates_preserves_all_columns(spark):
    docs_df = documents(
        spark, [*((i, f"text {i % 150}") for i in range(300)), *EDGE_CASE_ROWS]
    )
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    first_occurrences = ((i, f"text {i}") for i in range(150))
    assert_rows(
        deduplicated_df,
        "doc_id text",
        *first_occurrences,
        *set(EDGE_CASE_ROWS) - {(901, "")},
    )


def test_decisions_match_brute_force_with_string_ids(spark, tmp_path):
    rng = random.Random(0)
    rows = [
        (f"d{i}", "".join(rng.choices("ab \t\n", k=rng.randrange(5))) or None)
        for i in range(300)
    ]
    documents(spark, rows, "doc_id string, text string").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    normalized = {doc_id: re.sub(r"\s+", " ", text or "") for doc_id, text in rows}
    groups = {
        doc_id: [
            other_id
            for other_id in normalized
            if normalized[other_id] == normalized[doc_id]
        ]
        for doc_id in normalized
    }
    expected = [
        (doc_id, min(group), len(group), doc_id == min(group))
        for doc_id, group in groups.items()
    ]
    assert_rows(
        queries.exact_duplicate_documents(spark, str(tmp_path)),
        DECISION_COLUMNS,
        *expected,
    )


def test_batch_reads_only_row_groups_with_digest_matches(tmp_path, land, stream):
    earlier_path = tmp_path / "documents.parquet" / "earlier.parquet"
    earlier_path.parent.mkdir()
    table = pa.table({"doc_id": range(300), "text": [f"text {i}" for i in range(300)]})
    pq.write_table(table, earlier_path, row_group_size=100, use_dictionary=False)
    stream().catch_up()
    # Corrupt the first and last row groups so that any attempt to read them fails.
    chunks = [
        pq.read_metadata(earlier_path).row_group(group).column(1) for group in (0, 2)
    ]
    with earlier_path.open("r+b") as file:
        for chunk in chunks:
            file.seek(chunk.data_page_offset)
            file.write(b"\xff" * chunk.total_compressed_size)
    land((1000, "text  150"))
    assert_rows(
        stream().catch_up().decisions().where("not kept"),
        DECISION_COLUMNS,
        (1000, 150, 2, False),
    )

    earlier_path.unlink()
    land((1001, "text 151"))
    with pytest.raises(StreamingQueryException, match="has changed or gone"):
        stream().catch_up()


def test_empty_input_returns_no_rows(spark, tmp_path, land):
    land()
    assert queries.exact_duplicate_documents(spark, str(tmp_path)).collect() == []

import math
import random
from datetime import date, datetime
from functools import partial

import pytest

from carelake.monitoring.submissions import build_dump_inventory
from carelake.operators.validation import MissingColumnsError
from carelake.sources import schemas
from carelake.sources.csv_files import read_csv, read_export, write_csv
from carelake.sources.listing import list_files
from carelake.sources.registry import add_facility_location
from carelake.sources.site_folders import write_site_folders
from carelake.sources.site_people import scan_site_people
from carelake.sources.tables import read_table, create_small_dataframe
from tests.support import assert_rows, assert_same_table, data_folder


@pytest.mark.parametrize("name", ["lab_orders", "programme_reports", "change_feed"])
def test_declared_schemas_match_source_tables(spark, name):
    declared_df = create_small_dataframe(spark, [], getattr(schemas, name.upper()))
    assert dict(declared_df.dtypes) == dict(
        read_table(spark, data_folder("sf0.001"), name).dtypes
    )


def test_csv_round_trip_preserves_values(spark, tmp_path):
    # Synthetic strings that cover CSV quoting, escaping and null-handling edge cases.
    texts = [
        None,
        "",
        " ",
        "nan",
        "NaN",
        "null",
        "007",
        '"',
        '""',
        "\\",
        '\\"',
        "a,b",
        "\r",
        "a\r\nb",
        "#x",
        "é😀",
    ]
    rng = random.Random(1)
    texts += [
        "".join(rng.choices('",\\\r\n\t a#', k=rng.randint(1, 6))) for _ in range(1500)
    ]
    timestamp = datetime(2025, 3, 30, 2, 30, 0, 1)
    data = [
        (text, n, (math.nan, 0.1, None, -math.inf)[n % 4], timestamp, text)
        for n, text in enumerate(texts)
    ]
    df = create_small_dataframe(
        spark, data, "first string, n int, x double, at timestamp_ntz, last string"
    )
    export_dir = str(tmp_path / "export")
    write_csv(df, export_dir)
    write_csv(df.where("n < 100"), export_dir, mode="overwrite")
    write_csv(df.where("n >= 100"), export_dir, mode="append")
    assert_same_table(read_export(spark, export_dir, df.schema).toArrow(), df.toArrow())
    assert_same_table(
        read_export(spark, export_dir, df.schema, ["n", "last"]).toArrow(),
        df["n", "last"].toArrow(),
    )


def test_read_csv_resolves_columns_by_header_name(spark, tmp_path):
    (tmp_path / "b.csv").write_text(
        "\ufeff Site ID ,Extra,Taken \r\nC,x,2025-01-03\r\n"
    )
    (tmp_path / "a.csv").write_text(
        '\ufeff Site ID ,Extra,Taken \r\n007,"x\r\ny",2025-01-02\r\nB,x,soon\r\n'
    )
    df = read_csv(spark, str(tmp_path), "taken date, site_id string", line_numbers=True)
    assert_rows(
        df,
        "*",
        (1, date(2025, 1, 2), "007"),
        (2, None, "B"),
        (3, date(2025, 1, 3), "C"),
    )
    with pytest.raises(MissingColumnsError, match="result"):
        read_csv(spark, str(tmp_path), "site_id string, result string")


def test_read_csv_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a,b\n1,2\n")
    (tmp_path / "other.csv").write_text("b,a\n2,1\n")
    for multiline in (True, False):
        with pytest.raises(Exception, match="CSV header does not conform"):
            read_csv(
                spark, str(tmp_path), "a int, b int", line_breaks=multiline
            ).collect()


def test_non_multiline_csv_is_split_into_partitions_and_preserves_line_order(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    path = tmp_path / "long.csv"
    path.write_text(
        ",No. of tests,x,x\n" + "".join(f"0,{i},a,b\n" for i in range(1, 1001))
    )
    read = partial(read_csv, spark, str(path), "no_of_tests int", line_breaks=False)
    assert read().rdd.getNumPartitions() > 4
    assert_rows(read(line_numbers=True), "*", *((i, i) for i in range(1, 1001)))


def test_read_csv_preserves_existing_line_numbers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("code,line_no\nA,7\nB,3\n")
    assert_rows(
        read_csv(spark, str(tmp_path), "code string", line_numbers=True),
        "*",
        (7, "A"),
        (3, "B"),
    )


def test_facility_location_uses_first_registry_row_per_trimmed_id(spark, table):
    registry_df = table(
        "facilities",
        {
            "line_no": 2,
            "facility_id": "A",
            "facility": "Second",
            "district": "D",
            "province": "P",
        },
        {"line_no": 1, "facility_id": " A ", "facility": "First"},
        {"line_no": 3, "facility": "No code"},
    )
    sites_df = create_small_dataframe(spark, [["A"], [" A "], [None]], "site_id string")
    assert_rows(
        add_facility_location(sites_df, registry_df),
        "*",
        ("A", "First", None, None),
        (" A ", "", "", ""),
        (None, "", "", ""),
    )


def test_site_ids_round_trip_through_folder_names(spark, tmp_path):
    site_ids = ["007", "a/b=c %2F é+", " padded ", ""]
    people_df = create_small_dataframe(
        spark,
        [(site_id, f"p{n}") for n, site_id in enumerate(site_ids)],
        "site_id string, person_id string",
    )
    profiles_df = people_df.where("person_id != 'p0'").union(
        people_df.where("person_id = 'p1'")
    )
    write_site_folders(
        {"person": people_df, "profile": profiles_df}, str(tmp_path / "sites")
    )
    expected = zip(site_ids, [False, True, True, True], [0, 2, 1, 1])
    assert_rows(
        scan_site_people(spark, str(tmp_path / "sites")),
        "site_id has_profile_table profile_rows",
        *expected,
    )


def test_table_missing_from_all_sites_is_treated_as_empty(spark, tmp_path):
    people_df = create_small_dataframe(
        spark, [("A", "p")], "site_id string, person_id string"
    )
    write_site_folders({"person": people_df}, str(tmp_path / "sites"))
    assert_rows(
        scan_site_people(spark, str(tmp_path / "sites")),
        "has_profile_table profile_rows",
        (False, 0),
    )


def test_dump_inventory_includes_empty_files(spark, tmp_path):
    (tmp_path / "site 1").mkdir()
    for name, size in {
        "site 1/a+b é.sql": 5,
        "site 1/empty.sql": 0,
        "modified_a.sql": 7,
        "notes.txt": 9,
    }.items():
        (tmp_path / name).write_bytes(b"x" * size)
    expected = [
        (f"{tmp_path}/site 1/a+b é.sql", 5, False),
        (f"{tmp_path}/site 1/empty.sql", 0, True),
    ]
    assert_rows(
        build_dump_inventory(list_files(spark, str(tmp_path))),
        "file_path size_bytes corrupt",
        *expected,
    )

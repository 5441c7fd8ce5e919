import hashlib
import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from carelake.functions.cleaning import clean_name, normalize_key
from carelake.functions.dates import (
    age_in_years,
    iso_date_time,
    leading_date_iso_or_us,
    repair_date,
    repair_year,
)
from carelake.functions.hashing import row_hash, deterministic_uniform
from carelake.functions.numbers import gibibytes, truncate_to_int
from carelake.sources.tables import create_small_dataframe


@pytest.fixture
def assert_maps(spark):
    def check_cases(column_fn, cases: dict, input_type: str = "string") -> None:
        input_df = create_small_dataframe(
            spark, ([value] for value in cases), f"value {input_type}"
        )
        assert (
            dict(
                zip(
                    cases,
                    (row[0] for row in input_df.select(column_fn("value")).collect()),
                )
            )
            == cases
        )

    return check_cases


def test_normalize_key_keeps_only_letters_digits_and_underscores(assert_maps):
    assert_maps(
        normalize_key,
        {"AB-12 /c": "ab12c", "É_a-1 b": "é_a1b", " – ": None, "": None, None: None},
    )


def test_clean_name_returns_null_for_placeholders(assert_maps):
    cases = {
        "O'Neil": "oneil",
        "12 345": None,
        "MISSING": None,
        " NaN": None,
        "Nancy": "nancy",
        "a1": "a1",
    }
    assert_maps(clean_name, cases)


def test_repair_year_handles_malformed_years(assert_maps):
    cases = {
        "1985": 1985,
        "19855": 1985,
        "199": 1980,
        "19": 1980,
        "201": 2000,
        "20": 2000,
        "7": 1980,
        "": 1980,
    }
    cases |= {
        "abcd": 1980,
        "20x": 2000,
        "20x1": 1980,
        "8x": 1980,
        "0198": 1980,
        "985": 2009,
        "1085": 1985,
    }
    cases |= {
        "2085": 1985,
        "2915": 2015,
        "85": 1985,
        "05": 2005,
        "25": 2025,
        "26": 1926,
        "1905": 1905,
        "2026": 1926,
    }
    assert_maps(lambda column: repair_year(column, 2025), cases)


def test_repair_year_infers_century_from_current_year(assert_maps):
    assert_maps(lambda column: repair_year(column, 2030), {"26": 2026, "31": 1931})


def test_repair_date_handles_malformed_dates(assert_maps):
    cases = {
        "3/4/85": date(1985, 4, 3),
        "3/25/985": date(2009, 3, 25),
        "2085-01-02": date(1985, 1, 2),
        "1990-1-2": date(1990, 1, 2),
        "2100-02-29": date(2000, 2, 29),
        "1/2/": date(1980, 2, 1),
        "1/2/19-9": date(1980, 2, 1),
        "-01-02": date(1980, 1, 2),
    }
    invalid_dates = [
        "31/02/1990",
        "1990-13-01",
        "13/13/1990",
        "0/1/1990",
        " 1/2/1990",
        "1990-01-02\n",
        "1990/01/02",
    ]
    invalid_dates += ["1/2/3/4", "1900-02-29", "unknown", "", None]
    assert_maps(
        lambda column: repair_date(column, 2025), cases | dict.fromkeys(invalid_dates)
    )


def test_leading_date_parsing_is_strict_and_ignores_utc_offset(assert_maps):
    cases = {
        "2025-09-16T01:00:00+02:00": date(2025, 9, 16),
        "07/25/2024 10:00": date(2024, 7, 25),
    }
    invalid_dates = [
        "2025-9-16",
        "2025-02-30",
        "25/07/2024",
        " 2025-09-16",
        "0000-01-01",
        "2025",
        None,
    ]
    assert_maps(leading_date_iso_or_us, cases | dict.fromkeys(invalid_dates))


def test_iso_date_time_requires_valid_time_component(assert_maps):
    cases = {"2025-01-02T03:04:05.5+02:00": datetime(2025, 1, 2, 3, 4, 5, 500_000)}
    assert_maps(
        iso_date_time,
        cases | dict.fromkeys(["2025-01-02", "2025-01-02T25:00:00", "pending"]),
    )


def test_age_counts_completed_years(spark):
    timestamps = [
        datetime(2001, 2, 28, 23),
        datetime(2001, 3, 1),
        datetime(1999, 6, 1),
        datetime(1998, 6, 1),
        None,
    ]
    people_df = create_small_dataframe(
        spark,
        [(date(2000, 2, 29), timestamp) for timestamp in timestamps],
        "born date, seen timestamp_ntz",
    )
    assert [
        row[0] for row in people_df.select(age_in_years("born", "seen")).collect()
    ] == [0, 1, 0, -1, None]


def test_truncate_to_int_returns_null_on_overflow_or_nan(assert_maps):
    assert_maps(
        truncate_to_int,
        {1.9: 1, -1.9: -1, 3e9: None, math.inf: None, math.nan: None},
        "double",
    )


def test_gibibytes_rounds_half_to_even(assert_maps):
    assert_maps(gibibytes, {2**27: 0.12, 3 * 2**27: 0.38, 1: 0.0}, "bigint")


def test_row_hash_is_sha256_of_delimited_values(spark):
    values = (
        "é",
        None,
        7,
        date(2025, 1, 2),
        datetime(2025, 1, 2, 3, 4, 5),
        datetime(2025, 1, 2, 3, 4, 5, 120_000),
    )
    df = create_small_dataframe(
        spark,
        [values],
        "a string, b string, c int, d date, e timestamp_ntz, f timestamp_ntz",
    )
    serialized_row = "\x1f".join(
        [
            "é",
            "",
            "7",
            "2025-01-02",
            "2025-01-02 03:04:05",
            "2025-01-02 03:04:05.120000",
        ]
    )
    assert (
        df.select(row_hash(df.schema)).first()[0]
        == hashlib.sha256(serialized_row.encode()).hexdigest()
    )


def test_deterministic_uniform_is_uniform_and_uncorrelated_across_salts(spark):
    draw_a = deterministic_uniform(1, "one", "id")
    draw_b = deterministic_uniform(1, "other", "id")
    min_value, max_value, mean, correlation = (
        spark.range(20_000)
        .select(F.min(draw_a), F.max(draw_a), F.avg(draw_a), F.corr(draw_a, draw_b))
        .first()
    )
    assert 0 <= min_value < 0.001 and 0.999 < max_value < 1
    assert mean == pytest.approx(0.5, abs=0.01) and abs(correlation) < 0.03

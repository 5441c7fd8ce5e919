import math

import numpy as np
import pandas as pd
import pytest

from carelake.profiling import categories, distributions, queries
from carelake.profiling.correlation import compute_pairwise_trends
from carelake.sources.tables import create_small_dataframe
from tests.support import assert_rows, rows_of

COLUMNS = ["spread", "flat", "lone", "void"]


@pytest.fixture
def awkward(spark):
    data = [
        (1.0, 0.1, 5.0, None),
        (2.0, 0.1, math.inf, math.nan),
        (4.0, 0.1, None, None),
    ]
    return create_small_dataframe(
        spark, data, ", ".join(f"{name} double" for name in COLUMNS)
    )


def test_describe_handles_columns_with_one_or_no_finite_values(awkward):
    summary_df = distributions.describe(awkward, ["lone", "void"])
    assert_rows(
        summary_df,
        "column_name n std median",
        ("lone", 1, None, 5.0),
        ("void", 0, None, None),
    )


def test_histogram_uses_unit_range_for_constant_column_and_closes_last_bin(awkward):
    histograms_df = distributions.compute_histograms(
        awkward, ["spread", "lone", "void"], bins=2
    )
    single_value_bins = [("lone", 0, 4.5, 5.0, 0), ("lone", 1, 5.0, 5.5, 1)]
    assert_rows(
        histograms_df,
        "*",
        ("spread", 0, 1.0, 2.5, 2),
        ("spread", 1, 2.5, 4.0, 1),
        *single_value_bins,
    )


def test_kernel_density_skips_constant_columns_and_integrates_to_one(awkward):
    density_pdf = (
        distributions.estimate_kernel_density(awkward, COLUMNS)
        .orderBy("point")
        .toPandas()
    )
    assert set(density_pdf["measure"]) == {"spread"}
    assert np.trapezoid(density_pdf["density"], density_pdf["x"]) == pytest.approx(
        1, abs=0.005
    )


def test_correlation_is_null_for_constant_columns(awkward):
    trends = {
        row[:2]: row[2:] for row in rows_of(compute_pairwise_trends(awkward, COLUMNS))
    }
    assert len(trends) == 16 and trends["spread", "spread"] == (3, 1.0, 1.0, 0.0)
    assert trends["spread", "flat"] == (3, None, pytest.approx(0), pytest.approx(0.1))
    assert trends["flat", "spread"] == trends["flat", "flat"] == (3, None, None, None)
    assert trends["lone", "spread"] == (1, None, None, None) and trends[
        "void", "void"
    ] == (0, None, None, None)


def test_profile_values_breaks_ties_by_lowest_value_and_handles_empty_input(spark):
    df = create_small_dataframe(
        spark, [("b", None), ("a", None), (None, None)], "tied string, void string"
    )
    expected = [("tied", 1, 2, 2, "a", 1), ("void", 3, 0, 0, None, 0)]
    assert_rows(categories.profile_values(df, df.columns), "*", *expected)
    assert_rows(
        categories.profile_values(df.limit(0), ["tied"]),
        "*",
        ("tied", 0, 0, 0, None, 0),
    )


def test_cross_tabulate_includes_zero_count_combinations(spark):
    df = create_small_dataframe(
        spark, [(0, "f"), (1, "m"), (None, "x"), (1, None)], "y int, g string"
    )
    expected = [
        ("0", "f", 1),
        ("0", "m", 0),
        ("1", "f", 0),
        ("1", "m", 1),
        ("All", "f", 1),
        ("All", "m", 1),
    ]
    assert_rows(categories.cross_tabulate(df, "y", "g"), "outcome g n", *expected)
    assert categories.cross_tabulate(df.limit(0), "y", "g").count() == 0


def test_approx_quartiles_are_observed_values_within_rank_tolerance(spark, rough_dir):
    screenings_pdf = pd.read_parquet(f"{rough_dir}/diabetes_screenings.parquet").fillna(
        {"diabetes": -1}
    )
    estimates = (
        queries.approx_quartiles(spark, rough_dir).fillna({"diabetes": -1}).collect()
    )
    assert len(estimates) == 12
    for measure, outcome, n, *quartiles in estimates:
        values = np.sort(
            screenings_pdf.loc[screenings_pdf["diabetes"] == outcome, measure].dropna()
        )
        assert n == len(values)
        for probability, value in zip((0.25, 0.5, 0.75), quartiles):
            assert (
                np.abs(np.flatnonzero(values == value) + 1 - probability * n).min()
                <= 0.001 * n + 1
            )

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelake.ml import queries
from carelake.ml.classifiers import naive_bayes_log_odds
from carelake.ml.encoding import impute_with_mode
from carelake.ml.features import FeatureSet, Scaling
from carelake.ml.screenings import DIABETES_FEATURES
from carelake.ml.selection import rank_by_anova
from carelake.sources.tables import create_small_dataframe
from tests.support import assert_rows

TWO_FEATURES = FeatureSet("id", "label", ["x", "flat"], {})


@pytest.fixture
def examples(spark):
    def make_examples(*labelled_values: tuple[int, float]):
        rows = [
            (row_id, label, [x, 0.1])
            for row_id, (label, x) in enumerate(labelled_values)
        ]
        return create_small_dataframe(
            spark, rows, "id bigint, label int, values array<double>"
        )

    return make_examples


def _f_survival_function(f_score: float, dof: int) -> float:
    """Return the upper tail probability of F(1, dof) by integrating the Student's t density."""
    t = math.sqrt(f_score) + np.linspace(0, 12, 200_001)
    log_norm = (
        math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2) - math.log(dof * math.pi) / 2
    )
    return 2 * np.trapezoid(np.exp(log_norm - (dof + 1) / 2 * np.log1p(t * t / dof)), t)


def test_invalid_rows_are_dropped_and_unknown_categories_encode_as_zeros(table):
    valid_row = {
        **dict.fromkeys(DIABETES_FEATURES.numbers, 1),
        "smoking_history": "pipe",
        "gender": "Male",
        "diabetes": 1,
    }
    overrides = [
        {},
        {"bmi": math.nan},
        {"age": -math.inf},
        {"gender": None},
        {"diabetes": 2},
        {"diabetes": None},
    ]
    df = table(
        "diabetes_screenings",
        *(
            {**valid_row, **override, "screening_id": i}
            for i, override in enumerate(overrides)
        ),
    )
    assert DIABETES_FEATURES.labelled(df).collect() == [
        (0, 1, [1] * 6 + [0] * 6 + [0, 1, 0])
    ]
    assert_rows(DIABETES_FEATURES.unlabelled(df), "id", (5,))


def test_scaling_uses_unit_stddev_for_constant_feature(examples):
    assert Scaling.fit(examples((0, 1), (0, 5), (1, 1), (1, 5))).deviations == (2, 1)
    assert Scaling.fit(examples()).count == 0


def test_mode_imputation_keeps_placeholder_when_no_other_value_exists(spark):
    def impute(*values):
        df = create_small_dataframe(
            spark, ([value] for value in values), "habit string"
        )
        return [
            row[0] for row in df.select(impute_with_mode(df, "habit", "?")).collect()
        ]

    assert impute("?", "?", "b", "a", None) == ["a", "a", "b", "a", None]
    assert impute("?", None) == ["?", None]


def test_stratified_split_holds_out_20_percent_of_each_class(run, screenings):
    split = run(queries.stratified_split)
    assert split["label"].to_dict() == screenings.table["diabetes"].dropna().to_dict()
    for _, rows in split.groupby("label"):
        assert (rows["split"] == "test").sum() == pytest.approx(
            len(rows) / 5, abs=max(1, len(rows) / 1000)
        )


def test_background_sample_has_100_labelled_rows(run, screenings):
    sample = run(queries.background_sample)
    assert len(sample) == 100 and set(sample.index) <= set(screenings.labelled.index)
    assert (sample == screenings.table.loc[sample.index, sample.columns]).all(axis=None)


def test_anova_matches_correlation_f_test(run, screenings):
    ranked = run(queries.anova_feature_selection, "feature")
    dof = len(screenings.labels) - 2
    r_squared = screenings.labelled.corrwith(screenings.labels) ** 2
    f_scores = (dof * r_squared / (1 - r_squared)).sort_index()
    p_values = np.array([_f_survival_function(score, dof) for score in f_scores])
    np.testing.assert_allclose(ranked["f_score"], f_scores, rtol=1e-7)
    np.testing.assert_allclose(
        ranked["p_value"], np.where(p_values < 1e-100, 0, p_values), rtol=1e-5
    )
    assert set(ranked.index[ranked["selected"]]) == set(f_scores.nlargest(6).index)


def test_anova_is_null_for_constant_feature_or_single_class(examples):
    ranked_df = rank_by_anova(
        examples((0, 1), (0, 3), (1, 5), (1, 7)), TWO_FEATURES, keep=1
    )
    assert_rows(
        ranked_df, "feature f_score feature_rank", ("x", 8.0, 1), ("flat", None, 2)
    )
    single_class_df = rank_by_anova(examples((0, 1), (0, 3)), TWO_FEATURES, keep=1)
    assert_rows(
        single_class_df, "*", ("flat", None, None, 1, True), ("x", None, None, 2, False)
    )


def test_naive_bayes_returns_no_rows_when_trained_on_single_class(examples):
    assert naive_bayes_log_odds(examples((0, 1), (0, 2)), examples((0, 1))).count() == 0

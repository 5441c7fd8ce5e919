import json
import re
from dataclasses import replace
from itertools import product
from math import comb

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelake.ml import queries, scoring
from carelake.ml.explanations import zip_feature_contributions, explain_shapley
from carelake.ml.follow_up import ACTIONS, FOLLOW_UPS_TABLE, plan_follow_up
from carelake.ml.learners import Forest, Tree
from carelake.ml.model import RiskModel, sample_background
from carelake.ml.risk_factors import bands_from_table, top_factors
from carelake.ml.screenings import CLINICAL_BANDS, DIABETES_FEATURES, read_screenings
from carelake.ml.surrogates import generate_perturbations
from carelake.ml.training import TrainingSet
from carelake.operators.validation import MissingColumnsError
from carelake.sources.tables import read_table, create_small_dataframe
from tests.support import assert_rows, rows_of, read_part_files

FEATURE_KEY_COLUMNS = ("screening_id", "feature")


@pytest.fixture(scope="module")
def source(spark, screenings):
    return read_screenings(spark, screenings.folder).where("screening_id <= 500")


@pytest.fixture(scope="module")
def stump(source):
    """Return a decision stump: a non-logistic model that uses a single feature."""
    examples_df = DIABETES_FEATURES.labelled(source)
    model = RiskModel.fit(
        "stump", Tree(depth=1), TrainingSet.of(examples_df, DIABETES_FEATURES), 1
    )
    return replace(model, background=sample_background(examples_df, 1, size=30))


def _exact_shapley_values(
    predict_proba, row: np.ndarray, background: np.ndarray
) -> np.ndarray:
    """Compute exact Shapley values by enumerating every coalition of features."""
    num_features = len(row)
    coalitions = np.array(list(product([False, True], repeat=num_features)))
    payoffs = np.mean(
        [predict_proba(np.where(coalitions, row, baseline)) for baseline in background],
        axis=0,
    )
    weights = np.array(
        [
            1 / (num_features * comb(num_features - 1, size))
            for size in range(num_features)
        ]
    )
    return np.array(
        [
            weights[coalitions[~mask].sum(axis=1)] @ (payoffs[mask] - payoffs[~mask])
            for mask in coalitions.T
        ]
    )


def test_linear_contributions_sum_to_log_odds(run, screenings):
    explanations = run(queries.linear_contributions, *FEATURE_KEY_COLUMNS).unstack()
    model = screenings.logistic
    contributions = explanations["contribution"][DIABETES_FEATURES.names]
    np.testing.assert_allclose(
        contributions, model.standardize(screenings.new) * model.coefficients, atol=0.01
    )
    np.testing.assert_array_equal(
        explanations["feature_value"][DIABETES_FEATURES.names], screenings.new
    )
    intercepts = explanations["log_odds"]["age"] - contributions.sum(axis=1)
    assert np.ptp(intercepts) < 1e-9 and intercepts.mean() == pytest.approx(
        model.intercept, abs=1e-3
    )


def test_shapley_values_are_additive_and_close_to_exact(run, screenings):
    explanations = run(queries.shapley_contributions, *FEATURE_KEY_COLUMNS).unstack()
    model = screenings.logistic
    background = screenings.labelled.loc[
        run(queries.background_sample).index
    ].to_numpy()
    contributions, base_values, probabilities = (
        explanations[name] for name in ("contribution", "base_value", "probability")
    )
    np.testing.assert_allclose(
        probabilities["age"], model.probability(screenings.new), atol=1e-3
    )
    np.testing.assert_allclose(
        base_values["age"] + contributions.sum(axis=1), probabilities["age"], atol=1e-9
    )
    assert np.unique(base_values) == pytest.approx(
        [model.probability(background).mean()], abs=1e-3
    )
    sample_rows = screenings.new.to_numpy()[:4]
    exact = np.array(
        [
            _exact_shapley_values(model.probability, row, background)
            for row in sample_rows
        ]
    )
    assert (
        np.abs(contributions[DIABETES_FEATURES.names].to_numpy()[:4] - exact).sum()
        <= 0.15 * np.abs(exact).sum()
    )


def test_contributions_increase_with_hba1c(run, screenings):
    dependence = run(queries.contribution_dependence, "feature", "feature_value")
    assert (dependence.groupby("feature")["n"].sum() == len(screenings.new)).all()
    hba1c = dependence.loc["hba1c_level", "mean_contribution"]
    assert np.corrcoef(hba1c.index, hba1c)[0, 1] > 0.8


def test_local_surrogates_match_weighted_ridge_fit_on_perturbations(run, screenings):
    surrogates = run(queries.local_surrogates, "screening_id", "weight_rank")
    model = screenings.logistic
    assert len(surrogates) == 10 * len(screenings.new)
    offsets, kernel_weights = generate_perturbations(15, 1000, 42)
    design_matrix = np.c_[offsets, np.ones(len(offsets))]
    for screening_id, row in screenings.new.head(20).iterrows():
        scores, actual = (
            model.probability(row.to_numpy() + offsets * model.deviations),
            surrogates.loc[screening_id],
        )
        weighted_design = design_matrix.T * kernel_weights
        solution = np.linalg.solve(
            weighted_design @ design_matrix + np.diag([1] * 15 + [0]),
            weighted_design @ scores,
        )
        expected_weights = dict(zip(DIABETES_FEATURES.names, solution))
        np.testing.assert_allclose(
            actual["weight"],
            [expected_weights[name] for name in actual["feature"]],
            atol=1e-3,
        )
        np.testing.assert_allclose(
            actual["weight"].abs(), np.sort(np.abs(solution[:15]))[:-11:-1], atol=1e-3
        )
        residual_ratio = (
            kernel_weights
            @ (scores - design_matrix @ solution) ** 2
            / (kernel_weights @ (scores - solution[15]) ** 2)
        )
        summary = actual[["probability", "local_prediction", "fit"]].iloc[0]
        np.testing.assert_allclose(
            summary, [scores[0], solution[15], 1 - residual_ratio], atol=1e-3
        )


def test_attribution_summary_matches_numpy_reference(run, screenings):
    summary = run(queries.attribution_summary, "feature").loc[DIABETES_FEATURES.names]
    model = screenings.logistic
    z_scores = model.standardize(screenings.labelled)
    contributions = z_scores * model.coefficients
    np.testing.assert_array_equal(summary["rows_high"], (z_scores > 0).sum(axis=0))
    np.testing.assert_allclose(
        summary["mean_abs"], np.abs(contributions).mean(axis=0), atol=1e-3
    )
    np.testing.assert_allclose(
        summary["mean_low"], contributions.mean(axis=0, where=z_scores <= 0), atol=1e-3
    )
    assert summary.sort_values("feature_rank")["mean_abs"].is_monotonic_decreasing


def test_risk_factors_are_top_five_absolute_contributions(run, screenings):
    magnitudes = (
        run(queries.risk_factor_summary, "screening_id", "factor_rank")["contribution"]
        .abs()
        .unstack()
    )
    contributions = (
        screenings.logistic.standardize(screenings.new)
        * screenings.logistic.coefficients
    )
    np.testing.assert_allclose(
        magnitudes, np.sort(np.abs(contributions))[:, :-6:-1], atol=0.01
    )


def test_top_factors_include_clinical_bands(spark):
    names = ["bmi", "age", "flag", "tiny"]
    values = [25.0, 45.0, 1.0, 0.0]
    contributions = [0.5, -0.5, 2.0, 0.001]
    explanations_df = create_small_dataframe(
        spark,
        [(values, contributions)],
        "values array<double>, contributions array<double>",
    )
    assert_rows(
        explanations_df.select(
            F.inline(
                top_factors(zip_feature_contributions(names), bands=CLINICAL_BANDS)
            )
        ),
        "factor_rank feature direction relative_size value_text band",
        (1, "flag", "Increases", 100.0, "Yes", None),
        (2, "age", "Decreases", 25.0, "45.00", "normal"),
        (3, "bmi", "Increases", 25.0, "25.00", "overweight"),
    )


def test_risk_and_action_levels_change_at_thresholds(spark):
    probabilities_df = create_small_dataframe(
        spark, [[0.199], [0.2], [0.3], [0.5], [0.501], [0.7], [None]], "p double"
    )
    levels = probabilities_df.select(
        scoring.risk_level(F.col("p")), scoring.action_level(F.col("p"))
    ).collect()
    assert [risk for risk, _ in levels] == [
        "Low",
        "Moderate",
        "Moderate",
        "High",
        "High",
        "High",
        None,
    ]
    assert [action for _, action in levels] == [
        *["Very Low"] * 3,
        "Low",
        "Moderate",
        "High",
        None,
    ]


def test_scoring_keeps_all_screenings_but_scores_only_usable_rows(run, screenings):
    records = run(queries.diabetes_risk_scoring)
    assert list(records.index) == list(screenings.table.index)
    assert set(records.index[records["scored"]]) == {
        *screenings.labelled.index,
        *screenings.new.index,
    }
    assert records[~records["scored"]].drop(columns="scored").isna().all(axis=None)
    expected = screenings.logistic.probability(screenings.new)
    np.testing.assert_allclose(
        records.loc[screenings.new.index, "probability"], expected, atol=1e-3
    )


def test_score_table_appends_explained_records_for_any_saved_model(
    spark, source, stump, tmp_path
):
    model_path = str(tmp_path / "model")
    records_path = str(tmp_path / "records")
    stump.save(spark, model_path)
    with pytest.raises(MissingColumnsError, match="bmi"):
        scoring.score_table(source.drop("bmi"), model_path, records_path, 1)
    for batch_filter in ("screening_id <= 250", "screening_id > 250"):
        scoring.score_table(
            source.where(batch_filter).drop("diabetes"), model_path, records_path, 1
        )
    records_df = scoring.read_records(spark, records_path, DIABETES_FEATURES)
    assert (
        records_df["id", "inputs.bmi", "inputs.gender"]
        .exceptAll(source["screening_id", "bmi", "gender"])
        .isEmpty()
    )
    assert records_df.where("model.name = 'stump'").count() == 500
    split_feature = DIABETES_FEATURES.names[
        stump.members[0].featureImportances.indices[0]
    ]
    assert_rows(
        records_df.select(F.explode("top_factors.feature")).distinct(),
        "*",
        (split_feature,),
    )


def test_risk_summaries_use_advice_from_custom_rules(spark, source, stump, tmp_path):
    rules = [(name, None, "any", "Look into it") for name in DIABETES_FEATURES.names]
    bands = bands_from_table(
        create_small_dataframe(
            spark, rules, "feature string, lower double, band string, advice string"
        )
    )
    factors_df = scoring.summarize_risk(
        stump, DIABETES_FEATURES.usable(source), bands, str(tmp_path), 1
    )
    increased_risk_ids = {
        row["id"] for row in factors_df.where("direction = 'Increases'").collect()
    }
    summaries = [json.loads(line) for line in read_part_files(tmp_path).splitlines()]
    assert increased_risk_ids and increased_risk_ids == {
        summary["screening_id"] for summary in summaries if summary["concerns"]
    }
    assert {
        action["advice"] for summary in summaries for action in summary["actions"]
    } == {"Look into it"}


def test_forest_top_factors_match_shapley_values_over_full_background(source):
    examples_df = DIABETES_FEATURES.labelled(source)
    sample_df = source.where("screening_id <= 30")
    forest = RiskModel.fit(
        "forest", Forest(5, 4), TrainingSet.of(examples_df, DIABETES_FEATURES), 1
    )
    forest = replace(forest, background=sample_background(examples_df, 1))
    factors_df = scoring.build_prediction_records(forest, sample_df, 1).select(
        "id", F.inline("top_factors")
    )
    shapley_df = explain_shapley(forest, DIABETES_FEATURES.usable(sample_df), 1)
    assert rows_of(factors_df) == rows_of(
        shapley_df.select(
            "id",
            F.inline(top_factors(zip_feature_contributions(DIABETES_FEATURES.names))),
        )
    )


def test_shapley_codegen_stays_under_jit_method_size_limit(
    spark, screenings, configure, capsys
):
    configure({"spark.sql.adaptive.enabled": "false"})
    queries.shapley_contributions(spark, screenings.folder).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_workload_counts_screenings_by_action_level(run, screenings):
    def get_action_levels(rows) -> np.ndarray:
        return np.array(list(ACTIONS))[
            np.searchsorted([0.3, 0.5, 0.7], screenings.logistic.probability(rows))
        ]

    workload = run(queries.risk_action_workload, "action_level")
    new_levels = get_action_levels(screenings.new)
    labelled_levels = get_action_levels(screenings.labelled)
    for level, action in ACTIONS.items():
        counts = [
            sum(new_levels == level),
            sum(labelled_levels == level),
            screenings.labels[labelled_levels == level].sum(),
        ]
        assert workload.loc[level].tolist() == [action, *counts]


def test_plan_follow_up_accepts_any_saved_model_and_lists_unused_actions(
    spark, source, stump, tmp_path
):
    stump.save(spark, str(tmp_path / "model"))
    workload = plan_follow_up(source, str(tmp_path / "model"), str(tmp_path)).collect()
    written_counts = rows_of(
        read_table(spark, tmp_path, FOLLOW_UPS_TABLE), "action_level action"
    )
    assert len(workload) == 4 and all(
        written_counts[row.action_level, row.action] == row.new_rows for row in workload
    )

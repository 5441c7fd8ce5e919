"""Predefined ML queries over the diabetes screenings in a data directory. Models are saved to a new scratch path."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.defaults import SEED
from carelake.functions.numbers import finite_or_null
from carelake.ml import classifiers, explanations, scoring, selection
from carelake.ml.encoding import impute_with_mode, add_ordinal_codes
from carelake.ml.explained_forests import explain_saved_trees, train_explainable_forest
from carelake.ml.features import Scaling
from carelake.ml.follow_up import plan_follow_up
from carelake.ml.learners import (
    SHALLOW_FOREST,
    BoostedTrees,
    GaussianNaiveBayes,
    Learner,
    Logistic,
    Tree,
)
from carelake.ml.model import BACKGROUND_SIZE, RiskModel, sample_background
from carelake.ml.quartile_surrogates import explain_by_bins
from carelake.ml.screenings import (
    CLINICAL_BANDS,
    DIABETES_FEATURES,
    MEASURES,
    UNKNOWN_SMOKING,
    read_screenings,
    screening_rules,
)
from carelake.ml.surrogates import fit_surrogates
from carelake.ml.training import (
    TrainingSet,
    partition_deterministically,
    split_examples,
)
from carelake.ml.tree_tables import read_nodes, trees_to_json
from carelake.ml.tuning import run_grid_search
from carelake.operators.reshape import union_by_name
from carelake.operators.sampling import sample_rows, add_train_test_split
from carelake.runtime import new_scratch_path
from carelake.sources.tables import ClinicTables, create_small_dataframe

log = logging.getLogger(__name__)

_Z_SCORE_NAMES = {
    "age": "age_z",
    "bmi": "bmi_z",
    "hba1c_level": "hba1c_z",
    "blood_glucose_level": "glucose_z",
}


def _read_labelled_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return DIABETES_FEATURES.labelled(read_screenings(spark, data_dir))


def _rename_label_column(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed(DIABETES_FEATURES.label, "label")


def _restore_id_column(examples: DataFrame) -> DataFrame:
    return examples.withColumnRenamed("id", DIABETES_FEATURES.id_column)


def _fit_and_score_screenings(
    learner: Learner, spark: SparkSession, data_dir: str
) -> DataFrame:
    split_df = split_examples(_read_labelled_examples(spark, data_dir), SEED)
    return _restore_id_column(
        classifiers.fit_and_score(split_df, DIABETES_FEATURES, learner, SEED)
    )


def _fit_logistic_model(screenings: DataFrame) -> RiskModel:
    """Fit the logistic regression model used by the explanation queries on all labelled screenings."""
    return RiskModel.fit(
        "logistic",
        Logistic(),
        TrainingSet.of(DIABETES_FEATURES.labelled(screenings), DIABETES_FEATURES),
        SEED,
    )


def _compute_shapley_values(spark: SparkSession, data_dir: str) -> DataFrame:
    screenings = read_screenings(spark, data_dir)
    model = replace(
        _fit_logistic_model(screenings),
        background=sample_background(DIABETES_FEATURES.labelled(screenings), SEED),
    )
    return explanations.explain_shapley(
        model, DIABETES_FEATURES.unlabelled(screenings), SEED
    )


def encode_screenings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot and ordinal encode the categorical columns, and impute 'No Info' smoking history with the mode."""
    screenings = read_screenings(spark, data_dir).select(
        DIABETES_FEATURES.id_column, *DIABETES_FEATURES.categories
    )
    code_columns = {"gender_code": "gender", "smoking_code": "smoking_history"}
    indicators = [
        flag.alias(f"{prefix}_{value.lower().replace(' ', '_')}")
        for prefix, column in (("smoking", "smoking_history"), ("gender", "gender"))
        for value, flag in DIABETES_FEATURES.indicators(column).items()
    ]
    imputed = impute_with_mode(screenings, "smoking_history", UNKNOWN_SMOKING).alias(
        "smoking_imputed"
    )
    return add_ordinal_codes(screenings, code_columns).select(
        DIABETES_FEATURES.id_column, *indicators, *code_columns, imputed
    )


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each screening's measures to z-scores, using the labelled screenings' means and standard deviations."""
    screenings = read_screenings(spark, data_dir)
    scaling = Scaling.fit(
        DIABETES_FEATURES.labelled_rows(screenings).select(
            F.array(*MEASURES).alias("values")
        )
    )
    z_scores = [
        scaling.z_score(finite_or_null(name), index).alias(_Z_SCORE_NAMES[name])
        for index, name in enumerate(MEASURES)
    ]
    return screenings.select(DIABETES_FEATURES.id_column, *z_scores)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 80/20 train/test split of the labelled screenings, stratified by label."""
    labelled_df = (
        _rename_label_column(read_screenings(spark, data_dir))
        .select(DIABETES_FEATURES.id_column, "label")
        .dropna()
    )
    return add_train_test_split(
        labelled_df, 0.2, DIABETES_FEATURES.id_column, SEED, ["label"]
    )


def background_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the 100 labelled screenings used as the background dataset for explanations."""
    labelled_df = DIABETES_FEATURES.labelled_rows(
        read_screenings(spark, data_dir)
    ).drop(DIABETES_FEATURES.label)
    return sample_rows(labelled_df, BACKGROUND_SIZE, DIABETES_FEATURES.id_column, SEED)


def anova_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by ANOVA F-score and flag the top six as selected."""
    return selection.rank_by_anova(
        _read_labelled_examples(spark, data_dir), DIABETES_FEATURES, keep=6
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by the mean of their random forest importance and normalised absolute logistic coefficient."""
    return selection.rank_by_importance(
        TrainingSet.of(
            partition_deterministically(_read_labelled_examples(spark, data_dir)),
            DIABETES_FEATURES,
        ),
        SEED,
    )


def logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients and odds ratios of the L2-regularised logistic regression model of diabetes."""
    return classifiers.coefficient_table(
        spark, _fit_logistic_model(read_screenings(spark, data_dir))
    )


def weighted_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each labelled screening with a random forest trained with balanced class weights."""
    split_df = split_examples(_read_labelled_examples(spark, data_dir), SEED)
    return _restore_id_column(
        classifiers.fit_weighted_forest(split_df, DIABETES_FEATURES, SEED)
    )


def boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each labelled screening with gradient-boosted trees."""
    return _fit_and_score_screenings(BoostedTrees(), spark, data_dir)


def decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each labelled screening with a decision tree (entropy impurity, maximum depth 10)."""
    return _fit_and_score_screenings(Tree("entropy", 10), spark, data_dir)


def knn_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unlabelled screening's five nearest labelled neighbours and their majority label."""
    screenings = read_screenings(spark, data_dir)
    labelled_df = DIABETES_FEATURES.labelled(screenings)
    unlabelled_df = DIABETES_FEATURES.unlabelled(screenings)
    return _restore_id_column(
        classifiers.classify_knn(labelled_df, unlabelled_df, DIABETES_FEATURES)
    )


def naive_bayes_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each unlabelled screening's log odds of diabetes with Gaussian naive Bayes."""
    screenings = read_screenings(spark, data_dir)
    labelled_df = DIABETES_FEATURES.labelled(screenings)
    unlabelled_df = DIABETES_FEATURES.unlabelled(screenings)
    return _restore_id_column(
        classifiers.naive_bayes_log_odds(labelled_df, unlabelled_df)
    )


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validated accuracy of 24 tree, forest and SVM candidates, with the best of each model family."""
    return run_grid_search(
        read_screenings(spark, data_dir),
        DIABETES_FEATURES,
        SEED,
        new_scratch_path(spark, "tuned-models"),
    )


def diabetes_risk_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all screenings with a saved and reloaded model, and return the stored predictions and risk bands."""
    screenings = read_screenings(spark, data_dir)
    output_dir = new_scratch_path(spark, "scoring")
    _fit_logistic_model(screenings).save(spark, f"{output_dir}/model")
    scoring.score_table(
        read_screenings(spark, data_dir, spread=True),
        f"{output_dir}/model",
        f"{output_dir}/records",
        SEED,
    )
    records = scoring.read_records(spark, f"{output_dir}/records", DIABETES_FEATURES)
    return _restore_id_column(
        records.select("id", F.col("result").isNotNull().alias("scored"), "result.*")
    )


def linear_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's contribution to the logistic model's log odds for each unlabelled screening."""
    screenings = read_screenings(spark, data_dir)
    explained_df = explanations.explain_linear(
        _fit_logistic_model(screenings), DIABETES_FEATURES.unlabelled(screenings)
    )
    return _restore_id_column(
        explained_df.select(
            "id",
            F.inline(explanations.zip_feature_contributions(DIABETES_FEATURES.names)),
            "log_odds",
        )
    )


def shapley_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's Shapley value for the predicted probability of each unlabelled screening."""
    explained_df = _compute_shapley_values(spark, data_dir)
    contributions_df = explained_df.select(
        "id",
        F.inline(explanations.zip_feature_contributions(DIABETES_FEATURES.names)),
        "base_value",
        "probability",
    )
    return _restore_id_column(contributions_df.drop("feature_value"))


def contribution_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each feature's Shapley values by feature value across the unlabelled screenings."""
    return explanations.summarize_contributions_by_value(
        DIABETES_FEATURES.names, _compute_shapley_values(spark, data_dir)
    )


def local_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a local linear surrogate for each unlabelled screening and return its top ten weights by magnitude."""
    screenings = read_screenings(spark, data_dir)
    return _restore_id_column(
        fit_surrogates(
            _fit_logistic_model(screenings),
            DIABETES_FEATURES.unlabelled(screenings),
            SEED,
        )
    )


def quartile_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of each predictor's quartile or category on each unlabelled screening's predicted risk."""
    screenings = read_screenings(spark, data_dir)
    unlabelled_df = DIABETES_FEATURES.unlabelled(screenings)
    labelled_df = DIABETES_FEATURES.labelled(screenings)
    return _restore_id_column(
        explain_by_bins(
            _fit_logistic_model(screenings), unlabelled_df, labelled_df, SEED
        )
    )


def forest_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a saved forest's exact Shapley values per unlabelled screening, plus one row with the forest as JSON."""
    screenings = read_screenings(spark, data_dir)
    model_dir = new_scratch_path(spark, "forest")
    model = train_explainable_forest(screenings, DIABETES_FEATURES, SEED, model_dir)
    unlabelled_df = screenings.where(F.isnull(DIABETES_FEATURES.label))
    saved_explanations = explain_saved_trees(
        unlabelled_df, model_dir, new_scratch_path(spark, "explanations")
    )
    log.info(
        "Mean absolute contributions: %s", dict(saved_explanations.importance.collect())
    )
    contributions_df = saved_explanations.rows.select(
        DIABETES_FEATURES.id_column, F.inline("factors"), "base_value", "probability"
    )
    trees_json = trees_to_json(
        read_nodes(spark, model, model_dir), DIABETES_FEATURES.names
    )
    return union_by_name(
        [
            contributions_df,
            create_small_dataframe(spark, [[trees_json]], "forest string"),
        ]
    )


def attribution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each feature's global importance and direction of effect across all labelled screenings."""
    screenings = read_screenings(spark, data_dir)
    model = _fit_logistic_model(screenings)
    return explanations.summarize_attributions(
        model,
        explanations.explain_linear(model, DIABETES_FEATURES.labelled(screenings)),
    )


def risk_factor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five risk factors for each unlabelled screening, with display text and clinical bands."""
    screenings = read_screenings(spark, data_dir)
    model = _fit_logistic_model(screenings)
    output_dir = new_scratch_path(spark, "risk-summaries")
    factors_df = scoring.summarize_risk(
        model,
        DIABETES_FEATURES.unlabelled(screenings),
        CLINICAL_BANDS,
        output_dir,
        SEED,
    )
    return _restore_id_column(factors_df.drop("advice"))


def risk_action_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unlabelled screenings, labelled screenings and known cases in each follow-up action's risk band."""
    screenings = read_screenings(spark, data_dir)
    output_dir = new_scratch_path(spark, "follow-up")
    _fit_logistic_model(screenings).save(spark, f"{output_dir}/model")
    return plan_follow_up(screenings, f"{output_dir}/model", output_dir)

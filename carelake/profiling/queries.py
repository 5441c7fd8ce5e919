"""Predefined profiling queries over a data directory, mostly on the diabetes screenings."""

from pyspark.sql import DataFrame, SparkSession

from carelake.ml.screenings import DIABETES_FEATURES, MEASURES, read_screenings
from carelake.profiling import categories, distributions
from carelake.profiling.correlation import compute_pairwise_trends
from carelake.sources.tables import read_table

_NUMERIC_COLUMNS = (*DIABETES_FEATURES.numbers, DIABETES_FEATURES.label)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation, minimum, maximum and exact quartiles of every numeric column."""
    return distributions.describe(read_screenings(spark, data_dir), _NUMERIC_COLUMNS)


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate quartiles of each measure by outcome."""
    return distributions.estimate_quartiles(
        read_screenings(spark, data_dir), MEASURES, DIABETES_FEATURES.label
    )


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics and outlier counts for each measure by outcome."""
    return distributions.compute_box_plot_stats(
        read_screenings(spark, data_dir), MEASURES, DIABETES_FEATURES.label
    )


def histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of each measure with ten equal-width bins."""
    return distributions.compute_histograms(read_screenings(spark, data_dir), MEASURES)


def density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each measure's kernel density estimate at 200 grid points."""
    return distributions.estimate_kernel_density(
        read_screenings(spark, data_dir), MEASURES
    )


def correlation_and_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation and least-squares regression line for every pair of numeric columns."""
    return compute_pairwise_trends(read_screenings(spark, data_dir), _NUMERIC_COLUMNS)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return class counts, shares and balanced weights for the outcome and each categorical feature."""
    return categories.compute_class_shares(
        read_screenings(spark, data_dir),
        [DIABETES_FEATURES.label, *DIABETES_FEATURES.categories],
    )


def crosstab_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate outcome by gender, with shares of each outcome and of the total."""
    return categories.cross_tabulate(
        read_screenings(spark, data_dir), DIABETES_FEATURES.label, "gender"
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count, distinct count and most frequent value of each column in the raw laboratory extract."""
    extract_df = read_table(spark, data_dir, "lab_results").drop("line_no")
    return categories.profile_values(extract_df, extract_df.columns)


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and the null, blank and filled counts of each column in the laboratory orders."""
    return categories.profile_missing(read_table(spark, data_dir, "lab_orders"))

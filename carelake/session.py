"""SparkSession factory with the recommended settings for these jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    # Clinic timestamps have no time zone; UTC avoids daylight saving time gaps.
    "spark.sql.session.timeZone": "UTC",
    # Let AQE split skewed join partitions at runtime, even if that adds a shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Runs that write many tables or fit many models exceed the default codegen cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    app_name: str = "carelake",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. `settings` override the recommended ones; `master` defaults to spark-submit's."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()

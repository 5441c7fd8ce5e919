"""Incrementally update marts from a stream. See `versions` for how batches are merged without reading the mart."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.marts.loading import Mart
from carelake.marts.table import LoadReport, MartTable
from carelake.operators.reshape import union_by_name
from carelake.sources import schemas
from carelake.streaming.feed import FileFeed
from carelake.streaming.versions import VersionState


def _run_mart_stream(
    spark: SparkSession,
    feed: FileFeed,
    schema: str,
    marts: Sequence[tuple[str, Mart, MartTable]],
) -> LoadReport:
    state = VersionState(spark, feed.checkpoint, marts)
    state.seed()
    return feed.consume(
        state.with_verdicts(feed.read(spark, schema)), state.load, output_mode="update"
    )


def stream_mart(
    spark: SparkSession, feed: FileFeed, schema: str, mart: Mart, target: str
) -> LoadReport:
    """Backfill the mart at `target` from the feed's existing files, then merge new files as they arrive."""
    return _run_mart_stream(
        spark, feed, schema, [("mart", mart, mart.table(spark, target))]
    )


def stream_programme_marts(
    spark: SparkSession, feed: FileFeed, marts: Mapping[str, Mart], root: str
) -> LoadReport:
    """Update one mart per programme, stored at `<root>/<programme>`, from a single stream of reports.

    If the job stops after writing only some marts, the batch is replayed on restart. Marts that already committed it
    skip it, and the others catch up.
    """
    targets = [
        (name, mart, mart.table(spark, f"{root}/{name}"))
        for name, mart in marts.items()
    ]
    return _run_mart_stream(spark, feed, schemas.PROGRAMME_REPORTS, targets)


def read_stored_encounters(
    spark: SparkSession, marts: Mapping[str, Mart], root: str
) -> DataFrame:
    """Return the stored version of each encounter in the programme marts under `root`, using the feed's column names."""
    column_mapping = {
        "facility_id_code": "facility_id",
        "dw_date_created": "last_updated",
    }
    return union_by_name(
        mart.table(spark, f"{root}/{name}")
        .read()
        .withColumnsRenamed(column_mapping)
        .select(
            F.lit(name).alias("programme"),
            "encounter_id",
            "row_id",
            "facility_id",
            "event_date",
            "last_updated",
        )
        for name, mart in marts.items()
    )

"""Track row versions in streaming state, so that merge cost scales with batch size rather than mart size.

For each mart and key, the state stores the highest version seen and its arrival time, but no row data. It is a
streaming aggregation in RocksDB, so it stays in the JVM and each task pre-aggregates hot keys before the shuffle. State
never expires, so late, duplicate and out-of-order rows are handled. A batch accesses only the entries for its own keys,
and its new and updated rows are appended to the mart without reading existing data.

This is correct only while the state is in sync with the mart, which is tracked in the mart's manifest. A mart loaded by
another writer, such as a batch job or a stream whose checkpoint was lost, is read once at startup to seed the state. If
another writer loads it while the stream is running, batches fall back to an upsert against the stored rows until the
next restart.
"""

import uuid
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from carelake.marts.loading import Mart
from carelake.marts.table import LoadReport, MartTable, aggregate_load_counts
from carelake.operators.dedupe import keep_last
from carelake.operators.reshape import union_by_name
from carelake.runtime import materialize_with_metrics, run_concurrently
from carelake.sources.filesystem import Folder

_STREAM_ID_FILE = "stream-id"
_STATE_ENTRY_COLUMNS = ("mart", "key", "version")


@dataclass(frozen=True)
class _MartTarget:
    """A target mart of a stream. `name` is both part of its state key and the struct column that holds its rows."""

    name: str
    mart: Mart
    table: MartTable

    def entry(self) -> list[Column]:
        cursor, arrival = map(F.col, self.mart.version)
        version = F.struct(cursor.alias("cursor"), arrival.alias("arrival")).alias(
            "version"
        )
        return [
            F.lit(self.name).alias("mart"),
            F.col(self.mart.key).cast("string").alias("key"),
            version,
        ]

    def wins(self) -> Column:
        return (F.col("mart") == self.name) & F.col("offered") & F.col("wins")

    def summary(self) -> Column:
        is_target = F.col("mart") == self.name
        row_count = F.when(is_target, F.col("n")).otherwise(0)
        return F.struct(
            aggregate_load_counts(
                row_count, F.isnull("key"), F.col("new"), F.col("wins")
            ).alias("report"),
            F.count_if(self.wins()).alias("winners"),
            F.max(F.when(is_target, F.col("seeded_from"))).alias("seeded_from"),
        )


class VersionState:
    """Per-key version state for a set of named marts, persisted in the stream's checkpoint directory."""

    def __init__(
        self,
        spark: SparkSession,
        checkpoint_dir: str,
        marts: Sequence[tuple[str, Mart, MartTable]],
    ):
        self._spark = spark
        self._seeds = f"{checkpoint_dir}/seeds"
        self._targets = [
            _MartTarget(f"_{name}", mart, table) for name, mart, table in marts
        ]
        folder = Folder(spark, checkpoint_dir)
        if not folder.contains(_STREAM_ID_FILE):
            folder.create_file(_STREAM_ID_FILE, uuid.uuid4().hex)
        self._identity = folder.read_file(_STREAM_ID_FILE)

    def seed(self) -> None:
        """Seed the state with the keys and versions of each mart that another writer has loaded."""
        for target in self._targets:
            if (
                manifest := target.table.manifest()
            ) and manifest.stream != self._identity:
                seed_df = target.table.read().select(
                    *target.entry(), F.lit(manifest.number).alias("seeded_from")
                )
                seed_df.write.parquet(f"{self._seeds}/{uuid.uuid4().hex}")

    def with_verdicts(self, source_df: DataFrame) -> DataFrame:
        """Return an update-mode stream of incoming mart rows plus one merge decision per key in each batch."""
        incoming_df = union_by_name(
            target.mart.rows_after(source_df, target.mart.start).select(
                *target.entry(), F.struct("*").alias(target.name)
            )
            for target in self._targets
        )
        # The batch timestamp is stored in the offset log, so a replayed batch gets the same value.
        batch_time = F.unix_micros(F.current_timestamp())
        # Seed columns are all nullable. Make these nullable too, so the state schema is unchanged when seeds arrive.
        has_key = F.col("key").isNotNull()
        versions_df = incoming_df.where(has_key).select(
            *(F.when(has_key, F.col(name)).alias(name) for name in _STATE_ENTRY_COLUMNS)
        )
        seeds = self._spark.readStream.schema(
            versions_df.withColumn("seeded_from", F.lit(0)).schema
        )
        seeds = seeds.parquet(f"{self._seeds}/*").withColumn("came", F.lit(0))
        grouped = union_by_name(
            [versions_df.withColumn("came", batch_time), seeds]
        ).groupBy("mart", "key")
        decisions_df = grouped.agg(
            (F.min("came") == F.max("came")).alias("new"),
            (
                F.max(F.struct("version", (-F.col("came")).alias("earliness")))[
                    "earliness"
                ]
                == -batch_time
            ).alias("wins"),
            F.max("seeded_from").alias("seeded_from"),
        )
        return union_by_name(
            [
                incoming_df.withColumn("offered", F.lit(True)),
                decisions_df.withColumn("offered", F.lit(False)),
            ]
        )

    def load(self, batch_df: DataFrame, batch_id: int) -> LoadReport:
        """Write the new and updated rows of a `with_verdicts` batch. Marts that already committed the batch skip it."""
        decision_aggs = {
            name: F.max(f"_{name}") for name in ("new", "wins", "seeded_from")
        }
        batch_df = batch_df.withColumnsRenamed(
            {name: f"_{name}" for name in decision_aggs}
        )
        latest_df = keep_last(
            batch_df,
            ["mart", "key"],
            ["offered", "version"],
            n=F.count_if("offered"),
            **decision_aggs,
        )
        latest_df, summaries = materialize_with_metrics(
            latest_df, **{target.name: target.summary() for target in self._targets}
        )
        write_tasks = {
            target.name: partial(
                self._store, target, latest_df, summaries[target.name], batch_id
            )
            for target in self._targets
        }
        return sum(run_concurrently(self._spark, write_tasks).values(), LoadReport())

    def _store(
        self, target: _MartTarget, latest_df: DataFrame, summary: Row, batch_id: int
    ) -> LoadReport:
        manifest = target.table.manifest()
        report = LoadReport(*summary.report)
        is_last_writer = manifest and manifest.stream == self._identity
        is_seeded = (
            summary.seeded_from == manifest.number
            if target.table.count()
            else batch_id == 0
        )
        if is_last_writer and manifest.batch >= batch_id:
            write_report = LoadReport()
        elif is_last_writer or is_seeded:
            changed_df = latest_df.where(target.wins()).select(f"{target.name}.*")
            target.table.append_batch(
                changed_df, summary.winners, report.inserted, self._identity, batch_id
            )
            return report
        else:
            incoming_df = latest_df.where(
                F.col(target.name).isNotNull() & F.col("key").isNotNull()
            ).select(f"{target.name}.*")
            write_report = target.table.upsert(incoming_df, target.mart.version)
        skipped_count = (
            sum(astuple(report)) - report.set_aside - sum(astuple(write_report))
        )
        return write_report + LoadReport(
            unchanged=skipped_count, set_aside=report.set_aside
        )

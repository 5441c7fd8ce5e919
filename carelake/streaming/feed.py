"""Streaming source for a landing directory of Parquet files."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from carelake.marts.table import LoadReport
from carelake.runtime import session_settings
from carelake.streaming.state import ROCKSDB_STATE_CONFIG


@dataclass(frozen=True)
class FileFeed:
    """A landing directory and the checkpoint that tracks which of its files have been processed.

    If `poll_seconds` is set, the job runs continuously and polls for new files at that interval. Otherwise it stops
    after processing all available files. Either way, a restart resumes from `checkpoint`, which must be on shared storage.
    """

    folder: str
    checkpoint: str
    files_per_batch: int = 1000
    poll_seconds: float | None = None

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read the landing directory as a stream, oldest files first."""
        return (
            spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", self.files_per_batch)
            .parquet(self.folder)
        )

    def consume(
        self,
        stream_df: DataFrame,
        batch_handler: Callable[[DataFrame, int], LoadReport],
        output_mode: str = "append",
    ) -> LoadReport:
        """Call `batch_handler` with each micro-batch and its ID until the query terminates. Return the summed reports.

        The last batch may be replayed after a restart, so the handler must be idempotent. State is stored on disk.
        """
        total_report = LoadReport()

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            nonlocal total_report
            total_report += batch_handler(batch_df, batch_id)

        writer = stream_df.writeStream.outputMode(output_mode).option(
            "checkpointLocation", self.checkpoint
        )
        if self.poll_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self.poll_seconds} seconds")
        with session_settings(stream_df.sparkSession, ROCKSDB_STATE_CONFIG):
            query = writer.foreachBatch(process_batch).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return total_report

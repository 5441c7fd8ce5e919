"""An append-only table for streaming output, with exactly-once batch commits and compaction to limit folder count."""

from bisect import bisect_left

from pyspark.sql import DataFrame, SparkSession

from carelake.sources.filesystem import Folder


class BatchLog:
    """A table at `path` to which batches are appended sequentially, starting from batch 0.

    A batch is committed once its commit file exists. That file lists all folders in the table as of that batch.
    Compaction is tiered: folders are merged like carries in a base-`fan_in` counter. After n batches, a reader opens
    one commit file and at most `fan_in` * log n folders, and no row has been written more than log n + 1 times.
    """

    def __init__(self, spark: SparkSession, path: str, fan_in: int = 8):
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2")
        self._spark, self._fan_in = spark, fan_in
        self._parts = Folder(spark, f"{path}/parts")
        self._commits = Folder(spark, f"{path}/commits")

    def contains(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return self._commits.contains(_commit_file_name(batch_id))

    def batch_count(self) -> int:
        """Return the number of committed batches, using binary search to avoid listing the commit files."""
        upper_bound = 1
        while self.contains(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound), True, key=lambda batch_id: not self.contains(batch_id)
        )

    def read(self, schema: str) -> DataFrame:
        """Read the rows of all committed batches."""
        folders = self._paths(self._names_after(self.batch_count()))
        return (
            self._spark.read.schema(schema).parquet(*folders)
            if folders
            else self._spark.createDataFrame([], schema)
        )

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Commit the next batch. Skip it if already committed, and raise `ValueError` if it would leave a gap."""
        if self.contains(batch_id):
            return
        if batch_id and not self.contains(batch_id - 1):
            raise ValueError(
                f"Batch {batch_id} cannot follow the {self.batch_count()} in {self._commits.path}"
            )
        part_names = self._names_after(batch_id)
        counter = batch_id + 1
        num_retained = len(part_names)
        while counter % self._fan_in == 0:
            num_retained = num_retained - self._fan_in + 1
            counter = counter // self._fan_in
        if paths_to_compact := self._paths(part_names[num_retained:]):
            df = df.union(self._spark.read.schema(df.schema).parquet(*paths_to_compact))
        with self._parts.draft_folder("part") as part:
            df.write.parquet(part.path)
            part.keep = True
            self._commits.create_file(
                _commit_file_name(batch_id),
                "\n".join([*part_names[:num_retained], part.name]),
            )

    def unused_folders(self) -> list[str]:
        """Return the folders superseded by compaction or orphaned by an interrupted run."""
        active_names = set(self._names_after(self.batch_count()))
        return self._paths(
            [name for name in self._parts.names() if name not in active_names]
        )

    def _names_after(self, num_batches: int) -> list[str]:
        return (
            self._commits.read_file(_commit_file_name(num_batches - 1)).split()
            if num_batches
            else []
        )

    def _paths(self, names: list[str]) -> list[str]:
        return [f"{self._parts.path}/{name}" for name in names]


def _commit_file_name(batch_id: int) -> str:
    return f"{batch_id:012d}"

"""A merge-on-read Parquet table with one row per key and support for upserts.

Parquet files are immutable, and rewriting a large mart for every small load would cost far more than the load itself.
Each load therefore writes only its changed rows to a new segment directory, and reads take each key's row from the
newest segment that contains it. A load commits by writing a manifest that lists the segments. Until then readers see
the previous snapshot, so a run can safely fail at any point. Concurrent writers to a mart are not supported.

Each segment is a Spark bucketed table whose bucket count depends on its size. Incoming rows are repartitioned to match
those buckets, so the join doesn't shuffle the stored data, and buckets with no incoming keys are pruned.
"""

import json
import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, astuple, dataclass, replace
from datetime import date, datetime, timedelta
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carelake.functions.dates import timestamp_ntz_literal
from carelake.operators.dedupe import keep_last
from carelake.operators.reshape import union_by_name
from carelake.runtime import materialize_with_metrics
from carelake.sources.buckets import MAX_BUCKETS, BucketSpec
from carelake.sources.filesystem import Folder

log = logging.getLogger(__name__)

_MIN_BUCKETS = 8
# Joins reuse a segment's bucketing unless the other side needs more than this many times as many buckets.
_MAX_BUCKET_LOAD_FACTOR = 4


@dataclass(frozen=True)
class LoadReport:
    """Row counts by outcome for a mart load. The four counts sum to the number of input rows.

    A new key that appears n times counts as one insert and n - 1 updates. `unchanged` counts input rows for keys whose
    stored row was retained, and `set_aside` counts rows rejected for a missing key.
    """

    inserted: int = 0
    updated: int = 0
    unchanged: int = 0
    set_aside: int = 0

    def __add__(self, other: "LoadReport") -> "LoadReport":
        return LoadReport(*map(sum, zip(astuple(self), astuple(other))))


def aggregate_load_counts(
    row_count: Column, has_null_key: Column, is_new: Column, should_write: Column
) -> Column:
    """Aggregate per-key outcomes into a struct of `LoadReport` counts.

    `row_count` is the number of input rows for a key, and `should_write` is true if its latest row is to be stored.
    """
    inserted = (is_new & ~has_null_key & (row_count > 0)).cast("long")
    counts = {
        "inserted": inserted,
        "updated": F.when(should_write & ~has_null_key, row_count - inserted),
        "unchanged": F.when(~should_write & ~has_null_key, row_count),
        "set_aside": F.when(has_null_key, row_count),
    }
    return F.struct(
        *(F.zeroifnull(F.sum(count)).alias(name) for name, count in counts.items())
    )


@dataclass(frozen=True)
class _Segment:
    name: str
    rows: int
    buckets: int


@dataclass(frozen=True)
class Manifest:
    """Metadata for one committed snapshot of a mart."""

    number: int
    schema: dict
    segments: Sequence[_Segment]
    """The live segments, oldest first."""
    keys: int
    """The number of distinct keys across all segments."""
    latest: dict[str, str | None]
    """The high watermark (maximum value ever stored) of each timestamp column."""
    stream: str | None = None
    """The stream whose state tracks every stored version, if any."""
    batch: int | None = None
    """The ID of the last micro-batch committed by that stream."""


class MartTable:
    """A keyed mart table stored at `path` and created on first load.

    Segments are compacted once they exceed `max_segments`, to keep reads cheap. `bucket_rows` is the target maximum
    number of rows per bucket. `time_in_key` names a timestamp column that the key determines to the second; if set, a
    load scans only the stored rows within its own time range.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        load_time_column: str = "dm_date_created",
        max_segments: int = 16,
        bucket_rows: int = 1_000_000,
        time_in_key: str | None = None,
    ):
        self._spark = spark
        self._keys = list(keys)
        self._load_time_column = load_time_column
        self._max_segments = max_segments
        self._bucket_rows = bucket_rows
        self._time_in_key = time_in_key
        self._segments = Folder(spark, f"{path}/segments")
        self._manifests = Folder(spark, f"{path}/manifests")
        self._seen: Manifest | None = None
        self._opened = cache(self._open)
        self.path = path

    def manifest(self) -> Manifest | None:
        """Return the current manifest, or None if no load has been committed."""
        if self._seen is None or self._manifests.contains(
            _manifest_name(self._seen.number + 1)
        ):
            if names := [
                name for name in self._manifests.names() if name.endswith(".json")
            ]:
                payload = json.loads(self._manifests.read_file(names[-1]))
                self._seen = Manifest(
                    **payload
                    | {"segments": [_Segment(**entry) for entry in payload["segments"]]}
                )
        return self._seen

    def exists(self) -> bool:
        """Return whether any load has been committed."""
        return self.manifest() is not None

    def read(self) -> DataFrame:
        """Return the current rows, one per key."""
        if not self.exists():
            raise FileNotFoundError(f"No mart has been loaded at {self.path}")
        base, *deltas = self._live_segments()
        if not deltas:
            return self._opened(base)
        # The base segment holds most rows, so anti-join it against the delta keys instead of deduplicating everything.
        delta_keys = union_by_name(map(self._opened, deltas)).select(*self._keys)
        delta_keys, base_df = self._aligned(
            delta_keys, _total_rows(deltas), self._opened(base), base.buckets
        )
        return self._newest_rows(deltas).unionByName(
            base_df.join(delta_keys, self._keys, "left_anti")
        )

    def count(self) -> int:
        """Return the current row count from the manifest, without scanning the data."""
        return self.manifest().keys if self.exists() else 0

    def loaded_on(self, day: date) -> DataFrame:
        """Return the current rows that were inserted or last updated on `day`."""
        return self.read().where(F.col(self._load_time_column).cast("date") == day)

    def latest_time(self, column: str) -> datetime | None:
        """Return the high watermark of a timestamp column, or None if the mart is missing or empty."""
        manifest = self.manifest()
        if manifest and column in manifest.latest:
            return manifest.latest[column] and datetime.fromisoformat(
                manifest.latest[column]
            )
        return (
            manifest
            and union_by_name(map(self._opened, manifest.segments))
            .select(F.max(column))
            .first()[0]
        )

    def upsert(self, df: DataFrame, version_columns: Sequence[str]) -> LoadReport:
        """Upsert the latest row per key by `version_columns`, unless the stored version is the same or newer.

        The result is therefore independent of how rows are batched, ordered or replayed. Rows with a null key are
        skipped and counted as `set_aside`.
        """
        return self._merge(
            df,
            version_columns,
            version_columns,
            lambda incoming, stored: incoming > stored,
        )

    def overwrite(self, df: DataFrame, order_by: Sequence[str]) -> LoadReport:
        """Write the last row per key by `order_by` if it differs from the stored row. Other keys are unaffected."""
        return self._merge(
            df, order_by, df.columns, lambda incoming, stored: incoming != stored
        )

    def append_batch(
        self,
        changes_df: DataFrame,
        row_count: int,
        new_key_count: int,
        stream: str,
        batch_id: int,
    ) -> None:
        """Append a micro-batch without reading any stored data.

        `changes_df` must hold `row_count` rows with distinct keys, already resolved as latest by the stream's state.
        """
        self._check_columns(changes_df)
        if row_count or not self.exists() or self.manifest().stream != stream:
            manifest = self._with_segment(
                self._stamped(self._layout(row_count).deal(changes_df)), row_count
            )
            self._commit(
                replace(
                    manifest,
                    keys=manifest.keys + new_key_count,
                    stream=stream,
                    batch=batch_id,
                )
            )
            self._limit_segments()

    def compact(self) -> None:
        """Rewrite the mart as a single segment."""
        self._rewrite(self.read(), self.count(), kept=[])

    def unused_folders(self) -> list[str]:
        """List orphaned segment directories left by compaction or an interrupted run.

        They are safe to delete once no job is reading or writing them.
        """
        live_names = {segment.name for segment in self._live_segments()}
        return [
            f"{self._segments.path}/{name}"
            for name in self._segments.names()
            if name not in live_names
        ]

    def _merge(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        compare_columns: Sequence[str],
        should_update: Callable[[Column, Column], Column],
    ) -> LoadReport:
        self._check_columns(df)
        incoming_df, key_count = self._with_stored(
            keep_last(df, self._keys, order_by, _rows=F.count("*")), compare_columns
        )
        has_null_key = F.array_contains(F.array(*map(F.isnull, self._keys)), True)
        is_new = F.col("_stored").isNull()
        should_write = is_new | should_update(
            F.struct(*compare_columns), F.col("_stored")
        )
        # Observe the counts after the last shuffle, so that task retries cannot double-count rows.
        observation = Observation()
        bucketed_df = self._layout(key_count).deal(incoming_df)
        observed_df = bucketed_df.observe(
            observation,
            aggregate_load_counts(
                F.col("_rows"), has_null_key, is_new, should_write
            ).alias("report"),
        )
        manifest = self._with_segment(
            self._stamped(
                observed_df.where(should_write & ~has_null_key).select(*df.columns)
            ),
            key_count,
        )
        report = LoadReport(*observation.get["report"])
        if manifest != self.manifest():
            self._commit(
                replace(
                    manifest,
                    keys=manifest.keys + report.inserted,
                    stream=None,
                    batch=None,
                )
            )
            self._limit_segments()
        log.info(
            "Loaded %s, which now has %d rows: %s", self.path, self.count(), report
        )
        return report

    def _with_stored(
        self, incoming_df: DataFrame, compare_columns: Sequence[str]
    ) -> tuple[DataFrame, int]:
        """Return the deduplicated input with each key's stored `compare_columns` as `_stored`, and its row count."""
        key_time = F.col(self._time_in_key) if self._time_in_key else F.lit(None)
        margin = timedelta(seconds=1)
        bucket_counts = sorted(
            {segment.buckets for segment in self._live_segments()}, reverse=True
        )
        incoming_df, metrics = materialize_with_metrics(
            incoming_df,
            keys=F.count("*"),
            buckets=F.to_json(
                F.collect_set(
                    BucketSpec(self._keys, max(bucket_counts, default=1)).number()
                )
            ),
            first=F.min(key_time).cast("string"),
            last=F.max(key_time).cast("string"),
        )
        in_time_range = key_time.isNull()
        if metrics["first"]:
            min_time, max_time = (
                datetime.fromisoformat(metrics[bound]) for bound in ("first", "last")
            )
            in_time_range |= key_time.between(
                timestamp_ntz_literal(min_time - margin),
                timestamp_ntz_literal(max_time + margin),
            )

        joined_df, latest_match = incoming_df, F.lit(None)
        for num_buckets in bucket_counts:
            bucket_ids = {
                bucket_id % num_buckets for bucket_id in json.loads(metrics["buckets"])
            }
            stored_df = self._stored_values(
                num_buckets, bucket_ids, in_time_range, compare_columns
            ).withColumnRenamed("_found", f"_in_{num_buckets}")
            joined_df, stored_df = self._aligned(
                joined_df, metrics["keys"], stored_df, num_buckets
            )
            joined_df = joined_df.join(stored_df.hint("merge"), self._keys, "left")
            latest_match = F.greatest(latest_match, f"_in_{num_buckets}")
        return (
            joined_df.select(
                *incoming_df.columns,
                (latest_match["values"] if bucket_counts else latest_match).alias(
                    "_stored"
                ),
            ),
            metrics["keys"],
        )

    def _stored_values(
        self,
        num_buckets: int,
        bucket_ids: Collection[int],
        predicate: Column,
        compare_columns: Sequence[str],
    ) -> DataFrame:
        """Return each key's latest `segment` index and `values` as a `_found` struct.

        Reads only the rows matching `predicate` in `bucket_ids`, from the segments that have `num_buckets` buckets.
        """
        # Alias the keys: a union preserves bucket partitioning only for columns without a table qualifier.
        key_by_alias = {f"_key_{index}": key for index, key in enumerate(self._keys)}
        aliased_keys = [F.col(key).alias(name) for name, key in key_by_alias.items()]

        def scan_segment(index: int, segment: _Segment) -> DataFrame:
            found = F.struct(
                F.lit(index).alias("segment"),
                F.struct(*compare_columns).alias("values"),
            ).alias("_found")
            return (
                BucketSpec(self._keys, num_buckets)
                .narrow(self._opened(segment), bucket_ids)
                .where(predicate)
                .select(*aliased_keys, found)
            )

        segment_dfs = [
            scan_segment(*entry)
            for entry in enumerate(self._live_segments())
            if entry[1].buckets == num_buckets
        ]
        latest_df = (
            union_by_name(segment_dfs)
            .groupBy(*key_by_alias)
            .agg(F.max("_found").alias("_found"))
            if segment_dfs[1:]
            else segment_dfs[0]
        )
        return latest_df.withColumnsRenamed(key_by_alias)

    def _layout(self, row_count: int) -> BucketSpec:
        """Return the bucket spec for `row_count` rows, using a power of two so segments share few bucket counts."""
        required_buckets = max(_MIN_BUCKETS, -(-row_count // self._bucket_rows))
        return BucketSpec(
            self._keys, min(1 << (required_buckets - 1).bit_length(), MAX_BUCKETS)
        )

    def _aligned(
        self, df: DataFrame, row_count: int, stored_df: DataFrame, num_buckets: int
    ) -> tuple[DataFrame, DataFrame]:
        """Co-partition both sides of a join. The stored side is shuffled only if `row_count` needs far more buckets."""
        required_spec = self._layout(row_count)
        if required_spec.count > _MAX_BUCKET_LOAD_FACTOR * num_buckets:
            return required_spec.deal(df), required_spec.deal(stored_df)
        return BucketSpec(self._keys, num_buckets).deal(df), stored_df

    def _stamped(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self._load_time_column, F.localtimestamp())

    def _newest_rows(self, segments: Sequence[_Segment]) -> DataFrame:
        if len(segments) == 1:
            return self._opened(segments[0])
        indexed_df = union_by_name(
            self._opened(segment).withColumn("_segment", F.lit(index))
            for index, segment in enumerate(segments)
        )
        return keep_last(indexed_df, self._keys, ["_segment"]).drop("_segment")

    def _limit_segments(self) -> None:
        """Compact the delta segments once the segment limit is exceeded.

        The base segment is included only when the deltas reach a quarter of its size, so that it is rarely rewritten.
        """
        base, *deltas = self._live_segments()
        if len(deltas) < self._max_segments:
            return
        if 4 * _total_rows(deltas) >= base.rows:
            self.compact()
        else:
            self._rewrite(self._newest_rows(deltas), _total_rows(deltas), kept=[base])

    def _rewrite(self, df: DataFrame, row_count: int, kept: Sequence[_Segment]) -> None:
        manifest = self._with_segment(self._layout(row_count).deal(df), row_count)
        self._commit(replace(manifest, segments=[*kept, manifest.segments[-1]]))
        self._opened.cache_clear()

    def _live_segments(self) -> Sequence[_Segment]:
        return self.manifest().segments if self.exists() else []

    def _open(self, segment: _Segment) -> DataFrame:
        path = f"{self._segments.path}/{segment.name}"
        schema = StructType.fromJson(self.manifest().schema)
        return BucketSpec(self._keys, segment.buckets).read(self._spark, path, schema)

    def _check_columns(self, df: DataFrame) -> None:
        if manifest := self.manifest():
            stored_schema = StructType(
                StructType.fromJson(manifest.schema).fields[:-1]
            ).simpleString()
            if df.schema.simpleString() != stored_schema:
                raise ValueError(
                    f"The mart at {self.path} holds {stored_schema}, not {df.schema.simpleString()}"
                )

    def _with_segment(self, bucketed_df: DataFrame, row_count: int) -> Manifest:
        """Write a new segment and return an uncommitted copy of the current manifest that includes it.

        `bucketed_df` must already be partitioned by the bucket spec for `row_count`. An empty segment is discarded
        unless it is the mart's first.
        """
        bucket_spec = self._layout(row_count)
        observation = Observation()
        timestamp_columns = [
            name for name, dtype in bucketed_df.dtypes if dtype == "timestamp_ntz"
        ]
        current = self.manifest() or Manifest(
            0, bucketed_df.schema.jsonValue(), [], 0, dict.fromkeys(timestamp_columns)
        )
        metric_exprs = [
            F.count("*").alias("_rows"),
            *(F.max(name).cast("string").alias(name) for name in timestamp_columns),
        ]
        with self._segments.draft_folder("segment") as folder:
            bucket_spec.write(
                bucketed_df.observe(observation, *metric_exprs), folder.path
            )
            metrics = observation.get
            folder.keep = metrics["_rows"] > 0 or not current.segments
        new_segments = (
            [_Segment(folder.name, metrics["_rows"], bucket_spec.count)]
            if folder.keep
            else []
        )
        watermarks = {
            name: max(filter(None, [current.latest[name], metrics[name]]), default=None)
            for name in timestamp_columns
        }
        return replace(
            current, segments=[*current.segments, *new_segments], latest=watermarks
        )

    def _commit(self, pending_manifest: Manifest) -> None:
        manifest = replace(pending_manifest, number=pending_manifest.number + 1)
        self._manifests.create_file(
            _manifest_name(manifest.number), json.dumps(asdict(manifest))
        )
        self._seen = manifest


def _total_rows(segments: Sequence[_Segment]) -> int:
    return sum(segment.rows for segment in segments)


def _manifest_name(version: int) -> str:
    return f"{version:010d}.json"

"""Exact deduplication of an append-only folder of documents using stateful Structured Streaming."""

import re
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carelake.llm.batch_log import BatchLog
from carelake.llm.frames import stored
from carelake.llm.locators import row_locator, read_texts_by_locator
from carelake.operators.joins import broadcast_if_small, lookup_join
from carelake.runtime import new_scratch_path, session_settings, get_target_parallelism
from carelake.sources.filesystem import Folder
from carelake.streaming.state import ROCKSDB_STATE_CONFIG

# An entry is a row's sort key among its duplicates: batch arrival time, then id with nulls last, then locator.
_ENTRY_SCHEMA = "struct<arrived: timestamp, unnamed: boolean, id: {id_type}, locator: struct<file: string, row: long>>"
_DEDUP_RESULT_SCHEMA = f"digest binary, entry {_ENTRY_SCHEMA}, keeper {_ENTRY_SCHEMA}, colliding_text string"


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space, treating null as an empty string."""
    # The pattern skips single spaces, which are the common case and need no replacement.
    return F.regexp_replace(
        F.coalesce(text, F.lit("")), r"[\x09-\x0D ](?:[\x09-\x0D ]+|(?<! ))", " "
    )


def sha256(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the UTF-8 encoded text."""
    return F.unhex(F.sha2(text, 256))


class DedupStream:
    """Streaming deduplicator that maps each row in `source` to the canonical row with the same normalized text.

    `source` is a Parquet file or an append-only folder of immutable files. State is kept in RocksDB and never expires.
    It stores no text, only the canonical row's id and locator (file and row number) for each digest. A row that matches
    a known digest is compared byte for byte with the canonical row, both fetched by locator, so hash collisions never
    merge distinct texts. From earlier files, a batch reads only the row groups that contain its matches.

    The first row to arrive is canonical. Ties within a batch go to the smallest id, nulls last. Decisions are never
    revised. A null text equals an empty one, and exactly one of several identical rows is kept. State and decisions are
    stored in `folder`, which must be shared by all executors; a restarted stream resumes from it.

    The id type is `id_type` if given. Otherwise it is inferred from the source, or is long if the source is empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        folder: str,
        id_column: str = "doc_id",
        text_column: str = "text",
        digest: Callable[[Column], Column] = sha256,
        id_type: str | None = None,
    ):
        self._spark = spark
        self._source = str(source).rstrip("/")
        self._folder = Folder(spark, folder)
        self._id = id_column
        self._text = text_column
        self._digest = digest
        self._given_id_type = id_type
        self._log = BatchLog(spark, f"{self._folder.path}/verdicts")

    @cached_property
    def _id_type(self) -> str:
        if self._given_id_type or all(
            name[0] in "._" for name in Folder(self._spark, self._source).names()
        ):
            return self._given_id_type or "long"
        return (
            self._spark.read.parquet(self._source)
            .schema[self._id]
            .dataType.simpleString()
        )

    @property
    def _schema(self) -> str:
        return f"`{self._id}` {self._id_type}, `{self._text}` string"

    def start(
        self, poll_seconds: float | None = None, files_per_batch: int | None = None
    ) -> StreamingQuery:
        """Start the streaming query. Without `poll_seconds`, it stops after processing all available data."""
        reader = self._spark.readStream.schema(self._schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The streaming file source rejects a single file path but accepts a glob that matches only that file.
        source_df = reader.parquet(re.sub(r"\w$", r"[\g<0>]", self._source))
        arrival_time = F.current_timestamp().alias("arrived")
        id_is_null = F.isnull(self._id).alias("unnamed")
        entry = F.struct(
            arrival_time,
            id_is_null,
            F.col(self._id).alias("id"),
            row_locator(source_df),
        )
        new_rows = source_df.select(
            self._digest(normalize_whitespace(F.col(self._text))).alias("digest"),
            entry.alias("entry"),
        )

        # Both union branches reuse this evenly distributed shuffle, so each text is hashed once. Partial aggregation
        # in each task prevents skew from hot digests.
        new_rows = new_rows.repartition(get_target_parallelism(self._spark), "entry")
        canonical_rows = new_rows.groupBy("digest").agg(F.min("entry").alias("entry"))
        updates = new_rows.withColumn("is_state", F.lit(False)).union(
            canonical_rows.withColumn("is_state", F.lit(True))
        )

        trigger = (
            {"processingTime": f"{poll_seconds} seconds"}
            if poll_seconds
            else {"availableNow": True}
        )
        writer = (
            updates.writeStream.outputMode("update")
            .foreachBatch(self._decide)
            .trigger(**trigger)
        )
        with session_settings(self._spark, ROCKSDB_STATE_CONFIG):
            return writer.start(checkpointLocation=f"{self._folder.path}/checkpoint")

    def catch_up(self, files_per_batch: int | None = None) -> "DedupStream":
        """Process all rows currently in the source and wait for completion."""
        self.start(files_per_batch=files_per_batch).awaitTermination()
        return self

    def decisions(self) -> DataFrame:
        """Return each processed row's id, `keep_id`, current `group_size`, `kept` flag and hex-encoded `digest`."""
        results = self._verdicts().select(
            F.col("entry.id"),
            F.col("keeper.id").alias("keep_id"),
            F.col("keeper.locator"),
            (F.col("entry.locator") == F.col("keeper.locator")).alias("kept"),
            "digest",
        )
        duplicate_counts = results.where(~F.col("kept")).groupBy("locator").count()
        return lookup_join(results, duplicate_counts, ["locator"]).select(
            F.col("id").alias(self._id),
            "keep_id",
            (F.zeroifnull("count") + 1).alias("group_size"),
            "kept",
            F.lower(F.hex("digest")).alias("digest"),
        )

    def kept_rows(self) -> DataFrame:
        """Return the deduplicated source rows with all their columns."""
        # A bitmap with 64 rows per word keeps the lookup table small enough to broadcast for a much larger source.
        row_index = F.col("locator.row")
        word_key = F.struct(
            "locator.file", F.shiftright(row_index, 6).alias("number")
        ).alias("word")
        row_bit = F.call_function(
            "shiftleft", F.lit(1).cast("long"), (row_index % 64).cast("int")
        )
        kept_locators = (
            self._verdicts()
            .where(F.col("entry.locator") == F.col("keeper.locator"))
            .select("entry.locator")
        )
        bitmasks = kept_locators.groupBy(word_key).agg(F.bit_or(row_bit).alias("mask"))
        source = self._spark.read.parquet(self._source)
        with_locators = source.select(
            F.struct("*").alias("columns"), row_locator(source)
        )
        keyed = with_locators.select("columns", word_key, row_bit.alias("bit"))
        joined = lookup_join(keyed, broadcast_if_small(bitmasks), ["word"], "inner")
        return joined.where(F.col("mask").bitwiseAND(F.col("bit")) != 0).select(
            "columns.*"
        )

    def unused_folders(self) -> list[str]:
        """List result folders superseded by compaction. They can be deleted once no job reads or writes them."""
        return self._log.unused_folders()

    def _verdicts(self) -> DataFrame:
        return self._log.read(_DEDUP_RESULT_SCHEMA.format(id_type=self._id_type))

    def _decide(self, updates: DataFrame, batch_id: int) -> None:
        """Append one micro-batch's deduplication results to the log. Idempotent when a batch is replayed."""
        with self._folder.draft_folder("working") as staging:
            # Consuming the updates exactly once is what advances the state store, so a replay must do it too.
            updates.write.parquet(f"{staging.path}/updates")
            if self._log.contains(batch_id):
                return
            updates = self._spark.read.schema(updates.schema).parquet(
                f"{staging.path}/updates"
            )
            state = updates.where("is_state").select(
                "digest", F.col("entry").alias("keeper")
            )
            new_rows = updates.where(~F.col("is_state")).select("digest", "entry")
            matched = stored(
                lookup_join(new_rows, state, ["digest"], "inner"),
                "matched",
                staging.path,
            )
            self._log.append(self._verified(matched, staging.path), batch_id)

    def _verified(self, matched: DataFrame, staging_path: str) -> DataFrame:
        """Verify digest matches by comparing texts, and assign hash collisions to their own canonical rows."""
        candidates = matched.where(F.col("entry.locator") != F.col("keeper.locator"))
        locators = candidates.select(
            F.explode(F.array("entry.locator", "keeper.locator")).alias("locator")
        ).distinct()
        texts = read_texts_by_locator(
            stored(locators, "wanted", staging_path), self._source, self._text
        )
        texts = stored(
            texts.withColumn("text", normalize_whitespace(F.col("text"))),
            "texts",
            staging_path,
        )
        for side in ("entry", "keeper"):
            side_texts = texts.withColumnRenamed("text", f"{side}_text")
            candidates = lookup_join(
                candidates.withColumn("locator", F.col(side)["locator"]),
                side_texts,
                ["locator"],
            ).drop("locator")
        missing_text_error = F.raise_error(
            F.lit(f"A file of {self._source} has changed or gone since it was read")
        )
        mismatches = candidates.where(
            F.coalesce(F.col("entry_text") != F.col("keeper_text"), missing_text_error)
        )
        mismatches = mismatches.select(
            "digest", "entry", F.col("entry_text").alias("colliding_text")
        )
        collisions = stored(mismatches, "collisions", staging_path)

        confirmed = matched.withColumn("colliding_text", F.lit(None).cast("string"))
        if collisions.isEmpty():
            return confirmed
        prior_collisions = (
            self._verdicts()
            .where(F.col("colliding_text").isNotNull())
            .select(*collisions.columns)
        )
        canonical_rows = (
            collisions.union(prior_collisions)
            .groupBy("colliding_text")
            .agg(F.min("entry").alias("keeper"))
        )
        resolved = lookup_join(collisions, canonical_rows, ["colliding_text"])
        return confirmed.join(
            collisions.select("entry"), "entry", "left_anti"
        ).unionByName(resolved)


def drop_exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Deduplicate documents by normalized text, keeping the row with the smallest id unchanged.

    The input is written to the shared scratch folder and processed by a dedicated `DedupStream`.
    """
    folder = new_scratch_path(docs.sparkSession, "exact-dedup")
    docs.write.parquet(f"{folder}/landing", compression="zstd")
    return (
        DedupStream(
            docs.sparkSession, f"{folder}/landing", folder, id_column, text_column
        )
        .catch_up()
        .kept_rows()
    )

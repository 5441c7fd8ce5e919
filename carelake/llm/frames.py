"""DataFrame helpers shared by the corpus operators."""

import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carelake.llm.words import BLOCK_BYTES, iter_bounded_slices, iter_text_blocks
from carelake.operators.ordering import add_running_totals
from carelake.runtime import new_scratch_path

Values = pa.Array | np.ndarray | list


def sanitize_text(column: str) -> Column:
    """Cast the column to a decodable string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def stored(df: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Materialize `df` as a new Parquet table in `folder` (default: the shared scratch folder) and read it back.

    This truncates the lineage, survives executor loss and enables column pruning in later steps.
    """
    spark = df.sparkSession
    path = f"{folder}/{name}" if folder else new_scratch_path(spark, name)
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def temp_column_name() -> str:
    """Return a unique temporary column name that does not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(
    df: DataFrame, struct: Column, names: Sequence[str]
) -> DataFrame:
    """Add the named fields of a struct as columns, replacing any of the same name."""
    temp_col = temp_column_name()
    return (
        df.withColumn(temp_col, struct)
        .withColumns({name: F.col(temp_col)[name] for name in names})
        .drop(temp_col)
    )


def map_text_blocks(
    df: DataFrame,
    text_column: str,
    func: Callable[[pa.Array], Sequence[Values]],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns in `schema` by applying `func` to blocks of whole texts. Does not shuffle."""
    struct_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(struct_type))

    def process_block(texts: pa.Array) -> pa.Array:
        columns = [
            (
                values.cast(field.type)
                if isinstance(values, pa.Array)
                else pa.array(values, field.type)
            )
            for values, field in zip(func(texts), fields, strict=True)
        ]
        return pa.StructArray.from_arrays(columns, fields=fields)

    @F.arrow_udf(struct_type)
    def process_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [process_block(block) for block in iter_text_blocks(texts, block_bytes)]
        )

    # Mark the UDF nondeterministic, or Spark would inline it into any filter on its output and evaluate it twice.
    return with_struct_fields(
        df,
        process_texts.asNondeterministic()(sanitize_text(text_column)),
        struct_type.names,
    )


def apply_per_group(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str | StructType,
) -> DataFrame:
    """Apply `func` to each group as an Arrow table. The caller must ensure that group sizes are bounded."""

    def process_group(group: pa.Table) -> pa.Table:
        return func(group)

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def group_start_mask(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Return a mask marking the first row and each row whose keys differ from the previous row's. Keys must be non-null."""
    is_start = np.arange(len(table)) == 0
    for values in (table[key].to_numpy() for key in keys):
        is_start[1:] |= values[1:] != values[:-1]
    return is_start


def iter_group_batches(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], bundle_rows: int
) -> Iterator[pa.Table]:
    """Rebatch rows sorted by `keys` into tables of up to `bundle_rows` rows without splitting a group.

    A group larger than `bundle_rows` is yielded as its own table.
    """
    pending = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*pending, batch])
        starts = np.flatnonzero(group_start_mask(table, keys))
        for chunk in iter_bounded_slices(np.diff(starts), bundle_rows):
            yield table[starts[chunk.start] : starts[chunk.stop]]
        pending = table[starts[-1] :].to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def apply_per_group_batch(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
    bundle_rows: int = 256,
) -> DataFrame:
    """Like `apply_per_group`, but pass `func` batches of whole groups to amortize call overhead for small groups."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for group_batch in iter_group_batches(batches, keys, bundle_rows):
            yield from func(group_batch).to_batches()

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, schema)
    )


def sum_over_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum all matrices that `func` yields for the partitions of `df`.

    Each task computes a partial sum. These are aggregated by matrix row, so only the total is collected to the driver.
    """
    sum_cols = [f"sum_{i}" for i in range(shape[1])]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(func(batches), np.zeros(shape))
        nonzero_rows = np.flatnonzero(total.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *np.ascontiguousarray(total[nonzero_rows].T)],
            ["row", *sum_cols],
        )

    partial_sums = df.mapInArrow(
        sum_partition, ", ".join(["row long", *(f"{name} double" for name in sum_cols)])
    )
    sums = (
        partial_sums.groupBy("row")
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .toArrow()
    )
    result = np.zeros(shape)
    result[sums["row"].to_numpy()] = np.column_stack(
        [sums[name].to_numpy() for name in sum_cols]
    )
    return result


def top_k_by_count(
    counts: DataFrame, item_column: str, k: int, group_column: str | None = None
) -> pa.Table:
    """Return the top `k` rows by `count`, overall or per value of a low-cardinality `group_column`.

    Ties are broken by ascending `item_column`. A log-scale histogram of the counts, with bins 4% wide, filters out most
    rows. The rest are ranked across range partitions, so no single task ranks all candidates, however many tie.
    """
    keyed = counts.withColumn(
        "_part", F.col(group_column) if group_column else F.lit(0)
    )
    count_bin = F.floor(16 * F.log2("count"))
    num_candidates, min_bins = Counter(), {}
    for group, bin_id, num_rows in sorted(
        keyed.groupBy("_part", count_bin).agg(F.count("*")).collect(), reverse=True
    ):
        if num_candidates[group] < k:
            num_candidates[group], min_bins[group] = (
                num_candidates[group] + num_rows,
                bin_id,
            )
    cutoffs = F.create_map(*map(F.lit, chain(*min_bins.items())))
    top = keyed.where(
        count_bin >= F.try_element_at(cutoffs, F.col("_part"))
        if min_bins
        else F.lit(False)
    )
    if max(num_candidates.values(), default=0) > k:
        ranked = add_running_totals(
            top.withColumn("rows", F.lit(1)),
            ["_part"],
            [F.desc("count"), item_column],
            ["rows"],
        )
        top = ranked.where(F.col("running_rows") <= k)
    return top.select(*counts.columns).toArrow()


def deterministic_uniform(*columns: Column, seed: int) -> Column:
    """Hash the columns to a uniform value in the open interval (0, 1) that is stable across retries and file layouts."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 12) + 0.5) / 2**52

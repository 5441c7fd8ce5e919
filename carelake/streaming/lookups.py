"""Stream-stream key lookups against an append-only table that is read only once."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from carelake.runtime import register_pickle_by_value


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.column_names, use_threads=False
        ).aggregate([]).to_batches()


def lookup_rows_by_keys(lookup_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of a streamed table that match each micro-batch's keys, joining on all columns of `keys_df`.

    The join state holds the table's rows and all keys requested so far, so a batch probes only its own keys. A row may
    be emitted more than once. A row that arrives after its key was requested is emitted on arrival.

    Stream-stream joins cannot split a hot key, and a streaming `distinct` would allow only one lookup per key for the
    life of the query. Each task therefore deduplicates keys within each Arrow batch of a few thousand rows.
    """
    return (
        keys_df.dropna()
        .mapInArrow(_deduplicate_batches, keys_df.schema.toNullable())
        .join(lookup_df, keys_df.columns)
    )


register_pickle_by_value(__name__)

"""Row hashing and deterministic pseudo-random numbers."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, TimestampNTZType

from carelake.functions.columns import ColumnOrName

UNIT_SEPARATOR = "\x1f"
_MICROSECOND_TEXT_LENGTH = len("yyyy-MM-dd HH:mm:ss.SSSSSS")
_MANTISSA_BITS = 53


def _to_canonical_string(field: StructField) -> Column:
    text = F.col(field.name).cast("string")
    if isinstance(field.dataType, TimestampNTZType):
        text = F.when(
            text.contains("."), F.rpad(text, _MICROSECOND_TEXT_LENGTH, "0")
        ).otherwise(text)
    return F.coalesce(text, F.lit(""))


def row_hash(fields: Iterable[StructField], separator: str = UNIT_SEPARATOR) -> Column:
    """Return the SHA-256 hex digest of the fields, cast to strings and concatenated in the given order.

    Nulls are encoded as '', and fractional seconds are padded to six digits. The separator prevents collisions
    such as ('ab', 'c') and ('a', 'bc').
    """
    return F.sha2(F.concat_ws(separator, *map(_to_canonical_string, fields)), 256)


def deterministic_uniform(seed: int, salt: str, *key_cols: ColumnOrName) -> Column:
    """Return a uniform pseudo-random number in [0, 1) derived from a hash of the row's key columns.

    Unlike `rand`, the result is stable across repartitioning and task retries. Different salts give independent
    values, so a single seed can be reused throughout a job.
    """
    hash_value = F.xxhash64(F.lit(seed), F.lit(salt), *key_cols)
    return F.shiftrightunsigned(hash_value, 64 - _MANTISSA_BITS) / float(
        2**_MANTISSA_BITS
    )

"""Change data capture (CDC) messages: JSON objects of the form {"table": name, "data": new row}."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType, TimestampNTZType

from carelake.functions.dates import parse_iso_date, iso_date_time

APPLICABLE = "applicable"
OTHER_TABLE = "other_table"
MALFORMED = "malformed"

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def encode_change(table: str, columns: Sequence[str]) -> Column:
    """Serialize a row of `table` as a change message. Nulls are included so that they overwrite existing values."""
    return F.to_json(
        F.struct(F.lit(table).alias("table"), F.struct(*columns).alias("data")),
        _JSON_OPTIONS,
    )


def publish_changes(
    df: DataFrame, table: str, key_column: str, feed_path: str, seq: int
) -> None:
    """Append one message per row to a change feed directory, all with commit sequence number `seq`."""
    payload = encode_change(
        table, [column for column in df.columns if column != "site_id"]
    )
    messages = df.select(
        F.lit(seq).cast("bigint").alias("seq"),
        key_column,
        "site_id",
        payload.alias("payload"),
    )
    messages.write.parquet(feed_path, mode="append")


def _extract_field(data: Column, field: StructField) -> Column:
    text = data[field.name].try_cast("string")
    if isinstance(field.dataType, TimestampNTZType):
        return iso_date_time(text)
    if isinstance(field.dataType, DateType):
        return parse_iso_date(text)
    return text.try_cast(field.dataType)


def _is_variant_string(value: Column) -> Column:
    return F.schema_of_variant(value).eqNullSafe("STRING")


def _is_single_json_value(text: Column) -> Column:
    """Check that `text` is exactly one JSON value, with no trailing content.

    The parser stops after the first value, so wrap the text in an array and check that a sentinel is parsed as the
    second element. The sentinel is the text's own hash, which the text cannot forge.
    """
    sentinel = F.sha2(text, 256)
    elements = F.from_json(
        F.concat(F.lit("["), text, F.lit(', "'), sentinel, F.lit('"]')),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    return F.get(elements, 1) == sentinel


def decode_changes(
    messages: DataFrame, table: str, schema: str, key_column: str
) -> DataFrame:
    """Parse each message's `payload`, replacing it with the new row's columns and an `outcome` column.

    A message is `APPLICABLE` if it is well-formed JSON, matches `table` exactly and has a string `key_column` in its
    data. It is `OTHER_TABLE` if it names another table, and `MALFORMED` otherwise. Missing or unparseable fields are
    null, and the last value wins for duplicate fields.
    """
    row_schema = StructType.fromDDL(schema)
    envelope_schema = f"`table` variant, data struct<{', '.join(f'`{name}` variant' for name in row_schema.names)}>"
    payload = F.col("payload")
    message = F.col("_message")
    parsed = messages.withColumn(
        "_message",
        F.when(_is_single_json_value(payload), F.from_json(payload, envelope_schema)),
    )
    outcome = (
        F.when(~_is_variant_string(message["table"]), MALFORMED)
        .when(message["table"].cast("string") != table, OTHER_TABLE)
        .when(_is_variant_string(message["data"][key_column]), APPLICABLE)
        .otherwise(MALFORMED)
    )
    fields = [
        _extract_field(message["data"], field).alias(field.name) for field in row_schema
    ]
    return parsed.select(
        *(name for name in messages.columns if name != "payload"),
        *fields,
        outcome.alias("outcome"),
    )

"""Column expressions for parsing the USE, CREATE TABLE and INSERT statements of a MySQL dump."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_IDENTIFIER_PATTERN = r"`(?:[^`]++|``)++`"
_STRING_LITERAL_PATTERN = r"'(?:[^'\\]++|\\.|'')*+'"
_INSERT_PATTERN = rf"^(?:INSERT(?: IGNORE)?|REPLACE) INTO ({_IDENTIFIER_PATTERN})\s*+(\((?:{_IDENTIFIER_PATTERN}|[,\s])*+\))?\s*+VALUES"

# Backslash escape codes and the characters they represent.
_ESCAPES = {"0": "\0", "b": "\b", "n": "\n", "r": "\r", "t": "\t", "Z": "\x1a"}

# Maps MySQL column type patterns to Spark types. The first match wins; unmatched types default to string.
_MYSQL_TO_SPARK_TYPES = {
    r"bigint\b.*unsigned": "decimal(20,0)",
    r"bigint\b|int(eger)?\b.*unsigned": "bigint",
    r"(tiny|small|medium)?int(eger)?\b|year\b|bool": "int",
    r"double|float|real": "double",
    r"datetime|timestamp": "timestamp_ntz",
    r"date": "date",
}


def is_insert(line: Column) -> Column:
    return line.rlike("^(?:INSERT|REPLACE) ")


def is_ddl(line: Column) -> Column:
    """Return whether a line is a USE statement or could be part of a CREATE TABLE statement."""
    return line.rlike(
        r"^(?:USE `|CREATE TABLE |\s*+(?:[`)]|PRIMARY |UNIQUE |KEY |CONSTRAINT |FOREIGN ))"
    )


def _unquote_identifier(name: Column) -> Column:
    return F.replace(F.substring(name, 2, F.length(name) - 2), F.lit("``"), F.lit("`"))


def first_name(statement: Column) -> Column:
    """Extract the first backtick-quoted identifier: the database of a USE, or the table of a CREATE TABLE or INSERT."""
    return _unquote_identifier(F.regexp_substr(statement, F.lit(_IDENTIFIER_PATTERN)))


def _to_spark_type(mysql_type: Column) -> Column:
    precision_scale = F.regexp_extract(
        mysql_type, r"^(?:decimal|numeric)\s*(\((?:[12]?\d|3[0-8])(?:,\s*\d+)?\))", 1
    )
    matches = [
        F.when(mysql_type.rlike(f"^(?:{pattern})"), spark_type)
        for pattern, spark_type in _MYSQL_TO_SPARK_TYPES.items()
    ]
    return F.coalesce(
        F.when(precision_scale != "", F.concat(F.lit("decimal"), precision_scale)),
        *matches,
        F.lit("string"),
    )


def parse_column_definitions(create_table: Column) -> Column:
    """Extract the `name` and Spark `type` of each column from a complete CREATE TABLE statement."""
    definition_pattern = rf"(?i)[(,]\s*+({_IDENTIFIER_PATTERN}\s++(?!asc\b|desc\b)\w++(?:\s*+\([^)]*+\))?(?:\s++unsigned)?)"

    def parse_definition(definition: Column) -> Column:
        spark_type = _to_spark_type(
            F.lower(F.regexp_replace(definition, rf"^{_IDENTIFIER_PATTERN}\s++", ""))
        )
        return F.struct(first_name(definition).alias("name"), spark_type.alias("type"))

    without_literals = F.regexp_replace(
        create_table, f"(?s)({_IDENTIFIER_PATTERN})|{_STRING_LITERAL_PATTERN}", "$1"
    )
    return F.transform(
        F.regexp_extract_all(without_literals, F.lit(definition_pattern), 1),
        parse_definition,
    )


def parse_insert_columns(insert: Column) -> Column:
    """Extract an INSERT's column list, or an empty array if it has none and so targets all columns."""
    return F.transform(
        F.regexp_extract_all(
            F.regexp_extract(insert, _INSERT_PATTERN, 2), F.lit(_IDENTIFIER_PATTERN), 0
        ),
        _unquote_identifier,
    )


def parse_insert_rows(insert: Column) -> Column:
    """Extract the text inside each VALUES tuple of an INSERT, or null if the statement is truncated or malformed."""
    row_pattern = rf"\s*+\(((?:{_STRING_LITERAL_PATTERN}|[^()']++)*+)\)\s*+"
    rows = F.regexp_extract_all(
        F.regexp_replace(insert, _INSERT_PATTERN, ""), F.lit(f"(?s){row_pattern}"), 1
    )
    return F.when(
        insert.rlike(rf"(?s){_INSERT_PATTERN}(?:{row_pattern},)*+{row_pattern};\s*+\z"),
        rows,
    )


def _unescape_string(text: Column) -> Column:
    def unescape_segment(segment: Column) -> Column:
        for escape_code, character in _ESCAPES.items():
            segment = F.replace(segment, F.lit(f"\\{escape_code}"), F.lit(character))
        return F.regexp_replace(segment, r"(?s)\\([^%_])|'(')", "$1$2")

    unescaped = F.array_join(
        F.transform(F.split(text, r"\\\\"), unescape_segment), "\\"
    )
    return F.when(text.contains("\\") | text.contains("'"), unescaped).otherwise(text)


def parse_row_values(row: Column) -> Column:
    """Split a row from `parse_insert_rows` into string values. Unquoted NULL becomes null; 'NULL' stays a string."""

    def parse_literal(literal: Column) -> Column:
        quote_pos = F.instr(literal, "'")
        text = _unescape_string(
            F.substring(literal, quote_pos + 1, F.length(literal) - quote_pos - 1)
        )
        return F.when(quote_pos > 0, text).when(~literal.isin("NULL", "null"), literal)

    return F.transform(
        F.regexp_extract_all(
            row, F.lit(rf"(?s)(?:\w++ ?)?{_STRING_LITERAL_PATTERN}|[^,\s]++"), 0
        ),
        parse_literal,
    )


def is_castable(value: Column, data_type: Column) -> Column:
    """Return whether a value can be cast to its declared type. MySQL's zero date is accepted and casts to null."""
    cast_types = {name: name for name in _MYSQL_TO_SPARK_TYPES.values()} | {
        "decimal": "double"
    }
    cast_checks = [
        F.when(data_type.startswith(name), value.try_cast(cast_type).isNotNull())
        for name, cast_type in cast_types.items()
    ]
    return (
        value.isNull()
        | (data_type == "string")
        | value.startswith("0000-00-00")
        | F.coalesce(*cast_checks)
    )

"""Date parsing, repair and comparison. Unparseable input returns null instead of raising an error."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from carelake.functions.columns import ColumnOrName, as_column, once

_ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_ISO_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?"
_ISO_OFFSET_PATTERN = r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)"
_YEAR_LAST_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[^/]*\z"
_YEAR_FIRST_PATTERN = r"^([^-/]*)-(0?[0-9]|1[0-2])-([0-9]{1,2})\z"

# Fallbacks for incomplete or invalid years. The second applies to incomplete years that start with "20".
_FALLBACK_YEAR = 1980
_FALLBACK_YEAR_2000S = 2000


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal that is independent of the session and system time zones."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def parse_date_prefix(text: ColumnOrName) -> Column:
    """Parse the yyyy-MM-dd prefix of the text as a local date, ignoring any UTC offset."""
    text = as_column(text)
    return F.when(
        text.rlike(f"^{_ISO_DATE_PATTERN}"), F.substring(text, 1, 10).try_cast("date")
    )


def leading_date_iso_or_us(text: ColumnOrName) -> Column:
    """Parse a date prefix like `parse_date_prefix`, also accepting MM/dd/yyyy."""
    return parse_date_prefix(
        F.regexp_replace(text, r"^([0-9]{2})/([0-9]{2})/([0-9]{4})", "$3-$1-$2")
    )


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse the text as a date if the entire string matches yyyy-MM-dd."""
    return F.regexp_extract(text, rf"^{_ISO_DATE_PATTERN}\z", 0).try_cast("date")


def iso_date_time(text: ColumnOrName) -> Column:
    """Parse the text as a local timestamp if the entire string is an ISO 8601 datetime, ignoring any UTC offset."""
    return F.regexp_extract(
        text,
        rf"^({_ISO_DATE_PATTERN}[T ]{_ISO_TIME_PATTERN}){_ISO_OFFSET_PATTERN}?\z",
        1,
    ).try_cast("timestamp_ntz")


def age_in_years(birthdate: ColumnOrName, as_of: ColumnOrName) -> Column:
    """Return the age at `as_of`, truncated towards zero. A 29 February birthday falls on 1 March in non-leap years."""
    return F.timestamp_diff(
        "YEAR", as_column(birthdate).cast("timestamp_ntz"), as_column(as_of)
    ).cast("int")


def _normalize_year_digits(raw_year: Column) -> Column:
    length = F.length(raw_year)
    padded = F.rpad(raw_year, 4, "0")
    rotated_left = F.concat(F.substring(padded, 2, 3), F.substring(padded, 1, 1))
    return (
        F.when((length < 4) & raw_year.startswith("20"), _FALLBACK_YEAR_2000S)
        .when((length < 4) & raw_year.startswith("19"), _FALLBACK_YEAR)
        .when((length < 2) | ~padded.rlike("^[0-9]{4}"), _FALLBACK_YEAR)
        .when(length == 2, raw_year.try_cast("int"))
        .when(F.substring(raw_year, 1, 1).isin("1", "2"), padded.try_cast("int"))
        .otherwise(rotated_left.try_cast("int"))
    )


def repair_year(raw_year: ColumnOrName, current_year: int) -> Column:
    """Correct a mistyped year to the most likely value between 1900 and `current_year`.

    The text is truncated or padded to four digits, and a misplaced first digit is moved to the end ('0198' becomes
    1980). Years in the 1900s are then kept as is. Any other year keeps its last two digits and is assigned the latest
    century that does not put it in the future, so '85' and '2085' both become 1985.
    """

    def resolve_century(year: Column) -> Column:
        is_1900s = year.between(1900, 1999) | (year % 100 > current_year % 100)
        return F.when(is_1900s, 1900).otherwise(2000) + year % 100

    return once(_normalize_year_digits(as_column(raw_year)), resolve_century)


def repair_date(raw_date: ColumnOrName, current_year: int) -> Column:
    """Parse a manually entered D/M/Y or Y-M-D date and repair its year. Falls back to M/D/Y if the month exceeds 12."""

    def build_date_string(parts: Column) -> Column:
        first, second, year = (F.get(parts, index) for index in range(3))
        day_first = F.concat_ws("-", second, first)
        month_first = F.concat_ws("-", first, second)
        month_and_day = F.when(second.try_cast("int") <= 12, day_first).otherwise(
            month_first
        )
        return F.when(
            year.isNotNull(),
            F.concat_ws("-", repair_year(year, current_year), month_and_day),
        )

    year_last = F.regexp_extract(
        F.regexp_replace(raw_date, _YEAR_FIRST_PATTERN, "$3/$2/$1"),
        _YEAR_LAST_PATTERN,
        0,
    )
    repaired = once(F.split(year_last, "/"), build_date_string).try_cast("date")
    # Fast path: most dates need no repair, and checking for that is cheap.
    return F.when(
        F.year(parse_iso_date(raw_date)).between(1900, current_year),
        parse_iso_date(raw_date),
    ).otherwise(repaired)

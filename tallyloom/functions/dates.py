"""Parse month-day-year strings and derive calendar keys.

Strings are rearranged into ISO format and cast. This is faster than parsing with a format
pattern and avoids depending on the session's time zone or parser policy.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# In the warehouse, two-digit years at or above this value are parsed as 19xx.
CENTURY_PIVOT = "69"


def matches_date_pattern(text: Column) -> Column:
    """Check for three hyphen-separated two-digit groups, without validating the date itself."""
    return text.rlike(r"\A[0-9]{2}-[0-9]{2}-[0-9]{2}\z")


def parse_date(text: Column) -> Column:
    """Parse strict `MM-dd-yy` as a date from 2000 to 2099. Return null for anything else."""
    return F.when(
        matches_date_pattern(text), _parse_date_with_century(text, F.lit("20"))
    )


def parse_warehouse_date(text: Column) -> Column:
    """Parse `M-d-yy` as a `timestamp_ntz` at midnight, in the years 1969 to 2068."""
    century = F.when(F.substring(text, -2, 2) >= CENTURY_PIVOT, "19").otherwise("20")
    parsed = F.when(
        text.rlike(r"\A[0-9]{1,2}-[0-9]{1,2}-[0-9]{2}\z"),
        _parse_date_with_century(text, century),
    )
    return parsed.cast("timestamp_ntz")


def date_literal(value: date) -> Column:
    """Build a date literal from an ISO string to avoid Python-to-JVM time zone shifts."""
    return F.lit(value.isoformat()).cast("date")


def month_label(date_col: Column) -> Column:
    """Format a date as `yyyy-MM`."""
    return F.substring(date_col.cast("string"), 1, 7)


def ledger_month_label(date_col: Column) -> Column:
    """Format a date as an export ledger month label, such as `Jun-21`."""
    return F.concat(
        F.monthname(date_col), F.lit("-"), F.substring(date_col.cast("string"), 3, 2)
    )


def month_start(date_col: Column) -> Column:
    """Truncate a date, `timestamp_ntz` or `yyyy-MM` label to the first day of the month."""
    return F.trunc(date_col.try_cast("date"), "month")


def month_index(date_col: Column) -> Column:
    """Return an integer index that increases by one each calendar month."""
    return F.year(date_col) * 12 + F.month(date_col)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )


def hour_start(timestamp: Column) -> Column:
    """Truncate to the UTC hour, even if the session time zone has a fractional-hour offset."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))


def _parse_date_with_century(text: Column, century: Column) -> Column:
    year = F.substring(text, -2, 2)
    month_and_day = F.substring_index(text, "-", 2)
    return F.concat(century, year, F.lit("-"), month_and_day).try_cast("date")

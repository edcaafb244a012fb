"""Row filters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.errors import InputError
from tallyloom.functions.rowwise import all_not_null
from tallyloom.functions.text import UNKNOWN, is_pattern, matches_pattern
from tallyloom.operators.columns import column, prevent_filter_pushdown


def drop_missing(df: DataFrame, *cols: str) -> DataFrame:
    """Drop rows with a null in any of `cols`. Unlike `dropna`, this is pushed down to the scan."""
    return df.filter(all_not_null(map(column, cols)))


def drop_unparsed(df: DataFrame, *cols: str) -> DataFrame:
    """Drop rows with a null in any of the parsed `cols`, without parsing each value twice."""
    for col_name in cols:
        df = drop_missing(prevent_filter_pushdown(df, col_name), col_name)
    return df


def exclude_value(df: DataFrame, col_name: str, value: str = UNKNOWN) -> DataFrame:
    """Drop rows where the column is null or equals the placeholder `value`."""
    return df.filter(column(col_name) != value)


def search(df: DataFrame, col_name: str, pattern: str | None) -> DataFrame:
    """Keep rows whose column contains a match of a Java regular expression, in any case.

    Null never matches, but an empty pattern keeps every row. An invalid pattern is refused at
    once rather than in some task later on.
    """
    if not df.sparkSession.range(1).select(is_pattern(F.lit(pattern))).first()[0]:
        raise InputError(f"Not a regular expression: {pattern!r}")
    return df.filter(matches_pattern(column(col_name), pattern))

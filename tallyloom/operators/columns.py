"""Resolve, validate, rename and convert columns whose names come from hand-edited files."""

import string
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.errors import InputError

_SEPARATORS = str.maketrans(" -", "__")


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in `select` or `agg`."""
    return [expression.alias(name) for name, expression in columns.items()]


def normalize_name(header: str) -> str:
    """Trim and lowercase a header, replacing spaces and hyphens with underscores."""
    return header.strip(string.whitespace).lower().translate(_SEPARATORS)


def check_header_collisions(headers: Iterable[str]) -> None:
    """Raise `InputError` if two headers normalize to the same name."""
    counts = Counter(map(normalize_name, headers))
    duplicates = sorted(name for name, count in counts.items() if count > 1)
    if duplicates:
        raise InputError(f"Clashing column names: {', '.join(duplicates)}")


def require_columns(df: DataFrame, cols: Iterable[str]) -> None:
    """Raise `InputError` if any of `cols` is missing, comparing normalized names."""
    available = set(map(normalize_name, df.columns))
    missing = [name for name in cols if normalize_name(name) not in available]
    if missing:
        raise InputError(f"Missing columns: {', '.join(missing)}")


def normalize_headers(df: DataFrame) -> DataFrame:
    """Normalize all column names."""
    check_header_collisions(df.columns)
    return df.toDF(*map(normalize_name, df.columns))


def select_and_rename(df: DataFrame, column_map: Mapping[str, str]) -> DataFrame:
    """Select and rename columns from a target-to-source map, matching on normalized names."""
    require_columns(df, column_map.values())
    projection = {
        name: column(normalize_name(source)) for name, source in column_map.items()
    }
    return normalize_headers(df).select(*alias_columns(projection))


def convert_columns(
    df: DataFrame,
    cols: Collection[str],
    convert: Callable[[Column], Column],
    first: Sequence[str] = (),
) -> DataFrame:
    """Apply `convert` to any `cols` present and move `first` to the front, keeping all columns."""
    ordered_cols = [*first, *(name for name in df.columns if name not in first)]
    return df.select(
        *[
            convert(column(name)).alias(name) if name in cols else column(name)
            for name in ordered_cols
        ]
    )


def prevent_filter_pushdown(df: DataFrame, name: str) -> DataFrame:
    """Prevent downstream filters from re-evaluating an expensive column.

    The optimizer pushes filters below projections by inlining the projected expressions.
    A generator blocks this pushdown, even if it yields a single row.
    """
    return df.withColumn(name, F.explode(F.array(column(name))))


def cast_to_double(df: DataFrame, *cols: str) -> DataFrame:
    """Cast exact sums to double for presentation. Use only after all arithmetic and comparisons."""
    return df.withColumns({name: column(name).cast("double") for name in cols})

"""Row-wise aggregations across columns. Nulls are skipped."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_max(columns: Iterable[str]) -> Column:
    """Return the maximum across the columns, or null if all are null."""
    return F.greatest(*columns)


def row_min(columns: Iterable[str]) -> Column:
    """Return the minimum across the columns, or null if all are null."""
    return F.least(*columns)


def row_range(columns: Iterable[str]) -> Column:
    """Return the maximum minus the minimum across the columns."""
    return row_max(columns) - row_min(columns)


def row_argmax(labels: Mapping[str, str]) -> Column:
    """Return the label of the first column with the maximum value."""
    return _label_for_value(row_max(labels), labels)


def row_argmin(labels: Mapping[str, str]) -> Column:
    """Return the label of the first column with the minimum value."""
    return _label_for_value(row_min(labels), labels)


def row_sum(columns: Iterable[str]) -> Column:
    """Sum integer columns as a bigint. Return 0 if all are null."""
    return reduce(
        operator.add, [F.zeroifnull(column).cast("bigint") for column in columns]
    )


def row_count(columns: Iterable[str]) -> Column:
    """Count the non-null values across the columns."""
    return reduce(operator.add, [F.isnotnull(column).cast("int") for column in columns])


def all_not_null(columns: Iterable[str | Column]) -> Column:
    """Check whether all of the columns are non-null."""
    return reduce(operator.and_, map(F.isnotnull, columns))


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none is true."""
    return F.coalesce(
        *[F.when(condition, label) for label, condition in conditions.items()]
    )


def _label_for_value(value: Column, labels: Mapping[str, str]) -> Column:
    position = F.array_position(F.array(*labels), value).cast("int")
    return F.get(F.lit(list(labels.values())), position - 1)

"""Merge changes that may arrive late, twice or out of order into a keyed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.filters import drop_missing
from tallyloom.sources.scratch import materialize
from tallyloom.sources.versioned import VersionedTable


def upsert_newer(
    table: VersionedTable, rows: DataFrame, order: Sequence[str], batch: str
) -> None:
    """Upsert those rows, one per key, that are greater by `order` than the stored row.

    Stored rows whose `order` columns are null have never been changed and lose to any change.
    Only the key and order columns of the others are read, and only winning rows are written.
    """
    key, rows = list(table.key), materialize(rows)
    stored = drop_missing(table.read(), *order).select(
        *key, F.struct(*order).alias("_stored")
    )
    # In an inner join a small batch can be broadcast; an outer one would shuffle the table.
    outdated = (
        rows.join(stored, key).filter(F.struct(*order) <= F.col("_stored")).select(*key)
    )
    table.upsert(rows.join(outdated, key, "left_anti"), batch)

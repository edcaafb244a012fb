"""Maintain the stored price sheet by upserting price revisions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.feeds import CHANNELS
from tallyloom.functions.dates import date_literal
from tallyloom.operators.aggregates import deduplicate_by_key
from tallyloom.operators.filters import drop_missing
from tallyloom.operators.merging import upsert_newer
from tallyloom.plans.cleaning.prices import read_pricing, read_revisions
from tallyloom.sources.scratch import resolve_output_folder
from tallyloom.sources.versioned import VersionedTable

SHEET_COLUMNS = ("sku", "catalog", "category", "tp", *CHANNELS)

# Sort key for a SKU's revisions; the greatest value takes precedence.
REVISION_ORDER = ("effective_date", "revision_id")


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest cleaned revision for each SKU. Revisions without a SKU are ignored."""
    rows = drop_missing(revisions, "sku").select(*SHEET_COLUMNS, *REVISION_ORDER)
    return deduplicate_by_key(rows, ["sku"], REVISION_ORDER)


def get_current_prices(pricing: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return one row per SKU: its latest revision, falling back to its highest-cost sheet row."""
    rows = revisions.select(*SHEET_COLUMNS, *REVISION_ORDER).unionByName(
        pricing.select(*SHEET_COLUMNS), allowMissingColumns=True
    )
    return deduplicate_by_key(
        drop_missing(rows, "sku"), ["sku"], [*REVISION_ORDER, "tp"]
    )


class PriceSheet:
    """A stored price sheet in which a revision replaces all rows of its SKU."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.table = VersionedTable(spark, root, key=["sku"], repeated_keys=True)

    def initialize(self, pricing: DataFrame) -> None:
        """Load the cleaned price sheet, including duplicate SKUs. Subsequent calls are no-ops."""
        initial_rows = pricing.select(
            *SHEET_COLUMNS,
            F.lit(None).cast("date").alias("effective_date"),
            F.lit(None).cast("bigint").alias("revision_id"),
        )
        self.table.replace(initial_rows, "initial")

    def revise(self, revisions: DataFrame, as_of: date) -> None:
        """Upsert revisions effective on or before `as_of`, ignoring duplicate and stale ones."""
        updates = get_latest_revisions(
            revisions.filter(F.col("effective_date") <= date_literal(as_of))
        )
        upsert_newer(
            self.table,
            updates,
            REVISION_ORDER,
            f"{len(self.table.batches())}-as-of-{as_of}",
        )

    def read(self) -> DataFrame:
        """Return the current price sheet. `revision_id` is null in rows that were never revised."""
        return self.table.read().drop("effective_date")


def run_upsert_price_list(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    as_of: date = date(2022, 5, 31),
) -> DataFrame:
    """Upsert revisions up to a given date into the stored price sheet."""
    sheet = PriceSheet(spark, resolve_output_folder(spark, output_root, "price_sheet"))
    sheet.initialize(read_pricing(spark, data_dir))
    sheet.revise(read_revisions(spark, data_dir), as_of)
    return sheet.read()

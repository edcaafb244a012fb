"""Build price history from cleaned revisions, which may arrive late or be duplicated.

Revisions are first deduplicated to one per SKU and day. Downstream window partitions are therefore
bounded by the number of dates, regardless of how often a SKU is revised.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tallyloom.feeds import CHANNELS
from tallyloom.functions.dates import month_start
from tallyloom.operators.aggregates import deduplicate_by_key
from tallyloom.operators.filters import drop_missing, exclude_value
from tallyloom.operators.joins import as_of_join
from tallyloom.plans.cleaning.prices import read_revisions
from tallyloom.plans.cleaning.sales import read_sales
from tallyloom.sources.parquet import write_parquet
from tallyloom.sources.scratch import resolve_output_folder


def get_daily_prices(
    revisions: DataFrame, columns: Iterable[str] = tuple(CHANNELS)
) -> DataFrame:
    """Return the price `columns` of the latest revision for each SKU and effective date."""
    rows = drop_missing(revisions, "sku").select(
        "sku", "effective_date", "revision_id", *columns
    )
    return deduplicate_by_key(rows, ["sku", "effective_date"], ["revision_id"]).drop(
        "revision_id"
    )


def price_history(revisions: DataFrame) -> DataFrame:
    """Build a gapless SCD type 2 price history per SKU. `valid_to` is exclusive, null if current."""
    changes = _with_previous_prices(revisions).filter(
        ~F.col("now").eqNullSafe(F.col("previous"))
    )
    return changes.select(
        "sku",
        F.col("effective_date").alias("valid_from"),
        F.lead("effective_date").over(_sku_history_window()).alias("valid_to"),
        "now.*",
    )


def channel_price_changes(revisions: DataFrame) -> DataFrame:
    """Report rises, cuts, listings, delistings and mean absolute change per month and channel."""
    structs = [
        F.struct(
            F.lit(label).alias("channel"),
            F.col("previous")[name].alias("old"),
            F.col("now")[name].alias("new"),
        )
        for name, label in CHANNELS.items()
    ]
    old, new = F.col("old"), F.col("new")
    return (
        drop_missing(_with_previous_prices(revisions), "previous")
        .select(
            month_start(F.col("effective_date")).alias("month"),
            F.inline(F.array(*structs)),
        )
        .filter(~new.eqNullSafe(old))
        .groupBy("month", "channel")
        .agg(
            F.count_if(new > old).alias("rises"),
            F.count_if(new < old).alias("cuts"),
            F.count_if(old.isNull()).alias("listed"),
            F.count_if(new.isNull()).alias("delisted"),
            F.avg(F.abs(new - old)).alias("mean_step"),
        )
    )


def sales_at_price_in_force(
    sales: DataFrame, revisions: DataFrame, channel: str = "amazon_mrp"
) -> DataFrame:
    """Add the channel's `list_price` as of each sale date, and the fraction of it that was paid.

    A revision that delists the SKU takes effect like any other, so its null price is not
    forward-filled from an older revision. All columns of `sales` are preserved.
    """
    prices = get_daily_prices(exclude_value(revisions, "sku"), [channel])
    joined = as_of_join(
        sales,
        prices.toDF("sku", "price_date", "list_price"),
        ["sku"],
        "date",
        "price_date",
    )
    qty = F.col("qty")
    list_price = F.col("list_price")
    paid_ratio = F.col("amount").cast("double") / (qty.cast("bigint") * list_price)
    return joined.withColumn(
        "paid_ratio", F.when((qty > 0) & (list_price > 0), paid_ratio)
    )


def _sku_history_window() -> WindowSpec:
    return Window.partitionBy("sku").orderBy("effective_date")


def _with_previous_prices(revisions: DataFrame) -> DataFrame:
    """Return daily prices as `now` and their lag as `previous` (null in a SKU's first row)."""
    daily = get_daily_prices(revisions).select(
        "sku", "effective_date", F.struct(*CHANNELS).alias("now")
    )
    return daily.withColumn("previous", F.lag("now").over(_sku_history_window()))


def run_price_history(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write each SKU's channel price history to Parquet as validity periods."""
    history = price_history(read_revisions(spark, data_dir))
    return write_parquet(
        history, resolve_output_folder(spark, output_root, "price_history")
    )


def run_channel_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count price rises, cuts, new listings and delistings per channel and month."""
    return channel_price_changes(read_revisions(spark, data_dir))


def run_sales_at_price_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each domestic sale to the list price in effect on the sale date."""
    sales = read_sales(spark, data_dir, keep=["line_id"])
    return sales_at_price_in_force(
        sales.select("line_id", "sku", "date", "qty", "amount"),
        read_revisions(spark, data_dir),
    )

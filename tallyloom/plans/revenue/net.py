"""Net revenue from deduplicated order lines, and restatements caused by later updates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.feeds import DOMESTIC_SALES, SALES_UPDATES
from tallyloom.functions.text import label_key, null_if_empty
from tallyloom.operators.aggregates import deduplicate_mostly_unique
from tallyloom.operators.columns import cast_to_double
from tallyloom.operators.filters import drop_missing
from tallyloom.plans.cleaning.sales import clean_sales, is_reportable, parse_sales
from tallyloom.plans.cleaning.versions import MESSAGE_ORDER, dedupe_sales, is_delete
from tallyloom.sources.parquet import read_feed


def net_revenue_by_month(raw_sales: DataFrame) -> DataFrame:
    """Aggregate deduplicated sales by month and currency.

    Returns gross, cancelled, returned and net revenue, and the distinct count of net orders.
    """
    sales = clean_sales(dedupe_sales(raw_sales, through="amount"), keep=["order_id"])
    sales = sales.withColumns(
        {name: label_key(F.col(name)) for name in ("status", "currency")}
    )
    is_cancelled = F.col("status").eqNullSafe("CANCELLED")
    is_returned = F.col("status").eqNullSafe("RETURNED")
    is_net = ~is_cancelled & ~is_returned
    totals = sales.groupBy("month", "currency").agg(
        F.sum("amount").alias("gross_revenue"),
        _sum_amount_where(is_cancelled).alias("cancelled_revenue"),
        _sum_amount_where(is_returned).alias("returned_revenue"),
        _sum_amount_where(is_net).alias("net_revenue"),
        F.count_distinct(F.when(is_net, null_if_empty(F.col("order_id")))).alias(
            "net_orders"
        ),
    )
    return cast_to_double(
        totals, *[name for name in totals.columns if name.endswith("_revenue")]
    )


def restate_monthly_revenue(raw_sales: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the month-style groups whose row count or revenue changes after applying `updates`.

    A correction can move a line to another month or style, so its old and new versions are counted
    separately. Both join inputs are already partitioned by `line_id`, so the join adds no shuffle.
    """
    sale = F.when(is_reportable(), F.struct("month", "style", "amount"))
    reported = parse_sales(dedupe_sales(raw_sales, through="amount"), keep=["line_id"])
    parsed_updates = parse_sales(
        updates, keep=["line_id", "change_kind", *MESSAGE_ORDER]
    )
    latest_updates = deduplicate_mostly_unique(
        parsed_updates.select(
            "line_id", *MESSAGE_ORDER, F.when(~is_delete(), sale).alias("new")
        ),
        ["line_id"],
        MESSAGE_ORDER,
    )
    lines = reported.select("line_id", sale.alias("old")).join(
        latest_updates, "line_id", "full"
    )
    current_sale = F.when(F.col("update_id").isNull(), F.col("old")).otherwise(
        F.col("new")
    )
    versions = lines.select(
        F.posexplode(F.array("old", current_sale)).alias("side", "sale")
    )

    is_before = F.col("side") == 0
    is_after = F.col("side") == 1
    totals = (
        drop_missing(versions, "sale")
        .select("side", "sale.*")
        .groupBy("month", "style")
        .agg(
            F.count_if(is_before).alias("orders_before"),
            F.count_if(is_after).alias("orders_after"),
            _sum_amount_where(is_before).alias("revenue_before"),
            _sum_amount_where(is_after).alias("revenue_after"),
        )
        .withColumn("revenue_change", F.col("revenue_after") - F.col("revenue_before"))
        .filter(
            (F.col("revenue_change") != 0)
            | (F.col("orders_before") != F.col("orders_after"))
        )
    )
    return cast_to_double(totals, "revenue_before", "revenue_after", "revenue_change")


def _sum_amount_where(condition: Column) -> Column:
    return F.zeroifnull(F.sum(F.when(condition, F.col("amount"))))


def run_net_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly revenue per currency net of cancellations and returns."""
    return net_revenue_by_month(read_feed(spark, data_dir, DOMESTIC_SALES))


def run_restate_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how late corrections change previously reported monthly revenue per style."""
    return restate_monthly_revenue(
        read_feed(spark, data_dir, DOMESTIC_SALES),
        read_feed(spark, data_dir, SALES_UPDATES),
    )

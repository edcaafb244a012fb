"""Reconcile the warehouse and the reports, which clean the same rows with different rules."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.feeds import DOMESTIC_SALES
from tallyloom.functions.dates import month_start
from tallyloom.functions.rowwise import first_matching_label
from tallyloom.plans.cleaning.sales import is_reportable, parse_sales
from tallyloom.plans.cleaning.warehouse import WAREHOUSE_RULES
from tallyloom.sources.parquet import read_feed


def reconcile_warehouse_with_reports(raw: DataFrame) -> DataFrame:
    """Aggregate warehouse row counts and amounts by month and reconciliation outcome."""
    warehouse_columns = [
        WAREHOUSE_RULES[name].value().alias(f"warehouse_{name}")
        for name in ("date", "b2b", "sku", "amount")
    ]
    comparison = parse_sales(raw, keep=warehouse_columns).withColumn(
        "warehouse_date", F.col("warehouse_date").cast("date")
    )

    def differs(name: str) -> Column:
        return ~F.col(name).eqNullSafe(F.col(f"warehouse_{name}"))

    outcome = first_matching_label(
        {
            "dropped": ~is_reportable(),
            "date_lost": differs("date") & F.col("date").isNull(),
            "date_differs": differs("date"),
            "b2b_differs": differs("b2b"),
            "sku_differs": differs("sku"),
            "same": F.lit(True),
        }
    )
    month = month_start(F.col("warehouse_date"))
    return comparison.groupBy(month.alias("month"), outcome.alias("outcome")).agg(
        F.count("*").alias("row_count"),
        F.sum("warehouse_amount").alias("warehouse_amount"),
    )


def run_reconcile_warehouse_with_reports(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Break down discrepancies between the warehouse and the reports by month and cause."""
    return reconcile_warehouse_with_reports(read_feed(spark, data_dir, DOMESTIC_SALES))

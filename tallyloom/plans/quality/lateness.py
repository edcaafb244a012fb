"""Late-arriving data: how long after month end the sales are complete enough to report."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.dates import month_start, utc_date
from tallyloom.operators.filters import drop_unparsed
from tallyloom.plans.cleaning.sales import read_sales


def late_arrival_profile(
    sales: DataFrame, cutoff_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Return the fraction of each sales month's rows received by each cutoff after month end.

    Each value in `cutoff_days` adds a `complete_after_<days>d` column. `days_to_complete` is the
    delay of the last row to arrive. `sales` must include `received_at`.
    """
    delay_days = F.datediff(utc_date(F.col("received_at")), F.last_day("date"))
    completeness_ratios = [
        (F.count_if(F.col("wait") <= days) / F.count("*")).alias(
            f"complete_after_{days}d"
        )
        for days in cutoff_days
    ]
    return (
        drop_unparsed(sales, "date")
        .select(month_start(F.col("date")).alias("month"), delay_days.alias("wait"))
        .groupBy("month")
        .agg(
            F.count("*").alias("row_count"),
            *completeness_ratios,
            F.greatest(F.max("wait"), F.lit(0)).alias("days_to_complete"),
        )
    )


def run_late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completeness of each month's sales 1, 7 and 30 days after month end."""
    return late_arrival_profile(read_sales(spark, data_dir, keep=["received_at"]))

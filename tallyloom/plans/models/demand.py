"""Forecast daily order lines per category from a recent weekly level and weekday seasonality."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.feeds import DOMESTIC_SALES
from tallyloom.functions.dates import date_literal
from tallyloom.functions.text import ascii_upper
from tallyloom.operators.aggregates import sum_by
from tallyloom.operators.filters import drop_unparsed
from tallyloom.plans.cleaning.versions import dedupe_sales
from tallyloom.plans.cleaning.warehouse import clean_warehouse_sales
from tallyloom.sources.parquet import read_feed
from tallyloom.sources.scratch import materialize

BASELINE_DAYS = 28
LEVEL_WEEKS = 8
# Prior strength: at this many lines, the category and global weekday profiles have equal weight.
PROFILE_PRIOR_LINES = 5_000


def compute_daily_demand(raw_sales: DataFrame) -> DataFrame:
    """Count distinct order `lines` per upper-cased category and date, regardless of status."""
    lines = clean_warehouse_sales(dedupe_sales(raw_sales, through="category"))
    raw_category_counts = (
        drop_unparsed(lines, "category", "date").groupBy("category", "date").count()
    )
    keys = [
        ascii_upper(F.col("category")).alias("category"),
        F.col("date").cast("date"),
    ]
    return sum_by(raw_category_counts, keys, "count", "lines").toDF(
        "category", "date", "lines"
    )


def forecast_category_demand(
    demand: DataFrame, train_start: date, train_end: date, days: int = 28
) -> DataFrame:
    """Return the forecast, a flat baseline and actual demand for the `days` after `train_end`.

    The weekly level is a trimmed mean of recent weeks, excluding the highest and lowest, so one
    promotional week does not inflate it. Weekday profiles of small categories are shrunk towards
    the global profile.
    """
    demand = materialize(demand)
    history = demand.filter(
        F.col("date").between(date_literal(train_start), date_literal(train_end))
    )
    age_days = F.datediff(date_literal(train_end), "date")
    num_weeks = max(1, min(LEVEL_WEEKS, ((train_end - train_start).days + 1) // 7))
    weekday_totals = F.array(
        *[_sum_lines_where(F.weekday("date") == day) for day in range(7)]
    )
    category_stats = history.groupBy("category").agg(
        (_sum_lines_where(age_days < BASELINE_DAYS) / BASELINE_DAYS).alias(
            "baseline_lines"
        ),
        F.array(
            *[
                _sum_lines_where(F.floor(age_days / 7) == week)
                for week in range(num_weeks)
            ]
        ).alias("weeks"),
        weekday_totals.alias("own"),
    )

    horizon = F.sequence(*[date_literal(train_end + timedelta(n)) for n in (1, days)])
    future = category_stats.withColumn("shared", history.agg(weekday_totals).scalar())
    future = future.withColumn("date", F.explode(horizon))
    weekday = F.weekday("date")
    global_share = F.get("shared", weekday) / _total(F.col("shared"))
    smoothed_share = (F.get("own", weekday) + PROFILE_PRIOR_LINES * global_share) / (
        _total(F.col("own")) + PROFILE_PRIOR_LINES
    )
    return future.join(demand, ["category", "date"], "left").select(
        "category",
        "date",
        F.zeroifnull("lines").alias("actual_lines"),
        "baseline_lines",
        (_trimmed_mean(F.col("weeks"), num_weeks) * smoothed_share).alias(
            "forecast_lines"
        ),
    )


def _sum_lines_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("lines")).otherwise(0))


def _total(counts: Column) -> Column:
    return F.aggregate(counts, F.lit(0.0), lambda total, count: total + count)


def _trimmed_mean(counts: Column, size: int) -> Column:
    trim = 1 if size > 2 else 0
    return _total(F.slice(F.sort_array(counts), 1 + trim, size - 2 * trim)) / (
        size - 2 * trim
    )


def run_forecast_category_demand(
    spark: SparkSession,
    data_dir: str,
    train_start: date = date(2021, 1, 1),
    train_end: date = date(2022, 12, 3),
    days: int = 28,
) -> DataFrame:
    """Forecast daily order lines per garment category for the next four weeks."""
    demand = compute_daily_demand(read_feed(spark, data_dir, DOMESTIC_SALES))
    return forecast_category_demand(demand, train_start, train_end, days)

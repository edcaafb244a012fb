"""RFM (recency, frequency, monetary) scoring and cohort retention for export customers."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.functions.dates import date_literal, month_index, month_start
from tallyloom.functions.numbers import MONEY_TOTAL_TYPE
from tallyloom.operators.aggregates import sum_and_count_by, sum_by
from tallyloom.operators.columns import cast_to_double
from tallyloom.operators.filters import drop_missing, drop_unparsed
from tallyloom.operators.ranking import with_running_totals
from tallyloom.plans.cleaning.exports import read_exports
from tallyloom.sources.scratch import materialize

DEFAULT_AS_OF_DATE = date(2023, 1, 1)
SCORE_LEVELS = 5


def compute_customer_activity(
    exports: DataFrame, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Compute `recency_days`, `purchase_days` and exact `revenue` per customer before `as_of`.

    Rows without a customer name or date are excluded.
    """
    cutoff_date = date_literal(as_of)
    purchases = _filter_valid_purchases(exports).filter(F.col("date") < cutoff_date)
    return purchases.groupBy("customer").agg(
        F.datediff(cutoff_date, F.max("date")).alias("recency_days"),
        F.count_distinct("date").alias("purchase_days"),
        F.sum("gross_amount").alias("revenue"),
    )


def compute_export_customer_rfm(
    exports: DataFrame, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Add a score from 1 to 5 for each metric returned by `compute_customer_activity`.

    Scores are quintiles: 1 + floor(5 * the fraction of customers that rank strictly worse). Tied
    values therefore get the same score.
    """
    activity = materialize(compute_customer_activity(exports, as_of))
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("purchase_days"),
        "m_score": F.col("revenue"),
    }
    return cast_to_double(
        activity.withColumns(_build_score_columns(activity, metrics)), "revenue"
    )


def export_cohort_retention(exports: DataFrame) -> DataFrame:
    """Compute active customers, revenue and retention by first-purchase month and cohort age."""
    month = month_start(F.col("date")).alias("month")
    monthly = sum_by(
        _filter_valid_purchases(exports), ["customer", month], "gross_amount", "revenue"
    )
    activity = monthly.withColumn(
        "cohort", F.min("month").over(Window.partitionBy("customer"))
    )
    cohort_age = (month_index(F.col("month")) - month_index(F.col("cohort"))).alias(
        "months_since"
    )
    totals = sum_and_count_by(
        activity, ["cohort", cohort_age], "revenue", "revenue", "active_customers"
    )
    # Every member is active in the cohort's first month, so the maximum equals the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort"))
    return totals.select(
        "cohort",
        "months_since",
        "active_customers",
        F.col("revenue").cast("double"),
        (F.col("active_customers") / cohort_size).alias("retention"),
    )


def _filter_valid_purchases(exports: DataFrame) -> DataFrame:
    return drop_unparsed(drop_missing(exports, "customer"), "date")


def _build_score_columns(
    customers: DataFrame, metrics: dict[str, Column]
) -> dict[str, Column]:
    """Build each score expression from its quintile lower bounds, collecting at most 15 rows."""
    metric_structs = [
        F.struct(
            F.lit(name).alias("name"), metric.cast(MONEY_TOTAL_TYPE).alias("merit")
        )
        for name, metric in metrics.items()
    ]
    histogram = (
        customers.select(F.inline(F.array(*metric_structs)))
        .groupBy("name", "merit")
        .count()
    )
    cumulative = with_running_totals(
        histogram, ["merit"], {"count": F.col("count")}, within=["name"]
    )
    level = 1 + F.expr(f"{SCORE_LEVELS} * (running_count - count) DIV total_count")
    thresholds = cumulative.groupBy("name", level.alias("level")).agg(
        F.min("merit").alias("floor")
    )

    scores = dict.fromkeys(metrics, F.lit(1))
    for name, score, threshold in sorted(thresholds.collect()):
        scores[name] = F.when(metrics[name] >= threshold, score).otherwise(scores[name])
    return scores


def run_export_customer_rfm(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Score export customers by recency, frequency and monetary value."""
    return compute_export_customer_rfm(read_exports(spark, data_dir), as_of)


def run_export_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cohort retention for export customers by month of first purchase."""
    return export_cohort_retention(read_exports(spark, data_dir))

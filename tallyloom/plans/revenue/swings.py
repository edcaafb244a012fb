"""Daily revenue anomaly detection, with attribution by style, fulfilment type and region.

Each day is compared with the same weekday in the surrounding weeks to control for weekly
seasonality and gradual growth. Medians are used throughout so one anomaly does not mask another.

Days are scored on repaired amounts, so data entry errors neither create nor mask anomalies. Errors
that distort a day's revenue enough to reach the anomaly threshold are reported as a separate cause.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.feeds import DOMESTIC_SALES
from tallyloom.functions.text import fill_blank
from tallyloom.operators.aggregates import sum_by
from tallyloom.operators.columns import cast_to_double
from tallyloom.operators.filters import drop_unparsed
from tallyloom.operators.ranking import top_per_group
from tallyloom.plans.cleaning.amounts import repair_amounts
from tallyloom.plans.cleaning.sales import clean_sales
from tallyloom.plans.cleaning.versions import dedupe_sales
from tallyloom.sources.parquet import read_feed
from tallyloom.sources.scratch import materialize

DIMENSIONS = ("style", "fulfilment", "ship_state")
DATA_ERROR = "data_error"

# The median absolute deviation of a normal distribution, in standard deviations.
_MAD_IN_SIGMAS = 0.6745
# Floor on sigma: even with zero variance, a day must deviate by a few percent to be flagged.
_MIN_SIGMA = 0.01


def detect_anomalous_days(
    daily_totals: DataFrame, weeks: int = 6, min_score: float = 3.5
) -> DataFrame:
    """Return days whose revenue is at least `min_score` robust standard deviations from expected.

    `daily_totals` has one row per `date`, with its `revenue` and reporting `error`. A day is also
    flagged if its absolute `error_score` reaches the threshold. A day's baseline is the same
    weekday up to `weeks` weeks before and after, and it is scored only if at least `weeks` baseline
    days had sales. A day with no sales is scored as a possible outage, provided it has baseline
    days with sales on both sides.
    """
    revenue = F.zeroifnull("revenue")
    expected = F.col("expected_revenue")
    baseline_groups = _explode_to_same_weekdays(daily_totals, weeks).groupBy("date")
    eligible_days = materialize(
        baseline_groups.agg(
            F.median("revenue").alias("expected_revenue"),
            F.sum("revenue").alias("nearby_revenue"),
            F.count("*").alias("days"),
            ((F.min("shift") < 0) & (F.max("shift") > 0)).alias("is_enclosed"),
        )
        .join(daily_totals, "date", "left")
        .filter((F.col("days") >= weeks) & (expected > 0))
        .filter(F.isnotnull("revenue") | F.col("is_enclosed"))
        .select(
            "date", revenue.alias("day_revenue"), expected, "nearby_revenue", "error"
        )
    )
    deviation = F.col("day_revenue") / expected - 1
    sigma = F.greatest(F.median(F.abs(deviation)) / _MAD_IN_SIGMAS, F.lit(_MIN_SIGMA))
    sigma = eligible_days.agg(sigma).first()[0]
    scores = {
        "score": deviation / sigma,
        "error_score": F.col("error") / expected / sigma,
    }
    anomalous_days = eligible_days.withColumns(scores).filter(
        F.greatest(*map(F.abs, scores)) >= min_score
    )
    return cast_to_double(anomalous_days, "day_revenue", "nearby_revenue", "error")


def explain_revenue_swings(
    raw_sales: DataFrame, weeks: int = 6, min_score: float = 3.5, k: int = 3
) -> DataFrame:
    """Return the top `k` members driving the revenue swing for each anomalous day and dimension.

    A member's expected revenue is its baseline share of the day's expected revenue, and `excess` is
    actual minus expected. Within a dimension, `excess` sums to the day's swing, and `swing_share`
    is each member's fraction of it. For the `data_error` dimension, members are line IDs, `revenue`
    is the reported amount, `excess` is reported minus repaired, and `swing_share` is the line's
    fraction of the day's error.
    """
    deduplicated = dedupe_sales(raw_sales, through="ship_state")
    dated_sales = drop_unparsed(
        clean_sales(deduplicated, keep=["line_id", "ship_state"]), "date"
    )
    repaired = repair_amounts(
        dated_sales.select("line_id", "date", "qty", "amount", *DIMENSIONS)
    )
    sales = materialize(
        repaired.withColumn("misstated", F.col("amount") - F.col("repaired"))
    )
    member_structs = [
        F.struct(
            F.lit(name).alias("dimension"), fill_blank(F.col(name)).alias("member")
        )
        for name in DIMENSIONS
    ]
    member_revenue = sales.select(
        "date", "repaired", F.inline(F.array(*member_structs))
    )
    member_revenue = sum_by(
        member_revenue, ["date", "dimension", "member"], "repaired", "revenue"
    )
    daily_totals = sales.groupBy("date").agg(
        F.sum("repaired").alias("revenue"), F.sum("misstated").alias("error")
    )

    # Two-digit years limit dates to one century, which bounds the size of the broadcasts.
    anomalous_days = materialize(detect_anomalous_days(daily_totals, weeks, min_score))
    revenue_swings = anomalous_days.filter(F.abs("score") >= min_score)
    swing_dates = revenue_swings.select(F.col("date").alias("swing_day"), "date")
    comparison_dates = swing_dates.unionByName(
        _explode_to_same_weekdays(swing_dates, weeks).drop("shift")
    )
    is_swing_day = F.col("date") == F.col("swing_day")
    with_baseline = (
        member_revenue.join(F.broadcast(comparison_dates), "date")
        .groupBy("swing_day", "dimension", "member")
        .agg(
            F.zeroifnull(F.sum(F.when(is_swing_day, F.col("revenue"))))
            .cast("double")
            .alias("revenue"),
            F.zeroifnull(F.sum(F.when(~is_swing_day, F.col("revenue")))).alias(
                "nearby"
            ),
        )
        .withColumnRenamed("swing_day", "date")
        .join(F.broadcast(anomalous_days), "date")
    )

    expected = F.col("expected_revenue")
    excess = F.col("revenue") - expected * F.try_divide("nearby", "nearby_revenue")
    contributions = with_baseline.withColumns(
        {
            "excess": excess,
            "swing_share": F.try_divide(excess, F.col("day_revenue") - expected),
        }
    )
    suspect_lines = _find_suspect_lines(
        sales, anomalous_days.filter(F.abs("error_score") >= min_score)
    )
    causes = contributions.unionByName(suspect_lines, allowMissingColumns=True).filter(
        F.col("swing_share") > 0
    )
    order_by = [F.desc("swing_share"), "member"]
    return top_per_group(causes, ["date", "dimension"], order_by, k).select(
        "date",
        "day_revenue",
        "expected_revenue",
        "score",
        "dimension",
        "place",
        "member",
        "revenue",
        "excess",
        "swing_share",
    )


def _find_suspect_lines(sales: DataFrame, error_days: DataFrame) -> DataFrame:
    misstated_lines = sales.filter(F.col("misstated") != 0).select(
        "date",
        F.lit(DATA_ERROR).alias("dimension"),
        F.col("line_id").cast("string").alias("member"),
        F.col("amount").cast("double").alias("revenue"),
        F.col("misstated").cast("double").alias("excess"),
    )
    suspect_lines = misstated_lines.join(F.broadcast(error_days), "date")
    return suspect_lines.withColumn("swing_share", F.try_divide("excess", "error"))


def _explode_to_same_weekdays(df: DataFrame, weeks: int) -> DataFrame:
    """Explode each row to the same weekday in the `weeks` weeks before and after its date."""
    day_offsets = [7 * week for week in range(-weeks, weeks + 1) if week]
    exploded = df.withColumn("shift", F.explode(F.lit(day_offsets)))
    return exploded.withColumn("date", F.date_add("date", "shift"))


def run_explain_revenue_swings(
    spark: SparkSession, data_dir: str, min_score: float = 3.5
) -> DataFrame:
    """Detect days with anomalous revenue and report the top contributors."""
    return explain_revenue_swings(
        read_feed(spark, data_dir, DOMESTIC_SALES), min_score=min_score
    )

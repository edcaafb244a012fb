"""Impute the missing amounts that the reports drop and the warehouse sets to zero.

Each estimate is the quantity times the typical unit price, adjusted by the typical discount for
that date and promotion flag. Both are medians, so they are robust to outliers caused by missing
decimal points.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.feeds import DOMESTIC_SALES
from tallyloom.functions.text import null_if_unknown, null_if_missing
from tallyloom.operators.joins import Lookup, lookup_join
from tallyloom.plans.cleaning.sales import parse_sales
from tallyloom.plans.cleaning.versions import dedupe_sales
from tallyloom.session import map_concurrently
from tallyloom.sources.parquet import read_feed
from tallyloom.sources.scratch import materialize

# Minimum number of lines for a SKU or daily median to take precedence over a coarser group's.
MIN_GROUP_LINES = 12


def impute_missing_amounts(
    raw_sales: DataFrame, held_out_month: str | None = None
) -> DataFrame:
    """Return an `estimated_amount` for each line with a positive quantity and no parseable amount.

    Priced lines in `held_out_month` (`yyyy-MM`) are excluded from training and also imputed, so
    the estimates can be evaluated against their actual amounts.
    """
    lines = materialize(_lines(raw_sales, held_out_month))
    training_lines = lines.filter(F.col("log_price").isNotNull())
    lines_to_impute = lines.filter(F.col("is_missing") | F.col("held_out"))

    def build_price_lookup(level: str) -> Lookup:
        return _build_median_lookup(training_lines, "log_price", level, [level])

    price_lookups = map_concurrently(
        lines.sparkSession, build_price_lookup, ("sku", "style", "category")
    )
    base_log_price = F.coalesce(
        _median_if_enough_lines("sku"), "style_median", "sku_median", "category_median"
    )
    residual = (F.col("log_price") - base_log_price).alias("deviation")
    residuals = materialize(
        lookup_join(training_lines, *price_lookups, how="left").select(
            "date", "promoted", residual
        )
    )
    discount_lookups = (
        _build_median_lookup(residuals, "deviation", "day", ["date", "promoted"]),
        _build_median_lookup(residuals, "deviation", "offer", ["promoted"]),
    )

    estimates = lookup_join(
        lines_to_impute, *price_lookups, *discount_lookups, how="left"
    )
    log_price = F.coalesce(
        base_log_price, training_lines.agg(_median("log_price")).scalar(), F.lit(0.0)
    )
    discount = F.coalesce(_median_if_enough_lines("day"), "offer_median", F.lit(0.0))
    amount = F.col("qty") * F.exp(log_price + discount)
    return estimates.select("line_id", "held_out", amount.alias("estimated_amount"))


def _lines(raw_sales: DataFrame, held_out_month: str | None) -> DataFrame:
    """Return lines with a positive quantity. `log_price` is null outside the training set."""
    extra_columns = [
        "line_id",
        null_if_missing(F.col("category")).alias("category"),
        null_if_missing(F.col("promotion_ids")).isNotNull().alias("promoted"),
    ]
    amount = F.col("amount").cast("double")
    is_held_out = F.coalesce(
        (amount > 0) & (F.col("month") == F.lit(held_out_month)), F.lit(False)
    )
    lines = parse_sales(dedupe_sales(raw_sales), extra_columns).filter(F.col("qty") > 0)
    return lines.select(
        "line_id",
        "date",
        "qty",
        "promoted",
        "category",
        *[null_if_unknown(F.col(name)).alias(name) for name in ("style", "sku")],
        amount.isNull().alias("is_missing"),
        is_held_out.alias("held_out"),
        F.when(~is_held_out & (amount > 0), F.ln(amount / F.col("qty"))).alias(
            "log_price"
        ),
    )


def _median(log_column: str) -> Column:
    # Round to 0.1% steps so the median buffers few distinct values, even for the largest group.
    return F.median(F.rint(F.col(log_column) * 1000)) / 1000


def _build_median_lookup(
    df: DataFrame, log_column: str, prefix: str, keys: list[str]
) -> Lookup:
    medians = df.groupBy(*keys).agg(
        _median(log_column).alias(f"{prefix}_median"),
        F.count(log_column).alias(f"{prefix}_lines"),
    )
    return Lookup.of(medians, *keys)


def _median_if_enough_lines(prefix: str) -> Column:
    return F.when(
        F.col(f"{prefix}_lines") >= MIN_GROUP_LINES, F.col(f"{prefix}_median")
    )


def run_impute_missing_amounts(
    spark: SparkSession, data_dir: str, held_out_month: str = "2022-12"
) -> DataFrame:
    """Impute missing line amounts, plus those of a held-out month for evaluation."""
    return impute_missing_amounts(
        read_feed(spark, data_dir, DOMESTIC_SALES), held_out_month
    )

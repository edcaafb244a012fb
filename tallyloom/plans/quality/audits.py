"""Data quality checks for rows that pass cleaning but are still incorrect."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.dates import ledger_month_label
from tallyloom.functions.numbers import MONEY_TYPE
from tallyloom.functions.text import plain_sku
from tallyloom.operators.aggregates import sum_and_count_by
from tallyloom.operators.columns import cast_to_double
from tallyloom.operators.filters import drop_missing, exclude_value
from tallyloom.operators.joins import Lookup, lookup_join
from tallyloom.operators.ranking import lower_median
from tallyloom.plans.cleaning.exports import EXPORT_RULES, read_exports
from tallyloom.plans.cleaning.markets import read_market_sales
from tallyloom.plans.cleaning.prices import read_pricing
from tallyloom.plans.cleaning.sales import read_sales
from tallyloom.sources.scratch import materialize


def audit_export_rows(
    exports: DataFrame, tolerance: Decimal = Decimal("0.01")
) -> DataFrame:
    """Flag inconsistent or duplicate cleaned export lines, with one row per `row_id` and `issue`.

    Duplicates are found by an anti join against the lowest id in each group of identical lines.
    The join key `row_id` is unique, so heavily duplicated lines do not skew the join.
    """
    exports = materialize(exports)
    date = F.col("date")
    checks = {
        "impossible_date": date.isNull(),
        "month_mismatch": date.isNotNull()
        & ~F.col("month").eqNullSafe(ledger_month_label(date)),
        "gross_mismatch": (
            F.abs(F.col("pieces") * F.col("rate") - F.col("gross_amount")) > tolerance
        ),
    }
    issues = F.array(*[F.when(condition, issue) for issue, condition in checks.items()])
    flagged = drop_missing(
        exports.select("row_id", F.explode(issues).alias("issue")), "issue"
    )

    first_row_ids = exports.groupBy(*EXPORT_RULES).agg(F.min("row_id").alias("row_id"))
    duplicates = exports.select("row_id").join(first_row_ids, "row_id", "left_anti")
    return flagged.unionByName(duplicates.withColumn("issue", F.lit("repeated")))


def find_amount_outliers(
    sales: DataFrame, factor: int = 5, min_rows: int = 5
) -> DataFrame:
    """Return lines whose unit price is more than `factor` times above or below the SKU median.

    SKUs with fewer than `min_rows` priced lines have no reliable median and are skipped. `sales`
    must include `line_id`.
    """
    amount = F.col("amount")
    qty = F.col("qty")
    price = F.col("unit_price")
    priced_lines = materialize(
        exclude_value(sales, "sku")
        .filter((qty > 0) & (amount > 0))
        .select("line_id", "sku", (amount / qty).cast(MONEY_TYPE).alias("unit_price"))
    )
    medians = (
        lower_median(priced_lines, ["sku"], "unit_price")
        .filter(F.col("rows") >= min_rows)
        .select("sku", F.col("median").alias("median_price"))
    )
    median = F.col("median_price")
    return (
        lookup_join(priced_lines, Lookup.of(medians, "sku"))
        .filter((price > median * factor) | (price * factor < median))
        .select("line_id", "sku", "unit_price", "median_price")
    )


def match_unlisted_skus(market_sales: DataFrame, pricing: DataFrame) -> DataFrame:
    """Return sold SKUs missing from the price sheet, with revenue and any normalized SKU match."""
    sku_totals = sum_and_count_by(
        exclude_value(market_sales, "sku"), ["sku"], "amount", "revenue", "sale_rows"
    )
    listed = pricing.select("sku").distinct()
    normalized_sku = plain_sku(F.col("sku")).alias("plain")
    unlisted = sku_totals.join(listed, "sku", "left_anti").select("*", normalized_sku)
    sku_mapping = pricing.groupBy(normalized_sku).agg(F.min("sku").alias("listed_sku"))
    sku_lookup = Lookup.of(exclude_value(sku_mapping, "plain", ""), "plain")
    matched = lookup_join(materialize(unlisted), sku_lookup, how="left")
    return cast_to_double(
        matched.select("sku", "sale_rows", "revenue", "listed_sku"), "revenue"
    )


def run_audit_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag export rows that pass cleaning but are inconsistent or duplicate an earlier row."""
    return audit_export_rows(read_exports(spark, data_dir, keep=["row_id"]))


def run_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find domestic lines whose unit price is an outlier for their SKU."""
    return find_amount_outliers(read_sales(spark, data_dir, keep=["line_id"]))


def run_match_unlisted_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """List sold SKUs missing from the price sheet, with their likely match among listed SKUs."""
    return match_unlisted_skus(
        read_market_sales(spark, data_dir), read_pricing(spark, data_dir)
    )

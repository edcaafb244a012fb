"""Quarantine rows rejected by report cleaning, intact so they can be fixed and resubmitted."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.feeds import DOMESTIC_SALES, EXPORT_SALES
from tallyloom.functions.dates import matches_date_pattern
from tallyloom.functions.text import is_blank, null_if_empty
from tallyloom.plans.cleaning.exports import EXPORT_RULES
from tallyloom.plans.cleaning.rules import CleaningRule
from tallyloom.plans.cleaning.sales import SALES_RULES
from tallyloom.sources.parquet import read_feed, write_parquet
from tallyloom.sources.scratch import resolve_output_folder

_DATE_FORMAT_RULE = CleaningRule(
    "sale_date", lambda text: F.when(matches_date_pattern(text), text)
)


def rejected_sales(raw: DataFrame) -> DataFrame:
    """Return the raw rows that `clean_sales` drops, with the `reason` and offending `raw_value`."""
    return _get_rejected_rows(
        raw,
        [
            _rejection(SALES_RULES["amount"], "amount_missing", "amount_invalid"),
            _rejection(SALES_RULES["qty"], "qty_missing", "qty_invalid"),
        ],
    )


def rejected_exports(raw: DataFrame) -> DataFrame:
    """Return the raw rows that `clean_international_sales` drops, with `reason` and `raw_value`."""
    return _get_rejected_rows(
        raw,
        [
            _rejection(_DATE_FORMAT_RULE, "date_missing", "date_shape"),
            _rejection(EXPORT_RULES["gross_amount"], "gross_missing", "gross_invalid"),
        ],
    )


def _rejection(rule: CleaningRule, missing_reason: str, invalid_reason: str) -> Column:
    raw_value = F.col(rule.source)
    reason = F.when(is_blank(raw_value), missing_reason).otherwise(invalid_reason)
    return F.when(
        rule.value().isNull(),
        F.struct(reason.alias("reason"), null_if_empty(raw_value).alias("raw_value")),
    )


def _get_rejected_rows(raw: DataFrame, rejections: Sequence[Column]) -> DataFrame:
    flagged = raw.withColumn("_rejection", F.coalesce(*rejections))
    return (
        flagged.filter(F.isnotnull("_rejection"))
        .select("*", "_rejection.*")
        .drop("_rejection")
    )


def run_quarantine_rejected_rows(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write rejected rows to `quarantine/<table>` and list them with their rejection reasons."""
    folder = resolve_output_folder(spark, output_root, "quarantine")
    summaries = []
    for feed, get_rejected, id_column in (
        (DOMESTIC_SALES, rejected_sales, "line_id"),
        (EXPORT_SALES, rejected_exports, "row_id"),
    ):
        quarantined = write_parquet(
            get_rejected(read_feed(spark, data_dir, feed)), f"{folder}/{feed.name}"
        )
        source_columns = [
            F.lit(feed.name).alias("source_table"),
            F.col(id_column).alias("source_id"),
        ]
        summaries.append(quarantined.select(*source_columns, "reason", "raw_value"))
    return summaries[0].unionByName(summaries[1])

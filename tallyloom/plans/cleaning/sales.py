"""Clean domestic sales for reporting: strict dates, exact amounts, non-null amount and quantity."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.feeds import DOMESTIC_SALES
from tallyloom.functions.dates import month_label, parse_date
from tallyloom.functions.numbers import parse_amount, parse_bool, parse_quantity
from tallyloom.functions.rowwise import all_not_null
from tallyloom.functions.text import UNKNOWN, fill_blank, is_blank, null_if_empty
from tallyloom.operators.columns import alias_columns
from tallyloom.operators.filters import drop_unparsed
from tallyloom.plans.cleaning.rules import CleaningRule, apply_rules
from tallyloom.sources.parquet import read_feed, write_parquet
from tallyloom.sources.scratch import resolve_output_folder

SALES_RULES = {
    "date": CleaningRule("sale_date", parse_date),
    "status": CleaningRule("status", null_if_empty),
    "fulfilment": CleaningRule("fulfilment", null_if_empty),
    "style": CleaningRule("style", fill_blank),
    "sku": CleaningRule("sku", fill_blank),
    "asin": CleaningRule("asin", null_if_empty),
    "courier_status": CleaningRule("courier_status", fill_blank),
    "qty": CleaningRule("qty", parse_quantity),
    "amount": CleaningRule("amount", parse_amount),
    "b2b": CleaningRule("b2b", parse_bool),
    "currency": CleaningRule("currency", null_if_empty),
}

# A row is included in reports only if these columns were parsed successfully.
REQUIRED_COLUMNS = ("amount", "qty")


def parse_sales(
    raw: DataFrame, keep: Sequence[str | Column] = (), courier_from_style: bool = False
) -> DataFrame:
    """Parse raw sales into typed columns and add `month`. `keep` lists raw columns to prepend.

    `courier_from_style` is for consumers that expect `courier_status` to hold the style whenever
    the line has a courier status.
    """
    columns = apply_rules(SALES_RULES)
    if courier_from_style:
        is_status_blank = is_blank(F.col("courier_status"))
        columns["courier_status"] = F.when(is_status_blank, UNKNOWN).otherwise(
            null_if_empty(F.col("style"))
        )
    return raw.select(*keep, *alias_columns(columns)).withColumn(
        "month", month_label(F.col("date"))
    )


def is_reportable() -> Column:
    """Return a predicate for `parse_sales` rows whose required columns are all non-null."""
    return all_not_null(REQUIRED_COLUMNS)


def clean_sales(
    raw: DataFrame, keep: Sequence[str | Column] = (), courier_from_style: bool = False
) -> DataFrame:
    """Return reportable `parse_sales` rows, retaining duplicates, null dates and all statuses."""
    return drop_unparsed(parse_sales(raw, keep, courier_from_style), *REQUIRED_COLUMNS)


def read_sales(
    spark: SparkSession, data_dir: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Read and clean the domestic sales in `data_dir`."""
    return clean_sales(read_feed(spark, data_dir, DOMESTIC_SALES), keep)


def run_clean_sales(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Clean the domestic sales for reporting and write them to Parquet."""
    return write_parquet(
        read_sales(spark, data_dir), resolve_output_folder(spark, output_root, "sales")
    )

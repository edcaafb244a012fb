"""Clean the manually maintained export ledger, dropping subtotals, notes and repeated headers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.feeds import EXPORT_SALES
from tallyloom.functions.dates import matches_date_pattern, parse_date
from tallyloom.functions.numbers import (
    parse_amount,
    parse_quantity,
    strip_thousands_separators,
)
from tallyloom.functions.text import fill_blank, null_if_empty
from tallyloom.operators.columns import alias_columns
from tallyloom.operators.filters import drop_unparsed
from tallyloom.plans.cleaning.rules import CleaningRule, apply_rules
from tallyloom.sources.parquet import read_feed, write_parquet
from tallyloom.sources.scratch import resolve_output_folder

EXPORT_RULES = {
    "date": CleaningRule("sale_date", parse_date),
    "month": CleaningRule("month_label", null_if_empty),
    "customer": CleaningRule("customer_name", null_if_empty),
    "style": CleaningRule("style", fill_blank),
    "sku": CleaningRule("sku", fill_blank),
    "size": CleaningRule("size_label", fill_blank),
    "pieces": CleaningRule("pcs", parse_quantity),
    "rate": CleaningRule("rate", parse_amount),
    "gross_amount": CleaningRule(
        "gross_amt", lambda text: parse_amount(strip_thousands_separators(text))
    ),
}

# Rows are included in reports only if these columns parse successfully.
REQUIRED_EXPORT_COLUMNS = ("gross_amount",)


def is_sale_line() -> Column:
    """Return whether the raw `sale_date` matches a date pattern."""
    return matches_date_pattern(F.col("sale_date"))


def parse_exports(raw: DataFrame, keep: Sequence[str | Column] = ()) -> DataFrame:
    """Parse every row into typed columns, prepending the raw columns in `keep`."""
    return raw.select(*keep, *alias_columns(apply_rules(EXPORT_RULES)))


def clean_international_sales(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse the rows that have a valid gross amount and a date-like `sale_date`.

    An invalid date such as `02-30-22` still indicates a real sale, so the row is kept with a null
    date. `month` is the ledger's own label and is never parsed. Raw columns in `keep` are
    prepended to the output.
    """
    return drop_unparsed(
        parse_exports(raw.filter(is_sale_line()), keep), *REQUIRED_EXPORT_COLUMNS
    )


def recover_shifted_exports(raw: DataFrame) -> DataFrame:
    """Realign and clean rows ordered (customer, date, month) instead of (date, month, customer)."""
    sale_date = F.col("sale_date")
    month_label = F.col("month_label")
    is_shifted = matches_date_pattern(month_label) & (
        sale_date.isNull() | ~matches_date_pattern(sale_date)
    )
    realigned_df = raw.filter(is_shifted).withColumns(
        {
            "sale_date": month_label,
            "month_label": F.col("customer_name"),
            "customer_name": sale_date,
        }
    )
    return clean_international_sales(realigned_df, keep=["row_id"])


def read_exports(
    spark: SparkSession, data_dir: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Read and clean the export sales in `data_dir`."""
    return clean_international_sales(read_feed(spark, data_dir, EXPORT_SALES), keep)


def run_clean_international_sales(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Clean the export ledger and write it to Parquet."""
    output_path = resolve_output_folder(spark, output_root, "international_sales")
    return write_parquet(read_exports(spark, data_dir), output_path)


def run_recover_shifted_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the export sales that cleaning drops because their columns are shifted."""
    return recover_shifted_exports(read_feed(spark, data_dir, EXPORT_SALES))

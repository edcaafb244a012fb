"""Clean domestic sales for the warehouse: keep every row and default unparseable numbers to 0.

These rules intentionally differ from the reporting rules. The warehouse is a full record of what
was delivered; `plans.quality.reconciliation` reconciles the two.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.feeds import DOMESTIC_SALES
from tallyloom.functions.dates import parse_warehouse_date
from tallyloom.functions.numbers import parse_double, parse_quantity
from tallyloom.functions.text import map_values, null_if_missing
from tallyloom.operators.columns import alias_columns, require_columns
from tallyloom.plans.cleaning.rules import CleaningRule, apply_rules, get_source_columns
from tallyloom.sources.parquet import read_feed

WAREHOUSE_RULES = {
    "category": CleaningRule("category", null_if_missing),
    "size": CleaningRule("size_label", null_if_missing),
    "date": CleaningRule("sale_date", parse_warehouse_date),
    "status": CleaningRule("status", null_if_missing),
    "fulfilment": CleaningRule("fulfilment", null_if_missing),
    "style": CleaningRule("style", null_if_missing),
    "sku": CleaningRule("sku", null_if_missing),
    "asin": CleaningRule("asin", null_if_missing),
    "courier_status": CleaningRule("courier_status", null_if_missing),
    "qty": CleaningRule(
        "qty", lambda text: F.zeroifnull(parse_quantity(text, "bigint"))
    ),
    "amount": CleaningRule("amount", lambda text: F.zeroifnull(parse_double(text))),
    "b2b": CleaningRule(
        "b2b", lambda text: map_values(text, {"True": True, "False": False})
    ),
    "currency": CleaningRule("currency", null_if_missing),
}


def clean_warehouse_sales(
    raw: DataFrame, keep: Sequence[str | Column] = ()
) -> DataFrame:
    """Parse every row into the 13 typed warehouse columns. `keep` lists raw columns to prepend."""
    require_columns(raw, get_source_columns(WAREHOUSE_RULES))
    return raw.select(*keep, *alias_columns(apply_rules(WAREHOUSE_RULES)))


def read_warehouse_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the domestic sales in `data_dir` and apply the warehouse cleaning rules."""
    return clean_warehouse_sales(read_feed(spark, data_dir, DOMESTIC_SALES))

"""Clean the multi-channel price sheet and its revisions without dropping any rows."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from tallyloom.feeds import CHANNELS, PRICE_LIST, PRICE_REVISIONS
from tallyloom.functions.numbers import parse_digits
from tallyloom.functions.text import null_if_empty
from tallyloom.operators.columns import convert_columns
from tallyloom.sources.parquet import read_feed, write_parquet
from tallyloom.sources.scratch import resolve_output_folder

# The numeric columns of a price row: weight, unit cost, previous prices and channel prices.
PRICE_INT_COLUMNS = ("weight", "tp", "mrp_old", "final_mrp_old", *CHANNELS)

# The key columns of a price row, mapped from raw name to cleaned name.
PRICE_KEYS = {
    "row_index": "index",
    "sku": "sku",
    "catalog_name": "catalog",
    "category": "category",
}


def clean_pricing(
    raw: DataFrame, int_columns: Collection[str] = PRICE_INT_COLUMNS
) -> DataFrame:
    """Move the key columns to the front and parse any `int_columns` present as integers.

    Only digits and commas are accepted, so a weight of `0.3` becomes null; omit the column from
    `int_columns` to keep it as a string. Other columns pass through, with empty strings as null.
    """
    df = raw.withColumnsRenamed(PRICE_KEYS)
    string_cols = [
        name
        for name, dtype in df.dtypes
        if dtype == "string" and name not in int_columns
    ]
    key_cols = [name for name in PRICE_KEYS.values() if name in df.columns]
    df = convert_columns(df, string_cols, null_if_empty, first=key_cols)
    return convert_columns(df, int_columns, parse_digits)


def read_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the price sheet in `data_dir`."""
    return clean_pricing(read_feed(spark, data_dir, PRICE_LIST))


def read_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the price revisions in `data_dir`."""
    return clean_pricing(read_feed(spark, data_dir, PRICE_REVISIONS))


def run_clean_pricing(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Clean the price sheet and write it to Parquet."""
    return write_parquet(
        read_pricing(spark, data_dir),
        resolve_output_folder(spark, output_root, "pricing"),
    )

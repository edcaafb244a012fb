"""Compute the size curve of each garment category for inventory planning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.text import label_key
from tallyloom.operators.aggregates import sum_by
from tallyloom.plans.cleaning.warehouse import read_warehouse_sales
from tallyloom.sources.parquet import write_parquet
from tallyloom.sources.scratch import resolve_output_folder
from tallyloom.sources.tables import CatalogTable


def size_mix_by_category(sales: DataFrame) -> DataFrame:
    """Return units sold per normalised category and size, and each size's share of its category."""
    raw_units = sum_by(
        sales.filter(F.col("qty") > 0), ["category", "size"], "qty", "units"
    )
    normalised_labels = [
        label_key(F.col(name)).alias(name) for name in ("category", "size")
    ]
    size_units = sum_by(raw_units, normalised_labels, "units", "units")
    totals = sum_by(
        size_units, [F.col("category").alias("of_category")], "units", "total"
    )
    return size_units.join(
        totals, F.col("category").eqNullSafe(F.col("of_category"))
    ).select(
        "category",
        "size",
        "units",
        (F.col("units") / F.col("total")).alias("unit_share"),
    )


def run_size_mix_by_category(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Report each category's size mix from the given warehouse table or a new Parquet snapshot."""
    if table:
        return size_mix_by_category(CatalogTable(spark, table).read())
    output_dir = resolve_output_folder(spark, output_root, "warehouse_sales")
    return size_mix_by_category(
        write_parquet(read_warehouse_sales(spark, data_dir), output_dir)
    )

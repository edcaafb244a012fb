"""Fuzzy matching of customer name variants in the manually maintained ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.text import digest, plain_name
from tallyloom.operators.aggregates import sum_and_count_by
from tallyloom.operators.components import with_component_totals
from tallyloom.operators.filters import drop_missing
from tallyloom.operators.spelling import build_single_edit_edges
from tallyloom.plans.cleaning.exports import read_exports
from tallyloom.sources.scratch import materialize


def group_customer_names(exports: DataFrame) -> DataFrame:
    """Return each customer name with its group's most common spelling, spelling count and revenue.

    Two names are linked if their edit distance is at most 1, ignoring case, spaces, full stops and
    commas. Groups are the connected components of the resulting graph.
    """
    totals = sum_and_count_by(
        drop_missing(exports, "customer"),
        ["customer"],
        "gross_amount",
        "revenue",
        "lines",
    )
    normalized = F.col("plain")
    names = materialize(
        totals.withColumn("plain", plain_name(F.col("customer"))).withColumn(
            "form", digest(normalized)
        )
    )
    groups = with_component_totals(
        names.drop("plain"),
        "form",
        build_single_edit_edges(names, "form", "plain"),
        main_name=F.min(F.struct(-F.col("lines"), "customer"))["customer"],
        spellings=F.count("*"),
        group_revenue=F.sum("revenue").cast("double"),
    )
    return groups.select("customer", "main_name", "spellings", "group_revenue")


def run_customer_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the spelling variants of each export customer's name."""
    return group_customer_names(read_exports(spark, data_dir))

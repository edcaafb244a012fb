"""Validate delivered files before loading and profile their contents."""

from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.feeds import CSV_DROPS, DOMESTIC_SALES, EXPORT_SALES, PRICE_LIST
from tallyloom.functions.csv_text import count_fields
from tallyloom.functions.rowwise import first_matching_label
from tallyloom.functions.text import null_if_empty
from tallyloom.operators.columns import normalize_name
from tallyloom.plans.cleaning.exports import EXPORT_RULES
from tallyloom.plans.cleaning.prices import PRICE_KEYS
from tallyloom.plans.cleaning.rules import get_source_columns
from tallyloom.plans.cleaning.warehouse import WAREHOUSE_RULES
from tallyloom.plans.drops.reading import explode_data_lines, parse_files
from tallyloom.sources.parquet import read_feed
from tallyloom.sources.scratch import materialize

# Normalized header names required for each feed.
REQUIRED_HEADERS = {
    label: sorted(normalize_name(feed.headers[name]) for name in columns)
    for label, feed, columns in (
        ("sales", DOMESTIC_SALES, get_source_columns(WAREHOUSE_RULES)),
        ("international", EXPORT_SALES, get_source_columns(EXPORT_RULES)),
        ("pricing", PRICE_LIST, PRICE_KEYS),
    )
}

OK, RESENT = "ok", "resent"


def validate_files(
    drops: DataFrame, processed_files: DataFrame | None = None
) -> DataFrame:
    """Return each file's `verdict`, `missing_columns` and content `digest` in place of its text.

    The verdict is the first of `unknown_feed`, `empty`, `name_clash`, `missing_column`, `resent`
    and `ok` that applies. A file is `resent` if it duplicates the feed and text of an earlier
    delivery, either in `drops` or in the `processed_files` of previous runs.
    """
    required = F.create_map(*map(F.lit, chain.from_iterable(REQUIRED_HEADERS.items())))
    names = F.filter(F.coalesce("names", F.array()), lambda name: name != "")
    missing = F.array_except(F.try_element_at(required, "feed"), names)
    files = materialize(
        parse_files(drops).select(
            "file_id",
            "feed",
            "file_name",
            "delivered_at",
            F.sha2("csv_text", 256).alias("digest"),
            F.col("header").isNull().alias("is_empty"),
            (F.array_distinct(names) != names).alias("has_clash"),
            null_if_empty(F.array_join(missing, ",")).alias("missing_columns"),
        )
    )

    # Join back on `file_id` rather than `digest` to avoid skew from heavily duplicated content.
    first_file_id = F.min(F.struct("delivered_at", "file_id"))["file_id"]
    candidates = files
    if processed_files is not None:
        candidates = files.unionByName(
            processed_files.filter(_is_ok()), allowMissingColumns=True
        )
    originals = candidates.groupBy("feed", "digest").agg(first_file_id.alias("file_id"))
    originals = originals.select("file_id", F.lit(True).alias("is_original"))

    verdict = first_matching_label(
        {
            "unknown_feed": ~F.col("feed").isin(*REQUIRED_HEADERS),
            "empty": F.col("is_empty"),
            "name_clash": F.col("has_clash"),
            "missing_column": F.col("missing_columns").isNotNull(),
            RESENT: F.col("is_original").isNull(),
            OK: F.lit(True),
        }
    )
    verdicts = files.join(originals, "file_id", "left").withColumn("verdict", verdict)
    return verdicts.drop("is_empty", "has_clash", "is_original")


def find_superseded_files(processed_files: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return previously accepted files now found to be duplicates, with the `original` file ID."""
    originals = verdicts.filter(_is_ok()).select(
        "feed", "digest", F.col("file_id").alias("original")
    )
    duplicates = processed_files.filter(_is_ok()).join(originals, ["feed", "digest"])
    return duplicates.withColumn("verdict", F.lit(RESENT))


def get_rejected_files(drops: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the full records of rejected files, with their `verdict` and `missing_columns`."""
    rejected = verdicts.filter(~_is_ok()).select(
        "file_id", "verdict", "missing_columns"
    )
    return drops.join(rejected, "file_id")


def check_csv_drops(drops: DataFrame) -> DataFrame:
    """Return each file's verdict, row count and counts of rows with too few or too many fields."""
    field_count_diff = count_fields(F.col("line")) - F.array_size("header")
    row_counts = (
        explode_data_lines(drops)
        .select("file_id", field_count_diff.alias("surplus"))
        .groupBy("file_id")
        .agg(
            F.count("*").alias("data_rows"),
            F.count_if(F.col("surplus") < 0).alias("short_rows"),
            F.count_if(F.col("surplus") > 0).alias("long_rows"),
        )
    )
    verdicts = validate_files(drops).select("file_id", "verdict", "missing_columns")
    return verdicts.join(row_counts, "file_id", "left").fillna(0)


def _is_ok() -> Column:
    return F.col("verdict") == OK


def run_check_csv_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered file's header and field counts, and detect duplicate files."""
    return check_csv_drops(read_feed(spark, data_dir, CSV_DROPS))

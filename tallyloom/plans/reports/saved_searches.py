"""Evaluate saved SKU searches in batches."""

from collections.abc import Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.errors import InputError
from tallyloom.feeds import SKU_SEARCHES
from tallyloom.functions.text import is_pattern, matches_pattern
from tallyloom.operators.filters import drop_missing
from tallyloom.plans.cleaning.prices import read_pricing
from tallyloom.plans.reports.prices import max_price_diff_across_platforms
from tallyloom.sources.parquet import read_feed


def evaluate_saved_searches(
    searches: DataFrame,
    spreads: DataFrame,
    patterns_per_scan: int = 64,
    max_patterns: int = 10_000,
) -> DataFrame:
    """Return each search's match count and maximum price spread, or nulls if it is invalid.

    Distinct patterns are inlined as literals in the price scan, so each regex is compiled once per
    task, whereas a join would recompile it for every row. Query plan size is limited, so exceeding
    `max_patterns` raises `InputError` rather than silently dropping patterns.
    """
    validated = searches.select(
        "search_id",
        F.coalesce("search_text", F.lit("")).alias("pattern"),
        is_pattern(F.col("search_text")).alias("is_valid"),
    )
    valid_patterns = (
        validated.filter("is_valid").select("pattern").distinct().take(max_patterns + 1)
    )
    if len(valid_patterns) > max_patterns:
        raise InputError(
            f"More than {max_patterns} different patterns; answer them in parts"
        )
    batch_results = [
        _count_matches(spreads, [row.pattern for row in batch])
        for batch in batched(valid_patterns, patterns_per_scan)
    ]
    match_stats = reduce(
        DataFrame.unionByName, batch_results or [_count_matches(spreads, [""])]
    )
    return validated.join(match_stats, "pattern", "left").select(
        "search_id",
        "is_valid",
        F.when(F.col("is_valid"), F.zeroifnull("match_count")).alias("match_count"),
        "widest_diff",
    )


def _count_matches(spreads: DataFrame, patterns: Sequence[str]) -> DataFrame:
    matched_patterns = F.array(
        *[
            F.when(matches_pattern(F.col("sku"), pattern), pattern)
            for pattern in patterns
        ]
    )
    matches = spreads.select(
        F.explode(matched_patterns).alias("pattern"), "max_channel_diff"
    )
    return (
        drop_missing(matches, "pattern")
        .groupBy("pattern")
        .agg(
            F.count("*").alias("match_count"),
            F.max("max_channel_diff").alias("widest_diff"),
        )
    )


def run_answer_saved_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all saved SKU searches, flagging invalid patterns instead of failing."""
    spreads = max_price_diff_across_platforms(read_pricing(spark, data_dir))
    return evaluate_saved_searches(read_feed(spark, data_dir, SKU_SEARCHES), spreads)

"""Fuzzy-match strings within edit distance 1 without pairwise comparisons."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def build_single_edit_edges(df: DataFrame, node_col: str, text_col: str) -> DataFrame:
    """Build edges connecting nodes whose strings differ by one insertion, deletion or substitution.

    Each string is expanded into all of its (prefix, wildcard, suffix) patterns, where the wildcard
    either replaces a character or is inserted. Unlike strings that share a deletion variant,
    strings that share a pattern are always within one edit, so pairs need no verification and
    each node is linked to the pattern's minimum node. Patterns are stored as 128-bit hashes, and
    the number of strings per pattern is bounded by the alphabet size.
    """
    length = F.length(text_col)
    split_pos = F.col("_cut")
    gap_width = F.col("_gap")
    prefix = F.left(text_col, split_pos)
    suffix = F.substr(text_col, split_pos + gap_width + 1)
    patterns = (
        df.select(node_col, text_col)
        .distinct()
        .withColumn("_gap", F.explode(F.lit([0, 1])))
        .withColumn("_cut", F.explode(F.sequence(F.lit(0), length)))
        .filter(split_pos + gap_width <= length)
        .select(
            node_col,
            F.xxhash64(prefix, suffix).alias("_low"),
            F.xxhash64(suffix, prefix).alias("_high"),
        )
    )
    hub = F.min(node_col).over(Window.partitionBy("_low", "_high"))
    return patterns.select(node_col, hub.alias("hub")).filter(
        F.col(node_col) != F.col("hub")
    )

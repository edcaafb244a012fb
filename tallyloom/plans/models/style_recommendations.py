"""Recommend styles that export customers have not bought yet.

Customers tend to buy from a few collections. These are learnt as style groups by label propagation
over all purchases, and each customer is recommended the most popular styles in the groups they buy
from. The cost is linear in the number of purchases, even for a customer who buys everything: no
style pairs are generated, and customers are never cross-joined with styles.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.dates import date_literal
from tallyloom.operators.aggregates import sum_by
from tallyloom.operators.filters import drop_missing, exclude_value
from tallyloom.operators.joins import Lookup, lookup_join
from tallyloom.operators.ranking import with_row_numbers, top_per_group
from tallyloom.plans.cleaning.exports import read_exports
from tallyloom.sources.scratch import materialize

# Fallback group of all styles, used when a customer's own groups yield too few candidates.
_ALL_STYLES_GROUP = ""


def recommend_export_styles(exports: DataFrame, before: date, k: int = 10) -> DataFrame:
    """Return each customer's top `k` unpurchased styles, using purchases prior to `before`.

    A style's score is its buyer count times the customer's share of its group's sales lines.
    """
    purchases = drop_missing(exclude_value(exports, "style"), "customer").filter(
        (F.col("pieces") > 0) & (F.col("date") < date_literal(before))
    )
    history = materialize(
        purchases.groupBy("customer", "style").agg(F.count("*").alias("lines"))
    )
    group_and_fallback = F.explode(F.array("group", F.lit(_ALL_STYLES_GROUP)))
    grouped = lookup_join(history, cluster_styles(history))
    grouped = materialize(grouped.withColumn("group", group_and_fallback))

    buyer_counts = grouped.groupBy("group", "style").agg(F.count("*").alias("buyers"))
    ranking = with_row_numbers(
        buyer_counts, [F.desc("buyers"), "style"], "rank", within=["group"]
    )
    # If a customer has bought n styles in a group, its top n + k are enough to find k new ones.
    ranks = F.explode(F.sequence(F.lit(1), F.col("styles") + k))
    candidate_ranks = (
        grouped.groupBy("customer", "group")
        .agg(F.sum("lines").alias("lines"), F.count("*").alias("styles"))
        .withColumn("rank", ranks)
    )
    volumes = Lookup.of(sum_by(grouped, ["group"], "lines", "volume"), "group")
    joined = lookup_join(
        materialize(candidate_ranks), Lookup.of(ranking, "group", "rank"), volumes
    )

    share = F.when(
        F.col("group") != _ALL_STYLES_GROUP, F.col("lines") / F.col("volume")
    )
    candidates = (
        joined.groupBy("customer", "style")
        .agg(
            F.max(share * F.col("buyers")).alias("score"),
            F.max("buyers").alias("buyers"),
        )
        .join(history, ["customer", "style"], "left_anti")
    )
    order = [F.desc_nulls_last("score"), F.desc("buyers"), "style"]
    return top_per_group(candidates, ["customer"], order, k).select(
        "customer", "place", "style"
    )


def cluster_styles(history: DataFrame, num_iterations: int = 3) -> Lookup:
    """Assign each `style` a `group` by label propagation, weighted by `lines` per `customer`.

    Every style starts in its own group. Each iteration assigns customers to their highest-scoring
    group, then does the same for styles.
    """
    groups = Lookup.of(
        history.select("style", F.col("style").alias("group")).distinct(), "style"
    )
    edges_by_node_col = {}
    for node_col in ("customer", "style"):
        totals = Lookup.of(sum_by(history, [node_col], "lines", "own_lines"), node_col)
        edges_by_node_col[node_col] = materialize(lookup_join(history, totals))
    total_lines = history.agg(F.sum("lines")).first()[0] or 1
    for _ in range(num_iterations):
        for node_col, edges in edges_by_node_col.items():
            groups = _assign_best_groups(
                lookup_join(edges, groups), node_col, total_lines
            )
    return groups


def _assign_best_groups(edges: DataFrame, key: str, total_lines: int) -> Lookup:
    """Assign each customer or style to the group where its lines most exceed the expected count.

    Without subtracting the count expected by chance, one very large customer would pull all styles
    into its group. All nodes use the same tie-breaker, so neighbours converge on the same group.
    """
    votes = materialize(sum_by(edges, [key, "own_lines", "group"], "lines", "lines"))
    volumes = Lookup.of(sum_by(votes, ["group"], "lines", "volume"), "group")
    excess_lines = F.round(
        F.col("lines") - F.col("own_lines") / total_lines * F.col("volume")
    )
    best_group = F.max(F.struct(excess_lines, F.xxhash64("group"), "group"))["group"]
    return Lookup.of(
        lookup_join(votes, volumes).groupBy(key).agg(best_group.alias("group")), key
    )


def run_recommend_export_styles(
    spark: SparkSession, data_dir: str, before: date = date(2022, 10, 1), k: int = 10
) -> DataFrame:
    """Recommend styles that each export customer has not bought yet, ten by default."""
    return recommend_export_styles(read_exports(spark, data_dir), before, k)

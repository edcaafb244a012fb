"""Connected components: group rows that are transitively linked by shared keys.

The graph is contracted iteratively: each node merges into its lowest-ranked neighbour under a
fixed pseudo-random ordering, and edges are rewritten in terms of the merged nodes. Each iteration
processes a fraction of the previous one, so the iteration count is logarithmic in the longest
path. See Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.columns import alias_columns
from tallyloom.operators.filters import drop_missing
from tallyloom.operators.joins import Lookup, lookup_join
from tallyloom.sources.scratch import materialize


def build_shared_key_edges(df: DataFrame, node_col: str, key_col: str) -> DataFrame:
    """Build edges connecting all nodes that share a non-null key.

    Each node is linked only to the minimum node for its key. This gives the same connectivity as
    linking every pair, with one edge per row.
    """
    keyed_df = drop_missing(df, key_col).select(key_col, node_col)
    ranges = keyed_df.groupBy(key_col).agg(
        F.min(node_col).alias("hub"), F.max(node_col).alias("last")
    )
    hubs = ranges.filter(F.col("hub") != F.col("last")).drop("last")
    return lookup_join(keyed_df, Lookup.of(hubs, key_col)).select(node_col, "hub")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated `node` and its `component`, identified by an arbitrary member.

    `edges` must have two columns of the same type and is treated as undirected.
    """
    edges = _deduplicate_edges(edges)
    mappings = []
    while not edges.isEmpty():
        mapping = _find_representatives(edges)
        mappings.append(mapping)
        edges = _deduplicate_edges(
            _replace_with_representatives(edges, mapping, "left", "right")
        )

    if not mappings:
        return edges.toDF("node", "component")
    # Compose the mappings in reverse so each join is only as large as that iteration's mapping.
    components = mappings.pop()
    for mapping in reversed(mappings):
        components = Lookup.of(
            _replace_with_representatives(mapping.rows, components, "leader"), "node"
        )
    return components.rows.toDF("node", "component")


def with_component_totals(
    df: DataFrame, node_col: str, edges: DataFrame, **aggs: Column
) -> DataFrame:
    """Add `aggs` to each row, computed over the connected component of its node."""
    components = Lookup.of(connected_components(edges), "node")
    labeled_df = materialize(
        _replace_with_representatives(
            df.withColumn("group", F.col(node_col)), components, "group"
        )
    )
    totals = Lookup.of(labeled_df.groupBy("group").agg(*alias_columns(aggs)), "group")
    return lookup_join(labeled_df, totals).select(*df.columns, *aggs)


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges, drop self-loops and materialize the result."""
    endpoints = edges.select(F.least(*edges.columns), F.greatest(*edges.columns)).toDF(
        "left", "right"
    )
    return materialize(endpoints.filter(F.col("left") != F.col("right")).distinct())


def _find_representatives(edges: DataFrame) -> Lookup:
    """Map each node to a representative by taking up to three hops to the lowest-hash neighbour."""

    def sort_key(name: str) -> Column:
        return F.struct(F.xxhash64(name).alias("rank"), F.col(name).alias("node"))

    endpoints = edges.select(
        F.explode(F.array("left", "right")).alias("node"),
        F.least(sort_key("left"), sort_key("right")).alias("first"),
    )
    parents = Lookup.of(
        endpoints.groupBy("node").agg(F.min("first")["node"].alias("leader")), "node"
    )
    return Lookup.of(
        _replace_with_representatives(
            _replace_with_representatives(parents.rows, parents, "leader"),
            parents,
            "leader",
        ),
        "node",
    )


def _replace_with_representatives(
    df: DataFrame, mapping: Lookup, *cols: str
) -> DataFrame:
    """Replace the nodes in `cols` with their representatives, leaving unmapped nodes unchanged."""
    joined_df = lookup_join(
        df, *[mapping.renamed(name, f"_{name}") for name in cols], how="left"
    )
    mapped_df = joined_df.withColumns(
        {name: F.coalesce(f"_{name}", name) for name in cols}
    )
    return mapped_df.select(*df.columns)

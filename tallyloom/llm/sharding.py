"""Partition documents into shards of nearly equal byte size using Karmarkar-Karp differencing.

Each indivisible group starts as a partial partition with one non-empty subset. The two partial
partitions with the largest spread are merged, largest subset with smallest, until one remains.

To run this in parallel, groups are ranked by size and assigned in tiers, largest first. Each tier
is split round-robin into blocks of bounded size, and each block receives its share of the current
shard loads as an extra partial partition. Small groups thus offset the skew from very large ones,
as in a sequential run. The last tier is a single block of the smallest groups, which evens out the
remaining imbalance.
"""

import heapq
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.corpus import unique_column_name, text_or_empty
from tallyloom.operators.joins import Lookup, lookup_join
from tallyloom.operators.ranking import with_row_numbers
from tallyloom.sources.scratch import materialize

_HEADER_BYTES = 16
_TIER_GROWTH = 64


def stored_size_bytes() -> Column:
    """Return a document's size in a shard, in bytes: its UTF-8 text plus a fixed header."""
    return F.octet_length(text_or_empty()).cast("long") + _HEADER_BYTES


def shard_documents(
    docs: DataFrame,
    num_shards: int,
    cols: Sequence[str | Column] = ("*",),
    block_groups: int = 8_192,
) -> DataFrame:
    """Return `cols` plus each row's `shard` and `slot`, both zero-based and contiguous.

    Identical texts go to the same shard regardless of skew, and null text is treated as empty.
    Shards are balanced by total `stored_size_bytes` as far as those groups allow. Slots are ordered
    by text hash, so each shard has a deterministic pseudo-random order. Pass only ids in `cols` to
    build a manifest without shuffling any text.

    Duplicate rows and rows with a null id all get a slot. Selected columns named `shard` or `slot`
    are overwritten. Empty input produces empty output.
    """
    if num_shards < 1 or block_groups < 1:
        raise ValueError("shards and block_groups must be positive")
    keys = [
        "doc_id",
        F.xxhash64(text_or_empty()).alias("group"),
        stored_size_bytes().alias("size"),
    ]
    keyed = materialize(docs.select(*keys, F.struct(*cols).alias("row")))
    groups = materialize(keyed.groupBy("group").agg(F.sum("size").alias("size")))
    shard_lookup = Lookup.of(
        _assign_groups_to_shards(groups, num_shards, block_groups), "group"
    )
    assigned = materialize(lookup_join(keyed, shard_lookup))
    numbered = with_row_numbers(
        assigned, ["group", "doc_id"], "place", within=["shard"]
    )
    temp_col = unique_column_name(numbered.select("row.*"), "spot")
    return (
        numbered.select("row.*", F.struct("shard", "place").alias(temp_col))
        .withColumns(
            {"shard": F.col(temp_col)["shard"], "slot": F.col(temp_col)["place"] - 1}
        )
        .drop(temp_col)
    )


def assign_by_largest_differencing(sizes: np.ndarray, loads: np.ndarray) -> np.ndarray:
    """Return the shard assigned to each item in `sizes`, given the existing shard `loads`."""
    num_items, num_shards = len(sizes), len(loads)
    shards_by_load = np.argsort(-loads, kind="stable")
    # Each partial partition is a row of subset sums in descending order. The last row is `loads`.
    sums = np.zeros((num_items + 1, num_shards), np.int64)
    sums[:num_items, 0], sums[num_items] = sizes, loads[shards_by_load]
    heap = list(zip((sums[:, -1] - sums[:, 0]).tolist(), range(num_items + 1)))
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        (_, target), (_, source) = heapq.heappop(heap), heapq.heappop(heap)
        combined = sums[target] + sums[source, ::-1]
        order = np.argsort(-combined, kind="stable")
        sums[target] = combined[order]
        merges.append((target, source, order))
        heapq.heappush(heap, (int(sums[target, -1] - sums[target, 0]), target))

    # Backtrack through the merges to map each original subset to its final subset.
    final_subset = np.empty((num_items + 1, num_shards), np.int32)
    final_subset[heap[0][1]] = np.arange(num_shards)
    for target, source, order in reversed(merges):
        final_subset[target, order] = final_subset[target].copy()
        final_subset[source] = final_subset[target, ::-1]
    subset_to_shard = np.empty(num_shards, np.int32)
    subset_to_shard[final_subset[num_items]] = shards_by_load
    return subset_to_shard[final_subset[:num_items, 0]]


def _assign_groups_to_shards(
    groups: DataFrame, num_shards: int, block_groups: int
) -> DataFrame:
    """Assign each `group` a `shard`, collecting only one total per shard after each tier."""
    ranked = materialize(with_row_numbers(groups, [F.desc("size"), "group"], "rank"))
    assignments = ranked.select("group", F.lit(0).alias("shard")).filter(F.lit(False))
    loads = np.zeros(num_shards, np.int64)
    for first, last in _iter_tier_ranges(ranked.count(), block_groups):
        num_blocks = (last - first) // block_groups + 1
        tier_groups = ranked.filter(F.col("rank").between(first, last))
        tier_assignments = materialize(
            _assign_tier_to_shards(tier_groups, num_blocks, loads)
        )
        for shard, size in tier_assignments.groupBy("shard").sum("size").collect():
            loads[shard] += size
        assignments = assignments.unionByName(tier_assignments.drop("size"))
    return assignments


def _iter_tier_ranges(num_groups: int, block_groups: int) -> Iterator[tuple[int, int]]:
    """Yield each tier's inclusive rank range: one block, growing tiers, then one final block."""
    tail_offset = min(num_groups, max(block_groups, num_groups - block_groups))
    offset, tier_size = 0, block_groups
    while offset < num_groups:
        last = (
            min(offset + tier_size, tail_offset) if offset < tail_offset else num_groups
        )
        yield offset + 1, last
        offset, tier_size = last, tier_size * _TIER_GROWTH


def _assign_tier_to_shards(
    tier: DataFrame, num_blocks: int, loads: np.ndarray
) -> DataFrame:
    def assign_block(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        block = block.sort_by("rank")
        block_loads = (loads + key[0].as_py()) // num_blocks
        shard = assign_by_largest_differencing(block["size"].to_numpy(), block_loads)
        return pa.table(
            {"group": block["group"], "size": block["size"], "shard": shard}
        )

    blocks = tier.withColumn("block", F.col("rank") % num_blocks).repartition(
        num_blocks, "block"
    )
    return blocks.groupBy("block").applyInArrow(
        assign_block, "group long, size long, shard int"
    )

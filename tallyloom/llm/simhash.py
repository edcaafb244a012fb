"""Find near-duplicate documents using SimHash and an inverted index of fingerprint bytes.

Fingerprints within Hamming distance d match in at least 8 - d of their 8 bytes. The index maps each
(position, byte) to a posting list of distinct fingerprints. A count filter keeps the pairs that
share at least that many posting lists, and these candidates are verified by exact Hamming distance.

A single-byte posting list would hold 1/256 of the corpus, so Spark first intersects the lists: each
combination of a pair's first few matching positions is one grouping key. An oversized group is
intersected with one more list. Tasks then count matches at the remaining positions in each group.
"""

from collections.abc import Container, Iterator
from itertools import batched, combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.arrays import Batches, slice_by_size, concat_ranges, iter_text_blocks
from tallyloom.llm.corpus import limit_arrow_batches, row_as_struct
from tallyloom.operators.components import connected_components
from tallyloom.operators.joins import Lookup, lookup_join
from tallyloom.operators.ranking import top_per_group
from tallyloom.sources.scratch import materialize

_SEED = 42
_FINGERPRINT_BYTES = 8
_COUNT_FILTER_MATCHES = 2
_SHINGLES_PER_BATCH = 60_000
_PAIRS_PER_BATCH = 1 << 20
_BLOCK_BYTES = 4 << 20


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text, as a long.

    ASCII letters are lowercased and words are split on ASCII whitespace. Each shingle of
    `shingle_words` words is hashed with XXH64, and a bit is set if more than half of the hashes set
    it. A shorter text is a single shingle; null, empty and blank texts have the fingerprint 0.
    """

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        fingerprint_bytes = b"".join(
            _fingerprint(text, shingle_words)
            for block in iter_text_blocks(texts, _BLOCK_BYTES)
            for text in block.cast(pa.large_binary()).to_pylist()
        )
        return pa.array(np.frombuffer(fingerprint_bytes, "<i8"))

    return compute_fingerprints(text)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    group_limit: int = 4_096,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the smallest id in its group).

    Groups are the connected components of fingerprints within Hamming distance `max_distance`.
    All texts without words share a group. Duplicate rows are preserved. A row with a null id is
    grouped like any other but contributes no id, so a group of only such rows has a null
    `component_id`. Other columns are ignored, and empty input produces empty output.
    """
    grouped = _with_component_ids(docs, shingle_words, max_distance, group_limit)
    return grouped.select(
        "row.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    group_limit: int = 4_096,
) -> DataFrame:
    """Keep exactly one full row, with the smallest id, per `find_near_duplicate_groups` group."""
    leaders = _with_component_ids(
        docs, shingle_words, max_distance, group_limit
    ).select("leader")
    # Identical join key types on both sides let the join reuse the deduplication shuffle.
    join_key = _row_key().cast(leaders.schema["leader"].dataType)
    keyed_docs = docs.select(join_key.alias("leader"), row_as_struct(docs).alias("doc"))
    deduplicated = top_per_group(
        keyed_docs, ["leader"], [F.xxhash64(F.col("doc").cast("string"))], 1
    )
    return deduplicated.join(leaders.distinct(), "leader", "left_semi").select("doc.*")


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, group_limit: int = 4_096
) -> DataFrame:
    """Build edges (`left`, `right`) connecting each distinct `fingerprint` to its near duplicates.

    Verified pairs are reduced to star graphs with the same connectivity, so the edge count of a
    dense cluster is linear in its size. `group_limit` affects only the execution plan.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError(
            f"max_distance must lie between 0 and {_FINGERPRINT_BYTES - 1}"
        )

    def generate_edges(batches: Batches) -> Batches:
        for batch in batches:
            sizes = batch["members"].value_lengths().to_numpy()
            for chunk in slice_by_size(sizes, _PAIRS_PER_BATCH // _FINGERPRINT_BYTES):
                members = batch["members"][chunk].flatten().to_numpy()
                masks = batch["mask"][chunk].to_numpy()
                for left, right in _count_filter(
                    members, sizes[chunk], masks, max_distance
                ):
                    is_match = (
                        np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
                    )
                    yield pa.record_batch(
                        _to_star_edges(left[is_match], right[is_match]),
                        ["left", "right"],
                    )

    groups = (
        _build_candidate_buckets(fingerprints, max_distance, group_limit)
        .groupBy("mask", "shared")
        .agg(F.sort_array(F.collect_list("fingerprint")).alias("members"))
        .filter(F.size("members") > 1)
    )
    # Star edges depend on batch boundaries, so materialize to avoid mixing output across retries.
    return materialize(groups.mapInArrow(generate_edges, "left long, right long"))


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *[
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ]
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for batch in batched(hashes, _SHINGLES_PER_BATCH):
        bits = np.unpackbits(np.frombuffer(b"".join(batch), np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(batch)
    return np.packbits(2 * bit_counts > num_shingles)[::-1].tobytes()


def _row_key() -> Column:
    """Build a key that distinguishes rows with null or duplicate ids and sorts smallest id first."""
    return F.struct(
        F.isnull("doc_id").alias("no_id"), "doc_id", F.xxhash64("text").alias("text")
    )


def _with_component_ids(
    docs: DataFrame, shingle_words: int, max_distance: int, group_limit: int
) -> DataFrame:
    limit_arrow_batches(docs.sparkSession)
    fingerprint = simhash(F.col("text"), shingle_words).alias("fingerprint")
    rows = materialize(docs.select(_row_key().alias("row"), fingerprint))
    fingerprints = materialize(
        rows.groupBy("fingerprint").agg(F.min("row").alias("first"))
    )
    edges = build_fingerprint_edges(fingerprints, max_distance, group_limit)
    components = connected_components(edges).toDF("fingerprint", "component")
    members = materialize(fingerprints.join(components, "fingerprint"))
    component_leaders = members.groupBy("component").agg(F.min("first").alias("leader"))
    member_leaders = lookup_join(
        members, Lookup.of(component_leaders, "component")
    ).select("fingerprint", "leader")
    leaders = fingerprints.join(member_leaders, "fingerprint", "left").select(
        "fingerprint", F.coalesce("leader", "first").alias("leader")
    )
    return lookup_join(rows, Lookup.of(leaders, "fingerprint"))


def _build_candidate_buckets(
    fingerprints: DataFrame, max_distance: int, group_limit: int
) -> DataFrame:
    """Assign each `fingerprint` to (`mask`, `shared`) buckets so that every near pair shares one.

    Bucket splitting stops at 8 - d fixed positions, where the d free bytes bound the bucket size.
    """
    min_matches = _FINGERPRINT_BYTES - max_distance
    num_fixed = max(1, min_matches - _COUNT_FILTER_MATCHES)
    masks = [
        _byte_mask(positions)
        for positions in combinations(range(num_fixed + max_distance), num_fixed)
    ]
    buckets = _explode_by_mask(fingerprints, F.array(*masks))
    finalized_buckets = []
    while num_fixed < min_matches:
        sizes = buckets.groupBy("mask", "shared").count()
        oversized = Lookup.of(
            sizes.filter(F.col("count") > group_limit), "mask", "shared"
        )
        if oversized.rows.isEmpty():
            break
        flagged = materialize(lookup_join(buckets, oversized, how="left"))
        finalized_buckets.append(flagged.filter(F.isnull("count")).drop("count"))
        num_fixed, mask = num_fixed + 1, F.col("mask")
        extended_masks = [
            F.when(
                mask.bitwiseAND(_byte_mask(range(pos, _FINGERPRINT_BYTES))) == 0,
                mask.bitwiseOR(_byte_mask([pos])),
            )
            for pos in range(num_fixed + max_distance)
        ]
        buckets = _explode_by_mask(
            flagged.filter(F.isnotnull("count")),
            F.array_compact(F.array(*extended_masks)),
        )
    for finalized in finalized_buckets:
        buckets = buckets.unionByName(finalized)
    return buckets


def _byte_mask(positions: Container[int]) -> Column:
    mask_bytes = bytes(
        255 * (position in positions) for position in range(_FINGERPRINT_BYTES)
    )
    return F.lit(int.from_bytes(mask_bytes, "little", signed=True)).cast("long")


def _explode_by_mask(fingerprints: DataFrame, masks: Column) -> DataFrame:
    exploded = fingerprints.select(F.explode(masks).alias("mask"), "fingerprint")
    return exploded.withColumn("shared", F.col("fingerprint").bitwiseAND(F.col("mask")))


def _count_filter(
    members: np.ndarray, sizes: np.ndarray, masks: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the pairs within each group that share at least 8 - d bytes, in bounded batches."""
    group_ids = np.repeat(np.arange(len(sizes)), sizes)
    is_fixed = _to_byte_matrix(masks) != 0
    matches_needed = _FINGERPRINT_BYTES - max_distance - is_fixed.sum(axis=1)
    # A group handles the pairs whose first matches are its fixed positions, so only later ones count.
    # If the mask fixes all required matches, its last posting list supplies the pairs.
    first_position = (
        _FINGERPRINT_BYTES - is_fixed[:, ::-1].argmax(axis=1) - (matches_needed == 0)
    )
    member_ids, positions = np.nonzero(
        np.arange(_FINGERPRINT_BYTES) >= first_position[group_ids, None]
    )
    keys = (
        group_ids[member_ids] * _FINGERPRINT_BYTES + positions
    ) * 256 + _to_byte_matrix(members)[member_ids, positions]

    order = np.argsort(keys, kind="stable")
    postings = member_ids[order]
    ranks = np.argsort(order)
    candidate_counts = np.searchsorted(keys[order], keys, "right") - ranks - 1
    for probes in slice_by_size(
        np.bincount(member_ids, candidate_counts).astype(np.int64), _PAIRS_PER_BATCH
    ):
        entries = slice(*np.searchsorted(member_ids, [probes.start, probes.stop]))
        candidates = postings[
            concat_ranges(ranks[entries] + 1, candidate_counts[entries])
        ]
        pair_keys = (
            np.repeat(member_ids[entries], candidate_counts[entries]) * len(members)
            + candidates
        )
        pairs, match_counts = np.unique(pair_keys, return_counts=True)
        left, right = np.divmod(pairs, len(members))
        meets_threshold = match_counts >= matches_needed[group_ids[left]]
        yield members[left[meets_threshold]], members[right[meets_threshold]]


def _to_byte_matrix(values: np.ndarray) -> np.ndarray:
    return values.astype("<i8").view(np.uint8).reshape(-1, _FINGERPRINT_BYTES)


def _to_star_edges(left: np.ndarray, right: np.ndarray) -> list[np.ndarray]:
    """Return an edge from each non-root node to the smallest node in its connected component."""
    nodes, edges = np.unique(np.concatenate([left, right]), return_inverse=True)
    edges = edges.reshape(2, -1)
    root = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        edges = root[edges]
    is_leaf = root != np.arange(len(nodes))
    return [nodes[is_leaf], nodes[root[is_leaf]]]

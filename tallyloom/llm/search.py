"""Exact top-k inner-product search over vectors bucketed by norm.

A vector p can score t against a query q only if their cosine is at least t / (|q| |p|). Using a
bucket's largest norm for |p|, or its smallest if t is negative, gives the query's local threshold.
Above 1, the bucket is skipped. Near 1, the query's largest coordinates restrict those of p to
narrow ranges. Otherwise p can only be pruned by its norm. The remaining candidates are verified
with the exact inner product. See Teflioudi, Gemulla and Mykytiuk, "LEMP: fast retrieval of large
entries in a matrix product" (2015).

Every query first searches the largest-norm vectors to initialize its threshold t. Query blocks are
then joined only to the vector blocks whose norms are large enough to reach their thresholds.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tallyloom.llm.arrays import Batches, concat_ranges
from tallyloom.operators.ranking import with_row_numbers, top_per_group
from tallyloom.sources.scratch import materialize

# Floating-point bounds are relaxed by this tolerance so that rounding never prunes a valid match.
_MARGIN = 1e-6
_FOCUS_COORDINATES = 4
_MAX_SAMPLED_BLOCKS = 1_024
_PAIRS_PER_BATCH = 1 << 14
# Use coordinate pruning when it leaves less than this fraction of a bucket to verify.
_PRUNING_THRESHOLD = 0.05


def quantize(vector: Column, scale: int) -> Column:
    """Return floor(scale * x) for each component, or null if any is null or not finite."""
    all_finite = F.forall(vector, lambda x: F.abs(x) < np.inf)
    return F.when(
        all_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


@dataclass(frozen=True)
class NormBucketSearch:
    """Top-`k` inner-product search. Block and bucket sizes affect the plan, never the result."""

    k: int = 5
    block_queries: int = 512
    block_vectors: int = 8_192
    bucket_vectors: int = 1_024

    def __post_init__(self) -> None:
        if min(self.k, self.block_queries, self.block_vectors, self.bucket_vectors) < 1:
            raise ValueError("k and all sizes must be positive")

    def top_k(self, queries: DataFrame, vectors: DataFrame) -> DataFrame:
        """Return each query's top `k` matches as (`query_id`, `rank`, `vec_id`, `score`).

        Both inputs need `vec_id` and an integer `vector`. Ranks start at 1, with ties broken by the
        smaller `vec_id`. Self-matches are excluded, and a query gets fewer than `k` matches if
        there are too few vectors. Rows with a null id or vector are dropped; duplicate ids are
        deduplicated, keeping the greatest vector. Vectors with fewer dimensions are zero-padded,
        and scores that overflow 64 bits are clamped to the long range. Other columns are ignored,
        and the result is empty if either input is.
        """
        blocks = materialize(self._vector_blocks(_with_norms(vectors)))
        prepared_queries = materialize(
            _with_norms(queries).withColumn("floor", F.lit(-np.inf))
        )
        initial_probes = self._query_blocks(prepared_queries).withColumn(
            "block", F.lit(0)
        )
        initial_top_k = materialize(self._best(self._visit(initial_probes, blocks)))

        thresholds = initial_top_k.filter(F.col("rank") == self.k).select(
            F.col("query_id").alias("vec_id"),
            F.col("score").cast("double").alias("kth"),
        )
        with_thresholds = prepared_queries.join(thresholds, "vec_id", "left")
        probes = (
            self._query_blocks(
                with_thresholds.withColumn("floor", F.coalesce("kth", "floor"))
            )
            .withColumn("reach", _blocks_to_visit(blocks, F.col("shortest")))
            .filter(F.col("reach") > 1)
            .select(
                "queries",
                F.explode(F.sequence(F.lit(1), F.col("reach") - 1)).alias("block"),
            )
        )
        return self._best(
            self._visit(probes, blocks).unionByName(initial_top_k.drop("rank"))
        )

    def _vector_blocks(self, vectors: DataFrame) -> DataFrame:
        # Among identical vectors only the first k can rank, plus one to replace a self-match.
        eligible = materialize(
            top_per_group(vectors, ["vector"], ["vec_id"], self.k + 1)
        )
        return _group_into_blocks(
            eligible, [F.desc("norm"), "vec_id"], self.block_vectors
        ).agg(
            F.collect_list(F.struct("vec_id", "vector")).alias("vectors"),
            F.max("norm").alias("longest"),
        )

    def _query_blocks(self, queries: DataFrame) -> DataFrame:
        """Group queries into blocks by the minimum vector norm needed to reach their threshold."""
        min_norm = F.zeroifnull(F.try_divide("floor", "norm")) * (1 - _MARGIN)
        blocks = _group_into_blocks(
            queries.withColumn("needed", min_norm),
            ["needed", "vec_id"],
            self.block_queries,
        )
        return blocks.agg(
            F.collect_list(F.struct("vec_id", "vector", "floor")).alias("queries"),
            F.min("needed").alias("shortest"),
        ).drop("block")

    def _visit(self, probes: DataFrame, blocks: DataFrame) -> DataFrame:
        """Search each `block` with its `queries`, using a salted join to spread the load."""
        k, bucket_size = self.k, self.bucket_vectors

        def search(batches: Batches) -> Batches:
            for batch in batches:
                for queries, vectors in zip(batch["queries"], batch["vectors"]):
                    yield _search_block(queries.values, vectors.values, k, bucket_size)

        parallelism = probes.sparkSession.sparkContext.defaultParallelism
        # Load is skewed toward early blocks: every query probes the first one.
        copies = F.ceil(parallelism / (F.col("block") + 1))
        salted = probes.withColumn(
            "copy", F.pmod(F.xxhash64(F.array_min("queries.vec_id")), copies)
        )
        replicas = blocks.withColumn(
            "copy", F.explode(F.sequence(F.lit(0), copies - 1))
        )
        joined = (
            salted.hint("merge")
            .join(replicas, ["block", "copy"])
            .select("queries", "vectors")
        )
        return joined.mapInArrow(search, "query_id long, vec_id long, score long")

    def _best(self, scores: DataFrame) -> DataFrame:
        best = top_per_group(scores, ["query_id"], [F.desc("score"), "vec_id"], self.k)
        return best.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


@dataclass(frozen=True)
class Vectors:
    """An integer matrix with one vector per row, plus the vectors' ids and norms."""

    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, rows: pa.StructArray, width: int) -> "Vectors":
        """Build from structs of `vec_id` and `vector`, zero-padded to `width` components."""
        sizes = rows.field("vector").value_lengths().to_numpy()
        values = np.zeros((len(rows), width), np.int64)
        components = rows.field("vector").flatten().fill_null(0).to_numpy()
        values.ravel()[concat_ranges(np.arange(len(rows)) * width, sizes)] = components
        return cls(
            rows.field("vec_id").to_numpy(), values, np.linalg.norm(values, axis=1)
        )

    def __getitem__(self, rows: slice | np.ndarray) -> "Vectors":
        return Vectors(self.ids[rows], self.values[rows], self.norms[rows])

    def directions(self) -> np.ndarray:
        """Return the vectors normalized to unit length. Zero vectors stay zero."""
        return self.values / np.maximum(self.norms, 1)[:, None]


def find_bucket_candidates(
    queries: Vectors, thresholds: np.ndarray, bucket: Vectors, wanted: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs covering each query's top `wanted` scores that reach its threshold.

    The bucket must be sorted by descending norm.
    """
    max_scores = queries.norms * bucket.norms[0]
    # For a negative threshold, the lowest cosine bound comes from the smallest norm.
    norms = np.where(thresholds < 0, bucket.norms[-1], bucket.norms[0])
    min_cosines = thresholds / np.maximum(queries.norms * norms, _MARGIN) - _MARGIN
    active = np.flatnonzero(min_cosines <= 1)
    focus, low, high = _coordinate_ranges(
        queries[active].directions(), min_cosines[active]
    )
    coordinates = np.ascontiguousarray(bucket.directions().T)
    mins = coordinates.min(axis=1)[focus]
    maxs = coordinates.max(axis=1)[focus]
    overlap = np.minimum(high, maxs) - np.maximum(low, mins) + _MARGIN
    is_selective = (overlap.clip(0) / (maxs - mins + _MARGIN)).prod(
        axis=1
    ) < _PRUNING_THRESHOLD

    in_range = np.ones((is_selective.sum(), len(bucket.ids)), bool)
    for axis, lower, upper in zip(
        focus[is_selective].T, low[is_selective].T, high[is_selective].T
    ):
        in_range &= (coordinates[axis] >= lower[:, None]) & (
            coordinates[axis] <= upper[:, None]
        )
    range_rows, range_cols = np.nonzero(in_range)

    rest = active[~is_selective]
    slack = max_scores[rest] * _MARGIN
    rows, cols = _norm_pruned_candidates(
        queries[rest], thresholds[rest], slack, bucket, wanted
    )
    return np.append(active[is_selective][range_rows], rest[rows]), np.append(
        range_cols, cols
    )


def _search_block(
    query_rows: pa.StructArray, block: pa.StructArray, k: int, bucket_size: int
) -> pa.RecordBatch:
    """Find each query's top `k` in a block, raising thresholds per bucket, largest norms first."""
    sizes = [
        rows.field("vector").value_lengths().to_numpy().max()
        for rows in (query_rows, block)
    ]
    queries = Vectors.of(query_rows, max(1, *sizes))
    vectors = Vectors.of(block, max(1, *sizes))
    vectors = vectors[np.argsort(-vectors.norms)]
    thresholds = query_rows.field("floor").to_numpy().copy()
    best = np.empty((3, 0), np.int64)
    for start in range(0, len(vectors.ids), bucket_size):
        bucket = vectors[start : start + bucket_size]
        rows, cols = find_bucket_candidates(queries, thresholds, bucket, k + 1)
        for i in range(0, len(rows), _PAIRS_PER_BATCH):
            query_idx = rows[i : i + _PAIRS_PER_BATCH]
            vector_idx = cols[i : i + _PAIRS_PER_BATCH]
            scores = _exact_products(queries[query_idx], bucket[vector_idx])
            matches = np.stack([query_idx, bucket.ids[vector_idx], scores])
            best = np.hstack([best, matches[:, queries.ids[query_idx] != matches[1]]])
            best = best[:, np.lexsort((best[1], -best[2], best[0]))]
            rank = np.arange(best.shape[1]) - np.searchsorted(best[0], best[0])
            thresholds[best[0, rank == k - 1]] = best[2, rank == k - 1]
            best = best[:, rank < k]
    return pa.record_batch(
        [queries.ids[best[0]], *best[1:]], ["query_id", "vec_id", "score"]
    )


def _exact_products(left: Vectors, right: Vectors) -> np.ndarray:
    products = np.einsum("ij,ij->i", left.values, right.values)
    may_overflow = np.flatnonzero(left.norms * right.norms >= 2.0**62)
    exact = (left.values[may_overflow].astype(object) * right.values[may_overflow]).sum(
        axis=1
    )
    products[may_overflow] = exact.clip(-(2**63), 2**63 - 1)
    return products


def _coordinate_ranges(
    directions: np.ndarray, min_cosines: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each query's largest coordinates and their feasible ranges under its cosine bound."""
    focus = np.argsort(-np.abs(directions), axis=1)[:, :_FOCUS_COORDINATES]
    axis_angles = np.arccos(np.take_along_axis(directions, focus, axis=1).clip(-1, 1))
    max_angle = np.arccos(min_cosines.clip(-1, 1))[:, None]
    low, high = (
        np.cos((axis_angles + delta).clip(0, np.pi))
        for delta in (max_angle, -max_angle)
    )
    return focus, low - _MARGIN, high + _MARGIN


def _norm_pruned_candidates(
    queries: Vectors,
    thresholds: np.ndarray,
    slack: np.ndarray,
    bucket: Vectors,
    wanted: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Prune vectors by norm, score the rest, and return the index pairs of the top candidates."""
    min_norm = np.min(
        (thresholds - slack) / np.maximum(queries.norms, _MARGIN), initial=np.inf
    )
    eligible = bucket.values[: np.count_nonzero(bucket.norms >= min_norm)]
    products = queries.values.astype(float) @ eligible.T.astype(float)
    is_candidate = products >= (thresholds - slack)[:, None]
    over_limit = np.flatnonzero(is_candidate.sum(axis=1) > wanted)
    if len(over_limit):
        cutoff = np.partition(products[over_limit], -wanted, axis=1)[:, -wanted]
        is_candidate[over_limit] = (
            products[over_limit] >= (cutoff - slack[over_limit])[:, None]
        )
    return np.nonzero(is_candidate)


def _with_norms(rows: DataFrame) -> DataFrame:
    """Drop nulls, deduplicate to one `vector` per id, and add its `norm`."""
    valid = rows.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    ).dropna()
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + F.zeroifnull(x) ** 2
    )
    deduplicated = valid.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    return deduplicated.withColumn("norm", F.sqrt(squared_norm))


def _blocks_to_visit(blocks: DataFrame, min_norm: Column) -> Column:
    """Bound the number of leading blocks that reach `min_norm`, using an evenly spaced sample."""
    stride = blocks.count() // _MAX_SAMPLED_BLOCKS + 1
    sampled_blocks = (
        blocks.filter(F.col("block") % stride == 0).select("longest").collect()
    )
    max_norms = F.lit([row.longest for row in sampled_blocks]).cast("array<double>")
    return F.size(F.filter(max_norms, lambda norm: norm >= min_norm)) * stride


def _group_into_blocks(
    rows: DataFrame, order: list[str | Column], block_size: int
) -> GroupedData:
    numbered = with_row_numbers(rows, order, "number")
    return numbered.groupBy(F.floor((F.col("number") - 1) / block_size).alias("block"))

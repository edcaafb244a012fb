"""Tests for top-k inner product search against a brute-force reference."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyloom.llm.search import (
    NormBucketSearch,
    Vectors,
    find_bucket_candidates,
    quantize,
)
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_rows_equal, make_df, collect_tuples

VECTORS_SCHEMA = "vec_id long, vector array<long>"
SMALL_SEARCH = NormBucketSearch(
    k=5, block_queries=7, block_vectors=90, bucket_vectors=16
)


def brute_force_top_k(queries, vectors, k):
    for query_id, query in queries:
        scores = [
            (-sum(map(int.__mul__, query, v)), i) for i, v in vectors if i != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -negated_score


def make_clustered_vectors(rng, count):
    centroids = rng.normal(size=(12, 8))
    centroids *= 1_000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    return centroids[rng.integers(12, size=count)] + rng.normal(
        scale=8, size=(count, 8)
    )


VECTOR_DISTRIBUTIONS = {
    "skewed lengths": lambda rng: rng.normal(size=(500, 8))
    * rng.lognormal(4, 1.5, (500, 1)),
    "tight clusters": lambda rng: make_clustered_vectors(rng, 500),
    "ties and zeros": lambda rng: rng.integers(-1, 2, (500, 3)),
    "beyond doubles": lambda rng: 2**30 + rng.integers(0, 3, (500, 4)),
}


@pytest.mark.parametrize("shape", VECTOR_DISTRIBUTIONS)
def test_top_k_matches_brute_force(spark, shape):
    vectors = list(
        enumerate(
            VECTOR_DISTRIBUTIONS[shape](np.random.default_rng(2)).astype(int).tolist()
        )
    )
    queries = vectors[::10] + [(1_000, [-x for x in vectors[1][1]])]
    result = SMALL_SEARCH.top_k(
        make_df(spark, VECTORS_SCHEMA, queries), make_df(spark, VECTORS_SCHEMA, vectors)
    )
    assert_rows_equal(result, brute_force_top_k(queries, vectors, 5))


@pytest.mark.parametrize(
    "search", [NormBucketSearch(), SMALL_SEARCH], ids=["one block", "many blocks"]
)
def test_low_norm_vectors_rank_first_when_all_scores_are_negative(spark, search):
    high_norm = [[-50, 1_000 + i] for i in range(1_023)]
    low_norm = [[-i, 0] for i in range(1, 201)]
    vectors = list(enumerate([[5_000, 0], *high_norm, *low_norm]))
    result = search.top_k(
        make_df(spark, VECTORS_SCHEMA, vectors[:1]),
        make_df(spark, VECTORS_SCHEMA, vectors),
    )
    assert_rows_equal(result, brute_force_top_k(vectors[:1], vectors, 5))


def test_ignores_nulls_and_deduplicates_ids(spark):
    valid_rows = [(1, [1, 2]), (2, [-3]), (3, []), (4, [2, 2, 9])]
    edge_case_rows = [(None, [9, 9]), (5, None), (1, [1, 2]), (4, [0, 0])]
    df = with_conflicting_columns(
        make_df(spark, VECTORS_SCHEMA, valid_rows + edge_case_rows)
    )
    assert_rows_equal(
        SMALL_SEARCH.top_k(df, df), brute_force_top_k(valid_rows, valid_rows, 5)
    )


def test_large_vector_scores_saturate_instead_of_overflowing(spark):
    df = make_df(
        spark,
        VECTORS_SCHEMA,
        [(1, [2**40, 1]), (2, [2**40, 0]), (3, [3, 1]), (4, [-(2**41)])],
    )
    expected = [(1, 1, 2, 2**63 - 1), (1, 2, 3, 3 * 2**40 + 1), (1, 3, 4, -(2**63))]
    assert_rows_equal(SMALL_SEARCH.top_k(df.filter("vec_id = 1"), df), expected)


def test_empty_queries_or_vectors_return_no_rows(spark):
    df = make_df(spark, VECTORS_SCHEMA, [(1, [1])])
    empty_df = make_df(spark, VECTORS_SCHEMA, [])
    assert (
        SMALL_SEARCH.top_k(df, empty_df).count()
        == SMALL_SEARCH.top_k(empty_df, df).count()
        == 0
    )


def test_quantize_returns_null_for_invalid_vectors(spark, either_ansi_mode):
    invalid_vectors = [None, [0.5, None], [float("nan")], [float("-inf")]]
    df = make_df(
        spark,
        "v array<float>",
        [(v,) for v in [[0.5, -0.001, 1e30], [], *invalid_vectors]],
    )
    result = collect_tuples(df.select(quantize(F.col("v"), 256)))
    assert [vector for (vector,) in result] == [[128, -1, 2**63 - 1], [], *[None] * 4]


def test_thresholds_prune_by_coordinates_and_skip_low_norm_buckets():
    values = make_clustered_vectors(np.random.default_rng(3), 600).astype(int)
    bucket = Vectors(np.arange(600), values, np.linalg.norm(values, axis=1))
    bucket = bucket[np.argsort(-bucket.norms)]
    scores = bucket.values[:20] @ bucket.values.T
    thresholds = np.sort(scores)[:, -5].astype(float)
    candidates = set(
        zip(*find_bucket_candidates(bucket[:20], thresholds, bucket, wanted=600))
    )
    assert set(zip(*np.nonzero(scores >= thresholds[:, None]))) < candidates
    assert len(candidates) < scores.size / 8
    assert not len(
        find_bucket_candidates(bucket[:20], 2 * thresholds, bucket, wanted=600)[0]
    )

"""Tests for the output schemas and checksums of the query jobs on edge-case documents."""

import hashlib
import zlib

import numpy as np
import pytest

from tallyloom.llm import queries
from tallyloom.llm.__main__ import main
from tests.llm import test_packing, test_search, test_simhash, test_substring_dedup
from tests.llm.corpora import documents, make_edge_case_rows
from tests.support import assert_rows_equal, collect_tuples

ROWS = make_edge_case_rows()


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("odd")
    documents(spark, ROWS).write.parquet(f"{input_dir}/documents.parquet")
    return str(input_dir)


def columns(df):
    return ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)


def test_nearest_vectors(spark, data_dir):
    embeddings = collect_tuples(
        spark.read.parquet(f"{data_dir}/embeddings.parquet")["vec_id", "embedding"]
    )
    vectors = [
        (i, np.floor(256 * np.array(v)).astype(int).tolist()) for i, v in embeddings
    ]
    result = queries.run_nearest_vectors(spark, data_dir)
    assert columns(result) == "query_id bigint, rank int, vec_id bigint, score bigint"
    assert_rows_equal(
        result,
        test_search.brute_force_top_k(
            [v for v in vectors if v[0] % 50 == 0], vectors, 5
        ),
    )


def test_cli_writes_shard_manifest(spark, odd_dir, tmp_path):
    main(["shard_documents", odd_dir, f"{tmp_path}/out"])
    result = spark.read.parquet(f"{tmp_path}/out")
    assert columns(result) == (
        "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, "
        "grown_shard int"
    )
    texts = [(doc_id, (text or "").encode()) for doc_id, text in ROWS]
    expected = [
        (doc_id, len(data) + 16, zlib.crc32(data), "bytes", None)
        for doc_id, data in texts
    ]
    assert_rows_equal(result.drop("shard", "slot"), expected)


def test_signatures(spark, odd_dir):
    result = queries.run_fingerprint_documents(spark, odd_dir)
    assert columns(result) == "doc_id bigint, signature array<int>"
    assert [len(signature) for _, signature in collect_tuples(result)] == [64] * len(
        ROWS
    )


def test_substring_deduplication(spark, odd_dir):
    result = queries.run_remove_repeats(spark, odd_dir)
    assert columns(result) == (
        "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    )
    expected = [
        (
            doc_id,
            len(deduped) + n_removed,
            n_removed,
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, spans, deduped in test_substring_dedup.brute_force_dedup(ROWS, 50)
        for n_removed in [sum(end - start for start, end in spans)]
    ]
    assert_rows_equal(result, expected)


def test_held_out_fold_assignment(spark, odd_dir):
    result = queries.run_score_documents(spark, odd_dir)
    assert columns(result) == (
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
        "base_score double, score double, bits_per_byte double"
    )
    expected = [
        (i, i is not None and zlib.crc32(str(i).encode()) % 7 == 2) for i, _ in ROWS
    ]
    assert_rows_equal(result.select("doc_id", "held_out"), expected)


def test_hexadecimal_fingerprints(spark, odd_dir):
    result = queries.run_near_duplicate_groups(spark, odd_dir)
    assert columns(result) == "doc_id bigint, fingerprint string, component_id bigint"
    clusters = test_simhash.brute_force_clusters(ROWS)
    assert_rows_equal(
        result,
        [
            (i, f"{bits % 2**64:016x}", component_id)
            for i, bits, component_id in clusters
        ],
    )


def test_piece_checksums(spark, odd_dir):
    result = queries.run_pack_documents(spark, odd_dir)
    assert columns(result) == (
        "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
        "sequence_id bigint, offset bigint, size_class int"
    )
    (ids,) = test_packing.encode_full_texts(
        [dict(ROWS)[9]], test_packing.get_tokenizer_path()
    )
    ids = np.array([*ids, 1], "<u4")
    pieces = collect_tuples(
        result.filter("doc_id = 9").select("start", "length", "ids_crc32")
    )
    assert sum(length for _, length, _ in pieces) == len(ids)
    assert all(
        crc == zlib.crc32(ids[start : start + length]) for start, length, crc in pieces
    )

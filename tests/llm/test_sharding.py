"""Tests for shard balancing with the largest differencing method (Karmarkar-Karp)."""

import random
from collections import Counter, defaultdict

import numpy as np

from tallyloom.llm.sharding import assign_by_largest_differencing, shard_documents
from tests.llm.corpora import documents, make_edge_case_rows, with_conflicting_columns
from tests.support import collect_tuples


def validate_and_get_shard_sizes(result, expected_rows, num_shards):
    """Validate rows, duplicate co-location and slot numbering; return sorted shard sizes in bytes."""
    assignments = collect_tuples(result.select("doc_id", "text", "shard", "slot"))
    assert Counter(row[:2] for row in assignments) == Counter(expected_rows)
    shard_by_text = {}
    slots_by_shard = defaultdict(list)
    shard_sizes = [0] * num_shards
    for _, text, shard, slot in assignments:
        assert shard_by_text.setdefault(text or "", shard) == shard
        slots_by_shard[shard].append(slot)
        shard_sizes[shard] += len((text or "").encode()) + 16
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sorted(shard_sizes)


def test_differencing_beats_greedy_on_the_classic_example():
    sizes = np.array([8, 7, 6, 5, 4])
    shards = assign_by_largest_differencing(sizes, np.zeros(2, int))
    assert sorted(np.bincount(shards, sizes)) == [14, 16]


def test_differencing_accounts_for_initial_loads():
    sizes = np.random.default_rng(0).integers(1, 100, 300)
    loads = np.array([0, 2_000, 70, 900])
    assert (
        np.ptp(loads + np.bincount(assign_by_largest_differencing(sizes, loads), sizes))
        <= 2
    )


def test_balances_shards_across_blocks_with_oversized_group(spark, either_scale):
    rng = random.Random(4)
    texts = [f"{i}" + "é" * int(rng.lognormvariate(4, 1)) for i in range(2_000)]
    rows = list(enumerate(texts + ["huge " * 30] * 1_000 + ["large " * 20] * 200))
    result = shard_documents(documents(spark, rows), 8, block_groups=200)
    *other_sizes, largest_size = validate_and_get_shard_sizes(result, rows, 8)
    assert largest_size == 1_000 * 166
    assert (
        other_sizes[-1] - other_sizes[0]
        <= sorted(len(text.encode()) + 16 for text in texts)[8]
    )


def test_preserves_edge_case_rows_and_input_columns(spark):
    result = shard_documents(
        with_conflicting_columns(documents(spark, make_edge_case_rows())), 40
    )
    validate_and_get_shard_sizes(result, make_edge_case_rows(), 40)
    assert set(collect_tuples(result.select("size", "group", "`a.b`"))) == {
        ("size", "group", "a.b")
    }


def test_empty_input_returns_no_rows(spark):
    assert shard_documents(documents(spark, []), 4).count() == 0

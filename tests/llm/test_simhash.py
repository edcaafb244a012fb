"""Tests for SimHash near-duplicate grouping against brute-force pairwise comparison."""

import random
import re
from collections import Counter

import pytest
import xxhash

from tallyloom.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicate_groups,
)
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df, collect_tuples


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return to_signed_int64(
        sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))
    )


def find_close_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def find_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in components[left]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_clusters(rows):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    distinct = {value for _, value in fingerprints}
    components = find_components(distinct, find_close_pairs(distinct, 2))
    for doc_id, value in fingerprints:
        member_ids = [
            i
            for i, other in fingerprints
            if other in components[value] and i is not None
        ]
        yield doc_id, value, min(member_ids, default=None)


@pytest.mark.parametrize(
    ("distance", "limit"), [(0, 99), (1, 3), (2, 4_096), (2, 3), (3, 20)]
)
def test_edges_give_same_connected_components_as_brute_force(spark, distance, limit):
    rng, fingerprints = random.Random(distance), set()
    for _ in range(300):
        value = rng.getrandbits(64)
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 1))
        )
        fingerprints |= {to_signed_int64(value), to_signed_int64(value ^ flip_mask)}
    for _ in range(400):
        fingerprints.add(
            to_signed_int64(
                sum(1 << bit for bit in rng.sample(range(0, 64, 2), rng.randint(3, 5)))
            )
        )
    df = make_df(spark, "fingerprint long", [(value,) for value in fingerprints])
    edges = collect_tuples(build_fingerprint_edges(df, distance, limit))
    assert find_components(fingerprints, edges) == find_components(
        fingerprints, find_close_pairs(fingerprints, distance)
    )


def test_groups_match_brute_force_on_edit_chains_and_edge_cases(spark, either_scale):
    rng = random.Random(8)
    words = generate_text(rng, 600).split()
    rows = make_edge_case_rows()
    for doc_id in rng.sample(range(100, 900), 60):
        words[rng.randrange(600)] = "edited"
        rows.append((doc_id, " ".join(words)))
    expected = list(brute_force_clusters(rows))
    assert len({row[2] for row in expected}) < len({row[1] for row in expected}) - 10
    assert_rows_equal(
        find_near_duplicate_groups(with_conflicting_columns(documents(spark, rows))),
        expected,
    )


def test_deduplication_keeps_one_complete_row_per_group(spark):
    rows = [
        (1, None),
        (2, ""),
        (4, "a b c"),
        (4, "a b c"),
        (5, "A  b c"),
        (4, "x y"),
        (None, "z"),
    ]
    docs = with_conflicting_columns(documents(spark, rows + [(None, "x y")]))
    result = drop_near_duplicates(docs)
    assert result.dtypes == docs.dtypes
    actual = Counter(collect_tuples(result.select("doc_id", "text")))
    assert actual == Counter([(1, None), (4, "a b c"), (4, "x y"), (None, "z")])


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0

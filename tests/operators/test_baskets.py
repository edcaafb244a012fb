"""Compare basket counts with brute-force subset enumeration at several wide-basket thresholds."""

import random
from collections import Counter
from itertools import combinations, permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyloom.operators.baskets import (
    Baskets,
    find_frequent_itemsets,
    find_top_cooccurring_items,
)
from tests.support import assert_rows_equal, make_df, collect_tuples

rng = random.Random(4)
ITEMS = [f"{letter}{n}" for letter in "aBé" for n in range(8)]
BASKETS = [rng.sample(ITEMS[:12], rng.randint(1, 5)) for _ in range(100)]
BASKETS += [rng.sample(ITEMS, size) for size in (24, 20, 15, 9, 8)]


@pytest.fixture(
    params=[1_000, 8, 2], ids=["none wide", "some wide", "wide beyond one word"]
)
def baskets(spark, request):
    rows = [
        (basket_id, item)
        for basket_id, items in enumerate(BASKETS)
        for item in items * 2
    ]
    return Baskets.of(
        make_df(spark, "id int, thing string", rows), "id", "thing", request.param
    )


@pytest.mark.parametrize("min_shared", [1, 2])
def test_top_cooccurring_items(baskets, min_shared):
    item_counts = Counter(item for items in BASKETS for item in items)
    pair_counts = Counter(pair for items in BASKETS for pair in permutations(items, 2))
    expected = []
    for item in item_counts:
        ranked_items = sorted(
            (-n, b)
            for (a, b), n in pair_counts.items()
            if a == item and n >= min_shared
        )
        for _, other in ranked_items[:3]:
            pair_count = pair_counts[item, other]
            lift = pair_count * len(BASKETS) / item_counts[item] / item_counts[other]
            expected.append((item, other, pair_count, lift))
    assert_rows_equal(find_top_cooccurring_items(baskets, 3, min_shared), expected)


def test_frequent_itemsets(baskets, either_scale):
    itemset_counts = Counter(
        itemset
        for items in BASKETS
        for size in range(1, 5)
        for itemset in combinations(sorted(items), size)
    )
    expected = [
        (list(itemset), count)
        for itemset, count in itemset_counts.items()
        if count >= 4
    ]
    assert any(len(itemset) == 4 for itemset, _ in expected)
    assert_rows_equal(find_frequent_itemsets(baskets, 4, 4), expected)


def test_wide_baskets_avoid_pair_explosion(spark):
    """Enumerating pairs for two baskets of 200,000 items each would produce 80 billion rows."""
    df = spark.range(200_000).select("id", F.explode(F.lit(["x", "y"])).alias("order"))
    baskets = Baskets.of(df, "order", "id")
    top_items_df = (
        find_top_cooccurring_items(baskets, 2, 2)
        .filter("item IN (0, 199999)")
        .drop("lift")
    )
    assert_rows_equal(
        top_items_df, [(0, 1, 2), (0, 2, 2), (199999, 0, 2), (199999, 1, 2)]
    )
    assert collect_tuples(find_frequent_itemsets(baskets, 3, 4)) == []


@pytest.mark.parametrize(("orders", "styles"), [(20, 4_000), (100, 1_000)])
def test_many_overlapping_wide_baskets(spark, orders, styles):
    incidence = (np.random.default_rng(1).random((orders, styles)) < 0.5).astype(
        np.float32
    )
    cooccurrence = incidence.T @ incidence * (1 - np.eye(styles, dtype=np.float32))
    top_items = np.argsort(-cooccurrence, axis=1, kind="stable")[:, :3].tolist()
    expected = [
        (a, b, int(cooccurrence[a, b])) for a in range(styles) for b in top_items[a]
    ]
    expected = [pair for pair in expected if pair[2] >= 2]
    df = make_df(
        spark, "id int, thing int", map(tuple, np.argwhere(incidence).tolist())
    )
    assert_rows_equal(
        find_top_cooccurring_items(Baskets.of(df, "id", "thing"), 3, 2).drop("lift"),
        expected,
    )

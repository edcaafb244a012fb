"""Compare connected components with a pure-Python flood fill."""

import random
from collections import defaultdict
from itertools import combinations

from pyspark.sql import functions as F

from tallyloom.operators.components import (
    connected_components,
    build_shared_key_edges,
    with_component_totals,
)
from tallyloom.operators.spelling import build_single_edit_edges
from tests.support import assert_rows_equal, make_df, collect_tuples


def flood_fill_components(edges):
    components = []
    for edge in edges:
        overlapping = [component for component in components if component & set(edge)]
        components = [
            component for component in components if component not in overlapping
        ]
        components.append(frozenset(edge).union(*overlapping))
    return {component for component in components if len(component) > 1}


def collect_components(components_df):
    nodes_by_component = defaultdict(set)
    for node, component in collect_tuples(components_df):
        nodes_by_component[component].add(node)
    return set(map(frozenset, nodes_by_component.values()))


def test_handles_stars_cycles_self_loops_and_duplicate_edges(spark, either_scale):
    rng = random.Random(3)
    edges = [(0, leaf) for leaf in range(1, 60)] + [(70, 70), (71, 72), (72, 71)]
    edges += [(rng.randrange(100, 160), rng.randrange(100, 160)) for _ in range(35)]
    components_df = connected_components(make_df(spark, "a int, b int", edges))
    assert collect_components(components_df) == flood_fill_components(edges)


def test_long_chain_forms_single_component(spark):
    chain_df = spark.range(5_000).select("id", (F.col("id") + 1).alias("next"))
    assert collect_components(connected_components(chain_df)) == {
        frozenset(range(5_001))
    }


def test_null_keys_and_keys_matching_node_ids_do_not_connect_nodes(spark):
    rows = [
        ("a", "x"),
        ("b", "x"),
        ("b", "y"),
        ("c", "y"),
        ("c", None),
        ("d", None),
        ("x", "a"),
    ]
    df = make_df(spark, "name string, key string", rows)
    edges_df = build_shared_key_edges(df, "name", "key")
    totals_df = with_component_totals(
        df.select("name").distinct(), "name", edges_df, size=F.count("*")
    )
    assert_rows_equal(totals_df, [("a", 3), ("b", 3), ("c", 3), ("d", 1), ("x", 1)])


def test_single_edit_components_match_pairwise_comparison(spark):
    def is_one_edit_apart(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        shorter, longer = sorted((a, b), key=len)
        deletion_indices = range(len(longer)) if len(longer) == len(shorter) + 1 else []
        return any(longer[:i] + longer[i + 1 :] == shorter for i in deletion_indices)

    rng = random.Random(5)
    words = {"".join(rng.choices("ab1é😀", k=rng.randint(3, 7))) for _ in range(400)}
    words |= {"", "z", "xy", "yx", "w" * 3_000 + "a", "w" * 3_000 + "b"}
    df = make_df(spark, "id string, word string", [(word, word) for word in words])
    edges = collect_tuples(build_single_edit_edges(df, "id", "word"))
    expected = flood_fill_components(
        [pair for pair in combinations(words, 2) if is_one_edit_apart(*pair)]
    )
    assert all(is_one_edit_apart(*edge) for edge in edges)
    assert flood_fill_components(edges) == expected and len(expected) > 10

"""Compare ranks, running totals and medians with pure-Python results on skewed data."""

import random
from statistics import median_low

import pytest
from pyspark.sql import functions as F

from tallyloom.operators import ranking
from tests.support import assert_rows_equal, make_df, collect_tuples

rng = random.Random(1)
ROWS = [
    (rng.choice([*["hot"] * 3, "cold", None, f"rare-{n % 40}"]), n, rng.randint(-5, 60))
    for n in range(600)
]


@pytest.fixture
def rows(spark):
    return make_df(spark, "key string, position int, value int", ROWS)


def test_top_k_breaks_ties_by_the_smaller_key(spark):
    df = make_df(
        spark, "k string, v int", [("b", 2), ("c", 1), ("c", 2), ("B", 2), ("a", 2)]
    )
    assert collect_tuples(ranking.top_keys(df, "k", "v", 3)) == [("c",), ("B",), ("a",)]


@pytest.mark.parametrize("within", [[], ["key"]])
def test_running_totals(rows, either_scale, within):
    expected = []
    for row in ROWS:
        group = [other for other in ROWS if not within or other[0] == row[0]]
        running_total = sum(value for _, position, value in group if position >= row[1])
        expected.append((*row, running_total, sum(value for *_, value in group)))
    totals_df = ranking.with_running_totals(
        rows, [F.desc("position")], {"v": F.col("value")}, within
    )
    assert_rows_equal(totals_df, expected)


def test_row_numbers(rows, either_scale):
    expected = [
        (*row, sum(other[0] == row[0] for other in ROWS[: row[1] + 1])) for row in ROWS
    ]
    assert_rows_equal(
        ranking.with_row_numbers(rows, ["position"], "n", within=["key"]), expected
    )


def test_lower_median(rows, either_scale):
    values_by_key = {
        key: [row[2] for row in ROWS if row[0] == key] for key, _, _ in ROWS
    }
    expected = [
        (key, len(values), median_low(values)) for key, values in values_by_key.items()
    ]
    assert_rows_equal(ranking.lower_median(rows, ["key"], "value"), expected)

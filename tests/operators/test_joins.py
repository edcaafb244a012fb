"""Test that skew-aware joins match standard joins and distribute hot keys across partitions."""

import random

import pytest
from pyspark.sql import functions as F

from tallyloom.operators.dimensions import Dimension
from tallyloom.operators.joins import (
    HotKeys,
    Lookup,
    as_of_join,
    lookup_join,
    skewed_many_to_many_join,
)
from tallyloom.session import temporary_settings
from tests.support import assert_rows_equal, make_df, collect_tuples

rng = random.Random(2)
FACTS = [
    (
        rng.choice(["hot", "hot", "a", "b", "unlisted", None]),
        rng.choice([None, *range(12)]),
    )
    for _ in range(400)
]


@pytest.fixture
def facts(spark):
    return make_df(spark, "key string, day int", FACTS)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, facts, either_scale, how):
    keys_df = make_df(
        spark, "key string, v int", [("hot", 1), ("hot", 2), ("a", 3), (None, 4)]
    )
    days_df = make_df(spark, "day int, w int", [(day, -day) for day in range(6)])
    joined_df = lookup_join(
        facts, Lookup.of(keys_df, "key"), Lookup.of(days_df, "day"), how=how
    )
    assert_rows_equal(
        joined_df,
        collect_tuples(facts.join(keys_df, "key", how).join(days_df, "day", how)),
    )


@pytest.mark.parametrize(
    ("limit", "fits"),
    [("10485760b", True), ("1MB", True), ("100k", False), ("-1", False)],
)
def test_lookup_is_broadcast_only_when_measured_size_is_within_threshold(
    spark, limit, fits
):
    df = spark.range(50_000).select(F.xxhash64("id").alias("key"))
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        assert Lookup.of(df, "key").fits_broadcast == fits


def test_salting_distributes_duplicate_rows_and_replicates_only_hot_keys(spark):
    facts_df = spark.range(0, 60_000, 1, 40).select(
        F.expr("if(id % 2 = 0, -1, id) AS key")
    )
    hot_keys = HotKeys.of(facts_df, ["key"])
    replicated_df = hot_keys.repeat(facts_df.distinct())
    salt_counts_df = hot_keys.split(facts_df).groupBy("key", "_salt").count()
    assert salt_counts_df.agg(F.max("count")).first()[0] < 15_000
    assert collect_tuples(
        replicated_df.filter("_salt > 0").select("key").distinct()
    ) == [(-1,)]


def test_as_of_join_uses_latest_version_even_if_value_is_null(
    spark, facts, either_scale
):
    history = [
        ("hot", 2, 10),
        ("hot", 5, None),
        ("hot", 9, 30),
        ("a", 11, 40),
        (None, 0, 50),
    ]
    versions_df = make_df(spark, "key string, since int, price int", history)
    expected = []
    for key, day in FACTS:
        candidates = [
            row[1:]
            for row in history
            if key and row[0] == key and row[1] <= (day or -1)
        ]
        expected.append((key, day, *max(candidates, default=(None, None))))
    assert_rows_equal(as_of_join(facts, versions_df, ["key"], "day", "since"), expected)


@pytest.mark.parametrize(
    "spare_bits", [8, 62], ids=["distinct hashes", "colliding hashes"]
)
def test_surrogate_keys_resolve_to_correct_dimension_members(facts, spare_bits):
    dimension = Dimension("thing", ["key", "day"], spare_bits)
    members_df = dimension.members(facts)
    keyed_facts_df = dimension.replace_attributes(facts, members_df)
    assert dimension.broken_keys(keyed_facts_df, members_df).isEmpty()
    assert_rows_equal(
        keyed_facts_df.join(members_df, "thing_key").drop("thing_key"), FACTS
    )


def test_detects_missing_and_duplicate_dimension_members(spark):
    facts_df = make_df(spark, "thing_key long", [(1,), (2,), (3,)])
    members_df = make_df(spark, "thing_key long", [(1,), (2,), (2,), (4,)])
    assert_rows_equal(
        Dimension("thing", []).broken_keys(facts_df, members_df), [(2, 2, 1), (3, 0, 1)]
    )


def test_high_row_count_prevents_broadcast_regardless_of_compression(spark):
    assert Lookup.of(
        spark.range(1_000).select(F.lit(1).alias("key")), "key"
    ).fits_broadcast
    assert not Lookup.of(
        spark.range(1_500_000).select(F.lit(1).alias("key")), "key"
    ).fits_broadcast


def test_many_to_many_join_distributes_hot_key_across_partitions(spark, facts):
    right_df = facts.withColumnRenamed("day", "other_day")
    joined_df = skewed_many_to_many_join(facts, right_df, ["key"], block_rows=20)
    assert_rows_equal(joined_df, collect_tuples(facts.join(right_df, "key")))
    assert (
        joined_df.filter("key = 'hot'")
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 4
    )

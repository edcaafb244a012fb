"""Tests that versioned table writes are atomic, idempotent and recoverable after a crash."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyloom.errors import InputError
from tallyloom.session import temporary_settings
from tallyloom.sources.versioned import VersionedTable
from tests.support import assert_rows_equal, executed_plans, make_df, stop_before_commit


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path), key=["k"], compact_every=3)


def batch(spark, *rows):
    return make_df(spark, "k string, v int", rows)


@pytest.mark.parametrize("repeated_keys", [False, True])
def test_upsert_replaces_all_rows_with_matching_keys(
    spark, tmp_path, either_scale, repeated_keys
):
    table = VersionedTable(spark, str(tmp_path), key=["k"], repeated_keys=repeated_keys)
    table.replace(batch(spark, ("a", 1), ("a", 2), ("b", 3), (None, 4)), "start")
    snapshot_df = table.read()
    table.upsert(batch(spark, ("a", 5), (None, 6), ("c", 7)), "first")
    table.upsert(batch(spark, ("c", 8)).select("v", "k"), "second")
    assert_rows_equal(table.read(), [("a", 5), ("b", 3), (None, 6), ("c", 8)])
    assert_rows_equal(snapshot_df, [("a", 1), ("a", 2), ("b", 3), (None, 4)])


def is_read_by_bucket(table, expected):
    with temporary_settings(
        table.spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        with executed_plans(table.spark) as plans:
            assert_rows_equal(table.read(), expected)
    return "Bucketed: true" in plans[-1]


def test_bucketing_is_preserved_after_crash_writes_and_compaction(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "shop's 100% lines"), key=["k"])
    base_rows = [(str(i), i) for i in range(2_000)]
    initial_df = batch(spark, ("a", 1), ("a", 2), (None, 3), *base_rows).repartition(
        4, "k"
    )
    with stop_before_commit():
        table.replace(initial_df, "start", buckets=3)
    table.replace(initial_df, "start", buckets=4)
    table.append(batch(spark, ("b", 4), ("0", 5)), "more")
    table.upsert(batch(spark, ("a", 6), ("b", 7)), "first")
    expected_rows = [("0", 5), ("a", 6), ("b", 7), *base_rows]
    assert is_read_by_bucket(table, [(None, 3), *expected_rows])
    table.compact()
    table.upsert(batch(spark, (None, 8)), "second")
    assert is_read_by_bucket(table, [(None, 8), *expected_rows])


def test_skips_bucketed_scan_when_upsert_is_larger_than_base_table(spark, table):
    table.replace(batch(spark, ("0", -1)), "start", buckets=2)
    upsert_rows = [(str(i), i) for i in range(2_000)]
    table.upsert(batch(spark, *upsert_rows), "many")
    assert not is_read_by_bucket(table, upsert_rows)


def test_append_is_idempotent_with_special_characters_in_batch_name(spark, table):
    batch_name = "branch 1/sales.2022-01-01T00:00.csv"
    for _ in range(2):
        VersionedTable(spark, table.root).append(batch(spark, ("a", 1)), batch_name)
    assert table.batches() == [batch_name]
    assert_rows_equal(table.read(), [("a", 1)])


def test_failed_write_preserves_previous_version(spark, table):
    table.replace(batch(spark, ("a", 1)), "start")
    failing_df = table.read().withColumn("v", F.raise_error("lost").cast("int"))
    with pytest.raises(PySparkException):
        table.replace(failing_df, "next")
    assert_rows_equal(table.read(), [("a", 1)])


def test_retry_recovers_from_crash_before_commit(spark, table):
    table.replace(batch(spark, ("a", 1)), "start")
    with stop_before_commit():
        table.append(batch(spark, ("b", 2)), "next")
    assert_rows_equal(table.read(), [("a", 1)])
    table.append(batch(spark, ("b", 2)), "next")
    assert_rows_equal(table.read(), [("a", 1), ("b", 2)])


def test_compaction_preserves_rows_and_batch_history(spark, table):
    for i in range(5):
        table.upsert(batch(spark, ("same", i), (str(i), 0)), f"batch-{i}")
    table.upsert(batch(spark, ("same", 0)), "batch-0")
    assert_rows_equal(table.read(), [("same", 4), *[(str(i), 0) for i in range(5)]])
    assert table.obsolete_folders() == [
        f"{table.root}/data/version={version}" for version in range(4)
    ]


def test_rejects_read_before_first_write_and_schema_mismatch(spark, table):
    with pytest.raises(InputError, match="Nothing has been stored"):
        table.read()
    table.replace(batch(spark), "start")
    with pytest.raises(InputError, match="do not fit"):
        table.append(make_df(spark, "k string, v string", []), "next")

"""Test that jobs selecting the latest version of each order line repartition before sorting."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from tallyloom.feeds import DOMESTIC_SALES, SALES_UPDATES
from tallyloom.plans.cleaning.versions import dedupe_sales
from tallyloom.plans.models.cancellations import predict_cancellations
from tallyloom.plans.warehouse.order_lines import OrderLinesTable
from tallyloom.sources.scratch import materialize
from tests.samples import make_change_message
from tests.support import (
    assert_rows_equal,
    executed_plans,
    make_feed_df,
    get_shuffled_columns,
    sorts_a_scan,
    parse_utc,
)

LINES, ROWS_PER_TASK = 2_000, 100


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    patch_target = "tallyloom.operators.aggregates._SORTED_ROWS_PER_TASK"
    monkeypatch.setattr(patch_target, ROWS_PER_TASK, raising=False)


def sale(line_id, qty="1"):
    dates = {"sale_date": "01-02-22", "received_at": parse_utc("2022-01-03")}
    return {"line_id": line_id, "qty": qty, **dates}


def make_materialized_sales(spark, *extra_rows):
    return materialize(
        make_feed_df(spark, DOMESTIC_SALES, [*map(sale, range(LINES)), *extra_rows])
    )


def test_dedupe_bounds_sort_partition_size(spark):
    raw_df = make_materialized_sales(spark)
    with executed_plans(spark) as plans:
        partition_ids = (
            dedupe_sales(raw_df)
            .withColumn("task", F.spark_partition_id())
            .toPandas()
            .task
        )
    assert (
        len(partition_ids) == LINES
        and partition_ids.value_counts().max() <= 1.5 * ROWS_PER_TASK
    )
    assert not any(map(sorts_a_scan, plans))


def test_dedupe_counts_all_duplicates_of_hot_keys(spark):
    duplicates = [
        sale(line_id, str(n % 8)) for line_id in (7, None) for n in range(1_000)
    ]
    deduplicated_df = dedupe_sales(make_materialized_sales(spark, *duplicates)).select(
        "line_id", "qty", "copies"
    )
    unique_rows = [(line_id, "1", 1) for line_id in range(LINES) if line_id != 7]
    assert_rows_equal(
        deduplicated_df, [(7, "7", 1_001), (None, "7", 1_000), *unique_rows]
    )


def test_merge_does_not_sort_sales_or_updates_in_scan_stage(spark, tmp_path):
    change_fields = {"change_kind": "update", "changed_at": parse_utc("2022-02-01")}
    messages = [
        {**sale(n // 2, str(n)), **change_fields, "update_id": n} for n in range(1_000)
    ]
    raw_df = make_materialized_sales(spark)
    updates_df = materialize(make_feed_df(spark, SALES_UPDATES, messages))
    table = OrderLinesTable(spark, str(tmp_path))
    with executed_plans(spark) as plans:
        table.initialize(raw_df)
        table.merge(updates_df, "all")
    assert not any(map(sorts_a_scan, plans))
    expected = [(n, 2 * n + 1 if n < 500 else 1) for n in range(LINES)]
    assert_rows_equal(table.read().select("line_id", "qty"), expected)


@pytest.mark.parametrize("copies", [1, 1_000])
def test_read_after_merge_does_not_shuffle_stored_lines(
    spark, tmp_path, either_scale, copies
):
    raw_df = make_materialized_sales(
        spark, *[sale(7, "2"), sale(None, "3"), sale(8, None)] * copies
    )
    table = OrderLinesTable(spark, str(tmp_path))
    with executed_plans(spark) as plans:
        table.initialize(raw_df)
    assert not any(
        "deleted" in shuffled_cols
        for plan in plans
        for shuffled_cols in get_shuffled_columns(plan)
    )
    first_batch = [
        make_change_message(1, 1, "2022-03-02", qty="4"),
        make_change_message(2, 2, "2022-03-02", "delete"),
    ]
    second_batch = [
        make_change_message(3, 2, "2022-03-01"),
        make_change_message(4, LINES, "2022-03-01", qty=None),
    ] * 2
    for batch_name, messages in (
        ("first", first_batch),
        ("second", second_batch),
        ("empty", []),
    ):
        table.merge(make_feed_df(spark, SALES_UPDATES, messages), batch_name)
    expected = {n: 1 for n in range(LINES) if n != 2} | {1: 4, 7: 2, None: 3, LINES: 0}
    with executed_plans(spark) as plans:
        current_df = OrderLinesTable(spark, str(tmp_path)).read()
        assert_rows_equal(current_df.select("line_id", "qty"), expected.items())
    assert re.search("Bucketed: true|BroadcastHashJoin", plans[-1])


def test_predict_cancellations_does_not_sort_in_scan_stage(spark, tmp_path):
    raw_df = make_materialized_sales(spark)
    with executed_plans(spark) as plans:
        predictions_df = predict_cancellations(
            raw_df, str(tmp_path / "model"), date(2022, 1, 1)
        )
    assert predictions_df.count() == LINES and not any(map(sorts_a_scan, plans))

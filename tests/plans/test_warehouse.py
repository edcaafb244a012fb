"""Tests for warehouse loads and incremental table updates."""

import uuid
from datetime import date
from itertools import permutations

import pytest

from tallyloom.crosscheck import load_crosscheck_sql
from tallyloom.feeds import DOMESTIC_SALES, PRICE_LIST, PRICE_REVISIONS, SALES_UPDATES
from tallyloom.plans.cleaning.prices import clean_pricing
from tallyloom.plans.pricing.sheet import PriceSheet
from tallyloom.plans.warehouse.monthly_summary import MonthlyRevenueTable
from tallyloom.plans.warehouse.order_lines import OrderLinesTable, merge_backlog
from tallyloom.plans.warehouse.star_schema import run_build_star_schema
from tests.samples import SALES_CSV, make_change_message, sale, write_file
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_feed_df,
    stop_before_commit,
    collect_tuples,
    parse_utc,
)


@pytest.fixture
def name():
    return f"sales_{uuid.uuid4().hex}"


@pytest.fixture
def csv_path(tmp_path):
    return write_file(tmp_path, "sales.csv", SALES_CSV)


@pytest.fixture(params=["UTC", "Europe/Berlin", "America/Sao_Paulo"])
def any_jvm_zone(spark, request):
    timezone_cls = spark._jvm.java.util.TimeZone
    original_zone = timezone_cls.getDefault()
    timezone_cls.setDefault(timezone_cls.getTimeZone(request.param))
    yield
    timezone_cls.setDefault(original_zone)


CHANGES = (
    [
        make_change_message(1, 1, "2022-03-01", amount="11"),
        make_change_message(2, 2, "2022-03-01", "delete"),
    ],
    [
        make_change_message(3, 1, "2022-03-02", "delete"),
        make_change_message(4, 4, "2022-03-02", amount="41"),
    ],
    [
        make_change_message(5, 2, "2022-03-03", amount="22"),
        make_change_message(6, 4, "2022-03-02", amount=None),
    ]
    * 2,
)


@pytest.fixture
def lines(spark, tmp_path):
    table = OrderLinesTable(spark, str(tmp_path))
    initial_rows = [sale(1), sale(2), sale(3), sale(3, "2022-02-02", amount="30")]
    table.initialize(make_feed_df(spark, DOMESTIC_SALES, initial_rows))
    return table


@pytest.mark.parametrize("order", list(permutations(range(3)))[::2])
def test_merge_is_independent_of_batch_order(spark, lines, order):
    for step, batch_index in enumerate([*order, order[0]]):
        lines.merge(
            make_feed_df(spark, SALES_UPDATES, CHANGES[batch_index]), f"turn-{step}"
        )
    current_df = lines.read().select("line_id", "update_id", "amount")
    assert_rows_equal(current_df, [(2, 5, 22.0), (3, None, 30.0), (4, 6, 0.0)])


def test_merge_backlog_applies_late_message_within_processed_range(spark, lines):
    boundary_messages = [CHANGES[0][0], CHANGES[2][1]]
    for backlog in (boundary_messages, [*boundary_messages, CHANGES[0][1]]):
        merge_backlog(lines, make_feed_df(spark, SALES_UPDATES, backlog), batches=2)
    assert_rows_equal(lines.read().select("line_id"), [(1,), (3,), (4,)])


def test_merge_backlog_distinguishes_batches_with_same_range_and_size(spark, lines):
    for update_ids in ([1, 2, 4], [1, 3, 4], [4, 3, 1]):
        backlog = [
            make_change_message(update_id, 10 + update_id, "2022-03-01")
            for update_id in update_ids
        ]
        merge_backlog(lines, make_feed_df(spark, SALES_UPDATES, backlog), batches=1)
    assert_rows_equal(
        lines.read().select("update_id").dropna(), [(1,), (2,), (3,), (4,)]
    )
    assert len(lines.table.batches()) == 3


def test_interrupted_merge_leaves_table_unchanged_until_retried(spark, lines):
    updates = make_feed_df(spark, SALES_UPDATES, CHANGES[0])
    with stop_before_commit():
        lines.merge(updates, "first")
    assert_rows_equal(lines.read().select("line_id"), [(1,), (2,), (3,)])
    lines.merge(updates, "first")
    assert_rows_equal(lines.read().select("line_id"), [(1,), (3,)])


def test_refresh_is_idempotent_and_rewrites_only_affected_partitions(spark, tmp_path):
    initial_rows = [
        sale(),
        sale(style="T"),
        sale(sale_date="02-01-22"),
        sale(sale_date="junk"),
    ]
    late_rows = [sale(received_at="2022-09-01", amount="0.5"), sale(sale_date=None)]
    summary = MonthlyRevenueTable(spark, str(tmp_path))
    summary.refresh(make_feed_df(spark, DOMESTIC_SALES, initial_rows), "first")
    with stop_before_commit():
        summary.refresh(make_feed_df(spark, DOMESTIC_SALES, late_rows), "late")
    for _ in range(2):
        summary.refresh(make_feed_df(spark, DOMESTIC_SALES, late_rows), "late")
    assert_rows_equal(
        summary.read(),
        [
            ("2022-01", "S", 10.5, 2, parse_utc("2022-09-01")),
            ("2022-01", "T", 10.0, 1, parse_utc("2022-02-01")),
            ("2022-02", "S", 10.0, 1, parse_utc("2022-02-01")),
            (None, "S", 20.0, 2, parse_utc("2022-02-01")),
        ],
    )
    assert len(list(tmp_path.glob("data/*/month=2022-01"))) == 2
    assert len(list(tmp_path.glob("data/*/month=2022-02"))) == 1


def test_price_sheet_ignores_replayed_and_stale_revisions(spark, tmp_path):
    sheet = PriceSheet(spark, str(tmp_path))
    price_rows = [{"sku": sku, "tp": "1"} for sku in ("a", "a", "b", "b", None)]
    sheet.initialize(clean_pricing(make_feed_df(spark, PRICE_LIST, price_rows)))
    revision_rows = [
        {
            "revision_id": revision_id,
            "effective_date": date(2022, month, 1),
            "sku": sku,
            "tp": tp,
        }
        for revision_id, (month, sku, tp) in enumerate(
            [
                (3, "a", None),
                (1, "a", "2"),
                (9, "b", "3"),
                (1, "c", "4"),
                (1, None, "5"),
            ]
        )
    ]
    revisions = clean_pricing(make_feed_df(spark, PRICE_REVISIONS, revision_rows))
    for month in (3, 3, 1):
        sheet.revise(revisions, date(2022, month, 1))
    assert_rows_equal(
        sheet.read().select("sku", "tp", "revision_id"),
        [("a", None, 0), ("b", 1, None), ("b", 1, None), ("c", 4, 3), (None, 1, None)],
    )


def test_star_schema_reconciles_and_has_stable_surrogate_keys(
    spark, data_dir, tmp_path
):
    def collect_keys(summary):
        return set(collect_tuples(summary.select("sku", "style", "product_key")))

    initial_keys = collect_keys(run_build_star_schema(spark, data_dir, str(tmp_path)))
    summary = run_build_star_schema(spark, data_dir, str(tmp_path))
    assert_matches_sql(
        summary.drop("product_key"), data_dir, load_crosscheck_sql("product_summary")
    )
    assert collect_keys(summary) == initial_keys
    products = {(sku, style) for sku, style, _ in initial_keys}
    assert len(products) == len({key for *_, key in initial_keys}) == len(initial_keys)

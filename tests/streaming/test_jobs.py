"""Tests for each streaming job with late-arriving rows, redelivered rows and mid-batch crashes."""

from datetime import date
from decimal import Decimal

import pytest

from tallyloom.feeds import PRICE_LIST
from tallyloom.plans.cleaning.prices import clean_pricing
from tallyloom.streaming.changes import CurrentLinesJob, DeliveryTimesJob, FeedHealthJob
from tallyloom.streaming.job import STATE_SETTINGS, read_feed_stream
from tallyloom.streaming.prices import PriceSpreadJob
from tallyloom.streaming.sales import (
    MonthlySalesByCategoryJob,
    OverpricedSalesJob,
    WarehouseLoadJob,
)
from tests.samples import make_change_message, sale
from tests.support import (
    assert_rows_equal,
    executed_plans,
    make_feed_df,
    stop_before_commit,
    collect_tuples,
    parse_utc,
)


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes rows to the landing directory and restarts the job to process them.

    With `crash`, the micro-batch runs three times: it fails before its output is committed, then
    simulates a failure between the output commit and Spark's checkpoint commit, and finally succeeds.
    """
    landing_dir = str(tmp_path / "landing")

    def write_and_run(job, rows, crash=False):
        def run():
            job.catch_up(
                read_feed_stream(spark, landing_dir, job.feed), state_partitions=2
            )

        make_feed_df(spark, job.feed, rows).write.parquet(landing_dir, mode="append")
        if crash:
            if not isinstance(job, WarehouseLoadJob):
                with stop_before_commit():
                    run()
            run()
            commits_dir = tmp_path / "job/checkpoint/commits"
            latest_commit = max(path.name for path in commits_dir.glob("[0-9]*"))
            for path in (
                commits_dir / latest_commit,
                commits_dir / f".{latest_commit}.crc",
            ):
                path.unlink(missing_ok=True)
        run()

    return write_and_run


def test_warehouse_load_keeps_source_duplicates_and_is_idempotent(spark, root, deliver):
    job = WarehouseLoadJob(spark, root)
    deliver(job, [sale(1), sale(1)])
    deliver(job, [sale(2, "2019-01-01", amount="junk")], crash=True)
    assert_rows_equal(
        job.read().select("line_id", "amount"), [(1, 10.0), (1, 10.0), (2, 0.0)]
    )


def test_style_entering_top_k_includes_earlier_months(spark, root, deliver):
    job = MonthlySalesByCategoryJob(spark, root, k=1)
    deliver(job, [sale(style="A", amount="20"), sale(style="B")])
    assert collect_tuples(job.read()) == [(date(2022, 1, 1), "A", 20)]
    late_sales = [
        sale(style="B", sale_date="03-01-21"),
        sale(style="B", sale_date=None),
    ]
    deliver(job, late_sales, crash=True)
    assert collect_tuples(job.read()) == [
        (date(2021, 3, 1), "B", 10),
        (date(2022, 1, 1), "B", 10),
    ]


def test_each_overpriced_sale_alerts_exactly_once(spark, root, deliver):
    price_rows = [
        {"sku": "S-M", "amazon_mrp": "5"},
        {"sku": "S-M", "ajio_mrp": "10"},
        {"sku": "Unknown", "ajio_mrp": "1"},
        {"sku": "dear", "ajio_mrp": "2147483647"},
    ]
    job = OverpricedSalesJob(
        spark, root, clean_pricing(make_feed_df(spark, PRICE_LIST, price_rows))
    )
    deliver(job, [sale(1), sale(2, sku=None), sale(3, sku="dear", qty="2147483647")])
    deliver(
        job, [sale(4, qty="2", amount="20.01")] * 2 + [sale(5, qty="0")], crash=True
    )
    assert_rows_equal(
        job.read(), [(4, "S-M", 2, Decimal("20.01"), 10, Decimal("0.01"))] * 2
    )


def test_late_older_revision_does_not_overwrite_newer_revision(spark, root, deliver):
    def make_revision(revision_id, sku, month, price):
        metadata = {"revision_id": revision_id, "effective_date": date(2022, month, 1)}
        return {
            **metadata,
            "sku": sku,
            "amazon_mrp": price and "100",
            "ajio_mrp": price,
        }

    job = PriceSpreadJob(spark, root)
    deliver(job, [make_revision(1, "a", 5, "130"), make_revision(2, "b", 5, "110")])
    late_revisions = [
        make_revision(3, "a", 4, "900"),
        make_revision(4, "b", 5, None),
        make_revision(5, None, 6, "1"),
    ]
    deliver(job, late_revisions, crash=True)
    assert_rows_equal(
        job.read().drop("effective_date"),
        [("a", 30, "Ajio MRP", "Amazon MRP"), ("b", None, None, None)],
    )


def test_only_newer_message_restores_deleted_line(spark, root, deliver):
    job = CurrentLinesJob(spark, root)
    deletes = [
        make_change_message(1, 1, "2022-01-05", "delete"),
        make_change_message(2, 2, "2022-01-05", "delete"),
    ]
    deliver(job, deletes)
    updates = [
        make_change_message(3, 1, "2022-01-04"),
        make_change_message(4, 2, "2022-01-05", status="Shipped"),
    ]
    deliver(job, updates + deletes, crash=True)
    assert collect_tuples(job.read()) == [
        (2, parse_utc("2022-01-05"), "Shipped", "S-M", 1, 10.0, 2)
    ]


def test_late_and_duplicate_messages_count_once_in_their_event_time_hour(
    spark, root, deliver
):
    job = FeedHealthJob(spark, root)
    invalid_message = make_change_message(
        1, 1, "2022-01-01T10:59:59", amount="pending", sale_date=None
    )
    deliver(
        job,
        [
            invalid_message,
            invalid_message,
            make_change_message(2, 1, "2022-06-01T11:00", "delete"),
        ],
    )
    deliver(
        job,
        [
            invalid_message,
            make_change_message(3, 2, "2022-01-01T10:00", sale_date="soon"),
        ],
        crash=True,
    )
    assert_rows_equal(
        job.read(),
        [
            (parse_utc("2022-01-01T10:00"), 2, 2, 0, 1, 1),
            (parse_utc("2022-06-01T11:00"), 1, 0, 1, 0, 0),
        ],
    )


def test_deliveries_are_rematched_when_earlier_shipment_arrives_late(
    spark, root, deliver
):
    def make_event(line_id, day, status):
        return make_change_message(
            line_id * 100 + day, line_id, f"2022-01-{day:02d}", status=status
        )

    job = DeliveryTimesJob(spark, root)
    initial_events = [
        make_event(1, 9, "Shipped"),
        make_event(1, 20, "Delivered"),
        make_event(2, 15, "delivered "),
    ]
    deliver(
        job, [*initial_events, make_event(3, 6, "SHIPPED"), make_event(4, 7, "Shipped")]
    )
    outcomes_df = job.read().select("line_id", "outcome")
    assert_rows_equal(outcomes_df, [(1, "delivered"), (3, "open"), (4, "open")])

    late_events = [
        make_event(1, 2, "Shipped"),
        make_event(2, 1, "Shipped"),
        make_event(9, 21, "Pending"),
    ]
    deliver(
        job,
        [*late_events, make_change_message(1, 4, "2022-12-01", "delete")],
        crash=True,
    )
    assert_rows_equal(
        job.read(),
        [
            (1, parse_utc("2022-01-02"), None, "overdue"),
            (2, parse_utc("2022-01-01"), parse_utc("2022-01-15"), "delivered"),
            (3, parse_utc("2022-01-06"), None, "overdue"),
            (4, parse_utc("2022-01-07"), None, "open"),
        ],
    )


def test_small_batch_writes_only_changed_aggregates(spark, root, deliver):
    job = MonthlySalesByCategoryJob(spark, root, k=1)
    deliver(job, [sale(style=f"S{i}") for i in range(200)])
    deliver(job, [sale(style="S7")])
    assert spark.read.parquet(f"{root}/sums/data/version=1").count() == 2
    assert collect_tuples(job.read()) == [(date(2022, 1, 1), "S7", 20)]


def test_small_delivery_batch_does_not_scan_previous_output(spark, root, deliver):
    job = DeliveryTimesJob(spark, root)
    shipments = [
        make_change_message(i, i, "2022-01-01T10:30", status="Shipped")
        for i in range(200)
    ]
    deliver(
        job,
        [
            *shipments,
            make_change_message(200, 7, "2022-01-01T10:10", status="Delivered"),
        ],
    )
    with executed_plans(spark) as plans:
        deliver(
            job, [make_change_message(201, 7, "2022-01-01T10:50", status="Delivered")]
        )
    assert plans and not any("hours/data/version=0" in plan for plan in plans)
    assert spark.read.parquet(f"{root}/hours/data/version=1").count() == 2
    delivered_df = (
        job.read().filter("outcome = 'delivered'").select("line_id", "delivered_at")
    )
    assert collect_tuples(delivered_df) == [(7, parse_utc("2022-01-01T10:50"))]


def test_running_job_processes_new_files_and_preserves_session_settings(
    spark, root, tmp_path
):
    def get_session_settings():
        keys = (*STATE_SETTINGS, "spark.sql.shuffle.partitions")
        return [spark.conf.get(key, None) for key in keys]

    job = MonthlySalesByCategoryJob(spark, root)
    landing_dir = tmp_path / "in"
    settings_before = get_session_settings()
    landing_dir.mkdir()
    query = job.start(
        read_feed_stream(spark, str(landing_dir), job.feed), "100 milliseconds", 2
    )
    try:
        assert get_session_settings() == settings_before
        make_feed_df(spark, job.feed, [sale()]).write.parquet(
            str(landing_dir), mode="append"
        )
        query.processAllAvailable()
        assert collect_tuples(job.read()) == [(date(2022, 1, 1), "S", 10)]
    finally:
        query.stop()

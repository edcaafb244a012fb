"""Test business rules on synthetic boundary cases that the sample tables rarely cover."""

import random
from datetime import date, timedelta
from decimal import Decimal

import pytest

from tallyloom.feeds import DOMESTIC_SALES, EXPORT_SALES
from tallyloom.plans.cleaning.exports import clean_international_sales
from tallyloom.plans.cleaning.sales import clean_sales
from tallyloom.plans.cleaning.versions import dedupe_sales
from tallyloom.plans.customers.loyalty import compute_export_customer_rfm
from tallyloom.plans.customers.names import group_customer_names
from tallyloom.plans.quality import audits, quarantine
from tallyloom.plans.revenue import rankings, swings, trends
from tallyloom.sources.parquet import read_feed
from tests.samples import make_export_row, sale
from tests.support import assert_rows_equal, make_feed_df, collect_tuples


def make_clean_sales(spark, rows):
    return clean_sales(make_feed_df(spark, DOMESTIC_SALES, rows), keep=["line_id"])


def make_clean_exports(spark, rows):
    return clean_international_sales(
        make_feed_df(spark, EXPORT_SALES, rows), keep=["row_id"]
    )


@pytest.mark.parametrize(
    ("feed", "clean", "rejected"),
    [
        (DOMESTIC_SALES, clean_sales, quarantine.rejected_sales),
        (EXPORT_SALES, clean_international_sales, quarantine.rejected_exports),
    ],
    ids=["domestic", "export"],
)
def test_valid_and_quarantined_rows_reconcile_with_input(
    spark, data_dir, feed, clean, rejected
):
    raw_df = read_feed(spark, data_dir, feed)
    assert rejected(raw_df).columns == [*raw_df.columns, "reason", "raw_value"]
    assert clean(raw_df).count() + rejected(raw_df).count() == raw_df.count()
    assert clean(rejected(raw_df)).isEmpty()


def test_dedupe_selects_same_versions_without_trailing_columns(spark, data_dir):
    raw_df = read_feed(spark, data_dir, DOMESTIC_SALES)
    trailing_cols = ["ship_state", "promotion_ids", "b2b"]
    assert_rows_equal(
        dedupe_sales(raw_df, "amount").drop(*trailing_cols),
        collect_tuples(dedupe_sales(raw_df).drop(*trailing_cols)),
    )


def test_export_audit(spark):
    rows = [
        make_export_row(1, gross_amt="10.01"),
        make_export_row(2, gross_amt="10.0101", month_label=None),
        make_export_row(3, sale_date="02-30-22", pcs=None, customer_name=None),
        make_export_row(4, sale_date="02-31-22", pcs="many", customer_name=""),
    ]
    issues = [(2, "gross_mismatch"), (2, "month_mismatch"), (4, "repeated")]
    date_issues = [(3, "impossible_date"), (4, "impossible_date")]
    assert_rows_equal(
        audits.audit_export_rows(make_clean_exports(spark, rows)), issues + date_issues
    )


def test_outlier_bounds_are_exclusive_at_factor_of_five_from_lower_median(spark):
    amounts = ["1.9999", "2", "10", "11", "50", "50.0001"]
    rows = [sale(n, amount=amount) for n, amount in enumerate(amounts)]
    rows += [sale(9, sku="rare", amount=amount) for amount in ("1", "1", "1", "900")]
    outliers_df = audits.find_amount_outliers(make_clean_sales(spark, rows))
    assert_rows_equal(
        outliers_df,
        [(0, "S-M", Decimal("1.9999"), 10), (5, "S-M", Decimal("50.0001"), 10)],
    )


def test_abc_class_ends_at_exact_cumulative_share_threshold(spark):
    revenue_by_sku = {"a": "80", "b": "15", "c": "5", "refunded": "-3", None: "500"}
    rows = [sale(sku=sku, amount=amount) for sku, amount in revenue_by_sku.items()]
    classes_df = rankings.compute_sku_abc_classes(make_clean_sales(spark, rows)).drop(
        "revenue"
    )
    assert_rows_equal(
        classes_df, [("a", 1, 0.8, "A"), ("b", 2, 0.95, "B"), ("c", 3, 1.0, "C")]
    )


def test_trailing_windows_count_calendar_days(spark):
    days = ["01-01-22", "01-07-22", "01-08-22", "01-29-22"]
    rolling_df = trends.rolling_sku_revenue(
        make_clean_sales(spark, [sale(sale_date=day) for day in days])
    )
    totals = collect_tuples(
        rolling_df.orderBy("date").select("revenue_7d", "units_28d")
    )
    assert totals == [(10, 1), (20, 2), (20, 3), (10, 3)]


def test_tied_customers_get_equal_rfm_scores(spark, either_scale):
    amounts = [-5, 1, 1, 1, 1, 1, 1, 2, 3, 3]
    rows = [
        make_export_row(n, customer_name=str(n), gross_amt=str(amount))
        for n, amount in enumerate(amounts)
    ]
    scores_df = compute_export_customer_rfm(make_clean_exports(spark, rows)).orderBy(
        "customer"
    )
    assert collect_tuples(scores_df.select("r_score", "m_score")) == [(1, 1)] * 7 + [
        (1, 4),
        (1, 5),
        (1, 5),
    ]


def test_names_group_transitively_by_single_edits_but_not_transpositions(spark):
    names = [
        "Rose Ltd.",
        "ROSA LTD",
        "ROSA LTD",
        "rosaltda",
        "ORSE LTD",
        "Straße",
        "STRASSE",
    ]
    rows = [make_export_row(n, customer_name=name) for n, name in enumerate(names)]
    assert_rows_equal(
        group_customer_names(make_clean_exports(spark, rows)),
        [(name, "ROSA LTD", 3, 40.0) for name in set(names[:4])]
        + [("ORSE LTD", "ORSE LTD", 1, 10.0)]
        + [(name, "STRASSE", 2, 20.0) for name in names[5:]],
    )


def test_injected_spike_and_outage_are_detected_and_explained(spark):
    rng = random.Random(7)
    spike_date = date(2022, 3, 9)
    outage_date = date(2022, 4, 15)
    days = [date(2022, 1, 3) + timedelta(n) for n in range(140)]
    orders = [
        (
            day,
            style,
            "North",
            weight * rng.randint(95, 105) * (2 if day.weekday() > 4 else 1),
        )
        for day in days
        for style, weight in (("big", 3), ("small", 1))
        if day != outage_date
    ]
    rows = [
        sale(
            n,
            sale_date=f"{day:%m-%d-%y}",
            style=style,
            ship_state=state,
            amount=str(amount),
        )
        for n, (day, style, state, amount) in enumerate(
            [*orders, (spike_date, "small", "South", 900)]
        )
    ]
    swings_df = swings.explain_revenue_swings(
        make_feed_df(spark, DOMESTIC_SALES, rows * 2)
    )
    top_contributors_df = swings_df.filter(
        "place = 1 AND swing_share > 0.7 AND dimension <> 'fulfilment'"
    )
    assert_rows_equal(
        top_contributors_df.selectExpr("date", "score > 0", "member"),
        [(spike_date, True, "small"), (spike_date, True, "South")]
        + [(outage_date, False, "big"), (outage_date, False, "North")],
    )
    assert swings_df.select("date").distinct().count() == 2


def test_missing_decimal_point_is_flagged_without_masking_revenue_swing(spark):
    days = [date(2022, 1, 3) + timedelta(days=n) for n in range(120)]
    typo_date, drop_date = days[50], days[70]
    rows = [
        sale(1_000 * n + line, sale_date=day.strftime("%m-%d-%y"), amount="10.50")
        for n, day in enumerate(days)
        for line in range(10 if day == drop_date else 110)
    ]
    # The second data error almost exactly offsets that day's revenue drop.
    for row in rows:
        if row["line_id"] in (50_003, 70_003):
            row["amount"] = "1050"
    swings_df = swings.explain_revenue_swings(make_feed_df(spark, DOMESTIC_SALES, rows))
    causes_df = swings_df.filter("dimension IN ('style', 'data_error')")
    assert_rows_equal(
        causes_df.select("date", "dimension", "member", "excess"),
        [
            (typo_date, "data_error", "50003", 1039.5),
            (drop_date, "data_error", "70003", 1039.5),
            (drop_date, "style", "S", -1050.0),
        ],
    )

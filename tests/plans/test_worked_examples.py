"""Job tests on small synthetic inputs, with hand-computed ties, nulls and boundary cases."""

from datetime import date, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyloom.feeds import (
    DOMESTIC_SALES,
    EXPORT_SALES,
    PRICE_LIST,
    PRICE_REVISIONS,
    SALES_UPDATES,
)
from tallyloom.plans.registry import discover_batch_jobs
from tests.samples import make_export_row, make_change_message, sale
from tests.support import assert_rows_equal

JAN, FEB, MAR, APR = (date(2022, month, 1) for month in range(1, 5))
JUNE_BEFORE = date(2021, 6, 1)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a named job on a directory containing only the given raw rows."""

    def run_job(job_name, sales=(), exports=(), prices=(), revisions=(), updates=()):
        feeds = (
            DOMESTIC_SALES,
            EXPORT_SALES,
            PRICE_LIST,
            PRICE_REVISIONS,
            SALES_UPDATES,
        )
        for feed, rows in zip(feeds, (sales, exports, prices, revisions, updates)):
            schema = to_arrow_schema(StructType.fromDDL(feed.schema))
            pq.write_table(
                pa.Table.from_pylist(rows, schema), tmp_path / f"{feed.name}.parquet"
            )
        return discover_batch_jobs()[job_name](spark, str(tmp_path))

    return run_job


def listed(sku, amazon_mrp=None, ajio_mrp=None, **overrides):
    return {"sku": sku, "amazon_mrp": amazon_mrp, "ajio_mrp": ajio_mrp, **overrides}


def make_revision(revision_id, effective_date, amazon_mrp, ajio_mrp=None, sku="a"):
    return listed(
        sku,
        amazon_mrp,
        ajio_mrp,
        revision_id=revision_id,
        effective_date=effective_date,
    )


def test_late_arrival_profile(run):
    arrival_times = ["2022-02-01T23:59:59", "2022-02-02", "2022-02-07", "2022-03-03"]
    sales = [sale(received_at=timestamp) for timestamp in arrival_times]
    sales += [
        sale(sale_date="03-10-22", received_at="2022-03-11"),
        sale(sale_date=None),
    ]
    expected = [(JAN, 4, 0.25, 0.75, 0.75, 31), (MAR, 1, 1.0, 1.0, 1.0, 0)]
    assert_rows_equal(run("late_arrival_profile", sales), expected)


def test_promotion_performance(run):
    sales = [
        sale(1, "2022-01-20", promotion_ids="OLD"),
        sale(1, promotion_ids="A, B,A,"),
        sale(2, promotion_ids="A", status=" cancelled", amount=None),
        sale(3, promotion_ids="C", status="Cancelled"),
        sale(4, promotion_ids="N/A"),
        sale(5),
    ]
    expected = [("A", 2, 0.5, 5.0), ("B", 1, 0.0, 5.0), ("C", 1, 1.0, 0.0)]
    assert_rows_equal(run("promotion_performance", sales), expected)


def test_dormant_listings(run):
    sales = [
        sale(sku="90 days", sale_date="10-03-22"),
        sale(sku="91 days", sale_date="10-02-22", qty="2"),
        sale(sku="91 days", sale_date="01-01-23"),
        sale(sku="never", sale_date="12-01-22", qty="0"),
    ]
    exports = [make_export_row(1, sku="abroad", sale_date="12-31-22")]
    prices = [
        listed(sku, "9", "0") for sku in ("90 days", "91 days", "never", "abroad", None)
    ]
    prices += [listed("never", "7"), listed("unpriced")]
    assert_rows_equal(
        run("dormant_listings", sales, exports, prices),
        [("91 days", 9, date(2022, 10, 2), 2, 91), ("never", 7, None, 0, None)],
    )


def test_recover_shifted_exports(run):
    shifted_fields = {"month_label": "06-05-21", "customer_name": "Jun-21"}
    exports = [
        make_export_row(1),
        make_export_row(2, **shifted_fields, sale_date="BETA", gross_amt="1,200"),
        make_export_row(3, sale_date=None, month_label="02-30-22", customer_name=None),
        make_export_row(4, **shifted_fields),
        make_export_row(5, **shifted_fields, sale_date="BETA", gross_amt="due"),
    ]
    recovered_df = run("recover_shifted_exports", exports=exports)
    assert_rows_equal(
        recovered_df.select("row_id", "date", "month", "customer", "gross_amount"),
        [(2, date(2021, 6, 5), "Jun-21", "BETA", 1200), (3, None, None, None, 10)],
    )


def test_sku_overview_sql(run):
    sales = [sale(sku="a"), sale(sku="a"), sale(sku=None)]
    prices = [listed("a", "5", "9"), listed("a", "3"), listed("b"), listed(None, "1")]
    assert_rows_equal(
        run("sku_overview_sql", sales, [make_export_row(1, sku="A")], prices),
        [
            ("a", 20.0, None, 2, 3, 9),
            ("A", None, 10.0, 0, None, None),
            ("b", None, None, 1, None, None),
        ],
    )


def test_parse_failure_profile(run):
    sales = [
        sale(qty=qty) for qty in (None, "", "1.0", "two", "One", "3e10", "two", "One")
    ]
    profile = run("parse_failure_profile", sales)
    assert profile.count() == 20
    assert_rows_equal(
        profile.where("column_name IN ('qty', 'amount', 'tp')").drop("source_table"),
        [("qty", 2, 1, 5, "One"), ("amount", 0, 8, 0, None), ("tp", 0, 0, 0, None)],
    )


def test_reconcile_warehouse_with_reports(run):
    sales = [
        sale(),
        sale(),
        sale(qty="x", sale_date=None),
        sale(sale_date="1-15-22", b2b="yes"),
    ]
    sales += [sale(sale_date="01-15-69"), sale(b2b="yes", sku=None), sale(sku="NA")]
    assert_rows_equal(
        run("reconcile_warehouse_with_reports", sales),
        [
            (JAN, "same", 2, 20.0),
            (None, "dropped", 1, 10.0),
            (JAN, "date_lost", 1, 10.0),
            (date(1969, 1, 1), "date_differs", 1, 10.0),
            (JAN, "b2b_differs", 1, 10.0),
            (JAN, "sku_differs", 1, 10.0),
        ],
    )


def test_match_unlisted_skus(run):
    sales = [sale(sku=sku) for sku in ("s m", "S-M", "--", None)]
    prices = [listed(sku) for sku in ("S_M", "S-M", "S-M", "é", None)]
    assert_rows_equal(
        run(
            "match_unlisted_skus",
            sales,
            [make_export_row(1, sku="s m", gross_amt="5")],
            prices,
        ),
        [("s m", 2, 15.0, "S-M"), ("--", 1, 10.0, None)],
    )


def test_channel_price_position(run):
    prices = [listed("a", "10", "30"), listed(None, "20", "20"), listed("b", "5", "0")]
    assert_rows_equal(
        run("channel_price_position", prices=prices),
        [(None, "Amazon MRP", 2, 2, 1, 0.75), (None, "Ajio MRP", 2, 1, 2, 1.25)],
    )


def test_price_list_conflicts(run):
    prices = [
        listed("a", "1,299", "5"),
        listed("a", "1299", "0"),
        listed("a", None, "5"),
    ]
    prices += [listed("A", "1"), listed(None, "1"), listed(None, "2")]
    assert_rows_equal(
        run("price_list_conflicts", prices=prices), [("a", "Ajio MRP", 2, 0, 5)]
    )


REVISIONS = [
    make_revision(1, FEB, "999"),
    make_revision(2, FEB, "130", "50"),
    make_revision(2, FEB, "130", "50"),
    make_revision(3, date(2022, 2, 28), "120", "50"),
    make_revision(4, MAR, "120", "050"),
    make_revision(5, APR, "100", "none"),
    make_revision(6, JAN, "100"),
    make_revision(7, JAN, "1", sku=None),
]


def test_channel_price_changes(run):
    assert_rows_equal(
        run("channel_price_changes", revisions=REVISIONS),
        [
            (FEB, "Amazon MRP", 1, 1, 0, 0, 20.0),
            (FEB, "Ajio MRP", 0, 0, 1, 0, None),
            (APR, "Amazon MRP", 0, 1, 0, 0, 20.0),
            (APR, "Ajio MRP", 0, 0, 0, 1, None),
        ],
    )


def test_price_history(run):
    history = run("price_history", revisions=REVISIONS)
    assert_rows_equal(
        history.select("valid_from", "valid_to", "amazon_mrp", "ajio_mrp"),
        [
            (JAN, FEB, 100, None),
            (FEB, date(2022, 2, 28), 130, 50),
            (date(2022, 2, 28), APR, 120, 50),
            (APR, None, 100, None),
        ],
    )


def test_margin_by_catalog(run):
    costs = [
        ("S-M", "4", None),
        ("S-M", "4", "B"),
        ("S-M", "4", "C"),
        ("S-M", "3", "A"),
    ]
    costs += [("x", "6", None), ("no cost", None, "A"), ("Unknown", "1", "A")]
    prices = [
        listed(sku, tp=cost, catalog_name=catalog) for sku, cost, catalog in costs
    ]
    sales = [sale(qty="2"), sale(qty="0"), sale(sku="no cost"), sale(sku=None)]
    assert_rows_equal(
        run("margin_by_catalog", sales, [make_export_row(1, sku="x", pcs="2")], prices),
        [("domestic", "B", 2, 10.0, 8.0, 2.0), ("export", None, 2, 10.0, 12.0, -2.0)],
    )


def test_revenue_cube(run):
    cube = run(
        "revenue_cube", [sale(b2b="True"), sale(b2b="True", fulfilment="F", qty="2")]
    )
    assert cube.count() == 12
    assert_rows_equal(
        cube.where("rolled_up IN (0, 2, 7)"),
        [
            (0, "2022-01", None, True, 10.0, 1, 1),
            (0, "2022-01", "F", True, 10.0, 2, 1),
            (2, "2022-01", None, True, 20.0, 3, 2),
            (7, None, None, None, 20.0, 3, 2),
        ],
    )


def test_net_revenue_by_month(run):
    sales = [
        sale(1, "2022-01-20", order_id="gone", currency="INR"),
        sale(1, order_id="gone", currency="INR", status="cancelled ", amount="1"),
        sale(2, order_id="back", currency=" inr", status="Returned", amount="2"),
        *[
            sale(3 + n, order_id=order, currency="INR")
            for n, order in enumerate(["o", "o", ""])
        ],
        sale(9, sale_date=None, currency=" "),
    ]
    assert_rows_equal(
        run("net_revenue_by_month", sales),
        [
            ("2022-01", "INR", 33.0, 1.0, 2.0, 30.0, 1),
            (None, None, 10.0, 0.0, 0.0, 10.0, 0),
        ],
    )


def test_restate_monthly_revenue(run):
    sales = [sale(1), sale(2), sale(3, style="same")]
    date_change = make_change_message(1, 1, "2022-03-01", sale_date=None, amount="7")
    updates = [
        date_change,
        date_change,
        make_change_message(2, 1, "2022-02-01", "delete"),
        make_change_message(3, 2, "2022-03-01"),
    ]
    updates += [
        make_change_message(4, 2, "2022-03-01", "delete"),
        make_change_message(5, 3, "2022-03-01", style="same"),
    ]
    assert_rows_equal(
        run("restate_monthly_revenue", sales, updates=updates),
        [("2022-01", "S", 2, 0, 20.0, 0.0, -20.0), (None, "S", 0, 1, 0.0, 7.0, 7.0)],
    )


def test_combined_monthly_revenue(run):
    sales = [sale(), sale(sale_date="03-01-22"), sale(sale_date=None)]
    exports = [
        make_export_row(1),
        make_export_row(2, sale_date="01-31-22", gross_amt="30"),
        make_export_row(3, sale_date="03-31-22", gross_amt="-10"),
    ]
    assert_rows_equal(
        run("combined_monthly_revenue", sales, exports),
        [
            (JUNE_BEFORE, 0.0, 10.0, 1.0, 10.0),
            (JAN, 10.0, 30.0, 0.75, 40.0),
            (MAR, 10.0, -10.0, None, 40.0),
        ],
    )


def test_monthly_growth_by_style(run):
    amounts = {
        "03-31-21": "4",
        "01-01-22": "0",
        "02-01-22": "10",
        "03-01-22": "15",
        None: "9",
    }
    sales = [sale(sale_date=day, amount=amount) for day, amount in amounts.items()]
    assert_rows_equal(
        run("monthly_growth_by_style", sales).drop("style"),
        [
            (date(2021, 3, 1), 4.0, None, None, None),
            (JAN, 0.0, None, None, None),
            (FEB, 10.0, 0.0, None, None),
            (MAR, 15.0, 10.0, 4.0, 0.5),
        ],
    )


def test_top_skus_per_month(run):
    sales = [sale(sku=sku) for sku in [*"abcdefghiZ", None, None]] + [
        sale(sale_date=None)
    ]
    exports = [make_export_row(1), make_export_row(2, sku=None, gross_amt="99")]
    tied_rows = [
        ("domestic", JAN, rank, sku, 10.0) for rank, sku in enumerate("Zabcdefgh", 2)
    ]
    assert_rows_equal(
        run("top_skus_per_month", sales, exports),
        [
            ("domestic", JAN, 1, "Unknown", 20.0),
            *tied_rows,
            ("export", JUNE_BEFORE, 1, "S-M", 10.0),
        ],
    )


def test_export_cohort_retention(run):
    exports = [
        make_export_row(1),
        make_export_row(2),
        make_export_row(3, customer_name="alpha"),
    ]
    exports += [make_export_row(4, sale_date="01-01-22", gross_amt="-5")]
    exports += [
        make_export_row(5, customer_name=None),
        make_export_row(6, sale_date="02-30-21"),
    ]
    assert_rows_equal(
        run("export_cohort_retention", exports=exports),
        [(JUNE_BEFORE, 0, 2, 30.0, 1.0), (JUNE_BEFORE, 7, 1, -5.0, 0.5)],
    )


def test_size_mix_by_category(run):
    lines = [
        ("Top", "m", "1"),
        (" top", "M ", "2.9"),
        ("TOP", "NA", "1"),
        ("Top", "L", "0"),
    ]
    lines.append((" ", "é", "5"))
    sales = [
        sale(category=category, size_label=size, qty=qty)
        for category, size, qty in lines
    ]
    assert_rows_equal(
        run("size_mix_by_category", sales),
        [("TOP", "M", 3, 0.75), ("TOP", None, 1, 0.25), (None, "é", 5, 1.0)],
    )


def test_price_elasticity(run):
    def generate_weekly_sales(style, num_weeks, even_week_values, odd_week_values):
        for week in range(num_weeks):
            # Use consecutive Sunday/Monday pairs, which straddle a week boundary.
            day = date(2022, 1, 2) + timedelta(days=14 * (week // 2) + week % 2)
            qty, amount = odd_week_values if week % 2 else even_week_values
            yield sale(
                style=style, sale_date=day.strftime("%m-%d-%y"), qty=qty, amount=amount
            )

    sales = [
        *generate_weekly_sales("elastic", 8, ("4", "40"), ("1", "20")),
        *generate_weekly_sales("flat", 8, ("1", "10"), ("1", "20")),
        *generate_weekly_sales("too short", 7, ("4", "40"), ("1", "20")),
        *generate_weekly_sales("one price", 8, ("4", "40"), ("1", "10")),
    ]
    assert_rows_equal(
        run("price_elasticity", sales), [("elastic", 8, -2.0), ("flat", 8, 0.0)]
    )

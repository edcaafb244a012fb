"""Report batch and dashboard tests using sample files and hand-computed expected results."""

import re
from datetime import date

import pytest

from tallyloom.errors import InputError
from tallyloom.feeds import CHANNELS, DOMESTIC_SALES, PRICE_LIST, SKU_SEARCHES
from tallyloom.plans.cleaning.prices import clean_pricing
from tallyloom.plans.cleaning.sales import clean_sales
from tallyloom.plans.reports import dashboard, domestic, exports, prices
from tallyloom.plans.reports.analyst_sql import execute_query, clean_feed_tables
from tallyloom.plans.reports.batch import run_reports
from tallyloom.plans.reports.saved_searches import evaluate_saved_searches
from tallyloom.sources.reports import read_report, write_report
from tests.samples import EXPORTS_CSV, PRICING_CSV, SALES_CSV, sale, write_file
from tests.support import (
    assert_rows_equal,
    executed_plans,
    make_feed_df,
    collect_tuples,
)

CONTROL_TOTALS = [
    ("monthly_sales_by_category", 4, 780.75),
    ("top_product_sku_by_amount", 6, 1710.75),
    ("sales_by_fulfilment", 3, 1710.75),
    ("monthly_sales_by_customer", 4, 7126.5),
    ("top_intl_product_sku_by_amount", 3, 2126.5),
    ("pricing_across_platforms", 5, 1900.0),
    ("max_price_diff_across_platforms", 5, 550.0),
]


def write_input_files(directory, contents=(SALES_CSV, EXPORTS_CSV, PRICING_CSV)):
    return [
        write_file(directory, f"{index}.csv", text)
        for index, text in enumerate(contents)
    ]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    directory = tmp_path_factory.mktemp("reports")
    assert_rows_equal(
        run_reports(spark, *write_input_files(directory), str(directory / "out")),
        CONTROL_TOTALS,
    )
    return str(directory / "out")


@pytest.fixture
def cleaned(spark, root):
    return lambda table: spark.read.parquet(f"{root}/cleaned/{table}")


def test_rerun_overwrites_reports_and_registers_views(spark, root, tmp_path):
    assert_rows_equal(
        run_reports(spark, *write_input_files(tmp_path), root), CONTROL_TOTALS
    )
    counts = [
        spark.table(view).count()
        for view in ("sales", "international_sales", "pricing")
    ]
    assert counts == [7, 5, 5]


def test_three_domestic_reports_scan_cleaned_sales_twice(spark, tmp_path):
    with executed_plans(spark) as plans:
        assert_rows_equal(
            run_reports(spark, *write_input_files(tmp_path), str(tmp_path / "out")),
            CONTROL_TOTALS,
        )
    assert (
        sum(bool(re.search(r"ReadSchema: .*\bamount:decimal", plan)) for plan in plans)
        == 2
    )


@pytest.mark.parametrize("copies", [0, 2])
def test_shared_totals_separate_null_and_equal_keys_across_groupings(spark, copies):
    rows = [
        (None, None, 1),
        (None, "x", 2),
        ("x", None, 4),
        ("x", "x", 8),
        ("", "y", None),
    ]
    df = spark.createDataFrame(
        rows * copies, "sku string, fulfilment string, amount int"
    )
    sales = df.withColumn("amount", df.amount.cast("decimal(18,4)"))
    report_fns = domestic.top_product_sku_by_amount, domestic.sales_by_fulfilment
    for report_fn, totals in zip(
        report_fns, domestic.compute_sku_and_fulfilment_totals(sales), strict=True
    ):
        shared_df = report_fn(sales, totals=totals)
        standalone_df = report_fn(sales)
        assert shared_df.dtypes == standalone_df.dtypes
        assert_rows_equal(shared_df, collect_tuples(standalone_df))


def test_header_only_files_produce_seven_empty_reports(spark, tmp_path):
    headers = [
        text.splitlines()[0].upper() for text in (SALES_CSV, EXPORTS_CSV, PRICING_CSV)
    ]
    summary = run_reports(
        spark, *write_input_files(tmp_path, headers), str(tmp_path / "out")
    )
    assert_rows_equal(summary, [(name, 0, 0.0) for name, _, _ in CONTROL_TOTALS])
    assert read_report(spark, str(tmp_path / "out"), "sales_by_fulfilment").isEmpty()


def test_missing_input_column_fails_before_writing(spark, tmp_path):
    contents = (SALES_CSV, EXPORTS_CSV, PRICING_CSV.replace("Paytm MRP", "Other"))
    with pytest.raises(InputError, match="Paytm MRP"):
        run_reports(
            spark, *write_input_files(tmp_path, contents), str(tmp_path / "out")
        )
    assert not (tmp_path / "out").exists()


def test_null_counts_are_stored(spark, root):
    counts = spark.read.parquet(f"{root}/null_profiles")
    assert counts.select("dataset").distinct().count() == 5
    cleaned_nulls = counts.filter("dataset = 'clean_sales' AND null_count > 0").drop(
        "dataset"
    )
    assert_rows_equal(
        cleaned_nulls, [("date", 1), ("month", 1), ("b2b", 1), ("fulfilment", 1)]
    )
    raw_nulls = counts.filter("dataset = 'domestic_sales' AND null_count > 0").drop(
        "dataset"
    )
    null_columns = (
        "fulfilment",
        "style",
        "sku",
        "courier_status",
        "qty",
        "currency",
        "amount",
    )
    assert_rows_equal(raw_nulls, [(name, 1) for name in null_columns])


def test_undated_style_is_ranked_but_excluded_from_monthly_report(spark, root, cleaned):
    ranked = collect_tuples(domestic.top_categories(cleaned("sales")))
    assert ranked == [("S3",), ("S2",), ("S1",), ("Unknown",), ("S4",)]
    assert collect_tuples(read_report(spark, root, "monthly_sales_by_category")) == [
        (date(2022, 4, 1), "S1", 300.75),
        (date(2022, 5, 1), "S2", 400),
        (date(2022, 5, 1), "Unknown", 50),
        (date(2022, 6, 1), "S4", 30),
    ]


def test_top_sku_reports_preserve_sort_order(spark, root):
    assert collect_tuples(read_report(spark, root, "top_product_sku_by_amount")) == [
        ("S3-S", 900, 1),
        ("S2-L", 400, 1),
        ("S1-M", 300.75, 2),
        ("Unknown", 50, 1),
        ("S4-S", 30, 1),
        ("S5-S", 30, 1),
    ]
    international_df = read_report(spark, root, "top_intl_product_sku_by_amount")
    assert collect_tuples(international_df) == [
        ("S1-M", 1816.5),
        ("S2-L", 300),
        ("S3-S", 10),
    ]


def test_fulfilment_shares_include_null_group(spark, root):
    revenue = {"Platform": 580.5, "Merchant": 1100.25, None: 30.0}
    expected = [(name, amount, amount / 1710.75) for name, amount in revenue.items()]
    assert_rows_equal(dashboard.fulfilment_share(spark, root), expected)


def test_fulfilment_shares_are_null_when_total_revenue_is_zero(spark, tmp_path):
    rows = [sale(fulfilment=amount, amount=amount) for amount in ("0.1", "0.2", "-0.3")]
    report = domestic.sales_by_fulfilment(
        clean_sales(make_feed_df(spark, DOMESTIC_SALES, rows))
    )
    write_report(report, str(tmp_path), "sales_by_fulfilment")
    shares = dashboard.fulfilment_share(spark, str(tmp_path)).drop("fulfilment")
    assert_rows_equal(shares, [(0.1, None), (0.2, None), (-0.3, None)])


def test_customer_reports(spark, root, cleaned):
    beta_rows = [("Apr-22", "BETA", 5000.0), ("Feb-22", "BETA", 10.0)]
    monthly_rows = collect_tuples(read_report(spark, root, "monthly_sales_by_customer"))
    assert monthly_rows == [
        *beta_rows,
        ("Jul-21", None, 300),
        ("Jun-21", "ALPHA", 1816.5),
    ]
    assert collect_tuples(dashboard.customer_totals(spark, root)) == [
        ("ALPHA", 1816.5),
        ("BETA", 5010),
    ]
    assert_rows_equal(
        exports.monthly_sales_by_top_customers(cleaned("international_sales"), k=1),
        beta_rows,
    )


def test_price_report_uses_channel_labels_as_column_names(spark, root):
    report_df = spark.read.parquet(f"{root}/pricing_across_platforms")
    assert report_df.columns == ["Sku", *CHANNELS.values()]


@pytest.mark.parametrize(
    ("pattern", "skus"),
    [
        ("_s", ["K5_S", "K1_S"]),
        (r"K.\.", ["k4.x"]),
        ("", ["k4.x", "K5_S", "K3_L", "K2_M", "K1_S"]),
    ],
)
def test_price_search_preserves_report_order(spark, root, pattern, skus):
    assert [
        row[0] for row in collect_tuples(dashboard.search_pricing(spark, root, pattern))
    ] == skus


def test_price_spread_breaks_ties_by_channel_order(spark, root):
    assert collect_tuples(dashboard.search_price_spread(spark, root, "_")) == [
        ("K2_M", 400, "Myntra MRP", "Flipkart MRP"),
        ("K5_S", 150, "Amazon FBA MRP", "Ajio MRP"),
        ("K1_S", 0, "Amazon MRP", "Amazon MRP"),
        ("K3_L", None, None, None),
    ]


def test_average_prices(cleaned):
    expected = {
        "K1_S": 900.0,
        "K2_M": 1000.0,
        "K3_L": None,
        "k4.x": 700.0,
        "K5_S": 4150 / 7,
    }
    assert_rows_equal(prices.avg_price_per_sku(cleaned("pricing")), expected.items())


def test_saved_searches_span_multiple_scans(spark, cleaned):
    patterns = ["_s", "_s", "[", None, "k3", "nothing"]
    searches = make_feed_df(spark, SKU_SEARCHES, enumerate(patterns))
    spreads = prices.max_price_diff_across_platforms(cleaned("pricing"))
    with pytest.raises(InputError, match="different patterns"):
        evaluate_saved_searches(searches, spreads, max_patterns=1)
    result_df = evaluate_saved_searches(searches, spreads, 2)
    expected = [(True, 2, 150)] * 2 + [
        (False, None, None),
        (True, 5, 400),
        (True, 1, None),
    ]
    assert_rows_equal(
        result_df, [(n, *row) for n, row in enumerate([*expected, (True, 0, None)])]
    )


def test_views_can_reference_other_views(spark, data_dir):
    domestic.run_top_categories(spark, data_dir)
    views = {"best_sales": "SELECT * FROM sales WHERE style IN (FROM top_categories)"}
    tables = clean_feed_tables(spark, data_dir)
    result_df = execute_query(
        tables, "SELECT count(DISTINCT style) FROM best_sales", views
    )
    assert collect_tuples(result_df) == [(5,)]


def test_courier_status_can_be_derived_from_style(spark):
    raw_df = make_feed_df(
        spark, DOMESTIC_SALES, [sale(courier_status="Shipped"), sale()]
    )
    assert_rows_equal(
        clean_sales(raw_df).select("courier_status"), [("Shipped",), ("Unknown",)]
    )
    from_style_df = clean_sales(raw_df, courier_from_style=True)
    assert_rows_equal(from_style_df.select("courier_status"), [("S",), ("Unknown",)])


def test_weight_can_remain_a_string(spark):
    raw_df = make_feed_df(spark, PRICE_LIST, [{"weight": "0.3", "tp": "1,050"}])
    assert collect_tuples(clean_pricing(raw_df, ["tp"]).select("weight", "tp")) == [
        ("0.3", 1050)
    ]

"""Check that sketch estimates stay within their documented error bounds."""

from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyloom.functions.numbers import MONEY_TYPE
from tallyloom.plans.cleaning.sales import read_sales
from tallyloom.plans.sketches import distinct_counts, distributions
from tests.support import make_df, collect_tuples


@pytest.fixture(scope="module")
def sales(spark, data_dir):
    return read_sales(spark, data_dir, keep=["order_id"])


def test_estimate_distinct_counts(spark, data_dir, sales):
    rows_by_period = defaultdict(list)
    for month, order_id, sku in collect_tuples(
        sales.select("month", "order_id", "sku")
    ):
        for period in (month, month[:4], "all") if month else ("undated", "all"):
            rows_by_period[period].append((order_id, sku))
    estimates = collect_tuples(
        distinct_counts.run_approx_distinct_orders(spark, data_dir)
    )
    assert sorted(row[0] for row in estimates) == sorted(rows_by_period)
    for period, row_count, order_count, sku_count in estimates:
        order_ids, skus = map(set, zip(*rows_by_period[period]))
        assert row_count == len(rows_by_period[period])
        assert order_count == pytest.approx(
            len(order_ids - {None, ""}), rel=0.05, abs=2
        )
        assert sku_count == pytest.approx(len(skus - {"Unknown"}), rel=0.05, abs=2)


def test_distinct_counts_are_zero_without_valid_orders_or_skus(spark):
    df = make_df(
        spark, "month string, order_id string, sku string", [(None, "", "Unknown")]
    )
    estimates = distinct_counts.estimate_distinct_counts(
        distinct_counts.monthly_sketches(df)
    )
    assert sorted(collect_tuples(estimates)) == [("all", 1, 0, 0), ("undated", 1, 0, 0)]


def test_quantiles_are_observed_amounts_within_rank_error(spark, sales):
    # Add one large synthetic group whose amounts exceed double precision.
    amount = (Decimal("99999999999999.9999") - F.col("id") * Decimal("0.0007")).cast(
        MONEY_TYPE
    )
    df = sales.select("month", "fulfilment", "amount").unionByName(
        spark.range(300_000).select(
            F.lit("large").alias("month"), amount.alias("amount")
        ),
        allowMissingColumns=True,
    )
    groups = defaultdict(list)
    for month, fulfilment, value in collect_tuples(df):
        groups[month, fulfilment].append(value)
    estimates = collect_tuples(distributions.approx_amount_quantiles(df))
    assert len(estimates) == len(groups)
    for month, fulfilment, count, *quantiles in estimates:
        values = groups[month, fulfilment]
        assert count == len(values) and quantiles == sorted(quantiles)
        for rank, estimate in zip(distributions.PERCENTILES.values(), quantiles):
            assert estimate in values
            assert (
                sum(value < estimate for value in values) <= (rank + 0.005) * count + 1
            )
            assert (
                sum(value <= estimate for value in values) >= (rank - 0.005) * count - 1
            )


def test_finds_heavy_hitters_when_long_tail_exceeds_sketch_capacity(spark, sales):
    df = sales.select("sku").union(
        spark.range(0, 60_000, 1, 2).selectExpr("string(id)")
    )
    counts = Counter(sku for (sku,) in collect_tuples(df))
    error_bound = 0.001 * counts.total()
    estimates = dict(collect_tuples(distributions.approx_heavy_skus(df)))
    assert {sku for sku, count in counts.items() if count >= 2 * error_bound} <= set(
        estimates
    )
    for sku, estimate in estimates.items():
        assert counts[sku] >= error_bound and abs(estimate - counts[sku]) <= error_bound

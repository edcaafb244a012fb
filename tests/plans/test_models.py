"""Model tests using holdout data, brute-force reference results and edge-case inputs."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyloom.crosscheck import load_crosscheck_sql
from tallyloom.feeds import (
    CHANNELS,
    DOMESTIC_SALES,
    EXPORT_SALES,
    PRICE_LIST,
    PRICE_REVISIONS,
)
from tallyloom.plans.cleaning.exports import clean_international_sales, read_exports
from tallyloom.plans.cleaning.prices import clean_pricing
from tallyloom.plans.cleaning.sales import clean_sales
from tallyloom.plans.models import (
    cancellations,
    demand,
    missing_amounts,
    missing_prices,
    price_recommendations,
    segments,
    style_recommendations,
)
from tests.samples import make_export_row, sale
from tests.support import (
    assert_rows_equal,
    make_feed_df,
    make_df,
    run_sql,
    get_sample_dir,
    collect_tuples,
)


def query_latest_lines(data_dir, columns, where_clause):
    latest_lines_sql = load_crosscheck_sql("latest_lines")
    return collect_tuples(
        run_sql(data_dir, f"SELECT {columns} FROM ({latest_lines_sql}) {where_clause}")
    )


def test_cancelled_lines_get_higher_risk_scores(spark, data_dir, tmp_path):
    scored = cancellations.run_predict_cancellations(
        spark, data_dir, str(tmp_path)
    ).toArrow()
    labels = query_latest_lines(
        data_dir,
        "line_id, coalesce(lower(trim(status)) = 'cancelled', false)",
        "WHERE warehouse.date >= '2022-10-01'",
    )
    assert_rows_equal(scored.drop("risk"), labels)
    assert (tmp_path / "cancellation_model").is_dir()

    lines = scored.to_pandas()
    positives = lines.cancelled.sum()
    negatives = (~lines.cancelled).sum()
    roc_auc = (
        lines.risk.rank()[lines.cancelled].mean() - (positives + 1) / 2
    ) / negatives
    assert lines.risk.between(0, 1).all()
    assert roc_auc >= 0.66
    assert lines.risk.mean() == pytest.approx(lines.cancelled.mean(), abs=0.02)


def test_risk_defaults_to_half_without_training_data(spark, tmp_path):
    raw_df = make_feed_df(
        spark, DOMESTIC_SALES, [sale(1, ship_state="New"), sale(2, sale_date=None)]
    )
    scored = cancellations.predict_cancellations(
        raw_df, str(tmp_path), date(2000, 1, 1)
    )
    assert_rows_equal(scored, [(1, False, 0.5)])


def test_imputed_amounts_are_accurate_on_holdout_month(spark, data_dir):
    actuals = dict(
        query_latest_lines(
            data_dir,
            "line_id, report.amount::DOUBLE",
            """WHERE report.qty > 0
                AND (report.amount IS NULL OR report.amount > 0 AND report.month = '2022-12')""",
        )
    )
    estimates = collect_tuples(
        missing_amounts.run_impute_missing_amounts(spark, data_dir)
    )
    assert sorted(row[:2] for row in estimates) == sorted(
        (n, bool(actuals[n])) for n in actuals
    )
    assert all(0 < estimate < math.inf for *_, estimate in estimates)
    errors = [
        abs(estimate / actuals[line_id] - 1)
        for line_id, held_out, estimate in estimates
        if held_out
    ]
    assert median(errors) <= 0.10


def test_imputation_falls_back_to_coarser_groups_and_ignores_holdout_amounts(spark):
    rows = [
        sale(1, category="Top", amount="100"),
        sale(2, category="Coat", style="C", sku="C-M", amount="400"),
        sale(3, category="Top", sale_date="12-01-22", amount="99999"),
        sale(4, sku="S-L", qty="2", amount=None),
        sale(5, style=None, sku="C-M", amount="pending"),
        sale(6, category="Coat", style=None, sku=None, amount=None),
        sale(7, style="new", sku="new", amount=None, sale_date=None),
        sale(8, qty="0", amount=None),
    ]
    estimates = missing_amounts.impute_missing_amounts(
        make_feed_df(spark, DOMESTIC_SALES, rows), "2022-12"
    ).withColumn("estimated_amount", F.round("estimated_amount"))
    imputed = {4: 200.0, 5: 400.0, 6: 400.0, 7: 200.0}
    assert_rows_equal(
        estimates, [(3, True, 100.0), *[(n, False, v) for n, v in imputed.items()]]
    )


def test_imputed_prices_match_dense_least_squares_fit(spark):
    rng, channels = random.Random(6), list(CHANNELS)
    # No SKU is priced in both channel groups, so they are disconnected; the last channel is unused.
    channels_by_sku = {
        f"sku-{n}": channels[:5] if n % 3 else channels[5:7] for n in range(30)
    }
    rows = [
        {
            "sku": sku,
            **{channel: str(rng.randint(500, 900)) for channel in sampled_channels},
        }
        for sku in [*channels_by_sku, "sku-1", "sku-1", "sku-3"]
        for sampled_channels in [rng.sample(channels_by_sku[sku], rng.randint(1, 2))]
    ]
    observations = [
        (row["sku"], channel, int(row[channel]))
        for row in rows
        for channel in channels
        if channel in row
    ]
    terms = [*channels_by_sku, *channels]
    design = np.array(
        [
            [term in (sku, channel) for term in terms]
            for sku, channel, _ in observations
        ],
        float,
    )
    coefficients = np.linalg.lstsq(
        design, np.log([price for *_, price in observations]), rcond=None
    )[0]
    effects = dict(zip(terms, coefficients))
    expected = [
        (sku, CHANNELS[channel], math.exp(effects[sku] + effects[channel]))
        for sku, sku_channels in channels_by_sku.items()
        for channel in sku_channels
        if (sku, channel) not in {observation[:2] for observation in observations}
    ]

    rows += [
        {"sku": "unpriced", channels[0]: "0"},
        {"sku": None, channels[0]: "5", channels[7]: "9"},
    ]
    pricing = clean_pricing(make_feed_df(spark, PRICE_LIST, rows))
    assert_rows_equal(missing_prices.fill_missing_channel_prices(pricing), expected)


def test_forecast_outperforms_flat_baseline(spark, data_dir):
    forecast = collect_tuples(demand.run_forecast_category_demand(spark, data_dir))
    line_counts = Counter(
        query_latest_lines(
            data_dir,
            "upper(warehouse.category), warehouse.date::DATE",
            "WHERE warehouse.category IS NOT NULL AND year(warehouse.date) IN (2021, 2022)",
        )
    )
    train_end = date(2022, 12, 3)
    categories = {category for category, day in line_counts if day <= train_end}
    assert len(forecast) == len({row[:2] for row in forecast}) == 28 * len(categories)
    for category, day, actual, baseline, estimate in forecast:
        assert actual == line_counts[category, day] and estimate >= 0
        assert (
            baseline
            == sum(line_counts[category, train_end - timedelta(n)] for n in range(28))
            / 28
        )
    baseline_error, model_error = (
        sum(abs(row[2] - row[column]) for row in forecast) for column in (3, 4)
    )
    assert model_error < baseline_error


def test_forecast_captures_weekly_seasonality_and_ignores_outlier_week(spark):
    days = [date(2022, 1, 3) + timedelta(n) for n in range(77)]
    rows = [
        ("TOP", day, (10 + 5 * day.weekday()) * (3 if 56 <= n < 63 else 1))
        for n, day in enumerate(days)
    ]
    history = make_df(spark, "category string, date date, lines long", rows)
    forecast = demand.forecast_category_demand(history, days[0], days[69], days=7)
    assert_rows_equal(
        forecast.select("date", "forecast_lines"), [row[1:] for row in rows[70:]]
    )


def test_segmentation_converges_to_compact_clusters(spark, data_dir):
    customers = segments.run_customer_segments(spark, data_dir).toArrow().to_pandas()
    log_features = np.log1p(customers[list(segments.RFM_COLUMNS)].clip(lower=0))
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(customers.segment).mean()
    distances = ((scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_distances = distances[np.arange(len(customers)), customers.segment]
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.95
    assert assigned_distances.sum() <= 0.4 * (scaled_features**2).sum().sum()


@pytest.mark.parametrize("revenues", [[], [5.0], [-1.0, 0.0], [5.0, 5.0, 9.0]])
def test_identical_features_share_a_segment_in_small_inputs(spark, revenues):
    schema = "customer string, recency_days int, purchase_days long, revenue double"
    activity = make_df(
        spark, schema, [(str(n), 1, 1, revenue) for n, revenue in enumerate(revenues)]
    )
    rows = collect_tuples(segments.segment_customers(activity))
    assert len(rows) == len(revenues)
    assert len({row[-1] for row in rows}) == len(
        {max(revenue, 0) for revenue in revenues}
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_recommendations_outperform_popularity_baseline(spark, scale):
    data_dir = get_sample_dir(scale)
    purchases = read_exports(spark, data_dir).where("pieces > 0 AND style <> 'Unknown'")
    train_styles = defaultdict(set)
    holdout_styles = defaultdict(set)
    for customer, style, day in collect_tuples(
        purchases.select("customer", "style", "date").dropna()
    ):
        (train_styles if day < date(2022, 10, 1) else holdout_styles)[customer].add(
            style
        )
    buyer_counts = Counter(
        style for styles in train_styles.values() for style in styles
    )
    by_popularity = sorted(
        buyer_counts, key=lambda style: (-buyer_counts[style], style)
    )
    recommendations = defaultdict(dict)
    for customer, rank, style in collect_tuples(
        style_recommendations.run_recommend_export_styles(spark, data_dir)
    ):
        recommendations[customer][rank] = style

    assert set(recommendations) == set(train_styles)
    hits = baseline_hits = 0
    for customer, styles_by_rank in recommendations.items():
        candidates = [
            style for style in by_popularity if style not in train_styles[customer]
        ]
        assert sorted(styles_by_rank) == list(range(1, 11))
        assert len(set(styles_by_rank.values()) & set(candidates)) == 10
        hits += bool(holdout_styles[customer] & set(styles_by_rank.values()))
        baseline_hits += bool(holdout_styles[customer] & set(candidates[:10]))
    assert hits > 1.2 * baseline_hits


def test_recommends_all_candidates_when_fewer_than_k(spark, either_scale):
    purchases = {"nearly all": "abcdefg", "loner": "z", "everything": "abcdefgz"}
    rows = [
        make_export_row(0, customer_name=customer, style=style)
        for customer, styles in purchases.items()
        for style in styles
    ]
    exports = clean_international_sales(make_feed_df(spark, EXPORT_SALES, rows))
    recommendations = style_recommendations.recommend_export_styles(
        exports, date(2022, 1, 1), k=2
    )
    assert_rows_equal(
        recommendations, [("nearly all", 1, "z"), ("loner", 1, "a"), ("loner", 2, "b")]
    )


def test_price_recommendations_raise_margin_and_narrow_spreads(spark, data_dir):
    recommendations = price_recommendations.run_recommend_channel_prices(
        spark, data_dir
    )
    rows = recommendations.toArrow().to_pandas()
    assert not rows.duplicated(["sku", "channel"]).any() and rows.notna().all().all()
    assert (rows.recommended_price / rows.current_price - 1).abs().max() <= 0.05 + 1e-12
    per_sku = rows.groupby("sku")
    margin_gains = per_sku.expected_margin.sum() - per_sku.unit_margin.sum()
    spread_reduction = per_sku.current_price.agg(
        np.ptp
    ) - per_sku.recommended_price.agg(np.ptp)
    assert margin_gains.min() >= 0 and margin_gains.median() > 0
    assert (
        spread_reduction.min() >= 0
        and ((spread_reduction > 0) == per_sku.narrows_spread.all()).all()
    )
    assert per_sku.elasticity.first().value_counts(normalize=True).max() < 0.1


def test_elasticity_of_low_volume_styles_includes_zero_sales_weeks(spark):
    # The list price is halved in alternating 12-week periods. Priced SKUs sell at most once a week.
    weeks = [date(2021, 1, 4) + timedelta(weeks=n) for n in range(96)]
    prices = [500 if n // 12 % 2 else 1000 for n in range(96)]
    rows = [
        sale(sale_date=day.strftime("%m-%d-%y"), style=sku, sku=sku, amount=str(price))
        for n, (day, price) in enumerate(zip(weeks, prices))
        for sku, interval in (
            ("elastic", 1 if price == 500 else 12),
            ("steady", 2),
            ("rest", 1),
        )
        for _ in range(40 if sku == "rest" else n % interval == 0)
    ]
    revisions = [
        {
            "revision_id": n,
            "effective_date": weeks[n],
            "sku": sku,
            "category": sku,
            "tp": "50",
        }
        | {"amazon_mrp": str(prices[n])}
        for n in range(0, 96, 12)
        for sku in ("elastic", "steady")
    ]
    recommendations = price_recommendations.recommend_channel_prices(
        clean_sales(make_feed_df(spark, DOMESTIC_SALES, rows)),
        clean_pricing(make_feed_df(spark, PRICE_LIST, [])),
        clean_pricing(make_feed_df(spark, PRICE_REVISIONS, revisions)),
    )
    assert_rows_equal(
        recommendations.select("sku", "recommended_price"),
        [("elastic", 475), ("steady", 525)],
    )


def test_recovers_discount_elasticity_from_sparse_noisy_sales(spark):
    rng = np.random.default_rng(3)
    days = [f"{date(2021, 1, 4) + timedelta(weeks=n):%m-%d-%y}" for n in range(100)]
    rows = [
        sale(
            sale_date=day,
            style=sku,
            sku=sku,
            amount=f"{500 * np.exp(discount + noise):.2f}",
        )
        for sku in map(str, range(200))
        for day, discount in zip(days, rng.normal(0, 0.1, 100))
        for noise in rng.normal(0, 0.1, rng.poisson(0.8 * np.exp(-2 * discount)))
    ]
    price_rows = [
        {"sku": str(sku), "tp": "100", "amazon_mrp": "500"} for sku in range(200)
    ]
    recommendations = price_recommendations.recommend_channel_prices(
        clean_sales(make_feed_df(spark, DOMESTIC_SALES, rows)),
        clean_pricing(make_feed_df(spark, PRICE_LIST, price_rows)),
        clean_pricing(make_feed_df(spark, PRICE_REVISIONS, [])),
    )
    elasticity, max_price = recommendations.agg(
        F.avg("elasticity"), F.max("recommended_price")
    ).first()
    assert elasticity == pytest.approx(-2, abs=0.4) and max_price == 475


def test_prices_fall_for_elastic_demand_and_rise_for_inelastic_demand(spark):
    weeks = [
        (date(2021, 1, 4) + timedelta(weeks=n)).strftime("%m-%d-%y") for n in range(100)
    ]
    rows = [
        sale(sale_date=day, style=sku, sku=sku, qty=str(qty), amount=str(qty * price))
        for n, day in enumerate(weeks)
        for price in [500 if n % 2 else 1000]
        for sku, qty in (("elastic", 10 * (1000 // price) ** 3), ("steady", 10))
    ]
    price_rows = [
        {
            "sku": sku,
            "tp": "100",
            "amazon_mrp": "1000",
            "ajio_mrp": "1000",
            "paytm_mrp": "1500",
        }
        for sku in ("elastic", "steady", "unsold")
    ]
    recommendations = price_recommendations.recommend_channel_prices(
        clean_sales(make_feed_df(spark, DOMESTIC_SALES, rows)),
        clean_pricing(
            make_feed_df(spark, PRICE_LIST, [*price_rows, {"sku": "no cost"}])
        ),
        clean_pricing(make_feed_df(spark, PRICE_REVISIONS, [])),
    )
    assert_rows_equal(
        recommendations.select(
            "sku", "current_price", "recommended_price", "narrows_spread"
        ).distinct(),
        [
            ("elastic", 1000, 950, True),
            ("elastic", 1500, 1425, True),
            ("steady", 1000, 1050, True),
            ("steady", 1500, 1425, True),
            # With no sales history, it uses the pooled estimate, dominated by the elastic style.
            ("unsold", 1000, 950, True),
            ("unsold", 1500, 1425, True),
        ],
    )

"""Estimate price elasticity per style with a count model that includes low-volume styles.

Statistics from two sources are summed. Each yields a `score` and its Fisher `information`, whose
ratio is the one-step estimate of a Poisson regression of units on log price:

- List prices are known for every day, including days without sales. Each SKU's units are compared
  across its price periods, using total market sales in each period as the exposure.
- Paid prices also reflect discounts, but are observed only in weeks with sales. Those weeks capture
  only part of the response, because price also affects how many weeks have sales. In addition, the
  mean of a few lines is a noisy measure of the weekly price. Zero truncation and measurement error
  would both make low-volume styles look inelastic, so both are corrected for.

Low-volume styles are not excluded. They carry little information, so their estimates shrink toward
the category estimate, which in turn shrinks toward the global estimate.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.operators.aggregates import sum_by
from tallyloom.operators.filters import drop_missing, exclude_value
from tallyloom.operators.joins import Lookup, lookup_join
from tallyloom.plans.pricing.history import get_daily_prices
from tallyloom.sources.scratch import materialize

# Prior precision (1 / 0.5 ** 2): styles vary by about 0.5 within a category, as do categories.
PRIOR_INFORMATION = 4.0
DEFAULT_ELASTICITY = -1.0


def with_elasticity(
    skus: DataFrame, lines: DataFrame, revisions: DataFrame
) -> DataFrame:
    """Add the `elasticity` of each SKU's `style`, capped at 0 so demand never rises with price.

    `skus` has one row per `sku`, with its `category`; `lines` comes from `sales_at_price_in_force`.
    """
    list_stats = _compute_list_price_stats(lines, revisions).join(
        skus.select("sku", "style"), "sku"
    )
    stats = _compute_paid_price_stats(lines).unionByName(list_stats.drop("sku"))
    categories = skus.groupBy("style").agg(F.min("category").alias("category"))
    style_lookup = Lookup.of(_pool_stats(stats, "style"), "style")
    style_stats = style_lookup.rows.toDF("style", "score", "information").join(
        categories, "style"
    )
    category_lookup = Lookup.of(_pool_stats(style_stats, "category"), "category")

    ratio = F.try_divide(F.sum("category_score"), F.sum("category_information"))
    global_slope = F.coalesce(
        category_lookup.rows.agg(ratio).scalar(), F.lit(DEFAULT_ELASTICITY)
    )
    slope = F.round(
        _shrink_to_prior("style", _shrink_to_prior("category", global_slope)), 9
    )
    joined = lookup_join(skus, style_lookup, category_lookup, how="left")
    return joined.select(*skus.columns, F.least(slope, F.lit(0.0)).alias("elasticity"))


def _compute_list_price_stats(lines: DataFrame, revisions: DataFrame) -> DataFrame:
    sales = drop_missing(lines, "date").filter(F.col("qty") > 0)
    # Reverse cumulative market units. One row per date keeps the single-partition window small.
    prices = get_daily_prices(revisions, ["amazon_mrp"]).toDF(
        "sku", "price_date", "list_price"
    )
    dated_qty = sales.select(F.col("date").alias("price_date"), "qty").unionByName(
        prices.select("price_date", F.lit(0).alias("qty"))
    )
    running_total = F.sum("market").over(
        Window.partitionBy(F.lit(0)).orderBy(F.desc("price_date"))
    )
    market = sum_by(dated_qty, ["price_date"], "qty", "market").withColumn(
        "market", running_total
    )

    by_sku = Window.partitionBy("sku")
    exposure = F.col("market") - F.lead("market", 1, 0).over(
        by_sku.orderBy("price_date")
    )
    qty = F.col("qty").cast("double")
    period_units = sales.groupBy("sku", "price_date").agg(
        F.sum(qty).alias("units"), F.sum(qty * qty).alias("squares")
    )
    periods = (
        prices.join(F.broadcast(market), "price_date")
        .withColumn("exposure", exposure.cast("double"))
        .filter((F.col("list_price") > 0) & (F.col("exposure") > 0))
        .join(period_units, ["sku", "price_date"], "left")
    )
    weight = F.col("exposure")
    log_price = F.ln("list_price")
    centred = log_price - F.sum(weight * log_price).over(by_sku) / F.sum(weight).over(
        by_sku
    )
    # Correct for overdispersion: units in the same sales line are not independent observations.
    dispersion = F.sum("squares") / F.sum("units")
    variance = F.sum(weight * F.col("x") ** 2) / F.sum(weight)
    return (
        periods.withColumn("x", centred)
        .groupBy("sku")
        .agg(
            (F.sum(F.col("units") * F.col("x")) / dispersion).alias("score"),
            (F.sum("units") * variance / dispersion).alias("information"),
        )
    )


def _compute_paid_price_stats(lines: DataFrame) -> DataFrame:
    sales = drop_missing(exclude_value(lines, "style"), "date").filter(
        "qty > 0 AND amount > 0"
    )
    log_paid_price = F.ln(F.col("amount").cast("double") / F.col("qty"))
    weekly = sales.groupBy(
        "style", (F.unix_date(F.trunc("date", "week")) / 7).alias("week")
    ).agg(
        F.sum("qty").alias("units"),
        F.count("*").alias("lines"),
        F.avg(log_paid_price).alias("log_price"),
        (F.var_pop(log_paid_price) * F.count("*")).alias("scatter"),
    )

    # Estimate the selling period from the interquartile range, which is robust to outlier dates.
    span_weeks = 2 * (F.percentile("week", 0.75) - F.percentile("week", 0.25)) + 1
    p_sale = F.count("*") / span_weeks
    # Elasticity of the zero-truncated Poisson mean, as a fraction of the true elasticity.
    attenuation = F.when(
        p_sale < 1, 1 + (1 - p_sale) * F.ln(1 - p_sale) / p_sale
    ).otherwise(1)
    residual_variance = F.var_pop("units") * (
        1 - F.zeroifnull(F.regr_r2("units", "log_price"))
    )
    style_stats = materialize(
        weekly.groupBy("style").agg(
            (attenuation * F.avg("units")).alias("response"),
            F.greatest(residual_variance, attenuation * F.avg("units")).alias("noise"),
            F.regr_sxy("units", "log_price").alias("covariation"),
            F.regr_sxx("units", "log_price").alias("variation"),
            (F.count("*") - 1).alias("further_weeks"),
            F.sum("scatter").alias("scatter"),
            F.sum(F.col("lines") - 1).alias("further_lines"),
            F.avg(1 / F.col("lines")).alias("thinness"),
        )
    )
    response = F.col("response") * _reliability(style_stats)
    return style_stats.select(
        "style",
        (response * F.col("covariation") / F.col("noise")).alias("score"),
        (response**2 * F.col("variation") / F.col("noise")).alias("information"),
    )


def _reliability(style_stats: DataFrame) -> Column:
    """Return the fraction of a style's weekly price variance that is not sampling noise."""
    within_week = F.zeroifnull(F.try_divide(F.sum("scatter"), F.sum("further_lines")))
    sampling_noise = within_week * F.sum(F.col("thinness") * F.col("further_weeks"))
    between_week = F.try_divide(
        F.sum("variation") - sampling_noise, F.sum("further_weeks")
    )
    line_var, week_var = style_stats.agg(
        within_week, F.greatest(between_week, F.lit(1e-12))
    ).first()
    return week_var / (week_var + line_var * F.col("thinness"))


def _pool_stats(stats: DataFrame, level: str) -> DataFrame:
    sums = [F.sum(name).alias(f"{level}_{name}") for name in ("score", "information")]
    return stats.groupBy(level).agg(*sums)


def _shrink_to_prior(level: str, prior: Column) -> Column:
    score, information = (
        F.zeroifnull(f"{level}_{name}") for name in ("score", "information")
    )
    return (score + PRIOR_INFORMATION * prior) / (information + PRIOR_INFORMATION)

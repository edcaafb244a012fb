"""Recommend channel prices that increase margin and narrow the spread between channels.

For each SKU with a cost and a price:

1. Take the current prices from its latest revision, falling back to the price sheet. Their median
   is the SKU's price level.
2. Compare its sales with the list price in effect on the sale date to estimate the fraction of the
   list price actually paid. `price_response` provides its elasticity.
3. Move the level one capped step toward the optimal price. Under constant elasticity `e < -1`,
   margin is maximised when the price paid is `cost * e / (1 + e)`; with less elastic demand, a
   price increase always improves margin.
4. Move each channel toward the new level, preserving its offset up to a limit. No price changes by
   more than one step, and the spread never widens.
5. Keep the current prices unless the proposal increases the SKU's expected margin.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.functions.text import null_if_unknown
from tallyloom.operators.aggregates import deduplicate_by_key
from tallyloom.operators.filters import exclude_value
from tallyloom.plans.cleaning.amounts import repair_amounts
from tallyloom.plans.cleaning.prices import read_pricing, read_revisions
from tallyloom.plans.cleaning.sales import read_sales
from tallyloom.plans.models.price_response import with_elasticity
from tallyloom.plans.pricing.channels import unpivot_channel_prices, nullify_zero_prices
from tallyloom.plans.pricing.history import sales_at_price_in_force
from tallyloom.plans.pricing.sheet import get_current_prices
from tallyloom.sources.scratch import materialize

# Paid ratios outside this range are data errors rather than discounts.
PLAUSIBLE_PAID_RATIOS = (0.2, 2.0)
# Weight of the global paid ratio as a prior, in sales lines.
PRIOR_LINES = 10


@dataclass(frozen=True)
class PricePolicy:
    """Relative limits on a single price change and on a channel's offset from the price level."""

    max_step: float = 0.05
    max_offset: float = 0.03


def recommend_channel_prices(
    sales: DataFrame,
    pricing: DataFrame,
    revisions: DataFrame,
    policy: PricePolicy = PricePolicy(),
) -> DataFrame:
    """Return a recommended price and supporting metrics per costed SKU and priced channel.

    `unit_margin` is the current margin per unit. `expected_margin` is the unit margin at the
    recommended price, scaled by the expected demand relative to the current price.
    """
    lines = exclude_value(sales, "sku").select("sku", "style", "date", "qty", "amount")
    valid_lines = (
        repair_amounts(lines)
        .filter(F.col("repaired") == F.col("amount"))
        .drop("repaired")
    )
    is_plausible = F.isnull("paid_ratio") | F.col("paid_ratio").between(
        *PLAUSIBLE_PAID_RATIOS
    )
    lines = materialize(
        sales_at_price_in_force(valid_lines, revisions).filter(is_plausible)
    )
    costed_skus = nullify_zero_prices(get_current_prices(pricing, revisions)).filter(
        F.col("tp") > 0
    )
    skus = with_elasticity(
        materialize(_with_paid_ratio(costed_skus, lines)), lines, revisions
    )
    prices = unpivot_channel_prices(
        materialize(skus), "sku", "tp", "paid_ratio", "elasticity"
    )

    price = F.col("price")
    proposal = F.col("proposal")
    recommended = F.col("recommended_price")
    improves_margin = (
        _over_sku_window(F.sum(_margin_at(proposal) - _margin_at(price))) > 0
    )
    recommendations = _with_proposal(prices, policy).withColumn(
        "recommended_price", F.when(improves_margin, proposal).otherwise(price)
    )
    return recommendations.select(
        "sku",
        "channel",
        price.alias("current_price"),
        recommended,
        (_price_spread(recommended) < _price_spread(price)).alias("narrows_spread"),
        F.col("tp").alias("unit_cost"),
        "paid_ratio",
        "elasticity",
        _margin_at(price).alias("unit_margin"),
        _margin_at(recommended).alias("expected_margin"),
    )


def _with_proposal(prices: DataFrame, policy: PricePolicy) -> DataFrame:
    price = F.col("price")
    level = F.col("level")
    elasticity = F.col("elasticity")
    break_even = F.col("tp") / F.col("paid_ratio")
    optimum = F.when(elasticity < -1, break_even * elasticity / (1 + elasticity))
    step = _clamp(
        F.coalesce(optimum / level, F.lit(float("inf"))) - 1, F.lit(policy.max_step)
    )
    offset = _clamp(price - level, level * policy.max_offset)
    price_change = F.round(level * (1 + step) + offset - price).cast("long")
    proposed = prices.withColumn("level", _over_sku_window(F.median(price))).withColumn(
        "proposal", price + _clamp(price_change, F.floor(price * policy.max_step))
    )
    price_cap = _over_sku_window(F.min("proposal")) + _price_spread(price)
    return proposed.withColumn("proposal", F.least("proposal", price_cap))


def _with_paid_ratio(skus: DataFrame, lines: DataFrame) -> DataFrame:
    """Add each SKU's most frequent `style` and its smoothed ratio of paid price to list price."""
    style_stats = lines.groupBy(
        "sku", null_if_unknown(F.col("style")).alias("style")
    ).agg(
        F.count(null_if_unknown(F.col("style"))).alias("uses"),
        F.sum("paid_ratio").alias("ratios"),
        F.count("paid_ratio").alias("priced"),
    )
    totals = {"ratio_sum": F.sum("ratios"), "lines": F.sum("priced")}
    per_sku = deduplicate_by_key(style_stats, ["sku"], ["uses"], **totals)
    sku_stats = materialize(per_sku.select("sku", "style", *totals))
    prior = sku_stats.agg(
        F.coalesce(F.try_divide(F.sum("ratio_sum"), F.sum("lines")), F.lit(1.0))
    )
    smoothed_sum = F.zeroifnull("ratio_sum") + PRIOR_LINES * prior.scalar()
    paid_ratio = smoothed_sum / (F.zeroifnull("lines") + PRIOR_LINES)
    return skus.join(sku_stats, "sku", "left").withColumn("paid_ratio", paid_ratio)


def _margin_at(price: Column) -> Column:
    relative_demand = F.pow(price / F.col("price"), "elasticity")
    return (price * F.col("paid_ratio") - F.col("tp")) * relative_demand


def _price_spread(price: Column) -> Column:
    return _over_sku_window(F.max(price)) - _over_sku_window(F.min(price))


def _over_sku_window(aggregate: Column) -> Column:
    return aggregate.over(Window.partitionBy("sku"))


def _clamp(change: Column, limit: Column) -> Column:
    return F.least(F.greatest(change, -limit), limit)


def run_recommend_channel_prices(
    spark: SparkSession, data_dir: str, max_step: float = 0.05, max_offset: float = 0.03
) -> DataFrame:
    """Recommend channel prices per SKU that raise margin and narrow unwanted spreads."""
    return recommend_channel_prices(
        read_sales(spark, data_dir),
        read_pricing(spark, data_dir),
        read_revisions(spark, data_dir),
        PricePolicy(max_step, max_offset),
    )

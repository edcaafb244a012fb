"""Impute prices for the channels on which a SKU has no price.

The model is `ln(price) = SKU effect + channel effect`, fitted by least squares. Given the channel
effects, a SKU's effect is the mean residual of its log prices. Substituting that leaves eight
equations in the eight channel effects, whose coefficients are sums over SKUs. The fit is therefore
exact and needs a single aggregation, regardless of the number of SKUs.
"""

from collections.abc import Iterable
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.feeds import CHANNELS
from tallyloom.functions.rowwise import row_sum
from tallyloom.operators.filters import drop_missing
from tallyloom.plans.cleaning.prices import read_pricing
from tallyloom.plans.pricing.channels import nullify_zero_prices
from tallyloom.sources.scratch import materialize


def fill_missing_channel_prices(pricing: DataFrame) -> DataFrame:
    """Return a `suggested_price` for each SKU and channel pair without a positive price.

    Pairs that are not connected through observed prices are skipped, because their effects are
    not comparable.
    """
    sku_stats = materialize(_aggregate_prices_by_sku(pricing))
    effects, connected = _fit_channel_effects(sku_stats)
    effect_sum = sum(
        F.col(f"count_{name}") * effect for name, effect in effects.items()
    )
    sku_stats = sku_stats.withColumn(
        "level", (F.col("log_sum") - effect_sum) / F.col("count")
    )

    suggestions = []
    for name, label in CHANNELS.items():
        is_reachable = row_sum(f"count_{other}" for other in connected[name]) > 0
        price = F.when(
            (F.col(f"count_{name}") == 0) & is_reachable,
            F.exp(F.col("level") + effects[name]),
        )
        suggestions.append(
            F.struct(F.lit(label).alias("channel"), price.alias("suggested_price"))
        )
    return drop_missing(
        sku_stats.select("sku", F.inline(F.array(*suggestions))), "suggested_price"
    )


def _aggregate_prices_by_sku(pricing: DataFrame) -> DataFrame:
    """Compute the price `count` and `log_sum` of each priced SKU, overall and per channel."""
    per_channel = (
        nullify_zero_prices(drop_missing(pricing, "sku"))
        .groupBy("sku")
        .agg(
            *[F.count(name).alias(f"count_{name}") for name in CHANNELS],
            *[
                F.zeroifnull(F.sum(F.ln(name))).alias(f"log_sum_{name}")
                for name in CHANNELS
            ],
        )
    )
    totals = {
        "count": row_sum(f"count_{name}" for name in CHANNELS),
        "log_sum": sum(F.col(f"log_sum_{name}") for name in CHANNELS),
    }
    return per_channel.withColumns(totals).filter(F.col("count") > 0)


def _fit_channel_effects(
    sku_stats: DataFrame,
) -> tuple[dict[str, float], dict[str, list[str]]]:
    """Return each channel's fitted effect and the channels connected to it through shared SKUs."""
    names = list(CHANNELS)
    counts = [F.col(f"count_{name}").cast("double") for name in names]
    pairs = list(combinations_with_replacement(range(len(names)), 2))
    mean_log = F.col("log_sum") / F.col("count")
    pair_weights, residual_sums = sku_stats.agg(
        _sum_terms(counts[i] * counts[j] / F.col("count") for i, j in pairs),
        _sum_terms(
            F.col(f"log_sum_{name}") - counts[i] * mean_log
            for i, name in enumerate(names)
        ),
    ).first()

    overlap = np.zeros((len(names), len(names)))
    for (i, j), weight in zip(pairs, pair_weights, strict=True):
        overlap[i, j] = overlap[j, i] = weight
    reachability = np.linalg.matrix_power(overlap > 0, len(names))
    # Effects are identified up to a constant per component; adding `reachability` centres them.
    coefficients = np.diag(overlap.sum(axis=1)) - overlap + reachability
    effects = np.linalg.lstsq(coefficients, np.array(residual_sums), rcond=None)[0]
    connected = {
        name: [other for j, other in enumerate(names) if reachability[i, j] or i == j]
        for i, name in enumerate(names)
    }
    return dict(zip(names, effects.tolist(), strict=True)), connected


def _sum_terms(terms: Iterable[Column]) -> Column:
    return F.array(*[F.zeroifnull(F.sum(term)) for term in terms])


def run_fill_missing_channel_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a price for each channel on which a SKU has no price."""
    return fill_missing_channel_prices(read_pricing(spark, data_dir))

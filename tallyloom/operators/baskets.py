"""Exact co-occurrence counts for market basket analysis.

Generating item pairs is quadratic in basket size. That is fine for real orders but infeasible
for a catch-all id holding a third of all rows, so the widest baskets are never expanded into
pairs. Instead, each is assigned one bit and every item carries a bitmask of its wide baskets.
The number of wide baskets containing an itemset is the bit count of the AND of its items' masks.
"""

import math
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.joins import Lookup, lookup_join, skewed_many_to_many_join
from tallyloom.operators.ranking import with_row_numbers, top_per_group
from tallyloom.sources.scratch import materialize


@dataclass(frozen=True)
class BasketBitmasks:
    """Bitmask expressions for up to `bits` wide baskets, stored as structs of 64-bit words."""

    bits: int

    def build(self, word_fn: Callable[[int], Column]) -> Column:
        """Build a mask whose nth word is `word_fn(n)`."""
        return F.struct(*[word_fn(n).alias(f"w{n}") for n in self._words()])

    def gather(self, bit: Column) -> Column:
        """Aggregate a group's non-null bit positions into a mask."""
        return self.build(
            lambda n: F.bit_or(
                F.when(F.shiftright(bit, 6) == n, _single_bit_mask(bit)).otherwise(0)
            )
        )

    def common(self, left: Column, right: Column) -> Column:
        """Return the bitwise AND of two masks."""
        return self.build(lambda n: left[f"w{n}"].bitwiseAND(right[f"w{n}"]))

    def count(self, mask: Column) -> Column:
        """Count the set bits in a mask."""
        return reduce(operator.add, [F.bit_count(mask[f"w{n}"]) for n in self._words()])

    def members(self, mask: Column) -> Column:
        """Return the positions of the set bits as an array."""
        words = F.array(*[mask[f"w{n}"] for n in self._words()])
        all_bits = F.sequence(F.lit(0), F.lit(self.bits - 1))
        return F.filter(
            all_bits, lambda bit: F.bit_get(words[F.shiftright(bit, 6)], bit % 64) == 1
        )

    def below(self, bit: Column) -> Column:
        """Return a mask with every position below `bit` set."""
        word = F.shiftright(bit, 6)
        return self.build(
            lambda n: F.when(word > n, -1)
            .when(word < n, 0)
            .otherwise(_lower_bits_mask(bit))
        )

    def _words(self) -> Sequence[int]:
        return range(max(1, math.ceil(self.bits / 64)))


@dataclass(frozen=True)
class Baskets:
    """Distinct (`basket`, `item`) rows, with the total and wide basket counts.

    Rows of wide baskets have a `bit` position, assigned in descending order of basket size.
    """

    items: DataFrame
    count: int
    wide: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        basket_col: str,
        item_col: str,
        min_wide_size: int | None = None,
    ) -> Self:
        """Build baskets from `df`. `min_wide_size` affects performance only, never the result.

        By default, a basket is wide if its pair count exceeds the total size of all baskets.
        """
        items = materialize(
            df.select(basket_col, item_col).toDF("basket", "item").distinct()
        )
        sizes = items.groupBy("basket").count()
        count, total_size, max_size = sizes.agg(
            F.count("*"), F.sum("count"), F.max("count")
        ).first()
        min_wide_size = min_wide_size or math.isqrt(2 * (total_size or 0)) + 2
        if not count or max_size < min_wide_size:
            return cls(items.withColumn("bit", F.lit(None).cast("int")), count, 0)
        size_order = [F.desc("count"), "basket"]
        wide_df = with_row_numbers(
            sizes.filter(F.col("count") >= min_wide_size), size_order, "n"
        )
        bits = Lookup.of(
            wide_df.select("basket", (F.col("n") - 1).cast("int").alias("bit")),
            "basket",
        )
        return cls(
            materialize(lookup_join(items, bits, how="left")), count, bits.rows.count()
        )

    def split(
        self, min_support: int, masks: BasketBitmasks
    ) -> tuple[DataFrame, Lookup]:
        """Return basket rows not covered by `masks`, and a per-item lookup of `baskets` and `mask`.

        Items in fewer than `min_support` baskets are excluded from both.
        """
        df = self.items.withColumn(
            "bit", F.when(F.col("bit") < masks.bits, F.col("bit"))
        )
        item_stats = df.groupBy("item").agg(
            F.count("*").alias("baskets"), masks.gather(F.col("bit")).alias("mask")
        )
        frequent_items = Lookup.of(
            item_stats.filter(F.col("baskets") >= min_support), "item"
        )
        regular_df = lookup_join(df.filter(F.isnull("bit")), frequent_items)
        return materialize(regular_df.select("basket", "item", "mask")), frequent_items


def find_top_cooccurring_items(baskets: Baskets, k: int, min_support: int) -> DataFrame:
    """Return the top `k` co-occurring `other` items for each `item`, with their `lift`.

    `shared` counts the baskets containing both and must reach `min_support`. Ties are broken by
    ascending `other`.
    """
    masks = BasketBitmasks(baskets.wide)
    regular_df, frequent_items = baskets.split(min_support, masks)
    left = regular_df.select("basket", "item")
    pairs = skewed_many_to_many_join(
        left, left.withColumnRenamed("item", "other"), ["basket"]
    )
    pairs = pairs.select("item", "other", F.lit(1).alias("shared"))
    if baskets.wide >= min_support:
        pairs = pairs.unionByName(
            _find_wide_basket_pairs(frequent_items.rows, masks, k, min_support)
        )
    pair_counts = (
        pairs.filter(F.col("item") != F.col("other"))
        .groupBy("item", "other")
        .agg(F.sum("shared").alias("shared"))
        .filter(F.col("shared") + baskets.wide >= min_support)
    )

    other_items = frequent_items.renamed("other", "other_baskets", "other_mask")
    enriched_df = lookup_join(materialize(pair_counts), frequent_items, other_items)
    shared = F.col("shared")
    overlap = masks.count(masks.common(F.col("mask"), F.col("other_mask")))
    frequent_pairs = enriched_df.withColumn("shared", shared + overlap).filter(
        shared >= min_support
    )
    lift = (
        shared.cast("double")
        * baskets.count
        / F.col("baskets")
        / F.col("other_baskets")
    )
    top_pairs = top_per_group(frequent_pairs, ["item"], [shared.desc(), "other"], k)
    return top_pairs.select("item", "other", "shared", lift.alias("lift"))


def find_frequent_itemsets(
    baskets: Baskets, min_support: int, max_size: int
) -> DataFrame:
    """Return sorted itemsets of up to `max_size` items found in at least `min_support` baskets.

    Each level adds one item by joining frequent itemsets within the same basket (Agrawal and
    Srikant's AprioriTid). Fewer than `min_support` baskets are treated as wide, so every frequent
    itemset occurs in at least one regular basket.
    """
    masks = BasketBitmasks(min(baskets.wide, min_support - 1))
    regular_df, frequent_items = baskets.split(min_support, masks)
    levels = [frequent_items.rows.select(F.array("item").alias("items"), "baskets")]
    # An itemset is represented as a `prefix` array plus its last item.
    itemsets = regular_df.withColumn("prefix", F.array_repeat("item", 0))
    for size in range(2, max_size + 1):
        candidates = _extend_itemsets(itemsets, masks)
        support = (F.count("*") + masks.count(F.col("mask"))).alias("baskets")
        counts = candidates.groupBy("prefix", "item", "mask").agg(support)
        frequent = Lookup.of(
            counts.filter(F.col("baskets") >= min_support), "prefix", "item"
        )
        levels.append(frequent.rows.select(_full_itemset().alias("items"), "baskets"))
        if size < max_size:
            itemsets = materialize(lookup_join(candidates, frequent, how="left_semi"))
    return reduce(DataFrame.unionByName, levels)


def _extend_itemsets(itemsets: DataFrame, masks: BasketBitmasks) -> DataFrame:
    """Generate the next level of candidates by self-joining itemsets on basket and prefix."""
    other_itemsets = itemsets.withColumnsRenamed(
        {"item": "other", "mask": "other_mask"}
    )
    return (
        skewed_many_to_many_join(itemsets, other_itemsets, ["basket", "prefix"])
        .filter(F.col("item") < F.col("other"))
        .select(
            "basket",
            _full_itemset().alias("prefix"),
            F.col("other").alias("item"),
            masks.common(F.col("mask"), F.col("other_mask")).alias("mask"),
        )
    )


def _find_wide_basket_pairs(
    items: DataFrame, masks: BasketBitmasks, k: int, min_support: int
) -> DataFrame:
    """Return candidate pairs that could reach the top `k` through wide baskets alone.

    For these pairs, items with the same mask tie and the smaller item ranks first. Only the first
    `k + 1` items per mask can therefore be candidates (one may be the item itself), and all items
    with the same mask share their top `k + 1` candidates. Two masks are matched only on their
    lowest common bit, so each candidate is generated once and ranked before any shuffle.
    """
    mask = F.col("mask")
    other_mask = F.col("other_mask")

    def explode_bits(df: DataFrame, mask_col: Column) -> DataFrame:
        # Prefix filter: the lowest common bit must be followed by `min_support - 1` more set bits.
        bits = F.slice(
            masks.members(mask_col), 1, masks.count(mask_col) - min_support + 1
        )
        return materialize(df.withColumn("bit", F.explode(bits)))

    eligible_items = items.filter(masks.count(mask) >= min_support).select(
        "item", "mask"
    )
    top_items = top_per_group(eligible_items, ["mask"], ["item"], k + 1).drop("place")
    probe_df = explode_bits(eligible_items.select("mask").distinct(), mask)
    index_df = explode_bits(top_items.toDF("other", "other_mask"), other_mask)
    lower_bits = masks.common(mask, masks.below(F.col("bit")))
    candidates = (
        skewed_many_to_many_join(
            probe_df.withColumn("earlier", lower_bits), index_df, ["bit"]
        )
        .filter(masks.count(masks.common(F.col("earlier"), other_mask)) == 0)
        .select(
            "mask.*",
            "other",
            masks.count(masks.common(mask, other_mask)).alias("overlap"),
        )
        .filter(F.col("overlap") >= min_support)
    )
    word_cols = probe_df.select("mask.*").columns
    top_candidates = top_per_group(
        candidates, word_cols, [F.desc("overlap"), "other"], k + 1
    )
    lookup = Lookup.of(
        top_candidates.select(F.struct(*word_cols).alias("mask"), "other"), "mask"
    )
    return lookup_join(eligible_items, lookup).select(
        "item", "other", F.lit(0).alias("shared")
    )


def _single_bit_mask(bit: Column) -> Column:
    """Return a 64-bit word with only position `bit` (modulo 64) set."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit)


def _lower_bits_mask(bit: Column) -> Column:
    return F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("long"), bit))


def _full_itemset() -> Column:
    return F.array_append("prefix", F.col("item"))

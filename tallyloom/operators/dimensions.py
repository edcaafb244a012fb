"""Dimension tables with hash-based surrogate keys that can be derived from fact rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.operators.joins import Lookup, lookup_join


@dataclass(frozen=True)
class Dimension:
    """A dimension with one member per distinct combination of `attributes`, including nulls.

    The surrogate key is a hash of the attributes, with `spare_bits` low bits reserved to resolve
    collisions. Keys are therefore unique and deterministic, and facts only need a lookup for the
    few collisions rather than a shuffle join against the whole dimension.
    """

    name: str
    attributes: Sequence[str]
    spare_bits: int = 8

    @property
    def key(self) -> str:
        """The name of the surrogate key column."""
        return f"{self.name}_key"

    def members(self, fact_df: DataFrame) -> DataFrame:
        """Build the dimension table from the given facts."""
        hashed_df = (
            fact_df.select(*self.attributes)
            .distinct()
            .withColumn(self.key, self._hash())
        )
        offset = (
            F.row_number().over(Window.partitionBy(self.key).orderBy(*self.attributes))
            - 1
        )
        return hashed_df.select(
            (F.col(self.key) + offset).alias(self.key), *self.attributes
        )

    def replace_attributes(self, fact_df: DataFrame, dim_df: DataFrame) -> DataFrame:
        """Replace the dimension attributes in `fact_df` with the surrogate key."""
        collisions = dim_df.filter(F.col(self.key) != self._hash())
        if collisions.isEmpty():
            return fact_df.withColumn(self.key, self._hash()).drop(*self.attributes)
        natural_key = F.struct(*self.attributes).alias("_member")
        collision_lookup = Lookup.of(
            collisions.select(natural_key, self.key), "_member"
        )
        keyed_df = lookup_join(
            fact_df.select("*", natural_key), collision_lookup, how="left"
        )
        keyed_df = keyed_df.withColumn(self.key, F.coalesce(self.key, self._hash()))
        return keyed_df.drop("_member", *self.attributes)

    def broken_keys(self, fact_df: DataFrame, dim_df: DataFrame) -> DataFrame:
        """Return the foreign keys in `fact_df` that do not match exactly one dimension row."""
        fact_keys = fact_df.select(self.key, F.lit(False).alias("is_member"))
        all_keys = fact_keys.unionByName(
            dim_df.select(self.key, F.lit(True).alias("is_member"))
        )
        counts = all_keys.groupBy(self.key).agg(
            F.count_if("is_member").alias("members"),
            F.count_if(~F.col("is_member")).alias("facts"),
        )
        return counts.filter((F.col("facts") > 0) & (F.col("members") != 1))

    def _hash(self) -> Column:
        return F.shiftleft(F.xxhash64(*self.attributes), self.spare_bits)

"""Repair amounts that parse but are implausible, such as those missing a decimal point."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.numbers import MONEY_TYPE
from tallyloom.operators.joins import Lookup, lookup_join
from tallyloom.operators.ranking import lower_median
from tallyloom.sources.scratch import materialize


def repair_amounts(
    sales: DataFrame, outlier_factor: int = 10, min_rows: int = 5
) -> DataFrame:
    """Add a `repaired` column to cleaned sales, equal to `amount` except for outliers.

    A row whose unit price exceeds `outlier_factor` times its style's median is repriced at the
    median. A row whose total is below the median by more than that factor is valued as one unit,
    since its quantity is also unreliable. Signs and zeros are preserved, and styles with fewer
    than `min_rows` priced rows are left unchanged.
    """
    sales = materialize(sales)
    amount = F.col("amount")
    abs_amount = F.abs("amount")
    qty = F.greatest("qty", F.lit(1))
    unit_prices = sales.filter(amount > 0).select(
        "style", (amount / qty).cast(MONEY_TYPE).alias("price")
    )
    medians = lower_median(unit_prices, ["style"], "price").filter(
        F.col("rows") >= min_rows
    )
    median_price = F.col("median")
    repaired_abs = (
        F.when(abs_amount > median_price * qty * outlier_factor, median_price * qty)
        .when(abs_amount * outlier_factor < median_price, median_price)
        .otherwise(abs_amount)
    )
    repaired = (repaired_abs * F.signum(amount).cast("int")).cast(MONEY_TYPE)
    joined_df = lookup_join(
        sales, Lookup.of(medians.select("style", "median"), "style"), how="left"
    )
    return joined_df.select(*sales.columns, repaired.alias("repaired"))

"""Monthly revenue per style, refreshed incrementally without rereading earlier batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.numbers import MONEY_TOTAL_TYPE
from tallyloom.operators.columns import cast_to_double
from tallyloom.plans.cleaning.sales import clean_sales
from tallyloom.sources.scratch import materialize
from tallyloom.sources.versioned import VersionedTable


class MonthlyRevenueTable:
    """A summary table partitioned by month. Late-arriving rows count toward their sale month."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.table = VersionedTable(spark, root, key=["month"], partition_by=["month"])

    def refresh(self, raw_sales: DataFrame, batch_id: str) -> None:
        """Merge a batch unless already applied, rewriting only the affected month partitions."""
        applied_batches = self.table.batches()
        if batch_id in applied_batches:
            return
        totals = _merge_totals(
            clean_sales(raw_sales, keep=["received_at"]).select(
                "month",
                "style",
                F.col("amount").alias("revenue"),
                F.lit(1).alias("orders"),
                F.col("received_at").alias("last_received_at"),
            )
        )
        if applied_batches:
            totals = materialize(totals)
            totals = _merge_totals(totals.unionByName(self._stored_months_of(totals)))
        self.table.upsert(totals, batch_id)

    def read(self) -> DataFrame:
        """Return the revenue, row count and latest arrival time per month and style."""
        return cast_to_double(self.table.read(), "revenue")

    def _stored_months_of(self, totals: DataFrame) -> DataFrame:
        # Safe to collect: two-digit years allow at most 1,200 months. Filtering on literals
        # enables partition pruning.
        months = [row.month for row in totals.select("month").distinct().collect()]
        month = F.col("month")
        return self.table.read().filter(
            month.isin(months) | (month.isNull() & (None in months))
        )


def _merge_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("month", "style").agg(
        F.sum("revenue").cast(MONEY_TOTAL_TYPE).alias("revenue"),
        F.sum("orders").alias("orders"),
        F.max("last_received_at").alias("last_received_at"),
    )

"""Streaming jobs for domestic sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyloom.feeds import CHANNELS, DOMESTIC_SALES
from tallyloom.functions.dates import month_start
from tallyloom.functions.numbers import MONEY_TYPE
from tallyloom.functions.rowwise import row_max
from tallyloom.operators.aggregates import sum_by
from tallyloom.operators.columns import cast_to_double
from tallyloom.operators.filters import drop_missing, exclude_value
from tallyloom.operators.joins import Lookup, lookup_join
from tallyloom.operators.ranking import top_k
from tallyloom.plans.cleaning.sales import clean_sales
from tallyloom.plans.cleaning.warehouse import clean_warehouse_sales
from tallyloom.sources.scratch import materialize
from tallyloom.sources.versioned import VersionedTable
from tallyloom.streaming.job import StreamJob
from tallyloom.streaming.sinks import foreach_batch_idempotent


class WarehouseLoadJob(StreamJob):
    """Append every incoming row to a warehouse table, with its line ID and arrival time.

    Spark's file sink records committed files in a metadata log, and Spark reads only those files.
    """

    feed = DOMESTIC_SALES

    def writer(self, raw_df: DataFrame) -> DataStreamWriter:
        cleaned_df = clean_warehouse_sales(raw_df, keep=["line_id", "received_at"])
        return cleaned_df.writeStream.format("parquet").option(
            "path", f"{self.root}/table"
        )

    def read(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/table")


class MonthlySalesByCategoryJob(StreamJob):
    """Publish the monthly revenue of the top `k` styles by revenue after every micro-batch.

    State holds monthly revenue for all styles, so a style entering the top `k` has its full
    history. Each micro-batch upserts only the aggregates it changed. Ranking then reads one total
    per style, and monthly rows are fetched only for the top styles.
    """

    feed = DOMESTIC_SALES

    def __init__(self, spark: SparkSession, root: str, k: int = 5) -> None:
        super().__init__(spark, root)
        self.k = k
        self.sums = VersionedTable(
            spark, f"{root}/sums", ["span", "style", "month"], ["span"]
        )
        self.report = VersionedTable(spark, f"{root}/report")

    def writer(self, raw_df: DataFrame) -> DataStreamWriter:
        sales = clean_sales(raw_df).withColumn(
            "span", F.explode(F.lit(["month", "total"]))
        )
        month = F.when(F.col("span") == "month", month_start(F.col("date"))).alias(
            "month"
        )
        revenue_df = sum_by(sales, ["span", "style", month], "amount", "revenue")
        return foreach_batch_idempotent(
            revenue_df, "update", self.report, self._publish
        )

    def _publish(self, updates_df: DataFrame, batch_name: str) -> None:
        # Materialize first so the streaming state is updated even if a replay skips the upsert.
        self.sums.upsert(materialize(updates_df), batch_name)
        revenue_df = self.sums.read()
        top_styles = top_k(
            revenue_df.filter(F.col("span") == "total"), "revenue", self.k, ["style"]
        )
        is_top_style = F.col("style").isin([row.style for row in top_styles.collect()])
        monthly_df = drop_missing(
            revenue_df.filter(F.col("span") == "month").filter(is_top_style), "month"
        )
        report = monthly_df.select("month", F.col("style").alias("category"), "revenue")
        self.report.replace(cast_to_double(report, "revenue"), batch_name)

    def read(self) -> DataFrame:
        return self.report.read().orderBy("month", "category")


class OverpricedSalesJob(StreamJob):
    """Emit an alert for each sale priced above its SKU's maximum in the cleaned pricing table."""

    feed = DOMESTIC_SALES

    def __init__(self, spark: SparkSession, root: str, pricing: DataFrame) -> None:
        super().__init__(spark, root)
        self.pricing = pricing
        self.alerts = VersionedTable(spark, f"{root}/alerts")

    def writer(self, raw_df: DataFrame) -> DataStreamWriter:
        # A plain stream-static join would re-aggregate the pricing table for every micro-batch.
        price_lookup = build_highest_price_lookup(self.pricing)

        def write_alerts(sales: DataFrame, batch_name: str) -> None:
            self.alerts.append(overpriced_sales(sales, price_lookup), batch_name)

        sales = clean_sales(raw_df, keep=["line_id"]).select(
            "line_id", "sku", "qty", "amount"
        )
        return foreach_batch_idempotent(sales, "append", self.alerts, write_alerts)

    def read(self) -> DataFrame:
        return self.alerts.read()


def build_highest_price_lookup(pricing: DataFrame) -> Lookup:
    """Build a lookup of each known SKU's `highest_price` across all its rows and channels."""
    highest_price = F.max(row_max(CHANNELS)).alias("highest_price")
    return Lookup.of(
        exclude_value(pricing, "sku").groupBy("sku").agg(highest_price), "sku"
    )


def overpriced_sales(sales: DataFrame, price_lookup: Lookup) -> DataFrame:
    """Return sales whose amount exceeds quantity times highest price, with an `excess` column."""
    excess = F.col("amount") - F.col("qty").cast("bigint") * F.col("highest_price")
    joined_df = lookup_join(sales.filter(F.col("qty") > 0), price_lookup)
    return joined_df.filter(excess > 0).select(
        "line_id",
        "sku",
        "qty",
        "amount",
        "highest_price",
        excess.cast(MONEY_TYPE).alias("excess"),
    )

"""Streaming jobs for price revisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallyloom.feeds import PRICE_REVISIONS
from tallyloom.plans.cleaning.prices import clean_pricing
from tallyloom.plans.pricing.sheet import get_latest_revisions
from tallyloom.plans.reports.prices import build_spread_columns
from tallyloom.sources.versioned import VersionedTable
from tallyloom.streaming.job import StreamJob
from tallyloom.streaming.sinks import foreach_batch_idempotent


class PriceSpreadJob(StreamJob):
    """Maintain each SKU's latest cross-channel price spread, regardless of arrival order."""

    feed = PRICE_REVISIONS

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.report = VersionedTable(spark, f"{root}/report", key=["sku"])

    def writer(self, raw_df: DataFrame) -> DataStreamWriter:
        latest_df = get_latest_revisions(clean_pricing(raw_df))
        spreads = latest_df.select("sku", "effective_date", *build_spread_columns())
        return foreach_batch_idempotent(
            spreads, "update", self.report, self.report.upsert
        )

    def read(self) -> DataFrame:
        return self.report.read()

"""Streaming jobs for CDC messages, which can arrive late, out of order or more than once."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyloom.feeds import SALES_UPDATES
from tallyloom.functions.dates import hour_start
from tallyloom.functions.rowwise import first_matching_label
from tallyloom.functions.text import label_key
from tallyloom.operators.aggregates import deduplicate_by_key
from tallyloom.plans.cleaning.sales import is_reportable, parse_sales
from tallyloom.plans.cleaning.versions import MESSAGE_ORDER, is_delete
from tallyloom.plans.cleaning.warehouse import clean_warehouse_sales
from tallyloom.sources.versioned import VersionedTable
from tallyloom.streaming.copies import deduplicate_stream
from tallyloom.streaming.job import StreamJob
from tallyloom.streaming.sinks import foreach_batch_idempotent

_QUALITY_METRICS = ("deletes", "rejected", "undated")


class CurrentLinesJob(StreamJob):
    """Maintain the latest message and the change count for each changed sales line.

    Deleted lines remain in the state and the table as tombstones, filtered out on read, so that
    only a newer message can restore them.
    """

    feed = SALES_UPDATES

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.lines = VersionedTable(spark, f"{root}/lines", key=["line_id"])

    def writer(self, raw_df: DataFrame) -> DataStreamWriter:
        id_columns = ["line_id", *MESSAGE_ORDER]
        cleaned_df = clean_warehouse_sales(
            raw_df, keep=[*id_columns, is_delete().alias("deleted")]
        )
        messages = deduplicate_stream(
            cleaned_df.select(*id_columns, "deleted", "status", "sku", "qty", "amount"),
            "update_id",
        )
        latest_df = deduplicate_by_key(
            messages, ["line_id"], MESSAGE_ORDER, changes=F.count("*")
        )
        return foreach_batch_idempotent(
            latest_df, "update", self.lines, self.lines.upsert
        )

    def read(self) -> DataFrame:
        return self.lines.read().filter(~F.col("deleted")).drop("update_id", "deleted")


class FeedHealthJob(StreamJob):
    """Track message counts, duplicate counts and data quality metrics per UTC hour.

    Seen message IDs are stored as bitmaps, one 64-bit word per hour and range of 64 IDs. Setting a
    bit is idempotent, so a single aggregation both deduplicates messages and counts duplicates,
    using much less state than one row per message.
    """

    feed = SALES_UPDATES

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.words = VersionedTable(spark, f"{root}/words", key=["hour_start", "word"])

    def writer(self, raw_df: DataFrame) -> DataStreamWriter:
        quality_label = first_matching_label(
            {
                "deletes": is_delete(),
                "rejected": ~is_reportable(),
                "undated": F.isnull("date"),
            }
        )
        messages = parse_sales(
            raw_df, keep=["update_id", "change_kind", "changed_at"]
        ).select(
            hour_start(F.col("changed_at")).alias("hour_start"),
            F.shiftright("update_id", 6).alias("word"),
            F.expr("shiftleft(1L, int(update_id & 63))").alias("bit"),
            quality_label.alias("finding"),
        )
        bitmaps = messages.groupBy("hour_start", "word").agg(
            F.count("*").alias("arrivals"),
            F.bit_or("bit").alias("messages"),
            *[
                F.bit_or(
                    F.when(F.col("finding") == name, F.col("bit")).otherwise(0)
                ).alias(name)
                for name in _QUALITY_METRICS
            ],
        )
        return foreach_batch_idempotent(
            bitmaps, "update", self.words, self.words.upsert
        )

    def read(self) -> DataFrame:
        def count_set_bits(name: str) -> Column:
            return F.sum(F.bit_count(name))

        grouped_by_hour = self.words.read().groupBy("hour_start")
        return grouped_by_hour.agg(
            count_set_bits("messages").alias("messages"),
            (F.sum("arrivals") - count_set_bits("messages")).alias("resent"),
            *[count_set_bits(name).alias(name) for name in _QUALITY_METRICS],
        )


class DeliveryTimesJob(StreamJob):
    """Match each line's first shipment with its first delivery within `deadline`.

    A late message can move a line's shipment time before any previously seen delivery, so all
    delivery times must be retained. State is keyed by line and hour so that every entry fits in a
    single task, and a micro-batch reads and writes only the entries it affects.

    Whether an undelivered line is `open` or `overdue` depends on the feed's maximum event time,
    stored as a separate entry. The outcome is computed on read, so advancing time needs no rewrite.
    """

    feed = SALES_UPDATES

    def __init__(
        self, spark: SparkSession, root: str, deadline: timedelta = timedelta(days=14)
    ) -> None:
        super().__init__(spark, root)
        self.deadline = deadline
        self.hours = VersionedTable(
            spark, f"{root}/hours", ["kind", "line_id", "hour"], ["kind"]
        )

    def writer(self, raw_df: DataFrame) -> DataStreamWriter:
        status = label_key(F.col("status"))
        event_time = F.col("changed_at")
        is_line = F.col("kind") == "line"
        state_df = (
            raw_df.filter(~is_delete())
            .withColumn("kind", F.explode(F.lit(["clock", "line"])))
            .filter(~is_line | status.isin("SHIPPED", "DELIVERED"))
            .groupBy(
                "kind",
                F.when(is_line, F.col("line_id")).alias("line_id"),
                F.when(is_line, hour_start(event_time)).alias("hour"),
            )
            .agg(
                F.max(event_time).alias("latest"),
                F.min(F.when(is_line & (status == "SHIPPED"), event_time)).alias(
                    "shipped"
                ),
                F.collect_set(
                    F.when(is_line & (status == "DELIVERED"), event_time)
                ).alias("deliveries"),
            )
        )
        # Only an hour's first delivery, or its first at or after that hour's shipment, can match.
        after_shipping = F.filter("deliveries", lambda ts: ts >= F.col("shipped"))
        candidates = F.array_compact(
            F.array(F.array_min("deliveries"), F.array_min(after_shipping))
        )
        updates_df = state_df.withColumn("deliveries", candidates)
        return foreach_batch_idempotent(
            updates_df, "update", self.hours, self.hours.upsert
        )

    def read(self) -> DataFrame:
        state_df = self.hours.read()
        max_event_time = (
            state_df.filter(F.col("kind") == "clock").agg(F.max("latest")).scalar()
        )
        on_time_deliveries = F.filter(
            "deliveries", lambda ts: ts.between(F.col("shipped_at"), self._due_at())
        )
        # Each line has at most one row per hour, which bounds the window partition size.
        shipments = (
            state_df.filter(F.col("kind") == "line")
            .withColumn(
                "shipped_at", F.min("shipped").over(Window.partitionBy("line_id"))
            )
            .filter(F.isnotnull("shipped_at"))
            .groupBy("line_id", "shipped_at")
            .agg(F.min(F.array_min(on_time_deliveries)).alias("delivered_at"))
        )
        outcome = first_matching_label(
            {
                "delivered": F.col("delivered_at").isNotNull(),
                "overdue": max_event_time > self._due_at(),
                "open": F.lit(True),
            }
        )
        return shipments.withColumn("outcome", outcome)

    def _due_at(self) -> Column:
        # The deadline is elapsed time; adding an interval would follow the session time zone's DST.
        deadline_micros = self.deadline // timedelta(microseconds=1)
        return F.timestamp_micros(F.unix_micros("shipped_at") + deadline_micros)

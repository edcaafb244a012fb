"""Nightly batch job: build cleaned tables, null counts and seven reports from three CSV exports."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.feeds import CHANNELS, DOMESTIC_SALES, EXPORT_SALES, PRICE_LIST, Feed
from tallyloom.functions.numbers import MONEY_TOTAL_TYPE
from tallyloom.plans.cleaning.exports import EXPORT_RULES, clean_international_sales
from tallyloom.plans.cleaning.prices import PRICE_KEYS, clean_pricing
from tallyloom.plans.cleaning.rules import get_source_columns
from tallyloom.plans.cleaning.sales import SALES_RULES, clean_sales
from tallyloom.plans.quality.profiles import NullCounter
from tallyloom.plans.reports import domestic, exports, prices
from tallyloom.session import map_concurrently
from tallyloom.sources.csv import read_feed_csv
from tallyloom.sources.parquet import write_parquet
from tallyloom.sources.reports import write_report
from tallyloom.sources.views import register_views


@dataclass(frozen=True)
class _Input:
    table: str
    feed: Feed
    required: list[str]
    clean: Callable[[DataFrame], DataFrame]
    drops_rows: bool = True


@dataclass(frozen=True)
class _Report:
    build: Callable[[DataFrame], DataFrame]
    table: str
    control_column: str

    @property
    def name(self) -> str:
        """The report's output name, taken from the function that builds it."""
        return self.build.__name__


_INPUTS = (
    _Input("sales", DOMESTIC_SALES, get_source_columns(SALES_RULES), clean_sales),
    _Input(
        "international_sales",
        EXPORT_SALES,
        get_source_columns(EXPORT_RULES),
        clean_international_sales,
    ),
    _Input(
        "pricing", PRICE_LIST, [*PRICE_KEYS, *CHANNELS], clean_pricing, drops_rows=False
    ),
)

_REPORTS = (
    _Report(domestic.monthly_sales_by_category, "sales", "revenue"),
    _Report(domestic.top_product_sku_by_amount, "sales", "total_gross"),
    _Report(domestic.sales_by_fulfilment, "sales", "revenue"),
    _Report(exports.monthly_sales_by_customer, "international_sales", "revenue"),
    _Report(
        exports.top_intl_product_sku_by_amount,
        "international_sales",
        "total_gross_amount",
    ),
    _Report(prices.pricing_across_platforms, "pricing", "amazon_mrp"),
    _Report(prices.max_price_diff_across_platforms, "pricing", "max_channel_diff"),
)


def run_reports(
    spark: SparkSession,
    sales_csv: str,
    exports_csv: str,
    pricing_csv: str,
    output_root: str,
    multiline: bool = False,
) -> DataFrame:
    """Run the batch job and return each stored report's row count and control total.

    Overwrites one folder per report, `cleaned/<table>` and `null_profiles` under `output_root`.
    The cleaned tables stay available as the views `sales`, `international_sales` and `pricing`.
    All three headers are validated before anything is written. Each file is parsed once: nulls
    are counted during cleaning, and the reports read the cleaned Parquet. The SKU and fulfilment
    reports share a single scan.
    """
    null_counter = NullCounter(spark)

    def clean_and_write(source: _Input, raw: DataFrame) -> tuple[str, DataFrame]:
        cleaned = source.clean(null_counter.watch(raw, source.feed.name))
        if source.drops_rows:
            cleaned = null_counter.watch(cleaned, f"clean_{source.table}")
        return source.table, write_parquet(
            cleaned, f"{output_root}/cleaned/{source.table}"
        )

    raw_tables = _read_inputs(spark, (sales_csv, exports_csv, pricing_csv), multiline)
    tables = dict(map_concurrently(spark, clean_and_write, _INPUTS, raw_tables))
    register_views(**tables)
    write_parquet(null_counter.counts(), f"{output_root}/null_profiles")
    by_sku, by_fulfilment = domestic.compute_sku_and_fulfilment_totals(tables["sales"])
    precomputed_kwargs = {
        domestic.top_product_sku_by_amount: {"totals": by_sku},
        domestic.sales_by_fulfilment: {"totals": by_fulfilment},
    }

    def publish(report: _Report) -> DataFrame:
        df = report.build(
            tables[report.table], **precomputed_kwargs.get(report.build, {})
        )
        stored_report = write_report(df, output_root, report.name)
        control_total = F.sum(F.col(report.control_column).cast(MONEY_TOTAL_TYPE))
        return stored_report.agg(
            F.lit(report.name).alias("report"),
            F.count("*").alias("row_count"),
            F.zeroifnull(control_total).cast("double").alias("total"),
        )

    return reduce(DataFrame.unionByName, map_concurrently(spark, publish, _REPORTS))


def write_additional_reports(spark: SparkSession, output_root: str) -> None:
    """Add the average price and top-customer monthly sales reports to the `run_reports` output."""
    tables = read_cleaned_tables(spark, output_root)
    for build, table in (
        (prices.avg_price_per_sku, "pricing"),
        (exports.monthly_sales_by_top_customers, "international_sales"),
    ):
        write_report(build(tables[table]), output_root, build.__name__)


def read_cleaned_tables(spark: SparkSession, output_root: str) -> dict[str, DataFrame]:
    """Read the three cleaned tables written by `run_reports`, keyed by name."""
    folder = f"{output_root}/cleaned"
    return {
        source.table: spark.read.parquet(f"{folder}/{source.table}")
        for source in _INPUTS
    }


def clean_csv_tables(
    spark: SparkSession,
    sales_csv: str,
    exports_csv: str,
    pricing_csv: str,
    multiline: bool = False,
) -> dict[str, DataFrame]:
    """Build the three cleaned tables directly from the CSV exports, without writing anything."""
    raw_tables = _read_inputs(spark, (sales_csv, exports_csv, pricing_csv), multiline)
    return {source.table: source.clean(raw) for source, raw in zip(_INPUTS, raw_tables)}


def _read_inputs(
    spark: SparkSession, paths: Sequence[str], multiline: bool
) -> list[DataFrame]:
    def read(source: _Input, path: str) -> DataFrame:
        return read_feed_csv(spark, path, source.feed, source.required, multiline)

    return map_concurrently(spark, read, _INPUTS, paths)

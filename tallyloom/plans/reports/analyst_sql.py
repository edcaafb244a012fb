"""SQL over the cleaned tables, exposed as views `sales`, `international_sales` and `pricing`."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tallyloom.feeds import CHANNELS, PRICE_ROW_HEADERS
from tallyloom.functions.text import UNKNOWN
from tallyloom.plans.cleaning.exports import read_exports
from tallyloom.plans.cleaning.prices import PRICE_INT_COLUMNS, read_pricing
from tallyloom.plans.cleaning.sales import read_sales
from tallyloom.sources.views import define_view, register_views

# Unioning the three tables needs only one shuffle, and duplicate SKUs cannot double-count revenue.
SKU_FACTS_SQL = f"""
    SELECT sku, amount AS domestic, NULL AS export, false AS listed, NULL AS low, NULL AS high
    FROM sales
    UNION ALL
    SELECT sku, NULL, gross_amount, false, NULL, NULL
    FROM international_sales
    UNION ALL
    SELECT sku, NULL, NULL, true, least({", ".join(CHANNELS)}), greatest({", ".join(CHANNELS)})
    FROM pricing
"""

SKU_OVERVIEW_SQL = f"""
    SELECT
        sku,
        CAST(sum(domestic) AS DOUBLE) AS domestic_revenue,
        CAST(sum(export) AS DOUBLE) AS export_revenue,
        count_if(listed) AS price_rows,
        min(low) AS lowest_price,
        max(high) AS highest_price
    FROM sku_facts
    WHERE sku <> '{UNKNOWN}'
    GROUP BY sku
"""


def clean_feed_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Return the three cleaned tables for `data_dir`, keyed by name. See `batch` for CSV input."""
    return {
        "sales": read_sales(spark, data_dir),
        "international_sales": read_exports(spark, data_dir),
        "pricing": read_pricing(spark, data_dir),
    }


def execute_query(
    tables: Mapping[str, DataFrame],
    query: str,
    views: Mapping[str, str] | None = None,
    sheet_headers: bool = False,
) -> DataFrame:
    """Run a SQL query against the cleaned tables and `views`, which are registered in order.

    With `sheet_headers`, the numeric columns of `pricing` are renamed to their price sheet headers,
    such as `Final MRP Old` instead of `final_mrp_old`.
    """
    pricing = tables["pricing"]
    spark = pricing.sparkSession
    if sheet_headers:
        pricing = pricing.withColumnsRenamed(
            {name: PRICE_ROW_HEADERS[name] for name in PRICE_INT_COLUMNS}
        )
    register_views(**{**tables, "pricing": pricing})
    for name, view_query in (views or {}).items():
        define_view(spark, name, view_query)
    return spark.sql(query)


def run_sku_overview_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the SQL views for each SKU's domestic revenue, export revenue and price range."""
    tables = clean_feed_tables(spark, data_dir)
    return execute_query(tables, SKU_OVERVIEW_SQL, {"sku_facts": SKU_FACTS_SQL})

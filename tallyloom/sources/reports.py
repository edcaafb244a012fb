"""Report storage: one Parquet folder per report under an output root.

Reports are written with the column names that dashboards display, and read back with the lowercase
names that the library uses.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.errors import InputError
from tallyloom.feeds import CHANNELS
from tallyloom.operators.columns import normalize_headers, select_and_rename
from tallyloom.operators.ranking import sort_rows
from tallyloom.sources.parquet import write_parquet
from tallyloom.sources.scratch import resolve_output_folder


@dataclass(frozen=True)
class ReportLayout:
    """A report's stored column names and sort order: `descending` columns, then `ascending`."""

    headings: tuple[str, ...]
    descending: tuple[str, ...] = ()
    ascending: tuple[str, ...] = ()

    def restore(self, stored_df: DataFrame) -> DataFrame:
        """Normalize column names and reapply the sort order, which a scan does not preserve."""
        order_by = [*map(F.desc, self.descending), *self.ascending]
        normalized_df = normalize_headers(stored_df)
        return sort_rows(normalized_df, *order_by) if order_by else normalized_df


REPORT_LAYOUTS = {
    "monthly_sales_by_category": ReportLayout(
        ("Month", "Category", "Revenue"), ascending=("month", "category")
    ),
    "top_product_sku_by_amount": ReportLayout(
        ("SKU", "Total_Gross", "Orders"),
        descending=("total_gross",),
        ascending=("sku",),
    ),
    "sales_by_fulfilment": ReportLayout(("Fulfilment", "Revenue", "Orders")),
    "monthly_sales_by_customer": ReportLayout(
        ("Month", "CUSTOMER", "Revenue"), ascending=("month", "customer")
    ),
    "monthly_sales_by_top_customers": ReportLayout(("Month", "CUSTOMER", "Revenue")),
    "top_intl_product_sku_by_amount": ReportLayout(
        ("SKU", "Total_Gross_Amount"),
        descending=("total_gross_amount",),
        ascending=("sku",),
    ),
    "pricing_across_platforms": ReportLayout(
        ("Sku", *CHANNELS.values()), descending=("sku",)
    ),
    "max_price_diff_across_platforms": ReportLayout(
        ("SKU", *CHANNELS.values(), "Max_Channel_Diff", "Max_Platform", "Min_Platform"),
        descending=("max_channel_diff",),
    ),
    "avg_price_per_sku": ReportLayout(("Sku", "Avg_Price")),
}


def write_report(report: DataFrame, root: str | None, name: str) -> DataFrame:
    """Overwrite the stored report and return it. Writes to scratch space if no root is given."""
    layout = _get_layout(name)
    renamed_df = select_and_rename(
        report, {heading: heading for heading in layout.headings}
    )
    return layout.restore(
        write_parquet(
            renamed_df, resolve_output_folder(report.sparkSession, root, name)
        )
    )


def read_report(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a stored report in the sort order defined by its layout."""
    return _get_layout(name).restore(spark.read.parquet(f"{root}/{name}"))


def _get_layout(name: str) -> ReportLayout:
    if name not in REPORT_LAYOUTS:
        raise InputError(
            f"No report is called {name!r}; there are {', '.join(REPORT_LAYOUTS)}"
        )
    return REPORT_LAYOUTS[name]

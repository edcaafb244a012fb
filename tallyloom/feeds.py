"""Raw feed schemas, CSV header mappings and sales channels."""

from collections.abc import Mapping
from dataclasses import dataclass, field

# Price column and label of each sales channel. On a tie, the first channel listed is used.
CHANNELS = {
    "amazon_mrp": "Amazon MRP",
    "amazon_fba_mrp": "Amazon FBA MRP",
    "myntra_mrp": "Myntra MRP",
    "ajio_mrp": "Ajio MRP",
    "flipkart_mrp": "Flipkart MRP",
    "snapdeal_mrp": "Snapdeal MRP",
    "paytm_mrp": "Paytm MRP",
    "limeroad_mrp": "Limeroad MRP",
}

# String columns of a domestic order line and their CSV headers, in file order.
ORDER_LINE_HEADERS = {
    "order_id": "Order ID",
    "sale_date": "Date",
    "status": "Status",
    "fulfilment": "Fulfilment",
    "service_level": "service-level",
    "style": "Style",
    "sku": "SKU",
    "category": "Category",
    "size_label": "Size",
    "asin": "ASIN",
    "courier_status": "Courier Status",
    "qty": "Qty",
    "currency": "currency",
    "amount": "Amount",
    "ship_state": "ship-state",
    "promotion_ids": "promotion-ids",
    "b2b": "B2B",
}

# String columns of an export ledger line and their CSV headers, in file order.
LEDGER_LINE_HEADERS = {
    "sale_date": "DATE",
    "month_label": "Months",
    "customer_name": "CUSTOMER",
    "style": "Style",
    "sku": "SKU",
    "size_label": "Size",
    "pcs": "PCS",
    "rate": "RATE",
    "gross_amt": "GROSS AMT",
}

# String columns of a price row and their CSV headers, in file order.
PRICE_ROW_HEADERS = {
    "sku": "Sku",
    "catalog_name": "Catalog",
    "category": "Category",
    "weight": "Weight",
    "tp": "TP",
    "mrp_old": "MRP Old",
    "final_mrp_old": "Final MRP Old",
    "ajio_mrp": "Ajio MRP",
    "amazon_mrp": "Amazon MRP",
    "amazon_fba_mrp": "Amazon FBA MRP",
    "flipkart_mrp": "Flipkart MRP",
    "limeroad_mrp": "Limeroad MRP",
    "myntra_mrp": "Myntra MRP",
    "paytm_mrp": "Paytm MRP",
    "snapdeal_mrp": "Snapdeal MRP",
    "note": "Note",
}


@dataclass(frozen=True)
class Feed:
    """Definition of a raw input feed. Columns are strings unless overridden in `types`.

    `headers` maps the columns in the feed's CSV export to their headers; ids and timestamps
    added at ingestion have no header.
    """

    name: str
    columns: tuple[str, ...]
    types: Mapping[str, str] = field(default_factory=dict)
    headers: Mapping[str, str] = field(default_factory=dict)

    @property
    def schema(self) -> str:
        """The feed's schema as a DDL string."""
        return ", ".join(
            f"{name} {self.types.get(name, 'string')}" for name in self.columns
        )


DOMESTIC_SALES = Feed(
    "domestic_sales",
    ("line_id", *ORDER_LINE_HEADERS, "received_at"),
    types={"line_id": "bigint", "received_at": "timestamp"},
    headers={"line_id": "Line ID", **ORDER_LINE_HEADERS},
)
SALES_UPDATES = Feed(
    "sales_updates",
    ("update_id", "line_id", "change_kind", "changed_at", *ORDER_LINE_HEADERS),
    types={"update_id": "bigint", "line_id": "bigint", "changed_at": "timestamp"},
)
EXPORT_SALES = Feed(
    "export_sales",
    ("row_id", *LEDGER_LINE_HEADERS),
    types={"row_id": "bigint"},
    headers=LEDGER_LINE_HEADERS,
)
PRICE_LIST = Feed(
    "price_list",
    ("row_index", *PRICE_ROW_HEADERS),
    headers={"row_index": "index", **PRICE_ROW_HEADERS},
)
PRICE_REVISIONS = Feed(
    "price_revisions",
    ("revision_id", "effective_date", *PRICE_ROW_HEADERS),
    types={"revision_id": "bigint", "effective_date": "date"},
)
CSV_DROPS = Feed(
    "csv_drops",
    ("file_id", "feed", "file_name", "delivered_at", "csv_text"),
    types={"file_id": "bigint", "delivered_at": "timestamp"},
)
SKU_SEARCHES = Feed(
    "sku_searches", ("search_id", "search_text"), types={"search_id": "bigint"}
)

FEEDS = (
    DOMESTIC_SALES,
    SALES_UPDATES,
    EXPORT_SALES,
    PRICE_LIST,
    PRICE_REVISIONS,
    CSV_DROPS,
    SKU_SEARCHES,
)

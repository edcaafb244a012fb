"""Small hand-written test inputs. All data is synthetic, including the malformed values."""

from tests.support import parse_utc

SALES_CSV = """\
Date,Status,Fulfilment,Style,SKU,Category,Size,ASIN,Courier Status,Qty,currency,Amount,B2B
04-30-22,Shipped,Platform,S1,S1-M,Set,M,A1,Shipped,1,INR,100.50,False
04-15-22,Cancelled,Merchant,S1,S1-M,Set,M,A1,,0,INR,200.25,False
05-01-22,Shipped,Platform,S2,S2-L,Top,L,A2,Shipped,2.7,INR,400,True
05-02-22,Shipped,Platform,,,Top,L,A3,Unshipped,1,INR,50,TRUE
05-03-22,Cancelled,Merchant,S2,S2-L,Top,L,A2,Cancelled,1,,,False
05-04-22,Shipped,Platform,S3,S3-S,Set,S,A4,Shipped,,INR,75,False
13-45-22,Shipped,Merchant,S3,S3-S,Set,S,A4,Shipped,1,INR,900,maybe
5-6-22,Shipped,Platform,S4,NA,Set,S,A5,Shipped,1,INR,"1,200",True
06-01-22,Shipped,,S4,S4-S,Set,S,A5,Shipped,1,INR,30,False
06-02-22,Shipped,Platform,S5,S5-S,Set,S,A6,Shipped,1,INR,30,False
"""

EXPORTS_CSV = """\
DATE,Months,CUSTOMER,Style,SKU,Size,PCS,RATE,GROSS AMT
06-05-21,Jun-21,ALPHA,S1,S1-M,M,1.00,616.50,616.50
06-06-21,Jun-21,ALPHA,S1,S1-M,M,2.00,600.00,"1,200.00"
04-01-22,Apr-22,BETA,S2,,,1.00,5000.00,"5,000.00"
07-01-21,Jul-21,,S2,S2-L,L,1.00,300.00,300.00
02-30-22,Feb-22,BETA,S3,S3-S,S,1.00,10.00,10.00
subtotal,,,,,,,,7126.50
6-5-21,Jun-21,ALPHA,S1,S1-M,M,1.00,10.00,10.00
08-01-21,Aug-21,GAMMA,S3,S3-S,S,1.00,10.00,pending
"""

PRICING_CSV = """\
index,Sku,Catalog,Category,Weight,TP,MRP Old,Final MRP Old,Ajio MRP,Amazon MRP,Amazon FBA MRP,\
Flipkart MRP,Limeroad MRP,Myntra MRP,Paytm MRP,Snapdeal MRP,Note
0,K1_S,C1,Top,0.3,500,"2,100",2200,900,900,900,900,900,900,900,900,flat
1,K2_M,C1,Top,1,500.5,2100,2200,"1,200",1000,1000,800,800,"1,200",1000,1000,ties
2,K3_L,C2,Set,1,none,none,none,none,none,none,none,none,none,none,none,unpriced
3,k4.x,C2,Set,1,-5,2100,2200,,,,,,,700,,single
4,K5_S,C2,Set,1,500,2100,2200,500,2147483648,650,600,600,600,600,600,overflow
"""

_VALID_LINE = {
    "sale_date": "01-15-22",
    "style": "S",
    "sku": "S-M",
    "qty": "1",
    "amount": "10",
}


def sale(line_id=1, received_at="2022-02-01", **overrides):
    """Build a raw domestic sales row whose default values pass cleaning."""
    return {
        "line_id": line_id,
        "received_at": parse_utc(received_at),
        **_VALID_LINE,
        **overrides,
    }


def make_change_message(
    update_id, line_id, changed_at, change_kind="upsert", **overrides
):
    """Build a raw change data capture (CDC) message."""
    payload = {} if change_kind == "delete" else _VALID_LINE
    metadata = {
        "update_id": update_id,
        "line_id": line_id,
        "changed_at": parse_utc(changed_at),
    }
    return {**metadata, "change_kind": change_kind, **payload, **overrides}


def make_export_row(row_id, **overrides):
    """Build a raw export sales row whose default values pass cleaning and every audit."""
    date_fields = {"sale_date": "06-05-21", "month_label": "Jun-21"}
    item_fields = {
        "style": "S",
        "sku": "S-M",
        "pcs": "1",
        "rate": "10",
        "gross_amt": "10",
    }
    return {
        "row_id": row_id,
        "customer_name": "ALPHA",
        **date_fields,
        **item_fields,
        **overrides,
    }


def write_file(directory, filename, text):
    """Write text to a file without newline translation and return the path."""
    path = directory / filename
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)

"""Compare CSV drop ingestion with Python's csv module on sample files and synthetic edge cases."""

import csv
import re
from itertools import zip_longest

import pytest

from tallyloom.feeds import CSV_DROPS, DOMESTIC_SALES, EXPORT_SALES, PRICE_LIST
from tallyloom.functions.text import MISSING_TOKENS
from tallyloom.operators.columns import normalize_name
from tallyloom.plans.cleaning.exports import clean_international_sales
from tallyloom.plans.cleaning.prices import clean_pricing
from tallyloom.plans.cleaning.warehouse import clean_warehouse_sales
from tallyloom.plans.drops import loading
from tallyloom.plans.drops.checking import check_csv_drops
from tallyloom.plans.drops.column_types import infer_csv_types
from tallyloom.plans.drops.reading import LINES_PER_BLOCK
from tallyloom.sources.parquet import read_feed
from tests.samples import EXPORTS_CSV, SALES_CSV
from tests.support import (
    assert_rows_equal,
    make_feed_df,
    make_df,
    stop_before_commit,
    collect_tuples,
    parse_utc,
)

REQUIRED_COLUMNS = {
    "sales": "category size date status fulfilment style sku asin courier_status qty amount b2b"
    " currency",
    "international": "date months customer style sku size pcs rate gross_amt",
    "pricing": "index sku catalog category",
}

EDGE_CASE_FILES = [
    ("Sales", "a,b\n1\n"),
    ("sales", ""),
    ("sales", "\N{BYTE ORDER MARK} \r\n"),
    ("sales", SALES_CSV),
    ("sales", SALES_CSV),
    ("sales", SALES_CSV + "01-01-22\n" * (2 * LINES_PER_BLOCK - 10)),
    ("international", SALES_CSV),
    ("international", EXPORTS_CSV.replace("\n", "\r\n\r\n")),
    ("pricing", "index,Sku,Catalog,Category"),
    ("pricing", "index,Sku,Catalog,Category,x y,X-Y\n1,2,3,4,5,6\n"),
    (
        "pricing",
        ', ,TP,"a,""b",index,Sku,Catalog,Category,\nu,v,"1,5",w,1,NA,,,x,cut\n,\n',
    ),
    (
        "other",
        "flag,whole,big,mixed\n"
        + "TRUE, 1,9223372036854775808,1\n" * 100
        + "NA,.5,,true",
    ),
]


@pytest.fixture(scope="module")
def files(spark, data_dir):
    edge_case_rows = [
        (file_id, feed, "odd.csv", parse_utc("2022-01-01"), text)
        for file_id, (feed, text) in enumerate(EDGE_CASE_FILES)
    ]
    rows = edge_case_rows + collect_tuples(read_feed(spark, data_dir, CSV_DROPS))
    return sorted(rows, key=lambda row: (row[3], row[0]))


@pytest.fixture(scope="module")
def drops(spark, files):
    return make_feed_df(spark, CSV_DROPS, files)


def parse_csv_text(text):
    lines = re.split(r"\r?\n", text.removeprefix("\N{BYTE ORDER MARK}"))
    rows = list(csv.reader(line for line in lines if line.strip(" ")))
    return (rows[0], rows[1:]) if rows else ([], [])


def compute_expected_verdicts(files):
    seen = set()
    for file_id, feed, _, _, text in files:
        header, rows = parse_csv_text(text)
        column_names = [name for name in map(normalize_name, header) if name]
        missing_cols = sorted(
            set(REQUIRED_COLUMNS.get(feed, "").split()) - set(column_names)
        )
        violations = {
            "unknown_feed": feed not in REQUIRED_COLUMNS,
            "empty": not header,
            "name_clash": len(set(column_names)) < len(column_names),
            "missing_column": missing_cols,
            "resent": (feed, text) in seen,
        }
        seen.add((feed, text))
        verdict = next(
            (name for name, violated in violations.items() if violated), "ok"
        )
        short_row_count = sum(len(row) < len(header) for row in rows)
        long_row_count = sum(len(row) > len(header) for row in rows)
        yield file_id, verdict, ",".join(missing_cols) or None, len(
            rows
        ), short_row_count, long_row_count


def get_accepted_rows(spark, files, feed_name, feed):
    """Return the raw rows of a feed's accepted files, with unmapped fields in `extras`."""
    column_mapping = {
        normalize_name(header_name): name
        for name, header_name in feed.headers.items()
        if name != "note"
    }
    records = []
    for (file_id, file_feed, _, _, text), (_, verdict, *_) in zip(
        files, compute_expected_verdicts(files)
    ):
        header, rows = parse_csv_text(text)
        for row_no, row in enumerate(
            rows if (file_feed, verdict) == (feed_name, "ok") else [], 1
        ):
            record = {"file_id": file_id, "row_no": row_no, "extras": []}
            for position, (header_name, value) in enumerate(zip(header, row)):
                if normalize_name(header_name) in column_mapping:
                    record[column_mapping[normalize_name(header_name)]] = value
                elif value:
                    record["extras"].append(f"{header_name or f'_c{position}'}={value}")
            records.append(record)
    string_cols_ddl = ", ".join(f"{name} string" for name in column_mapping.values())
    return make_df(
        spark,
        f"file_id long, row_no long, {string_cols_ddl}, extras array<string>",
        records,
    )


def infer_expected_type(values):
    def is_number(value):
        return re.fullmatch(
            r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", value, re.ASCII
        )

    def is_integer(value):
        return (
            re.fullmatch(r"\s*[+-]?\d+\s*", value, re.ASCII)
            and -(2**63) <= int(value) < 2**63
        )

    non_missing = [value for value in values if value not in MISSING_TOKENS]
    type_predicates = {
        "empty": lambda value: False,
        "boolean": lambda value: value.lower() in ("true", "false"),
        "integer": is_integer,
        "float": is_number,
    }
    return next(
        (
            name
            for name, predicate in type_predicates.items()
            if all(map(predicate, non_missing))
        ),
        "text",
    )


def test_file_verdicts_and_malformed_row_counts(drops, files):
    expected = list(compute_expected_verdicts(files))
    assert len({row[1] for row in expected}) == 6
    assert_rows_equal(check_csv_drops(drops), expected)


def test_inferred_types(drops, files):
    expected = []
    for file_id, _, _, _, text in files:
        header, rows = parse_csv_text(text)
        columns = list(zip_longest(header, *rows, fillvalue=""))[: len(header)]
        for position, (name, *values) in enumerate(columns):
            types = infer_expected_type(values[:100]), infer_expected_type(values)
            expected.append((file_id, position, name or f"_c{position}", *types))
    assert_rows_equal(infer_csv_types(drops), expected)


def test_export_drops_load_valid_files_and_quarantine_invalid_files(
    spark, drops, files, tmp_path
):
    raw_df = get_accepted_rows(spark, files, "international", EXPORT_SALES)
    expected_df = clean_international_sales(raw_df, keep=["file_id", "row_no"])
    assert_rows_equal(
        loading.load_export_drops(drops, str(tmp_path)), collect_tuples(expected_df)
    )
    rejected_df = spark.read.parquet(str(tmp_path / "refused")).filter("file_id = 6")
    assert collect_tuples(rejected_df.select("verdict", "csv_text")) == [
        ("missing_column", SALES_CSV)
    ]


def test_price_drops_preserve_unknown_columns(spark, drops, files, tmp_path):
    loaded_df = loading.load_price_drops(drops, str(tmp_path))
    expected_df = clean_pricing(get_accepted_rows(spark, files, "pricing", PRICE_LIST))
    assert (
        loaded_df.columns[:7]
        == "file_id row_no index sku catalog category weight".split()
    )
    assert_rows_equal(loaded_df, collect_tuples(expected_df.select(*loaded_df.columns)))
    assert_rows_equal(
        loaded_df.filter("file_id = 10").select("sku", "tp", "extras"),
        [("NA", 15, ["_c0=u", " =v", 'a,"b=w', "_c8=x"]), (None, None, [])],
    )


def test_sales_files_are_loaded_exactly_once_after_interrupted_load(
    spark, drops, files, tmp_path
):
    loader = loading.SalesDropLoader(spark, str(tmp_path))
    loader.load(make_feed_df(spark, CSV_DROPS, files[:50]))
    with stop_before_commit():
        loader.load(make_feed_df(spark, CSV_DROPS, files[:100]))
    loader.load(drops)
    loader.load(drops)

    raw_df = get_accepted_rows(spark, files, "sales", DOMESTIC_SALES)
    assert_rows_equal(
        loader.read(),
        collect_tuples(clean_warehouse_sales(raw_df, keep=["file_id", "row_no"])),
    )
    verdicts = [
        row[:2]
        for file, row in zip(files, compute_expected_verdicts(files))
        if file[1] == "sales"
    ]
    rejections = [
        (file_id, verdict) for file_id, verdict in verdicts if verdict != "ok"
    ]
    assert_rows_equal(loader.refused().select("file_id", "verdict"), rejections)
    assert len(loader.ledger.batches()) == 2


def test_duplicate_file_is_detected_when_original_is_no_longer_in_input(
    spark, drops, tmp_path
):
    loader = loading.SalesDropLoader(spark, str(tmp_path))
    loader.load(drops.filter("file_id = 3"))
    loader.load(drops.filter("file_id = 4"))
    assert loader.read().count() == 10
    assert collect_tuples(loader.refused().select("file_id", "verdict")) == [
        (4, "resent")
    ]


def test_late_arriving_original_replaces_its_duplicate(spark, drops, tmp_path):
    loader = loading.SalesDropLoader(spark, str(tmp_path))
    loader.load(drops.filter("file_id = 4"))
    with stop_before_commit():
        loader.load(drops.filter("file_id = 3"))
    assert collect_tuples(loader.read().groupBy("file_id").count()) == [(4, 10)]
    loader.load(drops.filter("file_id IN (3, 4)"))
    assert collect_tuples(loader.read().groupBy("file_id").count()) == [(3, 10)]
    assert_rows_equal(
        loader.ledger.read().select("file_id", "verdict"), [(3, "ok"), (4, "resent")]
    )
    assert collect_tuples(loader.refused()["file_id", "verdict", "csv_text"]) == [
        (4, "resent", SALES_CSV)
    ]

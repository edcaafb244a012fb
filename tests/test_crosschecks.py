"""Tests that every job with an equivalent SQL query returns the same rows as DuckDB."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import tallyloom
from tallyloom.crosscheck import load_crosscheck_sql
from tallyloom.feeds import (
    FEEDS,
    LEDGER_LINE_HEADERS,
    ORDER_LINE_HEADERS,
    PRICE_ROW_HEADERS,
)
from tallyloom.plans.cleaning.prices import PRICE_INT_COLUMNS
from tallyloom.plans.cleaning.warehouse import read_warehouse_sales
from tallyloom.plans.registry import discover_batch_jobs
from tallyloom.session import temporary_settings
from tests.support import assert_matches_sql

JOBS = {**discover_batch_jobs(), "clean_warehouse_sales": read_warehouse_sales}
JOBS["sku_overview"] = JOBS["sku_overview_sql"]
JOBS_WITH_SQL = sorted(
    {path.stem for path in Path(tallyloom.__file__).parent.rglob("*.sql")} & set(JOBS)
)

# Synthetic malformed and edge-case values to inject into the sample tables.
BAD_NUMBERS = [
    *[
        "5.",
        "-.5",
        "+7",
        "1e3",
        "1E-2",
        " 12\t",
        "\n3\r",
        "\x001",
        "१२",
        "1.5f",
        "0x10",
        "-inf",
    ],
    *[
        "1e400",
        "1e-400",
        "-0.00005",
        "2147483648",
        "2147483647.9",
        "100000000000000",
        ".",
        "1,2",
    ],
]
BAD_DATES = [
    "02-29-20",
    "02-29-21",
    "00-10-21",
    "1-1-69",
    "12-31-68",
    "01-01-21\n",
    "10-17-99",
]
BAD_TEXTS = [
    "",
    " ",
    "a\nb",
    'q"q',
    "\\",
    "Unknown",
    "unknown",
    "😀",
    "NA",
    "cancelled ",
    ", .",
]


def get_bad_values(column):
    if column in ("qty", "amount", "pcs", "rate", "gross_amt", *PRICE_INT_COLUMNS):
        return BAD_NUMBERS
    return BAD_DATES if column == "sale_date" else BAD_TEXTS


@pytest.fixture(scope="module")
def hostile_dir(data_dir, tmp_path_factory):
    """Copy the sample tables, corrupting about 2% of string values. Duplicate rows stay identical."""
    output_dir = tmp_path_factory.mktemp("hostile")
    string_columns = {*ORDER_LINE_HEADERS, *LEDGER_LINE_HEADERS, *PRICE_ROW_HEADERS}
    for feed in FEEDS:
        table = pq.read_table(f"{data_dir}/{feed.name}.parquet")
        rows = table.to_pylist()
        for row in rows:
            rng = random.Random(repr(row))
            for column in feed.columns:
                if column in string_columns and rng.random() < 0.02:
                    row[column] = rng.choice(get_bad_values(column))
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema),
            output_dir / f"{feed.name}.parquet",
        )
    return str(output_dir)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql(spark, hostile_dir, name):
    with temporary_settings(spark, {"spark.sql.session.timeZone": "America/Sao_Paulo"}):
        result_df = JOBS[name](spark, hostile_dir)
        assert assert_matches_sql(result_df, hostile_dir, load_crosscheck_sql(name)) > 0

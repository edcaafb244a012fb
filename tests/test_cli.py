"""Tests for the CLI, run in the shared test SparkSession."""

import os
from pathlib import Path

import pytest

from tallyloom.cli import STREAM_JOBS, build_parser, main
from tallyloom.feeds import SALES_UPDATES
from tallyloom.plans.registry import discover_batch_jobs
from tests.samples import (
    EXPORTS_CSV,
    PRICING_CSV,
    SALES_CSV,
    make_change_message,
    write_file,
)
from tests.support import make_feed_df

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def sales_csv(tmp_path):
    return write_file(tmp_path, "sales.csv", SALES_CSV)


def test_every_batch_job_is_listed_in_help_and_has_docstring(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["run", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and job.__doc__ for name, job in discover_batch_jobs().items()
    )


def test_every_job_is_listed_in_docs():
    jobs_doc = (Path(__file__).parents[1] / "docs/jobs.md").read_text()
    assert [
        name
        for name in (*discover_batch_jobs(), *STREAM_JOBS)
        if f"`{name}`" not in jobs_doc
    ] == []


def test_load_warehouse_creates_table_and_appends(spark, sales_csv, tmp_path):
    command = [
        "load-warehouse",
        sales_csv,
        "cli_sales",
        f"--root={os.path.relpath(tmp_path)}",
    ]
    assert main(command) == main([*command, "--append", "--no-multiline"]) == 0
    assert spark.table("cli_sales").count() == 20
    assert (tmp_path / "cli_sales").is_dir()


@pytest.mark.parametrize(
    ("command", "shown"), [("inspect", "Qty: double"), ("preview", "qty: long")]
)
def test_inspect_and_preview_print_schema(sales_csv, capsys, command, shown):
    assert main([command, sales_csv]) == 0
    assert shown in capsys.readouterr().out


def test_invalid_table_name_prints_error_and_exits_nonzero(sales_csv, capsys):
    # The user and host are placeholders; the table name is rejected before any connection attempt.
    connection_args = ["--user=loader", "--host=db.example", "--database=retail"]
    assert main(["load-database", sales_csv, "no good", *connection_args]) == 2
    assert "Not a valid table name" in capsys.readouterr().err


def test_missing_file_prints_error_and_exits_nonzero(tmp_path, capsys):
    assert main(["load-warehouse", f"{tmp_path}/absent.csv", "cli_sales"]) == 2
    assert "Path does not exist" in capsys.readouterr().err


def test_reports_can_be_shown_and_searched(sales_csv, tmp_path, capsys):
    other_csvs = write_file(tmp_path, "e.csv", EXPORTS_CSV), write_file(
        tmp_path, "p.csv", PRICING_CSV
    )
    assert main(["reports", sales_csv, *other_csvs, f"{tmp_path}/out"]) == 0
    assert main(["search", f"{tmp_path}/out", "k2", "--spread"]) == 0
    assert "Myntra MRP" in capsys.readouterr().out
    for report, expected_value in (
        ("monthly_sales_by_customer", "1816.5"),
        ("customer_totals", "1816.5"),
        ("monthly_sales_by_top_customers", "5000.0"),
        ("avg_price_per_sku", "1000.0"),
    ):
        assert main(["show", f"{tmp_path}/out", report]) == 0
        assert expected_value in capsys.readouterr().out

    query = "SELECT Sku, `Amazon MRP`, `Myntra MRP` FROM pricing ORDER BY Sku DESC"
    for command in (
        ["sql-csv", sales_csv, *other_csvs],
        ["sql", "--cleaned", f"{tmp_path}/out"],
    ):
        assert main([*command, query, "--sheet-headers"]) == 0
        assert "|K2_M|      1000|      1200|" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("price", "flags"), [("ajio_mrp", []), ("Ajio MRP", ["--sheet-headers"])]
)
def test_sql_command_prints_query_result(data_dir, capsys, price, flags):
    assert (
        main(["sql", data_dir, f"SELECT count(`{price}`) > 0 FROM pricing", *flags])
        == 0
    )
    assert "true" in capsys.readouterr().out


def test_stream_command_processes_available_files(spark, tmp_path, capsys):
    updates_df = make_feed_df(
        spark, SALES_UPDATES, [make_change_message(1, 4711, "2022-01-01")]
    )
    updates_df.write.parquet(f"{tmp_path}/in")
    assert main(["stream", "current_lines", f"{tmp_path}/in", f"{tmp_path}/job"]) == 0
    assert "4711" in capsys.readouterr().out

"""Retail sales and pricing jobs on Apache Spark."""

import inspect
import os
import sys
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallyloom.errors import InputError
from tallyloom.plans.cleaning.prices import read_pricing
from tallyloom.plans.registry import discover_batch_jobs
from tallyloom.plans.reports import analyst_sql, batch, dashboard
from tallyloom.plans.warehouse import load
from tallyloom.session import build_session
from tallyloom.sources.csv import read_inferred_csv
from tallyloom.sources.filesystem import StoragePath
from tallyloom.sources.reports import REPORT_LAYOUTS, read_report
from tallyloom.sources.tables import CatalogTable, Database, DatabaseTable
from tallyloom.streaming.changes import CurrentLinesJob, DeliveryTimesJob, FeedHealthJob
from tallyloom.streaming.job import read_feed_stream
from tallyloom.streaming.prices import PriceSpreadJob
from tallyloom.streaming.sales import (
    MonthlySalesByCategoryJob,
    OverpricedSalesJob,
    WarehouseLoadJob,
)

STREAM_JOBS = {
    "warehouse_load": WarehouseLoadJob,
    "monthly_sales_by_category": MonthlySalesByCategoryJob,
    "overpriced_sales": OverpricedSalesJob,
    "current_lines": CurrentLinesJob,
    "feed_health": FeedHealthJob,
    "delivery_times": DeliveryTimesJob,
    "price_spread": PriceSpreadJob,
}

DERIVED_REPORTS = {
    "fulfilment_share": dashboard.fulfilment_share,
    "customer_totals": dashboard.customer_totals,
}

_ARGUMENT_CHOICES = {
    "job": list(STREAM_JOBS),
    "report": [*REPORT_LAYOUTS, *DERIVED_REPORTS],
}
_OPTION_TYPES = {int: int, float: float, date: date.fromisoformat}

type Command = Callable[[SparkSession, Namespace], DataFrame]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and show its result. Return 2 if a path, query or input is invalid."""
    args = build_parser().parse_args(argv)
    spark = build_session()
    try:
        if args.save and StoragePath(spark, args.save).exists():
            raise InputError(f"{args.save} already exists")
        result_df = args.command(spark, args)
    except (InputError, AnalysisException) as exc:
        print(f"tallyloom: {exc}", file=sys.stderr)
        return 2
    if args.save:
        result_df.write.parquet(args.save)
        result_df = spark.read.parquet(args.save)
    result_df.show(args.show, truncate=40)
    return 0


def build_parser() -> ArgumentParser:
    """Build the argument parser. Each command uses its handler's docstring as help text."""
    output_parser = ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--save", metavar="FOLDER", help="write the result to this new folder"
    )
    output_parser.add_argument(
        "--show", metavar="ROWS", type=int, default=20, help="rows to print"
    )
    csv_parser = ArgumentParser(add_help=False)
    csv_parser.add_argument(
        "--multiline",
        action=BooleanOptionalAction,
        default=False,
        help="let quoted fields hold line breaks; each file is then checked and read by one task",
    )
    parser = ArgumentParser(prog="tallyloom", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, arg_names: str, *parents: ArgumentParser
    ) -> ArgumentParser:
        doc = command.__doc__
        sub = commands.add_parser(
            name, help=doc, description=doc, parents=[output_parser, *parents]
        )
        for arg_name in arg_names.split():
            sub.add_argument(arg_name, choices=_ARGUMENT_CHOICES.get(arg_name))
        sub.set_defaults(command=command)
        return sub

    add_command("inspect", _inspect_csv, "csv", csv_parser)
    add_command("preview", _preview_sales, "csv", csv_parser)
    warehouse_parser = add_command(
        "load-warehouse", _load_warehouse, "csv table", csv_parser
    )
    warehouse_parser.add_argument("--root", help="where to put the table's folder")
    database_parser = add_command(
        "load-database", _load_database, "csv table", csv_parser
    )
    for load_parser in (warehouse_parser, database_parser):
        load_parser.add_argument(
            "--append", action="store_true", help="keep the rows that are there"
        )
    for option in ("--user", "--host", "--database"):
        database_parser.add_argument(option, required=True)
    database_parser.add_argument(
        "--password", help="default: the PGPASSWORD environment variable"
    )
    database_parser.add_argument("--port", type=int, default=5432)
    database_parser.add_argument("--connections", type=int, default=8)
    add_command(
        "reports",
        _build_reports,
        "sales_csv exports_csv pricing_csv output_root",
        csv_parser,
    )
    add_command("show", _show_report, "output_root report")
    search_parser = add_command("search", _search_skus, "output_root pattern")
    search_parser.add_argument(
        "--spread", action="store_true", help="show spreads instead of prices"
    )
    sql_parser = add_command("sql", _run_sql, "data_dir query")
    sql_parser.add_argument(
        "--cleaned", action="store_true", help="data_dir is the output of `reports`"
    )
    sql_csv_parser = add_command(
        "sql-csv",
        _run_sql_on_csv,
        "sales_csv exports_csv pricing_csv query",
        csv_parser,
    )
    for query_parser in (sql_parser, sql_csv_parser):
        query_parser.add_argument(
            "--sheet-headers", action="store_true", help="use the sheet's names"
        )
    stream_parser = add_command("stream", _run_stream_job, "job landing_folder root")
    stream_parser.add_argument(
        "--every", help="keep running, with a batch every '1 minute' or similar"
    )
    stream_parser.add_argument("--files-per-batch", type=int, default=1_000)
    stream_parser.add_argument(
        "--data-dir", help="where overpriced_sales finds the price sheet"
    )

    run_parser = commands.add_parser(
        "run", help="Run a batch job on a folder of raw feeds."
    )
    jobs = run_parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(discover_batch_jobs().items()):
        sub = jobs.add_parser(
            name, help=job.__doc__, description=job.__doc__, parents=[output_parser]
        )
        _add_job_options(sub, job)
    return parser


def _add_job_options(parser: ArgumentParser, job: Callable[..., DataFrame]) -> None:
    """Expose each of a job's optional parameters as a command-line option."""
    _, _, *options = inspect.signature(job).parameters.values()
    parser.add_argument("data_dir")
    for option in options:
        parser.add_argument(
            f"--{option.name.replace('_', '-')}",
            type=_OPTION_TYPES.get(option.annotation, str),
            default=option.default,
            help="default: %(default)s",
        )

    def run_job(spark: SparkSession, args: Namespace) -> DataFrame:
        return job(
            spark, args.data_dir, *[getattr(args, option.name) for option in options]
        )

    parser.set_defaults(command=run_job)


def _inspect_csv(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the inferred schema and the first rows of any CSV file."""
    df = read_inferred_csv(spark, args.csv, args.show, args.multiline)
    df.printSchema()
    return df


def _preview_sales(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show how the warehouse would store the first rows of a sales export."""
    raw_df = load.read_sales_csv(spark, args.csv, args.multiline)
    preview_df = load.preview_warehouse_load(raw_df, args.show)
    preview_df.printSchema()
    return preview_df


def _load_warehouse(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load a sales export into a catalog table and show its totals per month."""
    if not args.append:
        sales_df = load.load_warehouse(
            spark, args.csv, args.table, args.root, args.multiline
        )
        return load.totals_by_month(sales_df).orderBy("month")
    table = CatalogTable(spark, args.table, args.root)
    load.append_warehouse(load.read_sales_csv(spark, args.csv, args.multiline), table)
    return load.totals_by_month(table.read()).orderBy("month")


def _load_database(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load a sales export into a PostgreSQL table and show its totals per status."""
    password = args.password or os.environ.get("PGPASSWORD", "")
    database = Database.postgresql(
        args.user, password, args.host, args.port, args.database, args.connections
    )
    raw_df = load.read_sales_csv(spark, args.csv, args.multiline)
    if not args.append:
        return load.totals_by_status(
            load.load_warehouse_database(raw_df, database, args.table)
        )
    table = DatabaseTable(spark, args.table, database)
    load.append_warehouse(raw_df, table)
    return load.totals_by_status(load.read_database_sales(table))


def _build_reports(spark: SparkSession, args: Namespace) -> DataFrame:
    """Profile and clean three CSV exports and store the dashboard reports."""
    paths = (args.sales_csv, args.exports_csv, args.pricing_csv)
    control_totals = batch.run_reports(spark, *paths, args.output_root, args.multiline)
    batch.write_additional_reports(spark, args.output_root)
    return control_totals


def _show_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show a stored report, or the shares or totals that a dashboard derives from one."""
    if args.report in DERIVED_REPORTS:
        return DERIVED_REPORTS[args.report](spark, args.output_root)
    return read_report(spark, args.output_root, args.report)


def _search_skus(spark: SparkSession, args: Namespace) -> DataFrame:
    """Search the stored price reports for SKUs that match a regular expression."""
    search = dashboard.search_price_spread if args.spread else dashboard.search_pricing
    return search(spark, args.output_root, args.pattern)


def _run_sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a SQL query against the sales, international_sales and pricing views."""
    read_tables = (
        batch.read_cleaned_tables if args.cleaned else analyst_sql.clean_feed_tables
    )
    return analyst_sql.execute_query(
        read_tables(spark, args.data_dir), args.query, None, args.sheet_headers
    )


def _run_sql_on_csv(spark: SparkSession, args: Namespace) -> DataFrame:
    """Clean three CSV exports and query them through the same views as the `sql` command."""
    paths = (args.sales_csv, args.exports_csv, args.pricing_csv)
    tables = batch.clean_csv_tables(spark, *paths, args.multiline)
    return analyst_sql.execute_query(tables, args.query, None, args.sheet_headers)


def _run_stream_job(spark: SparkSession, args: Namespace) -> DataFrame:
    """Start or resume a streaming job on the Parquet files that land in a folder."""
    if args.job != "overpriced_sales":
        job = STREAM_JOBS[args.job](spark, args.root)
    elif args.data_dir:
        job = OverpricedSalesJob(spark, args.root, read_pricing(spark, args.data_dir))
    else:
        raise InputError("overpriced_sales needs --data-dir")
    raw_df = read_feed_stream(
        spark, args.landing_folder, job.feed, args.files_per_batch
    )
    job.start(raw_df, args.every).awaitTermination()
    return job.read()

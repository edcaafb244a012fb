"""Load delivered files into cleaned tables. Rejected files are quarantined and never fail a load."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.errors import InputError
from tallyloom.feeds import CSV_DROPS, DOMESTIC_SALES, EXPORT_SALES, PRICE_LIST
from tallyloom.functions.csv_text import header_or_default
from tallyloom.operators.columns import normalize_name
from tallyloom.operators.joins import Lookup, lookup_join
from tallyloom.plans.cleaning.exports import EXPORT_RULES, clean_international_sales
from tallyloom.plans.cleaning.prices import PRICE_INT_COLUMNS, PRICE_KEYS, clean_pricing
from tallyloom.plans.cleaning.rules import get_source_columns
from tallyloom.plans.cleaning.warehouse import WAREHOUSE_RULES, clean_warehouse_sales
from tallyloom.plans.drops.checking import (
    validate_files,
    get_rejected_files,
    find_superseded_files,
)
from tallyloom.plans.drops.reading import parse_feed_rows
from tallyloom.sources.parquet import read_feed, write_parquet
from tallyloom.sources.scratch import materialize, resolve_output_folder
from tallyloom.sources.versioned import VersionedTable

_POSITION_COLUMNS = ["file_id", "row_no"]


class SalesDropLoader:
    """Incrementally load delivered sales files into the warehouse, each file exactly once.

    A run writes `rows/<batch_id>`, `refused/<batch_id>` and `withdrawn/<batch_id>`, then commits by
    upserting its files into the `ledger`. Only committed batches are visible, so a run that fails
    before the commit is safe to retry. Files with identical content are deduplicated to the
    earliest delivery across all runs: a later duplicate that was already loaded is withdrawn.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self.ledger = VersionedTable(spark, f"{root}/ledger", key=["file_id"])

    def load(self, drops: DataFrame) -> None:
        """Validate the sales files not yet in the ledger and append the accepted ones."""
        batches = self.ledger.batches()
        files = _filter_by_feed(drops, "sales")
        processed_files = None
        if batches:
            processed_files = self.ledger.read()
            files = files.join(processed_files, "file_id", "left_anti")
            if files.isEmpty():
                return
        batch_id = f"load-{len(batches)}"
        verdicts = materialize(validate_files(files, processed_files))
        accepted = _quarantine_rejected_files(
            files, verdicts, f"{self.root}/refused/{batch_id}"
        )
        raw = parse_feed_rows(
            accepted, DOMESTIC_SALES, get_source_columns(WAREHOUSE_RULES)
        )
        write_parquet(
            clean_warehouse_sales(raw, keep=_POSITION_COLUMNS),
            f"{self.root}/rows/{batch_id}",
        )

        superseded = find_superseded_files(
            processed_files if batches else verdicts.limit(0), verdicts
        )
        contents = files.select(F.col("file_id").alias("original"), "csv_text")
        withdrawn = write_parquet(
            superseded.join(contents, "original"), f"{self.root}/withdrawn/{batch_id}"
        )
        self.ledger.upsert(
            verdicts.unionByName(withdrawn.select(verdicts.columns)), batch_id
        )

    def read(self) -> DataFrame:
        """Return the cleaned rows of all loaded files, excluding withdrawn files."""
        withdrawn = Lookup.of(self._read("withdrawn").select("file_id"), "file_id")
        return lookup_join(self._read("rows"), withdrawn, how="left_anti")

    def refused(self) -> DataFrame:
        """Return the quarantined and withdrawn files with their verdicts."""
        rejected = self._read("refused")
        return rejected.unionByName(self._read("withdrawn").select(rejected.columns))

    def _read(self, subfolder: str) -> DataFrame:
        folders = [
            f"{self.root}/{subfolder}/{batch_id}" for batch_id in self.ledger.batches()
        ]
        if not folders:
            raise InputError(f"Nothing has been loaded at {self.root}")
        return self.spark.read.parquet(*folders)


def load_export_drops(drops: DataFrame, root: str) -> DataFrame:
    """Overwrite `<root>/rows` with the cleaned rows of the accepted export ledgers."""
    files = _filter_by_feed(drops, "international")
    accepted = _quarantine_rejected_files(
        files, validate_files(files), f"{root}/refused"
    )
    raw = parse_feed_rows(accepted, EXPORT_SALES, get_source_columns(EXPORT_RULES))
    return write_parquet(
        clean_international_sales(raw, keep=_POSITION_COLUMNS), f"{root}/rows"
    )


def load_price_drops(drops: DataFrame, root: str) -> DataFrame:
    """Overwrite `<root>/rows` with the cleaned rows of the accepted price sheets.

    Price sheets are subject to schema drift. Values in columns that have no cleaning rule are
    preserved in `extras` as `header=value`.
    """
    files = _filter_by_feed(drops, "pricing")
    accepted = _quarantine_rejected_files(
        files, validate_files(files), f"{root}/refused"
    )
    known_columns = [
        name for name in PRICE_LIST.columns if name in (*PRICE_KEYS, *PRICE_INT_COLUMNS)
    ]
    extras = _extract_extra_fields(
        [PRICE_LIST.headers[name] for name in known_columns]
    ).alias("extras")
    prices = clean_pricing(parse_feed_rows(accepted, PRICE_LIST, known_columns, extras))
    return write_parquet(
        prices.select(*_POSITION_COLUMNS, *prices.drop(*_POSITION_COLUMNS).columns),
        f"{root}/rows",
    )


def _filter_by_feed(drops: DataFrame, feed: str) -> DataFrame:
    return drops.filter(F.col("feed") == feed)


def _quarantine_rejected_files(
    files: DataFrame, verdicts: DataFrame, folder: str
) -> DataFrame:
    """Write the rejected files to `folder` and return the accepted ones."""
    return files.join(
        write_parquet(get_rejected_files(files, verdicts), folder),
        "file_id",
        "left_anti",
    )


def _extract_extra_fields(known_headers: list[str]) -> Column:
    known_names = [normalize_name(header) for header in known_headers]

    def format_extra_field(header: Column, position: Column) -> Column:
        is_extra = header.isNull() | ~F.get("names", position).isin(known_names)
        label = header_or_default(header, position)
        return F.when(is_extra, F.concat(label, F.lit("="), F.get("fields", position)))

    return F.array_compact(F.transform("header", format_extra_field))


def run_load_sales_drops(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Load the delivered sales files that are not in the warehouse yet."""
    loader = SalesDropLoader(
        spark, resolve_output_folder(spark, output_root, "sales_drops")
    )
    loader.load(read_feed(spark, data_dir, CSV_DROPS))
    return loader.read()


def run_load_export_drops(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Load delivered export ledgers with differing column orders into one cleaned table."""
    root = resolve_output_folder(spark, output_root, "export_drops")
    return load_export_drops(read_feed(spark, data_dir, CSV_DROPS), root)


def run_load_price_drops(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Load delivered price sheets into one cleaned table, handling schema drift."""
    root = resolve_output_folder(spark, output_root, "price_drops")
    return load_price_drops(read_feed(spark, data_dir, CSV_DROPS), root)

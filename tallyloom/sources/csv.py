"""CSV files with headers, read in parallel with every column as a string."""

import csv
import re
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from itertools import dropwhile, groupby
from operator import itemgetter
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallyloom.errors import InputError
from tallyloom.feeds import Feed
from tallyloom.operators.columns import (
    normalize_name,
    check_header_collisions,
    require_columns,
)
from tallyloom.sources.filesystem import StoragePath

_QUOTED = '"(?:[^"]|"")*+'
_FIELD = f'(?:{_QUOTED}"|[^",][^,]*+|)'
# Matches a line that starts outside quotes. The `open` group captures an unterminated last field.
_LINE = re.compile(f"(?:{_FIELD},)*+(?:{_FIELD}|(?P<open>{_QUOTED}))")


def read_raw_csv(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read a CSV file, or a folder of files with the same columns, using the header's column names.

    Empty fields become null, short rows are padded, long rows are truncated, and unnamed columns
    are named `_c<position>`. Only the headers are read eagerly: names that collide, or that differ
    between files after normalization, are rejected before any job starts writing.

    By default each line is one row, so large files are splittable and an unbalanced quote corrupts
    at most its own line. With `multiline`, quoted fields may contain line breaks. Each file is then
    read by a single task, and is rejected up front if it has an unclosed quote, which would
    otherwise consume the following lines.
    """
    column_names = _read_common_header(spark, path, multiline)
    schema = StructType([StructField(name, StringType()) for name in column_names])
    return _build_reader(spark, path, multiline).csv(path, schema=schema)


def read_feed_csv(
    spark: SparkSession,
    path: str,
    feed: Feed,
    required_columns: Sequence[str],
    multiline: bool = False,
) -> DataFrame:
    """Read a CSV export and map its headers to the feed's column names, ignoring case and order.

    Columns not defined by the feed keep their original headers. A file missing any of the
    `required_columns` is rejected.
    """
    raw_df = read_raw_csv(spark, path, multiline)
    require_columns(raw_df, [feed.headers[name] for name in required_columns])
    header_to_column = {
        normalize_name(header): name for name, header in feed.headers.items()
    }
    column_names = [
        header_to_column.get(normalize_name(header), header)
        for header in raw_df.columns
    ]
    check_header_collisions(column_names)
    return raw_df.toDF(*column_names)


def read_inferred_csv(
    spark: SparkSession, path: str, rows: int | None = None, multiline: bool = False
) -> DataFrame:
    """Preview up to `rows` rows of a CSV file, inferring the schema from the whole file."""
    df = _build_reader(spark, path, multiline).csv(path, inferSchema=True)
    return df if rows is None else df.limit(rows)


def write_csv(df: DataFrame, folder: str) -> None:
    """Append CSV files with headers to a folder, preserving whitespace, commas and quotes.

    Values with line breaks can be read back only with `multiline`.
    """
    df.write.csv(
        folder,
        mode="append",
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def _build_reader(spark: SparkSession, path: str, multiline: bool) -> DataFrameReader:
    if multiline:
        _validate_quotes(spark, path)
    return spark.read.options(header=True, escape='"', multiLine=multiline)


def _read_common_header(spark: SparkSession, path: str, multiline: bool) -> list[str]:
    def read_header(file: str) -> list[str]:
        with closing(StoragePath(spark, unquote(file)).lines()) as lines:
            lines_without_bom = (
                line.removeprefix("\N{BYTE ORDER MARK}") for line in lines
            )
            content_lines = dropwhile(
                lambda line: not line.strip(" "), lines_without_bom
            )
            fields = next(
                csv.reader(content_lines if multiline else [next(content_lines, "")]),
                [],
            )
        return [name or f"_c{position}" for position, name in enumerate(fields)]

    with ThreadPoolExecutor() as pool:
        files = sorted(spark.read.text(path).inputFiles())
        headers = [header for header in pool.map(read_header, files) if header]
    if not headers:
        raise InputError(f"{path} has no header line")
    if len({tuple(map(normalize_name, header)) for header in headers}) > 1:
        raise InputError(f"The files in {path} do not all have the same header line")
    check_header_collisions(headers[0])
    return headers[0]


def _validate_quotes(spark: SparkSession, path: str) -> None:
    """Scan each file in line order and check that every quote closes at the end of its field."""

    def find_malformed_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for file, lines in groupby(rows, itemgetter("file")):
            state = _LINE.fullmatch("")
            for line in lines:
                state = state and _LINE.fullmatch(
                    '"' * bool(state["open"]) + line["value"]
                )
            if not state or state["open"]:
                yield pa.record_batch({"file": [file]})

    lines_with_quotes = spark.read.text(path).filter(F.col("value").contains('"'))
    line_position = F.struct(
        "_metadata.file_block_start", F.monotonically_increasing_id()
    )
    lines = lines_with_quotes.select(
        F.col("_metadata.file_path").alias("file"),
        line_position.alias("place"),
        F.ltrim("value", F.lit("\N{BYTE ORDER MARK}")).alias("value"),
    )
    sorted_lines = (
        lines.repartition("file").sortWithinPartitions("file", "place").drop("place")
    )
    if (
        malformed_file := sorted_lines.mapInArrow(find_malformed_files, "file string")
        .agg(F.min("file"))
        .first()[0]
    ):
        raise InputError(
            f"{malformed_file} has a quote that is not closed at the end of its field"
        )

"""Helpers for building inputs and comparing results."""

import math
import os
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import takewhile
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyloom.feeds import FEEDS, Feed
from tallyloom.session import build_session
from tallyloom.sources.filesystem import StoragePath


def build_local_session(warehouse_dir: Path) -> SparkSession:
    """Build a small local SparkSession that leaves no files in the working directory."""
    java_options = [
        "-XX:+UseParallelGC",
        "-XX:+IgnoreUnrecognizedVMOptions",
        "-XX:+UseTransparentHugePages",
        f"-Dderby.stream.error.file={warehouse_dir}/derby.log",
    ]
    spark = build_session(
        "tallyloom-tests",
        {
            "spark.master": "local[*]",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(warehouse_dir),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": " ".join(java_options),
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def get_sample_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor such as `sf0.01`."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def parse_utc(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | Mapping]
) -> DataFrame:
    """Create a DataFrame from tuples or mappings. Missing mapping keys become null."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, Mapping) else dict(zip(struct.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_feed_df(spark: SparkSession, feed: Feed, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with the feed's raw schema."""
    return make_df(spark, feed.schema, rows)


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving order. Timestamps are in UTC regardless of local time zone."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*[column.to_pylist() for column in table.columns]))


def assert_rows_equal(result: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicates, within floating-point tolerance."""
    actual_rows, expected_rows = (
        sorted(rows, key=_sort_key) for rows in (collect_tuples(result), expected)
    )
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_is_close, got, want)
        ), f"{got} != {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the raw feeds in `data_dir`."""
    with duckdb.connect() as connection:
        for feed in FEEDS:
            connection.execute(
                f"CREATE VIEW {feed.name} AS FROM '{data_dir}/{feed.name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> int:
    """Assert that column names, types and rows match the DuckDB result. Return the row count."""
    actual = result.toArrow()
    expected = run_sql(data_dir, sql)
    assert _describe_columns(actual) == _describe_columns(
        expected
    ), f"{_describe_columns(actual)} != {_describe_columns(expected)}"
    assert_rows_equal(actual, collect_tuples(expected))
    return actual.num_rows


def assert_converts(
    spark: SparkSession,
    convert: Callable[[Column], Column],
    expected: Mapping[str | None, object],
) -> None:
    """Assert that `convert` maps each key of `expected` to its value when evaluated with codegen."""
    input_df = make_df(
        spark, "text string", [(text,) for text in expected]
    ).repartition(1)
    assert (
        dict(
            collect_tuples(
                input_df.select("text", convert(input_df.text).alias("value"))
            )
        )
        == expected
    )


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the physical plan of each query run in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def iter_executions_newest_first() -> Iterator:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return (executions.apply(index) for index in reversed(range(executions.size())))

    plans: list[str] = []
    baseline_id = next(
        (execution.executionId() for execution in iter_executions_newest_first()), -1
    )
    yield plans
    for execution in takewhile(
        lambda execution: execution.executionId() > baseline_id,
        iter_executions_newest_first(),
    ):
        plans.insert(0, execution.physicalPlanDescription())


def sorts_a_scan(plan: str) -> bool:
    """Return whether a formatted plan sorts scan output before any shuffle or aggregation."""
    tree = plan.split("\n\n")[0]
    nodes = " ".join(re.findall(r"^[ :+*-]*(\w+).* \(\d+\)", tree, re.MULTILINE))
    return bool(
        re.search(r"\bSort ((Project|Filter|Generate|ColumnarToRow) )*Scan", nodes)
    )


def get_shuffled_columns(plan: str) -> list[set[str]]:
    """Return the input column names of each executed shuffle in a formatted plan."""
    tree = plan.split("\n\n")[0].split("== Initial Plan ==")[0]
    exchange_inputs = dict(
        re.findall(r"^\((\d+)\) Exchange\nInput.*?: (.*)", plan, re.MULTILINE)
    )
    exchange_ids = re.findall(r"\bExchange \((\d+)\)", tree)
    return [
        set(re.findall(r"(\w+)#", exchange_inputs[exchange_id]))
        for exchange_id in exchange_ids
    ]


@contextmanager
def stop_before_commit(table: str = "") -> Iterator[None]:
    """Inject and expect a failure between writing a version's data files and its commit marker."""
    original_create = StoragePath.create

    def fail_on_commit(storage_path: StoragePath, text: str = "") -> None:
        if f"{table}/commits/" in storage_path.path:
            raise OSError("stopped by the test")
        original_create(storage_path, text)

    with patch.object(StoragePath, "create", fail_on_commit):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def _describe_columns(table: pa.Table) -> list[tuple[str, str]]:
    def describe_type(dtype: pa.DataType) -> str:
        if pa.types.is_timestamp(dtype):
            return "instant" if dtype.tz else "local time"
        return f"list of {dtype.value_type}" if pa.types.is_list(dtype) else str(dtype)

    return [(field.name, describe_type(field.type)) for field in table.schema]


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        (value is None, 0 if isinstance(value, float) else value) for value in row
    ]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _is_close(got: object, want: object) -> bool:
    if isinstance(got, float) and want is not None:
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9)
    return got == want

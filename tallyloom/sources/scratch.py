"""Store intermediate results on shared storage so they survive executor failures."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallyloom.sources.filesystem import TemporaryFolder
from tallyloom.sources.parquet import write_parquet

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SCOPE: ContextVar[list[TemporaryFolder]] = ContextVar("scratch_scope")


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyloom-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder on shared storage, scoped to the application or `scratch_scope`."""
    folder = TemporaryFolder(spark, get_checkpoint_folder(spark))
    _SCOPE.get([]).append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in the block on exit. Intended for long-running applications.

    DataFrames built in the block must be written or collected before it exits.
    """
    created_folders: list[TemporaryFolder] = []
    token = _SCOPE.set(created_folders)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        for folder in created_folders:
            folder.remove()


def resolve_output_folder(
    spark: SparkSession, output_root: str | None, name: str
) -> str:
    """Return the output path for `name` under `output_root`, defaulting to a scratch folder."""
    return f"{output_root or scratch_folder(spark)}/{name}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage so the result can be reused.

    Uses Parquet rather than an RDD checkpoint so that downstream steps can prune columns and the
    optimizer has accurate size statistics.
    """
    return write_parquet(df, scratch_folder(df.sparkSession))

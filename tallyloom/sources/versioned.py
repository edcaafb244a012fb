"""Versioned Parquet tables with atomic, idempotent batch writes for incremental jobs.

Plain Parquet cannot be updated safely, because an overwrite deletes the old files before the new
ones are complete. Here each batch is written to its own folder and becomes visible only once an
empty commit marker is created for it:

    <root>/data/version=7/part-*.parquet
    <root>/commits/0000000007.upsert.<batch>

If a job fails mid-write, the previous version stays readable and the retry rewrites the
uncommitted version. Concurrent writers to the same table are not supported.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyloom.errors import InputError
from tallyloom.functions.rowwise import all_not_null
from tallyloom.operators.aggregates import PartitionPlan
from tallyloom.operators.joins import Lookup, lookup_join
from tallyloom.sources.buckets import read_bucketed, write_bucketed
from tallyloom.sources.filesystem import StoragePath
from tallyloom.sources.tables import fit_columns

_REPLACE = "replace"
_APPEND = "append"
_UPSERT = "upsert"


class _Commit(NamedTuple):
    version: int
    kind: str
    batch: str


@dataclass(frozen=True)
class VersionedTable:
    """A table stored under `root`. Only upserts need `key`; the column name `version` is reserved.

    Every `compact_every` delta commits (appends or upserts), the table is compacted into a new base
    snapshot if the deltas total at least 25% of the current base. This bounds write amplification.

    Set `repeated_keys` if any key, including the null key, can be heavily skewed. Reads then salt
    the skewed keys, at the cost of predicate pushdown.
    """

    spark: SparkSession
    root: str
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    compact_every: int = 32
    repeated_keys: bool = False

    def batches(self) -> list[str]:
        """Return the batch names recorded in the commit log, oldest first."""
        return [commit.batch for commit in self._commits() if commit.batch]

    def replace(self, rows: DataFrame, batch_name: str, buckets: int = 1) -> None:
        """Overwrite the table with `rows`, unless `batch_name` is already committed.

        If `rows` is hash-partitioned by `key`, `buckets` can be set to its partition count. Reads
        after an upsert then shuffle only the deltas.
        """
        if buckets > 1 and (self.partition_by or self.repeated_keys):
            raise InputError(
                "A table with partitions or repeated keys cannot have buckets"
            )
        self._apply(rows, _REPLACE, batch_name, buckets)

    def append(self, rows: DataFrame, batch_name: str) -> None:
        """Append `rows`, unless `batch_name` is already committed."""
        self._apply(rows, _APPEND, batch_name)

    def upsert(self, rows: DataFrame, batch_name: str) -> None:
        """Upsert `rows` by key, unless `batch_name` is already committed.

        Uses merge-on-read: only `rows` is written, and reads drop all older rows with those keys.
        """
        self._apply(rows, _UPSERT, batch_name)

    def read(self) -> DataFrame:
        """Return the current snapshot of the table. Later commits do not affect the result."""
        active_commits = _get_active_commits(self._commits())
        if not active_commits:
            raise InputError(f"Nothing has been stored at {self.root}")
        upserts = [commit for commit in active_commits[1:] if commit.kind == _UPSERT]
        if not upserts:
            df = self._scan(active_commits)
        elif self._fits_buckets(*active_commits):
            df = self._read_by_bucket(self._scan(upserts), *active_commits)
        else:
            df = self._without_replaced(self._scan(active_commits), self._scan(upserts))
        return df.to(self._schema(active_commits[0]))

    def compact(self) -> None:
        """Rewrite the table as a single base snapshot so that reads need no join."""
        df = self.read()
        commits = self._commits()
        buckets = 1
        active_commits = _get_active_commits(commits)
        if self._buckets(active_commits[0]) > 1:
            buckets = max(
                self._buckets(active_commits[0]),
                PartitionPlan.of(self._scan(active_commits), self.key).tasks,
            )
            df = df.repartition(buckets, *self.key)
        self._write(df, _Commit(len(commits), _REPLACE, batch=""), buckets)

    def obsolete_folders(self) -> list[str]:
        """Return folders that new readers no longer need. Deletion is left to retention policy."""
        commits = self._commits()
        return [
            self._folder(commit)
            for commit in commits[: len(commits) - len(_get_active_commits(commits))]
        ]

    def _fits_buckets(self, base: _Commit, *deltas: _Commit) -> bool:
        """Check for a bucketed base at least as large as the deltas; more data needs more buckets."""
        return self._buckets(base) > 1 and sum(map(self._size, deltas)) <= self._size(
            base
        )

    def _read_by_bucket(
        self, upserts_df: DataFrame, base: _Commit, *deltas: _Commit
    ) -> DataFrame:
        folder = self._folder(base)
        schema = self._schema(base)
        has_key = all_not_null(self.key)
        base_df = read_bucketed(
            self.spark, folder, schema, self.key, self._buckets(base)
        )
        unchanged_df = base_df.filter(has_key).join(
            upserts_df, list(self.key), "left_anti"
        )
        # A null-safe join cannot use bucketing, so process null keys together with the deltas.
        unmerged_df = (
            self._scan([base]).filter(~has_key).unionByName(self._scan(deltas))
        )
        return unchanged_df.unionByName(
            self._without_replaced(unmerged_df, upserts_df).drop("version")
        )

    def _without_replaced(self, rows: DataFrame, upserts_df: DataFrame) -> DataFrame:
        latest_versions = upserts_df.groupBy(*self.key).agg(
            F.max("version").alias("_newest")
        )
        is_superseded = F.col("version") < F.col("_newest")
        if not self.repeated_keys:
            key_conditions = [
                rows[name].eqNullSafe(latest_versions[name]) for name in self.key
            ]
            return rows.join(
                latest_versions, [*key_conditions, is_superseded], "left_anti"
            )
        # Wrap the join key in a struct to make the join null-safe.
        join_key = F.struct(*self.key).alias("_row_key")
        version_lookup = Lookup.of(
            latest_versions.select(join_key, "_newest"), "_row_key"
        )
        joined_df = lookup_join(rows.select("*", join_key), version_lookup, how="left")
        return joined_df.filter(~is_superseded.eqNullSafe(True))

    def _apply(
        self, rows: DataFrame, kind: str, batch_name: str, buckets: int = 1
    ) -> None:
        if not batch_name:
            raise InputError("A batch needs a name")
        commits = self._commits()
        if any(commit.batch == batch_name for commit in commits):
            return
        if commits and kind != _REPLACE:
            rows = fit_columns(rows, self._schema(commits[-1]))
        commit = _Commit(len(commits), kind, batch_name)
        self._write(rows, commit, buckets)
        if self._needs_compaction(*_get_active_commits([*commits, commit])):
            self.compact()

    def _write(self, rows: DataFrame, commit: _Commit, buckets: int) -> None:
        folder = self._folder(commit)
        if buckets > 1:
            write_bucketed(rows, folder, self.key, buckets)
            StoragePath(self.spark, f"{folder}/_buckets").create(str(buckets))
        else:
            writer = rows.write.mode("overwrite").option(
                "partitionOverwriteMode", "static"
            )
            writer.partitionBy(*self.partition_by).parquet(folder)
        StoragePath(self.spark, f"{folder}/_schema.json").create(
            rows.schema.toNullable().json()
        )
        marker = f"{commit.version:010d}.{commit.kind}.{quote(commit.batch, safe='')}"
        StoragePath(self.spark, f"{self.root}/commits/{marker}").create()

    def _needs_compaction(self, base: _Commit, *deltas: _Commit) -> bool:
        if not deltas or len(deltas) % self.compact_every:
            return False
        return 4 * sum(map(self._size, deltas)) >= self._size(base)

    def _commits(self) -> list[_Commit]:
        markers = StoragePath(self.spark, f"{self.root}/commits").children()
        parts = (marker.split(".", 2) for marker in markers)
        return [
            _Commit(int(version), kind, unquote(batch))
            for version, kind, batch in parts
        ]

    def _scan(self, commits: Sequence[_Commit]) -> DataFrame:
        reader = self.spark.read.schema(self._schema(commits[0]).add("version", "long"))
        return reader.option("basePath", f"{self.root}/data").parquet(
            *map(self._folder, commits)
        )

    def _schema(self, commit: _Commit) -> StructType:
        schema_json = StoragePath(
            self.spark, f"{self._folder(commit)}/_schema.json"
        ).read_text()
        return StructType.fromJson(json.loads(schema_json))

    def _buckets(self, commit: _Commit) -> int:
        metadata_file = StoragePath(self.spark, f"{self._folder(commit)}/_buckets")
        return int(metadata_file.read_text()) if metadata_file.exists() else 1

    def _size(self, commit: _Commit) -> int:
        return StoragePath(self.spark, self._folder(commit)).size()

    def _folder(self, commit: _Commit) -> str:
        return f"{self.root}/data/version={commit.version}"


def _get_active_commits(commits: list[_Commit]) -> list[_Commit]:
    """Return the latest base snapshot commit and all subsequent delta commits."""
    base_version = max(
        (commit.version for commit in commits if commit.kind == _REPLACE), default=0
    )
    return commits[base_version:]

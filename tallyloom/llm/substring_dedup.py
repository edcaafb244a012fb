"""Remove substrings that occur in an earlier document, using a distributed suffix merge sort.

Each task sorts the suffixes of its documents, partitions them into one run per bucket and shuffles
the front-coded runs. Each bucket's task merges its runs with loser trees and finds repeats from the
merged order and its LCP array. If there are too many buckets for a map task to produce runs of a
useful length, the shuffle runs in multiple levels, each of which merges and partitions further.

See `anchored_suffixes` for suffix selection and `suffix_runs` for run encoding and merging.
"""

import math
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tallyloom.llm.anchored_suffixes import AnchoredSuffixes
from tallyloom.llm.arrays import Batches, differs_from_previous
from tallyloom.llm.corpus import (
    let,
    limit_arrow_batches,
    unique_column_name,
    materialize_and_release,
    row_as_struct,
    text_or_empty,
)
from tallyloom.llm.suffix_runs import (
    Run,
    as_sort_keys,
    decode_runs,
    encode_run,
    lcp_array,
    merge_runs,
)
from tallyloom.operators.joins import Lookup, lookup_join

_RUNS_SCHEMA = "task int, run binary"
_SPANS_SCHEMA = "doc long, variant int, start int, end int"
_SAMPLES_PER_BUCKET = 1_000


@dataclass(frozen=True)
class SortSizes:
    """Sort tuning parameters: suffixes per local sort, suffixes per merge task and runs per sort.

    These affect the execution plan and memory usage, never the result.
    """

    sorted_at_once: int = 250_000
    merged_at_once: int = 300_000
    fan_out: int = 512

    def __post_init__(self) -> None:
        if min(self.sorted_at_once, self.merged_at_once, self.fan_out) < 2:
            raise ValueError("all sizes must be at least 2")


def find_repeats(
    docs: DataFrame, length: int = 50, sizes: SortSizes = SortSizes()
) -> DataFrame:
    """Add `repeats`: the maximal duplicated byte ranges [`start`, `end`) of `text`.

    A byte is duplicated if it lies in a `length`-byte substring that also occurs in a document with
    a smaller `doc_id`. Matches never span documents, and repeats within one document are ignored.

    Null and short texts have no ranges. Rows with the same id, identical or not, are never matched
    against each other, and a null id is treated as the largest possible id. All rows and columns
    are preserved, but an existing `repeats` column is replaced. Empty input produces empty output.
    """
    limit_arrow_batches(docs.sparkSession)
    keyed_docs = _with_keys(docs)
    spans = _find_repeated_spans(
        keyed_docs.select("doc", "variant", "row.text"), length, sizes
    )
    packed_span = F.shiftleft(F.col("start").cast("long"), 32) + F.col("end")
    merged_spans = (
        spans.groupBy("doc", "variant")
        .agg(F.collect_set(packed_span).alias("all"))
        .select("doc", "variant", _merge_ranges(F.col("all")).alias("spans"))
    )
    joined = lookup_join(
        keyed_docs, Lookup.of(merged_spans, "doc", "variant"), how="left"
    )
    temp_column = unique_column_name(docs, "found")
    flattened = joined.select(
        "row.*", F.coalesce("spans", F.array()).alias(temp_column)
    )
    return flattened.withColumn("repeats", F.col(temp_column)).drop(temp_column)


def remove_repeats(
    docs: DataFrame, length: int = 50, sizes: SortSizes = SortSizes()
) -> DataFrame:
    """Remove the ranges found by `find_repeats`, dropping documents that become empty.

    Partially covered characters are removed entirely, so texts remain valid UTF-8. Rows without
    repeats are unchanged; for the others, `n_chars` is recomputed if the column exists.
    """
    packed = docs.select("doc_id", "text", row_as_struct(docs).alias("all"))
    annotated = find_repeats(
        packed.withColumn("all", F.col("all").dropFields("text")), length, sizes
    )
    has_repeats = F.size("repeats") > 0
    remaining_text = F.when(
        has_repeats, non_repeated_bytes(whole_characters=True).cast("string")
    )
    deduplicated = annotated.withColumn(
        "kept", F.explode(F.array(remaining_text))
    ).filter(~F.col("kept").eqNullSafe(""))
    updated_columns = {"text": F.coalesce("kept", "text")}
    if "n_chars" in docs.columns:
        updated_columns["n_chars"] = F.coalesce(F.length("kept"), "all.n_chars")
    return deduplicated.select(
        *[
            updated_columns.get(name, F.col("all")[name]).alias(name)
            for name in docs.columns
        ]
    )


def non_repeated_bytes(whole_characters: bool = False) -> Column:
    """Concatenate the bytes of `text` that lie outside its `repeats` ranges."""

    def concat_segments(data: Column) -> Column:
        def align_to_char_boundary(offset: Column, step: int) -> Column:
            def skip_continuation_byte(pos: Column, _: Column) -> Column:
                is_continuation = F.substring(data, pos + 1, 1).between(
                    F.lit(b"\x80"), F.lit(b"\xbf")
                )
                return F.when(is_continuation & (pos > 0), pos + step).otherwise(pos)

            return (
                F.aggregate(F.array_repeat(F.lit(0), 3), offset, skip_continuation_byte)
                if whole_characters
                else offset
            )

        starts = F.transform(
            "repeats.end", lambda offset: align_to_char_boundary(offset, 1)
        )
        ends = F.transform(
            "repeats.start", lambda offset: align_to_char_boundary(offset, -1)
        )
        segments = F.zip_with(
            F.concat(F.array(F.lit(0)), starts),
            F.concat(ends, F.array(F.length(data))),
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )
        return F.concat_ws("", segments).cast("binary")

    return let(text_or_empty().cast("binary"), concat_segments)


def _with_keys(docs: DataFrame) -> DataFrame:
    """Key each `row` by `doc` and a `variant` that distinguishes texts with the same id."""
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("doc")
    rows = docs.select(doc, row_as_struct(docs).alias("row"))
    duplicate_ids = Lookup.of(
        rows.groupBy("doc").count().filter(F.col("count") > 1), "doc"
    )
    variant = F.when(F.isnull("count"), 0).otherwise(F.hash("row.text"))
    return lookup_join(rows, duplicate_ids, how="left").select(
        "doc", variant.alias("variant"), "row"
    )


def _find_repeated_spans(texts: DataFrame, length: int, sizes: SortSizes) -> DataFrame:
    suffixes = AnchoredSuffixes(length)
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    estimated_records = total_bytes * suffixes.records_per_byte()
    cores = texts.sparkSession.sparkContext.defaultParallelism
    sorter = SuffixMergeSort(
        suffixes, sizes, max(cores, int(estimated_records / sizes.merged_at_once) + 1)
    )
    return materialize_and_release(sorter.repeated_spans(texts))


@dataclass(frozen=True)
class SuffixMergeSort:
    """Distributed merge sort over the suffixes of (`doc`, `variant`, `text`) rows."""

    suffixes: AnchoredSuffixes
    sizes: SortSizes
    buckets: int

    def repeated_spans(self, texts: DataFrame) -> DataFrame:
        """Run all merge levels and return the repeated spans.

        After each level, a suffix is within `spread` buckets of its target bucket.
        """
        levels = max(1, math.ceil(math.log(self.buckets, self.sizes.fan_out)))
        # Use the same fan-out at every level: a few long runs would be skewed across tasks.
        fan_out = math.ceil(self.buckets ** (1 / levels))
        runs = self.first_runs(texts, spread=fan_out ** (levels - 1))
        for level in reversed(range(levels - 1)):
            runs = self._further_runs(runs, spread=fan_out**level)

        def merge_and_find_spans(task_runs: pa.Table) -> pa.Table:
            return self.suffixes.repeated_spans(self._merge(task_runs))

        return self._exchange(runs).applyInArrow(merge_and_find_spans, _SPANS_SCHEMA)

    def first_runs(self, texts: DataFrame, spread: int) -> DataFrame:
        """Return each locally sorted, front-coded `run` with the `task` that will merge it."""
        skewed_anchors = self._crowded_anchors(texts)

        def sort_partition(batches: Batches) -> Batches:
            chunks = (
                chunk
                for docs in batches
                for chunk in self.suffixes.records(docs, skewed_anchors)
            )
            for records in _rebatch_arrays(chunks, self.sizes.sorted_at_once):
                records = records.take(np.argsort(as_sort_keys(records)), axis=0)
                run = self.suffixes.settle_copies(Run(records, lcp_array(records)))
                yield self._split(run.strings, spread)

        # Sort first so a retried task produces the same runs regardless of input row order.
        return texts.sortWithinPartitions("doc", "variant").mapInArrow(
            sort_partition, _RUNS_SCHEMA
        )

    def _further_runs(self, runs: DataFrame, spread: int) -> DataFrame:
        def merge_and_split(task_runs: pa.Table) -> pa.Table:
            return pa.table(self._split(self._merge(task_runs).strings, spread))

        return self._exchange(runs).applyInArrow(merge_and_split, _RUNS_SCHEMA)

    def _exchange(self, runs: DataFrame) -> GroupedData:
        return runs.repartitionById(self.buckets, "task").groupBy("task")

    def _split(self, sorted_records: np.ndarray, spread: int) -> pa.RecordBatch:
        """Build one run per `spread` buckets and route it to the task of one of those buckets."""
        hashes = self.suffixes.route_hashes(sorted_records)
        groups = (hashes % self.buckets // spread).astype(
            np.min_scalar_type(self.buckets)
        )
        order = np.argsort(groups, kind="stable")
        starts = np.flatnonzero(differs_from_previous(groups[order]))
        runs = (
            sorted_records.take(rows, axis=0) for rows in np.split(order, starts[1:])
        )
        encoded = [
            encode_run(Run(run, lcp_array(run)), self.suffixes.text_width)
            for run in runs
        ]
        first_buckets = groups[order[starts]].astype(np.int64) * spread
        salt = np.fromiter(map(zlib.crc32, encoded), np.int64)
        tasks = first_buckets + salt % np.minimum(spread, self.buckets - first_buckets)
        return pa.record_batch({"task": tasks.astype(np.int32), "run": encoded})

    def _merge(self, task_runs: pa.Table) -> Run:
        widths = self.suffixes.text_width, self.suffixes.width
        merged = merge_runs(*decode_runs(task_runs["run"].to_pylist(), *widths))
        return self.suffixes.settle_copies(merged)

    def _crowded_anchors(self, texts: DataFrame) -> np.ndarray:
        """Return the sorted hashes of skewed anchors, those that would fill at least half a bucket.

        There are at most two per bucket. Duplicate passages are resolved locally, so they add no
        load. As in range partitioning, loads are estimates; they affect only how suffixes are
        partitioned, not which ones match.
        """
        stride = self.sizes.merged_at_once // _SAMPLES_PER_BUCKET + 1

        def sample_hashes(batches: Batches) -> Batches:
            chunks = (
                chunk for docs in batches for chunk in self.suffixes.record_hashes(docs)
            )
            for batch_index, hashes in enumerate(
                _rebatch_arrays(chunks, self.sizes.sorted_at_once)
            ):
                _, first_indices = np.unique(hashes[:, 1], return_index=True)
                samples = hashes[first_indices[batch_index % stride :: stride]].view(
                    np.int64
                )
                yield pa.record_batch(
                    {"anchor": samples[:, 0], "context": samples[:, 1]}
                )

        contexts = texts.mapInArrow(sample_hashes, "anchor long, context long").groupBy(
            "anchor", "context"
        )
        load = ((F.sum("count") - F.max("count")) * stride).alias("load")
        loads = contexts.count().groupBy("anchor").agg(load)
        skewed_anchors = loads.filter(
            2 * F.col("load") >= self.sizes.merged_at_once
        ).toArrow()
        return np.sort(skewed_anchors["anchor"].to_numpy().view(np.uint64))


def _rebatch_arrays(
    chunks: Iterable[np.ndarray], min_rows: int
) -> Iterator[np.ndarray]:
    """Concatenate arrays into batches of at least `min_rows` rows; the last may be smaller."""
    buffer, num_rows = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        num_rows += len(chunk)
        if num_rows >= min_rows:
            batch = np.concatenate(buffer)
            buffer = []
            num_rows = 0
            yield batch
    if num_rows:
        yield np.concatenate(buffer)


def _merge_ranges(packed: Column) -> Column:
    """Merge overlapping or adjacent ranges, each packed into a long with its start in the high bits.

    With starts and ends sorted independently, a gap occurs where a start exceeds the previous end.
    """

    def merge_sorted(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
        )
        return F.zip_with(
            merged_starts,
            merged_ends,
            lambda a, b: F.struct(a.alias("start"), b.alias("end")),
        )

    starts = F.sort_array(
        F.transform(packed, lambda span: F.shiftright(span, 32).cast("int"))
    )
    ends = F.sort_array(
        F.transform(packed, lambda span: span.bitwiseAND(2**31 - 1).cast("int"))
    )
    return let(
        starts, lambda starts: let(ends, lambda ends: merge_sorted(starts, ends))
    )

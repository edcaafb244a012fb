"""Corpus-wide context counts, stored as a partitioned table that scales with the corpus.

An n-gram key (`gram`) encodes a context and the byte that follows it. Log-odds for frequent n-grams
are broadcast. Each block of documents looks up all others in the table, including unseen ones.

The table is range-partitioned by key. Sorted n-grams are stored and shuffled as packed binary, one
row per partition. Lookup responses omit the keys and list the log-odds in request order.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tallyloom.llm.arrays import (
    Batches,
    slice_by_size,
    differs_from_previous,
    release_free_memory,
    split_words,
    iter_text_blocks,
)
from tallyloom.llm.context_mixing import (
    Counts,
    Predictors,
    Script,
    unpack_log_odds,
    non_padding_mask,
)

MODEL_BLOCK_BYTES = 1 << 19
_COUNT_BLOCK_BYTES = 2 << 20
_WORD_BLOCK_BYTES = 16 << 20
_GRAMS_PER_BATCH = 1 << 20
_GROUPS_PER_TASK = 8
_RANKS_PER_DOUBLING = 8
# Safe as a sentinel because packed log-odds never contain the byte -128.
_MISSING_SENTINEL = np.iinfo(np.int64).min


class OddsLookupResult(NamedTuple):
    """A `predictor`'s `odds` for a byte span, with the indices (`gaps`) and `grams` of misses."""

    predictor: int
    odds: np.ndarray
    gaps: np.ndarray
    grams: np.ndarray


@dataclass(frozen=True)
class KnownOdds:
    """In-memory `compute_frequent_gram_odds` rows. Caches hash tables for the last-used column."""

    rows: pa.Table
    _tables: dict = field(default_factory=dict, init=False, repr=False, compare=False)

    @classmethod
    def of(cls, rows: pa.Table) -> "KnownOdds":
        """Build the lookup, sorting the most frequent n-grams last so they win hash collisions."""
        return cls(rows.sort_by("count").drop_columns("count").combine_chunks())

    def places(self, grams: np.ndarray) -> np.ndarray:
        """Return the row index of each n-gram, or -1 if it is missing."""
        known_grams = self.rows["gram"].to_numpy()
        tables = self._kept(
            None, lambda: _build_hash_tables(known_grams, np.arange(len(known_grams)))
        )
        return np.maximum(_find(grams, tables)[:, 1], -1)

    def find(
        self, predictors: Predictors, script: Script, span: slice, column: str
    ) -> Iterator[OddsLookupResult]:
        """Look up a byte span's log-odds in `column`. All short predictors share one lookup."""
        build_index = partial(self._index, predictors, column)
        (by_window, by_gram), data = (
            self._kept((predictors, column), build_index),
            script.data[span],
        )
        if predictors.short:
            windows = script.windows(predictors.reach, span)
            odds, misses = _lookup_byte_odds(windows, by_window, data)
            # Fall back to individual n-grams, since a rare window may have a frequent suffix.
            grams = predictors.short_grams(windows[misses])
            odds[:, misses] = fallback_odds = _find(grams.ravel(), by_gram)[
                :, 1
            ].reshape(grams.shape)
            for row, predictor in enumerate(predictors.short):
                is_rare = fallback_odds[row] == _MISSING_SENTINEL
                yield OddsLookupResult(
                    predictor, odds[row], misses[is_rare], grams[row][is_rare]
                )
        for predictor in predictors.long:
            grams = predictors.long_grams(predictor, script, span)
            (odds,), misses = _lookup_byte_odds(grams, by_gram, data)
            yield OddsLookupResult(predictor, odds, misses, grams[misses])

    def _index(self, predictors: Predictors, column: str) -> tuple[list, list]:
        """Build hash tables for windows whose n-grams are all known, and for the other n-grams."""
        grams = self.rows["gram"].to_numpy()
        odds = self.rows[column].to_numpy()
        if not predictors.short:
            return [], _build_hash_tables(grams, odds)
        rows, windows = predictors.windows_in(grams)
        indices = np.array(
            [self.places(keys) for keys in predictors.short_grams(windows)]
        )
        self._tables.clear()
        all_known = (indices >= 0).all(axis=0)
        by_window = _build_hash_tables(windows[all_known], *odds[indices[:, all_known]])
        return by_window, _build_hash_tables(
            np.delete(grams, rows[all_known]), np.delete(odds, rows[all_known])
        )

    def _kept[T](self, key: object, build: Callable[[], T]) -> T:
        if key not in self._tables:
            self._tables.clear()
            self._tables[key] = build()
        return self._tables[key]


def iter_word_blocks(texts: pa.Array, block_bytes: int) -> Iterator[pa.ListArray]:
    """Yield the ASCII-lowercased words of each text, one block of texts at a time."""
    return (
        split_words(pc.ascii_lower(block))
        for block in iter_text_blocks(texts, block_bytes)
    )


def count_words(docs_df: DataFrame) -> DataFrame:
    """Return each distinct `word` in the corpus with its `count`."""

    def count_partition(batches: Batches) -> Batches:
        for batch in batches:
            for words in iter_word_blocks(batch["text"], _WORD_BLOCK_BYTES):
                yield pa.record_batch(
                    words.flatten().value_counts().flatten(), ["word", "count"]
                )

    partials_df = docs_df.select("text").mapInArrow(
        count_partition, "word string, count long"
    )
    return partials_df.groupBy("word").agg(F.sum("count").alias("count"))


def count_grams(
    docs_df: DataFrame,
    predictors: Predictors,
    num_partitions: int,
    vocab_df: DataFrame | None = None,
) -> DataFrame:
    """Count the n-grams in the corpus, returning one row per partition (`part`).

    Each row has the packed `grams`, their counts (`uses`) and a log-count histogram (`ranks`).

    Word-prefix n-grams are derived from `count_words`, so each distinct word is encoded only once.
    Pass `vocab_df` to reuse existing word counts.
    """

    def count_text_grams(batches: Batches) -> Batches:
        buffered = [None] * 2
        for batch in batches:
            release_free_memory()
            for words in iter_word_blocks(batch["text"], _COUNT_BLOCK_BYTES):
                counts = _count_block(words, predictors)
                buffered = [
                    acc.plus(new) if acc else new for acc, new in zip(buffered, counts)
                ]
                if sum(len(grams) for grams, _ in buffered) > _GRAMS_PER_BATCH:
                    yield flush(*buffered)
                    buffered = [None] * 2
        if all(buffered):
            yield flush(*buffered)

    def flush(window_counts: Counts, long_counts: Counts) -> pa.RecordBatch:
        return pack(
            Counts.total([*predictors.short_tallies(window_counts), long_counts])
        )

    def count_vocab_grams(batches: Batches) -> Batches:
        for batch in batches:
            words = batch["word"]
            word_counts = batch["count"].to_numpy()
            for span in slice_by_size(
                pc.binary_length(words).to_numpy() + 1, _GRAMS_PER_BATCH
            ):
                yield pack(predictors.count_spellings(words[span], word_counts[span]))

    def pack(counts: Counts) -> pa.RecordBatch:
        return _pack_by_key(
            "part",
            _gram_partition_ids(counts.grams, num_partitions),
            **counts._asdict(),
        )

    def merge_counts(partition: pa.Table) -> pa.Table:
        grams, totals = Counts.total([_unpack_counts(partition)])
        counts = Counts(grams[totals > 0], totals[totals > 0])
        merged = pa.table(pack(counts))
        histogram = pa.array([np.bincount(_log_count_ranks(counts), minlength=1)])
        return merged.append_column("ranks", histogram[: len(merged)])

    schema = "part long, grams binary, uses binary"
    vocab_df = count_words(docs_df) if vocab_df is None else vocab_df
    partials_df = (
        docs_df.select("text")
        .mapInArrow(count_text_grams, schema)
        .union(vocab_df.mapInArrow(count_vocab_grams, schema))
    )
    return _group_by_partition(partials_df, num_partitions).applyInArrow(
        merge_counts, f"{schema}, ranks array<long>"
    )


def compute_frequent_gram_odds(counts_df: DataFrame, limit: int) -> DataFrame:
    """Return up to `limit` of the most frequent n-grams, using a histogram cutoff to avoid a sort.

    Each `gram` has its `count`, its log-odds (`odds`) and leave-one-out log-odds (`unseen_odds`).
    """
    histogram_df = counts_df.select(F.posexplode("ranks")).groupBy("pos").sum("col")
    cutoff_rank = -1
    for rank, num_grams in sorted(histogram_df.collect(), reverse=True):
        if (limit := limit - num_grams) < 0:
            cutoff_rank = rank
            break

    def select_frequent(batches: Batches) -> Batches:
        for batch in batches:
            for row in range(len(batch)):
                counts = _unpack_counts(batch.slice(row, 1))
                is_frequent = _log_count_ranks(counts) > cutoff_rank
                columns = {
                    "gram": counts.grams[is_frequent],
                    "count": counts.uses[is_frequent],
                }
                yield pa.record_batch(
                    columns | _compute_log_odds(columns["gram"], counts)
                )

    schema = "gram long, count long, odds long, unseen_odds long"
    return counts_df.select("grams", "uses").mapInArrow(select_frequent, schema)


def find_rare_grams(
    blocks: GroupedData,
    predictors: Predictors,
    known_odds: Broadcast[KnownOdds],
    num_partitions: int,
) -> DataFrame:
    """Return the distinct `grams` missing from the broadcast lookup, per `block` and `part`."""

    def build_requests(docs: pa.Table) -> pa.Table:
        release_free_memory()
        rare_grams = []
        for script in map(
            Script.of,
            iter_word_blocks(docs["text"].combine_chunks(), MODEL_BLOCK_BYTES),
        ):
            for span in script.spans():
                for result in known_odds.value.find(predictors, script, span, "odds"):
                    rare_grams.append(result.grams)
        grams = _distinct_grams(rare_grams)
        requests = pa.table(
            _pack_by_key(
                "part", _gram_partition_ids(grams, num_partitions), grams=grams
            )
        )
        return requests.append_column(
            "block", pa.repeat(docs["block"][0], len(requests))
        )

    return blocks.applyInArrow(build_requests, "part long, grams binary, block long")


def lookup_rare_gram_odds(
    requests_df: DataFrame, counts_df: DataFrame, num_partitions: int
) -> DataFrame:
    """Look up packed `odds` and `unseen_odds` for each row returned by `find_rare_grams`."""

    def lookup_partition(key: tuple, requests: pa.Table, counts: pa.Table) -> pa.Table:
        grams, inverse = np.unique(
            _unpack_int64(requests["grams"]), return_inverse=True
        )
        odds = {
            name: values[inverse]
            for name, values in _compute_log_odds(grams, _unpack_counts(counts)).items()
        }
        sizes = pc.binary_length(requests["grams"]).to_numpy() // grams.itemsize
        responses = pa.table(
            _pack_by_key("block", requests["block"].to_numpy().repeat(sizes), **odds)
        )
        return responses.append_column("part", pa.repeat(key[0], len(responses)))

    cogrouped = _group_by_partition(requests_df, num_partitions).cogroup(
        counts_df.drop("ranks").groupBy("part")
    )
    return cogrouped.applyInArrow(
        lookup_partition, "block long, odds binary, unseen_odds binary, part long"
    )


def iter_block_log_odds(
    scripts: Sequence[Script],
    predictors: Predictors,
    known_odds: KnownOdds,
    responses: pa.Table,
    column: str,
) -> Iterator[np.ndarray]:
    """Yield the log-odds in `column` for each script. `scripts` must cover one complete block.

    N-grams are generated one span at a time, and frequent ones are resolved immediately. Misses are
    filled from `responses` once all of the block's rare n-grams, and so their order, are known.
    """

    def lookup_frequent(script: Script) -> tuple[np.ndarray, list]:
        odds = np.empty((len(predictors), len(script.data)), np.int64)
        misses = []
        for span in script.spans():
            indices, grams = [], []
            for result in known_odds.find(predictors, script, span, column):
                odds[result.predictor, span] = result.odds
                indices.append(
                    result.gaps + (result.predictor * len(script.data) + span.start)
                )
                grams.append(result.grams)
            indices = np.concatenate(indices)
            # Each missing entry temporarily stores its n-gram's index in `rare_grams`.
            rare_grams, inverse = np.unique(np.concatenate(grams), return_inverse=True)
            odds.put(indices, inverse)
            misses.append((indices.astype(np.min_scalar_type(-odds.size)), rare_grams))
        return odds, misses

    pending = list(map(lookup_frequent, scripts))
    requested_grams = _distinct_grams(
        [rare_grams for _, misses in pending for _, rare_grams in misses]
    )
    rare_odds = _unpack_int64(responses.sort_by("part")[column])
    if len(requested_grams) != len(rare_odds):
        raise RuntimeError(
            "The documents changed between two readings; store them first"
        )

    def fill_misses(odds: np.ndarray, misses: list) -> np.ndarray:
        for indices, rare_grams in misses:
            odds.put(
                indices,
                rare_odds[np.searchsorted(requested_grams, rare_grams)][
                    odds.take(indices)
                ],
            )
        return unpack_log_odds(odds)

    return (fill_misses(*pending.pop(0)) for _ in scripts)


def repartition_by_key(rows: DataFrame, key: str, num_groups: int) -> DataFrame:
    """Repartition by a key with `num_groups` distinct values, targeting a few groups per task."""
    return rows.repartition(partition_count_for_groups(rows, num_groups), key)


def partition_count_for_groups(rows: DataFrame, num_groups: int) -> int:
    """Return the partition count that `repartition_by_key` uses for `num_groups` groups."""
    return max(get_shuffle_partitions(rows), num_groups // _GROUPS_PER_TASK)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _count_block(words: pa.ListArray, predictors: Predictors) -> tuple[Counts, Counts]:
    """Count a block's windows, and the long n-grams that cannot be derived from the vocabulary.

    Vocabulary counts omit end markers and treat each text's first word as if it followed a space.
    Those first-word counts are cancelled here with negative counts.
    """
    script = Script.of(words)
    first_words = pc.list_slice(words, 0, 1)
    *order_predictors, word_predictor = predictors.long
    long_counts = [
        predictors.count_long(predictor, script) for predictor in order_predictors
    ]
    long_counts.append(predictors.count_long(word_predictor, Script.of(first_words)))
    if len(flattened := first_words.flatten()):
        long_counts.append(
            predictors.count_spellings(flattened, np.full(len(flattened), -1))
        )
    return predictors.count_windows(script), Counts.total(long_counts)


def _hash_to_slots(grams: np.ndarray, level: int, size: int) -> np.ndarray:
    """Hash n-grams to slots with a different multiplier per level. `size` is a power of two."""
    hashes = grams.view(np.uint64) * np.uint64(
        pow(0x9E3779B97F4A7C15, level + 1, 1 << 64)
    )
    hashes >>= 65 - size.bit_length()
    return hashes.view(np.int64)


def _build_hash_tables(keys: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """Build a multi-level hash table. On collision, the earlier key overflows to the next level.

    Each slot stores the key next to its values, so one memory access fetches them all. Levels
    shrink in size, but the last ones are kept sparse to limit the number of levels.
    """
    rows = np.column_stack([keys, *values])
    tables = []
    min_capacity = len(keys) // 32 + 1
    while len(rows) or not tables:
        size = 2 << (max(len(rows), min_capacity) - 1).bit_length()
        table = np.full((size, rows.shape[1]), _MISSING_SENTINEL)
        slots = _hash_to_slots(rows[:, 0], len(tables), size)
        _view_as_records(table)[slots] = _view_as_records(rows)
        rows = rows[table[slots, 0] != rows[:, 0]]
        tables.append(table)
    return tables


def _find(keys: np.ndarray, tables: list[np.ndarray], level: int = 0) -> np.ndarray:
    """Return a (key, *values) row for each key, filled with `_MISSING_SENTINEL` if not found."""
    if level == len(tables) or not len(keys):
        return np.full((len(keys), tables[0].shape[1]), _MISSING_SENTINEL)
    table = tables[level]
    rows = table.take(_hash_to_slots(keys, level, len(table)), axis=0, mode="clip")
    misses = np.flatnonzero(rows[:, 0] != keys)
    collisions = misses[rows[:, 1][misses] != _MISSING_SENTINEL]
    _view_as_records(rows).put(
        collisions, _view_as_records(_find(keys[collisions], tables, level + 1))
    )
    return rows


def _lookup_byte_odds(
    keys: np.ndarray, tables: list[np.ndarray], target_bytes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-odds for each byte's key and the indices of misses. Padding gets zeros."""
    rows = _find(keys, tables)
    misses = np.flatnonzero(rows[:, 1] == _MISSING_SENTINEL)
    is_text = non_padding_mask(target_bytes[misses])
    rows[misses[~is_text]] = 0
    return rows[:, 1:].T, misses[is_text]


def _view_as_records(rows: np.ndarray) -> np.ndarray:
    """View each row as a single opaque record, which NumPy copies much faster."""
    return rows.view(f"V{rows.itemsize * rows.shape[1]}")[:, 0]


def _distinct_grams(gram_arrays: Sequence[np.ndarray]) -> np.ndarray:
    grams = np.concatenate(gram_arrays)
    grams.sort()
    return grams[differs_from_previous(grams)]


def _gram_partition_ids(grams: np.ndarray, num_partitions: int) -> np.ndarray:
    """Return each n-gram's range partition ID. N-grams with the same context share a partition."""
    return (grams >> 32) * num_partitions >> 32


def _group_by_partition(rows: DataFrame, num_partitions: int) -> GroupedData:
    return repartition_by_key(rows, "part", num_partitions).groupBy("part")


def _unpack_counts(rows: pa.Table | pa.RecordBatch) -> Counts:
    return Counts(_unpack_int64(rows["grams"]), _unpack_int64(rows["uses"]))


def _log_count_ranks(counts: Counts) -> np.ndarray:
    """Bucket each n-gram's count on a log scale starting at 0."""
    return (_RANKS_PER_DOUBLING * np.log2(counts.uses)).astype(np.int64)


def _compute_log_odds(grams: np.ndarray, counts: Counts) -> dict[str, np.ndarray]:
    return {
        "odds": counts.log_odds(grams),
        "unseen_odds": counts.log_odds(grams, left_out=1),
    }


def _pack_by_key(key: str, keys: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Return one row per run of equal keys, with each column's 64-bit values packed as binary."""
    starts = np.flatnonzero(differs_from_previous(keys))
    offsets = pa.py_buffer(8 * np.append(starts, len(keys)))
    packed = {key: keys[starts]}
    for name, values in columns.items():
        buffers = [None, offsets, pa.py_buffer(values)]
        packed[name] = pa.Array.from_buffers(
            pa.large_binary(), len(starts), buffers
        ).cast("binary")
    return pa.record_batch(packed)


def _unpack_int64(packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), np.int64)

"""Bit-level context-mixing text model with hashed contexts and gated weights learned online.

Each predictor looks up one context (the last few bytes, or the current word prefix) in a count
table to get the log-odds of the next bit. A mixer computes their weighted sum, with weights gated
by position in the word and in the byte, and an adaptive probability map (APM) corrects the result.
The mixer and APM take a gradient step on the coding cost after every chunk of text. See Mahoney,
"Adaptive weighing of context models for lossless data compression" (2005).

Counts are additive, so Spark aggregates them over the whole corpus. The adaptive state is reset
for each document, so a score does not depend on neighbouring documents or on partitioning.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyloom.llm.arrays import (
    differs_from_previous,
    flatten_text_bytes,
    sizes_to_offsets,
    concat_ranges,
    splitmix64_hash,
)

# Words never contain whitespace, so these characters are safe as end and padding markers.
_END, _PADDING = b"\n", b"\t"
_HISTORY_BYTES = 8
# Up to this order, a context and its predictor index fit losslessly in a key.
_MAX_SHORT_ORDER = 6
_KEY_MULTIPLIER = 0x9E3779B97F4A7C15
_CHUNK_BYTES = 256
_CHUNKS_PER_BATCH = 16
_CACHE_BLOCK_BYTES = 1 << 16
_NUM_GATES = 8
_MAP_CELLS = 32
_PRIOR_COUNT = np.float32(0.3)
# Stored as arrays because NumPy would convert a scalar on each of the mixer's many small calls.
_ODDS_UNIT, _MIDDLE_CELL, _ONE = map(np.array, np.float32([1 / 12, _MAP_CELLS / 2, 1]))
_MIXER_RATE = np.array(0.002 * _ODDS_UNIT)
_MAP_RATE = np.array(np.float32(0.01), np.float64)
_UPDATE_LIMITS = tuple(map(np.array, np.float32([-0.1, 0.1])))
_LOG_ODDS_LIMITS = tuple(map(np.array, np.float32([-15.9, 15.9])))

# +1 for a 0 bit and -1 for a 1 bit, so multiplying gives the log-odds against the observed bit.
_BIT_SIGNS = 1 - np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1
) * np.float32(2)
_BIT_SIGNS[ord(_PADDING)] = 0
_GATE_INDICES = np.arange(_NUM_GATES, dtype=np.uint8)[:, None, None]
# Each document has one APM per bit position.
_MAP_INDICES = np.arange(_CHUNKS_PER_BATCH * 8, dtype=np.int16).reshape(-1, 1, 8)
_MAP_OFFSETS = _MAP_INDICES.repeat(_CHUNK_BYTES, axis=1).ravel() * _MAP_CELLS


class Script(NamedTuple):
    """A block of documents encoded as model input, each padded to a whole number of chunks."""

    data: np.ndarray
    history: np.ndarray
    latest: np.ndarray
    depth: np.ndarray
    sizes: np.ndarray
    first_stretch: np.ndarray

    @classmethod
    def of(cls, words: pa.ListArray) -> "Script":
        """Encode word lists as bytes, with a space after each word and a final end marker."""
        joined = pc.binary_join(words.cast(pa.list_(pa.binary())), b" ").to_pylist()
        texts = [text + b" " + _END if text else _END for text in joined]
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        num_chunks = (sizes + _HISTORY_BYTES - 1) // _CHUNK_BYTES + 1
        padded = (
            text.ljust(n * _CHUNK_BYTES, _PADDING)
            for text, n in zip(texts, num_chunks.tolist())
        )
        return cls._after(_PADDING, padded, sizes, sizes_to_offsets(num_chunks)[:-1])

    @classmethod
    def of_vocabulary(cls, words: pa.Array) -> "Script":
        """Encode words as they appear mid-document: space-delimited, no end marker or padding."""
        encoded, offsets = flatten_text_bytes(
            pc.binary_join_element_wise(words.cast("binary"), b"", b" ")
        )
        return cls._after(b" ", [encoded], np.diff(offsets), np.empty(0, np.int64))

    @classmethod
    def _after(
        cls,
        fill_byte: bytes,
        segments: Iterable,
        sizes: np.ndarray,
        chunk_offsets: np.ndarray,
    ) -> "Script":
        buffer = b"".join([fill_byte * _HISTORY_BYTES, *segments])
        data = np.frombuffer(buffer, np.uint8, offset=_HISTORY_BYTES)
        windows = np.ndarray(len(data) + 1, "<u8", buffer, strides=(1,))
        word_offsets = _offsets_in_word(
            np.frombuffer(buffer, np.uint8, len(data), _HISTORY_BYTES - 1)
        )
        return cls(data, windows[:-1], windows[1:], word_offsets, sizes, chunk_offsets)

    def spans(self) -> Iterator[slice]:
        """Split the data into spans small enough to fit in the CPU cache."""
        starts = range(0, len(self.data), _CACHE_BLOCK_BYTES)
        return (slice(start, start + _CACHE_BLOCK_BYTES) for start in starts)

    def windows(self, order: int, span: slice = slice(None)) -> np.ndarray:
        """Pack each byte and the `order` (at most 6) before it into a little-endian integer."""
        windows = self.latest[span].copy()
        windows >>= 56 - 8 * order
        return windows.view(np.int64)


class Counts(NamedTuple):
    """Distinct n-gram keys in ascending order (`grams`) and their counts (`uses`)."""

    grams: np.ndarray
    uses: np.ndarray

    @classmethod
    def of(cls, grams: np.ndarray) -> "Counts":
        """Count the occurrences of each n-gram. Sorts `grams` in place."""
        grams.sort()
        starts = np.flatnonzero(differs_from_previous(grams))
        return cls(grams[starts], np.diff(starts, append=len(grams)))

    @classmethod
    def of_ascending(cls, grams: np.ndarray, counts: np.ndarray) -> "Counts":
        """Sum counts by n-gram. `grams` must already be sorted."""
        starts = np.flatnonzero(differs_from_previous(grams))
        return cls(
            grams[starts],
            np.diff(sizes_to_offsets(counts)[starts], append=counts.sum()),
        )

    @classmethod
    def total(cls, partial_counts: Iterable[tuple[np.ndarray, np.ndarray]]) -> "Counts":
        """Sum counts by n-gram across (grams, counts) pairs, which need not be sorted."""
        grams, counts = map(np.concatenate, zip(*partial_counts))
        sort_order = np.argsort(grams)
        grams = grams[sort_order]
        counts = counts[sort_order]
        return cls.of_ascending(grams, counts)

    def plus(self, other: "Counts") -> "Counts":
        """Return these counts merged with `other`, without re-sorting. `self` must not be empty."""
        indices = np.searchsorted(self.grams, other.grams)
        is_new = self.grams.take(indices, mode="clip") != other.grams
        counts = np.insert(self.uses, indices[is_new], 0)
        counts[indices + np.cumsum(is_new) - is_new] += other.uses
        return Counts(
            np.insert(self.grams, indices[is_new], other.grams[is_new]), counts
        )

    def log_odds(self, grams: np.ndarray, left_out: int = 0) -> np.ndarray:
        """Return the log-odds of a 1 at each bit of each n-gram's target byte, packed as int64.

        Excludes `left_out` occurrences of the n-gram itself. Unseen contexts have zero log-odds.
        """
        cum_counts = sizes_to_offsets(self.uses)
        odds = np.empty((len(grams), 8), np.int8)
        low = cum_counts[np.searchsorted(self.grams, grams & ~255)]
        high = cum_counts[np.searchsorted(self.grams, grams | 255, "right")]
        for i, bit in enumerate(reversed(range(8))):
            middle = cum_counts[np.searchsorted(self.grams, (grams >> bit | 1) << bit)]
            is_one = (grams >> bit & 1) == 1
            ones = np.maximum(high - middle - left_out * is_one, 0)
            zeros = np.maximum(middle - low - left_out * ~is_one, 0)
            log_ratio = (
                np.log((ones + _PRIOR_COUNT) / (zeros + _PRIOR_COUNT)) / _ODDS_UNIT
            )
            odds[:, i] = log_ratio.round().clip(-127, 127)
            low = np.where(is_one, middle, low)
            high = np.where(is_one, high, middle)
        return odds.view(np.int64).ravel()


@dataclass(frozen=True)
class Predictors:
    """One predictor per context length (in bytes) in `orders`, plus a word-prefix predictor."""

    orders: tuple[int, ...] = (2, 3, 5)

    def __post_init__(self) -> None:
        if not all(1 <= order <= _HISTORY_BYTES for order in self.orders):
            raise ValueError(f"orders must lie between 1 and {_HISTORY_BYTES}")

    def __len__(self) -> int:
        return len(self.orders) + 1

    @property
    def short(self) -> list[int]:
        """Indices of the predictors whose n-grams can all be derived from one byte window."""
        return [i for i, order in enumerate(self.orders) if order <= _MAX_SHORT_ORDER]

    @property
    def long(self) -> list[int]:
        """Indices of the remaining predictors. The last is the word-prefix predictor."""
        return [i for i in range(len(self)) if i not in self.short]

    @property
    def reach(self) -> int:
        """Number of context bytes in a window."""
        return max((self.orders[i] for i in self.short), default=0)

    def grams(self, script: Script) -> np.ndarray:
        """Return n-gram keys by (predictor, byte): a 56-bit context key, then the target byte."""
        grams = np.empty((len(self), len(script.data)), np.int64)
        for span in script.spans():
            grams[self.short, span] = self.short_grams(script.windows(self.reach, span))
            for predictor in self.long:
                grams[predictor, span] = self.long_grams(predictor, script, span)
        return grams

    def short_grams(self, windows: np.ndarray) -> np.ndarray:
        """Return the n-gram keys for `windows`, one row per short predictor."""
        grams = np.empty((len(self.short), len(windows)), np.int64)
        for row, predictor in enumerate(self.short):
            order = self.orders[predictor]
            grams[row] = _encode_short_grams(
                predictor, order, windows >> 8 * (self.reach - order)
            )
        return grams

    def long_grams(self, predictor: int, script: Script, span: slice) -> np.ndarray:
        """Return a long predictor's n-gram keys for one span of bytes."""
        order = [*self.orders, None][predictor]
        contexts = _encode_contexts(
            order, script.history[span].copy(), script.depth[span]
        )
        return _hash_long_grams(predictor, contexts, script.data[span])

    def windows_in(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the n-grams that encode a full window, and the decoded windows."""
        predictor = self.orders.index(self.reach)
        keys = grams.view(np.uint64) & ~np.uint64(255)
        contexts = (
            keys * pow(_KEY_MULTIPLIER, -1, 1 << 64) >> 8
            ^ predictor << 8 * _MAX_SHORT_ORDER
        )
        indices = np.flatnonzero(contexts >> 8 * self.reach == 0)
        return (
            indices,
            contexts[indices].view(np.int64) | (grams[indices] & 255) << 8 * self.reach,
        )

    def count(self, script: Script) -> Counts:
        """Count the n-grams in a block of documents."""
        long_counts = [self.count_long(predictor, script) for predictor in self.long]
        return Counts.total(
            [*long_counts, *self.short_tallies(self.count_windows(script))]
        )

    def count_windows(self, script: Script) -> Counts:
        """Count the byte windows in a block of documents."""
        return Counts.of(script.windows(self.reach))

    def short_tallies(
        self, window_counts: Counts
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Roll up window counts into an unsorted (grams, counts) pair per short predictor.

        Sorted windows stay sorted when their oldest bytes are dropped, so one sort is enough.
        """
        is_text = non_padding_mask(window_counts.grams >> 8 * self.reach)
        current_order = self.reach
        windows = window_counts.grams[is_text]
        counts = window_counts.uses[is_text]
        for order, predictor in sorted(
            ((self.orders[i], i) for i in self.short), reverse=True
        ):
            if order < current_order:
                windows, counts = Counts.of_ascending(
                    windows >> 8 * (current_order - order), counts
                )
                current_order = order
            yield _encode_short_grams(predictor, order, windows), counts

    def count_long(self, predictor: int, script: Script) -> Counts:
        """Count one long predictor's n-grams in a block of documents."""
        grams = np.empty(len(script.data), np.int64)
        for span in script.spans():
            grams[span] = self.long_grams(predictor, script, span)
        grams, counts = Counts.of(grams)
        return Counts(grams[non_padding_mask(grams)], counts[non_padding_mask(grams)])

    def count_spellings(self, words: pa.Array, word_counts: np.ndarray) -> Counts:
        """Count word-prefix n-grams from word counts, assuming each word follows a space."""
        script = Script.of_vocabulary(words)
        grams = self.long_grams(self.long[-1], script, slice(None))
        return Counts.total([(grams, word_counts.repeat(script.sizes))])

    def evidence(
        self, script: Script, odds_fn: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Return the log-odds of a 1 by (predictor, chunk, byte, bit), looked up with `odds_fn`."""
        return unpack_log_odds(
            odds_fn(self.grams(script).ravel()).reshape(len(self), -1)
        )


def non_padding_mask(grams: np.ndarray) -> np.ndarray:
    """Return a mask of the n-grams whose target byte is not padding."""
    return grams.astype(np.uint8) != ord(_PADDING)


def unpack_log_odds(odds: np.ndarray) -> np.ndarray:
    """Unpack log-odds from shape (predictor, byte) to (predictor, chunk, byte, bit)."""
    return odds.view(np.int8).reshape(len(odds), -1, _CHUNK_BYTES, 8)


@dataclass(frozen=True)
class Mixer:
    """Initial model state for each document: gated `weights` and APM `corrections`."""

    weights: np.ndarray
    corrections: np.ndarray

    @classmethod
    def untrained(cls, num_predictors: int) -> "Mixer":
        """Create a mixer that weights all predictors equally."""
        weights = np.full(
            (num_predictors, _NUM_GATES, 8), 1 / num_predictors, np.float32
        )
        return cls(weights, np.zeros((8, _MAP_CELLS), np.float32))

    def read(self, script: Script, log_odds: np.ndarray) -> tuple[np.ndarray, "Mixer"]:
        """Return each document's coding cost in bits, and the mean final state across documents."""
        costs = np.zeros(len(script.sizes))

        def accumulate_costs(indices: np.ndarray, inv_probs: np.ndarray) -> None:
            costs[indices] += (
                np.log2(inv_probs, out=inv_probs).reshape(len(indices), -1).sum(axis=1)
            )

        trained_mixer = self.learn(script, log_odds, accumulate_costs)
        # Padding has a zero sign, so each of its bits added one bit of cost. Subtract that.
        return costs - 8 * (-script.sizes % _CHUNK_BYTES), trained_mixer

    def learn(
        self, script: Script, log_odds: np.ndarray, callback: Callable | None = None
    ) -> "Mixer":
        """Train on each document independently and return the mean final state.

        After each batch of chunks, `callback` receives the document indices and the inverse
        probability of each bit.
        """
        num_docs = len(script.sizes)
        weights = np.repeat(self.weights[None], num_docs, axis=0)
        corrections = np.repeat(self.corrections[None], num_docs, axis=0)
        # Sort by descending length so the unfinished documents always form a contiguous prefix.
        doc_order = np.argsort(-script.sizes)
        for doc_slice, batch in _iter_chunk_batches(script, log_odds, doc_order):
            inv_probs = _predict_and_update(
                *batch, weights[doc_slice], corrections[doc_slice].ravel()
            )
            if callback:
                callback(doc_order[doc_slice], inv_probs)
        return Mixer(weights.mean(axis=0), corrections.mean(axis=0))


def _offsets_in_word(prev_bytes: np.ndarray) -> np.ndarray:
    """Return each byte's offset within its word, capped at 255, given the byte before each."""
    offsets = ((prev_bytes != ord(" ")) & (prev_bytes != ord(_PADDING))).view(np.uint8)
    for stride in (1, 2, 4, 8):
        offsets[stride:] += offsets[:-stride] * (offsets[stride:] == stride).view(
            np.uint8
        )
    unresolved = np.flatnonzero(offsets == 16)
    for stride in (16, 32, 64, 128):
        offsets[unresolved] += np.minimum(offsets[unresolved - stride], 127)
        unresolved = unresolved[offsets[unresolved] == 2 * stride]
    return offsets


def _encode_contexts(
    order: int | None, history: np.ndarray, word_offsets: np.ndarray
) -> np.ndarray:
    """Encode the last `order` bytes in place, or the word prefix if `order` is None."""
    if order:
        history >>= 64 - 8 * order
        return history
    history >>= (56 - 8 * word_offsets) * (word_offsets < 7).view(np.uint8)
    history *= 0x94D049BB133111EB
    history += word_offsets
    return history


def _encode_short_grams(predictor: int, order: int, windows: np.ndarray) -> np.ndarray:
    """Encode a short predictor's n-gram keys. The odd multiplier makes the encoding invertible."""
    keys = ((windows & (1 << 8 * order) - 1) | predictor << 8 * _MAX_SHORT_ORDER).view(
        np.uint64
    )
    keys *= (_KEY_MULTIPLIER << 8) % (1 << 64)
    return keys.view(np.int64) | windows >> 8 * order


def _hash_long_grams(
    predictor: int, contexts: np.ndarray, target_bytes: np.ndarray
) -> np.ndarray:
    """Hash a long predictor's contexts in place and add the target bytes to form n-gram keys."""
    contexts += splitmix64_hash(np.array([predictor]))
    contexts *= 0x9E3779B97F4A7C15
    contexts ^= contexts >> 29
    contexts *= 0xBF58476D1CE4E5B9
    contexts &= ~np.uint64(255)
    contexts |= target_bytes
    return contexts.view(np.int64)


def _iter_chunk_batches(
    script: Script, log_odds: np.ndarray, doc_order: np.ndarray
) -> Iterator[tuple]:
    """Yield slices of `doc_order` with the mixer inputs for those documents' next chunks.

    Gates and bit signs do not depend on mixer state, so they are precomputed for several small
    batches at once.
    """
    num_predictors, num_chunks = log_odds.shape[:2]
    sizes = script.sizes[doc_order]
    num_active = np.searchsorted(-sizes, -np.arange(0, sizes[0], _CHUNK_BYTES))
    doc_indices = concat_ranges(np.zeros_like(num_active), num_active)
    chunk_ids = script.first_stretch[doc_order][doc_indices] + np.arange(
        len(num_active)
    ).repeat(num_active)
    batch_slots = doc_indices % _CHUNKS_PER_BATCH
    row_indices = chunk_ids[:, None] + num_chunks * np.arange(num_predictors)
    log_odds = log_odds.reshape(-1, _CHUNK_BYTES, 8)
    data = script.data.reshape(-1, _CHUNK_BYTES).take(chunk_ids, axis=0)
    gates = script.depth.reshape(-1, _CHUNK_BYTES).take(chunk_ids, axis=0)
    np.minimum(gates, np.full_like(gates, _NUM_GATES - 1), out=gates)
    weight_indices = gates + (batch_slots[:, None] * _NUM_GATES).astype(np.uint8)

    cache_start = cache_stop = 0
    for start, stop in pairwise(
        [*np.flatnonzero(batch_slots == 0).tolist(), len(batch_slots)]
    ):
        if stop > cache_stop:
            cache_start = start
            cache_stop = start + _CHUNKS_PER_BATCH
            gate_masks = (
                (gates[cache_start:cache_stop] == _GATE_INDICES)
                .view(np.uint8)
                .astype(np.float32)
            )
            gate_masks = gate_masks.swapaxes(0, 1)[:, None]
            signs = _BIT_SIGNS.take(data[cache_start:cache_stop], axis=0, mode="clip")
        inputs = log_odds.take(row_indices[start:stop], axis=0).astype(np.float32)
        cache_slice = slice(start - cache_start, stop - cache_start)
        first_doc = doc_indices.item(start)
        batch = (
            inputs,
            weight_indices[start:stop],
            gate_masks[cache_slice],
            signs[cache_slice].ravel(),
        )
        yield slice(first_doc, first_doc + stop - start), batch


def _predict_and_update(
    inputs: np.ndarray,
    weight_indices: np.ndarray,
    gate_masks: np.ndarray,
    signs: np.ndarray,
    weights: np.ndarray,
    corrections: np.ndarray,
) -> np.ndarray:
    """Predict one chunk per document in a batch, updating weights and corrections in place.

    Returns the inverse of the probability predicted for each observed bit.
    """
    num_docs, num_predictors = weights.shape[:2]
    scaled = (weights * _ODDS_UNIT).swapaxes(0, 1).reshape(num_predictors, -1, 8)
    logits = np.einsum(
        "pdbi,dpbi->dbi", scaled.take(weight_indices, axis=1, mode="clip"), inputs
    ).ravel()
    logits.clip(*_LOG_ODDS_LIMITS, logits)

    cells = (logits + _MIDDLE_CELL).astype(np.int16)
    cells += _MAP_OFFSETS[: len(cells)]
    cells = cells.astype(np.intp)
    logits += corrections.take(cells, mode="clip")

    logits *= signs
    inv_probs = np.exp(logits, out=logits)
    inv_probs += _ONE
    errors = signs / inv_probs
    errors -= signs

    inputs *= errors.reshape(num_docs, 1, _CHUNK_BYTES, 8)
    weight_updates = _MIXER_RATE * (gate_masks @ inputs)
    correction_updates = _MAP_RATE * np.bincount(cells, errors, corrections.size)
    weights += weight_updates.clip(*_UPDATE_LIMITS)
    corrections += correction_updates.clip(*_UPDATE_LIMITS)
    return inv_probs

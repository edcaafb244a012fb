"""Small NumPy and Arrow helpers for the code that runs inside tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into consecutive slices of total size `limit` at most, or of a single item."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        allowed = ends[start] - sizes[start] + limit
        stop = max(start + 1, int(np.searchsorted(ends, allowed, "right")))
        yield slice(start, stop)
        start = stop


def iter_text_blocks(texts: pa.Array, block_bytes: int) -> Iterator[pa.Array]:
    """The texts in order, in blocks that bound a task's working memory. Null becomes empty."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    for part in slice_by_size(sizes, block_bytes):
        yield texts[part].fill_null("")


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the offsets that bound each text. Null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def split_words(texts: pa.Array) -> pa.ListArray:
    """The words of each text: what lies between ASCII white space."""
    trimmed = pc.ascii_trim_whitespace(texts)
    nonblank = pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    words = pc.ascii_split_whitespace(nonblank)
    return pa.ListArray.from_arrays(words.offsets, words.values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of several consecutive stretches starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The ranges from each start with its size, end to end."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def differs_from_previous(values: np.ndarray) -> np.ndarray:
    """Mark the first element of each stretch of equal values."""
    first = np.ones(len(values), bool)
    first[1:] = values[1:] != values[:-1]
    return first


def release_free_memory() -> None:
    """Hand freed memory back to the system. NumPy and Arrow cannot reuse what the other keeps."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def splitmix64_hash(values: np.ndarray) -> np.ndarray:
    """Well-mixed 64-bit hashes of integers, by the SplitMix64 finalizer."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)

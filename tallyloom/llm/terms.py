"""Tokenize a block of texts into hashed terms: alphanumeric sequences or symbol sequences."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyloom.llm.arrays import (
    differs_from_previous,
    flatten_text_bytes,
    concat_ranges,
    splitmix64_hash,
)

BLOCK_BYTES = 1 << 20

_SPACE, _SYMBOL, _WORD = range(3)
_BYTE_KINDS = np.full(256, _WORD, np.uint8)
_BYTE_KINDS[: ord(" ") + 1] = _SPACE
_BYTE_KINDS[list(string.punctuation.encode())] = _SYMBOL
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Terms(NamedTuple):
    """Parallel arrays of each term's source row, hash, size in bytes and kind, in text order.

    `starts` holds the byte offsets of the terms in the concatenated texts.
    """

    rows: np.ndarray
    hashes: np.ndarray
    sizes: np.ndarray
    is_word: np.ndarray
    starts: np.ndarray


def split_terms(texts: pa.Array) -> Terms:
    """Split texts into terms, lowercasing ASCII letters and treating non-ASCII bytes as letters."""
    data, offsets = flatten_text_bytes(texts)
    kinds = _BYTE_KINDS.take(data)
    is_boundary = np.append(differs_from_previous(kinds), True)
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    term_indices = np.flatnonzero(kinds[bounds[:-1]] != _SPACE)
    starts = bounds[term_indices]
    sizes = bounds[term_indices + 1] - starts
    rows = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets)))
    hashes = _hash_spans(data.tobytes().lower(), starts, sizes)
    return Terms(rows, hashes, sizes, kinds[starts] == _WORD, starts)


def split_stems(texts: pa.Array, terms: Terms, stem_size: int) -> Terms:
    """Return the first `stem_size` bytes of each word as terms, skipping shorter words."""
    word_indices = np.flatnonzero(terms.is_word & (terms.sizes >= stem_size))
    starts = terms.starts[word_indices]
    lengths = np.full(len(word_indices), stem_size)
    hashes = _hash_spans(
        flatten_text_bytes(texts)[0].tobytes().lower(), starts, lengths
    )
    return Terms(
        terms.rows[word_indices], hashes, lengths, terms.is_word[word_indices], starts
    )


def _hash_spans(data: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash variable-length byte spans in 8-byte chunks."""
    windows = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    sums = windows[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    long_spans = np.flatnonzero(sizes > 8)
    extra_chunk_counts = (sizes[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, extra_chunk_counts)
    offsets = 8 * concat_ranges(np.ones_like(extra_chunk_counts), extra_chunk_counts)
    chunks = (
        windows[starts[span_ids] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(sizes[span_ids] - offsets, 8)]
    )
    np.add.at(sums, span_ids, splitmix64_hash(chunks ^ splitmix64_hash(offsets)))
    return splitmix64_hash(sums)

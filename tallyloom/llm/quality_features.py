"""Extract the content and page feature views used by the document quality classifier."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.llm.arrays import flatten_text_bytes, sizes_to_offsets, iter_text_blocks
from tallyloom.llm.terms import BLOCK_BYTES, Terms, split_stems, split_terms

_SOURCE_SLOTS, _LANG_SLOTS, _MEASURES = 32, 8, 9
NUM_PAGE_FEATURES = _MEASURES + _SOURCE_SLOTS + _LANG_SLOTS

# Sentinel id for any term that repeats the previous term.
_REPEATED_TERM_ID = 0
_DOMINANT_COUNT, _DOMINANT_SHARE = 3, 0.03
_STEM_BYTES = 5


def extract_feature_views() -> Column:
    """Build a struct of `terms`, `stems` and `page` from the `text`, `source` and `lang` columns.

    `terms` holds the sorted hashes of the text's distinct terms, plus a second id for each
    high-frequency term. `stems` holds the hashes of word prefixes, which group rare forms of a
    word. `page` is independent of vocabulary: it holds the size and layout of the text and the
    hashed source and language. A null source or language is treated as its own category, and null
    text as empty.
    """

    @F.arrow_udf("terms array<int>, stems array<int>, page array<float>")
    def extract_views(texts: pa.Array, sources: pa.Array, langs: pa.Array) -> pa.Array:
        terms, stems, layouts = zip(
            *map(_extract_block_features, iter_text_blocks(texts, BLOCK_BYTES))
        )
        categorical = [
            _hash_encode(sources, _SOURCE_SLOTS),
            _hash_encode(langs, _LANG_SLOTS),
        ]
        page = np.hstack([np.vstack(layouts), *categorical]).astype(np.float32)
        pages = pa.ListArray.from_arrays(
            np.arange(len(page) + 1) * NUM_PAGE_FEATURES, page.ravel()
        )
        fields = [pa.concat_arrays(terms), pa.concat_arrays(stems), pages]
        return pa.StructArray.from_arrays(fields, ["terms", "stems", "page"])

    return extract_views(F.col("text"), F.hash("source"), F.hash("lang"))


def _hash_encode(hashes: pa.Array, num_slots: int) -> np.ndarray:
    """Feature-hash each value into two slots to reduce collisions."""
    first, second = np.divmod(hashes.to_numpy(), num_slots)
    return np.eye(num_slots)[first % num_slots] + np.eye(num_slots)[second]


def _extract_block_features(
    texts: pa.Array,
) -> tuple[pa.ListArray, pa.ListArray, np.ndarray]:
    terms = split_terms(texts)
    keys = terms.rows << 32 | (terms.hashes >> 34 << 1).astype(np.int64)
    repeat_rows = terms.rows[1:][keys[1:] == keys[:-1]]
    keys, counts = np.unique(
        np.append(keys, repeat_rows << 32 | _REPEATED_TERM_ID), return_counts=True
    )
    rows = keys >> 32
    frequencies = counts / np.bincount(terms.rows, minlength=len(texts))[rows]
    dominant = keys[(counts >= _DOMINANT_COUNT) & (frequencies >= _DOMINANT_SHARE)] | 1
    keys = np.insert(keys, np.searchsorted(keys, dominant), dominant)
    layout = _layout_features(
        texts, terms, np.bincount(rows, counts * (counts - 1.0), len(texts))
    )
    return (
        _keys_to_id_lists(keys, len(texts)),
        _keys_to_id_lists(_stem_keys(texts, terms), len(texts)),
        layout,
    )


def _stem_keys(texts: pa.Array, terms: Terms) -> np.ndarray:
    """Return keys for each stem's first three occurrences in a text, since one may be noise.

    Stem ids are negative, so they never collide with term ids.
    """
    stems = split_stems(texts, terms, _STEM_BYTES)
    keys = stems.rows << 32 | 1 << 31 | (stems.hashes >> 35 << 2).astype(np.int64)
    keys, counts = np.unique(keys, return_counts=True)
    return np.sort(np.concatenate([keys[counts > index] | index for index in range(3)]))


def _keys_to_id_lists(keys: np.ndarray, num_texts: int) -> pa.ListArray:
    """Unpack sorted keys (row index in the high 32 bits, id in the low) into per-text id lists."""
    sizes = np.bincount(keys >> 32, minlength=num_texts)
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes), keys.astype(np.int32))


def _layout_features(
    texts: pa.Array, terms: Terms, equal_pairs: np.ndarray
) -> np.ndarray:
    """Compute layout features per text, scaled so that junk and prose differ by a few units."""
    data, offsets = flatten_text_bytes(texts)

    def count_bytes(first: str, last: str) -> np.ndarray:
        positions = np.flatnonzero(
            data - np.uint8(ord(first)) <= ord(last) - ord(first)
        )
        return np.diff(np.searchsorted(positions, offsets))

    def sum_by_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(terms.rows, values, len(texts))

    size = np.diff(offsets)
    words = sum_by_text(terms.is_word)
    symbols = sum_by_text(~terms.is_word)
    word_bytes = sum_by_text(terms.sizes * terms.is_word)
    punctuation = count_bytes(",", ".")
    # Smooth the denominators so that very short texts do not produce extreme ratios.
    ratios = [
        count_bytes("A", "Z") / (size + 20),
        count_bytes("0", "9") / (size + 20),
        punctuation / (size + 20),
        (sum_by_text(terms.sizes) - word_bytes - punctuation) / (size + 20),
        np.maximum(symbols - punctuation, 0) / (words + symbols + 5),
        equal_pairs / (words + symbols + 5) ** 2,
    ]
    sizes = [size, size / (count_bytes("\n", "\n") + 1), word_bytes / (words + 1)]
    return np.column_stack([*np.log1p(sizes), *10 * np.sqrt(ratios)])

"""Convert texts to token ids with a `tokenizers` vocabulary, encoding each distinct word once."""

import os
from collections.abc import Iterator
from functools import cached_property
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tallyloom.llm.arrays import flatten_text_bytes, iter_text_blocks

TOKEN_ID_DTYPE = np.dtype("<u4")

_BLOCK_BYTES = 4 << 20
_WORD_CACHE_SIZE = 680_000
_WORDS_PER_CALL = 256
_PROBE_TEXT = " It's 12 o'clock, Señor.\n\n\tWait...  e.g. (a,b) 中文 x.\r\n"


class TextEncoder:
    """Encodes texts as token ids without adding special tokens.

    A tokenizer that discards whitespace and splits letters from punctuation encodes words
    independently of context, so its ids are cached per word. Other tokenizers receive full texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text in order. A null text yields an empty array."""
        for block in iter_text_blocks(texts, _BLOCK_BYTES):
            if self._words_stand_alone:
                yield from self._by_word(block)
            else:
                yield from self._whole(block.to_pylist())

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _words_stand_alone(self) -> bool:
        return np.array_equal(
            self._whole([_PROBE_TEXT])[0], self._by_word(pa.array([_PROBE_TEXT]))[0]
        )

    def _whole(self, texts: list[str]) -> list[np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(encoding.ids, TOKEN_ID_DTYPE) for encoding in encodings]

    def _by_word(self, texts: pa.Array) -> list[np.ndarray]:
        words, text_starts = _split_words_and_punctuation(texts)
        dict_array = words.dictionary_encode()
        distinct_words = dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded = list(map(self._known.get, distinct_words))
        cache_misses = [index for index, ids in enumerate(encoded) if ids is None]
        self._make_room(len(cache_misses))
        for indices in batched(cache_misses, _WORDS_PER_CALL):
            for index, ids in zip(
                indices, self._encode_words([distinct_words[i] for i in indices])
            ):
                encoded[index] = self._known[distinct_words[index]] = ids
        data, offsets = flatten_text_bytes(
            pa.array(encoded, pa.large_binary()).take(dict_array.indices)
        )
        return np.split(
            data.view(TOKEN_ID_DTYPE),
            offsets[text_starts[1:-1]] // TOKEN_ID_DTYPE.itemsize,
        )

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Encode words as one delimited string, which is much faster than encoding each separately."""
        delimited = b" ~ ".join([*words, b""]).decode(errors="replace")
        ids, delimiter_ids = self._whole([delimited, "~"])
        ends = np.flatnonzero(ids == delimiter_ids) if len(delimiter_ids) == 1 else []
        if len(ends) != len(words):
            ids_per_word = self._whole(
                [word.decode(errors="replace") for word in words]
            )
            return [ids.tobytes() for ids in ids_per_word]
        data = ids.tobytes()
        bounds = (np.append(-1, ends) * TOKEN_ID_DTYPE.itemsize).tolist()
        return [
            data[prev_end + TOKEN_ID_DTYPE.itemsize : end]
            for prev_end, end in pairwise(bounds)
        ]

    def _make_room(self, num_new_words: int) -> None:
        """Evict cache entries in LIFO order, since common words tend to be cached early."""
        while self._known and len(self._known) + num_new_words > _WORD_CACHE_SIZE:
            self._known.popitem()


def _split_words_and_punctuation(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words and the index of each text's first word.

    Texts are split on whitespace and before a period or comma that follows a letter.
    """
    data, offsets = flatten_text_bytes(texts)
    is_non_space = (data != 32) & (data - np.uint8(9) > 4)
    is_letter = (data | 32) - np.uint8(ord("a")) < 26
    is_period_or_comma = (data == ord(".")) | (data == ord(","))
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[1:-1] = ~is_non_space[:-1] | (is_letter[:-1] & is_period_or_comma[1:])
    is_word_start[offsets] = True
    is_word_start = is_word_start[:-1] & is_non_space
    word_bytes = data[is_non_space]
    bounds = np.append(np.flatnonzero(is_word_start[is_non_space]), len(word_bytes))
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(word_bytes)]
    words = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)
    return words, np.searchsorted(np.flatnonzero(is_word_start), offsets)

"""Tests that packed sequences round-trip exactly to the tokenizer's token IDs."""

import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallyloom.llm.packing import (
    MIXED_CLASS,
    HarmonicPacker,
    pack_documents,
    explode_pieces,
)
from tallyloom.llm.tokenizing import TOKEN_ID_DTYPE, TextEncoder
from tests.llm.corpora import documents, make_edge_case_rows, with_conflicting_columns
from tests.support import collect_tuples


def get_tokenizer_path(name="word_bpe_49k.json"):
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def encode_full_texts(texts, tokenizer_path):
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_full_text_encoding(name):
    rng = random.Random(9)
    fragments = [
        *"aBsΣİß中😀1.,,.'!<| \n\t\x0b\x1c\x85\xa0́ \0",
        "'s",
        "'ll",
        "<|endoftext|>",
    ]
    texts = [
        None,
        *["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3_000)],
        "",
    ]
    encoder = TextEncoder(Path(get_tokenizer_path(name)).read_text(encoding="utf-8"))
    for batch in (texts, texts[::-1], [None], ["x~y ~ new~"]):
        encoded = [ids.tolist() for ids in encoder.encode(pa.array(batch, pa.string()))]
        assert encoded == encode_full_texts(batch, get_tokenizer_path(name))


@pytest.mark.parametrize(
    ("slack", "most_padding"), [(0, 0.003), (0.03, 0.01), (1, 0.25)]
)
def test_sequence_of_size_class_j_contains_j_pieces_of_that_class(slack, most_padding):
    lengths = np.random.default_rng(1).lognormal(6.3, 1.1, 3_000).astype(int)
    docs = [
        (doc_id, np.full(length, 7, TOKEN_ID_DTYPE))
        for doc_id, length in enumerate(lengths)
    ]
    sequences = list(HarmonicPacker(slack=slack).pack(docs))
    assert {sequence["size_class"] for sequence in sequences} == set(range(13))
    for sequence in sequences:
        if (size_class := sequence["size_class"]) != MIXED_CLASS:
            assert [2_048 // piece[2] for piece in sequence["pieces"]] == [
                size_class
            ] * size_class
    assert sum(sequence["n_tokens"] for sequence in sequences) == (lengths + 1).sum()
    assert 1 - (lengths + 1).sum() / (2_048 * len(sequences)) < most_padding


@pytest.mark.parametrize(
    ("ids", "stored"), [([7, 7, 7], [7, 7, 7, 1]), ([7, 7], [7, 7, 1, 0, 0, 0, 0, 0])]
)
def test_sequences_are_padded_unless_length_is_power_of_two(ids, stored):
    (sequence,) = HarmonicPacker(capacity=8, classes=2).pack(
        [(1, np.array(ids, TOKEN_ID_DTYPE))]
    )
    assert np.frombuffer(sequence["input_ids"], TOKEN_ID_DTYPE).tolist() == stored


def test_sample_documents_round_trip(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").repartition(3)
    pieces = explode_pieces(pack_documents(docs, get_tokenizer_path())).collect()
    restored = defaultdict(list)
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == len(restored[piece.doc_id])
        restored[piece.doc_id] += np.frombuffer(piece.ids, TOKEN_ID_DTYPE).tolist()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        assert piece.doc_tokens == len(restored[piece.doc_id])
        sequence_lengths[piece.sequence_id] += piece.length
    doc_ids, texts = zip(*collect_tuples(docs.select("doc_id", "text")))
    encoded = zip(doc_ids, encode_full_texts(texts, get_tokenizer_path()))
    assert restored == {doc_id: [*ids, 1] for doc_id, ids in encoded}
    assert max(
        sequence_lengths.values()
    ) == 2_048 and sequence_lengths.total() > 0.98 * 2_048 * len(sequence_lengths)


def test_packs_all_edge_case_rows(spark):
    sequences = pack_documents(
        with_conflicting_columns(documents(spark, make_edge_case_rows())),
        get_tokenizer_path(),
    )
    packed = Counter(
        (piece.doc_id, position, token)
        for piece in explode_pieces(sequences).collect()
        for position, token in enumerate(
            np.frombuffer(piece.ids, TOKEN_ID_DTYPE).tolist(), piece.start
        )
    )
    doc_ids, texts = zip(*make_edge_case_rows())
    encoded = zip(doc_ids, encode_full_texts(texts, get_tokenizer_path()))
    assert packed == Counter(
        (i, *token) for i, ids in encoded for token in enumerate([*ids, 1])
    )


def test_empty_input_returns_no_sequences(spark):
    assert pack_documents(documents(spark, []), get_tokenizer_path()).count() == 0

"""Pack tokenized documents into training sequences using Harmonic bin packing.

A piece longer than capacity / (j + 1) and at most capacity / j belongs to size class j, and a
sequence of class j holds exactly j such pieces. Pieces are never compared with each other, so each
task packs its own partition with one open bin per class and no shuffle is needed. See Lee and Lee,
"A simple on-line bin-packing algorithm" (1985).

Documents may be split, which removes most of the padding: a piece that underfills its slot is split
so that its head fits the next class exactly, and pieces too small for any class are concatenated.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyloom.llm.arrays import Batches
from tallyloom.llm.corpus import limit_arrow_batches, share
from tallyloom.llm.tokenizing import TOKEN_ID_DTYPE, TextEncoder

MIXED_CLASS = 0

_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_SEQUENCE_SCHEMA = pa.schema(
    {
        "size_class": pa.int32(),
        "n_tokens": pa.int64(),
        "input_ids": pa.binary(),
        "pieces": pa.list_(pa.struct([(name, pa.int64()) for name in _PIECE_FIELDS])),
    }
)
_TOKENS_PER_BATCH = 1 << 20


class Piece(NamedTuple):
    """A contiguous span of a document's token ids, beginning at offset `start`."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split into the first `length` tokens and the remainder, which may be empty."""
        doc_id, doc_tokens, start, ids = self
        return (
            Piece(doc_id, doc_tokens, start, ids[:length]),
            Piece(doc_id, doc_tokens, start + length, ids[length:]),
        )


@dataclass(frozen=True)
class HarmonicPacker:
    """Pack documents into sequences of `capacity` tokens using `classes` size classes.

    `slack` is the fraction of its slot that a piece may leave unused. At 1, documents are split
    only when they exceed the capacity or overflow a mixed bin; at 0, there is almost no padding.
    """

    capacity: int = 2_048
    classes: int = 12
    slack: float = 0.03
    end_id: int = 1
    pad_id: int = 0

    def __post_init__(self) -> None:
        if not 1 <= self.classes <= self.capacity:
            raise ValueError("classes must lie between 1 and the capacity")

    def pack(self, docs: Iterable[tuple[int | None, np.ndarray]]) -> Iterator[dict]:
        """Yield packed sequences from a stream of (doc_id, token ids) pairs."""
        open_bins = {size_class: [] for size_class in range(1, self.classes + 1)}
        mixed_bin: list[Piece] = []
        eos = np.array([self.end_id], TOKEN_ID_DTYPE)
        for doc_id, ids in docs:
            for piece in self._cut(
                Piece(doc_id, len(ids) + 1, 0, np.concatenate([ids, eos]))
            ):
                size_class = self.capacity // len(piece.ids)
                if size_class > self.classes:
                    yield from self._pour(piece, mixed_bin)
                    continue
                open_bins[size_class].append(piece)
                if len(open_bins[size_class]) == size_class:
                    yield self._close(open_bins[size_class], size_class)
        for partial_bin in open_bins.values():
            for piece in partial_bin:
                yield from self._pour(piece, mixed_bin)
        if mixed_bin:
            yield self._close(mixed_bin, MIXED_CLASS)

    def _cut(self, remainder: Piece) -> Iterator[Piece]:
        while length := len(remainder.ids):
            size_class = self.capacity // length
            if size_class > self.classes or (
                size_class
                and length >= (1 - self.slack) * (self.capacity // size_class)
            ):
                yield remainder
                return
            piece, remainder = remainder.cut(self.capacity // (size_class + 1))
            yield piece

    def _pour(self, remainder: Piece, mixed_bin: list[Piece]) -> Iterator[dict]:
        while len(remainder.ids):
            free_capacity = self.capacity - sum(len(piece.ids) for piece in mixed_bin)
            piece, remainder = remainder.cut(free_capacity)
            mixed_bin.append(piece)
            if len(piece.ids) == free_capacity:
                yield self._close(mixed_bin, MIXED_CLASS)

    def _close(self, pieces: list[Piece], size_class: int) -> dict:
        """Build a sequence from a bin's pieces and clear the bin."""
        ids = np.full(self.capacity, self.pad_id, TOKEN_ID_DTYPE)
        layout, n_tokens = [], 0
        for piece in pieces:
            ids[n_tokens : n_tokens + len(piece.ids)] = piece.ids
            layout.append(
                (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, n_tokens)
            )
            n_tokens += len(piece.ids)
        pieces.clear()
        padded = ids[:n_tokens] if n_tokens.bit_count() == 1 else ids
        return dict(
            zip(
                _SEQUENCE_SCHEMA.names, (size_class, n_tokens, padded.tobytes(), layout)
            )
        )


def pack_documents(
    docs: DataFrame, tokenizer_file: str, packer: HarmonicPacker = HarmonicPacker()
) -> DataFrame:
    """Tokenize and pack documents, returning one row per sequence.

    The output columns are `sequence_id`, `size_class`, `n_tokens`, `input_ids` and `pieces`.

    Each document is encoded as the token ids of its `text` followed by the packer's `end_id`, so
    null or empty text yields only that id. `input_ids` holds little-endian 32-bit ids, padded to
    capacity unless the token count is a power of two. Each piece records its `doc_id`, `start` in
    the document, `length`, `doc_tokens` and `offset` in the sequence. Sequence ids are unique but
    not consecutive. `tokenizer_file` is read on the driver, so executors do not need a copy.

    Every row is packed, including duplicates and rows with a null id. Other columns are ignored,
    and empty input produces empty output. The result depends on partitioning but not on row order,
    so task retries are deterministic. Each task leaves one partially filled sequence.
    """
    limit_arrow_batches(docs.sparkSession)
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    # Workers reuse a broadcast across tasks, which preserves the encoder's word cache.
    encoder_bc = share(docs.sparkSession, TextEncoder(definition))

    def pack_partition(batches: Batches) -> Batches:
        encoded = (
            doc
            for batch in batches
            for doc in zip(
                batch["doc_id"].to_pylist(), encoder_bc.value.encode(batch["text"])
            )
        )
        for sequences in batched(
            packer.pack(encoded), _TOKENS_PER_BATCH // packer.capacity + 1
        ):
            yield pa.RecordBatch.from_pylist(sequences, _SEQUENCE_SCHEMA)

    sorted_docs = docs.select("doc_id", "text").sortWithinPartitions("doc_id", "text")
    sequences = sorted_docs.mapInArrow(
        pack_partition, from_arrow_schema(_SEQUENCE_SCHEMA)
    )
    return sequences.select(F.monotonically_increasing_id().alias("sequence_id"), "*")


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode `pack_documents` output into one row per piece, with its position and token `ids`."""
    pieces = sequences.select(
        "sequence_id", "size_class", "input_ids", F.inline("pieces")
    )
    byte_offset, n_bytes = (
        F.col(name).cast("int") * TOKEN_ID_DTYPE.itemsize
        for name in ("offset", "length")
    )
    return pieces.withColumn(
        "ids", F.substring("input_ids", byte_offset + 1, n_bytes)
    ).select(
        "doc_id",
        "start",
        "length",
        "ids",
        "doc_tokens",
        "sequence_id",
        "offset",
        "size_class",
    )

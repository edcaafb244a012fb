"""Sparse suffix array for exact detection of all fixed-length duplicate substrings.

Every window of `length` bytes has an anchor (minimizer): the start of its k-gram with the smallest
hash. Equal windows have their anchors at the same offset, and about twenty adjacent windows share
one. Only suffixes starting at anchors are therefore sorted, each truncated at the end of its last
window and followed by its left context (the bytes its windows cover before the anchor). Two
windows are equal if and only if their suffixes share a long enough prefix and their left contexts
match. Hashes are used only for anchor selection and partitioning, never to determine a match.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tallyloom.llm.arrays import (
    differs_from_previous,
    flatten_text_bytes,
    splitmix64_hash,
)
from tallyloom.llm.suffix_runs import Run, as_sort_keys, subset_lcp_array, lcp_array

# How a record is partitioned: by anchor, by its single window, or arbitrarily if a known duplicate.
BY_ANCHOR, BY_WINDOW, SETTLED = range(3)

MAX_LENGTH = 4_096

_ANCHOR_BYTES = 12
# Text is scanned in chunks so that positions fit in the low 16 bits of a 32-bit key.
_CHUNK_SIZE = 1 << 16
_SIGN_BIT = np.uint64(1 << 63)


class AnchoredSuffixes:
    """Build, partition and compare suffix records for windows of `length` bytes.

    A record is a row of bytes that sorts by text and then by document id.
    """

    def __init__(self, length: int) -> None:
        if not 2 <= length <= MAX_LENGTH:
            raise ValueError(f"length must lie between 2 and {MAX_LENGTH}")
        self.length = length
        self.anchor = min(_ANCHOR_BYTES, length // 2)
        self.reach = length - self.anchor
        self.text_width = length + self.reach
        self._fields = np.dtype(
            [
                ("after", "u1", (length,)),
                ("before", "u1", (self.reach,)),
                ("n_after", ">u2"),
                ("n_before", ">u2"),
                ("doc", ">u8"),
                ("variant", ">i4"),
                ("position", ">u4"),
                # Byte distance to the last consecutive repeat of this record, as in periodic text.
                ("echo", ">u4"),
                ("route", "u1"),
            ]
        )
        self.width = self._fields.itemsize
        self._context_width = self._fields.fields["doc"][1]

    def records_per_byte(self) -> float:
        """Return the expected number of anchors per byte of text."""
        return 2 / (self.reach + 2)

    def record_hashes(self, docs: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Yield arrays with one row per record: its anchor hash and a hash of its full text."""
        for records in self.records(docs, crowded=np.empty(0)):
            widths = self.anchor, self._context_width
            yield np.column_stack([_hash_rows(records[:, :width]) for width in widths])

    def records(
        self, docs: pa.RecordBatch, crowded: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the records for a batch of (`doc`, `variant`, `text`) in chunks of bounded size.

        `crowded` is a sorted array of hot anchor hashes. These anchors would cause partition skew,
        so each of their windows becomes a separate record.
        """
        data, offsets = flatten_text_bytes(docs["text"])
        padded = np.pad(data, (self.reach, self.length))
        contexts = sliding_window_view(padded, self.text_width)
        doc_ids = docs["doc"].to_numpy().view(np.uint64) ^ _SIGN_BIT
        variants = docs["variant"].to_numpy()
        after_masks = np.tri(self.length + 1, self.length, -1, np.uint8) * 255
        before_masks = np.tri(self.reach + 1, self.reach, -1, np.uint8)[:, ::-1] * 255
        for rows, anchors, first_start, last_start in self._anchors(data, offsets):
            fields = np.zeros(len(rows), self._fields)
            text = contexts[anchors]
            n_after = last_start + self.length - anchors
            n_before = anchors - first_start
            fields["after"] = text[:, self.reach :] & after_masks.take(n_after, axis=0)
            fields["before"] = text[:, : self.reach] & before_masks.take(
                n_before, axis=0
            )
            fields["n_after"], fields["n_before"] = n_after, n_before
            fields["doc"], fields["variant"] = doc_ids[rows], variants[rows]
            fields["position"], fields["route"] = anchors - offsets[rows], BY_ANCHOR
            records = self._fold_echoes(self._as_bytes(fields), rows, anchors)
            yield self._split_crowded(records, crowded) if len(crowded) else records

    def settle_copies(self, run: Run) -> Run:
        """Deduplicate records and mark those whose full text also occurs with a lower document id.

        Marked records are known duplicates and are not needed to detect others, so copies of a
        common passage can be spread across partitions to avoid skew.
        """
        if (run.lcp == self.width).any():
            run = run.select(np.flatnonzero(run.lcp < self.width))
        fields = self._as_fields(run.strings)
        group_starts = run.lcp < self._context_width
        doc_ids = fields["doc"].astype(np.uint64)
        fields["route"][
            doc_ids > doc_ids[group_starts][np.cumsum(group_starts) - 1]
        ] = SETTLED
        return run

    def route_hashes(self, records: np.ndarray) -> np.ndarray:
        """Return partition hashes that co-locate non-`SETTLED` records that may share a window."""
        hashes = _hash_rows(records[:, : self.anchor])
        routes = self._as_fields(records)["route"].copy()
        location_columns = slice(self._context_width, None)
        for route, columns in (
            (BY_WINDOW, slice(self.length)),
            (SETTLED, location_columns),
        ):
            rows = np.flatnonzero(routes == route)
            hashes[rows] = _hash_rows(records[rows, columns])
        return hashes

    def repeated_spans(self, run: Run) -> pa.Table:
        """Return (`doc`, `variant`, `start`, `end`) for windows also in a lower-id document."""
        fields = self._as_fields(run.strings)
        # Each window in a record is identified by the offset from its start to the anchor.
        min_offset = self.length - fields["n_after"].astype(np.int64)
        max_offset = fields["n_before"].astype(np.int64)
        unresolved = np.flatnonzero(fields["route"] != SETTLED)
        min_offset[unresolved], max_offset[unresolved] = self._repeated_windows(
            run, unresolved, min_offset[unresolved], max_offset[unresolved]
        )
        rows = np.flatnonzero(min_offset <= max_offset)
        matches = self._as_fields(run.strings.take(rows, axis=0))
        position = matches["position"].astype(np.int64)
        return pa.table(
            {
                "doc": (matches["doc"].astype(np.uint64) ^ _SIGN_BIT).view(np.int64),
                "variant": matches["variant"].astype(np.int32),
                "start": (position - max_offset[rows]).astype(np.int32),
                "end": (
                    position - min_offset[rows] + self.length + matches["echo"]
                ).astype(np.int32),
            }
        )

    def _repeated_windows(
        self, run: Run, rows: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each record's first and last duplicate window offset within [`low`, `high`]."""
        fields = self._as_fields(run.strings)
        lcp = subset_lcp_array(run.lcp, rows)
        first = np.full(len(rows), self.length)
        last = np.full(len(rows), -1)
        # A duplicate window's suffix and left context must each match a neighbour in sort order.
        low = np.maximum(low, self.length - _max_lcp_per_string(lcp))
        candidates = np.flatnonzero(low <= high)
        reversed_left = np.ascontiguousarray(fields["before"][rows[candidates], ::-1])
        left_order = np.argsort(as_sort_keys(reversed_left))
        left_lcp = lcp_array(reversed_left[left_order])
        left_order = candidates[left_order]
        high[left_order] = np.minimum(high[left_order], _max_lcp_per_string(left_lcp))
        remaining = np.flatnonzero(low[left_order] <= high[left_order])
        left_lcp = subset_lcp_array(left_lcp, remaining)
        left_rank = np.argsort(left_order[remaining])
        candidates = left_order[remaining][left_rank]

        lcp = subset_lcp_array(lcp, candidates)
        low = low[candidates]
        high = high[candidates]
        doc_ids = fields["doc"][rows[candidates]].astype(np.uint64)
        for offset in range(self.reach + 1):
            (active,) = ((low <= offset) & (offset <= high)).nonzero()
            suffix_group = np.cumsum(lcp < self.length - offset)[active]
            left_group = np.cumsum(left_lcp < offset)[left_rank[active]]
            windows, window_ids = np.unique(
                suffix_group * (len(candidates) + 1) + left_group, return_inverse=True
            )
            min_doc_ids = np.full(len(windows), ~np.uint64(0))
            np.minimum.at(min_doc_ids, window_ids, doc_ids[active])
            duplicates = candidates[active[doc_ids[active] > min_doc_ids[window_ids]]]
            first[duplicates], last[duplicates] = (
                np.minimum(first[duplicates], offset),
                offset,
            )
        return first, last

    def _anchors(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield arrays of each anchor's text row, position, and first and last window start."""
        boundaries = np.sort(np.concatenate([offsets, offsets - self.length + 1]))
        for start in range(
            0, len(data) - self.length + 1, _CHUNK_SIZE - self.length + 1
        ):
            minimizers = self._choose(data[start : start + _CHUNK_SIZE])
            group_starts = differs_from_previous(minimizers)
            local_boundaries = boundaries[
                slice(*np.searchsorted(boundaries, [start, start + len(minimizers)]))
            ]
            group_starts[local_boundaries - start] = True
            first_start = np.flatnonzero(group_starts)
            last_start = np.append(first_start[1:], len(minimizers)) - 1 + start
            anchors = minimizers[first_start].astype(np.int64) + start
            first_start = first_start + start
            rows = np.searchsorted(offsets, first_start, "right") - 1
            in_bounds = last_start + self.length <= offsets[rows + 1]
            if in_bounds.any():
                yield rows[in_bounds], anchors[in_bounds], first_start[
                    in_bounds
                ], last_start[in_bounds]

    def _choose(self, chunk: np.ndarray) -> np.ndarray:
        """Find each window's leftmost minimum-hash position, doubling the span on each pass."""
        hashes, span = chunk.astype(np.uint32), 1
        while span < self.anchor:
            step = min(span, self.anchor - span)
            hashes = hashes[:-step] * np.uint32(0x2C1B3C6D + 2 * span) + hashes[step:]
            span += step
        hashes *= np.uint32(0x9E3779B1)
        keys = hashes & np.uint32(0xFFFF0000) | np.arange(len(hashes), dtype=np.uint32)
        span = 1
        while span <= self.reach:
            step = min(span, self.reach + 1 - span)
            keys = np.minimum(keys[:-step], keys[step:])
            span += step
        return keys.astype(np.uint16)

    def _fold_echoes(
        self, records: np.ndarray, rows: np.ndarray, anchors: np.ndarray
    ) -> np.ndarray:
        group_starts = (
            lcp_array(records) < self._context_width
        ) | differs_from_previous(rows)
        if group_starts.all():
            return records
        first = np.flatnonzero(group_starts)
        last = np.append(first[1:], len(group_starts)) - 1
        collapsed = records.take(first, axis=0)
        self._as_fields(collapsed)["echo"] = anchors[last] - anchors[first]
        return collapsed

    def _split_crowded(self, records: np.ndarray, crowded: np.ndarray) -> np.ndarray:
        hashes = _hash_rows(records[:, : self.anchor])
        is_hot = crowded.take(np.searchsorted(crowded, hashes), mode="clip") == hashes
        if not is_hot.any():
            return records
        hot_records = self._as_fields(records[is_hot])
        all_offsets = np.arange(self.reach + 1)
        n_before = hot_records["n_before"][:, None]
        n_after = hot_records["n_after"][:, None]
        rows, offsets = np.nonzero(
            (all_offsets <= n_before) & (all_offsets + n_after >= self.length)
        )
        windows = sliding_window_view(
            np.hstack([hot_records["before"], hot_records["after"]]), self.length, 1
        )
        exploded = hot_records[rows]
        exploded["after"], exploded["before"] = windows[rows, self.reach - offsets], 0
        exploded["n_after"], exploded["n_before"], exploded["route"] = (
            self.length,
            0,
            BY_WINDOW,
        )
        exploded["position"] = exploded["position"] - offsets
        return np.vstack([records[~is_hot], self._as_bytes(exploded)])

    def _as_fields(self, records: np.ndarray) -> np.ndarray:
        return records.reshape(-1).view(self._fields)

    def _as_bytes(self, fields: np.ndarray) -> np.ndarray:
        return fields.view(np.uint8).reshape(-1, self.width)


def _max_lcp_per_string(lcp: np.ndarray) -> np.ndarray:
    """Return each string's longest common prefix (LCP) length with any other in a sorted run."""
    return np.maximum(lcp, np.roll(lcp, -1))


def _hash_rows(rows: np.ndarray) -> np.ndarray:
    words = np.zeros((len(rows), -(-rows.shape[1] // 8) * 8), np.uint8)
    words[:, : rows.shape[1]] = rows
    hashes = np.zeros(len(rows), np.uint64)
    for word in words.view("<u8").T:
        hashes = splitmix64_hash(hashes ^ word)
    return hashes

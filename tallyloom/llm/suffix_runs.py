"""Front coding and LCP loser-tree merging for sorted runs of fixed-width byte strings.

Strings are the rows of a byte matrix. Each run carries its longest common prefix (LCP) array: the
number of leading bytes each string shares with its predecessor. See Bingmann, Sanders and Schimek,
"Communication-efficient string sorting" (2020).
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from tallyloom.llm.arrays import sizes_to_offsets

_EXHAUSTED = -1
_SAMPLES_PER_LANE = 32


class Run(NamedTuple):
    """Strings in ascending order, and their LCP array, which starts with 0."""

    strings: np.ndarray
    lcp: np.ndarray

    def select(self, indices: np.ndarray) -> "Run":
        """Return a run of the strings at `indices`, which must be ascending."""
        return Run(
            self.strings.take(indices, axis=0), subset_lcp_array(self.lcp, indices)
        )


def as_sort_keys(strings: np.ndarray) -> np.ndarray:
    """View each row as a single byte string that NumPy can sort and compare."""
    return np.ascontiguousarray(strings).view(f"S{strings.shape[1]}").ravel()


def common_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the row-wise common prefix lengths of two byte matrices."""
    differs = left != right
    first_mismatch = differs.argmax(axis=1)
    return np.where(
        (first_mismatch > 0) | differs[:, 0], first_mismatch, left.shape[1]
    ).astype(np.int16)


def lcp_array(sorted_strings: np.ndarray) -> np.ndarray:
    """Compute the LCP array of sorted strings."""
    lcp = np.zeros(len(sorted_strings), np.int16)
    lcp[1:] = common_prefix_lengths(sorted_strings[1:], sorted_strings[:-1])
    return lcp


def subset_lcp_array(lcp: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Compute the LCP array for a subset of a run's rows without reading the strings."""
    subset_lcp = np.zeros(len(indices), lcp.dtype)
    if len(indices) > 1:
        subset_lcp[1:] = np.minimum.reduceat(lcp[: indices[-1] + 1], indices[:-1] + 1)
    return subset_lcp


def encode_run(run: Run, text_width: int) -> bytes:
    """Compress a run for the shuffle.

    The first `text_width` bytes of each string are front-coded: only those after the common prefix
    are stored. The remaining bytes are numeric fields, which compress best in columnar order.
    """
    lcp = run.lcp.astype("<i2")
    lcp[:1] = 0
    tails = run.strings[:, :text_width][_tail_mask(lcp, text_width)]
    numeric_bytes = np.hstack(
        [lcp.view(np.uint8).reshape(-1, 2), run.strings[:, text_width:]]
    )
    header, body = (
        zstandard.compress(part.tobytes(), 1) for part in (numeric_bytes.T, tails)
    )
    return len(header).to_bytes(4) + header + body


def decode_runs(
    encoded: Sequence[bytes], text_width: int, width: int
) -> tuple[Run, np.ndarray]:
    """Decode and concatenate runs, returning them with their boundary offsets."""
    parts = [_decode_tails(memoryview(run), text_width, width) for run in encoded]
    strings, lcp = map(np.concatenate, zip(*parts))
    # Restore prefixes by forward-filling each column from the last string that stored that byte.
    target_rows = np.flatnonzero(lcp)
    for column in range(text_width):
        target_rows = target_rows[lcp[target_rows] > column]
        source_rows = np.maximum.accumulate(
            np.where(lcp[target_rows - 1] > column, 0, target_rows - 1)
        )
        strings[target_rows, column] = strings[source_rows, column]
    return Run(strings, lcp), sizes_to_offsets([len(part.lcp) for part in parts])


def merge_runs(runs: Run, bounds: np.ndarray) -> Run:
    """Merge the runs delimited by `bounds` into a single sorted run.

    The key range is partitioned into lanes, each with its own loser tree. All trees advance in
    lockstep so that NumPy can vectorize the work. Each node stores the loser of its comparison and
    the loser's LCP with the winner. Along the path of the last emitted string, all LCPs are relative
    to that string, so the longer LCP wins without reading the strings. When LCPs are equal, the
    strings are compared starting at that offset.
    """
    total = len(runs.lcp)
    if len(bounds) <= 2 or not total:
        return runs
    num_leaves = 1 << (len(bounds) - 2).bit_length()
    lane_bounds = _compute_lane_boundaries(
        runs.strings, bounds, lane_size=2 * max(num_leaves, _SAMPLES_PER_LANE)
    )
    sizes = np.diff(lane_bounds, axis=0).sum(axis=1)
    # Order lanes longest first so the active lanes are always a prefix of the array.
    lanes = np.argsort(-sizes)
    heads = lane_bounds[:-1][lanes]
    ends = lane_bounds[1:][lanes]
    output_offsets = sizes_to_offsets(sizes)[lanes]
    active_counts = np.searchsorted(-sizes[lanes], -np.arange(sizes.max()))

    next_lcp = np.append(runs.lcp[1:], np.int16(_EXHAUSTED))
    next_lcp[ends[ends > heads] - 1] = _EXHAUSTED
    leaf_by_row = np.repeat(np.arange(len(bounds) - 1) + num_leaves, np.diff(bounds))
    comparator = _LcpComparator(runs.strings)

    padding = ((0, 0), (0, num_leaves - heads.shape[1]))
    winner = np.pad(heads, padding).ravel()
    winner_lcp = (
        np.where(np.pad(ends > heads, padding), 0, _EXHAUSTED).astype(np.int16).ravel()
    )
    losers = np.zeros((len(lanes), num_leaves), np.int64)
    loser_lcps = np.zeros((len(lanes), num_leaves), np.int16)
    while (level_size := len(winner) // len(lanes) // 2) >= 1:
        winner, winner_lcp, loser, lcp = comparator.play(
            winner[::2], winner_lcp[::2], winner[1::2], winner_lcp[1::2]
        )
        losers[:, level_size : 2 * level_size] = loser.reshape(-1, level_size)
        loser_lcps[:, level_size : 2 * level_size] = lcp.reshape(-1, level_size)

    losers = losers.ravel()
    loser_lcps = loser_lcps.ravel()
    tree_offsets = np.arange(len(lanes)) * num_leaves
    order = np.empty(total, np.int64)
    merged_lcp = np.empty(total, np.int16)
    for step, num_active in enumerate(active_counts):
        winner = winner[:num_active]
        output_rows = output_offsets[:num_active] + step
        order[output_rows], merged_lcp[output_rows] = winner, winner_lcp[:num_active]
        leaf = leaf_by_row[winner]
        winner_lcp = next_lcp[winner]
        winner = winner + 1
        for height in range(1, num_leaves.bit_length()):
            node = tree_offsets[:num_active] + (leaf >> height)
            result = comparator.play(winner, winner_lcp, losers[node], loser_lcps[node])
            winner, winner_lcp, losers[node], loser_lcps[node] = result

    del comparator
    merged = runs.strings.take(order, axis=0)
    lane_starts = output_offsets[(output_offsets > 0) & (output_offsets < total)]
    merged_lcp[lane_starts] = common_prefix_lengths(
        merged[lane_starts], merged[lane_starts - 1]
    )
    return Run(merged, merged_lcp)


class _LcpComparator:
    """Compares pairs of strings using their known LCPs with the same smaller string."""

    def __init__(self, strings: np.ndarray) -> None:
        self._width = strings.shape[1]
        self._bytes = np.append(strings, np.zeros(2 * self._width, np.uint8))
        self._onward = sliding_window_view(self._bytes, self._width)

    def play(
        self,
        first: np.ndarray,
        first_lcp: np.ndarray,
        second: np.ndarray,
        second_lcp: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the winners, their known LCPs, the losers and each loser's LCP with its winner."""
        second_wins = second_lcp > first_lcp
        pair_lcp = np.minimum(first_lcp, second_lcp)
        (tied,) = ((first_lcp == second_lcp) & (pair_lcp != _EXHAUSTED)).nonzero()
        if len(tied):
            offset = pair_lcp[tied]
            left = first[tied] * self._width + offset
            right = second[tied] * self._width + offset
            extra_lcp = common_prefix_lengths(self._onward[left], self._onward[right])
            second_wins[tied] = (
                self._bytes[right + extra_lcp] < self._bytes[left + extra_lcp]
            )
            pair_lcp[tied] = np.minimum(offset + extra_lcp, self._width)
        winner = np.where(second_wins, second, first)
        return (
            winner,
            np.maximum(first_lcp, second_lcp),
            first + second - winner,
            pair_lcp,
        )


def _tail_mask(lcp: np.ndarray, text_width: int) -> np.ndarray:
    return (~np.tri(text_width + 1, text_width, -1, bool)).take(
        lcp, axis=0, mode="clip"
    )


def _decode_tails(encoded: memoryview, text_width: int, width: int) -> Run:
    """Decompress a run, leaving its common prefixes unfilled."""
    header_end = 4 + int.from_bytes(encoded[:4])
    header, tails = (
        np.frombuffer(zstandard.decompress(part), np.uint8)
        for part in (encoded[4:header_end], encoded[header_end:])
    )
    numeric_bytes = header.reshape(2 + width - text_width, -1).T
    lcp = np.ascontiguousarray(numeric_bytes[:, :2]).view("<i2").ravel()
    strings = np.empty((len(lcp), width), np.uint8)
    strings[:, text_width:] = numeric_bytes[:, 2:]
    strings[:, :text_width][_tail_mask(lcp, text_width)] = tails
    return Run(strings, lcp)


def _compute_lane_boundaries(
    strings: np.ndarray, bounds: np.ndarray, lane_size: int
) -> np.ndarray:
    """Return the start index of each (lane, run) pair, followed by a row of run end offsets."""
    keys = as_sort_keys(strings)
    sample = np.sort(keys[:: lane_size // _SAMPLES_PER_LANE])
    splitters = sample[_SAMPLES_PER_LANE::_SAMPLES_PER_LANE]
    split_points = [
        start + np.searchsorted(keys[start:end], splitters)
        for start, end in zip(bounds, bounds[1:])
    ]
    return np.vstack([bounds[:-1], np.transpose(split_points), bounds[1:]])

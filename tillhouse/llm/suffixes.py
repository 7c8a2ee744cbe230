"""NumPy routines for substring deduplication: anchors, suffix arrays and previous factors."""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillhouse.llm.words import chained, mix64

_STARTS_PER_CHUNK = 1 << 16
# The anchor never changes in periodic text, so its runs are split at roughly this interval.
_PERIODIC_STARTS = 512


def split_by_anchor(
    data: np.ndarray, offsets: np.ndarray, match_length: int, anchor_length: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Split texts into runs of consecutive suffixes that share an anchor.

    A suffix's anchor is the minimum hash of any ``anchor_length``-byte window in its first
    ``match_length`` bytes, so suffixes with the same prefix of that length share an anchor. Shorter
    suffixes are skipped. Yields arrays of each run's text index, first suffix offset, suffix count,
    anchor and number of anchor occurrences.
    """
    num_starts = len(data) - match_length + 1
    start_limits = offsets[1:] - match_length + 1
    boundaries = np.union1d(offsets, start_limits)
    for low in range(0, num_starts, _STARTS_PER_CHUNK):
        high = min(low + _STARTS_PER_CHUNK, num_starts)
        symbols = data[low : high + match_length - 1].astype(np.uint64)
        hashes = mix64(_sliding_reduce(symbols, anchor_length, chained))
        # Pack the index into the low bits so that each minimum also gives its position.
        index_bits = len(hashes).bit_length()
        packed = hashes >> index_bits << index_bits | np.arange(
            len(hashes), dtype=np.uint64
        )
        minimizers = _sliding_reduce(
            packed, match_length - anchor_length + 1, np.minimum
        )

        change_points = np.flatnonzero(minimizers[1:] != minimizers[:-1]) + low + 1
        chunk_boundaries = boundaries[
            np.searchsorted(boundaries, low) : np.searchsorted(boundaries, high)
        ]
        splits = np.unique(
            np.concatenate(([low, high], change_points, chunk_boundaries))
        )
        text_ids = np.searchsorted(offsets, splits[:-1], "right") - 1
        is_valid = splits[:-1] < start_limits[text_ids]
        text_ids = text_ids[is_valid]
        starts = splits[:-1][is_valid]
        counts = np.diff(splits)[is_valid]
        if not len(text_ids):
            continue
        anchors = hashes[minimizers[starts - low] & ((1 << index_bits) - 1)].view(
            np.int64
        )
        starts = starts - offsets[text_ids]

        run_keys = np.stack((text_ids, anchors, starts // _PERIODIC_STARTS))
        run_indices = np.flatnonzero(
            np.append(True, (run_keys[:, 1:] != run_keys[:, :-1]).any(axis=0))
        )
        occurrences = np.diff(run_indices, append=len(text_ids))
        yield text_ids[run_indices], starts[run_indices], np.add.reduceat(
            counts, run_indices
        ), anchors[run_indices], occurrences


def _sliding_reduce(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each window of ``width`` values by repeated doubling; the final halves may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def build_suffix_array(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes.

    Every suffix must have at least ``depth`` bytes. Returns the sort order and the length of each
    suffix's longest common prefix (LCP) with its predecessor, capped at ``depth``.
    """
    prefixes = sliding_window_view(data, depth)[starts]
    order = np.argsort(prefixes.view(f"V{depth}").ravel(), kind="stable")
    prefixes = prefixes[order]
    mismatches = np.ones((len(order), depth + 1), bool)
    np.not_equal(prefixes[1:], prefixes[:-1], out=mismatches[1:, :depth])
    return order, mismatches.argmax(axis=1)


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Return the length of each suffix's longest match at a smaller position, in suffix order.

    As Crochemore and Ilie (2008) show, that match is with the previous or next smaller position in
    suffix order. ``lcp`` holds each suffix's common prefix length with its predecessor. Factors
    shorter than ``min_length`` bytes are pruned and reported as 0.
    """
    previous_lengths = _match_with_previous_smaller(positions, lcp, min_length)
    next_lengths = _match_with_previous_smaller(
        positions[::-1], np.append(0, lcp[:0:-1]), min_length
    )
    return np.maximum(previous_lengths, next_lengths[::-1])


def _match_with_previous_smaller(positions, lcp, min_length: int) -> np.ndarray:
    """Find each suffix's LCP with the previous smaller position by vectorised pointer jumping."""
    pointers = np.arange(len(positions)) - 1
    match_lengths = lcp.copy()
    active = np.flatnonzero(match_lengths >= min_length)
    while len(active := active[positions[pointers[active]] > positions[active]]):
        skipped = pointers[active]
        match_lengths[active] = np.minimum(
            match_lengths[active], match_lengths[skipped]
        )
        pointers[active] = pointers[skipped]
        active = active[match_lengths[active] >= min_length]
    return np.where(match_lengths >= min_length, match_lengths, 0)

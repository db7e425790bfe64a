"""Co-locate identical text windows using minimizers (Roberts et al., 2004).

A window's anchor (minimizer) is the shorter, fixed-length substring with the smallest hash.
Identical windows have the same anchor at the same offset, and adjacent windows usually share an
anchor, so a text splits into a small number of runs of windows with one anchor each.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from liftwise.llm.batches import concat_ranges, find_run_starts

# Number of windows hashed per chunk, chosen so that the arrays fit in the CPU cache.
_WINDOWS_AT_ONCE = 1 << 15
_POSITION_MASK = np.uint64(2**20 - 1)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class AnchorRuns(NamedTuple):
    """Per-run arrays: text index, start offset, window count, anchor hash and occurrence count."""

    owners: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray
    places: np.ndarray


def _sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of `width` values by doubling; the last step may overlap."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span += step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed += right
    return mixed


def _find_anchor_changes(
    data: np.ndarray, length: int, anchor_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return the window offsets where the anchor position changes, and the new anchor hashes."""
    results = [np.empty((3, 0), np.int64)]
    for start in range(0, len(data) - length + 1, _WINDOWS_AT_ONCE):
        chunk = data[start : start + _WINDOWS_AT_ONCE + length - 1].astype(np.uint64)
        hashes = _sliding_reduce(chunk, anchor_bytes, _combine_hashes) * _MULTIPLIER
        packed = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        minimizers = _sliding_reduce(packed, length - anchor_bytes + 1, np.minimum)
        windows = find_run_starts(minimizers)
        offsets = (minimizers[windows] & _POSITION_MASK).view(np.int64)
        results.append(
            np.stack([start + windows, start + offsets, hashes[offsets].view(np.int64)])
        )
    windows, offsets, anchors = np.concatenate(results, axis=1)
    changes = find_run_starts(offsets)
    return windows[changes], anchors[changes]


def compute_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, length: int, anchor_bytes: int
) -> AnchorRuns:
    """Split the `length`-byte windows of concatenated texts into runs of up to `length` windows."""
    changes, anchors = _find_anchor_changes(data, length, anchor_bytes)
    splits = np.sort(np.concatenate([changes[find_run_starts(anchors)], offsets[:-1]]))
    text_ids = np.searchsorted(offsets[:-1], splits, side="right") - 1
    ends = np.minimum(
        np.append(splits[1:], len(data)), offsets[text_ids + 1] - length + 1
    )

    num_runs = np.maximum(-((splits - ends) // length), 0)
    starts = (
        np.repeat(splits, num_runs)
        + concat_ranges(np.zeros_like(num_runs), num_runs) * length
    )
    ends = np.minimum(np.repeat(ends, num_runs), starts + length)
    text_ids = np.repeat(text_ids, num_runs)
    anchor_idx = np.searchsorted(changes, starts, side="right") - 1
    occurrences = np.searchsorted(changes, ends) - anchor_idx
    return AnchorRuns(
        text_ids,
        starts - offsets[text_ids],
        ends - starts,
        anchors[anchor_idx],
        occurrences,
    )

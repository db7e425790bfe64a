"""Find repeated fixed-length substrings in a text block using the Burrows-Wheeler transform (BWT).

The longest common prefix (LCP) array is built with the breadth-first interval expansion of Beller,
Gog, Ohlebusch and Schnattinger (2013). It produces LCP values in increasing order, so it can stop
early at the target length.
"""

import numpy as np

from liftwise.llm.batches import concat_ranges, find_run_starts

# Two ranks and a position must fit in one signed 64-bit sort key.
MAX_SYMBOLS = 2**21 - 1


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. The text must end with a unique 0 sentinel."""
    size = len(symbols)
    if size > MAX_SYMBOLS:
        raise ValueError(f"a block may hold at most {MAX_SYMBOLS} symbols")
    index_bits = size.bit_length()
    symbol_bits = max(int(symbols.max()).bit_length(), 1)
    prefix_length = (63 - index_bits) // symbol_bits
    keys = np.zeros(size, np.int64)
    for shift in range(min(prefix_length, size)):
        keys <<= symbol_bits
        keys[: size - shift] |= symbols[shift:]

    suffix_array = np.empty(size, np.int32)
    rank = np.empty(size, np.int32)
    rows = suffixes = np.arange(size)
    while len(rows):
        packed = keys << index_bits | suffixes
        packed.sort()
        keys = packed >> index_bits
        suffixes = packed & (2**index_bits - 1)
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        ranks = np.maximum.accumulate(rows * is_boundary[:-1])
        suffix_array[rows], rank[suffixes] = suffixes, ranks
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        rows, suffixes = rows[tied], suffixes[tied]
        keys = ranks[tied] << index_bits | rank[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array


class _BackwardSearch:
    """Backward search that extends substrings to the left using a run-length encoded BWT."""

    def __init__(self, bwt: np.ndarray):
        size = len(bwt)
        self._last_to_first = np.empty(size, np.int32)
        self._last_to_first[np.argsort(bwt, kind="stable")] = np.arange(size)
        self._heads = find_run_starts(bwt)
        self._tails = np.append(self._heads[1:], size) - 1
        num_runs = len(self._heads)
        self._run_of = np.repeat(np.arange(num_runs), self._tails - self._heads + 1)
        runs_by_symbol = np.argsort(bwt[self._heads], kind="stable")
        symbol_starts = find_run_starts(bwt[self._heads[runs_by_symbol]])
        self._previous_alike, self._next_alike = np.empty((2, num_runs), np.int32)
        self._previous_alike[runs_by_symbol[1:]] = runs_by_symbol[:-1]
        self._next_alike[runs_by_symbol[:-1]] = runs_by_symbol[1:]
        self._previous_alike[runs_by_symbol[symbol_starts]] = -1
        self._next_alike[runs_by_symbol[symbol_starts - 1]] = num_runs

    def extend(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map disjoint suffix array intervals to the intervals of their one-symbol left extensions.

        Each symbol's first and last occurrences in an interval map to the bounds of a new interval.
        """
        first_run = self._run_of[low]
        last_run = self._run_of[high]
        counts = last_run - first_run + 1
        runs = concat_ranges(first_run, counts)
        interval_ids = np.repeat(np.arange(len(low)), counts)
        first_idx = np.flatnonzero(self._previous_alike[runs] < first_run[interval_ids])
        last_idx = np.flatnonzero(self._next_alike[runs] > last_run[interval_ids])
        lows = np.maximum(self._heads[runs[first_idx]], low[interval_ids[first_idx]])
        highs = np.minimum(self._tails[runs[last_idx]], high[interval_ids[last_idx]])
        return np.sort(self._last_to_first[lows]), np.sort(self._last_to_first[highs])


def build_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, capped at `max_lcp`.

    The row after the interval of a substring of length n + 1 has LCP n, unless a shorter substring
    has already set it. Only intervals that set a new LCP value are extended further.
    """
    size = len(bwt)
    search = _BackwardSearch(bwt)
    lcp = np.full(size + 1, max_lcp, np.int32)
    lcp[[0, size]] = 0
    low, high = np.array([0]), np.array([size - 1])
    for length in range(max_lcp):
        low, high = search.extend(low, high)
        active = np.flatnonzero(lcp[high + 1] == max_lcp)
        if not len(active):
            break
        low, high = low[active], high[active]
        lcp[high + 1] = length
    return lcp[:size]


def count_occurrences(
    data: np.ndarray, offsets: np.ndarray, text_weights: np.ndarray, length: int
) -> np.ndarray:
    """Count occurrences across all texts of the `length`-byte substring at each byte position.

    Text i is `data[offsets[i]:offsets[i + 1]]` and is counted `text_weights[i]` times. Positions
    with fewer than `length` bytes remaining in their text get a count of 0.
    """
    # Symbol 1 terminates a text and 0 terminates the block; observed bytes are numbered from 2.
    alphabet = (np.cumsum(np.bincount(data, minlength=256) > 0) + 1).astype(np.uint16)
    symbols = np.append(np.insert(alphabet[data], offsets[1:], 1), np.uint16(0))
    suffix_array = build_suffix_array(symbols)
    group_starts = np.flatnonzero(
        build_lcp_array(symbols[suffix_array - 1], length) < length
    )

    num_windows = np.maximum(np.diff(offsets) - length + 1, 0)
    weights = np.zeros(len(symbols), np.int64)
    weights[concat_ranges(offsets[:-1] + np.arange(len(num_windows)), num_windows)] = (
        np.repeat(text_weights, num_windows)
    )
    totals = np.add.reduceat(weights[suffix_array], group_starts)
    weights[suffix_array] = np.repeat(
        totals, np.diff(group_starts, append=len(suffix_array))
    )
    return weights[symbols > 1]

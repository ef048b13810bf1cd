"""A sparse suffix array that finds every repeated byte window.

Each window is represented by its anchor (minimizer): the suffix within it whose prefix has the
smallest hash. Equal windows select the same anchor and adjacent windows usually share one, so only
about one suffix in sixty has to be sorted. A *run* is an anchor plus the consecutive windows that
selected it. Its *core* is the substring common to all of them, initially the anchor's prefix.

Runs with different cores share no windows, and identical runs share all of them. Other cases are
resolved by repeatedly splitting runs in half, which lengthens each core up to a full window.
"""

from dataclasses import dataclass, replace

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from starloom.llm import arrays

_HASH_BASE = 0x9E3779B97F4A7C15
_RUNS_PER_BATCH = 2**15


def multikey_ranks(keys: np.ndarray) -> np.ndarray:
    """Rank each row of bytes by the number of rows that sort before it; ties share a rank.

    Uses Bentley and Sedgewick's multikey quicksort on eight bytes at a time, splitting all unsorted
    partitions in one step. Rows equal to the pivot advance to their next eight bytes.
    """
    n_rows = len(keys)
    words = np.pad(keys, ((0, 0), (0, -keys.shape[1] % 8))).view(">u8")
    ranks = np.zeros(n_rows, np.int64)
    pivots = np.empty(n_rows, np.uint64)
    rows = np.random.default_rng(0).permutation(n_rows)
    depth = np.zeros(n_rows, np.int64)
    while len(rows):
        partition = ranks[rows]
        word = words[rows, depth].astype(np.uint64)
        pivots[partition] = word
        is_less = word < pivots[partition]
        is_equal = word == pivots[partition]
        n_less = np.bincount(partition[is_less], minlength=n_rows)[partition]
        n_equal = np.bincount(partition[is_equal], minlength=n_rows)[partition]
        ranks[rows] = partition + np.where(
            is_less, 0, n_less + np.where(is_equal, 0, n_equal)
        )
        depth += is_equal
        is_unsorted = ~is_equal | ((n_equal > 1) & (depth < words.shape[1]))
        rows = rows[is_unsorted]
        depth = depth[is_unsorted]
    return ranks


def initial_anchor_span(window: int) -> int:
    """Return the maximum number of windows per anchor.

    This is a power of two chosen so that the core covers at least a third of the window.
    """
    return 1 << (max(2 * window // 3, 1).bit_length() - 1)


@dataclass(frozen=True)
class Runs:
    """A columnar batch of runs over the byte buffer ``data``.

    Run i has ``count[i]`` windows starting at ``start[i]``, and its core at ``core[i]``. Its
    windows start less than ``span`` bytes before the core. ``row[i]`` is its source row index.
    """

    data: np.ndarray
    window: int
    span: int
    row: np.ndarray
    start: np.ndarray
    count: np.ndarray
    core: np.ndarray

    def __len__(self) -> int:
        return len(self.row)

    def __getitem__(self, index: np.ndarray | slice) -> "Runs":
        columns = (self.row, self.start, self.count, self.core)
        return Runs(
            self.data, self.window, self.span, *(column[index] for column in columns)
        )

    @property
    def lengths(self) -> np.ndarray:
        return self.count + self.window - 1

    def cores(self) -> np.ndarray:
        return sliding_window_view(self.data, self.window - self.span + 1)[self.core]

    def contents(self) -> np.ndarray:
        """Return an exact equality key per run, from its layout and first and last windows."""
        windows = sliding_window_view(self.data, self.window)
        tail = windows[self.start + self.count - 1, self.window - self.span + 1 :]
        layout = np.column_stack([self.count, self.core - self.start]).astype(np.int32)
        return np.hstack([layout.view(np.uint8), windows[self.start], tail])

    def halves(self) -> "Runs":
        """Split into runs of half the span covering the same windows. No-op if the span is 1."""
        if self.span == 1:
            return self
        half_span = self.span // 2
        left_count = (self.core - half_span + 1 - self.start).clip(0, self.count)
        split_runs = replace(
            self,
            span=half_span,
            row=np.tile(self.row, 2),
            start=np.concatenate([self.start, self.start + left_count]),
            count=np.concatenate([left_count, self.count - left_count]),
            core=np.concatenate([self.core - half_span, self.core]),
        )
        return split_runs[split_runs.count > 0]


class AnchorFinder:
    """Splits texts into runs, caching the rolling hash powers between calls."""

    def __init__(self, window: int):
        self._window = window
        self._span = initial_anchor_span(window)
        self._powers = self._inverses = np.empty(0, np.uint64)

    def __call__(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[Runs, np.ndarray]:
        """Return runs covering every window of every text, and the hash of each run's core."""
        has_window = np.diff(offsets) >= self._window
        if not has_window.any():
            empty = np.empty(0, np.int64)
            return Runs(data, self._window, self._span, *[empty] * 4), empty
        hashes = self._core_hashes(data)
        minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while width < self._span:
            minima = np.minimum(minima[:-width], minima[width:])
            width = width * 2
        ends = offsets[1:] - self._window + 1
        boundaries = np.union1d(
            arrays.run_offsets(minima),
            np.append(offsets[:-1][has_window], ends[has_window]),
        )
        start = boundaries[:-1]
        row = np.searchsorted(offsets, start, "right") - 1
        core = (minima[start] & (2**32 - 1)).astype(np.int64)
        runs = Runs(
            data, self._window, self._span, row, start, np.diff(boundaries), core
        )
        runs = runs[start < ends[row]]
        return runs, hashes[runs.core].view(np.int64)

    def _core_hashes(self, data: np.ndarray) -> np.ndarray:
        if len(data) > len(self._powers):
            self._powers, self._inverses = (
                np.full(len(data), base, np.uint64).cumprod()
                for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
            )
        width = self._window - self._span + 1
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self._powers[: len(data)], out=sums[1:])
        return (
            (sums[width:] - sums[:-width])
            * self._inverses[: len(sums) - width]
            * _HASH_BASE
        )


def flag_periodic_runs(runs: Runs, hashes: np.ndarray) -> np.ndarray:
    """Flag runs that are identical to the previous two, as happens in periodic text.

    In such text every window may have its own anchor. Flagged runs are guaranteed repeats, and the
    two preceding runs represent them when matching against other text.
    """
    matches_prev = np.zeros(len(runs), bool)
    candidates = np.flatnonzero(hashes[1:] == hashes[:-1]) + 1
    for start in range(0, len(candidates), _RUNS_PER_BATCH):
        batch = candidates[start : start + _RUNS_PER_BATCH]
        matches_prev[batch] = (
            runs[batch].contents() == runs[batch - 1].contents()
        ).all(axis=1)
    return matches_prev & np.roll(matches_prev, 1)


def search_bucket(runs: Runs) -> tuple[list[Runs], Runs]:
    """Sort a bucket and return its runs of repeated windows and its boundary runs.

    Boundary runs are the distinct runs with the first or last core, which other buckets may share.
    """
    repeated, boundary = [], None
    while len(runs):
        core_rank = multikey_ranks(runs.cores())
        is_boundary = ((core_rank == 0) | (core_rank == core_rank.max())) & (
            boundary is None
        )
        is_candidate = (np.bincount(core_rank)[core_rank] > 1) | is_boundary
        runs = runs[is_candidate]
        core_rank = core_rank[is_candidate]
        is_boundary = is_boundary[is_candidate]
        if not len(runs):
            break
        content_rank = multikey_ranks(runs.contents())
        is_duplicate = np.bincount(content_rank)[content_rank] > 1
        repeated.append(runs[is_duplicate])
        unique_indices = np.unique(content_rank, return_index=True)[1]
        if boundary is None:
            boundary = runs[unique_indices[is_boundary[unique_indices]]]
        core_rank = core_rank[unique_indices]
        is_unresolved = ~is_duplicate[unique_indices]
        needs_split = (np.bincount(core_rank) > 1) & (
            np.bincount(core_rank, is_unresolved) > 0
        )
        runs = runs[unique_indices[needs_split[core_rank]]].halves()
    return repeated, runs if boundary is None else boundary


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = starts[1:] > ends[:-1]
    return np.append(starts[:1], starts[1:][gaps]), np.append(
        ends[:-1][gaps], ends[-1:]
    )

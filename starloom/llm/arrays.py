"""Utilities for vectorised text processing on Arrow columns using flat NumPy arrays.

Ragged arrays are stored as ``values`` and ``offsets``, where sequence i is
``values[offsets[i]:offsets[i+1]]``.
"""

import sys
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are about 50x the text size. This limit keeps them near the CPU cache size.
CHUNK_BYTES = 2**18
ROW_BYTES = 64
Ragged = tuple[np.ndarray, np.ndarray]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the indices of the given ranges into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]]))


def iter_chunk_slices(
    column: pa.Array, max_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of a text column of at most ``max_bytes``. A longer text gets its own slice."""
    byte_offsets = lengths_to_offsets(pc.binary_length(column).to_numpy() + ROW_BYTES)
    start = 0
    while start < len(column):
        stop = max(
            start + 1,
            int(np.searchsorted(byte_offsets, byte_offsets[start] + max_bytes, "right"))
            - 1,
        )
        yield slice(start, stop)
        start = stop


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their ``text`` column using ``iter_chunk_slices``."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in iter_chunk_slices(batch["text"], max_bytes)
    )


def flat_bytes(column: pa.Array) -> Ragged:
    """Return the bytes and offsets of a non-null text or binary column. Only offsets are copied."""
    column = column.cast(pa.large_binary())
    _, offsets_buffer, data = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, column.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(column: pa.Array) -> Ragged:
    text = str(flat_bytes(column)[0].data, "utf-8")
    points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    return points, lengths_to_offsets(pc.utf8_length(column).to_numpy())


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array holding the raw bytes of each sequence."""
    byte_offsets = (offsets * values.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


@cache
def unicode_table(test: np.ufunc) -> np.ndarray:
    """Build a code point lookup table for a string predicate such as ``np.strings.isalpha``."""
    return test(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def word_hashes(values: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> Ragged:
    """Compute a 64-bit hash for every maximal run of ``in_word`` values within a sequence."""
    is_word_start = in_word.copy()
    is_word_start[1:] &= ~in_word[:-1]
    sequence_starts = offsets[offsets < len(values)]
    is_word_start[sequence_starts] = in_word[sequence_starts]
    word_offsets = np.searchsorted(np.flatnonzero(is_word_start), offsets)
    chars = values[in_word].astype(np.uint64) + 1
    if not len(chars):
        return chars, word_offsets
    word_starts = np.flatnonzero(is_word_start[in_word])
    lengths = np.diff(word_starts, append=len(chars))
    weights = mix64(
        np.arange(1, lengths.max() + 1, dtype=np.uint64) * 0x9E3779B97F4A7C15
    )
    chars *= weights[concat_ranges(np.zeros_like(word_starts), lengths)]
    return mix64(np.add.reduceat(chars, word_starts)), word_offsets


def window_hashes(hashes: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """Hash each word together with up to ``width - 1`` preceding words in its sequence."""
    positions = np.arange(len(hashes)) - np.repeat(offsets[:-1], np.diff(offsets))
    windows = hashes.copy()
    for lag in range(1, width):
        windows = mix64(windows)
        windows[lag:] += np.where(positions[lag:] >= lag, hashes[:-lag], 0)
    return mix64(windows)

"""Word shingle sets, with prefix and bitmap filters that bound their Jaccard similarity."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starloom.llm import arrays

_IS_WORD_BYTE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_BITS_PER_SHINGLE = 2


@dataclass(frozen=True)
class JaccardSimilarity:
    """Matches shingle sets whose Jaccard similarity is at least ``threshold``.

    ``words`` is the shingle size. The threshold is a fraction, so a pair exactly at the threshold
    is not lost to rounding.
    """

    words: int
    threshold: Fraction

    def __post_init__(self):
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need a word, and the threshold must lie in (0, 1]."
            )

    def links(
        self, overlap: np.ndarray, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        union_size = size + other_size - overlap
        return (
            overlap * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )

    def least_overlap(self, size: int) -> int:
        """Return the minimum overlap for a match, which is also a matching set's minimum size."""
        return -(-size * self.threshold.numerator // self.threshold.denominator)

    def prefix_length(self, size: int) -> int:
        """Return the prefix length for prefix filtering.

        Under any global ordering, the prefixes of matching sets share several shingles.
        """
        return size - self.least_overlap(size) + self._extension(size)

    def spare_shingles(self, size: int) -> int:
        """Return how many shingles can be dropped from a prefix without missing a match."""
        return self._extension(self.least_overlap(size)) - 1

    def _extension(self, size: int) -> int:
        return min(self.least_overlap(size), 4 + size // 20)


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's word shingles.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text with fewer than
    ``shingle_size`` words produces a single shingle; a text with no words produces none.
    """
    data, offsets = arrays.flat_bytes(pc.ascii_lower(texts))
    hashes, offsets = arrays.word_hashes(data, offsets, _IS_WORD_BYTE.take(data))
    window_hashes = arrays.window_hashes(hashes, offsets, shingle_size).view(np.int64)
    sets = []
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        shingles = np.sort(
            window_hashes[max(start, min(start + shingle_size, end) - 1) : end]
        )
        sets.append(
            np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])
        )
    return sets


def bitmap(shingles: np.ndarray) -> bytes:
    """Build a signature in which each shingle flips one bit. Its length is a power of two."""
    width = max(64, 1 << (len(shingles) * _BITS_PER_SHINGLE - 1).bit_length())
    return np.packbits(
        np.bincount(shingles & (width - 1), minlength=width) & 1
    ).tobytes()


def overlap_upper_bounds(bitmaps: list[bytes], sizes: np.ndarray) -> np.ndarray:
    """Return an upper bound on the intersection size of every pair of sets.

    Shared shingles flip the same bits, so each differing bit implies a shingle in only one set
    (Sandes et al., "Bitmap Filter", 2017). Longer signatures are XOR-folded to the shortest length.
    """
    width = min(map(len, bitmaps)) // 8
    block_offsets = arrays.lengths_to_offsets(
        [len(signature) // 8 // width for signature in bitmaps]
    )
    words = np.frombuffer(b"".join(bitmaps), np.uint64).reshape(-1, width)
    words = np.bitwise_xor.reduceat(words, block_offsets[:-1])
    step = max(1, 2**17 // words.size)
    distances = np.vstack(
        [
            np.bitwise_count(words[start : start + step, None] ^ words).sum(
                axis=2, dtype=np.int64
            )
            for start in range(0, len(words), step)
        ]
    )
    return np.minimum(
        (sizes[:, None] + sizes - distances) // 2, np.minimum(sizes[:, None], sizes)
    )


def overlap(first: np.ndarray, second: np.ndarray) -> int:
    """Return the intersection size of two sorted sets."""
    small, large = sorted((first, second), key=len)
    return int((large.take(large.searchsorted(small), mode="clip") == small).sum())

"""Binary codes for unit vectors by iterative quantisation (Gong and Lazebnik, 2011)."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

MAX_TABLES = 96
_COMPONENTS = 64
_ITERATIONS = 25
_TRIAL_PAIRS = 4096


@dataclass(frozen=True)
class Quantiser:
    """Encodes vectors as one ``width``-bit substring for each of ``tables`` Hamming tables.

    Two vectors are a candidate pair if any substring matches and the Hamming distance between
    their full codes is at most ``radius``.
    """

    centre: np.ndarray
    projection: np.ndarray
    tables: int
    width: int
    radius: int

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        bits = (
            fold_to_dimensions(vectors, len(self.centre)) - self.centre
        ) @ self.projection > 0
        bit_weights = 1 << np.arange(self.width, dtype=np.uint32)
        return bits.reshape(len(vectors), self.tables, self.width) @ bit_weights


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale rows to unit length, in two steps to avoid overflow. Zero rows stay zero."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    vectors = vectors / np.where(max_abs > 0, max_abs, 1)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def fold_to_dimensions(vectors: np.ndarray, dimensions: int) -> np.ndarray:
    """Resize and normalise rows: short ones are zero-padded, long ones wrapped and summed."""
    padded = np.pad(
        l2_normalise(vectors), ((0, 0), (0, -vectors.shape[1] % dimensions))
    )
    return l2_normalise(padded.reshape(len(vectors), -1, dimensions).sum(axis=1))


def learn_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Fit the ITQ rotation to centred points by alternating binarisation and Procrustes steps."""
    rotation = np.linalg.qr(rng.normal(size=(points.shape[1],) * 2))[0]
    for _ in range(_ITERATIONS):
        u, _, vt = np.linalg.svd(points.T @ np.sign(points @ rotation))
        rotation = u @ vt
    return rotation


def fit_quantiser(
    sample: np.ndarray, width: int, threshold: float, recall: float
) -> Quantiser:
    """Fit a quantiser to unit vectors, with enough tables to reach ``recall`` on worst-case pairs.

    These pairs have a cosine similarity of exactly ``threshold``. They are generated by rotating
    sample vectors towards one another, so the estimate also holds for clustered data. If
    ``MAX_TABLES`` tables are not enough, ``width`` is reduced.
    """
    rng = np.random.default_rng(0)
    centre = sample.mean(axis=0)
    pairs = _sample_pairs_at_cosine(sample, threshold, rng)
    projections = _iter_projections(sample - centre, rng)
    projection = np.empty((len(centre), 0))
    mismatches = np.empty((_TRIAL_PAIRS, 0), bool)
    while True:
        is_candidate = np.zeros(_TRIAL_PAIRS, bool)
        for n_tables in range(1, MAX_TABLES + 1):
            while projection.shape[1] < n_tables * width:
                next_projection = next(projections)
                left_bits, right_bits = (
                    (side - centre) @ next_projection > 0 for side in pairs
                )
                projection = np.hstack([projection, next_projection])
                mismatches = np.hstack([mismatches, left_bits ^ right_bits])
            n_bits = n_tables * width
            is_candidate |= ~mismatches[:, n_bits - width : n_bits].any(axis=1)
            if is_candidate.mean() >= recall:
                radius = int(mismatches[is_candidate, :n_bits].sum(axis=1).max())
                return Quantiser(
                    centre, projection[:, :n_bits], n_tables, width, radius
                )
        width -= 1


def _iter_projections(
    centred: np.ndarray, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield ITQ projections of one bit per principal component. Longer codes need several."""
    components = np.linalg.eigh(centred.T @ centred)[1][:, -_COMPONENTS:]
    points = centred @ components
    while True:
        yield components @ learn_rotation(points, rng)


def _sample_pairs_at_cosine(
    sample: np.ndarray, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    base, target = sample[rng.integers(len(sample), size=(2, _TRIAL_PAIRS))]
    # Noise dominates in half of the pairs, so those are rotated in a random direction.
    noise = np.resize([1e-6, 1e3], (_TRIAL_PAIRS, 1)) * rng.normal(size=base.shape)
    target = target + noise
    orthogonal = l2_normalise(
        target - (target * base).sum(axis=1, keepdims=True) * base
    )
    return base, l2_normalise(cosine * base + math.sqrt(1 - cosine**2) * orthogonal)

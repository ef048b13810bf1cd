import math

import numpy as np
import pytest

from starloom.llm import embedding_dedup
from starloom.llm.embedding_dedup import find_embedding_duplicates
from starloom.llm.quantisation import fit_quantiser, learn_rotation, l2_normalise
from tests.llm.brute_force import cosine_components
from tests.support import rows_of

SCHEMA = "vec_id long, embedding array<double>"


def rotate_vectors(vectors: np.ndarray, cosine, rng) -> np.ndarray:
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalise(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def search(spark, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    actual = rows_of(find_embedding_duplicates(df), "vec_id", "n_links", "component_id")
    return np.array(actual), np.array(
        cosine_components(range(len(vectors)), vectors, 0.95)
    )


@pytest.mark.parametrize(("dimensions", "shift"), [(64, 0.0), (200, 1.5)])
def test_high_recall_and_no_false_positives_near_threshold(spark, dimensions, shift):
    rng = np.random.default_rng(1)
    base = l2_normalise(rng.normal(size=(1500, dimensions)) + shift)
    neighbours = rotate_vectors(
        base, np.resize([0.9501, 0.9501, 0.9499], (1500, 1)), rng
    )
    actual, expected = search(spark, np.vstack([base, neighbours]))
    assert (actual[:, 1] <= expected[:, 1]).all()
    assert actual[:, 1].sum() >= 0.98 * expected[:, 1].sum() > 0


def test_skewed_bucket_link_counts_are_exact_across_blocks(
    spark, monkeypatch, scattered
):
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", 16)
    rng = np.random.default_rng(2)
    base = l2_normalise(rng.normal(size=(120, 32)))
    cluster = rotate_vectors(
        np.tile(base[0], (70, 1)), np.resize([0.999, 0.999, 0.985], (70, 1)), rng
    )
    chain = [
        math.cos(step / 6) * base[1] + math.sin(step / 6) * base[2] for step in range(9)
    ]
    vectors = rng.permutation(np.vstack([base, cluster, cluster[:9], chain]))
    actual, expected = search(spark, vectors)
    assert (actual == expected).all()


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2, start=100),
        *[(5, [1.0, 0.0])] * 2,
        (4, [1e300, 1e298]),
        (None, [1.0, 0.0]),
        (7, [1.0, 0.0, 0.0]),
        (8, [1e-300, 0.0, 0.0]),
        (8, [0.0, 1.0]),
    ]
    df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "1 AS digest", "1 AS n_links"
    )
    assert rows_of(find_embedding_duplicates(df)) == [
        (None, 0, None, True),
        (4, 2, 4, True),
        *[(5, 2, 4, False)] * 2,
        (7, 1, 7, True),
        (8, 0, 7, False),
        (8, 1, 7, False),
        *((n, 0, n, True) for n in range(100, 112)),
    ]
    assert find_embedding_duplicates(df.limit(0)).count() == 0


def test_rotation_reduces_quantisation_error_and_balances_bits():
    rng = np.random.default_rng(3)
    points = rng.normal(size=(2000, 16)) * np.geomspace(3, 0.1, 16)
    rotation = learn_rotation(points, rng)
    assert np.allclose(rotation @ rotation.T, np.eye(16))
    assert np.abs(points @ rotation).mean() > 1.2 * np.abs(points).mean()
    quantiser = fit_quantiser(
        l2_normalise(points + 1), width=8, threshold=0.95, recall=0.99
    )
    bits = quantiser.encode(points + 1)[:, :, None] >> np.arange(8) & 1
    assert np.abs(bits.mean(axis=0) - 0.5).max() < 0.15

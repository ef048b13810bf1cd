import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starloom.llm import jaccard, queries
from starloom.llm.graph import connected_components
from starloom.llm.jaccard import drop_near_duplicates, jaccard_join
from starloom.llm.shingles import bitmap, overlap, overlap_upper_bounds, shingle_sets
from tests.llm.brute_force import jaccard_components, find_component_roots, shingles
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    generate_text,
)
from tests.support import sort_rows, rows_of

COLUMNS = ("doc_id", "n_shingles", "component_id")


def generate_borderline_texts() -> list[str]:
    """Generate near-duplicate groups around the similarity thresholds and size band boundaries."""
    rng, texts = random.Random(1), []
    for group_id in range(40):
        base = generate_text(group_id, rng.randint(1, 160))
        words = base.split()
        texts += [
            apply_random_edits(base, 100 * group_id + n, min(n, len(words)))
            for n in range(4)
        ]
        texts += [
            " ".join(words[: len(words) * percent // 100]).upper()
            for percent in (79, 81, 90)
        ]
    cluster_base = generate_text(100, 90)
    footer = generate_text(101, 60)
    texts += [apply_random_edits(cluster_base, n, 1 + n % 3) for n in range(60)]
    texts += [f"{generate_text(200 + n, n)} {footer}" for n in range(40)]
    chain_words = generate_text(102, 400).split()
    return rng.sample(texts, len(texts)) + [
        " ".join(chain_words[n : n + 80]) for n in range(0, 120, 3)
    ]


@pytest.mark.parametrize(
    ("words", "threshold", "block_rows"), [(3, "0.9", 256), (5, "0.8", 6)]
)
def test_components_match_brute_force(
    spark, monkeypatch, scattered, words, threshold, block_rows
):
    monkeypatch.setattr(jaccard, "BLOCK_ROWS", block_rows)
    rows = list(enumerate(generate_borderline_texts()))
    result = jaccard_join(documents(spark, rows), words, float(threshold))
    assert rows_of(result.documents, *COLUMNS) == jaccard_components(
        rows, words, threshold
    )
    for left_id, right_id, similarity in result.links.collect():
        a, b = (shingles(rows[doc_id][1], words) for doc_id in (left_id, right_id))
        assert similarity == len(a & b) / len(a | b) >= float(threshold)


def test_every_link_returns_all_similar_pairs_of_distinct_sets(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_ROWS", 16)
    rows = list(enumerate(generate_borderline_texts()))
    min_id_by_set = {
        shingles(text, 5): doc_id for doc_id, text in reversed(rows) if text
    }
    expected = [
        sorted([min_id_by_set[a], min_id_by_set[b]])
        for a, b in combinations(min_id_by_set, 2)
        if 5 * len(a & b) >= 4 * len(a | b)
    ]
    links_df = jaccard_join(documents(spark, rows), every_link=True).links
    assert sorted(sorted(link[:2]) for link in links_df.collect()) == sorted(expected)


def test_handles_edge_case_rows(spark):
    ten_words = " ".join("abcdefghij")
    extra_rows = [
        (7, apply_random_edits(LONG_TEXT, 1, 50)),
        (0, generate_text(7, 60)),
        (8, generate_text(6, 60)),
        (9, generate_text(8, 60)),
    ]
    extra_rows += [
        (20, ten_words),
        (21, ten_words[:-2]),
        (22, ten_words[4:]),
        (23, "É"),
        (24, "é"),
        (25, "X"),
        (26, "x\n"),
    ]
    result_df = jaccard_join(
        documents(spark, EDGE_CASE_ROWS + extra_rows), words=1, threshold=0.9
    ).documents
    assert rows_of(result_df, *COLUMNS) == sort_rows(
        jaccard_components(EDGE_CASE_ROWS + extra_rows, 1, "0.9")
    )


def test_keeps_one_document_per_component(spark, no_docs):
    docs_df = documents(
        spark, [*EDGE_CASE_ROWS, (7, apply_random_edits(LONG_TEXT, 1, 50))]
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert rows_of(deduped_df, "doc_id") == [
        (n,) for n in (None, None, -9, 1, 2, 3, 4, 5, 6, 6)
    ]
    assert drop_near_duplicates(no_docs).count() == 0


def test_bitmaps_upper_bound_overlap_and_prune_dissimilar_pairs():
    sets = shingle_sets(pa.array(generate_borderline_texts()[:120]), 3)
    sizes = np.array([len(s) for s in sets])
    exact_overlaps = np.array([[overlap(a, b) for b in sets] for a in sets])
    assert (
        overlap_upper_bounds([bitmap(s) for s in sets], sizes) >= exact_overlaps
    ).all()
    dissimilar_sets = shingle_sets(
        pa.array([generate_text(1, 502), generate_text(2, 502)]), 3
    )
    assert (
        overlap_upper_bounds(
            [bitmap(s) for s in dissimilar_sets], np.array([500, 500])
        )[0, 1]
        < 350
    )


def test_connected_components_handles_long_chains_and_hubs(spark, scattered):
    chain = random.Random(2).sample(range(100, 400), 300)
    edges = [*pairwise(chain), *((50, spoke) for spoke in range(90)), (7, 7)]
    expected = [
        pair
        for pair in find_component_roots(range(400), edges).items()
        if pair[0] != pair[1]
    ]
    assert (
        rows_of(connected_components(spark.createDataFrame([*edges, (None, 3)])))
        == expected
    )


def test_job_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    table = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    expected = jaccard_components(zip(table["doc_id"], table["text"]), 3, "0.9")
    assert rows_of(queries.near_copy_groups(spark, data_dir)) == sort_rows(expected)

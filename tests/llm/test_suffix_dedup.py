import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm import arrays, queries, suffixes
from starloom.llm.suffix_dedup import remove_repeated_passages
from tests.llm.brute_force import remove_repeated_spans
from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text
from tests.support import sort_rows, rows_of

hypothesis_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)


def assert_matches_brute_force(
    spark, rows: list[tuple], window: int, **options
) -> None:
    result_df = remove_repeated_passages(documents(spark, rows), window, **options)
    reference_results = remove_repeated_spans([text for _, text in rows], window)
    expected = [
        (doc_id, *result) for (doc_id, _), result in zip(rows, reference_results)
    ]
    assert rows_of(result_df, "doc_id", "removed", "kept") == sort_rows(expected)


@hypothesis_settings
@given(st.lists(st.text("ab", min_size=19, max_size=19), min_size=1, max_size=30))
def test_multikey_quicksort_ranks_match_builtin_sort(texts):
    keys = np.frombuffer("".join(texts).encode(), np.uint8).reshape(-1, 19)
    assert suffixes.multikey_ranks(keys).tolist() == [
        sorted(texts).index(text) for text in texts
    ]


@hypothesis_settings
@given(
    st.lists(st.text("aab", max_size=60), min_size=1, max_size=5), st.integers(1, 14)
)
def test_single_bucket_covers_exactly_the_repeated_windows(texts, window):
    data, offsets = arrays.flat_bytes(pa.array(texts))
    runs, hashes = suffixes.AnchorFinder(window)(data, offsets)
    is_periodic = suffixes.flag_periodic_runs(runs, hashes)
    covered = np.zeros(len(data), bool)
    for repeated_runs in [
        runs[is_periodic],
        *suffixes.search_bucket(runs[~is_periodic])[0],
    ]:
        covered[arrays.concat_ranges(repeated_runs.start, repeated_runs.lengths)] = True
    expected = np.zeros_like(covered)
    for offset, (spans, _) in zip(offsets, remove_repeated_spans(texts, window)):
        for start, end in spans:
            expected[offset + start : offset + end] = True
    assert (covered == expected).all()


def test_handles_boundary_length_passages_within_and_across_documents(spark):
    passage = generate_text(1, 60).replace("é", "e")
    texts = [
        f"<{passage[:200]}>",
        f"({passage[:200]})",
        f"<{passage[250:449]}>",
        passage[250:449],
    ]
    texts += [
        "z" * 200,
        "y" * 201,
        "ab" * 50_000,
        f"é{generate_text(2, 30)}è",
        f"©{generate_text(2, 30)}ê",
    ]
    full_text = generate_text(4, 30)
    texts += [
        f"{generate_text(3, 40)} - {generate_text(3, 40)}",
        full_text[:150],
        full_text[150:],
        full_text,
    ]
    assert_matches_brute_force(
        spark, [*enumerate(texts, start=100), *EDGE_CASE_ROWS], 200
    )


def test_compares_frequent_substring_across_buckets(spark, scattered):
    rng = random.Random(5)

    def generate_noise() -> str:
        return "".join(rng.choices("xyz", k=14))

    rows = [
        (n, f"{generate_noise()}a frequent line{generate_noise()}") for n in range(250)
    ]
    assert_matches_brute_force(spark, rows + rows[:1] * 20, 24, bucket_size=60)


def test_handles_empty_input(no_docs):
    assert remove_repeated_passages(no_docs).count() == 0


def test_job_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    table = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    reference_results = remove_repeated_spans(table["text"], 200)
    sizes = [len(text.encode()) for text in table["text"]]
    expected = [
        (doc_id, size, size - len(remaining), len(spans), sha256(remaining).hexdigest())
        for doc_id, size, (spans, remaining) in zip(
            table["doc_id"], sizes, reference_results
        )
    ]
    assert rows_of(queries.repeated_passages(spark, data_dir)) == sort_rows(expected)

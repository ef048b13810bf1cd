from hashlib import sha256

import duckdb
import pytest
from pyspark.sql.functions import substring

from starloom.llm import exact_dedup, queries
from starloom.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.samples import documents
from tests.support import sort_rows, rows_of


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    rows = [
        (7, "a b"),
        (3, "ab"),
        (8, "a\nb"),
        (None, "a\tb"),
        (1, "A b"),
        (2, "a\xa0b"),
    ]
    result_df = find_exact_duplicates(documents(spark, rows))
    assert rows_of(result_df, "doc_id", "keep_id", "group_size", "kept") == [
        (None, 7, 4, False),
        (1, 1, 1, True),
        (2, 2, 1, True),
        (3, 7, 4, False),
        (7, 7, 4, True),
        (8, 7, 4, False),
    ]
    assert (
        result_df.filter("doc_id = 8").first().text_sha256 == sha256(b"ab").hexdigest()
    )


@pytest.mark.parametrize("fan_in", [2, 3, 16])
def test_groups_are_unaffected_by_fan_in_and_hash_collisions(
    spark, monkeypatch, fan_in
):
    monkeypatch.setattr(
        exact_dedup, "_digest", lambda text: substring(text, 1, 1).cast("binary")
    )
    rows = [(n, "hot" if n % 3 == 0 else str(n % 30)) for n in range(300)]
    result_df = find_exact_duplicates(documents(spark, rows, parts=11), fan_in=fan_in)
    expected = [(n, 0, 100) if n % 3 == 0 else (n, n % 30, 10) for n in range(300)]
    assert rows_of(result_df, "doc_id", "keep_id", "group_size") == expected


def test_handles_edge_case_rows(odd_docs, no_docs):
    deduped_df = drop_exact_duplicates(odd_docs)
    assert deduped_df.dtypes == odd_docs.dtypes
    assert rows_of(deduped_df, "doc_id", "key") == [
        (n, "mine") for n in (None, -9, 3, 4, 5, 6, 6)
    ]
    assert (
        find_exact_duplicates(no_docs).count()
        == drop_exact_duplicates(no_docs).count()
        == 0
    )


def test_job_matches_reference_sql(spark, shop):
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS FROM '{shop}/documents.parquet'")
    expected = connection.execute(queries.EXACT_DUPLICATE_GROUPS_SQL).fetchall()
    assert rows_of(queries.exact_copy_groups(spark, shop)) == sort_rows(expected)

"""End-to-end pipeline tests. The toxic term and the email address are synthetic."""

import os
import subprocess
import sys
from pathlib import Path

import pytest

import corpus_pipeline
from starloom.llm.__main__ import main
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    generate_text,
)
from tests.support import rows_of


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    rows = [
        (n, generate_text(n, 120) + " snarfwit" * (n % 4 == 0)) for n in range(100, 300)
    ]
    rows += [
        (300, generate_text(101, 120) + "\n"),
        (301, apply_random_edits(generate_text(102, 120), 1, 1)),
    ]
    rows += [
        (302, f"{generate_text(302, 50)} ada@shop.example"),
        (303, f"snarfwit {generate_text(303, 99)}"),
    ]
    docs_df = documents(spark, rows + EDGE_CASE_ROWS).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    docs_df.write.parquet(f"{path}/documents.parquet")
    labels_df = spark.range(100, 300).selectExpr(
        "id AS doc_id", "int(id % 4 = 0) AS toxic"
    )
    labels_df.write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_each_stage_processes_full_output_of_previous_stage(spark, folder, tmp_path):
    pieces_df = corpus_pipeline.run(spark, folder, str(tmp_path))
    current_df = spark.read.parquet(f"{folder}/documents.parquet")
    dropped_ids = {}
    for stage_name, _ in corpus_pipeline.PIPELINE_STAGES[:-1]:
        output_df = spark.read.parquet(f"{tmp_path}/{stage_name}")
        assert output_df.dtypes == current_df.dtypes
        dropped_df = current_df.select("doc_id").exceptAll(output_df.select("doc_id"))
        current_df, dropped_ids[stage_name] = output_df, [
            doc_id for (doc_id,) in rows_of(dropped_df)
        ]
    assert dropped_ids == {
        "toxicity": [*range(100, 300, 4), 303],
        "exact_dedup": [None, 1, 2, 5, 101],
        "jaccard_join": [301],
        "pii": [],
    }
    redacted = f"{generate_text(302, 50)} [EMAIL]"
    assert rows_of(current_df.filter("doc_id = 302"), "text", "n_chars") == [
        (redacted, len(redacted))
    ]
    assert rows_of(pieces_df.filter("start = 0"), "doc_id") == rows_of(
        current_df, "doc_id"
    )


def test_each_stage_handles_empty_input(spark, folder, no_docs):
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        assert stage(spark, no_docs, folder).collect() == []


def test_job_runs_from_cli(spark, folder, tmp_path):
    main(["exact_copy_groups", folder, f"{tmp_path}/groups"])
    assert (
        spark.read.parquet(f"{tmp_path}/groups").filter("doc_id = 101").first().keep_id
        == 300
    )


def test_runs_without_package_installed_on_executors(tmp_path):
    script = f"""
import sys
sys.path.insert(0, {str(Path(corpus_pipeline.__file__).parent)!r})
from starloom.llm.packing import pack_examples
from starloom.session import build_session
spark = build_session(settings={{"spark.master": "local[1]", "spark.checkpoint.dir": "shared"}})
print(pack_examples(spark.sql("SELECT 1L AS doc_id, array(4, 2) AS ids")).first().length)
"""
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    command = [sys.executable, "-c", script]
    result = subprocess.run(
        command, cwd=tmp_path, env=env, capture_output=True, timeout=240
    )
    assert result.stdout.split() == [b"2"], result.stderr.decode()[-2000:]

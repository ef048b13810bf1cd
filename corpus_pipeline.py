"""Build training sequences from raw documents: filter, deduplicate, redact and pack.

Run with ``python corpus_pipeline.py FOLDER OUTPUT`` or spark-submit. FOLDER must contain
``documents.parquet`` and ``labels.parquet``. Each stage consumes the full output of the previous
one. Every stage except the last preserves its input columns, regardless of their names, and empty
input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from starloom.llm.corpus import read_documents
from starloom.llm.exact_dedup import drop_exact_duplicates
from starloom.llm.jaccard import drop_near_duplicates
from starloom.llm.pii import redact_personal_data
from starloom.llm.queries import build_packed_pieces, read_training_labels
from starloom.llm.toxicity import drop_toxic, fit_toxicity_model
from starloom.session import build_session
from starloom.sources.scratch import save_result, create_scratch_folder, scratch_scope


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model fit on the folder's labels. Keep texts with no words."""
    model = fit_toxicity_model(
        read_documents(spark, sf_dir), read_training_labels(spark, sf_dir)
    )
    return drop_toxic(docs, model)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and breaking ties by lowest id.

    Null, empty and blank texts count as duplicates of each other, as do identical rows.
    """
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (Jaccard threshold 0.8, five-word shingles).

    Rows with no words or a null id are never matched. Identical rows are reduced to one.
    """
    return drop_near_duplicates(docs, words=5, threshold=0.8)


def redacted(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and recompute ``n_chars``. No rows are dropped, and null texts remain null."""
    docs = redact_personal_data(docs)
    if dict(docs.dtypes).get("n_chars") not in ("int", "bigint"):
        return docs
    return docs.withColumn("n_chars", coalesce(length("text"), "n_chars"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences. A null or empty text yields only an EOS token."""
    return build_packed_pieces(docs)


PIPELINE_STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("jaccard_join", without_near_copies),
    ("pii", redacted),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents, writing each result under ``output`` and reading it back."""
    output = output or create_scratch_folder(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in PIPELINE_STAGES:
        with scratch_scope():
            docs = save_result(stage(spark, docs, sf_dir), f"{output}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("folder")
    parser.add_argument("output", help="a new folder for one table per stage")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.folder, arguments.output)

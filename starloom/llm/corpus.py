"""Schema conventions and shared helpers for document tables.

A document table has the columns ``doc_id`` and ``text``. Operators read no other columns unless
documented, so extra columns may have any name. Null text is treated as empty, and invalid UTF-8
as U+FFFD.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    crc32,
    lit,
    make_valid_utf8,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from starloom.llm.tables import broadcast_if_small, materialize_with_metrics
from starloom.sources.files import repartition_small_input, literal_path

KEY_TYPE = "struct<doc_id: long, text_hash: long>"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(literal_path(f"{folder}/{name}.parquet"))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table from ``folder``, repartitioning small inputs to use all cores."""
    documents = read_table(spark, folder, "documents")
    return repartition_small_input(documents, [f"{folder}/documents.parquet"], "doc_id")


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def sanitized_text() -> Column:
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def select_texts(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select ``doc_id``, a non-null ``text`` and any extra columns."""
    return docs.select(doc_id(), sanitized_text().alias("text"), *extra_columns)


def document_key() -> Column:
    """Build the ``key`` struct, which identifies a document even with a null or duplicate id."""
    # Nullable fields match the stored table schema, so joins avoid a cast and an extra shuffle.
    return struct(doc_id(), xxhash64(sanitized_text())).cast(KEY_TYPE).alias("key")


def assign_fold(num_folds: int) -> Column:
    """Assign each document a fold for held-out evaluation, or null if its id is null."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def filter_documents(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return the documents flagged as ``kept``, with all their columns.

    ``keep_flags`` must have ``key`` and ``kept`` for every row of ``docs``. At most one row is
    retained for each combination of id and text.
    """
    per_key = keep_flags.groupBy("key").agg(
        bool_or("kept").alias("kept"), count("*").alias("n")
    )
    affected_keys, metrics = materialize_with_metrics(
        per_key.filter("NOT kept OR n > 1"), count="count(*)", repeated="count_if(kept)"
    )
    affected_keys = broadcast_if_small(affected_keys, metrics["count"])
    keyed_docs = docs.select(document_key(), struct("*").alias("row"))
    retained = keyed_docs.join(affected_keys, "key", "left_anti")
    if metrics["repeated"]:
        duplicates = keyed_docs.join(affected_keys.filter("kept"), "key", "left_semi")
        deduplicated = duplicates.groupBy("key").agg(
            min_by("row", to_json("row")).alias("row")
        )
        retained = retained.unionByName(deduplicated)
    return retained.select("row.*")

"""Jobs that run the corpus operators with production settings on the tables in a folder.

Each job returns hashes instead of long texts, so that two runs are easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from starloom.llm.bpe import encode_documents, tokenizer_path
from starloom.llm.corpus import assign_fold, read_documents, read_table
from starloom.llm.embedding_dedup import find_embedding_duplicates
from starloom.llm.exact_dedup import find_exact_duplicates
from starloom.llm.jaccard import jaccard_join
from starloom.llm.language import fit_language_model, identify_languages
from starloom.llm.licenses import scan_licenses
from starloom.llm.packing import pack_documents
from starloom.llm.pii import detect_pii
from starloom.llm.pii_kinds import PII_KINDS
from starloom.llm.suffix_dedup import remove_repeated_passages
from starloom.llm.toxicity import fit_toxicity_model, score_toxicity

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
EOS_TOKEN_ID = 1

EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS normal
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER ranked AS keep_id,
       count(*) OVER (PARTITION BY normal) AS group_size,
       row_number() OVER ranked = 1 AS kept, sha256(normal) AS text_sha256
FROM normalised
WINDOW ranked AS (PARTITION BY normal ORDER BY code_points DESC, doc_id NULLS LAST)
"""


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the one retained from its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(read_documents(spark, folder)).drop("key")


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.95 and its duplicate group."""
    return find_embedding_duplicates(
        read_table(spark, folder, "embeddings"), threshold=0.95
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    path = tokenizer_path(BYTE_VOCABULARY)
    return encode_documents(
        read_documents(spark, folder), path, round_trip=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return all PII spans per document, plus counts and a hash of the rule-based ones."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    rule_based_kinds = [kind.name for kind in PII_KINDS if kind.certain]
    return detect_pii(read_documents(spark, folder)).select(
        "doc_id",
        *(
            size(filter_spans(name)).cast("long").alias(f"n_{name}")
            for name in rule_based_kinds
        ),
        sha2(format_spans(filter_spans(*rule_based_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the labels, excluding the 20% held out for evaluation."""
    return read_table(spark, folder, "labels").filter(assign_fold(5) != 0)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    docs = read_documents(spark, folder)
    scores = score_toxicity(
        docs, fit_toxicity_model(docs, read_training_labels(spark, folder))
    )
    return scores.select(
        "doc_id", assign_fold(5).eqNullSafe(0).alias("held_out"), "score", "predicted"
    )


def build_packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents into 2,048-token sequences and return chunks with token ids and checksums."""
    chunks = pack_documents(docs, tokenizer_path(WORD_VOCABULARY), EOS_TOKEN_ID)
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packing_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return build_packed_pieces(read_documents(spark, folder)).drop("ids")


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group (Jaccard >= 0.9 on three-word shingles)."""
    result = jaccard_join(read_documents(spark, folder), words=3, threshold=0.9)
    return result.documents.select("doc_id", "n_shingles", "component_id")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licences each document quotes or names, and their most restrictive terms."""
    licenses_df = scan_licenses(read_documents(spark, folder))
    return licenses_df.withColumn("licenses", array_join("licenses", ","))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted language and whether it was held out from training."""
    docs = read_documents(spark, folder)
    held_out = assign_fold(3).eqNullSafe(1)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeats of 200+ bytes; return per-document counts and a hash of the retained bytes."""
    return remove_repeated_passages(
        read_documents(spark, folder), min_bytes=200
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )

"""Exact deduplication by a tree merge of sorted digest runs, using only DataFrame operations.

Each input partition becomes a run of digests. Runs are merged along a binomial tree of radix
``fan_in``: at each level, run numbers are rounded down to a multiple of the stride and runs with
the same number are merged. Each merge keeps one entry per text, so even a text with billions of
duplicates contributes at most ``fan_in`` entries to a merge. Runs are partitioned by digest prefix
(``lane``) and these partitions merge independently, so the root of the tree has the same
parallelism as its leaves. The text itself is never shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    sha2,
    spark_partition_id,
    struct,
    substring,
    unhex,
    xxhash64,
)

from starloom.llm.corpus import document_key, filter_documents, select_texts
from starloom.llm.tables import materialize, materialize_with_metrics

ASCII_WHITE_SPACE = r"[\x20\x09-\x0D]+"
_LANE_BYTES = 3
# Guard against digest collisions: the length and a second hash (``witness``) must also match.
_DEDUP_KEY_COLUMNS = ["digest", "length", "witness"]


def find_exact_duplicates(
    docs: DataFrame, ignore_pattern: str | None = ASCII_WHITE_SPACE, fan_in: int = 8
) -> DataFrame:
    """Group texts that are identical after removing all matches of ``ignore_pattern``.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``,
    ``text_sha256`` and ``key``. Exactly one row per group is kept: the one whose original text has
    the most code points, with ties broken by smallest id (nulls last). Identical rows are treated
    like any other duplicates. Null, empty and blank texts form one group. Empty input returns no
    rows; other columns are ignored.
    """
    if fan_in < 2:
        raise ValueError("A merge needs at least two runs.")
    entries, metrics = materialize_with_metrics(
        _build_dedup_entries(docs, ignore_pattern), last_run="max(run)"
    )
    runs = entries.withColumns(
        {"lane": substring("digest", 1, _LANE_BYTES), "copies": lit(1)}
    )
    runs = _merge_runs(runs, stride=fan_in)
    stride = fan_in
    while stride <= (metrics["last_run"] or 0):
        stride *= fan_in
        runs = _merge_runs(runs, stride, exchange=True)
    # Materialise first: Spark cannot split a skewed join key if an aggregate feeds the join.
    groups = materialize(
        runs.filter("copies > 1").selectExpr(
            *_DEDUP_KEY_COLUMNS, "copies", "claim AS winner"
        )
    )
    canonical = coalesce("winner", "claim")
    return entries.join(groups, _DEDUP_KEY_COLUMNS, "left").select(
        "key.doc_id",
        canonical["doc_id"].alias("keep_id"),
        coalesce("copies", lit(1)).alias("group_size"),
        (canonical["row"] == col("claim.row")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
        "key",
    )


def drop_exact_duplicates(
    docs: DataFrame, ignore_pattern: str | None = ASCII_WHITE_SPACE
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` flags as kept, with all their columns."""
    return filter_documents(docs, find_exact_duplicates(docs, ignore_pattern))


def _digest(text: Column) -> Column:
    return unhex(sha2(text, 256))


def _build_dedup_entries(docs: DataFrame, ignore_pattern: str | None) -> DataFrame:
    """Build one entry per row. Among duplicates, the smallest sort key (``claim``) is kept."""
    normalised_text = (
        regexp_replace("text", ignore_pattern, "") if ignore_pattern else col("text")
    )
    sort_key = struct(
        (-length("text")).alias("brevity"),
        col("doc_id").isNull().alias("nameless"),
        "doc_id",
        monotonically_increasing_id().alias("row"),
    )
    return (
        select_texts(docs, document_key())
        .withColumn("normal", normalised_text)
        .select(
            spark_partition_id().alias("run"),
            _digest(col("normal")).alias("digest"),
            octet_length("normal").alias("length"),
            xxhash64("normal").alias("witness"),
            sort_key.alias("claim"),
            "key",
        )
    )


def _merge_runs(runs: DataFrame, stride: int, exchange: bool = False) -> DataFrame:
    """Merge runs whose numbers round down to the same multiple of ``stride``.

    At the leaves, Spark sorts and partially aggregates each partition before the shuffle. Higher
    levels are already aggregated, so they use ``exchange`` to repartition by run and digest prefix
    and merge in digest order.
    """
    runs = runs.withColumn("run", col("run") - col("run") % stride)
    if exchange:
        runs = runs.repartition("run", "lane").sortWithinPartitions(
            "run", "lane", *_DEDUP_KEY_COLUMNS
        )
    return runs.groupBy("run", "lane", *_DEDUP_KEY_COLUMNS).agg(
        F.min("claim").alias("claim"), F.sum("copies").alias("copies")
    )

"""Helpers to materialize, broadcast and filter the corpus operators' intermediate tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    count,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from starloom.sources.scratch import materialize_measured

MAX_BROADCAST_ROWS = 2_000_000
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize_with_metrics(
    rows: DataFrame, **metric_exprs: str
) -> tuple[DataFrame, dict]:
    """Write rows to the shared folder and evaluate SQL aggregates over them in the same pass.

    Upstream shuffle files can be as large as the corpus and are never read after the write, so
    they are deleted immediately instead of waiting for garbage collection.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize_measured(rows, **metric_exprs)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and return it with its row count."""
    materialized_df, metrics = materialize_with_metrics(rows, count="count(*)")
    return materialized_df, metrics["count"]


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage so that it survives executor loss."""
    return materialize_with_count(rows)[0]


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Broadcast a narrow DataFrame to avoid a shuffle, unless it exceeds ``MAX_BROADCAST_ROWS``."""
    return broadcast(df) if n_rows <= MAX_BROADCAST_ROWS else df


def bloom_prefilter(
    rows: DataFrame, key: str, keys_df: DataFrame, n_keys: int
) -> DataFrame:
    """Drop most rows whose ``key`` is not in ``keys_df`` before they are shuffled.

    The keys are broadcast as a Bloom filter sized for ``n_keys`` and capped at
    ``MAX_BROADCAST_ROWS`` words. Exceeding its capacity only raises the false positive rate.
    """
    key_hash = xxhash64(key)
    word_index = pmod(
        shiftright(key_hash, 18), lit(min(n_keys // 4 + 1, MAX_BROADCAST_ROWS))
    )
    probes = (
        f"shiftleft(1L, int(xxhash64({key}) >> {shift} & 63))" for shift in (0, 6, 12)
    )
    mask = expr(" | ".join(probes))
    bloom_df = keys_df.groupBy(word_index.alias("filter_word")).agg(
        bit_or(mask).alias("filter_bits")
    )
    might_contain = (word_index == col("filter_word")) & (
        mask.bitwiseAND(col("filter_bits")) == mask
    )
    return rows.join(broadcast(bloom_df), might_contain, "left_semi")


def find_count_cutoff(rows: DataFrame, count_col: str, limit: int) -> int:
    """Return the smallest non-negative cutoff that ``count_col`` exceeds in at most ``limit`` rows.

    Uses a histogram: counts that sum to n have fewer than sqrt(2n) distinct values, whereas a
    sort with a limit would send ``limit`` rows from every partition to a single node.
    """
    histogram = rows.groupBy(count_col).agg(count("*")).collect()
    cumulative_rows = 0
    for value, frequency in sorted(histogram, reverse=True):
        cumulative_rows += frequency
        if cumulative_rows > limit:
            return value
    return 0


def filter_most_frequent(rows: DataFrame, count_col: str, limit: int) -> DataFrame:
    """Return at most ``limit`` top rows by ``count_col``. Ties are kept or dropped together."""
    return rows.filter(col(count_col) > find_count_cutoff(rows, count_col, limit))

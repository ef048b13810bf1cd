"""Two interpolated Kneser-Ney word bigram models, one per class, with shared backoff.

Independently fitted models differ by chance on almost every rare n-gram, and that noise outweighs
the few informative words in a text. Both models therefore start from the pooled counts. An n-gram
gets a class-specific rate only to the extent that the counts support it; otherwise a bigram backs
off to the rate of its last word, and a word to the overall rate. The discounted mass is shared.

Counting and smoothing run as Spark jobs, and the models are tables that grow with the corpus.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    shiftrightunsigned,
    struct,
    tanh,
    when,
)

from starloom.llm import arrays
from starloom.llm.tables import materialize, materialize_with_metrics
from starloom.llm.tasks import Batches, map_batches
from starloom.operators.frames import union_all

CLASSES = ("ordinary", "toxic")
DISCOUNT = 0.75
# Bigrams are encoded as ``history << 32 | word``. This wildcard history uses a hash no word has.
ANY_HISTORY = -1 << 32
_WORD_MASK = 2**32 - 1
# Log-likelihood gain, in nats, at which the class-specific rate gets a weight of 0.5.
_WORD_EVIDENCE, _BIGRAM_EVIDENCE = 7.0, 20.0
# A class-neutral bigram backs off unless it accounts for at least this fraction of all bigrams.
_COMMON_SHARE = 1e-6
# Mean passage length, and the number of preceding words included in its deduplication key.
_PASSAGE_WORDS, _CONTEXT_WORDS = 12, 4
_PASSAGE_SCHEMA = "context short, history long, tokens binary, vote int"
# Bigram counts are about as large as the corpus, so split words across passes to limit disk usage.
_NUM_PASSES = 2


def hash_tokens(column: pa.Array) -> arrays.Ragged:
    """Return 32-bit hashes of the lower-cased alphanumeric tokens, terminating each text with 0."""
    code_points, offsets = arrays.code_points(pc.utf8_lower(column))
    is_alnum = arrays.unicode_table(np.strings.isalnum)[code_points]
    hashes, offsets = arrays.word_hashes(code_points, offsets, is_alnum)
    tokens = np.insert((hashes >> 32).clip(1, _WORD_MASK - 1), offsets[1:], 0)
    return tokens.astype(np.int64), offsets + np.arange(len(offsets))


def build_bigrams(tokens: np.ndarray) -> np.ndarray:
    """Pack each token with its history. A text's end marker is also the next one's start marker."""
    return np.roll(tokens, 1) << 32 | tokens


@dataclass(frozen=True)
class ClassModels:
    """Both models in backoff form, where log P(word | history) is a sum of four terms.

    The terms are ``unknown``, the word's ``continuation``, the history's ``backoff`` and the
    bigram's ``gain``. Each has one value per class, and a missing row contributes 0. ``words`` and
    ``bigrams`` also have the count ``n``. The out-of-vocabulary probability mass is divided among
    ``unknown_words`` words.
    """

    words: DataFrame
    bigrams: DataFrame
    unknown: dict[str, float]
    unknown_words: int


def fit_class_models(labelled_docs: DataFrame) -> ClassModels:
    """Fit both models on every ``text`` and its ``label`` (0 or 1), independent of partitioning.

    The models store every word seen at least twice, and every bigram seen at least three times that
    is either frequent or discriminative. All other counts go into the backoff mass.
    """
    passages = materialize(_deduplicate_passages(labelled_docs))
    metric_exprs = _build_sum_exprs(
        tokens="n", histories="histories", toxic="continued"
    )
    pass_results = [
        materialize_with_metrics(_count_bigrams(passages, turn), **metric_exprs)
        for turn in range(_NUM_PASSES)
    ]
    counts = union_all(df for df, _ in pass_results)
    totals = {
        name: sum(metrics[name] for _, metrics in pass_results) for name in metric_exprs
    }
    base_rate = (totals["toxic"] + 0.5) / (totals["histories"] + 1)
    words, word_metrics = materialize_with_metrics(
        _aggregate_word_counts(counts, base_rate),
        **_build_sum_exprs(
            words="1",
            singles="int(n = 1)",
            claimed=f"if(n > 1, histories - {DISCOUNT}D, 0)",
            **{name: f"if(n > 1, continued.{name}, 0)" for name in CLASSES},
        ),
    )
    words = words.where("n > 1")
    residual_mass = totals["histories"] + 1 - word_metrics["claimed"]
    pseudocount = residual_mass / (word_metrics["words"] + 1)
    unknown_log_probs = {
        name: math.log(pseudocount / (word_metrics[name] + residual_mass))
        for name in CLASSES
    }
    words = words.withColumn(
        "continuation",
        _struct_by_class(lambda name: log1p(col("continued")[name] / pseudocount)),
    )
    bigrams = materialize(
        _build_explicit_bigrams(
            counts, words, base_rate, totals["tokens"] * _COMMON_SHARE
        )
    )
    words = materialize(_with_backoff(words, bigrams))

    def compute_gain(name: str) -> Column:
        backoff_mass = col("unclaimed") * exp(
            col("continuation")[name] + unknown_log_probs[name]
        )
        return log1p(col("discounted")[name] / backoff_mass)

    bigrams = bigrams.join(words.selectExpr("word AS history", "unclaimed"), "history")
    bigrams = bigrams.select(
        "bigram", "n", _struct_by_class(compute_gain).alias("gain")
    )
    return ClassModels(
        words.drop("unclaimed"), bigrams, unknown_log_probs, word_metrics["singles"] + 1
    )


def _build_sum_exprs(**exprs: str) -> dict[str, str]:
    return {name: f"coalesce(sum({expr}), 0)" for name, expr in exprs.items()}


def _struct_by_class(build_column: Callable[[str], Column]) -> Column:
    return struct(*(build_column(name).alias(name) for name in CLASSES))


def _last_word() -> Column:
    return col("bigram").bitwiseAND(_WORD_MASK).alias("word")


def _deduplicate_passages(labelled_docs: DataFrame) -> DataFrame:
    """Deduplicate passages, labelling each by the majority vote of its copies.

    Otherwise a toxic text with thousands of duplicates would make its harmless words look toxic.
    """
    return (
        map_batches(labelled_docs, _split_passages, _PASSAGE_SCHEMA)
        .groupBy("context", "history", "tokens")
        .agg((F.sum("vote") > 0).alias("toxic"))
        .drop("context")
    )


def _count_bigrams(passages: DataFrame, turn: int) -> DataFrame:
    """Count all (``n``) and toxic (``positive``) passages for each ``bigram`` in pass ``turn``.

    ``histories`` is the continuation count, in which each distinct history of a word counts once,
    and ``continued`` is its toxic portion. A word's rare bigrams are pooled under ``ANY_HISTORY``.
    """
    partial_counts = map_batches(
        passages,
        partial(_count_batch_bigrams, turn),
        "bigram long, n int, positive int",
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("n", "positive")]
    pooled_bigram = F.expr(f"if(n > 2, bigram, bigram | {ANY_HISTORY}) AS bigram")
    return (
        partial_counts.groupBy("bigram")
        .agg(*sum_exprs)
        .groupBy(pooled_bigram)
        .agg(
            *sum_exprs,
            count("*").alias("histories"),
            F.expr("sum(positive / n) AS continued"),
        )
    )


def _split_passages(batches: Batches) -> Batches:
    """Apply content-defined chunking on bigram hashes, so copies split the same at any offset."""
    for batch in arrays.split_text_batches(batches):
        tokens, offsets = hash_tokens(batch["text"])
        is_start = (
            arrays.mix64(build_bigrams(tokens).view(np.uint64)) % _PASSAGE_WORDS == 0
        )
        is_start[offsets[:-1]] = True
        starts = np.flatnonzero(is_start)
        histories = np.roll(tokens, 1)
        contexts = arrays.window_hashes(
            histories.view(np.uint64), offsets, _CONTEXT_WORDS
        )
        token_bytes = arrays.to_binary_array(
            tokens.astype(np.uint32), np.append(starts, len(tokens))
        )
        yield pa.record_batch(
            {
                "context": contexts[starts].astype(np.int16),
                "history": histories[starts],
                "tokens": token_bytes,
                "vote": batch["label"].to_numpy()[
                    arrays.parent_indices(offsets)[starts]
                ]
                * 2
                - 1,
            }
        )


def _count_batch_bigrams(turn: int, batches: Batches) -> Batches:
    for batch in filter(len, batches):
        token_bytes, offsets = arrays.flat_bytes(batch["tokens"])
        tokens = token_bytes.view(np.uint32).astype(np.int64)
        offsets = offsets // 4
        bigrams = build_bigrams(tokens)
        passage_ids = arrays.parent_indices(offsets)
        bigrams[offsets[:-1]] = batch["history"].to_numpy() << 32 | tokens[offsets[:-1]]
        in_current_pass = (bigrams & _WORD_MASK) % _NUM_PASSES == turn
        bigrams = bigrams[in_current_pass]
        passage_ids = passage_ids[in_current_pass]
        dedup_keys = bigrams.view(np.uint64) ^ arrays.mix64(passage_ids.view(np.uint64))
        is_first = ~pd.Index(dedup_keys).duplicated()
        codes, bigrams = pd.factorize(bigrams[is_first])
        positive = np.bincount(codes, np.asarray(batch["toxic"])[passage_ids[is_first]])
        counts = {
            "n": np.bincount(codes).astype(np.int32),
            "positive": positive.astype(np.int32),
        }
        yield pa.record_batch({"bigram": bigrams, **counts}).sort_by("bigram")


def _estimate_toxic_share(
    positive: Column, n: Column, expected: Column | float, gain_threshold: float
) -> Column:
    """Shrink the observed toxic share toward ``expected`` unless the data strongly supports it."""
    observed = (positive + expected) / (n + 1)
    gain = positive * log(observed / expected)
    gain += (n - positive) * log(
        (n - positive + 1 - expected) / (n + 1) / (1 - expected)
    )
    weight = 0.5 + 0.5 * tanh((gain - gain_threshold - log(n) / 2) / 2)
    share = weight * (observed - expected) + expected
    return least(greatest(share, lit(1e-9)), lit(1 - 1e-9))


def _discounted_count(count_col: str, base_rate: float) -> Column:
    """Discount a count and rescale it by ``share``, as if each class made up the whole corpus."""
    rates = {
        "ordinary": (1 - col("share")) / (1 - base_rate),
        "toxic": col("share") / base_rate,
    }
    return _struct_by_class(lambda name: (col(count_col) - DISCOUNT) * rates[name])


def _aggregate_word_counts(counts: DataFrame, base_rate: float) -> DataFrame:
    share = _estimate_toxic_share(
        col("continued"), col("histories"), base_rate, _WORD_EVIDENCE
    )
    return (
        counts.groupBy(_last_word())
        .agg(*(F.sum(name).alias(name) for name in ("n", "histories", "continued")))
        .withColumn("share", share)
        .withColumn("continued", _discounted_count("histories", base_rate))
    )


def _build_explicit_bigrams(
    counts: DataFrame, words: DataFrame, base_rate: float, min_neutral_count: float
) -> DataFrame:
    def is_neutral(share_col: str) -> Column:
        return F.abs(col(share_col) - base_rate) < base_rate * (1 - base_rate) / 2

    bigram_share = _estimate_toxic_share(
        col("positive"), col("n"), col("expected"), _BIGRAM_EVIDENCE
    )
    history = shiftrightunsigned("bigram", 32).alias("history")
    return (
        counts.select("bigram", "n", "positive", history, _last_word())
        .join(words.selectExpr("word", "share AS expected", "continuation"), "word")
        .join(words.selectExpr("word AS history", "share AS history_share"), "history")
        # A history specific to one class gives no evidence about the next word in the other class.
        .withColumn(
            "share",
            when(is_neutral("history_share"), bigram_share).otherwise(col("expected")),
        )
        .where(
            (col("n") >= min_neutral_count)
            | ~is_neutral("share")
            | ~is_neutral("expected")
        )
        .withColumn("discounted", _discounted_count("n", base_rate))
        .select("bigram", "history", "n", "continuation", "discounted")
    )


def _with_backoff(words: DataFrame, bigrams: DataFrame) -> DataFrame:
    """Add each word's ``backoff`` weight and ``unclaimed``, its count outside explicit bigrams."""
    history_totals = bigrams.groupBy(col("history").alias("word")).agg(
        F.sum(col("n") - DISCOUNT).alias("claimed"),
        (count("*") * DISCOUNT).alias("discounts"),
        *(F.sum(col("discounted")[name]).alias(name) for name in CLASSES),
    )
    backoff = _struct_by_class(lambda name: -log1p(col(name) / col("unclaimed")))
    return (
        words.join(history_totals, "word", "left")
        .fillna(0.0, ["claimed", "discounts", *CLASSES])
        .withColumn("unclaimed", F.expr("greatest(n - claimed, discounts)"))
        .select("word", "n", "unclaimed", "continuation", backoff.alias("backoff"))
    )

"""Log-likelihoods of texts under class models of any size.

A text's log-likelihood is a sum of weights, one for each word and one for each bigram. Weights of
the most frequent entries are broadcast. The rest are looked up with a join, using a bitmap of their
hashes to prefilter the few tokens that may need it. The broadcast cutoff affects performance but
not the result.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    monotonically_increasing_id,
    struct,
)

from starloom.llm import arrays
from starloom.llm.kneser_ney import (
    ANY_HISTORY,
    CLASSES,
    ClassModels,
    build_bigrams,
    hash_tokens,
)
from starloom.llm.tables import find_count_cutoff, materialize
from starloom.llm.tasks import Batches, map_batches

BROADCAST_ENTRIES = 1_000_000
# The bitmap is capped at 16 MB. Beyond that, extra entries only raise the false positive rate.
_BITS_PER_ENTRY, _MOST_BITS = 64, 2**27 - 39


@dataclass(frozen=True)
class _BroadcastWeights:
    """Lookup table whose ``weights`` has a column per class, a row per entry and a final zero row."""

    entries: pd.Index
    weights: np.ndarray
    bits: int
    bitmap: np.ndarray

    def measure(self, texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        """Return each text's ``n_words``, per-class weight sums and ``pending`` entries to join."""
        tokens, offsets = hash_tokens(texts)
        entries = np.column_stack([tokens | ANY_HISTORY, build_bigrams(tokens)]).ravel()
        indices = self.entries.get_indexer(entries)
        sums = np.add.reduceat(
            self.weights.take(indices, axis=0), 2 * offsets[:-1], dtype=float
        )
        missing = np.flatnonzero(indices < 0)
        slots = entries[missing] % self.bits
        pending = missing[self.bitmap[slots >> 6] >> (slots & 63) & 1 == 1]
        return {
            "n_words": np.diff(offsets) - 1,
            **dict(zip(CLASSES, sums.T)),
            "pending": arrays.to_list_array(
                entries[pending], pending.searchsorted(2 * offsets)
            ),
        }


@dataclass(frozen=True)
class Likelihoods:
    """Text scorer with frequent weights broadcast in ``excerpt`` and any others in ``rare``."""

    excerpt: Broadcast
    rare: DataFrame | None
    unknown: dict[str, float]

    def of(self, df: DataFrame) -> DataFrame:
        """Replace the non-null ``text`` with ``n_words``, ``log_ordinary`` and ``log_toxic``.

        Log-likelihoods are averaged per token, including the end-of-text token.
        """
        broadcast_weights = self.excerpt
        passthrough_fields = df.drop("text").dtypes

        def score_batches(batches: Batches) -> Batches:
            for batch in arrays.split_text_batches(batches):
                columns = {name: batch[name] for name, _ in passthrough_fields}
                yield pa.record_batch(
                    columns | broadcast_weights.value.measure(batch["text"])
                )

        score_fields = [
            "n_words long",
            *(f"{name} double" for name in CLASSES),
            "pending array<long>",
        ]
        sums_df = map_batches(
            df,
            score_batches,
            ", ".join([*map(" ".join, passthrough_fields), *score_fields]),
        )
        if self.rare is not None:
            sums_df = _add_rare_weights(sums_df, self.rare)
        per_token = {
            f"log_{name}": col(name) / (col("n_words") + 1) + self.unknown[name]
            for name in CLASSES
        }
        return sums_df.withColumns(per_token).drop("pending", *CLASSES)


def prepare_likelihoods(
    models: ClassModels, broadcast_entries: int = BROADCAST_ENTRIES
) -> Likelihoods:
    """Broadcast at most ``broadcast_entries`` weights and keep the rest in a DataFrame."""
    # Every token is also the history of one token, so its two terms can be summed in advance.
    word_exprs = (
        f"float(continuation.{name} + backoff.{name}) AS {name}" for name in CLASSES
    )
    words_df = models.words.selectExpr(
        f"word | {ANY_HISTORY} AS entry", "n", *word_exprs
    )
    bigrams_df = models.bigrams.selectExpr(
        "bigram", "n", *(f"float(gain.{name})" for name in CLASSES)
    )
    weights_df = materialize(words_df.union(bigrams_df))
    cutoff = find_count_cutoff(weights_df, "n", broadcast_entries)
    frequent = weights_df.where(col("n") > cutoff).toArrow()
    weights = np.column_stack(
        [np.pad(frequent[name].to_numpy(), (0, 1)) for name in CLASSES]
    )
    rare_df = weights_df.where(col("n") <= cutoff).drop("n") if cutoff else None
    lookup = _BroadcastWeights(
        pd.Index(frequent["entry"].to_numpy()), weights, *_build_bitmap(rare_df)
    )
    return Likelihoods(
        weights_df.sparkSession.sparkContext.broadcast(lookup), rare_df, models.unknown
    )


def _build_bitmap(rare_df: DataFrame | None) -> tuple[int, np.ndarray]:
    """Return an odd bit count and a bitmap with bit ``entry % num_bits`` set for each entry."""
    if rare_df is None:
        return 1, np.zeros(1, np.int64)
    num_bits = min(rare_df.count() * _BITS_PER_ENTRY + 1, _MOST_BITS)
    nonzero_words = (
        rare_df.selectExpr(f"int(pmod(entry, {num_bits})) AS slot")
        .groupBy(expr("slot >> 6 AS place"))
        .agg(expr("bit_or(shiftleft(1L, slot & 63)) AS word"))
        .toArrow()
    )
    bitmap = np.zeros(num_bits // 64 + 1, np.int64)
    bitmap[nonzero_words["place"].to_numpy()] = nonzero_words["word"].to_numpy()
    return num_bits, bitmap


def _add_rare_weights(sums_df: DataFrame, rare_df: DataFrame) -> DataFrame:
    sums_df = materialize(sums_df.withColumn("row", monotonically_increasing_id()))
    rare_sums_df = (
        sums_df.select("row", explode("pending").alias("entry"))
        .join(rare_df, "entry")
        .groupBy("row")
        .agg(struct(*(F.sum(name).alias(name) for name in CLASSES)).alias("fetched"))
    )
    totals = {name: expr(f"{name} + coalesce(fetched.{name}, 0)") for name in CLASSES}
    return (
        sums_df.join(rare_sums_df, "row", "left")
        .withColumns(totals)
        .drop("row", "fetched")
    )

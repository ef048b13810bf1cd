"""Toxicity scoring with class-conditional Kneser-Ney language models.

A text's margin is its per-token log-likelihood under the toxic model minus that under the non-toxic
model. A logistic function, fitted on the training documents, converts the margin to a score.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, struct, tanh, when

from starloom.llm.corpus import doc_id, document_key, select_texts
from starloom.llm.kneser_ney import fit_class_models
from starloom.llm.likelihoods import BROADCAST_ENTRIES, Likelihoods, prepare_likelihoods
from starloom.llm.tables import broadcast_if_small, materialize_with_count

# Bin width and clipping bound for the margin histogram used in calibration.
_MARGIN_STEP, _MARGIN_REACH = 0.001, 5.0


@dataclass(frozen=True)
class ToxicityModel:
    """A calibrated classifier. ``threshold`` is the margin scoring 0.5, or None if a class was empty."""

    likelihoods: Likelihoods
    threshold: float | None
    slope: float

    def scored(self, df: DataFrame) -> DataFrame:
        """Replace the ``text`` column with its log-likelihoods and ``score``."""
        score = lit(0.0)
        if self.threshold is not None:
            sigmoid = 0.5 + 0.5 * tanh(
                (_log_likelihood_ratio() - self.threshold) * (self.slope / 2)
            )
            score = when(col("n_words") > 0, sigmoid).otherwise(0.0)
        return self.likelihoods.of(df).withColumn("score", score)


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, broadcast_entries: int = BROADCAST_ENTRIES
) -> ToxicityModel:
    """Train on the full text of every document that has a ``toxic`` value (0 or 1) in ``labels``.

    Null labels and labels without an id are ignored. A document with conflicting labels is toxic.
    ``broadcast_entries`` limits how many model entries are broadcast; the rest are joined.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
    label = F.max(col("toxic").cast("boolean")).cast("int").alias("label")
    valid_labels = broadcast_if_small(
        *materialize_with_count(valid_labels.groupBy(doc_id()).agg(label))
    )
    training_df = (
        select_texts(docs).join(valid_labels, "doc_id").select("text", "label")
    )
    likelihoods = prepare_likelihoods(fit_class_models(training_df), broadcast_entries)
    return ToxicityModel(likelihoods, *_calibrate(likelihoods.of(training_df)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score``, ``predicted``, word count and log-likelihoods for each input row.

    The score depends only on the text; null and duplicate ids pass through. A score of exactly 0.5
    counts as toxic. A text that is null or has no words scores 0, as does every text if the model
    was trained on only one class. Empty input returns no rows.
    """
    return model.scored(select_texts(docs)).selectExpr(
        "doc_id",
        "score",
        "int(score >= 0.5) AS predicted",
        "n_words",
        "log_ordinary",
        "log_toxic",
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    scores = model.scored(select_texts(docs, document_key()).drop("doc_id"))
    toxic_keys = broadcast_if_small(
        *materialize_with_count(scores.filter(col("score") >= threshold).select("key"))
    )
    keyed_docs = docs.select(document_key(), struct("*").alias("row"))
    return keyed_docs.join(toxic_keys, "key", "left_anti").select("row.*")


def _log_likelihood_ratio() -> Column:
    return col("log_toxic") - col("log_ordinary")


def _calibrate(likelihoods_df: DataFrame) -> tuple[float | None, float]:
    """Return the threshold that maximizes training F1 and the maximum-likelihood slope for it."""
    clipped = least(
        greatest(_log_likelihood_ratio(), lit(-_MARGIN_REACH)), lit(_MARGIN_REACH)
    )
    histogram = (
        likelihoods_df.groupBy(F.round(clipped / _MARGIN_STEP) * _MARGIN_STEP)
        .agg(F.sum("label"), F.sum(1 - col("label")))
        .collect()
    )
    margins, toxic, non_toxic = np.array(sorted(histogram), float).reshape(-1, 3).T
    if len(margins) < 2 or not toxic.any() or not non_toxic.any():
        return None, 0.0
    true_positives, predicted_positives = (
        n.sum() - np.cumsum(n)[:-1] for n in (toxic, toxic + non_toxic)
    )
    best_index = int((true_positives / (predicted_positives + toxic.sum())).argmax())
    threshold = margins[best_index : best_index + 2].mean()
    # Smooth the labels as in Platt scaling; otherwise separable classes would have no finite optimum.
    smoothed_targets = toxic * (1 - 1 / (toxic.sum() + 2)) + non_toxic / (
        non_toxic.sum() + 2
    )
    slopes = np.geomspace(1, 1 / _MARGIN_STEP, 61)
    logits = np.outer(slopes, margins - threshold)
    losses = np.logaddexp(0, logits) @ (toxic + non_toxic) - logits @ smoothed_targets
    return float(threshold), float(slopes[losses.argmin()])

"""Language identification by multinomial naive Bayes over hashed character n-grams.

Tasks count n-grams per language and Spark sums the partial counts. The log-probability matrix has a
size fixed by the parameters; it is broadcast and multiplied with sparse batches of n-gram counts.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit

from starloom.llm import arrays
from starloom.llm.corpus import select_texts
from starloom.llm.tables import materialize
from starloom.llm.tasks import Batches, map_batches

UNDETERMINED = "und"
_SPACE_CODE_POINT = ord(" ")


@dataclass(frozen=True)
class NgramHasher:
    """Hashes lower-cased n-grams of 1 to ``longest`` characters into ``2 ** bits`` buckets."""

    longest: int = 4
    bits: int = 17

    def __post_init__(self):
        if arrays.CHUNK_BYTES // arrays.ROW_BYTES << self.bits > 2**32:
            raise ValueError("A row number and a bucket must fit 32 bits together.")

    def occurrences(self, texts: pa.Array) -> np.ndarray:
        """Return ``row << bits | bucket`` for every n-gram that contains a letter."""
        padded = pc.binary_join_element_wise("", texts.cast(pa.string()), "", " ")
        code_points, offsets = arrays.code_points(pc.utf8_lower(padded))
        is_letter = arrays.unicode_table(np.strings.isalpha)[code_points]
        code_points = np.where(
            is_letter | (code_points > 127), code_points, _SPACE_CODE_POINT
        )
        rows = arrays.parent_indices(offsets).astype(np.uint32) << self.bits
        hashes = np.zeros_like(code_points)
        has_letter = np.zeros_like(is_letter)
        keys_by_length = []
        for end_offset in range(min(self.longest, len(code_points))):
            count = len(code_points) - end_offset
            hashes = (
                hashes[:count] ^ (hashes[:count] >> 15) ^ code_points[end_offset:]
            ) * 0x9E3779B1
            has_letter = has_letter[:count] | is_letter[end_offset:]
            keys = rows[:count] | (hashes >> (32 - self.bits))
            keys_by_length.append(
                keys[has_letter & (rows[:count] == rows[end_offset:])]
            )
        return np.concatenate(keys_by_length)

    def totals(self, texts: pa.Array) -> np.ndarray:
        """Return the n-gram count of each bucket across all texts."""
        totals = np.zeros(2**self.bits, np.int64)
        for chunk in arrays.iter_chunk_slices(texts):
            buckets = self.occurrences(texts[chunk]) & (len(totals) - 1)
            totals += np.bincount(buckets, minlength=len(totals))
        return totals

    def sparse_counts(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the count matrix in sparse COO format (rows, buckets, counts), sorted by row."""
        keys, counts = np.unique(self.occurrences(texts), return_counts=True)
        return keys >> self.bits, (keys & (2**self.bits - 1)).astype(np.intp), counts


@dataclass(frozen=True)
class LanguageModel:
    hasher: NgramHasher
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the most likely language of each text and its posterior probability."""
        best_indices = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        rows, buckets, counts = self.hasher.sparse_counts(texts)
        if self.languages and len(rows):
            starts = arrays.run_offsets(rows)[:-1]
            log_joint = self.log_priors[:, None] + np.stack(
                [
                    np.add.reduceat(log_probs[buckets] * counts, starts)
                    for log_probs in self.log_probabilities
                ]
            )
            best_indices[rows[starts]] = log_joint.argmax(axis=0)
            scores[rows[starts]] = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(
                axis=0
            )
        return pa.array([*self.languages, UNDETERMINED]).take(best_indices), scores


def fit_language_model(
    docs: DataFrame,
    hasher: NgramHasher = NgramHasher(),
    smoothing: float = 0.1,
    max_languages: int = 256,
) -> LanguageModel:
    """Fit the model on the full text of every row with a non-null ``lang``, including duplicates.

    Raises ``ValueError`` if there are more than ``max_languages`` languages, since the model must
    fit in memory on every executor.
    """

    def count_ngrams(batches: Batches) -> Batches:
        for batch in batches:
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                totals = hasher.totals(texts)
                if totals.any():
                    # Store the document count in an extra trailing bucket.
                    totals = np.append(totals, len(texts))
                    buckets = np.flatnonzero(totals)
                    langs = pa.repeat(lang, len(buckets))
                    yield pa.record_batch(
                        {"lang": langs, "bucket": buckets, "n": totals[buckets]}
                    )

    labelled_docs = select_texts(
        docs.filter("lang IS NOT NULL"), col("lang").cast("string")
    )
    partial_counts = map_batches(
        labelled_docs, count_ngrams, "lang string, bucket long, n long"
    )
    totals = materialize(
        partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    )
    languages = sorted(
        row.lang for row in totals.select("lang").distinct().take(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise ValueError(f"The documents name more than {max_languages} languages.")
    lang_index = array_position(lit(languages).cast("array<string>"), col("lang")) - 1
    entries = totals.select(lang_index.alias("place"), "bucket", "n").toArrow()
    matrix = np.zeros((len(languages), 2**hasher.bits + 1))
    matrix[entries["place"].to_numpy(), entries["bucket"].to_numpy()] = entries[
        "n"
    ].to_numpy()
    doc_counts = matrix[:, -1]
    ngram_counts = matrix[:, :-1] + smoothing
    log_probabilities = np.log(
        ngram_counts / ngram_counts.sum(axis=1, keepdims=True)
    ).astype(np.float32)
    return LanguageModel(
        hasher, languages, np.log(doc_counts / doc_counts.sum()), log_probabilities
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and its probability ``score`` for each input row.

    Predictions use only the text; null and duplicate ids pass through. A text that is null or has
    no letters gets ``und`` with score 0, as does every text if the model is empty. Ties go to the
    first language in code point order. Empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Batches) -> Batches:
        for batch in arrays.split_text_batches(batches):
            predictions, scores = broadcast_model.value.predict(batch["text"])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "lang_pred": predictions, "score": scores}
            )

    return map_batches(
        select_texts(docs), predict, "doc_id long, lang_pred string, score double"
    )

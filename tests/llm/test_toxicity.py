"""Tests for the toxicity classifier. All insults are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm import queries
from starloom.llm.corpus import assign_fold, read_documents, read_table, select_texts
from starloom.llm.kneser_ney import CLASSES, fit_class_models, hash_tokens
from starloom.llm.likelihoods import prepare_likelihoods
from starloom.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from tests.llm.samples import EDGE_CASE_ROWS, WORDS, documents, generate_text
from tests.support import sort_rows, rows_of

LABELS_SCHEMA = "doc_id long, toxic int"
UNSEEN = 1


def sample(doc_id: int) -> str:
    """Generate a text. Every fifth has a toxic unigram or a toxic bigram of two benign words."""
    insult = "Snarfwit!" if doc_id % 2 else "the soggy goblin"
    middle = "goblin the soggy" if doc_id % 5 else insult
    return f"{generate_text(doc_id, 30)} {middle} {generate_text(-doc_id - 10**6, 30)}"


@pytest.fixture(scope="module")
def training_docs(spark):
    return documents(spark, [(n, sample(n)) for n in range(600)])


@pytest.fixture(scope="module")
def model(spark, training_docs):
    labels = [
        *((n, int(n % 5 == 0)) for n in range(600)),
        (0, 0),
        (1, None),
        (None, 1),
        (-1, 1),
    ]
    return fit_toxicity_model(
        training_docs, spark.createDataFrame(labels, LABELS_SCHEMA)
    )


def with_labels(docs_df):
    return docs_df.selectExpr("text", "int(doc_id % 5 = 0) AS label")


@pytest.fixture(scope="module")
def models(training_docs):
    return fit_class_models(with_labels(training_docs))


@pytest.fixture(scope="module")
def log_probability(models):
    """Return a reference function computing per-class log P(word | history) from model tables."""
    words = models.words.collect()
    continuation = {row.word: row.continuation for row in words}
    backoff = {row.word: row.backoff for row in words}
    gain = {
        divmod(row.bigram % 2**64, 2**32): row.gain for row in models.bigrams.collect()
    }
    unknown = [models.unknown[name] for name in CLASSES]

    def compute_log_probability(history: int, word: int) -> np.ndarray:
        terms = continuation.get(word), backoff.get(history), gain.get((history, word))
        return np.sum([unknown, *(tuple(term) for term in terms if term)], axis=0)

    return compute_log_probability


def test_detects_toxic_unigrams_and_bigrams_in_unseen_texts(spark, model):
    scores_df = score_toxicity(
        documents(spark, [(n, sample(n)) for n in range(600, 800)]), model
    )
    assert rows_of(scores_df, "doc_id", "predicted") == [
        (n, int(n % 5 == 0)) for n in range(600, 800)
    ]
    assert all(0 < score < 1 for (score,) in rows_of(scores_df, "score"))


def test_conditional_probabilities_sum_to_one(models, log_probability):
    words = [word for (word,) in rows_of(models.words, "word")]
    assert len(words) > len(WORDS)
    for history in [*words[::50], UNSEEN]:
        vocab_mass = np.exp([log_probability(history, word) for word in words]).sum(
            axis=0
        )
        oov_mass = models.unknown_words * np.exp(log_probability(history, UNSEEN))
        assert np.allclose(vocab_mass + oov_mass, 1, atol=1e-9)


@pytest.mark.parametrize("broadcast_entries", [0, 300, 10**6])
def test_likelihoods_match_full_models_for_any_broadcast_size(
    spark, models, log_probability, scattered, broadcast_entries
):
    rows = list(
        enumerate(
            [sample(5), sample(10), sample(901), *(text for _, text in EDGE_CASE_ROWS)]
        )
    )
    likelihoods = prepare_likelihoods(models, broadcast_entries)
    assert len(likelihoods.excerpt.value.entries) <= broadcast_entries
    actual = (
        likelihoods.of(select_texts(documents(spark, rows))).orderBy("doc_id").collect()
    )
    for (_, text), row in zip(rows, actual, strict=True):
        tokens = hash_tokens(pa.array([text or ""]))[0].tolist()
        expected = np.mean(list(map(log_probability, [0, *tokens], tokens)), axis=0)
        assert np.allclose(
            [row.log_ordinary, row.log_toxic], expected, rtol=0, atol=1e-5
        )


def test_models_are_invariant_to_duplicates_and_partitioning(spark, models, scattered):
    rows = [(n, sample(n)) for n in [*range(600), *[5] * 300]]
    refit = fit_class_models(with_labels(documents(spark, rows, parts=7)))
    for table, columns in {
        "words": ("word", "n", "round(continuation.toxic + backoff.toxic, 6)"),
        "bigrams": ("bigram", "n", "round(gain.toxic, 6)"),
    }.items():
        assert rows_of(getattr(refit, table), *columns) == rows_of(
            getattr(models, table), *columns
        )


def test_drops_toxic_rows_with_null_or_duplicate_ids(spark, model):
    clean_rows = [(1, sample(901)), (1, sample(901)), (None, sample(902))]
    docs_df = documents(
        spark, [*clean_rows, (1, sample(905)), (None, sample(910)), (None, sample(910))]
    )
    assert rows_of(drop_toxic(docs_df, model), "doc_id", "text") == sort_rows(
        clean_rows
    )


def test_handles_edge_case_rows_and_empty_input(spark, odd_docs, no_docs, model):
    scores_df = score_toxicity(odd_docs, model)
    assert rows_of(scores_df, "doc_id", "predicted") == sort_rows(
        (doc_id, 0) for doc_id, _ in EDGE_CASE_ROWS
    )
    assert rows_of(scores_df.filter("doc_id IN (1, 2, 3)"), "score") == [(0.0,)] * 3
    assert rows_of(drop_toxic(odd_docs, model)) == rows_of(odd_docs)
    assert score_toxicity(no_docs, model).count() == 0


@pytest.mark.parametrize("labels", [[], [(1, 1), (5, 1)], [(5, 0), (6, 0)]])
def test_scores_are_zero_without_examples_of_both_classes(spark, odd_docs, labels):
    model = fit_toxicity_model(odd_docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert {row.score for row in score_toxicity(odd_docs, model).collect()} == {0.0}


def test_job_meets_f1_threshold_on_held_out_documents(spark, large_shop):
    assert (
        queries.read_training_labels(spark, large_shop)
        .filter(assign_fold(5) == 0)
        .isEmpty()
    )
    scores_df = queries.toxicity_scores(spark, large_shop)
    assert scores_df.count() == read_documents(spark, large_shop).count()
    held_out_df = scores_df.filter("held_out").join(
        read_table(spark, large_shop, "labels"), "doc_id"
    )
    [(f1,)] = rows_of(
        held_out_df, "2 * sum(toxic * predicted) / sum(toxic + predicted)"
    )
    assert f1 > 0.93

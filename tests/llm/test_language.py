import math
from collections import Counter

import pytest

from starloom.llm import queries
from starloom.llm.corpus import read_documents
from starloom.llm.language import NgramHasher, fit_language_model, identify_languages
from tests.llm.samples import EDGE_CASE_ROWS, documents
from tests.support import sort_rows, rows_of

SENTENCES = [
    (1, "the weather is nice and the children are playing outside", "en"),
    (2, "what a thing that was", "en"),
    (3, "das wetter ist schön und die kinder spielen draußen", "de"),
    (None, "погода хорошая и дети играют на улице", "ru"),
]


@pytest.fixture(scope="module")
def training_docs(spark):
    return documents(
        spark, [*SENTENCES, (5, "unlabelled", None), (6, None, "fr")], "lang string"
    )


def test_scores_match_reference_naive_bayes(spark, training_docs):
    def extract_ngrams(text: str) -> list[str]:
        text = f" {text} "
        ngrams = (text[i : i + n] for n in (1, 2) for i in range(len(text) - n + 1))
        return [ngram for ngram in ngrams if ngram.strip()]

    def compute_joint_score(text: str, lang: str) -> float:
        lang_sentences = [sentence for _, sentence, label in SENTENCES if label == lang]
        counts = Counter(
            ngram for sentence in lang_sentences for ngram in extract_ngrams(sentence)
        )
        total = counts.total() + 0.5 * 2**20
        return len(lang_sentences) * math.prod(
            (counts[ngram] + 0.5) / total for ngram in extract_ngrams(text)
        )

    model = fit_language_model(
        training_docs, NgramHasher(longest=2, bits=20), smoothing=0.5
    )
    texts = ["That", "und die", "is", "ДЕТИ"]
    predictions_df = identify_languages(documents(spark, list(enumerate(texts))), model)
    for doc_id, lang, score in predictions_df.collect():
        joint_scores = {
            label: compute_joint_score(texts[doc_id].lower(), label)
            for label in ("de", "en", "ru")
        }
        assert lang == max(joint_scores, key=joint_scores.get)
        assert score == pytest.approx(
            joint_scores[lang] / sum(joint_scores.values()), rel=1e-4
        )


def test_handles_edge_case_rows(spark, training_docs, no_docs):
    rows = [*EDGE_CASE_ROWS, (10, "12 + 3² 😀")]
    model = fit_language_model(training_docs)
    predictions_df = identify_languages(documents(spark, rows), model)
    assert rows_of(predictions_df, "doc_id") == sort_rows(row[:1] for row in rows)
    undetermined = rows_of(
        predictions_df.filter("lang_pred = 'und'"), "doc_id", "score"
    )
    assert undetermined == [(doc_id, 0.0) for doc_id in (None, 1, 2, 3, 10)]
    assert identify_languages(no_docs, model).count() == 0


def test_handles_ties_empty_training_data_and_language_limit(spark, training_docs):
    duplicates_df = documents(
        spark, [(1, "same", "y"), (2, "same", "x")], "lang string"
    )
    for train_df, expected in (
        (duplicates_df, ("x", 0.5)),
        (duplicates_df.limit(0), ("und", 0.0)),
    ):
        predictions_df = identify_languages(duplicates_df, fit_language_model(train_df))
        assert rows_of(predictions_df, "lang_pred", "score") == [expected] * 2
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_language_model(training_docs, max_languages=2)


def test_job_is_accurate_on_held_out_documents(spark, shop):
    predictions_df = queries.document_languages(spark, shop).join(
        read_documents(spark, shop), "doc_id"
    )
    held_out_df = predictions_df.filter("held_out")
    [(accuracy, count)] = rows_of(held_out_df, "avg(int(lang = lang_pred))", "count(*)")
    assert accuracy > 0.98 and count > 200

"""PII detection and redaction using weak supervision, with DataFrame functions only.

Patterns extract candidate spans, on which regex, gazetteer and context labelers vote. From the vote
counts, expectation-maximisation estimates each labeler's reliability per PII kind. Its soft labels
train a logistic span classifier, which also uses a candidate's length and adjacent characters.
Each document is processed within its row, so only the count aggregation needs a shuffle.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    concat,
    element_at,
    exp,
    expr,
    flatten,
    greatest,
    inline_outer,
    least,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    right,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
)

from starloom.llm.corpus import doc_id, sanitized_text
from starloom.llm.expressions import let, prefix_scan
from starloom.llm.label_model import (
    ABSTAIN,
    AGAINST,
    FOR,
    LabelModel,
    fit_classifier,
    fit_label_model,
)
from starloom.llm.pii_kinds import PII_KINDS, NON_PII_KEYWORDS, PiiKind, any_of
from starloom.llm.tables import materialize

LABELERS = ("regex", "gazetteer", "context")
CONTEXT_CHARACTERS = 32
# Prior vote probabilities per labeler: (against, abstain, for) on a non-PII span and on a PII span.
_PRIOR_VOTES = np.array(
    [
        [[0.35, 0.30, 0.35], [0.02, 0.28, 0.70]],
        [[0.15, 0.77, 0.08], [0.01, 0.49, 0.50]],
        [[0.15, 0.83, 0.02], [0.01, 0.59, 0.40]],
    ]
)
_FEATURES, _LEVELS = 6, 3
_AT_MOST_TWO_WORDS = r"(?:\P{L}+\p{L}+){0,2}\P{L}*"


@dataclass(frozen=True)
class PiiSpanClassifier:
    """The label model for each PII kind and the classifier weights trained from it."""

    label_models: dict[str, LabelModel]
    weights: np.ndarray

    def reliabilities(self, kind: str) -> dict[str, float]:
        return dict(zip(LABELERS, self.label_models[kind].reliabilities.tolist()))

    def accepted(self, candidates: Column) -> Column:
        """Return the candidates classified as PII, each with the classifier's ``confidence``."""
        weights = expr(f"array({', '.join(f'{w:.9f}D' for w in self.weights.ravel())})")
        kind_names = lit([kind.name for kind in PII_KINDS])
        is_rule_based = lit([kind.certain for kind in PII_KINDS])

        def score_span(span: Column) -> Column:
            terms = transform(
                span["features"],
                lambda x, i: weights[(span["kind"] * _FEATURES + i) * _LEVELS + x],
            )
            logit = aggregate(terms, lit(0.0), lambda acc, term: acc + term)
            return span.withField("confidence", 1 / (1 + exp(-logit)))

        def is_pii(span: Column) -> Column:
            passes_rule = span["features"][LABELERS.index("regex")] == FOR
            return when(is_rule_based[span["kind"]], passes_rule).otherwise(
                span["confidence"] >= 0.5
            )

        return transform(
            F.filter(transform(candidates, score_span), is_pii),
            lambda span: span.withField("kind", kind_names[span["kind"]]).dropFields(
                "features"
            ),
        )


def fit_span_classifier(docs: DataFrame) -> PiiSpanClassifier:
    """Fit the classifier on all candidates in the full texts, using the priors if there are none."""
    return _fit_from_candidates(
        docs.select(let(sanitized_text(), _find_candidates).alias("candidates"))
    )


def detect_pii(
    docs: DataFrame, classifier: PiiSpanClassifier | None = None
) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans``, with spans in ``PII_KINDS`` order, then by start.

    A span has ``kind``, ``start`` and exclusive ``end`` in code points, the same offsets in UTF-8
    bytes, and ``confidence``. Well-formed emails, IPv4 addresses, card and international phone
    numbers are always reported. The classifier, fitted on ``docs`` unless provided, detects the
    other kinds. Spans of one kind are leftmost matches and never overlap, but those of different
    kinds may. A null or empty text has no spans. Null and duplicate ids pass through, other columns
    are ignored, and empty input returns no rows.
    """
    candidates_df = docs.select(
        doc_id(), let(sanitized_text(), _find_candidates).alias("candidates")
    )
    if classifier is None:
        candidates_df = materialize(candidates_df)
        classifier = _fit_from_candidates(candidates_df)
    return candidates_df.select(
        "doc_id", classifier.accepted(col("candidates")).alias("spans")
    )


def redact_personal_data(
    docs: DataFrame, classifier: PiiSpanClassifier | None = None
) -> DataFrame:
    """Replace each span found by ``detect_pii`` with a placeholder such as ``[EMAIL]``.

    All rows and columns are preserved. Overlapping spans collapse into the first span's placeholder.
    Texts without spans, including nulls, are unchanged.
    """
    classifier = classifier or fit_span_classifier(docs)

    def to_byte_span(span: Column) -> Column:
        start = span["byte_start"].alias("start")
        end = span["byte_end"].alias("end")
        return struct(start, end, span["kind"].alias("kind"))

    df = docs.select(struct("*").alias("row"), sanitized_text().alias("text"))
    df = df.withColumn("candidates", _find_candidates(col("text")))
    byte_spans = transform(classifier.accepted(col("candidates")), to_byte_span)
    df = df.withColumn("spans", sort_array(byte_spans))
    redacted = coalesce(_redact_spans(col("text"), col("spans")), "row.text")
    return df.select(inline_outer(array(col("row").withField("text", redacted))))


def _fit_from_candidates(candidates_df: DataFrame) -> PiiSpanClassifier:
    # Use inline_outer so Spark does not infer a filter that would extract all candidates twice.
    spans_df = candidates_df.select(inline_outer("candidates"))
    # Safe to collect: there are at most len(PII_KINDS) * _LEVELS ** _FEATURES groups.
    feature_counts = sorted(
        row for row in spans_df.groupBy("kind", "features").count().collect() if row[1]
    )
    models, weights = {}, []
    for kind_index, kind in enumerate(PII_KINDS):
        kind_rows = [row for row in feature_counts if row["kind"] == kind_index]
        features = np.array([row["features"] for row in kind_rows], int).reshape(
            -1, _FEATURES
        )
        counts = np.array([row["count"] for row in kind_rows], float)
        prior = LabelModel(kind.share, _PRIOR_VOTES)
        models[kind.name] = fit_label_model(features[:, : len(LABELERS)], counts, prior)
        weights.append(fit_classifier(features, counts, models[kind.name], _LEVELS))
    return PiiSpanClassifier(models, np.array(weights))


def _find_candidates(text: Column) -> Column:
    def extract_all_kinds(flags: Column) -> Column:
        return array(
            *(
                when(flags[kind.needs], _extract_matches(text, kind))
                for kind in PII_KINDS
            )
        )

    prefilters = {
        "at_sign": text.contains("@"),
        "digit": text.rlike("[0-9]"),
        "text": text != "",
    }
    matches_by_kind = let(
        struct(*(check.alias(name) for name, check in prefilters.items())),
        extract_all_kinds,
    )
    return flatten(
        transform(
            F.filter(matches_by_kind, lambda matches: matches.isNotNull()), _locate
        )
    )


def _extract_matches(text: Column, kind: PiiKind) -> Column:
    """Return the ``values`` matching a kind's pattern and the ``gaps`` around them, or null if none."""

    def with_gaps(values: Column) -> Column:
        kind_index = lit(PII_KINDS.index(kind))
        gaps = split(text, kind.pattern)
        matches = struct(
            kind_index.alias("kind"), values.alias("values"), gaps.alias("gaps")
        )
        return when(size(values) > 0, matches)

    return let(regexp_extract_all(text, lit(kind.pattern), 0), with_gaps)


def _locate(matches: Column) -> Column:
    """Convert matches to spans with offsets and features.

    Spark does not expose match offsets, so they are derived from cumulative match and gap lengths.
    """
    kind_index = matches["kind"]
    values = matches["values"]
    gaps = matches["gaps"]

    def compute_ends(length_fn: Callable[[Column], Column]) -> Column:
        deltas = transform(
            values, lambda value, i: length_fn(gaps[i]) + length_fn(value)
        )
        return prefix_scan(deltas, operator.add)

    def build_span(match: Column, i: Column) -> Column:
        value = match["value"]
        end = match["end"]
        byte_end = match["byte_end"]
        return struct(
            kind_index.alias("kind"),
            (end - length(value)).alias("start"),
            end.alias("end"),
            (byte_end - octet_length(value)).alias("byte_start"),
            byte_end.alias("byte_end"),
            _build_features(
                kind_index, value, match["before"], gaps[i + 1].substr(1, 1)
            ).alias("features"),
        )

    left_contexts = transform(
        values, lambda _, i: right(gaps[i], lit(CONTEXT_CHARACTERS))
    )
    end_offsets = compute_ends(length).alias("end"), compute_ends(octet_length).alias(
        "byte_end"
    )
    zipped = arrays_zip(
        values.alias("value"), left_contexts.alias("before"), *end_offsets
    )
    return transform(zipped, build_span)


def _build_features(
    kind_index: Column, value: Column, left_context: Column, right_context: Column
) -> Column:
    """Encode the labeler votes, length bucket, and left and right delimiters, each as 0 to 2."""

    def dispatch_by_kind(predicate: Callable[[PiiKind], Column]) -> Column:
        return coalesce(
            *(
                when(kind_index == i, predicate(kind))
                for i, kind in enumerate(PII_KINDS)
            )
        )

    def vote(negative: Column, positive: Column) -> Column:
        return when(negative, AGAINST).when(positive, FOR).otherwise(ABSTAIN)

    def in_gazetteer(pattern: str) -> Column:
        return value.rlike(f"(?iu){pattern}")

    def preceded_by(keywords: str) -> Column:
        return left_context.rlike(
            rf"(?iu)(?<!\p{{L}}){any_of(keywords)}{_AT_MOST_TWO_WORDS}$"
        )

    return array(
        let(
            dispatch_by_kind(lambda kind: kind.well_formed(value)),
            lambda valid: vote(~valid, valid),
        ),
        vote(
            dispatch_by_kind(lambda kind: in_gazetteer(kind.harmless)),
            dispatch_by_kind(lambda kind: in_gazetteer(kind.known)),
        ),
        vote(
            preceded_by(NON_PII_KEYWORDS),
            dispatch_by_kind(lambda kind: preceded_by(kind.cues)),
        ),
        least(length(value) / 12, lit(2)).cast("int"),
        vote(left_context.rlike(r"[\w/#]\z"), left_context.rlike(r"""[:=] ?["']?\z""")),
        vote(right_context.rlike(r"[\w/]"), right_context.rlike("""["'>]""")),
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace the sorted spans with placeholders, or return null if there are no spans.

    The text is sliced as bytes because indexing a string by character is O(n).
    """

    def rebuild_text(text_bytes: Column, max_ends: Column) -> Column:
        def redact_span(span: Column, i: Column) -> Column:
            gap = substr(text_bytes, max_ends[i] + 1, span["start"] - max_ends[i]).cast(
                "string"
            )
            redacted = concat(gap, lit("["), upper(span["kind"]), lit("]"))
            return when(span["start"] >= max_ends[i], redacted)

        suffix = substr(text_bytes, element_at(max_ends, -1) + 1).cast("string")
        return concat(array_join(transform(spans, redact_span), ""), suffix)

    max_ends = prefix_scan(array_prepend(spans["end"], 0), greatest)
    inputs = struct(text.cast("binary").alias("content"), max_ends.alias("covered"))
    return when(
        size(spans) > 0, let(inputs, lambda x: rebuild_text(x["content"], x["covered"]))
    )

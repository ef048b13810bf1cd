"""Licence detection using the Dice coefficient over word bigrams, with DataFrame functions only.

A licence rarely spans a whole document, so sentences, lines and paragraph windows are compared too.
Two sets with a Dice coefficient of t differ in size by at most a factor of (2 - t) / t, which
prunes most templates before computing an intersection. Templates are embedded in the query plan as
literals and each document is processed within its row, so no join or shuffle is needed.
"""

import json
import math
from collections import Counter
from collections.abc import Callable, Sequence
from fractions import Fraction
from itertools import pairwise

import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    array_position,
    array_remove,
    concat,
    exists,
    flatten,
    from_json,
    get,
    least,
    lit,
    lower,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from starloom.llm.corpus import doc_id, sanitized_text
from starloom.llm.expressions import let
from starloom.llm.license_templates import (
    LICENSE_TERMS,
    LicenseTemplate,
    build_standard_templates,
)

WORD_SEPARATOR = r"[^\p{L}\p{N}]+"
SENTENCE_BREAK = r"(?<=[.!?])\s+"
# A line without letters or digits, such as a blank comment line, ends a paragraph.
PARAGRAPH_BREAK = r"\n(?:[^\p{L}\p{N}\n]*+\n)++"
_TEMPLATES_TYPE = (
    "array<struct<license: string, terms: string, bigrams: array<string>>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    threshold: float = 0.85,
) -> DataFrame:
    """Return ``doc_id``, ``license``, ``dice``, ``terms`` and ``licenses`` for each input row.

    Each text segment matches its most similar template if their Dice coefficient meets the
    threshold. ``licenses`` lists all matched licences, ``license`` is the one with the highest
    ``dice``, and ``terms`` holds the strictest terms among them. Ties are broken by the longer
    match, then by identifier. Case, punctuation and whitespace are ignored.

    If nothing matches, as for null or empty text, the list is empty and the other results are null.
    Null and duplicate ids pass through, other columns are ignored, and empty input returns no rows.
    """
    templates = build_standard_templates() if templates is None else templates
    min_dice = Fraction(threshold).limit_denominator(1000)
    if (
        not 0 < min_dice <= 1
        or not templates
        or not all(bigrams_of(t.text) for t in templates)
    ):
        raise ValueError(
            "The threshold must lie in (0, 1], and templates need two words or more."
        )
    records = [t._asdict() | {"bigrams": sorted(bigrams_of(t.text))} for t in templates]
    templates_col = from_json(lit(json.dumps(records)), _TEMPLATES_TYPE)
    keywords = sorted(select_prefilter_words(templates, min_dice))
    max_paragraphs = max(len(regex.split(PARAGRAPH_BREAK, t.text)) for t in templates)

    def has_keyword(segment: Column) -> Column:
        return exists(_words(segment), lambda word: word.isin(keywords))

    def match_segment(segment: Column) -> Column:
        return let(
            _bigrams(segment),
            lambda bigrams: _best_match(bigrams, templates_col, min_dice),
        )

    def find_matches(text: Column) -> Column:
        best = transform(
            _candidate_segments(text, max_paragraphs, has_keyword), match_segment
        )
        return when(has_keyword(text), sort_array(array_compact(best))).otherwise(
            array()
        )

    matches_df = docs.select(
        doc_id(), let(sanitized_text(), find_matches).alias("matches")
    )
    top_match = get("matches", 0)
    levels = lit(list(LICENSE_TERMS))
    strictness = transform(
        "matches", lambda match: array_position(levels, match["terms"])
    )
    return matches_df.select(
        "doc_id",
        top_match["license"].alias("license"),
        (-top_match["minus_dice"]).alias("dice"),
        get(levels, array_max(strictness).cast("int") - 1).alias("terms"),
        sort_array(array_distinct("matches.license")).alias("licenses"),
    )


def bigrams_of(text: str) -> set[str]:
    words = filter(None, regex.split(WORD_SEPARATOR, text.lower()))
    return set(map(" ".join, pairwise(words)))


def select_prefilter_words(
    templates: Sequence[LicenseTemplate], threshold: Fraction
) -> set[str]:
    """Select keywords such that every match contains one, letting most texts skip bigram extraction.

    A match shares at least t / (2 - t) of a template's bigrams. Words are selected greedily, long
    ones first as they tend to be rare, until too few bigrams remain uncovered to reach that bound.
    """
    keywords = set()
    for template in templates:
        bigrams = [set(bigram.split()) for bigram in sorted(bigrams_of(template.text))]
        min_overlap = math.ceil(len(bigrams) * threshold / (2 - threshold))
        while (
            len(bigrams := [words for words in bigrams if not words & keywords])
            >= min_overlap
        ):
            counts = Counter(word for words in bigrams for word in words)
            keywords.add(
                max(counts, key=lambda word: (min(len(word), 8), counts[word], word))
            )
    return keywords


def _words(text: Column) -> Column:
    return split(lower(text), WORD_SEPARATOR)


def _bigrams(text: Column) -> Column:
    def to_bigrams(words: Column) -> Column:
        pairs = transform(
            words, lambda word, i: concat(word, lit(" "), get(words, i + 1))
        )
        return array_distinct(array_compact(pairs))

    return let(array_remove(_words(text), ""), to_bigrams)


def _candidate_segments(
    text: Column, max_paragraphs: int, prefilter: Callable[[Column], Column]
) -> Column:
    """Return the full text plus the sentences, lines and paragraph windows passing the prefilter."""

    def build_windows(paragraphs: Column, candidate_mask: Column) -> Column:
        def build_windows_at(_: Column, i: Column) -> Column:
            lengths = sequence(lit(1), least(size(paragraphs) - i, lit(max_paragraphs)))
            valid_lengths = F.filter(
                lengths, lambda n: array_max(F.slice(candidate_mask, i + 1, n))
            )
            return transform(
                valid_lengths, lambda n: array_join(F.slice(paragraphs, i + 1, n), " ")
            )

        return flatten(transform(paragraphs, build_windows_at))

    windows = let(
        split(text, PARAGRAPH_BREAK),
        lambda paragraphs: let(
            transform(paragraphs, prefilter),
            lambda mask: build_windows(paragraphs, mask),
        ),
    )
    short_segments = F.filter(
        concat(split(text, SENTENCE_BREAK), split(text, r"\R")), prefilter
    )
    return array_distinct(concat(short_segments, windows, array(text)))


def _best_match(bigrams: Column, templates: Column, threshold: Fraction) -> Column:
    """Return the best template match for a bigram set, or null. Match structs sort best first."""

    def meets_threshold(overlap: Column, template: Column) -> Column:
        total = (size(bigrams) + size(template["bigrams"])).cast("long")
        return (
            overlap.cast("long") * (2 * threshold.denominator)
            >= total * threshold.numerator
        )

    def score_template(template: Column) -> Column:
        def build_match(overlap: Column) -> Column:
            dice = 2 * overlap / (size(bigrams) + size(template["bigrams"]))
            fields = (template[field].alias(field) for field in ("license", "terms"))
            match = struct(
                (-dice).alias("minus_dice"), (-overlap).alias("minus_common"), *fields
            )
            return when(meets_threshold(overlap, template), match)

        return let(size(array_intersect(bigrams, template["bigrams"])), build_match)

    def within_size_bounds(template: Column) -> Column:
        return meets_threshold(
            least(size(bigrams), size(template["bigrams"])), template
        )

    return array_min(transform(F.filter(templates, within_size_bounds), score_template))

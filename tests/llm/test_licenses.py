import random
import textwrap

import pytest

from starloom.llm import license_templates as texts
from starloom.llm import queries
from starloom.llm.corpus import read_documents
from starloom.llm.license_templates import LicenseTemplate, build_standard_templates
from starloom.llm.licenses import bigrams_of, scan_licenses
from tests.llm.samples import LONG_TEXT, EDGE_CASE_ROWS, documents, generate_text
from tests.support import sort_rows, rows_of


def scan(spark, contents: list[str], *args) -> list[tuple]:
    result_df = scan_licenses(documents(spark, list(enumerate(contents))), *args)
    return [row[1:] for row in rows_of(result_df)]


def test_detects_licenses_embedded_in_text(spark):
    comment = textwrap.indent(texts.APACHE_HEADER, " * ", lambda line: True)
    contents = [
        f"Copyright 2031 Nobody\n\n{texts.MIT.upper()}",
        f"/*\n{comment}\n */\n\n{generate_text(1, 300)}",
        f"{LONG_TEXT}. Released under the ISC license! {generate_text(2, 20)}",
        f"{generate_text(3, 50)}\nLicensed under CC BY-NC 4.0.\nReleased under the MIT License.",
        "Licensed under the bridge, the MIT crew reserved all rights.",
    ]
    assert scan(spark, contents) == [
        ("MIT", 1.0, "permissive", ["MIT"]),
        ("Apache-2.0", 1.0, "permissive", ["Apache-2.0"]),
        ("ISC", 1.0, "permissive", ["ISC"]),
        ("CC-BY-NC-4.0", 1.0, "restricted", ["CC-BY-NC-4.0", "MIT"]),
        (None, None, None, []),
    ]


def test_pruning_has_no_false_negatives(spark):
    rng = random.Random(1)
    templates = build_standard_templates()
    contents = []
    for template in templates * 3:
        words = template.text.replace(".", " ").split()
        contents.append(
            " ".join(word if rng.random() > 0.07 else "x" for word in words)
        )
    template_bigrams = [bigrams_of(template.text) for template in templates]
    expected = []
    for doc_bigrams in map(bigrams_of, contents):
        best_score = max(
            2 * len(doc_bigrams & other) / (len(doc_bigrams) + len(other))
            for other in template_bigrams
        )
        expected.append(best_score if best_score >= 0.85 else None)
    assert None in expected and [row[1] for row in scan(spark, contents)] == expected


def test_threshold_is_inclusive_and_ties_break_by_license_id(spark):
    templates = [
        LicenseTemplate(license_id, "copyleft", "a b c d e")
        for license_id in ("Y", "X")
    ]
    actual = scan(spark, ["a b c d z", "a b c z z"], templates, 0.75)
    assert actual == [("X", 0.75, "copyleft", ["X"]), (None, None, None, [])]
    with pytest.raises(ValueError, match="two words"):
        scan(spark, [], [LicenseTemplate("Z", "copyleft", "word")])


def test_handles_edge_case_rows(odd_docs, no_docs):
    expected = sort_rows((doc_id, None, None, None, []) for doc_id, _ in EDGE_CASE_ROWS)
    assert rows_of(scan_licenses(odd_docs)) == expected
    assert scan_licenses(no_docs).count() == 0


def test_job_flags_exactly_the_documents_with_license_notices(spark, shop):
    expected_df = read_documents(spark, shop).filter(
        "text RLIKE '(?i)licensed|MIT License|All rights'"
    )
    result_df = queries.document_licenses(spark, shop).filter("licenses <> ''")
    assert rows_of(result_df, "doc_id") == rows_of(expected_df, "doc_id") != []

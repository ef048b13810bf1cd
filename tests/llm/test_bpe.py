import random
import sys
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm import queries, tokenizer
from starloom.llm.bpe import decode_documents, encode_documents, tokenizer_path
from starloom.llm.tokenizer import Tokenizer
from tests.llm.samples import EDGE_CASE_ROWS, generate_text
from tests.support import sort_rows, rows_of

FRAGMENTS = [
    *"aestAΣİé1²'!.😀漢\0\x1c\x85\xa0\u0301\u2003\u3000",
    *(
        " ",
        "  ",
        "\n",
        "\t",
        "\r\n",
        "'re",
        "the",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|",
    ),
]


@pytest.fixture(
    scope="module", params=[queries.BYTE_VOCABULARY, queries.WORD_VOCABULARY]
)
def pair(request):
    path = tokenizer_path(request.param)
    return Tokenizer(path), tokenizers.Tokenizer.from_file(path)


def assert_same_ids(pair, texts: list[str]) -> None:
    encoder, reference = pair
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected_encodings = reference.encode_batch(texts, add_special_tokens=False)
    for text, actual, expected in zip(
        texts, np.split(ids, offsets[1:-1]), expected_encodings
    ):
        assert actual.tolist() == expected.ids, ascii(text)


@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(st.text(), max_size=8))
def test_encoding_matches_reference_for_arbitrary_text(pair, texts):
    assert_same_ids(pair, texts)


def test_encodes_whitespace_contractions_and_special_tokens(pair):
    rng = random.Random(1)
    assert_same_ids(
        pair, ["".join(rng.choices(FRAGMENTS, k=n % 12)) for n in range(6000)]
    )


def test_encodes_characters_across_unicode_ranges(pair):
    code_points = [
        *range(0x3000),
        *range(0x4E00, 0xA000, 7),
        *range(0xE000, sys.maxunicode, 211),
    ]
    assert_same_ids(
        pair, [f"a{chr(cp)}1 {chr(cp) * 2}. {chr(cp)}" for cp in code_points]
    )


def test_encodes_long_words(pair):
    words = [
        "a" * 20_001,
        "=" * 777,
        generate_text(1, 900).replace(" ", ""),
        " " * 300 + "x",
        "ab" * 33,
    ]
    assert_same_ids(pair, words)


def test_phrase_cache_eviction_does_not_change_encoding(pair, monkeypatch):
    monkeypatch.setattr(tokenizer, "_REMEMBERED_PHRASES", 40)
    for seed in range(4):
        assert_same_ids(pair, [generate_text(seed, 200), generate_text(seed + 1, 200)])


def test_verification_flags_exactly_the_incorrect_merge_proposals(pair):
    encoder, rng = pair[0], random.Random(2)
    words = ["".join(rng.choices("aeinrst", k=1 + n % 11)) for n in range(5000)]
    symbols, offsets = encoder.symbols(pa.array(words))
    proposed = encoder.merges.propose(symbols, offsets)
    merged = encoder.merges.merge(symbols, offsets)
    mismatches = np.flatnonzero(
        np.logical_or.reduceat(proposed != merged, offsets[:-1])
    )
    assert 0 < len(mismatches) < len(words)
    assert (
        encoder.merges.failing_words(proposed, offsets).tolist() == mismatches.tolist()
    )


def test_round_trips_edge_case_rows(odd_docs, no_docs):
    path = tokenizer_path(queries.BYTE_VOCABULARY)
    decoded_df = decode_documents(encode_documents(odd_docs, path), path)
    assert rows_of(decoded_df) == sort_rows(
        (doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS
    )
    assert encode_documents(no_docs, path).count() == 0


def test_decoding_matches_reference_for_arbitrary_ids(spark):
    path = tokenizer_path(queries.BYTE_VOCABULARY)
    rng = random.Random(3)
    id_lists = [rng.choices([*range(400), 50_256, 70_000], k=9) for _ in range(300)]
    rows = [*enumerate(id_lists), (300, None), (301, [64, None, -1])]
    decoded_df = decode_documents(
        spark.createDataFrame(rows, "doc_id long, ids array<int>"), path
    )
    expected = tokenizers.Tokenizer.from_file(path).decode_batch(
        id_lists, skip_special_tokens=False
    )
    assert rows_of(decoded_df) == list(enumerate([*expected, "", "a"]))


def test_job_hashes_token_ids_and_decoded_text(spark, shop):
    reference = tokenizers.Tokenizer.from_file(tokenizer_path(queries.BYTE_VOCABULARY))
    table = pq.read_table(f"{shop}/documents.parquet").to_pydict()
    expected = []
    encodings = reference.encode_batch(table["text"])
    for doc_id, text, encoding in zip(table["doc_id"], table["text"], encodings):
        hash_inputs = (",".join(map(str, encoding.ids)), text)
        expected.append(
            (
                doc_id,
                len(encoding.ids),
                *(sha256(s.encode()).hexdigest() for s in hash_inputs),
            )
        )
    assert rows_of(queries.token_round_trip(spark, shop)) == sort_rows(expected)

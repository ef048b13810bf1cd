import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
import tokenizers

from starloom.llm import packing, queries
from starloom.llm.bpe import tokenizer_path
from starloom.llm.packing import SequenceLimits, pack_documents, pack_examples, bin_pack
from tests.llm.brute_force import unpack
from tests.llm.samples import EDGE_CASE_ROWS
from tests.support import sort_rows, rows_of

EXAMPLES_SCHEMA = "doc_id long, ids array<int>, answer array<boolean>"


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(tokenizer_path(queries.WORD_VOCABULARY))


def test_bin_pack_matches_pieces_to_remaining_capacity():
    # Packing by length alone would leave the two long answers in a sequence each, as they cannot share one.
    demands = np.array([[50, 1, 5], [50, 1, 5], [50, 1, 45], [50, 1, 45]])
    assert bin_pack(demands, SequenceLimits(100, 8, 50)) == [[2, 0], [3, 1]]
    assert bin_pack(np.ones((5, 3), int), SequenceLimits(100, 2, 100)) == [
        [0, 1],
        [2, 3],
        [4],
    ]


def test_instruction_packing_respects_all_limits_across_pools(spark):
    rng = random.Random(1)
    limits = SequenceLimits(tokens=96, segments=5, loss_tokens=48)
    rows = []
    for doc_id in range(2 * packing.POOL_PIECES):
        prompt_len, answer_len = rng.randint(1, 30), rng.randint(
            0, 25 if doc_id % 200 else 300
        )
        ids = [rng.randrange(50_000) for _ in range(prompt_len + answer_len)]
        rows.append((doc_id, ids, [False] * prompt_len + [True] * answer_len))
    examples_df = spark.createDataFrame(rows, EXAMPLES_SCHEMA).coalesce(1)
    pieces = pack_examples(examples_df, limits, "answer").collect()
    assert unpack(pieces, limits) == {doc_id: ids for doc_id, ids, _ in rows}
    for piece in pieces:
        assert piece.loss_tokens == sum(
            rows[piece.doc_id][2][piece.start :][: piece.length]
        )
    num_sequences = len({piece.sequence_id for piece in pieces})
    assert sum(piece.length for piece in pieces) > 0.9 * limits.tokens * num_sequences

    reversed_df = spark.createDataFrame(rows[::-1], EXAMPLES_SCHEMA).coalesce(1)
    assert pack_examples(reversed_df, limits, "answer").collect() == pieces


def test_packs_edge_case_examples(spark):
    rows = [(1, None, None), (2, [], []), (None, [7, None, 8, 9], [False, False, None])]
    rows += [(3, [5], None)] * 2
    pieces_df = pack_examples(
        spark.createDataFrame(rows, EXAMPLES_SCHEMA), loss_mask="answer"
    )
    assert unpack(pieces_df.collect(), SequenceLimits()) == {None: [7, 8, 9], 3: [5, 5]}
    assert rows_of(pieces_df, "doc_id", "loss_tokens") == [(None, 2), (3, 1), (3, 1)]


def test_packs_edge_case_documents(odd_docs, no_docs, library):
    pieces = pack_documents(
        odd_docs, tokenizer_path(queries.WORD_VOCABULARY), end_id=1
    ).collect()
    expected = [
        (doc_id, [*library.encode(text or "").ids, 1])
        for doc_id, text in EDGE_CASE_ROWS
    ]
    tokens_by_doc = unpack(pieces, SequenceLimits())
    assert all(
        tokens_by_doc[doc_id] == ids
        for doc_id, ids in expected
        if doc_id in (1, 2, 3, 4, -9)
    )
    doc_lengths = [
        (piece.doc_id, piece.doc_tokens) for piece in pieces if piece.start == 0
    ]
    assert sort_rows(doc_lengths) == sort_rows(
        (doc_id, len(ids)) for doc_id, ids in expected
    )
    assert queries.build_packed_pieces(no_docs).count() == 0


def test_job_packs_each_token_once_with_little_padding(spark, shop, library):
    table = pq.read_table(f"{shop}/documents.parquet").to_pydict()
    encoded_docs = zip(table["doc_id"], library.encode_batch(table["text"]))
    remaining = {
        doc_id: np.array([*encoding.ids, 1], "<u4") for doc_id, encoding in encoded_docs
    }
    pieces = queries.packing_layout(spark, shop).collect()
    for piece in sorted(pieces):
        assert piece.start + len(remaining[piece.doc_id]) == piece.doc_tokens
        piece_tokens, remaining[piece.doc_id] = np.split(
            remaining[piece.doc_id], [piece.length]
        )
        assert zlib.crc32(piece_tokens) == piece.ids_crc32
    assert not any(map(len, remaining.values()))
    assert sum(p.length for p in pieces) > 0.98 * 2048 * len(
        {p.sequence_id for p in pieces}
    )

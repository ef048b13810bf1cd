"""Sequence packing as vector bin packing.

Each piece consumes tokens, one segment and loss tokens, and a sequence limits all three. The open
sequence is filled greedily with the fitting piece whose demand has the largest dot product with the
remaining capacity (Panigrahy et al., "Heuristics for Vector Bin Packing", 2011).

Each task packs its own partition in pools of bounded size, so tokens are never shuffled. The last
sequence of a pool carries over to the next pool, leaving one incomplete sequence per task.
"""

from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from starloom.llm import arrays
from starloom.llm.bpe import ENCODE_BATCH_BYTES, broadcast_tokenizer
from starloom.llm.corpus import doc_id, select_texts
from starloom.llm.tasks import Batches, map_batches

POOL_PIECES = 2048
_INTEGER_COLUMNS = (
    "doc_id",
    "start",
    "doc_tokens",
    "loss_tokens",
    "length",
    "sequence_id",
    "offset",
)
_PIECE_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _INTEGER_COLUMNS), ("ids", pa.binary())]
)
Example = tuple[int | None, np.ndarray, np.ndarray | None]


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for one packed sequence."""

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError("Every limit must be at least 1.")


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    loss_tokens: int
    length: int
    ids: bytes


def pack_examples(
    examples: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    loss_mask: str | None = None,
) -> DataFrame:
    """Pack rows of ``doc_id`` and token ``ids``, such as instruction-response pairs.

    ``loss_mask`` names a boolean array column that is true for tokens contributing to the loss. It
    defaults to true where omitted, null or too short. An example is split only if it exceeds a
    limit on its own.

    Returns one row per piece: ``doc_id``, ``start`` within the example's ``doc_tokens``, ``length``,
    ``loss_tokens``, ``sequence_id``, ``offset`` within that sequence (with no gaps), and ``ids`` as
    little-endian uint32 values. Sequence ids are unique but not consecutive. Null tokens are
    dropped, and an example without tokens produces no piece. Rows with null or duplicate ids are
    still packed. Ties between pieces go to the smaller id. Empty input returns no rows; other
    columns are ignored.
    """

    def read_examples(batches: Batches) -> Iterator[Example]:
        for batch in batches:
            for example_id, ids, mask in zip(
                batch["doc_id"].to_pylist(), batch["ids"], batch["mask"]
            ):
                is_loss_token = np.ones(len(ids), bool)
                if mask.is_valid:
                    mask_values = mask.values[: len(ids)].fill_null(True)
                    is_loss_token[: len(mask_values)] = mask_values
                non_null = np.asarray(ids.values.is_valid())
                yield example_id, ids.values.drop_null().to_numpy(), is_loss_token[
                    non_null
                ]

    mask = (
        (col(loss_mask) if loss_mask else lit(None))
        .cast("array<boolean>")
        .alias("mask")
    )
    df = examples.filter("ids IS NOT NULL").select(
        doc_id(), col("ids").cast("array<int>"), mask
    )
    return map_batches(
        _sort_deterministically(df),
        lambda batches: _pack_to_batches(read_examples(batches), limits),
        _PIECE_SCHEMA,
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
) -> DataFrame:
    """Tokenize full texts, append ``end_id`` to each, and pack them as in ``pack_examples``.

    Every token contributes to the loss. A null or empty text produces only ``end_id``.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def tokenize(batches: Batches) -> Iterator[Example]:
        for batch in arrays.split_text_batches(batches, ENCODE_BATCH_BYTES):
            ids, offsets = tokenizer_broadcast.value.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            for example_id, start, end in zip(
                batch["doc_id"].to_pylist(), offsets, offsets[1:]
            ):
                yield example_id, ids[start:end], None

    df = _sort_deterministically(select_texts(docs))
    return map_batches(
        df, lambda batches: _pack_to_batches(tokenize(batches), limits), _PIECE_SCHEMA
    )


def bin_pack(demands: np.ndarray, limits: SequenceLimits) -> list[list[int]]:
    """Assign pieces, given as rows of (tokens, 1, loss tokens), to sequences."""
    capacity = np.array(astuple(limits))
    # Normalize by capacity, and weight each resource by how scarce it is in this pool.
    weighted = demands * demands.mean(axis=0) / capacity.astype(float) ** 3
    tokens, _, loss_tokens = demands.T.copy()
    sequences, num_unassigned = [], len(demands)
    while num_unassigned:
        remaining, piece_indices = capacity.copy(), []
        while (
            remaining[1]
            and (fits := (tokens <= remaining[0]) & (loss_tokens <= remaining[2])).any()
        ):
            best = int((weighted @ remaining.astype(float) * fits).argmax())
            piece_indices.append(best)
            remaining -= demands[best]
            tokens[best] = limits.tokens + 1
        sequences.append(piece_indices)
        num_unassigned -= len(piece_indices)
    return sequences


def _sort_deterministically(df: DataFrame) -> DataFrame:
    """Sort within partitions so task retries build the same sequences regardless of input order."""
    return df.sortWithinPartitions(*df.columns)


def _split_example(example: Example, limits: SequenceLimits) -> Iterator[Piece]:
    example_id, ids, is_loss_token = example
    loss_offsets = (
        np.arange(len(ids) + 1)
        if is_loss_token is None
        else arrays.lengths_to_offsets(is_loss_token)
    )
    start = 0
    while start < len(ids):
        max_end = (
            loss_offsets.searchsorted(loss_offsets[start] + limits.loss_tokens, "right")
            - 1
        )
        end = min(start + limits.tokens, int(max_end))
        loss_tokens = int(loss_offsets[end] - loss_offsets[start])
        id_bytes = ids[start:end].astype("<u4").tobytes()
        yield Piece(example_id, start, len(ids), loss_tokens, end - start, id_bytes)
        start = end


def _build_sequences(
    examples: Iterable[Example], limits: SequenceLimits
) -> Iterator[list[list[Piece]]]:
    """Yield the completed sequences for each pool of pieces."""

    def pack_pool(pool: list[Piece]) -> list[list[Piece]]:
        demands = np.array([(piece.length, 1, piece.loss_tokens) for piece in pool])
        return [
            [pool[i] for i in piece_indices]
            for piece_indices in bin_pack(demands, limits)
        ]

    pool = []
    for example in examples:
        for piece in _split_example(example, limits):
            pool.append(piece)
            if len(pool) >= POOL_PIECES + min(limits.segments, limits.tokens):
                *completed, pool = pack_pool(pool)
                yield completed
    if pool:
        yield pack_pool(pool)


def _pack_to_batches(examples: Iterable[Example], limits: SequenceLimits) -> Batches:
    sequence_id = TaskContext.get().partitionId() << 32
    for sequences in _build_sequences(examples, limits):
        rows = []
        for pieces in sequences:
            offset = 0
            for piece in pieces:
                rows.append((*piece[:-1], sequence_id, offset, piece.ids))
                offset += piece.length
            sequence_id += 1
        yield pa.record_batch(list(map(list, zip(*rows))), schema=_PIECE_SCHEMA)

"""BPE encoding and decoding of a corpus, using a broadcast vocabulary and no shuffle.

The algorithm is implemented in ``merges``: greedy longest match generates candidate tokens, every
adjacent pair is validated, and only words that fail validation fall back to exact merging.
"""

import os

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col

from starloom.llm import arrays
from starloom.llm.corpus import doc_id, select_texts
from starloom.llm.tasks import Batches, map_batches
from starloom.llm.tokenizer import Tokenizer

# Large enough to amortise the cost of the phrase cache lookup.
ENCODE_BATCH_BYTES = 2**22
_DECODE_BATCH_ROWS = 256


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Give the folder of {name}, or name it in TOKENIZER_DIR.")
    return os.path.join(folder, name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Load and broadcast a tokenizer. The file only needs to exist on the driver."""
    return spark.sparkContext.broadcast(Tokenizer(path))


def encode_documents(docs: DataFrame, path: str, round_trip: bool = False) -> DataFrame:
    """Encode each row's full text with the vocabulary at ``path``, giving ``doc_id`` and ``ids``.

    If ``round_trip`` is set, the same task also decodes the token ids into ``decoded``. Null or
    empty text produces no tokens. Null and duplicate document ids pass through, other columns are
    ignored, and empty input returns no rows.
    """
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, path)

    def encode(batches: Batches) -> Batches:
        for batch in arrays.split_text_batches(batches, ENCODE_BATCH_BYTES):
            ids = tokenizer_bc.value.encode(batch["text"])
            columns = {"doc_id": batch["doc_id"], "ids": arrays.to_list_array(*ids)}
            if round_trip:
                columns["decoded"] = tokenizer_bc.value.decode(*ids)
            yield pa.record_batch(columns)

    schema = "doc_id long, ids array<int>" + (", decoded string" if round_trip else "")
    return map_batches(select_texts(docs), encode, schema)


def decode_documents(encoded: DataFrame, path: str) -> DataFrame:
    """Decode each row of ``doc_id`` and ``ids`` into ``doc_id`` and ``text``.

    Null and unknown token ids are skipped, a null list is treated as empty, and invalid UTF-8 is
    replaced with U+FFFD. Vocabularies with end-of-word markers decode to normalised words, each
    followed by a space.
    """
    tokenizer_bc = broadcast_tokenizer(encoded.sparkSession, path)

    def decode(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, len(batch), _DECODE_BATCH_ROWS):
                chunk = batch[start : start + _DECODE_BATCH_ROWS]
                offsets = arrays.lengths_to_offsets(np.diff(chunk["ids"].offsets))
                text = tokenizer_bc.value.decode(
                    chunk["ids"].flatten().fill_null(-1).to_numpy(), offsets
                )
                yield pa.record_batch({"doc_id": chunk["doc_id"], "text": text})

    ids = coalesce(col("ids").cast("array<long>"), array()).alias("ids")
    return map_batches(
        encoded.select(doc_id(), ids), decode, "doc_id long, text string"
    )

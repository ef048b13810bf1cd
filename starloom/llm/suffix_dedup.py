"""Exact substring deduplication with a distributed suffix array.

Suffixes are range-partitioned by prefix, using range bounds sampled by Spark. Each bucket is
sorted with multikey quicksort and searched for repeats. Suffixes at bucket boundaries are then
compared in the same way using longer prefixes. This avoids skew: even a passage shared by a third
of the corpus is spread over many buckets.

Two optimisations reduce the data volume without missing a repeat. Only anchor suffixes are
considered (see ``suffixes``), and those with a unique prefix hash are filtered out before any
text is shuffled.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr, spark_partition_id, xxhash64

from starloom.llm import arrays, suffixes
from starloom.llm.corpus import KEY_TYPE, document_key, select_texts
from starloom.llm.groups import find_repeated_keys
from starloom.llm.suffixes import Runs
from starloom.llm.tables import bloom_prefilter, materialize, materialize_with_metrics
from starloom.llm.tasks import Batches, map_batches
from starloom.operators.frames import union_all

MAX_WINDOW = 2**15
_KEY_FIELD = f"key {KEY_TYPE}"
_ANCHOR_SCHEMA = (
    f"{_KEY_FIELD}, hash array<long>, place array<long>, echoes array<long>"
)
_RUN_SCHEMA = f"{_KEY_FIELD}, start int, lead int, bytes binary"
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 200, bucket_size: int = 50_000
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` UTF-8 bytes that occurs more than once.

    All occurrences are removed, including overlapping ones and those within one document. Matches
    are computed on the original input and never cross documents. Each task sorts about
    ``bucket_size`` suffixes, at 2 kB each.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal ``removed`` spans as
    (start, end) byte offsets, and the ``kept`` bytes, which are binary because a span boundary may
    split a multibyte character.

    Null text is treated as empty. Duplicate rows count as repeats of each other; null or duplicate
    ids do not affect the result. Empty input returns no rows, and other columns are ignored.
    """
    if not 1 <= min_bytes <= MAX_WINDOW or bucket_size < 8:
        raise ValueError(
            f"min_bytes must lie in 1..{MAX_WINDOW}, and a bucket hold 8 suffixes."
        )
    keyed_df = select_texts(docs, document_key()).drop("doc_id")
    # Salt with the partition id so that even fully duplicated rows do not skew one range.
    anchors = materialize(
        _find_anchors(keyed_df, min_bytes).withColumn("copy", spark_partition_id())
    )
    entries = anchors.selectExpr("inline(arrays_zip(hash, place))", "key", "copy")
    shared_anchors, metrics = materialize_with_metrics(
        find_repeated_keys(entries, "hash")
        .groupBy("key")
        .agg(collect_set("place").alias("places")),
        documents="count(*)",
        runs="coalesce(sum(size(places)), 0)",
    )
    candidates = _cap_duplicate_rows(
        bloom_prefilter(keyed_df, "key", shared_anchors, metrics["documents"])
    )
    runs = _extract_runs(candidates.join(shared_anchors, "key"), min_bytes)
    span_dfs = [anchors.selectExpr("key", "explode(echoes) AS span")]
    span_dfs += _find_repeated_spans(runs, metrics["runs"], min_bytes, bucket_size)
    doc_spans = materialize(
        union_all(span_dfs).groupBy("key").agg(collect_set("span").alias("spans"))
    )
    joined_df = keyed_df.join(doc_spans, "key", "left")
    joined_df = joined_df.selectExpr(
        "key.doc_id", "text", "coalesce(spans, array()) AS spans"
    )
    return map_batches(joined_df, _remove_spans, _RESULT_SCHEMA)


def _cap_duplicate_rows(keyed_df: DataFrame) -> DataFrame:
    """Keep at most two rows per key, which is enough to detect a repeat.

    Spark drops the extra rows before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key.doc_id"))
    return keyed_df.withColumn("copy", row_number).filter("copy <= 2").drop("copy")


def _find_anchors(keyed_df: DataFrame, window: int) -> DataFrame:
    """Return each document's runs as ``hash`` and ``place``, and its periodic spans as ``echoes``.

    A ``place`` bit-packs a run's start, window count and core offset. A span bit-packs its start
    and end.
    """

    def find_batch_anchors(batches: Batches) -> Batches:
        finder = suffixes.AnchorFinder(window)
        for batch in arrays.split_text_batches(batches):
            data, offsets = arrays.flat_bytes(batch["text"])
            runs, hashes = finder(data, offsets)
            is_periodic = suffixes.flag_periodic_runs(runs, hashes)
            span_rows, spans = _runs_to_spans([runs[is_periodic]], -offsets)
            runs = runs[~is_periodic]
            rows = np.arange(len(offsets))
            start = runs.start - offsets[runs.row]
            core_offset = runs.core - runs.start
            locations = start << 32 | runs.count << 16 | core_offset
            row_offsets = np.searchsorted(runs.row, rows)
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "hash": arrays.to_list_array(hashes[~is_periodic], row_offsets),
                    "place": arrays.to_list_array(locations, row_offsets),
                    "echoes": arrays.to_list_array(
                        spans, np.searchsorted(span_rows, rows)
                    ),
                }
            )

    return map_batches(keyed_df, find_batch_anchors, _ANCHOR_SCHEMA)


def _runs_to_spans(
    run_batches: list[Runs], shifts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and bit-packed spans covered by the runs.

    ``shifts`` converts buffer positions to document offsets.
    """
    starts = np.concatenate(
        [(runs.row << 32) + runs.start + shifts[runs.row] for runs in run_batches]
    )
    lengths = np.concatenate([runs.lengths for runs in run_batches])
    starts, ends = suffixes.merge_spans(starts, starts + lengths)
    return starts >> 32, starts << 32 | ends & (2**32 - 1)


def _runs_to_columns(
    runs: Runs, keys: pa.Array, shifts: np.ndarray
) -> dict[str, pa.Array | np.ndarray]:
    # Copy to bytes: Arrow never releases a memoryview, which would leak the underlying batch.
    content = runs.data.tobytes()
    ends = (runs.start + runs.lengths).tolist()
    return {
        "key": keys.take(runs.row),
        "start": (runs.start + shifts[runs.row]).astype(np.int32),
        "lead": (runs.core - runs.start).astype(np.int32),
        "bytes": pa.array(
            [content[a:b] for a, b in zip(runs.start.tolist(), ends)], pa.binary()
        ),
    }


def _extract_runs(candidates: DataFrame, window: int) -> DataFrame:
    """Return one row per run listed in ``places``, including its bytes."""

    def extract_batch_runs(batches: Batches) -> Batches:
        for batch in arrays.split_text_batches(batches):
            data, offsets = arrays.flat_bytes(batch["text"])
            locations = batch["places"].flatten().to_numpy()
            row = arrays.parent_indices(batch["places"].offsets.to_numpy())
            start = offsets[row] + (locations >> 32)
            count = locations >> 16 & 0xFFFF
            core = start + (locations & 0xFFFF)
            runs = Runs(
                data,
                window,
                suffixes.initial_anchor_span(window),
                row,
                start,
                count,
                core,
            )
            yield pa.record_batch(_runs_to_columns(runs, batch["key"], -offsets))

    return map_batches(candidates, extract_batch_runs, _RUN_SCHEMA)


def _find_repeated_spans(
    runs: DataFrame, n_runs: int, window: int, bucket_size: int
) -> Iterator[DataFrame]:
    """Yield repeated spans within buckets, then iterate on the boundary runs until none remain."""
    span = suffixes.initial_anchor_span(window)
    while n_runs:
        n_buckets = math.ceil(n_runs / bucket_size)
        partitioned_df = _range_partition_runs(
            runs, n_buckets, leading_bytes=window - span + 1
        )
        result_df = _search_buckets(partitioned_df, window, span, bounded=n_buckets > 1)
        result_df, metrics = materialize_with_metrics(result_df, runs="count(bytes)")
        yield result_df.filter("span IS NOT NULL").select("key", "span")
        runs = result_df.filter("bytes IS NOT NULL").drop("span")
        n_runs, span = metrics["runs"], max(span // 2, 1)


def _range_partition_runs(
    runs: DataFrame, n_buckets: int, leading_bytes: int
) -> DataFrame:
    """Range-partition runs by core. Secondary hash keys let a hot core span several partitions."""
    if n_buckets == 1:
        return runs.repartition(1)
    core = expr(f"substring(bytes, lead + 1, {leading_bytes})")
    return runs.repartitionByRange(
        n_buckets, core, xxhash64("bytes"), xxhash64("key", "start")
    )


def _search_buckets(
    partitioned_df: DataFrame, window: int, span: int, bounded: bool
) -> DataFrame:
    """Return one row per repeated ``span`` in each bucket.

    If ``bounded`` (the bucket has neighbours), also return its boundary runs, split in half.
    """

    def search_partition(batches: Batches) -> Batches:
        if not (nonempty_batches := list(filter(len, batches))):
            return
        bucket = pa.concat_batches(nonempty_batches)
        nonempty_batches.clear()
        data, offsets = arrays.flat_bytes(bucket["bytes"])
        start = offsets[:-1]
        count = np.diff(offsets) - window + 1
        shifts = bucket["start"].to_numpy() - start
        core = start + bucket["lead"].to_numpy()
        runs = Runs(data, window, span, np.arange(len(bucket)), start, count, core)
        repeated, boundary = suffixes.search_bucket(runs)
        rows, spans = _runs_to_spans(repeated, shifts)
        boundary_cols = _runs_to_columns(
            boundary.halves() if bounded else runs[:0], bucket["key"], shifts
        )
        tables = [
            pa.table(boundary_cols),
            pa.table({"key": bucket["key"].take(rows), "span": spans}),
        ]
        yield from pa.concat_tables(tables, promote_options="default").to_batches()

    return map_batches(partitioned_df, search_partition, f"{_RUN_SCHEMA}, span long")


def _remove_spans(batches: Batches) -> Batches:
    for batch in arrays.split_text_batches(batches, 2**22):
        data, offsets = arrays.flat_bytes(batch["text"])
        spans = batch["spans"].flatten().to_numpy()
        row = arrays.parent_indices(batch["spans"].offsets.to_numpy()) << 32
        starts, ends = suffixes.merge_spans(
            row | spans >> 32, row | spans & (2**32 - 1)
        )
        row = starts >> 32
        starts = starts & (2**32 - 1)
        ends = ends & (2**32 - 1)
        boundaries = (np.column_stack([starts, ends]) + offsets[row, None]).ravel()
        segment_lengths = np.diff(boundaries, prepend=0, append=len(data))
        retained_bytes = data[
            np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        ]
        row_offsets = np.searchsorted(row, np.arange(len(offsets)))
        retained_offsets = (
            offsets - arrays.lengths_to_offsets(ends - starts)[row_offsets]
        )
        removed_spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "removed": arrays.to_list_array(removed_spans, row_offsets),
                "kept": arrays.to_binary_array(retained_bytes, retained_offsets),
            }
        )

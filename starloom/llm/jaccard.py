"""Exact Jaccard self-join over word shingles, using prefix filtering and a bitmap prefilter.

Identical sets are deduplicated to one node. Each node is assigned to every size band that could
contain a smaller match, and each band is partitioned into tiles by the rare shingles in its nodes'
prefixes, so matching nodes always share a tile and unrelated ones rarely do. Within a tile,
popcounts of hashed bitmaps give an upper bound on the overlap. Only the remaining candidate pairs
are verified by intersecting their sorted sets.

The output is the connected components, so pairs already known to be connected are skipped. The
first pass verifies a spanning forest in each bounded block of a tile, which connects even a huge
near-duplicate cluster at linear cost. The second checks every pair still in different components.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from starloom.llm import arrays, groups
from starloom.llm.corpus import document_key, filter_documents, select_texts
from starloom.llm.graph import connected_components, spanning_forest, with_roots
from starloom.llm.shingles import (
    JaccardSimilarity,
    bitmap,
    overlap,
    overlap_upper_bounds,
    shingle_sets,
)
from starloom.llm.tables import (
    filter_most_frequent,
    bloom_prefilter,
    materialize,
    materialize_with_count,
)
from starloom.llm.tasks import Batches, map_batches
from starloom.sources.scratch import scratch_scope

BAND_RATIO = 1.5
BLOCK_ROWS = 256
BLOCK_SHINGLES = 2**24
# Number of frequent shingles sorted last for prefix filtering. The order does not affect results.
RANKED_SHINGLES = 500_000
_COUNT_BATCH_BYTES = 2**24
_SIGNATURE_SCHEMA = pa.schema(
    {
        "key": pa.struct({"doc_id": pa.int64(), "text_hash": pa.int64()}),
        "size": pa.int64(),
        "digest": pa.binary(),
        "prefix": pa.list_(pa.int64()),
        "spare": pa.int32(),
        "bands": pa.list_(pa.int32()),
    }
)
_SET_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["node", "set_id", "size"], pa.int64()),
        **dict.fromkeys(["bitmap", "shingles"], pa.binary()),
    }
)


@dataclass(frozen=True)
class JaccardJoin:
    """Result of a Jaccard self-join.

    ``documents`` has ``doc_id``, ``n_shingles``, ``component_id``, ``set_id`` and ``key``, where
    ``set_id`` is the smallest id with an identical shingle set. ``links`` has ``set_id``,
    ``other_set_id`` and ``jaccard`` for verified pairs that together span every component.
    """

    documents: DataFrame
    links: DataFrame


def jaccard_join(
    docs: DataFrame, words: int = 5, threshold: float = 0.8, every_link: bool = False
) -> JaccardJoin:
    """Link documents with Jaccard similarity >= ``threshold`` and find the connected components.

    The components are always exact. ``every_link`` also returns every matching pair of distinct
    sets, which is quadratic in both runtime and output rows for a large near-duplicate cluster.

    There is one output row per input row, and ``component_id`` is the smallest id in its component.
    A null or blank text has no shingles and matches nothing. A row with a null id matches nothing
    and has no component. Rows that share an id are versions of one document and share its
    component. Empty input returns no rows; other columns are ignored.
    """
    similarity = JaccardSimilarity(words, Fraction(threshold).limit_denominator(10_000))
    keyed_docs = select_texts(docs, document_key()).drop("doc_id")
    signatures = materialize(_compute_signatures(keyed_docs, similarity))
    nodes = materialize(_deduplicate_sets(signatures))
    members = materialize(_assign_tiles(nodes))
    sets = materialize(
        _recompute_sets(nodes.join(members, "node", "left_semi"), keyed_docs, words)
    )

    def find_links(cells: DataFrame, forest: bool) -> DataFrame:
        return _verify_pairs(
            _filter_candidate_pairs(cells, sets, similarity, forest), sets, similarity
        )

    build_initial_cells = (
        _build_cross_clique_cells if every_link else _build_diagonal_cells
    )
    singletons = members.withColumn("clique", col("set_id"))
    links = materialize(
        find_links(build_initial_cells(singletons), forest=not every_link)
    )
    roots = materialize(connected_components(links.drop("jaccard")))
    if not every_link:
        # The spanning forest already covers tiles with only two nodes in a single block.
        remaining = materialize(
            with_roots(
                members.where("n > least(2, block_rows)"), roots, "set_id", "clique"
            )
        )
        new_links, new_link_count = materialize_with_count(
            find_links(_build_cross_clique_cells(remaining), forest=False)
        )
        if new_link_count:
            links = links.union(new_links)
            roots = materialize(
                connected_components(roots.union(new_links.drop("jaccard")))
            )

    duplicate_sets = nodes.where("copies > 1").select(
        "digest", col("key.doc_id").alias("original")
    )
    set_id_expr = (
        "if(key.doc_id IS NULL, NULL, coalesce(original, key.doc_id)) AS set_id"
    )
    rows = signatures.join(duplicate_sets, "digest", "left")
    rows = materialize(
        rows.selectExpr("key.doc_id", "size AS n_shingles", set_id_expr, "key")
    )
    documents = _with_components(rows, roots)
    columns = ("doc_id", "n_shingles", "component_id", "set_id", "key")
    return JaccardJoin(documents.select(*columns), links)


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each component, preserving all columns.

    Rows with a null id are kept. Rows with the same id and text are deduplicated.
    """
    components = jaccard_join(docs, words, threshold).documents
    return filter_documents(
        docs, components.selectExpr("key", "doc_id <=> component_id AS kept")
    )


def _with_components(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """Add ``component_id`` to each row, merging components that share a ``doc_id``."""
    assigned = with_roots(rows, roots, "set_id", "component_id")
    conflict_flags = rows.groupBy("doc_id").agg(
        expr("min(set_id) < max(set_id) AS differs")
    )
    if conflict_flags.where("differs").isEmpty():
        return assigned
    merged_roots = materialize(
        connected_components(assigned.select("doc_id", "component_id"))
    )
    return with_roots(rows, merged_roots, "doc_id", "component_id")


def _find_frequent_shingles(
    keyed_docs: DataFrame, words: int
) -> tuple[pd.Index, np.ndarray]:
    """Return the most frequent shingles and their counts, with a trailing 0 for all others."""

    def count_shingles(batches: Batches) -> Batches:
        for batch in arrays.split_text_batches(batches, _COUNT_BATCH_BYTES):
            chunks = (
                shingle_sets(rows["text"], words)
                for rows in arrays.split_text_batches([batch])
            )
            hashes = np.concatenate([np.concatenate(sets) for sets in chunks])
            hashes.sort()
            shingles, counts = np.unique(
                hashes[2:][hashes[2:] == hashes[:-2]], return_counts=True
            )
            yield pa.record_batch({"shingle": shingles, "n": counts + 2})

    with scratch_scope():
        partial_counts = map_batches(
            keyed_docs.select("text"), count_shingles, "shingle long, n long"
        )
        totals = materialize(
            partial_counts.groupBy("shingle").agg(F.sum("n").alias("n"))
        )
        top_shingles = filter_most_frequent(totals, "n", RANKED_SHINGLES).toArrow()
    return pd.Index(top_shingles["shingle"].to_numpy()), np.append(
        top_shingles["n"].to_numpy(), 0
    )


def _compute_signatures(
    keyed_docs: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    broadcast_counts = keyed_docs.sparkSession.sparkContext.broadcast(
        _find_frequent_shingles(keyed_docs, similarity.words)
    )

    def get_size_band(size: int) -> int:
        return int(math.log(max(size, 1), BAND_RATIO))

    def build_signature(shingles: np.ndarray, frequencies: np.ndarray) -> tuple:
        size = len(shingles)
        prefix_indices = frequencies.argsort(kind="stable")[
            : similarity.prefix_length(size)
        ]
        bands = range(
            get_size_band(similarity.least_overlap(size)), get_size_band(size) + 1
        )
        digest = xxhash.xxh3_128_digest(shingles)
        spare_count = similarity.spare_shingles(size)
        return size, digest, shingles[prefix_indices], spare_count, list(bands)

    def compute_batch_signatures(batches: Batches) -> Batches:
        frequent_shingles, counts = broadcast_counts.value
        for batch in arrays.split_text_batches(batches):
            sets = shingle_sets(batch["text"], similarity.words)
            frequencies = counts[frequent_shingles.get_indexer(np.concatenate(sets))]
            frequencies_by_set = np.split(
                frequencies, np.cumsum([len(shingles) for shingles in sets])
            )
            columns = map(list, zip(*map(build_signature, sets, frequencies_by_set)))
            yield pa.record_batch([batch["key"], *columns], schema=_SIGNATURE_SCHEMA)

    return map_batches(keyed_docs, compute_batch_signatures, _SIGNATURE_SCHEMA)


def _deduplicate_sets(signatures: DataFrame) -> DataFrame:
    """Assign a ``node`` id to each distinct set, keeping the signature with the smallest key."""
    first_signature = min_by(struct(*_SIGNATURE_SCHEMA.names), "key").alias("first")
    return (
        signatures.where("size > 0 AND key.doc_id IS NOT NULL")
        .groupBy("digest")
        .agg(first_signature, count("*").alias("copies"))
        .select(monotonically_increasing_id().alias("node"), "copies", "first.*")
    )


def _assign_tiles(nodes: DataFrame) -> DataFrame:
    """Return ``tile``, ``node`` and ``set_id``, with each tile's size ``n`` and ``block_rows``.

    Each node drops its ``spare`` most frequent prefix shingles. Neither node of a matching pair
    drops the rarest shingle they share. Tiles with identical nodes are deduplicated.
    """
    postings = nodes.select(explode("prefix").alias("shingle"), "node")
    shingles_by_frequency = array_sort(collect_list(struct("peers", "shingle")))[
        "shingle"
    ]
    assignments = materialize(
        groups.find_repeated_keys(postings, "shingle")
        .groupBy("node")
        .agg(shingles_by_frequency.alias("shared"))
        .join(nodes, "node")
        .where("size(shared) > spare")
        .withColumn("shingle", expr("explode(slice(shared, 1, size(shared) - spare))"))
        .withColumn("band", explode("bands"))
        .selectExpr(
            "xxhash64(band, shingle) AS tile", "node", "key.doc_id AS set_id", "size"
        )
    )
    block_rows_expr = f"greatest(1, least({BLOCK_ROWS}, {BLOCK_SHINGLES} DIV max(size))) AS block_rows"
    fingerprint_expr = "struct(min(node), bit_xor(xxhash64(node))) AS roster"
    tiles = (
        assignments.groupBy("tile")
        .agg(count("*").alias("n"), expr(block_rows_expr), expr(fingerprint_expr))
        .where("n > 1")
        .groupBy("roster", "n", "block_rows")
        .agg(F.min("tile").alias("tile"))
    )
    return assignments.join(tiles, "tile").drop("roster", "size")


def _build_diagonal_cells(members: DataFrame) -> DataFrame:
    """Build cells that compare each block of a tile only with itself."""
    block = groups.assign_block(
        "tile", "node", groups.block_count(col("n"), col("block_rows"))
    )
    cell = xxhash64("tile", block)
    side = lit(0).cast("tinyint")
    return members.withColumns({"cell": cell, "side": side})


def _build_cross_clique_cells(members: DataFrame) -> DataFrame:
    """Build cells covering all pairs in a tile except those already connected by a ``clique``."""
    unresolved_tiles = materialize(
        groups.find_largest_cliques(members, "tile").where("outsiders > 0")
    )
    return groups.replicate_to_cells(
        members.join(unresolved_tiles, "tile"), "tile", col("block_rows")
    )


def _filter_candidate_pairs(
    cells: DataFrame, sets: DataFrame, similarity: JaccardSimilarity, forest: bool
) -> DataFrame:
    """Return node pairs that pass the bitmap filter, or their spanning forest if ``forest``."""

    def filter_batch(batch: pa.RecordBatch, slices: list[slice]) -> pa.RecordBatch:
        node, size, side, component = (
            batch[name].to_numpy() for name in ("node", "size", "side", "clique")
        )
        bitmaps, pairs = batch["bitmap"].to_pylist(), []
        for cell in slices:
            bounds = overlap_upper_bounds(bitmaps[cell], size[cell])
            is_candidate = similarity.links(bounds, size[cell, None], size[cell])
            is_candidate &= groups.comparison_mask(side[cell]) & (
                component[cell, None] != component[cell]
            )
            endpoints = (
                spanning_forest(is_candidate) if forest else is_candidate.nonzero()
            )
            pairs.append(node[cell][np.column_stack(endpoints)])
        unique_pairs = pd.DataFrame(np.sort(np.vstack(pairs), axis=1)).drop_duplicates()
        return pa.record_batch(
            {
                "node": unique_pairs[0].to_numpy(),
                "other_node": unique_pairs[1].to_numpy(),
            }
        )

    rows = cells.join(sets, "node").select(
        "cell", "node", "side", "clique", "size", "bitmap"
    )
    return groups.map_cells(rows, filter_batch, "node long, other_node long").distinct()


def _recompute_sets(nodes: DataFrame, keyed_docs: DataFrame, words: int) -> DataFrame:
    """Recompute sets and bitmaps for nodes that share a tile; cheaper than storing every set."""

    def compute_batch_sets(batches: Batches) -> Batches:
        for batch in arrays.split_text_batches(batches):
            sets = shingle_sets(batch["text"], words)
            columns = (
                list(map(func, sets)) for func in (len, bitmap, np.ndarray.tobytes)
            )
            yield pa.record_batch(
                [batch["node"], batch["set_id"], *columns], schema=_SET_SCHEMA
            )

    node_keys, node_count = materialize_with_count(nodes.select("key", "node"))
    rows = (
        bloom_prefilter(keyed_docs, "key", node_keys, node_count)
        .dropDuplicates(["key"])
        .join(node_keys, "key")
    )
    return map_batches(
        rows.selectExpr("node", "key.doc_id AS set_id", "text"),
        compute_batch_sets,
        _SET_SCHEMA,
    )


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    def verify_batches(batches: Batches) -> Batches:
        for batch in batches:
            sides = [
                [np.frombuffer(value.as_buffer(), np.int64) for value in batch[name]]
                for name in ("shingles", "other_shingles")
            ]
            overlaps = np.fromiter(map(overlap, *sides), np.int64)
            sizes = [np.fromiter(map(len, side), np.int64) for side in sides]
            jaccard = pa.array(overlaps / (sum(sizes) - overlaps))
            scored_pairs = batch.select(["set_id", "other_set_id"]).append_column(
                "jaccard", jaccard
            )
            yield scored_pairs.filter(similarity.links(overlaps, *sizes))

    pairs, pair_count = materialize_with_count(pairs)
    joined = pairs
    columns = ["node", "set_id", "shingles"]
    for prefix in ("", "other_"):
        side_sets = sets.select(columns).toDF(*(prefix + name for name in columns))
        # Force a sort-merge join: broadcasting would put all pairs of a hub node in a single task.
        side_sets = bloom_prefilter(side_sets, f"{prefix}node", pairs, pair_count).hint(
            "merge"
        )
        joined = joined.join(side_sets, f"{prefix}node")
    return map_batches(
        joined, verify_batches, "set_id long, other_set_id long, jaccard double"
    )

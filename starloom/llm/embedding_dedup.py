"""Near-duplicate embeddings: learned binary codes, multi-index Hamming tables, exact reranking.

Identical vectors are first deduplicated into a single node. Only the codes are shuffled to the hash
buckets; a full vector is joined in only where its code has a candidate match. Each pair is handled
in the first table where it collides, so links are counted locally without materialising the pairs.

An oversized bucket usually holds near-duplicates. Vectors within half the threshold angle of a
pivot form a clique: the triangle inequality guarantees that they all link, so they are counted
without pairwise comparison. The rest of the bucket is compared in bounded blocks, spread over as
many tasks as needed.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    expr,
    lit,
    mode,
    monotonically_increasing_id,
    pmod,
    size,
    xxhash64,
)

from starloom.llm import groups
from starloom.llm.arrays import to_list_array
from starloom.llm.graph import connected_components, find_component_roots, with_roots
from starloom.llm.quantisation import Quantiser, fit_quantiser, l2_normalise
from starloom.llm.tables import materialize, materialize_with_count
from starloom.llm.tasks import Batches, map_batches

# Target number of unrelated vectors per bucket. Substring width grows with the row count to match.
BUCKET_ROWS = 32
BLOCK_ROWS = 128
_CLIQUE_COLUMNS = ["node", "clique", "first_id", "root", "copies"]
_VALID_EMBEDDING_SQL = """vec_id IS NOT NULL AND exists(embedding, x -> x <> 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"""


def find_embedding_duplicates(
    vectors: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.995,
    sample_rows: int = 8192,
) -> DataFrame:
    """Link rows of ``vec_id`` and ``embedding`` whose cosine similarity is at least ``threshold``.

    Similarity is computed in double precision, and no pair below the threshold is linked. The index
    is fitted on at most ``sample_rows`` vectors and covers every row. It is sized to reach the
    target ``recall`` for pairs at the threshold, with higher recall for more similar pairs.

    Returns one row per input row: ``vec_id``, ``n_links`` (number of linked rows), ``component_id``
    (smallest id in the connected component) and ``kept`` (whether that is the row's own id).

    Vectors that are null, empty, zero or contain a null or non-finite element are never linked, nor
    are vectors of different dimensions. A row with a null id has no links or component and is kept.
    Duplicate rows link to each other, and rows with the same id share a component. Empty input
    returns no rows; other columns are ignored.
    """
    if not (0 < threshold <= 1 and 0 < recall <= 1):
        raise ValueError("The threshold and the recall must lie in (0, 1].")
    digest_sql = f"if({_VALID_EMBEDDING_SQL}, struct(xxhash64(embedding), xxhash64(1, embedding)), NULL) AS digest"
    hashed_vectors = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "embedding"
    ).selectExpr("*", digest_sql)
    nodes, count = materialize_with_count(
        hashed_vectors.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("first_id"),
            F.count("*").alias("copies"),
            any_value("embedding").alias("embedding"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    substring_bits = min(31, math.ceil(math.log2(max(count / BUCKET_ROWS, 1))))
    quantiser = fit_quantiser(
        _sample_unit_vectors(nodes, count, sample_rows),
        substring_bits,
        threshold,
        recall,
    )
    codes = materialize(_encode_embeddings(nodes, quantiser))
    cliques = materialize(_find_cliques(_explode_buckets(codes), nodes, threshold))
    candidates = _filter_candidates(_build_cells(codes, cliques), quantiser).join(
        nodes.drop("digest"), "node"
    )
    clique_sizes = materialize(
        cliques.groupBy("clique").agg(F.sum("copies").alias("weight"))
    )
    clique_links = cliques.join(clique_sizes, "clique").withColumn(
        "links", expr("weight - copies")
    )
    reranked = _rerank(candidates, quantiser, threshold)
    matches = materialize(reranked.union(clique_links.select(reranked.columns)))

    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    totals = nodes.join(link_counts, "node", "left")
    totals = totals.selectExpr(
        "digest", "first_id", "copies - 1 + coalesce(links, 0) AS n_links"
    )
    members = materialize(
        hashed_vectors.drop("embedding").join(totals, "digest", "left").drop("digest")
    )
    edges = matches.select("first_id", "root").union(
        members.select("vec_id", "first_id")
    )
    return with_roots(
        members, materialize(connected_components(edges)), "vec_id", "component_id"
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "component_id",
        "vec_id <=> component_id AS kept",
    )


def _to_matrix(column: pa.Array) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def _to_unit_vectors(column: pa.Array) -> np.ndarray:
    return l2_normalise(_to_matrix(column).astype(float))


def _sample_unit_vectors(nodes: DataFrame, count: int, max_rows: int) -> np.ndarray:
    """Sample embeddings by hash and return those of the most common dimension as unit vectors."""
    prefiltered = nodes.filter(
        pmod(xxhash64("digest"), lit(max(count // max_rows, 1))) == 0
    )
    sample = (
        prefiltered.orderBy("digest")
        .limit(max_rows)
        .select("embedding")
        .toArrow()["embedding"]
    )
    if not len(sample):
        return np.ones((1, 1))
    sample = sample.combine_chunks()
    dims = np.diff(sample.offsets)
    return _to_unit_vectors(sample.filter(dims == np.bincount(dims).argmax()))


def _split_by_dimension(batches: Batches) -> Batches:
    """Split batches so that all embeddings in a batch have the same dimension."""
    for batch in batches:
        dims = np.diff(batch["embedding"].offsets)
        yield from (batch.filter(dims == dim) for dim in np.unique(dims))


def _encode_embeddings(nodes: DataFrame, quantiser: Quantiser) -> DataFrame:
    def encode(batches: Batches) -> Batches:
        for batch in _split_by_dimension(batches):
            codes = quantiser.encode(_to_unit_vectors(batch["embedding"])).view(
                np.int32
            )
            column = to_list_array(
                codes.ravel(), np.arange(len(batch) + 1) * quantiser.tables
            )
            yield batch.drop_columns("embedding").append_column("code", column)

    embeddings = nodes.select("node", size("embedding").alias("length"), "embedding")
    return map_batches(embeddings, encode, "node long, length int, code array<int>")


def _explode_buckets(codes: DataFrame) -> DataFrame:
    """Explode each code into one row per hash table and add its ``bucket``."""
    entries = codes.selectExpr("*", "posexplode(code) AS (table_no, substring)")
    return entries.withColumn("bucket", xxhash64("length", "table_no", "substring"))


def _find_cliques(entries: DataFrame, nodes: DataFrame, threshold: float) -> DataFrame:
    """Return the nodes within half the threshold angle of their pivot, given as ``clique``.

    Each node uses the most frequent pivot among its oversized buckets.
    """
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + 1e-12

    def filter_near_pivot(batches: Batches) -> Batches:
        for batch in _split_by_dimension(batches):
            vectors = _to_unit_vectors(batch["embedding"])
            pivot_vectors = _to_unit_vectors(batch["pivot"])
            yield batch.filter(
                (vectors * pivot_vectors).sum(axis=1) >= half_angle_cosine
            ).select(_CLIQUE_COLUMNS)

    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("first"), F.count("*").alias("n")
    )
    oversized = entries.join(
        materialize(buckets.filter(col("n") > BLOCK_ROWS)), "bucket"
    )
    assignments = materialize(
        oversized.groupBy("node").agg(mode("first", deterministic=True).alias("clique"))
    )
    pivots = nodes.selectExpr(
        "node AS clique", "first_id AS root", "embedding AS pivot"
    )
    pairs = assignments.join(nodes, "node").join(
        pivots.join(assignments, "clique", "left_semi"), "clique"
    )
    return map_batches(
        pairs, filter_near_pivot, ", ".join(f"{name} long" for name in _CLIQUE_COLUMNS)
    )


def _build_cells(codes: DataFrame, cliques: DataFrame) -> DataFrame:
    """Assign codes to comparison cells, using one cell per bucket unless it is oversized."""
    entries = _explode_buckets(
        codes.join(cliques.select("node", "clique"), "node", "left")
    )
    buckets = groups.find_largest_cliques(entries, "bucket")
    oversized = materialize(buckets.filter(f"insiders + outsiders > {BLOCK_ROWS}"))
    entries = entries.join(oversized, "bucket", "left").fillna(
        {"insiders": 0, "outsiders": 1}
    )
    cells = groups.replicate_to_cells(entries, "bucket", BLOCK_ROWS)
    clique_sql = "coalesce(clique, ~node) AS clique"
    return cells.selectExpr("cell", "node", "side", clique_sql, "table_no", "code")


def _candidate_masks(
    batch: pa.RecordBatch, cells: list[slice], radius: int
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each cell with a mask of its candidate pairs within the Hamming radius.

    Pairs that collide in an earlier table or share a clique are excluded.
    """
    sides, cliques, tables = (
        batch[name].to_numpy() for name in ("side", "clique", "table_no")
    )
    codes = _to_matrix(batch["code"])
    for cell in cells:
        cell_codes = np.ascontiguousarray(codes[cell].T)
        distances = np.bitwise_count(cell_codes[:, :, None] ^ cell_codes[:, None, :])
        is_new_pair = distances[: tables[cell.start]].all(axis=0) & (
            cliques[cell, None] != cliques[cell]
        )
        within_radius = distances.sum(axis=0, dtype=np.uint16) <= radius
        yield cell, groups.comparison_mask(sides[cell]) & is_new_pair & within_radius


def _filter_candidates(cells: DataFrame, quantiser: Quantiser) -> DataFrame:
    """Keep the rows that have at least one candidate match in their cell."""
    radius = quantiser.radius

    def filter_batch(batch: pa.RecordBatch, slices: list[slice]) -> pa.RecordBatch:
        has_candidate = np.zeros(len(batch), bool)
        for cell, pairs in _candidate_masks(batch, slices, radius):
            has_candidate[cell] = pairs.any(axis=0) | pairs.any(axis=1)
        return batch.filter(has_candidate)

    return groups.map_cells(cells, filter_batch, ", ".join(map(" ".join, cells.dtypes)))


def _rerank(candidates: DataFrame, quantiser: Quantiser, threshold: float) -> DataFrame:
    """Verify candidate pairs using exact cosine similarity.

    Returns one row per cell and linked node, with the number of linked rows and the smallest
    reachable id within that cell.
    """
    radius = quantiser.radius

    def rerank_batch(batch: pa.RecordBatch, slices: list[slice]) -> pa.RecordBatch:
        ids = batch["first_id"].to_numpy()
        copies = batch["copies"].to_numpy()
        link_counts = np.zeros_like(copies)
        roots = ids.copy()
        for cell, pairs in _candidate_masks(batch, slices, radius):
            vectors = _to_unit_vectors(batch["embedding"][cell])
            pairs &= vectors @ vectors.T >= threshold
            link_counts[cell] = (pairs | pairs.T) @ copies[cell]
            order = ids[cell].argsort()
            root_indices = find_component_roots(
                len(order), *pairs[np.ix_(order, order)].nonzero()
            )
            roots[cell][order] = ids[cell][order[root_indices]]
        columns = {
            "node": batch["node"],
            "first_id": ids,
            "links": link_counts,
            "root": roots,
        }
        return pa.record_batch(columns).filter(link_counts > 0)

    return groups.map_cells(
        candidates, rerank_batch, "node long, first_id long, links long, root long"
    )

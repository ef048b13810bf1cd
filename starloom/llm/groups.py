"""Skew-tolerant grouping for data where a single key may account for a third of all rows."""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from starloom.llm import arrays
from starloom.llm.tasks import Batches, map_batches

UNKNOWN_COUNT = 2**31 - 1


def find_repeated_keys(df: DataFrame, key_col: str) -> DataFrame:
    """Return all rows with a duplicate value in the numeric ``key_col``, plus a few false positives.

    Rows are range-partitioned on all columns, so a hot key is spread over as many tasks as needed,
    and each row is compared with its neighbours. The added ``peers`` column is the key's row count,
    or ``UNKNOWN_COUNT`` if its rows touch a batch boundary. It is the same for all rows of a key.
    """

    def filter_repeated(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            run_lengths = np.diff(arrays.run_offsets(batch[key_col].to_numpy()))
            counts = run_lengths.astype(np.int32)
            counts[[0, -1]] = UNKNOWN_COUNT
            peer_counts = np.repeat(counts, run_lengths)
            yield batch.append_column("peers", pa.array(peer_counts)).filter(
                peer_counts > 1
            )

    other_columns = [name for name in df.columns if name != key_col]
    schema = ", ".join([*map(" ".join, df.dtypes), "peers int"])
    ordered = df.repartitionByRange(key_col, *other_columns).sortWithinPartitions(
        key_col
    )
    return map_batches(ordered, filter_repeated, schema)


def block_count(num_rows: Column, block_rows: Column | int) -> Column:
    return ceil(num_rows / block_rows).cast("int")


def assign_block(group_col: str, member_col: str, num_blocks: Column) -> Column:
    """Hash members evenly into blocks, with a different assignment for each group."""
    return pmod(xxhash64(group_col, member_col), num_blocks).cast("int")


def find_largest_cliques(members: DataFrame, group_col: str) -> DataFrame:
    """Return each group's ``largest`` clique with its ``insiders`` and ``outsiders`` counts.

    Members with the same non-null ``clique`` need not be compared with each other.
    """
    cliques = members.groupBy(group_col, "clique").agg(count("*").alias("n"))
    size_sql = "if(clique IS NULL, 0, n)"
    return cliques.groupBy(group_col).agg(
        expr(f"max_by(clique, {size_sql}) AS largest"),
        expr(f"max({size_sql}) AS insiders"),
        expr(f"sum(n) - max({size_sql}) AS outsiders"),
    )


def replicate_to_cells(
    members: DataFrame, group_col: str, block_rows: Column | int
) -> DataFrame:
    """Replicate members, already joined to ``find_largest_cliques``, into comparison cells.

    A ``cell`` holds either one block to compare with itself or two to compare with each other.
    Pairs within the largest clique are skipped, so a group dominated by one clique stays cheap.
    Every other pair in the group is compared exactly once.
    """
    num_other_blocks, num_clique_blocks = (
        block_count(col(name), block_rows) for name in ("outsiders", "insiders")
    )
    in_largest_clique = col("clique") == col("largest")
    block = when(
        in_largest_clique,
        num_other_blocks + assign_block(group_col, "node", num_clique_blocks),
    )
    num_partners = when(in_largest_clique, num_other_blocks).otherwise(
        num_other_blocks + num_clique_blocks
    )
    block_pair = least("block", "partner"), greatest("block", "partner")
    return (
        members.filter("outsiders > 0")
        .withColumn(
            "block", block.otherwise(assign_block(group_col, "node", num_other_blocks))
        )
        .withColumn("partner", explode(sequence(lit(0), num_partners - 1)))
        .withColumn("cell", xxhash64(group_col, *block_pair))
        .withColumn("side", expr("tinyint(sign(block - partner))"))
    )


def comparison_mask(sides: np.ndarray) -> np.ndarray:
    """Return a mask of the member pairs to compare within a cell, marking each pair once."""
    return np.triu(sides[:, None] + sides == 0, 1)


def map_cells(
    df: DataFrame,
    func: Callable[[pa.RecordBatch, list[slice]], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of complete cells, passing the slices of the multi-row cells.

    Cells are bounded in size and mostly tiny, so many are processed per call. ``applyInArrow``
    would make one call per cell.
    """

    def process_partition(batches: Batches) -> Batches:
        for batch in _rebatch_by_cell(batches):
            offsets = arrays.run_offsets(batch["cell"].to_numpy()).tolist()
            if cells := [
                slice(start, stop)
                for start, stop in zip(offsets, offsets[1:])
                if stop - start > 1
            ]:
                yield func(batch, cells)

    return (
        df.repartition("cell")
        .sortWithinPartitions("cell", "node")
        .mapInArrow(process_partition, schema)
    )


def _rebatch_by_cell(batches: Iterable[pa.RecordBatch]) -> Batches:
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        last_cell_start = int(arrays.run_offsets(batch["cell"].to_numpy())[-2])
        yield batch[:last_cell_start]
        pending = [batch[last_cell_start:]]
    yield from pending

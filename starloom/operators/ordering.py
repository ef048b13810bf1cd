"""Running totals, ranks, lag and exact quantiles that scale to large or skewed groups.

A window function processes each group in a single task. These operators split a group into ordered
slices instead: the window runs within each slice, and one summary row per slice carries the state
across slice boundaries.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    lead,
    max_by,
    spark_partition_id,
    struct,
)

from starloom.sources.scratch import materialize

SLICE_COLUMN = "slice_no"
MAX_ROWS_IN_ONE_TASK = 200_000
SortOrder = Sequence[Column | str]


def assign_range_slices(rows: DataFrame, order_by: SortOrder) -> DataFrame:
    """Range-partition rows into evenly sized, numbered slices. ``order_by`` must be a unique key.

    Spark samples the range boundaries, so the result is materialized to keep them stable across
    downstream reads and task retries.
    """
    return materialize(
        rows.repartitionByRange(*order_by).withColumn(
            SLICE_COLUMN, spark_partition_id()
        )
    )


def with_running_totals_across_slices(
    sliced: DataFrame, group_cols: Sequence[str], order_by: SortOrder, **sum_exprs: str
) -> DataFrame:
    """Add a running total of each SQL expression per group, including the current row.

    ``slice_no`` must be non-decreasing along ``order_by`` within a group, and group keys must not
    be null.
    """
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_offsets = (
        sliced.groupBy(*group_cols, SLICE_COLUMN)
        .agg(*(F.expr(f"sum({expr}) AS {name}") for name, expr in sum_exprs.items()))
        .select(
            *group_cols,
            SLICE_COLUMN,
            F.count("*").over(preceding_window).alias("earlier_slices"),
            struct(
                *(F.sum(name).over(preceding_window).alias(name) for name in sum_exprs)
            ).alias("carried"),
        )
        .filter("earlier_slices > 0")
    )
    running_window = Window.partitionBy(*group_cols, SLICE_COLUMN).orderBy(*order_by)
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        sliced.withColumns(
            {
                name: F.sum(F.expr(expr)).over(running_window)
                for name, expr in sum_exprs.items()
            }
        )
        .join(slice_offsets, [*group_cols, SLICE_COLUMN], "left")
        .withColumns(
            {
                name: F.expr(f"{name} + coalesce(carried.{name}, 0)")
                for name in sum_exprs
            }
        )
        .drop(SLICE_COLUMN, "earlier_slices", "carried")
    )


def with_running_totals(
    rows: DataFrame, group_cols: Sequence[str], order_by: SortOrder, **sum_exprs: str
) -> DataFrame:
    """Add running totals per group, sorted by ``order_by``. Summing ``"1"`` gives row numbers."""
    return with_running_totals_across_slices(
        assign_range_slices(rows, [*group_cols, *order_by]),
        group_cols,
        order_by,
        **sum_exprs,
    )


def numbered(rows: DataFrame, order_by: SortOrder, count: int) -> DataFrame:
    """Add a 1-based row number, ``place``. Uses a single partition if the row ``count`` is small."""
    if count > MAX_ROWS_IN_ONE_TASK:
        return with_running_totals(rows, [], order_by, place="1")
    return rows.coalesce(1).withColumn(
        "place", F.row_number().over(Window.orderBy(*order_by))
    )


def with_previous_row(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Add a ``previous`` struct with the preceding row's columns, null for a group's first row."""
    sliced = assign_range_slices(rows, [*group_cols, *order_by]).withColumn(
        "own", struct(*columns)
    )
    last_row = max_by(
        struct(*group_cols, col("own").alias("carried")), struct(*group_cols, *order_by)
    )
    boundary_rows = (
        sliced.groupBy(SLICE_COLUMN)
        .agg(last_row.alias("last"))
        .select(
            lead(SLICE_COLUMN).over(Window.orderBy(SLICE_COLUMN)).alias(SLICE_COLUMN),
            "last.*",
        )
    )
    previous_in_slice = lag("own").over(
        Window.partitionBy(*group_cols, SLICE_COLUMN).orderBy(*order_by)
    )
    # The broadcast side has one row per shuffle partition.
    return (
        sliced.withColumn("previous", previous_in_slice)
        .join(broadcast(boundary_rows), [*group_cols, SLICE_COLUMN], "left")
        .withColumn("previous", coalesce("previous", "carried"))
        .drop(SLICE_COLUMN, "own", "carried")
    )


def compute_cumulative_counts(
    rows: DataFrame, group_cols: Sequence[str], value_col: str, weight: str = "1"
) -> DataFrame:
    """Return the count (``copies``) and cumulative count (``last_position``) per group and value.

    Intended for integers and fixed-scale decimals. A range of width 100 then has a bounded number
    of distinct values, so slices can be derived from the value without sampling boundaries. Each
    input row is counted ``weight`` times.
    """
    counts = rows.groupBy(*group_cols, value_col).agg(
        F.expr(f"sum({weight}) AS copies")
    )
    sliced = materialize(counts).withColumn(
        SLICE_COLUMN, F.expr(f"{value_col} DIV 100")
    )
    return with_running_totals_across_slices(
        sliced, group_cols, [value_col], last_position="copies"
    )


def compute_exact_quantiles(
    cumulative_counts: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    **quantiles: Fraction,
) -> DataFrame:
    """Return nearest-rank quantiles: the value at position ceil(n * q) in each group of n values.

    ``cumulative_counts`` is the output of ``compute_cumulative_counts``.
    """
    group_sizes = cumulative_counts.groupBy(*group_cols).agg(F.sum("copies").alias("n"))
    quantile_exprs = [
        F.expr(
            f"min(if(last_position * {q.denominator} >= n * {q.numerator}, {value_col}, NULL))"
        )
        for q in quantiles.values()
    ]
    quantile_cols = [expr.alias(name) for name, expr in zip(quantiles, quantile_exprs)]
    return (
        cumulative_counts.join(group_sizes, list(group_cols))
        .groupBy(*group_cols)
        .agg(*quantile_cols)
    )


def get_top_n_per_group(
    rows: DataFrame, group_cols: Sequence[str], order_by: SortOrder, count: int
) -> DataFrame:
    """Return the first ``count`` rows of each group, with their row number as ``place``.

    Spark applies the limit in every task before the shuffle, so a large group stays cheap.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(col("place") <= count)

"""Exact counts of the lines that match their group's mode (most frequent value), for many columns.

A single ``groupBy`` would shuffle every line once per grouping and column. Instead, strings are
first encoded as integers. Lines in small groups are shuffled once as whole rows and counted per
group. Lines in large groups are unpivoted first, so that partial aggregation reduces the data and
partitioning by value distributes it across tasks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, DateType, DecimalType

from starloom.operators.frames import unpivot_sql, string_array_sql, union_all
from starloom.sources.scratch import materialize, materialize_partitions

LARGE_GROUP_LINES = 20_000
MANY_TEXTS = 50_000
_GROUP_KEY = ["grouping_no", "label"]


def majority_lines(
    lines: DataFrame, groupings: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Count the ``lines`` that match their group's mode, per ``grouping`` and ``column_name``.

    Each entry in ``groupings`` is a column to group by; lines where it is null are excluded. In
    ``columns``, null is treated as a regular value.
    """
    encoded_df = _encode_as_bigint(
        lines.select(list(dict.fromkeys([*groupings, *columns])))
    )
    group_structs = (
        f"struct({i} AS grouping_no, {name} AS label)"
        for i, name in enumerate(groupings)
    )
    value_columns = [f"cell_{i}" for i in range(len(columns))]
    exploded_df = encoded_df.selectExpr(
        f"inline(array({', '.join(group_structs)}))",
        *map(" AS ".join, zip(columns, value_columns)),
    ).filter("label IS NOT NULL")
    group_sizes = exploded_df.groupBy(_GROUP_KEY).count()
    large_groups = materialize(
        group_sizes.filter(f"count > {LARGE_GROUP_LINES}").drop("count")
    )
    return (
        _count_modes_in_small_groups(
            exploded_df.join(large_groups, _GROUP_KEY, "left_anti"), value_columns
        )
        .unionByName(
            _count_modes_in_large_groups(
                exploded_df.join(large_groups, _GROUP_KEY, "semi"), value_columns
            )
        )
        .groupBy(
            expr(f"{string_array_sql(groupings)}[grouping_no] AS grouping"),
            expr(f"{string_array_sql(columns)}[column_no] AS column_name"),
        )
        .agg(F.sum("count").alias("lines"))
    )


def _count_modes_in_small_groups(
    df: DataFrame, value_columns: Sequence[str]
) -> DataFrame:
    """Compute mode frequencies by sorting each group's values, so no task keeps a count per value."""
    sorted_arrays = (
        sort_array(collect_list(column)).alias(column) for column in value_columns
    )
    # collect_list drops nulls, so the null count is the line count minus the array size.
    sum_exprs = (
        f"sum(greatest(lines - size({column}), {_longest_run_sql(column)}))"
        for column in value_columns
    )
    return (
        df.repartition(*_GROUP_KEY)
        .groupBy(*_GROUP_KEY)
        .agg(count("*").alias("lines"), *sorted_arrays)
        .groupBy("grouping_no")
        .agg(expr(f"array({', '.join(sum_exprs)}) AS counts"))
        .selectExpr("grouping_no", "posexplode(counts) AS (column_no, count)")
    )


def _longest_run_sql(values: str) -> str:
    """Build SQL that counts the occurrences of the most frequent value in a sorted array."""
    merge_sql = f"(best, at) -> if({values}[at] = {values}[at - best], best + 1, best)"
    return f"""CASE
        WHEN get({values}, 0) <=> get({values}, size({values}) - 1) THEN size({values})
        ELSE aggregate(sequence(1, size({values}) - 1), 1, {merge_sql})
    END"""


def _count_modes_in_large_groups(
    df: DataFrame, value_columns: Sequence[str]
) -> DataFrame:
    return (
        df.selectExpr(
            *_GROUP_KEY,
            f"posexplode(array({', '.join(value_columns)})) AS (column_no, value)",
        )
        .groupBy(*_GROUP_KEY, "column_no", "value")
        .count()
        .groupBy(*_GROUP_KEY, "column_no")
        .agg(F.max("count").alias("count"))
        .drop("label")
    )


def _encode_as_bigint(rows: DataFrame) -> DataFrame:
    """Encode each column as bigint, so that two codes are equal if and only if their values are.

    Dictionary codes are cheapest to shuffle, but joining a large dictionary would shuffle the rows.
    High-cardinality string columns are therefore hashed, provided there are no hash collisions.
    """
    rows = materialize(rows)
    string_columns = [name for name, kind in rows.dtypes if kind == "string"]
    encoded_exprs = [
        f"{_encoded_value_sql(field.name, field.dataType)} AS {field.name}"
        for field in rows.schema
    ]
    if string_columns:
        values = rows.selectExpr(
            unpivot_sql(dict(zip(string_columns, string_columns)), "name", "text")
        ).distinct()
        codes = values.withColumn("code", monotonically_increasing_id())
        dictionaries = materialize_partitions(codes, "name", string_columns)
        hashed_columns = _find_collision_free_columns(dictionaries)
        for name, dictionary_df in dictionaries.items():
            if name in hashed_columns:
                rows = rows.withColumn(f"{name}_code", _hash(name))
            else:
                rows = rows.join(dictionary_df.toDF(name, f"{name}_code"), name, "left")
    return materialize(rows.selectExpr(encoded_exprs))


def _find_collision_free_columns(dictionaries: Mapping[str, DataFrame]) -> set[str]:
    """Return the high-cardinality string columns that have no hash collisions."""
    counts = (
        union_all(df.withColumn("name", lit(name)) for name, df in dictionaries.items())
        .groupBy("name")
        .agg(
            count("text").alias("texts"), count_distinct(_hash("text")).alias("hashes")
        )
    )
    return {
        row.name
        for row in counts.filter(f"texts > {MANY_TEXTS} AND hashes = texts").collect()
    }


def _hash(name: str) -> Column:
    return when(col(name).isNotNull(), xxhash64(name))


def _encoded_value_sql(name: str, kind: DataType) -> str:
    if isinstance(kind, DecimalType):
        return f"bigint({name} * {10**kind.scale})"
    if isinstance(kind, DateType):
        return f"bigint(unix_date({name}))"
    return f"{name}_code" if kind.typeName() == "string" else f"bigint({name})"

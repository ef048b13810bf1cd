"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count

from starloom.sources.scratch import materialize


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, using a balanced tree to avoid quadratic plan analysis."""
    dfs = list(dfs)
    mid = len(dfs) // 2
    return union_all(dfs[:mid]).unionByName(union_all(dfs[mid:])) if mid else dfs[0]


def filter_without_pushdown(df: DataFrame, condition: str) -> DataFrame:
    """Filter without predicate pushdown, so that expensive columns are computed only once.

    ``where`` would be pushed below the projection that computes them, duplicating each expression
    for every reference. For the feed's column parsers, that is over three times slower.
    """
    return df.selectExpr(
        "*", f"explode(if({condition}, array(true), NULL)) AS kept"
    ).drop("kept")


def unpivot_sql(
    expressions: Mapping[str, str], name_column: str, value_column: str
) -> str:
    """Build SQL that yields a (name, value) row per expression. All expressions must share a type."""
    structs = (
        f"named_struct('{name_column}', '{label}', '{value_column}', {expression})"
        for label, expression in expressions.items()
    )
    return f"inline(array({', '.join(structs)}))"


def string_array_sql(values: Iterable[str]) -> str:
    """Build a SQL array literal from simple strings, such as column names."""
    return f"array({', '.join(map(repr, values))})"


def create_labels_df(
    spark: SparkSession, columns: Sequence[str], rows: Iterable[Sequence[str]]
) -> DataFrame:
    """Create a small DataFrame of string literals, such as the row labels of a report."""
    values = ", ".join(
        "(" + ", ".join(f"'{value}'" for value in row) + ")" for row in rows
    )
    return spark.sql(f"SELECT * FROM VALUES {values} AS labels({', '.join(columns)})")


def join_aggregate(
    df: DataFrame, aggregate_df: DataFrame, key: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame to an aggregate with one row per key, handling skewed join keys.

    Spark splits a skewed join partition only when both sides come directly from a shuffle, which
    an aggregate on the join key does not. Once materialized, the aggregate is either shuffled for
    the join or broadcast if it is small enough.
    """
    return df.join(materialize(aggregate_df), key, how)


def fill_missing_groups(
    df: DataFrame,
    columns: Sequence[str],
    groups: Iterable[Sequence[str]],
    fill_columns: Sequence[str],
) -> DataFrame:
    """Return one row per entry in ``groups``, with ``fill_columns`` set to 0 for missing groups."""
    all_groups = create_labels_df(df.sparkSession, columns, groups)
    return all_groups.join(df, list(columns), "left").fillna(0, list(fill_columns))


def row_count(df: DataFrame) -> Column:
    """Return the row count as a scalar subquery."""
    return df.agg(count("*")).scalar()

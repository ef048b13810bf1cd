"""Derive a third normal form (3NF) schema from the feed's functional dependencies."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession

from starloom.model import FEED_COLUMN_NAMES
from starloom.profiling.dependencies import (
    DETERMINANTS,
    NEAR_PERCENT,
    measure_dependencies,
)
from starloom.sources.feed import open_feed_with_scaled_partitions, parse_valid_lines

LINE_KEY = "line_no"
TOLERANCE_PERCENT = float(NEAR_PERCENT)


class DesignedColumn(NamedTuple):
    """A column in the proposed schema. ``role`` is key, alternate_key, reference or attribute."""

    table_name: str
    column_name: str
    role: str
    referenced_table: str | None = None
    exception_share: float = 0.0


def propose_normalised_schema(
    spark: SparkSession, data_dir: str, tolerance_percent: float = TOLERANCE_PERCENT
) -> DataFrame:
    """Propose tables, keys and foreign keys for the feed, with one row per table and column.

    A dependency holds if at most ``tolerance_percent`` of the valid lines violate it.
    ``exception_share`` is the fraction of values that would be overwritten by moving the column
    to its proposed table.
    """
    lines_df = parse_valid_lines(open_feed_with_scaled_partitions(spark, data_dir))
    # Safe to collect: one row per column pair, regardless of feed size.
    dependency_stats = measure_dependencies(
        lines_df, DETERMINANTS, FEED_COLUMN_NAMES
    ).collect()
    return spark.createDataFrame(
        list(design_tables(dependency_stats, FEED_COLUMN_NAMES, tolerance_percent)),
        "table_name string, column_name string, role string, referenced_table string, "
        "exception_share double",
    )


def design_tables(
    dependency_stats: Sequence[Row], columns: Sequence[str], tolerance_percent: float
) -> Iterator[DesignedColumn]:
    """Assign each column to the table of the lowest-cardinality key that determines it.

    This eliminates transitive dependencies. If two columns determine each other, the one with more
    non-null values becomes the key. Columns with no determinant stay in the line table.
    """
    dependencies = {
        (row.determinant, row.dependent): row.exceptions / row.lines
        for row in dependency_stats
        if row.lines and row.exceptions * 100 <= row.lines * tolerance_percent
    }
    determinant_stats = {row.determinant: row for row in dependency_stats}
    keys: list[str] = []
    alternate_keys: dict[str, str] = {}
    for name in sorted(
        determinant_stats,
        key=lambda name: (-determinant_stats[name].lines, columns.index(name)),
    ):
        if equivalent_keys := [
            key
            for key in keys
            if (key, name) in dependencies and (name, key) in dependencies
        ]:
            alternate_keys[name] = equivalent_keys[0]
        else:
            keys.append(name)
    keys.sort(key=lambda name: determinant_stats[name].distinct_values)

    columns_by_key = defaultdict(list)
    for name in columns:
        eligible_keys = keys[keys.index(name) + 1 :] if name in keys else keys
        table_key = next(
            (key for key in eligible_keys if (key, name) in dependencies), LINE_KEY
        )
        columns_by_key[alternate_keys.get(name, table_key)].append(name)

    for key, table_columns in columns_by_key.items():
        table = _table_name_for_key(key)
        yield DesignedColumn(table, key, "key")
        for name in table_columns:
            exception_share = dependencies.get((key, name), 0.0)
            if name in columns_by_key:
                yield DesignedColumn(
                    table, name, "reference", _table_name_for_key(name), exception_share
                )
            else:
                role = "alternate_key" if name in alternate_keys else "attribute"
                yield DesignedColumn(table, name, role, None, exception_share)


def _table_name_for_key(key: str) -> str:
    return key.removesuffix("_id").removesuffix("_no")

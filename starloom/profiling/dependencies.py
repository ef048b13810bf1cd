"""Validate the model's functional dependencies against the feed and discover new ones."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from starloom.model import FEED_COLUMN_NAMES, ENTITIES, ID_COLUMN_NAMES
from starloom.operators.frames import join_aggregate, fill_missing_groups
from starloom.operators.majorities import majority_lines
from starloom.operators.versions import column_names_sql, group_entity_versions
from starloom.sources.feed import (
    open_feed_with_scaled_partitions,
    parse_valid_lines,
    open_repartitioned_feed,
)
from starloom.sources.scratch import materialize

DETERMINANTS = (*ID_COLUMN_NAMES, "email", "product_name", "brand", "channel_campaigns")
NEAR_PERCENT = 5


def dependency_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids with conflicting values in a column that the model assumes they determine."""
    entity_specs = {entity.key: (entity.key, entity.cells) for entity in ENTITIES}
    versions_df = materialize(
        group_entity_versions(
            parse_valid_lines(open_repartitioned_feed(spark, data_dir)), entity_specs
        )
    )
    conflicting_ids_df = (
        versions_df.groupBy("entity", "entity_id").count().filter("count > 1")
    )
    return (
        join_aggregate(
            versions_df, conflicting_ids_df, ["entity", "entity_id"], "left_semi"
        )
        .selectExpr(
            "entity", "entity_id", "lines", "posexplode(cells) AS (position, value)"
        )
        .groupBy("entity", "position", "entity_id", "value")
        .agg(F.sum("lines").alias("value_lines"))
        .groupBy("entity", "position", "entity_id")
        .agg(
            count("*").alias("distinct_values"),
            F.sum("value_lines").alias("lines"),
            F.max("value_lines").alias("majority_lines"),
        )
        .filter("distinct_values > 1")
        .selectExpr(
            "entity AS determinant",
            f"get({column_names_sql(entity_specs)}, position) AS dependent",
            "* EXCEPT (entity, position)",
        )
    )


def measure_dependencies(
    lines_df: DataFrame, determinants: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Measure the functional dependency between each determinant and every other column.

    ``exceptions`` is the minimum number of ``lines`` to remove for the dependency to hold, and
    ``distinct_values`` is the determinant's cardinality. Lines with a null determinant are excluded.
    """
    pair_columns = ["determinant", "dependent"]
    dependents = [*columns, "line_no"]
    majority_counts_df = majority_lines(lines_df, determinants, dependents).toDF(
        *pair_columns, "agreeing"
    )

    def majority_count_sql(dependent_expr: str) -> str:
        return f"max(if(dependent = {dependent_expr}, agreeing, NULL)) OVER (PARTITION BY determinant)"

    # The determinant's majority count against itself is its total line count. Against the unique
    # line number, each value contributes exactly one line, which gives the distinct count.
    line_count_expr = majority_count_sql("determinant")
    distinct_count_expr = majority_count_sql("'line_no'")
    return (
        fill_missing_groups(
            majority_counts_df,
            pair_columns,
            product(determinants, dependents),
            ["agreeing"],
        )
        .selectExpr(
            *pair_columns,
            f"{line_count_expr} AS lines",
            f"{line_count_expr} - agreeing AS exceptions",
            f"{distinct_count_expr} AS distinct_values",
        )
        .filter("dependent NOT IN (determinant, 'line_no')")
    )


def discover_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify candidate functional dependencies as exact, near (up to 5% exceptions) or none."""
    lines_df = parse_valid_lines(open_feed_with_scaled_partitions(spark, data_dir))
    verdict_expr = f"""CASE
        WHEN exceptions = 0 THEN 'exact'
        WHEN exceptions * 100 <= lines * {NEAR_PERCENT} THEN 'near'
        ELSE 'none'
    END"""
    report_df = measure_dependencies(
        lines_df, DETERMINANTS, FEED_COLUMN_NAMES
    ).selectExpr(
        "determinant", "dependent", "lines", "exceptions", f"{verdict_expr} AS verdict"
    )
    return materialize(report_df, spark)

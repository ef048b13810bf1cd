"""Find the distinct versions of each entity record in the feed."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from starloom.operators.frames import string_array_sql


def group_entity_versions(
    lines: DataFrame,
    entities: Mapping[str, tuple[str, Sequence[str]]],
    per: Sequence[str] = (),
) -> DataFrame:
    """Group lines by id and column values, for several (id column, columns) entities in one pass.

    Returns one row per ``entity`` name, non-null ``entity_id`` and ``cells`` (the entity's column
    values as strings), with its number of ``lines`` and its ``last_line_no``.
    """
    structs = (
        f"""struct('{name}' AS entity, {key} AS entity_id,
            array({", ".join(f"string({column})" for column in columns)}) AS cells)"""
        for name, (key, columns) in entities.items()
    )
    return (
        lines.selectExpr("line_no", *per, f"inline(array({', '.join(structs)}))")
        .filter("entity_id IS NOT NULL")
        .groupBy("entity", "entity_id", *per, "cells")
        .agg(count("*").alias("lines"), F.max("line_no").alias("last_line_no"))
    )


def column_names_sql(entities: Mapping[str, tuple[str, Sequence[str]]]) -> str:
    """Build SQL for the array of column names corresponding to a version's ``cells``."""
    cases = (
        f"WHEN '{name}' THEN {string_array_sql(columns)}"
        for name, (_, columns) in entities.items()
    )
    return f"CASE entity {' '.join(cases)} END"

"""Deduplicate feed lines by id according to precedence rules.

These are aggregates rather than windows: partial aggregation reduces each task's lines first, so a
heavily skewed id sends only one row per task to the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starloom.model import Entity

# Ranking expressions: for each id, the line with the highest value is kept.
FIRST_LINE = "~line_no"
LAST_LINE = "line_no"


def daily_precedence_sql(entity: Entity) -> str:
    return FIRST_LINE if entity.is_fact else LAST_LINE


def precedence_sql(entity: Entity) -> str:
    """Build SQL that ranks by sale date, then by daily precedence, to match daily loads."""
    return f"named_struct('day', sale_date, 'line', {daily_precedence_sql(entity)})"


def get_line_columns(entity: Entity) -> list[str]:
    """Return the entity's key and attribute columns, plus the columns used for ranking."""
    return list(dict.fromkeys([entity.key, "sale_date", "line_no", *entity.cells]))


def deduplicate_by_rank(
    rows: DataFrame, key: Sequence[str], rank_sql: str, columns: Sequence[str]
) -> DataFrame:
    """For each key, return the ``columns`` of the row with the highest ``rank_sql`` value."""
    value_cols = [name for name in dict.fromkeys(columns) if name not in key]
    top_row = expr(f"max_by(struct({', '.join(value_cols)}), {rank_sql}) AS best")
    return rows.groupBy(*key).agg(top_row).select(*key, "best.*")


def drop_null_ids(lines: DataFrame, *id_cols: str) -> DataFrame:
    return (
        lines.filter(" AND ".join(f"{name} IS NOT NULL" for name in id_cols))
        if id_cols
        else lines
    )


def deduplicate_per_day(
    lines: DataFrame, entity: Entity, columns: Sequence[str] | None = None
) -> DataFrame:
    """Keep one line per id and sale date: the first for facts, the last for dimensions."""
    return deduplicate_by_rank(
        drop_null_ids(lines, entity.key),
        [entity.key, "sale_date"],
        daily_precedence_sql(entity),
        columns or get_line_columns(entity),
    )


def loadable_by_day(lines: DataFrame, entity: Entity) -> DataFrame:
    """Deduplicate per day, then drop rows missing a required id, with no fallback to a later line."""
    return drop_null_ids(deduplicate_per_day(lines, entity), *entity.needs)


def get_latest_records(
    lines: DataFrame, entity: Entity, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the highest-ranked line from the latest sale date of each id."""
    columns = columns or get_line_columns(entity)
    return deduplicate_by_rank(
        drop_null_ids(lines, entity.key), [entity.key], precedence_sql(entity), columns
    )


def final_rows(lines: DataFrame, entity: Entity) -> DataFrame:
    """Return the final record for each id, as if the lines were loaded daily in date order."""
    return get_latest_records(
        loadable_by_day(lines, entity) if entity.needs else lines, entity
    )

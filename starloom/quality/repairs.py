"""Repair suggestions for invalid cells, based on other records of the same product, sale or item."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom.functions import cells
from starloom.model import (
    FEED_COLUMNS_BY_NAME,
    CUSTOMER,
    ITEM,
    PRODUCT,
    REQUIRED_FEED_COLUMNS,
    SALE,
    Entity,
)
from starloom.operators.frames import join_aggregate, union_all
from starloom.operators.lookups import read_in_feed_schema
from starloom.operators.upsert import KeyedRows, keyed, matching
from starloom.operators.winners import drop_null_ids, get_latest_records
from starloom.session import run_in_parallel
from starloom.sources.feed import (
    is_refused,
    open_feed,
    parse_lines,
    clear_raw_for_valid_lines,
)
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import Snapshot, open_tables


def suggest_cell_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a value for each invalid cell, looked up by id in valid feed lines or the warehouse.

    Feed values come from the line a load would keep, and stored values that a load would reject are
    skipped. ``found_in`` is feed, warehouse, or null if the cell can only be fixed at the source.
    """
    lines = clear_raw_for_valid_lines(parse_lines(open_feed(spark, data_dir)))
    lines, tables = materialize(lines.drop(*CUSTOMER.cells)), open_tables(
        spark, data_dir
    )
    tasks = [
        partial(_suggest_repairs, lines, tables, entity)
        for entity in (PRODUCT, SALE, ITEM)
    ]
    return union_all(run_in_parallel(spark, tasks))


def get_repairable_cells(entity: Entity) -> list[str]:
    """Return the names of the entity's columns that can fail validation."""
    return [
        column.name for column in REQUIRED_FEED_COLUMNS if column.name in entity.cells
    ]


def get_valid_stored_values(
    tables: Snapshot, entity: Entity, ids: KeyedRows
) -> DataFrame:
    """Read the stored repairable columns for ``ids``, nulling values a valid line could not have."""

    def build_validity_predicate(name: str) -> str:
        predicates_by_reader = {
            cells.as_percent: f"{name} BETWEEN 0 AND 1",
            cells.as_text: f"NOT {cells.is_missing(name)}",
            cells.as_name: f"{name} = nullif({cells.trim_whitespace(name)}, '')",
        }
        return predicates_by_reader.get(
            FEED_COLUMNS_BY_NAME[name].reader,
            f"NOT {is_refused(FEED_COLUMNS_BY_NAME[name])}",
        )

    value_exprs = (
        f"if({build_validity_predicate(name)}, {name}, NULL) AS {name}"
        for name in get_repairable_cells(entity)
    )
    return matching(read_in_feed_schema(tables, entity), ids).selectExpr(
        entity.key, *value_exprs
    )


def _suggest_repairs(lines: DataFrame, tables: Snapshot, entity: Entity) -> DataFrame:
    reject_predicates = {
        name: is_refused(FEED_COLUMNS_BY_NAME[name])
        for name in get_repairable_cells(entity)
    }
    invalid_lines = lines.filter("status <> 'sound'").filter(
        " OR ".join(reject_predicates.values())
    )
    ids = keyed(
        drop_null_ids(invalid_lines, entity.key).select(entity.key).distinct(),
        [entity.key],
    )
    feed_values = get_latest_records(
        matching(lines.filter("status = 'sound'"), ids), entity, list(reject_predicates)
    )
    stored_values = get_valid_stored_values(tables, entity, ids)
    known_values = feed_values.selectExpr(entity.key, "struct(*) AS fed").join(
        stored_values.selectExpr(entity.key, "struct(*) AS stored"), entity.key, "full"
    )
    candidate_exprs = (
        f"""struct('{name}' AS column_name, {predicate} AS refused, raw.{name} AS raw_value,
            string(fed.{name}) AS fed_value, string(stored.{name}) AS stored_value)"""
        for name, predicate in reject_predicates.items()
    )
    found_in_sql = """CASE
        WHEN fed_value IS NOT NULL THEN 'feed' WHEN stored_value IS NOT NULL THEN 'warehouse'
    END"""
    return (
        join_aggregate(invalid_lines, known_values, entity.key, "left")
        .selectExpr("line_no", f"inline(array({', '.join(candidate_exprs)}))")
        .filter("refused")
        .selectExpr(
            "line_no",
            "column_name",
            "raw_value",
            "coalesce(fed_value, stored_value) AS suggested_value",
            f"{found_in_sql} AS found_in",
        )
    )

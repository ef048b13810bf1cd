"""Checks for feed lines with duplicate ids and conflicting values."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, min_by

from starloom.functions.compare import differing_columns
from starloom.model import CUSTOMER, ITEM, PRODUCT, SALE, Entity
from starloom.operators.frames import join_aggregate, union_all
from starloom.operators.versions import column_names_sql, group_entity_versions
from starloom.operators.winners import drop_null_ids
from starloom.session import run_in_parallel
from starloom.sources.feed import open_feed, parse_valid_lines
from starloom.sources.scratch import materialize


def keep_first_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sale and item duplicates that differ from the retained first line for their id and day."""
    columns = dict.fromkeys(["line_no", ITEM.key, *ITEM.cells, *SALE.cells])
    lines = materialize(parse_valid_lines(open_feed(spark, data_dir)).select(*columns))
    return union_all(
        run_in_parallel(
            spark,
            [partial(_find_discarded_conflicts, lines, fact) for fact in (SALE, ITEM)],
        )
    )


def _find_discarded_conflicts(lines: DataFrame, fact: Entity) -> DataFrame:
    compared_columns = [name for name in fact.cells if name != "sale_date"]
    records = drop_null_ids(lines, fact.key).selectExpr(
        "line_no",
        f"{fact.key} AS entity_id",
        "sale_date",
        f"struct({', '.join(compared_columns)}) AS own",
    )
    conflicting_groups = (
        records.groupBy("entity_id", "sale_date")
        .agg(
            F.min("line_no").alias("kept_line_no"),
            min_by("own", "line_no").alias("kept"),
            expr("min(own) <> max(own) AS disputed"),
        )
        .filter("disputed")
    )
    return (
        join_aggregate(records, conflicting_groups, ["entity_id", "sale_date"])
        .filter("own <> kept")
        .selectExpr(
            f"'{fact.name}' AS entity",
            *("line_no", "entity_id", "sale_date", "kept_line_no"),
            f"{differing_columns('own', 'kept', compared_columns)} AS differing",
        )
    )


def conflicting_key_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers and products that have multiple versions on the same day."""
    entity_specs = {
        entity.name: (entity.key, entity.cells) for entity in (CUSTOMER, PRODUCT)
    }
    names_sql = column_names_sql(entity_specs)
    diff_exprs = (
        f"""if(min(cells[{i}]) <> max(cells[{i}]) OR count(cells[{i}]) NOT IN (0, count(*)),
            get({names_sql}, {i}), NULL)"""
        for i in range(len(CUSTOMER.cells))
    )
    return (
        group_entity_versions(
            parse_valid_lines(open_feed(spark, data_dir)),
            entity_specs,
            per=["sale_date"],
        )
        .groupBy("entity", "entity_id", "sale_date")
        .agg(
            count("*").alias("versions"),
            F.sum("lines").alias("lines"),
            F.max("last_line_no").alias("winning_line_no"),
            expr(f"concat_ws(',', {', '.join(diff_exprs)}) AS differing"),
        )
        .filter("versions > 1")
    )

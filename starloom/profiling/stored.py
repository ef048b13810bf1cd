"""Warehouse table profiles: a data dictionary and usage counts for lookup members."""

from pyspark.sql import DataFrame, SparkSession

from starloom.model import LOOKUPS, CONSTRAINTS, TABLES, Field, Table
from starloom.operators.frames import union_all
from starloom.operators.lookups import (
    MEMBER_KEY,
    read_all_members,
    count_member_references,
    extract_lookup_names,
)
from starloom.sources.feed import open_feed, parse_valid_lines
from starloom.sources.warehouse import open_tables


def warehouse_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every warehouse column with its type, constraints, null count and min/max values.

    ``fits_int`` indicates whether an id column can still be exported to a system with 32-bit ids.
    """
    tables = open_tables(spark, data_dir)

    def profile_table(table: Table) -> DataFrame:
        profile_exprs = ", ".join(
            _column_profile_sql(table, field) for field in table.fields
        )
        profile_df = tables[table.name].selectExpr(f"array({profile_exprs}) AS entries")
        return profile_df.selectExpr("inline(entries)")

    return union_all(map(profile_table, TABLES))


def _column_profile_sql(table: Table, field: Field) -> str:
    name = field.name
    constraint_kinds = (
        rule.kind
        for rule in CONSTRAINTS
        if rule.table is table and name in rule.columns
    )
    fits_int = f"count({name}) = count_if({name} BETWEEN {-(2**31)} AND {2**31 - 1})"
    return f"""struct(
        '{table.name}' AS table_name, '{name}' AS column_name, '{field.type}' AS data_type,
        '{",".join(sorted(constraint_kinds))}' AS constraints,
        count(*) AS row_count, count(*) - count({name}) AS null_count,
        string(min({name})) AS min_value, string(max({name})) AS max_value,
        boolean({fits_int if field.type == "bigint" else "NULL"}) AS fits_int)"""


def lookup_member_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the warehouse rows and valid feed lines that reference each lookup member.

    Loads only append members, so use this report to find misspelt and obsolete ones.
    """
    tables = open_tables(spark, data_dir)
    return (
        read_all_members(tables, LOOKUPS)
        .join(count_member_references(tables), ["dimension", "member_id"], "left")
        .join(
            extract_lookup_names(
                parse_valid_lines(open_feed(spark, data_dir)), LOOKUPS
            ),
            MEMBER_KEY,
            "left",
        )
        .selectExpr(
            "dimension",
            "member_id",
            "name AS member_name",
            "coalesce(stored_rows, 0) AS stored_rows",
            "coalesce(lines, 0) AS feed_lines",
            "stored_rows IS NULL AND lines IS NULL AS is_unused",
        )
    )

"""Row-level diffs between two published versions of the warehouse."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starloom.model import TABLES
from starloom.operators.frames import create_labels_df, union_all
from starloom.sources.warehouse import Snapshot

TABLE_KEYS = {table.name: table.key for table in TABLES}


def diff_rows(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Return one row per changed key, with the ``change`` type and ``before`` and ``after`` structs."""
    columns = ", ".join(after.columns)
    old_df = before.selectExpr(key, f"struct({columns}) AS before")
    new_df = after.selectExpr(key, f"struct({columns}) AS after")
    change_type_sql = (
        "if(before IS NULL, 'insert', if(after IS NULL, 'delete', 'update'))"
    )
    changed_df = old_df.join(new_df, key, "full").filter("NOT before <=> after")
    return changed_df.withColumn("change", expr(change_type_sql))


def diff_table(before: Snapshot, after: Snapshot, name: str, key: str) -> DataFrame:
    """Apply ``diff_rows`` to one table, skipping the files shared by both versions."""
    return diff_rows(before.unshared(after, name), after.unshared(before, name), key)


def summarize_table_changes(
    before: Snapshot, after: Snapshot, keys: Mapping[str, str] = TABLE_KEYS
) -> DataFrame:
    """Return the inserted, updated, deleted and current row counts for each table."""
    dfs = [
        create_labels_df(
            after.spark, ["table_name", "change"], [(name, "") for name in keys]
        )
    ]
    for name, key in keys.items():
        if name not in after:
            continue
        table_name_sql = f"'{name}' AS table_name"
        dfs.append(after[name].selectExpr(table_name_sql, "'present' AS change"))
        if name not in before:
            dfs.append(after[name].selectExpr(table_name_sql, "'insert' AS change"))
        elif before.tables[name] != after.tables[name]:
            dfs.append(
                diff_table(before, after, name, key).selectExpr(
                    table_name_sql, "change"
                )
            )
    return (
        union_all(dfs)
        .groupBy("table_name")
        .agg(
            expr("count_if(change = 'insert') AS inserted"),
            expr("count_if(change = 'update') AS updated"),
            expr("count_if(change = 'delete') AS deleted"),
            expr("count_if(change = 'present') AS rows_after"),
        )
    )

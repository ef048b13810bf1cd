"""Enforce the warehouse's declared constraints by moving violating rows to reject tables."""

from functools import partial
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from starloom.model import PARENT_OF, CONSTRAINTS, TABLES, Table
from starloom.operators.constraints import dangling_references, find_violations
from starloom.operators.frames import join_aggregate, union_all
from starloom.operators.lookups import record_last_ids
from starloom.operators.upsert import keyed, upsert
from starloom.session import run_in_parallel
from starloom.sources.scratch import materialize_partitions, scratch_scope
from starloom.sources.warehouse import Snapshot, Warehouse


def rejects_table_name(table: Table) -> str:
    return f"rejected_{table.name}"


def enforce_constraints(warehouse: Warehouse) -> Snapshot:
    """Move rows that violate a constraint, and their dependents, to reject tables.

    No values are modified. A rejected row keeps its columns and gains a ``reason`` and a ``depth``,
    the number of foreign key hops to the original violation. Among rows that share an email or a
    name, all but the one with the lowest key are duplicates. The remaining rows are audited before
    they are published.
    """
    draft, rejects_by_key = warehouse.begin(), {}

    def enforce_table(table: Table) -> None:
        flagged = _with_rejection_reason(
            draft[table.name], table, orphans[table.name], rejects_by_key
        )
        rejects = keyed(flagged.filter("reason IS NOT NULL"), [table.key])
        rejects_by_key[table.key] = (
            rejects.rows if rejects.count else rejects.rows.limit(0)
        )
        draft.create_like(rejects_table_name(table), rejects.rows)
        if rejects.count:
            draft.append(rejects_table_name(table), rejects.rows)
            upsert(draft, table.name, rejects.with_rows(draft[table.name].limit(0)))

    with scratch_scope():
        record_last_ids(draft)
        orphan_ids = (
            dangling_references(draft).select("table_name", "row_id").distinct()
        )
        orphans = materialize_partitions(
            orphan_ids, "table_name", [table.name for table in TABLES]
        )
        sorter = TopologicalSorter(
            {table: _get_parent_tables(table) for table in TABLES}
        )
        sorter.prepare()
        while ready := sorter.get_ready():
            run_in_parallel(
                draft.spark, [partial(enforce_table, table) for table in ready]
            )
            sorter.done(*ready)
        for violation in find_violations(draft).take(1):
            raise ValueError(
                f"{violation.table_name} would still break its {violation.kind} constraint."
            )
    return draft.publish("enforced the constraints")


def _get_parent_tables(table: Table) -> list[Table]:
    return [PARENT_OF[column] for column in table.columns[1:] if column in PARENT_OF]


def _with_rejection_reason(
    rows: DataFrame,
    table: Table,
    orphans: DataFrame,
    rejects_by_key: dict[str, DataFrame],
) -> DataFrame:
    """Add the first applicable ``reason``, joining the table only to sets of violating keys."""

    def build_violation_sql(kind: str) -> str:
        conditions = (
            rule.broken_if
            for rule in CONSTRAINTS
            if rule.table is table and rule.kind == kind
        )
        return " OR ".join(["false", *conditions])

    is_duplicate_sql = "false"
    if table.unique:
        min_key = F.min(table.key).alias("first_holder")
        duplicate_groups = (
            rows.groupBy(*table.unique)
            .agg(min_key, count("*").alias("n"))
            .filter("n > 1")
        )
        rows = join_aggregate(rows, duplicate_groups, list(table.unique), "left")
        is_duplicate_sql = f"{table.key} > first_holder"
    orphans = orphans.selectExpr(f"row_id AS {table.key}", "true AS orphan")
    rows = rows.join(orphans, table.key, "left")
    depth_exprs = ["int(NULL)"] * 2
    for parent in _get_parent_tables(table):
        depth_exprs.append(f"{parent.name}_depth")
        rejected_parents = rejects_by_key[parent.key].selectExpr(
            parent.key, f"depth + 1 AS {depth_exprs[-1]}"
        )
        rows = rows.join(rejected_parents, parent.key, "left")
    cascade_depth_sql = f"least({', '.join(depth_exprs)})"
    reason_sql = f"""CASE
        WHEN {build_violation_sql("range")} THEN 'range'
        WHEN {is_duplicate_sql} THEN 'duplicate'
        WHEN orphan THEN 'absent_parent'
        WHEN {build_violation_sql("not_null")} THEN 'missing_value'
        WHEN {cascade_depth_sql} IS NOT NULL THEN 'rejected_parent'
    END AS reason"""
    depth_sql = f"if(reason = 'rejected_parent', {cascade_depth_sql}, 0) AS depth"
    return rows.selectExpr(*table.columns, reason_sql, depth_sql)


def enforce_warehouse_constraints(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Enforce all constraints on a warehouse fork and return the rejected row ids with reasons."""
    tables = enforce_constraints(Warehouse(spark, data_dir).fork(target))
    return union_all(
        tables[rejects_table_name(table)].selectExpr(
            f"'{table.name}' AS table_name", f"{table.key} AS row_id", "reason", "depth"
        )
        for table in TABLES
    )

"""Validation of the model's declared constraints, which Parquet does not enforce."""

from collections.abc import Iterable, Sequence
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, expr

from starloom.model import PARENT_OF, CONSTRAINTS, Constraint, Table
from starloom.operators.frames import join_aggregate, unpivot_sql, union_all
from starloom.session import run_in_parallel
from starloom.sources.warehouse import Snapshot

CONSTRAINT_COLUMNS = ["table_name", "kind", "column_names"]


def heading(rule: Constraint) -> tuple[str, str, str]:
    """Return the ``CONSTRAINT_COLUMNS`` values that identify a constraint in reports."""
    return rule.table.name, rule.kind, ",".join(rule.columns)


def _constraint_label_sql(rule: Constraint) -> list[str]:
    return [
        f"'{value}' AS {name}" for name, value in zip(CONSTRAINT_COLUMNS, heading(rule))
    ]


def find_violations(
    tables: Snapshot, rules: Sequence[Constraint] = CONSTRAINTS
) -> DataFrame:
    """Return one row per constraint violation, with the violating row's key as ``row_id``."""
    cross_row_checks = {
        "primary_key": _find_duplicate_keys,
        "unique": _find_unique_violations,
        "foreign_key": dangling_references,
    }
    checks = [
        partial(check, tables, matching_rules)
        for kind, check in cross_row_checks.items()
        if (matching_rules := [rule for rule in rules if rule.kind == kind])
    ]
    row_rules = _group_by_table(rule for rule in rules if rule.broken_if)
    checks += [
        partial(_find_row_violations, tables, table, matching_rules)
        for table, matching_rules in row_rules
    ]
    violation_dfs = run_in_parallel(tables.spark, checks)
    return union_all(df.select(*CONSTRAINT_COLUMNS, "row_id") for df in violation_dfs)


def dangling_references(
    tables: Snapshot, rules: Sequence[Constraint] = CONSTRAINTS
) -> DataFrame:
    """Return violations of the foreign keys in ``rules``, with the unmatched id as ``missing_id``.

    Missing ids are found among the distinct ids, in one shuffle for all foreign keys. There are
    usually few, so the rows that reference them can be selected without shuffling the tables.
    """
    rules_by_table = _group_by_table(
        rule for rule in rules if rule.kind == "foreign_key"
    )
    join_keys = ["column_names", "missing_id"]

    def unpivot_ids(
        table: Table, columns: Iterable[str], *extra_exprs: str
    ) -> DataFrame:
        unpivot_expr = unpivot_sql({column: column for column in columns}, *join_keys)
        return (
            tables[table.name]
            .selectExpr(unpivot_expr, *extra_exprs)
            .filter("missing_id IS NOT NULL")
        )

    references = union_all(
        unpivot_ids(
            t,
            (r.columns[0] for r in table_rules),
            f"'{t.name}' AS table_name",
            f"{t.key} AS row_id",
        )
        for t, table_rules in rules_by_table
    )
    parents = (
        PARENT_OF[rule.columns[0]]
        for _, table_rules in rules_by_table
        for rule in table_rules
    )
    parent_keys = union_all(
        unpivot_ids(parent, [parent.key], "true AS present") for parent in parents
    )
    missing_ids = (
        parent_keys.unionByName(references.selectExpr(*join_keys, "false AS present"))
        .groupBy(join_keys)
        .agg(bool_or("present").alias("present"))
        .filter("NOT present")
    )
    return join_aggregate(references, missing_ids, join_keys, "left_semi").selectExpr(
        "table_name", "'foreign_key' AS kind", "column_names", "row_id", "missing_id"
    )


def _group_by_table(
    rules: Iterable[Constraint],
) -> list[tuple[Table, list[Constraint]]]:
    return [
        (table, list(group))
        for table, group in groupby(rules, key=lambda rule: rule.table)
    ]


def _find_row_violations(
    tables: Snapshot, table: Table, rules: Sequence[Constraint]
) -> DataFrame:
    """Check a table's row-level constraints in one scan, mostly pruned by Parquet statistics."""
    invalid_df = tables[table.name].filter(
        " OR ".join(rule.broken_if for rule in rules)
    )
    checks = (
        f"struct({', '.join(_constraint_label_sql(r))}, {r.broken_if} AS broken)"
        for r in rules
    )
    results = invalid_df.selectExpr(
        f"inline(array({', '.join(checks)}))", f"{table.key} AS row_id"
    )
    return results.filter("broken").drop("broken")


def _find_duplicate_keys(tables: Snapshot, rules: Sequence[Constraint]) -> DataFrame:
    keys = union_all(
        tables[rule.table.name].selectExpr(
            f"{index} AS rule_no", f"{rule.table.key} AS row_id"
        )
        for index, rule in enumerate(rules)
    )
    return _find_duplicates(keys, rules, "row_id")


def _find_unique_violations(tables: Snapshot, rules: Sequence[Constraint]) -> DataFrame:
    values = union_all(
        tables[rule.table.name]
        .filter(" AND ".join(f"{column} IS NOT NULL" for column in rule.columns))
        .selectExpr(
            f"{index} AS rule_no",
            f"{rule.table.key} AS row_id",
            f"concat_ws(',', {', '.join(f'string({c})' for c in rule.columns)}) AS value",
        )
        for index, rule in enumerate(rules)
    )
    return _find_duplicates(values, rules, "value")


def _find_duplicates(
    df: DataFrame, rules: Sequence[Constraint], value_column: str
) -> DataFrame:
    """Return the rows with duplicate values per constraint, in one shuffle for all constraints."""
    duplicates = df.groupBy("rule_no", value_column).count().filter("count > 1")
    labels_sql = ", ".join(
        f"struct({', '.join(_constraint_label_sql(rule))})" for rule in rules
    )
    return (
        join_aggregate(df, duplicates, ["rule_no", value_column], "left_semi")
        .select(expr(f"array({labels_sql})[rule_no] AS rule"), "row_id")
        .select("rule.*", "row_id")
    )

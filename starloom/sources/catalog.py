"""Register table views and the star view in a schema, visible to sessions sharing the catalog."""

import re
from collections import defaultdict
from collections.abc import Mapping
from functools import partial
from posixpath import commonprefix, dirname
from typing import Protocol

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from starloom.model import ITEM, STAR_EXPRESSIONS, STAR_PARENT_TABLES, STAR_VIEW
from starloom.session import run_in_parallel
from starloom.sources.files import literal_path

DEFAULT_SCHEMA = "public"


class TableListing(Protocol):
    schema: str
    paths: list[str]


def validate_schema_name(schema: str) -> None:
    if not re.fullmatch(r"[A-Za-z_]\w*", schema, re.ASCII):
        raise ValueError(f"{schema!r} is no name for a schema.")


def replace_views(
    spark: SparkSession, schema: str, tables: Mapping[str, TableListing]
) -> None:
    """Create or replace the schema's views over the given table files.

    The star view references the files directly instead of the other views, so it is updated
    atomically and never mixes table versions.
    """
    queries = {name: _select_table_sql(table) for name, table in tables.items()}
    joins = (
        f"JOIN ({queries[table.name]}) USING ({table.key})"
        for table in STAR_PARENT_TABLES
    )
    from_clause = " ".join([f"({queries[ITEM.table.name]})", *joins])
    queries[STAR_VIEW] = f"SELECT {', '.join(STAR_EXPRESSIONS)} FROM {from_clause}"
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}`")
    statements = (
        f"CREATE OR REPLACE VIEW `{schema}`.`{name}` AS {q}"
        for name, q in queries.items()
    )
    run_in_parallel(spark, [partial(spark.sql, statement) for statement in statements])


def _select_table_sql(table: TableListing) -> str:
    """Build a SELECT over the table's files, with one scan per file system."""
    fields = StructType.fromDDL(table.schema).fields
    if not table.paths:
        nulls = (
            f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in fields
        )
        return f"SELECT {', '.join(nulls)} WHERE false"
    paths_by_fs = defaultdict(list)
    for path in table.paths:
        paths_by_fs[re.match("[^/]*(?://[^/]*)?", path)[0]].append(path)
    patterns = (_build_glob(paths).replace("`", "``") for paths in paths_by_fs.values())
    return " UNION ALL ".join(
        f"SELECT * FROM parquet.`{pattern}`" for pattern in patterns
    )


def _build_glob(paths: list[str]) -> str:
    root = dirname(commonprefix(paths))
    relative_paths = (
        literal_path(path[len(root) + 1 :]).replace(",", "?") for path in paths
    )
    return f"{literal_path(root)}/{{{','.join(relative_paths)}}}"

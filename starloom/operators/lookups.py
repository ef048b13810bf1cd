"""Surrogate key management: adding members to lookup tables and mapping between names and ids."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.model import (
    CAMPAIGN,
    CHANNEL,
    LOOKUPS,
    NAME_LOOKUPS,
    TABLES,
    Entity,
    Lookup,
)
from starloom.operators.frames import unpivot_sql, union_all
from starloom.operators.ordering import numbered
from starloom.session import run_in_parallel
from starloom.sources.scratch import materialize_measured
from starloom.sources.warehouse import Draft, Snapshot

MEMBER_KEY = ["dimension", "scope", "name"]
LAST_IDS = "last_ids"


def read_lookup(tables: Snapshot, lookup: Lookup) -> DataFrame:
    """Read a lookup table, renaming its name column to match the feed column."""
    return tables[lookup.table.name].withColumnRenamed(lookup.label, lookup.cell)


def with_lookup_ids(
    df: DataFrame, tables: Snapshot, lookups: Sequence[Lookup]
) -> DataFrame:
    """Add the id for each name, or null if it is unknown. Channels must come before campaigns."""
    for lookup in lookups:
        natural_key = [*lookup.table.unique[:-1], lookup.cell]
        df = df.join(read_lookup(tables, lookup), natural_key, "left")
    return df


def with_lookup_names(
    df: DataFrame, tables: Snapshot, lookups: Sequence[Lookup]
) -> DataFrame:
    """Add the name for each id, or null if it is unknown. The inverse of ``with_lookup_ids``."""
    for lookup in reversed(lookups):
        df = df.join(read_lookup(tables, lookup), lookup.id, "left")
    return df


def to_table_schema(df: DataFrame, tables: Snapshot, entity: Entity) -> DataFrame:
    """Convert an entity's rows from the feed schema to its table schema."""
    return with_lookup_ids(df, tables, entity.lookups).select(entity.table.columns)


def read_in_feed_schema(tables: Snapshot, entity: Entity) -> DataFrame:
    """Read an entity's table and convert it to the feed schema."""
    df = with_lookup_names(tables[entity.table.name], tables, entity.lookups)
    return df.select(entity.key, *entity.cells)


def extract_lookup_names(lines: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """Extract distinct names for all lookups in one pass, with their ``lines`` count and ``first_day``.

    A name is identified by ``dimension``, ``scope`` and ``name``. The scope is the channel for a
    campaign and empty otherwise.
    """
    structs = (
        f"struct('{lookup.cell}' AS dimension, {_scope_sql(lookup)} AS scope, {lookup.cell} AS name)"
        for lookup in lookups
    )
    return (
        lines.selectExpr("sale_date", f"inline(array({', '.join(structs)}))")
        .filter("name IS NOT NULL")
        .groupBy("dimension", "scope", "name")
        .agg(F.count("*").alias("lines"), F.min("sale_date").alias("first_day"))
    )


def read_all_members(tables: Snapshot, lookups: Sequence[Lookup]) -> DataFrame:
    """Read the existing members and their ``member_id``, keyed as in ``extract_lookup_names``."""

    def read_members(lookup: Lookup) -> DataFrame:
        df = read_lookup(tables, lookup)
        if lookup is CAMPAIGN:
            df = df.join(read_lookup(tables, CHANNEL), CHANNEL.id, "left")
        return df.selectExpr(
            f"'{lookup.cell}' AS dimension",
            f"{_scope_sql(lookup)} AS scope",
            f"{lookup.cell} AS name",
            f"{lookup.id} AS member_id",
        )

    return union_all(map(read_members, lookups))


def count_member_references(tables: Snapshot) -> DataFrame:
    """Count direct references to each ``dimension`` and ``member_id``, as ``stored_rows``."""
    references = union_all(
        tables[table.name].selectExpr(unpivot_sql(id_columns, "dimension", "member_id"))
        for table in TABLES
        if (
            id_columns := {
                lookup.cell: lookup.id
                for lookup in LOOKUPS
                if lookup.id in table.columns[1:]
            }
        )
    )
    return references.groupBy("dimension", "member_id").agg(
        F.count("*").alias("stored_rows")
    )


def _scope_sql(lookup: Lookup) -> str:
    return CHANNEL.cell if lookup is CAMPAIGN else "''"


@dataclass(frozen=True)
class NewNames:
    """Names missing from the lookup tables, with their count and the last used id per feed column."""

    rows: DataFrame | None
    counts: dict[str, int]
    last_ids: dict[str, int]


def names_to_add(
    tables: Snapshot, lines: DataFrame, lookups: Sequence[Lookup]
) -> NewNames:
    """Find the names in ``lines`` that are not yet in the lookup tables. ``lookups`` may be empty."""
    if not lookups:
        return NewNames(None, {}, {})
    return find_new_names(tables, extract_lookup_names(lines, lookups), lookups)


def find_new_names(
    tables: Snapshot, incoming_names: DataFrame, lookups: Sequence[Lookup]
) -> NewNames:
    """Find the names from ``extract_lookup_names`` that are not yet stored. No table is modified."""
    new_names = incoming_names.join(
        read_all_members(tables, lookups), MEMBER_KEY, "left_anti"
    )
    count_exprs = {
        lookup.cell: f"count_if(dimension = '{lookup.cell}')" for lookup in lookups
    }
    (df, counts), last_ids = run_in_parallel(
        tables.spark,
        [
            partial(materialize_measured, new_names, **count_exprs),
            partial(_get_last_ids, tables, lookups),
        ],
    )
    return NewNames(df, counts, last_ids)


def add_members(draft: Draft, new_names: NewNames, day_by_day: bool = True) -> None:
    """Append the new names to their lookup tables. Existing members keep their ids.

    New ids are assigned in name order. With ``day_by_day``, they are ordered by first-seen date and
    then by name, which produces the same ids as running one load per day.
    """

    def append_members(*ordered_lookups: Lookup) -> None:
        for lookup in ordered_lookups:
            if new_names.counts.get(lookup.cell):
                draft.append(
                    lookup.table.name,
                    _assign_surrogate_keys(draft, lookup, new_names, day_by_day),
                )

    independent = [lookup for lookup in NAME_LOOKUPS if lookup is not CHANNEL]
    run_in_parallel(
        draft.spark,
        [
            partial(append_members, CHANNEL, CAMPAIGN),
            *(partial(append_members, lookup) for lookup in independent),
        ],
    )
    last_ids = {
        column: new_names.last_ids[column] + count
        for column, count in new_names.counts.items()
    }
    draft.notes[LAST_IDS] = draft.notes.get(LAST_IDS, {}) | last_ids


def record_last_ids(draft: Draft) -> None:
    """Record each lookup's highest id before members are deleted, so that ids are never reused."""
    draft.notes[LAST_IDS] = _get_last_ids(draft, LOOKUPS)


def _assign_surrogate_keys(
    tables: Snapshot, lookup: Lookup, new_names: NewNames, day_by_day: bool
) -> DataFrame:
    df = new_names.rows.filter(f"dimension = '{lookup.cell}'")
    df = df.withColumnsRenamed({"name": lookup.label, "scope": CHANNEL.cell})
    if lookup is CAMPAIGN:
        df = with_lookup_ids(df, tables, [CHANNEL])
    sort_columns = (
        ("first_day", *lookup.table.unique) if day_by_day else lookup.table.unique
    )
    df = numbered(df, sort_columns, new_names.counts[lookup.cell])
    new_id_sql = f"{new_names.last_ids[lookup.cell]}L + place AS {lookup.id}"
    return df.selectExpr(new_id_sql, *lookup.table.unique)


def _get_last_ids(tables: Snapshot, lookups: Sequence[Lookup]) -> dict[str, int]:
    """Return each lookup's highest id, computed once and then tracked in each version's metadata.

    Foreign key values are included; otherwise a new member's id could match a dangling reference.
    """
    recorded_ids = tables.notes.get(LAST_IDS, {})
    untracked = [lookup for lookup in lookups if lookup.cell not in recorded_ids]
    id_dfs = [
        tables[table.name].selectExpr(unpivot_sql(id_columns, "dimension", "id"))
        for table in TABLES
        if (
            id_columns := {
                lookup.cell: lookup.id
                for lookup in untracked
                if lookup.id in table.columns
            }
        )
        and tables.has_files(table.name)
    ]
    max_ids = {lookup.cell: 0 for lookup in untracked}
    if id_dfs:
        max_ids.update(
            union_all(id_dfs).filter("id > 0").groupBy("dimension").max("id").collect()
        )
    return recorded_ids | max_ids

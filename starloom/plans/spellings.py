"""Deduplicate lookup members that are spelling variants of the same name."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from starloom.model import CAMPAIGN, CHANNEL, LOOKUPS, NAME_LOOKUPS, TABLES, Table
from starloom.operators.frames import join_aggregate
from starloom.operators.lookups import (
    MEMBER_KEY,
    read_all_members,
    count_member_references,
    extract_lookup_names,
    record_last_ids,
)
from starloom.operators.upsert import keyed, upsert
from starloom.plans.load import ErrorMode, load_lines
from starloom.quality.name_variants import normalize_name
from starloom.session import run_in_parallel
from starloom.sources.feed import open_feed, parse_lines, clear_raw_for_valid_lines
from starloom.sources.scratch import materialize, materialize_partitions, scratch_scope
from starloom.sources.warehouse import Draft, Snapshot, Warehouse

MERGED_MEMBERS = "merged_members"
_MEMBER_ID_KEY = ["dimension", "member_id"]


def merge_name_variants(
    warehouse: Warehouse, lines: DataFrame, baseline: Snapshot
) -> Snapshot:
    """Merge the members whose names differ only in case, spacing or Unicode form.

    The surviving member is chosen by presence in ``baseline``, then by highest frequency in
    ``lines``, then by ascending name. Campaigns merge only within their merged channel. Foreign
    keys are remapped to the survivor, and ``merged_members`` records the id mapping.
    """
    draft = warehouse.begin()
    with scratch_scope():
        record_last_ids(draft)
        id_mapping = _build_id_mapping(draft, lines, baseline)
        by_lookup = materialize_partitions(
            id_mapping, "dimension", [lookup.cell for lookup in LOOKUPS]
        )
        by_column = {lookup.id: by_lookup[lookup.cell] for lookup in LOOKUPS}
        tasks = [
            partial(_apply_id_mapping, draft, table, by_column) for table in TABLES
        ]
        run_in_parallel(
            draft.spark, [*tasks, partial(draft.append, MERGED_MEMBERS, id_mapping)]
        )
    return draft.publish("merged the spellings of lookup members")


def _build_id_mapping(
    tables: Snapshot, lines: DataFrame, baseline: Snapshot
) -> DataFrame:
    """Return the mapping from ``removed_id`` to ``surviving_id`` for each ``dimension``."""
    existing = read_all_members(baseline, LOOKUPS).selectExpr(
        *_MEMBER_ID_KEY, "true AS is_old"
    )
    priority_sql = (
        "struct(is_old IS NULL, -coalesce(lines, 0), name, member_id) AS claim"
    )
    members = materialize(
        read_all_members(tables, LOOKUPS)
        .join(existing, _MEMBER_ID_KEY, "left")
        .join(extract_lookup_names(lines, LOOKUPS), MEMBER_KEY, "left")
        .select(
            *_MEMBER_ID_KEY, normalize_name("name").alias("folded"), expr(priority_sql)
        )
    )

    def map_duplicates(candidates: DataFrame, *scope_columns: str) -> DataFrame:
        group_key = ["dimension", "folded", *scope_columns]
        survivors = candidates.groupBy(group_key).agg(
            F.min("claim")["member_id"].alias("surviving_id")
        )
        duplicates = join_aggregate(candidates, survivors, group_key).filter(
            "member_id <> surviving_id"
        )
        return duplicates.selectExpr(
            "dimension", "member_id AS removed_id", "surviving_id"
        )

    id_mapping = map_duplicates(
        members.filter(col("dimension").isin([lookup.cell for lookup in NAME_LOOKUPS]))
    )
    channels = (
        tables[CAMPAIGN.table.name]
        .join(
            id_mapping,
            expr(f"dimension = '{CHANNEL.cell}' AND channel_id = removed_id"),
            "left",
        )
        .selectExpr(
            f"'{CAMPAIGN.cell}' AS dimension",
            "campaign_id AS member_id",
            "coalesce(surviving_id, channel_id) AS channel_id",
        )
    )
    return materialize(
        id_mapping.union(
            map_duplicates(members.join(channels, _MEMBER_ID_KEY), "channel_id")
        )
    )


def _apply_id_mapping(draft: Draft, table: Table, moves: dict[str, DataFrame]) -> None:
    """Delete a table's duplicate members and remap its foreign keys, changing only those rows."""
    columns = [column for column in table.columns if column in moves]
    if not columns:
        return
    rows = draft[table.name]
    for column in columns:
        rows = rows.join(moves[column].toDF(column, f"new_{column}"), column, "left")
    affected = keyed(
        rows.filter(" OR ".join(f"new_{c} IS NOT NULL" for c in columns)), [table.key]
    )
    retained = affected.rows.filter(
        f"new_{table.key} IS NULL" if table.key in moves else "true"
    )
    remapped = retained.withColumns({c: coalesce(f"new_{c}", c) for c in columns})
    upsert(draft, table.name, affected.with_rows(remapped.select(table.columns)))


def merge_lookup_members(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the feed, merge name variants and return survivors with member and reference counts."""
    fork = Warehouse(spark, data_dir).fork(target)
    baseline = fork.current()
    lines = materialize(
        clear_raw_for_valid_lines(parse_lines(open_feed(spark, data_dir)))
    )
    valid_lines = lines.filter("status = 'sound'")
    load_lines(fork, valid_lines, ErrorMode.QUARANTINE)
    tables = merge_name_variants(fork, valid_lines, baseline)

    surviving_id = col("surviving_id").alias("member_id")
    merged_counts = tables[MERGED_MEMBERS].groupBy("dimension", surviving_id).count()
    table_name_pairs = ", ".join(
        f"'{lookup.cell}', '{lookup.table.name}'" for lookup in LOOKUPS
    )
    return (
        read_all_members(tables, LOOKUPS)
        .join(merged_counts, _MEMBER_ID_KEY, "left")
        .join(count_member_references(tables), _MEMBER_ID_KEY, "left")
        .selectExpr(
            f"map({table_name_pairs})[dimension] AS table_name",
            "name AS member_name",
            f"if(dimension = '{CAMPAIGN.cell}', scope, NULL) AS channel_name",
            "coalesce(count, 0) + 1 AS members",
            "coalesce(stored_rows, 0) AS referring_rows",
        )
    )

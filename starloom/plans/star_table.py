"""A materialized star table, refreshed incrementally, with a change set for its consumers."""

from functools import partial

from pyspark.sql import DataFrame

from starloom.model import CAMPAIGN, ENTITIES, Table
from starloom.operators.changes import diff_table, diff_rows
from starloom.operators.frames import union_all
from starloom.operators.positions import split_by_keys
from starloom.operators.star import build_star
from starloom.operators.upsert import KeyedRows, keyed, matching
from starloom.session import run_in_parallel
from starloom.sources.scratch import materialize, scratch_scope
from starloom.sources.warehouse import Draft, Snapshot, Warehouse

STAR_TABLE = "star_rows"
STAR_CHANGES = "star_changes"


def refresh_star(warehouse: Warehouse) -> Snapshot:
    """Refresh the ``star_rows`` table, building it in full on the first call.

    Later calls rebuild only the rows whose item, sale, customer, product or campaign changed since
    the previous refresh, and publish the diff as ``star_changes`` in the same version.
    """
    draft = warehouse.begin()
    if "star_version" not in draft.notes:
        draft.replace(STAR_TABLE, build_star(draft))
        return draft.publish("built the star table", star_version=draft.version)
    with scratch_scope():
        _rewrite_affected_files(
            draft,
            _find_affected_items(warehouse.at(draft.notes["star_version"]), draft),
        )
    return draft.publish("refreshed the star table", star_version=draft.version)


def _find_affected_items(before: Snapshot, after: Snapshot) -> KeyedRows:
    """Find the items affected by changed keys, using semi-joins on scans pruned by key range.

    A deleted item has a key but no row. Campaigns are the only lookup checked, as they can change
    channel; members are never renamed, or removed while an unchanged row references them.
    """

    def get_changed_keys(table: Table) -> KeyedRows:
        rows = diff_table(before, after, table.name, table.key)
        return keyed(rows.select(table.key, "change"), [table.key])

    def get_child_rows(table: str, parents: KeyedRows) -> DataFrame:
        return matching(after[table], parents).select(after[table].columns)

    customers, products, sales, items, campaigns = run_in_parallel(
        after.spark,
        [partial(get_changed_keys, source.table) for source in (*ENTITIES, CAMPAIGN)],
    )
    dependent_sales = (
        get_child_rows("fact_sale", keys).select("sale_id")
        for keys in (customers, campaigns)
    )
    sales = keyed(union_all([sales.keys, *dependent_sales]).distinct(), ["sale_id"])
    existing = union_all(
        get_child_rows("fact_sale_item", keys) for keys in (items, sales, products)
    )
    deleted = items.rows.filter("change = 'delete'")
    affected = keyed(
        existing.distinct().unionByName(deleted, allowMissingColumns=True), ["item_id"]
    )
    return affected.with_rows(affected.rows.filter("change IS NULL").drop("change"))


def _rewrite_affected_files(draft: Draft, items: KeyedRows) -> None:
    """Rewrite the affected star files without the items' stale rows, and append the rebuilt rows.

    Unaffected wide rows are not rejoined, shuffled or sorted. Rebuilt rows go to separate files,
    so a product whose price changes daily soon affects only those files.
    """
    existing = draft[STAR_TABLE]

    def remove_stale_rows() -> DataFrame:
        batches = split_by_keys(draft, STAR_TABLE, items)
        removed = [existing.limit(0)]
        for files, matched, unmatched in batches:
            draft.swap(STAR_TABLE, files, unmatched)
            # Materialize so that the broadcasts of several batches are not needed at once.
            removed.append(materialize(matched) if len(batches) > 1 else matched)
        return union_all(removed)

    def write_rebuilt_rows() -> str:
        sales = keyed(items.rows.select("sale_id").distinct(), ["sale_id"])
        rows = build_star(draft, items.rows, matching(draft["fact_sale"], sales))
        return draft.warehouse.write_rows(STAR_TABLE, rows)

    if items.count:
        stale, folder = run_in_parallel(
            draft.spark, [remove_stale_rows, write_rebuilt_rows]
        )
        draft.replace(
            STAR_CHANGES, diff_rows(stale, draft.scan(STAR_TABLE, [folder]), "item_id")
        )
        draft.add_folder(STAR_TABLE, folder)
    else:
        draft.replace(
            STAR_CHANGES, diff_rows(existing.limit(0), existing.limit(0), "item_id")
        )

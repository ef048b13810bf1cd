"""Merge the feed into one table at a time and report the action taken on each row.

Every job here writes a fork of the warehouse: at ``target`` if given, else in a scratch folder.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from starloom.model import (
    CAMPAIGN,
    CHANNEL,
    CUSTOMER,
    ITEM,
    NAME_LOOKUPS,
    PRODUCT,
    SALE,
    Entity,
    Lookup,
)
from starloom.operators import lookups
from starloom.operators.ordering import with_running_totals
from starloom.operators.upsert import keyed, matching
from starloom.operators.winners import final_rows, get_line_columns
from starloom.plans.load import write_entities
from starloom.session import run_in_parallel
from starloom.sources.feed import open_feed, parse_valid_lines
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import Warehouse


def merge_names(
    warehouse: Warehouse, lines: DataFrame, target_lookups: Sequence[Lookup]
) -> DataFrame:
    """Insert new names from the lines into the given lookups as a single batch.

    Returns all members with their ``id_rank``, ``is_new`` flag and ``lines`` count.
    """
    before = warehouse.current()
    draft = warehouse.begin()
    incoming_names = materialize(lookups.extract_lookup_names(lines, target_lookups))
    lookups.add_members(
        draft,
        lookups.find_new_names(draft, incoming_names, target_lookups),
        day_by_day=False,
    )
    members = lookups.read_all_members(draft.publish("merged lookups"), target_lookups)
    existing = lookups.read_all_members(before, target_lookups).selectExpr(
        "dimension", "member_id", "true AS old"
    )
    return (
        with_running_totals(members, ["dimension"], ["member_id"], id_rank="1")
        .join(existing, ["dimension", "member_id"], "left")
        .join(incoming_names, lookups.MEMBER_KEY, "left")
        .selectExpr(
            *(*lookups.MEMBER_KEY, "member_id", "id_rank"),
            "old IS NULL AS is_new",
            "coalesce(lines, 0) AS lines",
        )
    )


def merge_entity(warehouse: Warehouse, lines: DataFrame, entity: Entity) -> DataFrame:
    """Upsert one entity and the lookups it references from valid lines.

    Returns the published table with lookup ids resolved to names, the ``action`` on each row
    (insert, update, unchanged or kept) and any replaced row's previous values in the ``old`` struct.
    """
    table, key = entity.table.name, entity.key
    before = warehouse.current()
    draft = warehouse.begin()
    if entity.lookups:
        lines = materialize(lines.select(get_line_columns(entity)))
    new_names, batch = run_in_parallel(
        draft.spark,
        [
            partial(lookups.names_to_add, draft, lines, entity.lookups),
            partial(keyed, final_rows(lines, entity), [key]),
        ],
    )
    write_entities(draft, new_names, {entity: batch})
    published = draft.publish(f"merged {table}")

    action = "CASE WHEN old IS NULL THEN 'insert' WHEN old = new THEN 'unchanged' ELSE 'update' END"
    values = f"struct({', '.join(entity.cells)})"
    replaced = lookups.with_lookup_names(
        matching(before[table], batch), published, entity.lookups
    )
    actions = (
        batch.rows.selectExpr(key, f"{values} AS new")
        .join(replaced.selectExpr(key, f"{values} AS old"), key, "left")
        .selectExpr(key, "old", f"{action} AS action")
    )
    return (
        lookups.with_lookup_names(
            published[table].join(actions, key, "left"), published, entity.lookups
        )
        .selectExpr(key, *entity.cells, "old", "coalesce(action, 'kept') AS action")
        .withColumnsRenamed({lookup.cell: lookup.label for lookup in entity.lookups})
    )


def _fork_and_read_lines(
    spark: SparkSession, data_dir: str, target: str | None
) -> tuple[Warehouse, DataFrame]:
    return Warehouse(spark, data_dir).fork(target), parse_valid_lines(
        open_feed(spark, data_dir)
    )


def upsert_lookup_dims(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the six name lookups after inserting the feed's new names with stable ids."""
    members = merge_names(*_fork_and_read_lines(spark, data_dir, target), NAME_LOOKUPS)
    return members.drop("scope").withColumnRenamed("name", "member_name")


def upsert_dim_campaign(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the campaigns after inserting the feed's new (channel, campaign name) pairs."""
    members = merge_names(
        *_fork_and_read_lines(spark, data_dir, target), [CHANNEL, CAMPAIGN]
    )
    return members.filter(col("dimension") == CAMPAIGN.cell).selectExpr(
        "id_rank",
        "member_id AS campaign_id",
        "scope AS channel_name",
        "name AS campaign_name",
        "is_new",
        "lines",
    )


def upsert_dim_customer(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the customers after upserting the latest attributes; nulls overwrite stored values."""
    return merge_entity(*_fork_and_read_lines(spark, data_dir, target), CUSTOMER).drop(
        "old"
    )


def upsert_dim_product(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the products after upserting the feed's latest attributes and prices."""
    return merge_entity(*_fork_and_read_lines(spark, data_dir, target), PRODUCT).drop(
        "old"
    )


def upsert_fact_sale(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the sales after upserting by id; ``moved_from`` is the previous date if it changed."""
    sales = merge_entity(*_fork_and_read_lines(spark, data_dir, target), SALE)
    moved_from = expr("nullif(old.sale_date, sale_date)")
    return sales.withColumn("old", moved_from).withColumnRenamed("old", "moved_from")


def upsert_fact_sale_item(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the items after upserting by item id, without checking that their sales exist."""
    return merge_entity(*_fork_and_read_lines(spark, data_dir, target), ITEM).drop(
        "old"
    )

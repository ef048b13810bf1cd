"""Streaming ingestion into the warehouse, so late-arriving lines need no rerun of their day."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from starloom.model import (
    FEED_COLUMNS_BY_NAME,
    ENTITIES,
    ID_COLUMN_NAMES,
    LOOKUPS,
    REQUIRED_FEED_COLUMNS,
    Entity,
)
from starloom.operators.lookups import names_to_add
from starloom.operators.quarantine import QUARANTINE, to_raw_with_reasons
from starloom.operators.upsert import KeyedRows, upsert
from starloom.operators.winners import get_line_columns, precedence_sql
from starloom.plans.load import write_entities
from starloom.reports.revenue import summarize_by_day_and_channel
from starloom.session import run_in_parallel
from starloom.sources.feed import parse_lines
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import Draft
from starloom.streaming.feed_stream import FeedStream, find_superseding_rows
from starloom.streaming.replay import DELIVERY_COUNT, replay

_MANDATORY_CELLS = (
    *(FEED_COLUMNS_BY_NAME[name] for name in (*ID_COLUMN_NAMES, "sale_date")),
    *REQUIRED_FEED_COLUMNS,
)
_IS_LOADABLE = " AND ".join(
    ["status = 'sound'", *(f"{name} IS NOT NULL" for name in ID_COLUMN_NAMES)]
)


def start_ingest(stream: FeedStream) -> StreamingQuery:
    """Load valid lines that have all four ids, however late they arrive, and quarantine the rest.

    Provenance tables such as ``sale_origins`` record the date and line each id was loaded from, so
    a late line for an older date never overwrites newer data.
    """
    lines = parse_lines(stream.raw()).withColumn(
        "raw", expr(f"if({_IS_LOADABLE}, NULL, raw)")
    )
    return stream.start("ingest", lines, _load_batch)


def _load_batch(draft: Draft, batch: DataFrame) -> None:
    draft.create_tables()
    lines = materialize(batch, draft.spark)
    loadable_df = lines.filter(_IS_LOADABLE)

    def find_entity_updates(entity: Entity) -> KeyedRows:
        rows = loadable_df.select(get_line_columns(entity))
        return find_superseding_rows(
            draft,
            _provenance_table_name(entity),
            rows,
            [entity.key],
            precedence_sql(entity),
        )

    def upsert_provenance(entity: Entity, updates: KeyedRows) -> None:
        provenance = updates.rows.select(entity.key, "sale_date", "line_no")
        upsert(draft, _provenance_table_name(entity), updates.with_rows(provenance))

    new_lookup_names, *updates = run_in_parallel(
        draft.spark,
        [
            partial(names_to_add, draft, loadable_df, LOOKUPS),
            *(partial(find_entity_updates, entity) for entity in ENTITIES),
        ],
    )
    updates_by_entity = dict(zip(ENTITIES, updates))
    rejected_df = to_raw_with_reasons(
        lines.filter(f"NOT ({_IS_LOADABLE})"), _MANDATORY_CELLS
    )
    write_entities(
        draft,
        new_lookup_names,
        updates_by_entity,
        partial(draft.append, QUARANTINE, rejected_df),
        *(partial(upsert_provenance, *entry) for entry in updates_by_entity.items()),
    )


def _provenance_table_name(entity: Entity) -> str:
    return f"{entity.name}_origins"


def stream_ingest_warehouse(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERY_COUNT
) -> DataFrame:
    """Replay the full feed into a warehouse fork and summarize the star by day and channel."""
    return summarize_by_day_and_channel(
        replay(spark, data_dir, start_ingest, deliveries).current()
    )

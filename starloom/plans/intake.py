"""Ingest CSV exports incrementally: each lands atomically and exactly once, or is rejected in full."""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, expr, lit, substr

from starloom.model import FEED_COLUMNS, SOURCE_SCHEMA
from starloom.sources.feed import FeedError
from starloom.sources.feed_csv import read_feed_csv
from starloom.sources.scratch import scratch_scope
from starloom.sources.unseen import continuation, offset_line_numbers
from starloom.sources.warehouse import Draft, Snapshot, Warehouse

log = logging.getLogger(__name__)

DELIVERIES = "deliveries"
DELIVERED_LINES = "delivered_lines"
DELIVERED_QUARANTINE = "delivered_quarantine"
LANDED = "landed"
ALREADY_LANDED = "already_landed"


def ingest_delivery(warehouse: Warehouse, export_name: str, path: str) -> str:
    """Append an export's raw lines to ``delivered_lines`` and return the outcome.

    Lines with an unparseable id go to ``delivered_quarantine``, with their file, row and reasons.
    An export redelivered under the same ``export_name``, from any path, adds only its new lines.
    A malformed export adds none, and its outcome is the error reason. ``deliveries`` records every
    call.
    """
    draft, error_message = warehouse.begin(), None
    delivery_no = draft.notes.get(DELIVERIES, 0) + 1
    for table in (DELIVERED_LINES, DELIVERED_QUARANTINE):
        draft.create(table, f"{SOURCE_SCHEMA}, delivery_no int")
    draft.create(
        DELIVERIES,
        "delivery_no int, export_name string, outcome string, problem string",
    )
    try:
        with scratch_scope():
            outcome = _land_delivery(draft, export_name, path, delivery_no)
    except FeedError as error:
        outcome, error_message = error.reason, str(error)
        log.error("The export %s is refused: %s", export_name, error_message)
    log_entry = {
        "delivery_no": delivery_no,
        "export_name": export_name,
        "outcome": outcome,
    }
    columns = [lit(value).alias(column) for column, value in log_entry.items()]
    error_message = lit(error_message).cast("string").alias("problem")
    draft.append(
        DELIVERIES, draft.spark.sql("SELECT 1").select(*columns, error_message)
    )
    draft.publish(
        f"delivery {delivery_no}, {export_name}: {outcome}", **{DELIVERIES: delivery_no}
    )
    return outcome


def _land_delivery(draft: Draft, export_name: str, path: str, delivery_no: int) -> str:
    relative_path = substr(
        "source_file", lit(len(draft.warehouse.storage.absolute(path)) + 1)
    )
    lines = read_feed_csv(draft.spark, path)
    lines = lines.withColumn("source_file", concat(lit(export_name), relative_path))
    existing_lines = draft[DELIVERED_LINES].union(draft[DELIVERED_QUARANTINE])
    prior_deliveries = draft[DELIVERIES].filter(
        (col("export_name") == export_name) & (col("outcome") == LANDED)
    )
    if prior_deliveries.isEmpty():
        lines = offset_line_numbers(lines, existing_lines)
    elif (lines := continuation(lines, existing_lines)).isEmpty():
        return ALREADY_LANDED
    lines = lines.withColumn("delivery_no", lit(delivery_no))
    draft.append(DELIVERED_LINES, lines.filter("unreadable_ids IS NULL"))
    draft.append(DELIVERED_QUARANTINE, lines.filter("unreadable_ids IS NOT NULL"))
    return LANDED


def build_delivery_report(tables: Snapshot) -> DataFrame:
    """Report each delivery's outcome, line and character counts, and cumulative landed lines."""
    text_cols_sql = ", ".join(column.name for column in FEED_COLUMNS if column.reader)
    landed_counts = (
        tables[DELIVERED_LINES]
        .groupBy("delivery_no")
        .agg(
            count("*").alias("landed_lines"),
            expr(f"sum(length(concat_ws('', {text_cols_sql}))) AS characters"),
        )
    )
    quarantine_counts = (
        tables[DELIVERED_QUARANTINE]
        .groupBy("delivery_no")
        .agg(count("*").alias("set_aside"))
    )
    return (
        tables[DELIVERIES]
        .drop("problem")
        .join(quarantine_counts, "delivery_no", "left")
        .join(landed_counts, "delivery_no", "left")
        .fillna(0)
        .withColumn(
            "rows_after", F.sum("landed_lines").over(Window.orderBy("delivery_no"))
        )
    )

"""Quarantine invalid lines with their raw values and rejection reasons."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starloom.functions import cells
from starloom.model import REQUIRED_FEED_COLUMNS, FeedColumn
from starloom.sources.feed import is_refused, with_provenance
from starloom.sources.unseen import find_new_rows
from starloom.sources.warehouse import Draft

QUARANTINE = "quarantine"


def _rejection_reason_sql(column: FeedColumn) -> str:
    """Build SQL over parsed lines for a column's rejection reason, assuming its value is invalid."""
    raw_col = f"raw.{column.name}"
    if column.reader in (None, cells.as_text, cells.as_name):
        return "'missing'"
    if column.reader is cells.as_date:
        return f"if({cells.is_missing(raw_col)}, 'missing', 'unreadable')"
    return f"""CASE
        WHEN {column.name} IS NOT NULL THEN 'out_of_range'
        WHEN {cells.is_missing(raw_col)} THEN 'missing'
        WHEN {cells.is_number(raw_col)} THEN 'overflow'
        ELSE 'unreadable'
    END"""


def to_raw_with_reasons(
    lines: DataFrame, required_columns: Sequence[FeedColumn] = REQUIRED_FEED_COLUMNS
) -> DataFrame:
    """Convert parsed lines back to raw lines, with a ``reasons`` entry for each invalid value."""
    reason_structs = ", ".join(
        f"""if({is_refused(column)}, named_struct(
            'column_name', '{column.name}', 'raw_value', string(raw.{column.name}),
            'reason', {_rejection_reason_sql(column)}), NULL)"""
        for column in required_columns
    )
    reasons_sql = f"concat(coalesce(unreadable_ids, array()), array_compact(array({reason_structs})))"
    columns = (
        "line_no",
        "raw.*",
        f"{reasons_sql} AS reasons",
        "source_file",
        "source_row",
    )
    return with_provenance(lines).selectExpr(*columns)


def add_once(draft: Draft, name: str, rows: DataFrame) -> None:
    """Append rows to a log table idempotently, skipping existing rows even if renumbered."""
    if draft.has_files(name):
        draft.widen(name, rows)
        rows = find_new_rows(rows, draft[name])
    draft.append(name, rows)

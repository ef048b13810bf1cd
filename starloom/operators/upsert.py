"""Upsert a batch of rows into a table by key, using an anti-join and a union."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, lit
from pyspark.sql.types import LongType

from starloom.sources.files import scanned_path
from starloom.sources.scratch import materialize_measured
from starloom.sources.warehouse import Draft

# Up to these sizes, rewriting a table costs less than finding the files that a batch touches.
SMALL_TABLE_BYTES = 64 * 2**20
SMALL_BATCH_ROWS = 1_000_000
SMALL_TABLE_FILES = 8
STRETCHES = 500_000


@dataclass(frozen=True)
class KeyedRows:
    """A batch with at most one row for each of its ``count`` distinct, non-null ``keys``.

    The keys are materialized, so Spark knows their size and broadcasts them only when small enough.
    ``low`` and ``high`` bound the first key column, as strings to avoid time zone conversion.
    """

    rows: DataFrame
    keys: DataFrame
    count: int
    low: str | None
    high: str | None

    @property
    def key(self) -> list[str]:
        return self.keys.columns

    def with_rows(self, rows: DataFrame) -> "KeyedRows":
        return replace(self, rows=rows)


def keyed(
    rows: DataFrame, key: Sequence[str], reader: SparkSession | None = None
) -> KeyedRows:
    """Materialize rows with their key statistics, ready to match against or upsert into a table."""
    leading_key = key[0]
    rows, stats = materialize_measured(
        rows,
        reader,
        count="count(*)",
        low=f"string(min({leading_key}))",
        high=f"string(max({leading_key}))",
    )
    return KeyedRows(rows, rows.select(*key), **stats)


def prune_by_key_range(existing: DataFrame, batch: KeyedRows) -> DataFrame:
    """Filter a table, without shuffling it, to rows that may match the batch's first key column.

    The batch's key range lets the scan skip row groups. A single update to an old id makes that
    range wide, so for a large batch it is also split into buckets, and those with no key are dropped.
    """
    key_field = batch.keys.schema[0]
    low, high = (
        lit(bound).cast(key_field.dataType) for bound in (batch.low, batch.high)
    )
    existing = existing.filter(col(key_field.name).between(low, high))
    if batch.count <= STRETCHES or key_field.dataType != LongType():
        return existing
    bucket_width = (int(batch.high) - int(batch.low)) // STRETCHES + 1
    bucket = expr(f"{key_field.name} DIV {bucket_width}")
    batch_buckets = batch.keys.select(bucket.alias("occupied")).distinct()
    # The broadcast side has at most STRETCHES + 1 bucket ids, regardless of the batch size.
    return existing.join(
        broadcast(batch_buckets), bucket == col("occupied"), "left_semi"
    )


def matching(existing: DataFrame, batch: KeyedRows) -> DataFrame:
    """Return the existing rows whose key is in the batch."""
    return prune_by_key_range(existing, batch).join(batch.keys, batch.key, "left_semi")


def filter_new_keys(existing: DataFrame, batch: KeyedRows) -> KeyedRows:
    """Return the batch rows whose key is not yet in the table."""
    return keyed(
        batch.rows.join(matching(existing, batch), batch.key, "left_anti"), batch.key
    )


def filter_changed_rows(existing: DataFrame, batch: KeyedRows) -> KeyedRows:
    """Return the batch rows that are new or differ from the existing row."""
    matched = matching(existing, batch).select(batch.rows.columns)
    return keyed(batch.rows.subtract(matched), batch.key)


def is_large_table(draft: Draft, name: str) -> bool:
    return draft.warehouse.storage.exceeds(draft.tables[name].paths, SMALL_TABLE_BYTES)


def upsert(draft: Draft, name: str, batch: KeyedRows) -> None:
    """Insert the batch's rows, fully replacing existing rows with the same key.

    A batch key with no corresponding batch row is deleted. For a large table, only the files that
    contain a batch key are rewritten.
    """
    draft.create_like(name, batch.rows)
    if not batch.count:
        return

    def merge_batch(existing: DataFrame) -> DataFrame:
        return existing.join(batch.keys, batch.key, "left_anti").unionByName(batch.rows)

    if is_large_table(draft, name) or batch.count > SMALL_BATCH_ROWS:
        touched_files = (
            find_files_with_keys(draft[name], batch) if draft.has_files(name) else set()
        )
        draft.swap(
            name,
            touched_files,
            cluster_by_key(merge_batch(draft.scan(name, touched_files)), batch.key),
        )
    else:
        draft.replace(name, merge_batch(draft[name]).coalesce(SMALL_TABLE_FILES))


def find_files_with_keys(existing: DataFrame, batch: KeyedRows) -> set[str]:
    """Return the paths of the table files that contain a batch key."""
    keys_with_paths = existing.select(*batch.key, "_metadata.file_path")
    files = matching(keys_with_paths, batch).select("file_path").distinct()
    return {scanned_path(row.file_path) for row in files.collect()}


def cluster_by_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Range-partition and sort by key, so that updates to recent keys do not rewrite old files."""
    return rows.repartitionByRange(*key).sortWithinPartitions(*key)

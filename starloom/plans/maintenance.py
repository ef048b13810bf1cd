"""Compact the small files that incremental loads leave in a warehouse."""

from functools import partial

from pyspark.sql.functions import col

from starloom.operators.upsert import cluster_by_key
from starloom.session import run_in_parallel
from starloom.sources.files import literal_path, scanned_path
from starloom.sources.warehouse import Draft, Warehouse

SMALL_FILE_BYTES = 8 * 2**20
# Every table starts with its key columns, and no key has more than this many.
SORT_COLUMNS = 3


def compact(
    warehouse: Warehouse, small_file_bytes: int = SMALL_FILE_BYTES
) -> dict[str, int]:
    """Compact the small files of every table in a single version, without changing any rows.

    Returns the number of files merged per table. Files that are large enough are not read.
    """
    draft = warehouse.begin()
    table_names = [name for name in draft.tables if draft.has_files(name)]
    tasks = [
        partial(_merge_small_files, draft, name, small_file_bytes)
        for name in table_names
    ]
    merged_counts = {
        name: count
        for name, count in zip(table_names, run_in_parallel(draft.spark, tasks))
        if count
    }
    if merged_counts:
        draft.publish(f"compacted {sum(merged_counts.values())} files")
    return merged_counts


def _merge_small_files(draft: Draft, name: str, small_file_bytes: int) -> int:
    paths = [literal_path(path) for path in draft.tables[name].paths]
    listing = draft.spark.read.format("binaryFile").load(paths)
    small_files = listing.filter(col("length") < small_file_bytes).select(
        "_metadata.file_path"
    )
    files = {scanned_path(row.file_path) for row in small_files.collect()}
    if len(files) < 2:
        return 0
    rows = draft.scan(name, files)
    draft.swap(name, files, cluster_by_key(rows, rows.columns[:SORT_COLUMNS]))
    return len(files)

"""Read and write the shop's export: UTF-8 CSV files with a header and columns in any order."""

import math
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, from_csv, lit, when

from starloom.functions import cells
from starloom.model import FEED_COLUMN_NAMES, ID_COLUMN_NAMES
from starloom.operators.frames import join_aggregate, union_all
from starloom.sources.csv_headers import group_files_by_header
from starloom.sources.csv_records import (
    BAD_QUOTES_MESSAGE,
    PROVENANCE_COLUMNS,
    VALID_RECORD_PATTERN,
    read_records,
)
from starloom.sources.feed import UNCLOSED_QUOTE, FeedError
from starloom.sources.files import Files, literal_path, scanned_path
from starloom.sources.scratch import materialize_measured

LINES_PER_FILE = 250_000
LARGE_FILE_BYTES = 256 * 2**20
HUGE_FILE_BYTES = 512 * 2**20
# RFC 4180: a quote is escaped by doubling it; backslashes and surrounding whitespace are data.
_DIALECT_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_PARSER_OPTIONS = {
    **_DIALECT_OPTIONS,
    "columnNameOfCorruptRecord": "text",
    "columnPruning": False,
    # This defaults to the NUL character, which the parser may then drop from a field.
    "charToEscapeQuoteEscaping": '"',
}
_PARSE_ERROR_MESSAGES = {
    UNCLOSED_QUOTE: BAD_QUOTES_MESSAGE,
    "long_row": "holds a row with more cells than its header",
}


class _CsvLayout(NamedTuple):
    columns: tuple[str, ...]
    line_end: str
    multiline: bool
    huge: bool

    @property
    def fields(self) -> list[str]:
        return [f"field_{position}" for position in range(len(self.columns))]

    @property
    def schema(self) -> str:
        """Schema whose ``surplus`` field detects extra fields and makes other rows set ``text``."""
        return ", ".join(
            f"{field} string" for field in [*self.fields, "surplus", "text"]
        )


def read_feed_csv(
    spark: SparkSession, path: str, wanted: Column | None = None, multiline: bool = True
) -> DataFrame:
    """Read a CSV file, or all files under a folder, as a raw feed.

    ``line_no`` numbers the rows from 1, ordered by file name and then by row. ``received_at`` is
    the file's modification time. Missing fields are null; blank lines and extra columns are
    ignored. ``wanted`` filters rows without renumbering them. Lines may end in LF, CRLF or CR.

    An unparseable ID becomes null and is listed in ``unreadable_ids``, making its line invalid.
    Malformed quoting or more fields than the header raises ``FeedError``, because record
    boundaries are then ambiguous.

    Fields may contain line breaks, so each file is read by one task unless it is very large, in
    which case splitting it costs a shuffle. If none do, pass ``multiline=False`` to avoid both.
    """
    files_by_layout = _group_files_by_layout(spark, path, multiline)
    rows = union_all(
        _scan(spark, files, layout) for layout, files in files_by_layout.items()
    )
    predicate = lit(True) if wanted is None else wanted
    columns_sql = ", ".join(
        f"{cells.as_text(name)} AS {name}" for name in FEED_COLUMN_NAMES
    )
    line = when(predicate, expr(f"struct(received_at, {columns_sql})")).alias("line")
    # Row IDs depend on how files are packed into tasks, so materialize them before use.
    rows, metrics = materialize_measured(
        rows.select("file", "split", "row_id", *_PARSE_ERROR_MESSAGES, line),
        **{
            error_code: f"min(if({error_code}, file, NULL))"
            for error_code in _PARSE_ERROR_MESSAGES
        },
    )
    for error_code, description in _PARSE_ERROR_MESSAGES.items():
        if metrics[error_code]:
            raise FeedError(
                f"{scanned_path(metrics[error_code])} {description}.", error_code
            )
    filtered_df = rows.filter("line IS NOT NULL").select(
        "file", "split", "row_id", "line.*"
    )
    return join_aggregate(
        filtered_df, _compute_split_offsets(rows), ["file", "split"]
    ).selectExpr(
        "row_id + shift AS line_no",
        "received_at",
        *(
            f"{cells.as_id(name)} AS {name}" if name in ID_COLUMN_NAMES else name
            for name in FEED_COLUMN_NAMES
        ),
        "source_file",
        "row_id + row_shift AS source_row",
        f"{_id_parse_errors_sql()} AS unreadable_ids",
    )


def write_feed_csv(
    feed: DataFrame, path: str, files: int, columns: Sequence[str] = FEED_COLUMN_NAMES
) -> None:
    """Export a raw feed to a new folder, with files and rows ordered by ``line_no``.

    Each file is sorted, written and later read by a single task, so ``files`` is a minimum that is
    raised for large feeds.
    """
    files = max(files, math.ceil(feed.count() / LINES_PER_FILE))
    sorted_df = feed.repartitionByRange(files, "line_no").sortWithinPartitions(
        "line_no"
    )
    sorted_df.select(*columns).write.options(**_DIALECT_OPTIONS).csv(path)


def _group_files_by_layout(
    spark: SparkSession, path: str, multiline: bool
) -> dict[_CsvLayout, list[str]]:
    """Group files that can share a scan. Headers must match, as Spark maps columns by position."""
    fs = Files(spark)
    headers = list(group_files_by_header(spark, path))
    split_threshold = _bytes_for_one_task(
        spark, sum(sum(sizes.values()) for _, sizes in headers)
    )
    files_by_layout = defaultdict(list)
    for header, sizes in headers:
        for file, size in sizes.items():
            should_split = size > split_threshold and not fs.is_compressed(file)
            files_by_layout[_CsvLayout(*header, multiline, should_split)].append(file)
    return files_by_layout


def _bytes_for_one_task(spark: SparkSession, export_bytes: int) -> float:
    """Return the split threshold: twice the bytes per core, clamped to the file size limits."""
    bytes_per_core = export_bytes / spark.sparkContext.defaultParallelism
    return min(max(LARGE_FILE_BYTES, 2 * bytes_per_core), HUGE_FILE_BYTES)


def _scan(spark: SparkSession, files: list[str], layout: _CsvLayout) -> DataFrame:
    # With CR as the line separator, the file parser would convert it to LF inside quoted fields.
    use_record_parser = layout.multiline and (layout.huge or layout.line_end == "\r")
    return (_parse_records if use_record_parser else _parse_files)(
        spark, files, layout
    ).selectExpr(
        *("file", "split", "row_id", "received_at"),
        f"""contains(text, '"') AND text NOT RLIKE r'{VALID_RECORD_PATTERN}' AS {UNCLOSED_QUOTE}""",
        "surplus IS NOT NULL OR text IS NULL AS long_row",
        *(
            f"{layout.fields[layout.columns.index(name)]} AS {name}"
            for name in FEED_COLUMN_NAMES
        ),
    )


def _parse_files(
    spark: SparkSession, files: list[str], layout: _CsvLayout
) -> DataFrame:
    reader = spark.read.schema(layout.schema).options(
        **_PARSER_OPTIONS, multiLine=layout.multiline
    )
    paths = [literal_path(file) for file in files]
    if not (layout.multiline and layout.line_end == "\r\n"):
        return reader.csv(paths).selectExpr(*PROVENANCE_COLUMNS, "*")
    # With CRLF as the separator, the parser would also convert it to LF inside quoted fields.
    # Splitting on LF instead leaves a CR on blank rows, and on the last field unless it is quoted.
    first, *_, last = layout.fields
    strip_cr_sql = (
        rf"""if(endswith(text, '\r"'), {last}, regexp_replace({last}, r'\r\z', ''))"""
    )
    return (
        reader.csv(paths, lineSep="\n")
        .filter(rf"NOT ({first} <=> '\r' AND text <=> '')")
        .selectExpr(*PROVENANCE_COLUMNS, "*")
        .withColumn(last, expr(strip_cr_sql))
    )


def _parse_records(
    spark: SparkSession, files: list[str], layout: _CsvLayout
) -> DataFrame:
    return (
        read_records(spark, files, separator=layout.line_end[-1])
        .filter("record_no > 1")
        .withColumn("parsed", from_csv("record", layout.schema, _PARSER_OPTIONS))
        .selectExpr(
            "file", "0L AS split", "record_no AS row_id", "received_at", "parsed.*"
        )
    )


def _id_parse_errors_sql() -> str:
    """Return SQL for an array with one error per unparseable raw ID, or null if there are none."""
    error_arrays = (
        f"""if({name} IS NOT NULL AND {cells.as_id(name)} IS NULL, array(named_struct(
            'column_name', '{name}', 'raw_value', {name},
            'reason', if({cells.is_number(name)}, 'overflow', 'unreadable'))), array())"""
        for name in ID_COLUMN_NAMES
    )
    return f"nullif(concat({', '.join(error_arrays)}), array())"


def _compute_split_offsets(rows: DataFrame) -> DataFrame:
    """Compute per-split offsets from consecutive row IDs to global and per-file row numbers."""
    file_name = expr("url_decode(replace(file, '+', '%2B'))")
    windows = {
        "shift": Window.orderBy(file_name, "split"),
        "row_shift": Window.partitionBy("file").orderBy("split"),
    }
    splits_df = rows.groupBy("file", "split").agg(
        count("*").alias("rows"), F.max("row_id").alias("last_id")
    )
    offsets = {
        name: F.sum("rows").over(window) - col("last_id")
        for name, window in windows.items()
    }
    return splits_df.withColumns({**offsets, "source_file": file_name}).drop(
        "rows", "last_id"
    )

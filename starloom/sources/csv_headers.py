"""Detect the header and line ending of each CSV file in an export, using a distributed scan."""

import csv
import re
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    min_by,
    monotonically_increasing_id,
    struct,
)

from starloom.model import FEED_COLUMN_NAMES
from starloom.sources.feed import MISSING_COLUMN, FeedError
from starloom.sources.files import Files, literal_path, scanned_path

# Longer lines are skipped: splitting a CR-delimited file on LF would read it all as one line.
MAX_HEADER_BYTES = 2**20
_COLUMN_NAME_PATTERN = '(?:"(?:[^"]++|"")*+"|(?!")[^,\r\n]*+)'
_HEADER_PATTERN = re.compile(f"(?:{_COLUMN_NAME_PATTERN},)*+{_COLUMN_NAME_PATTERN}\r?")


class Header(NamedTuple):
    columns: tuple[str, ...]
    line_end: str


def group_files_by_header(
    spark: SparkSession, path: str
) -> Iterator[tuple[Header, dict[str, int]]]:
    """Yield each header found under a path, with a mapping of its files to their sizes in bytes.

    Raises ``FeedError`` if a file is missing any of the 24 columns or has a multiline header.
    """
    pending_files = set()
    if Files(spark).exists(path):
        lines = _lines(spark, [path], "\n")
        pending_files = set(map(scanned_path, lines.inputFiles()))
    if not pending_files:
        raise FeedError(f"There is no export at {path}.")
    for separator in "\n\r":
        for first_line, file_entries in _get_first_lines(lines).collect():
            if _HEADER_PATTERN.fullmatch(first_line):
                sizes = {scanned_path(file): size for file, size in file_entries}
                columns = tuple(next(csv.reader([first_line])))
                if missing := ", ".join(
                    name for name in FEED_COLUMN_NAMES if name not in columns
                ):
                    raise FeedError(
                        f"{min(sizes)} lacks the columns {missing}.", MISSING_COLUMN
                    )
                pending_files -= sizes.keys()
                yield Header(
                    columns, "\r\n" if first_line.endswith("\r") else separator
                ), sizes
        if not pending_files:
            return
        lines = _lines(spark, sorted(pending_files), "\r")
    message = (
        f"lacks the columns {', '.join(FEED_COLUMN_NAMES)}: its first line is no header"
    )
    raise FeedError(f"{min(pending_files)} {message}.", MISSING_COLUMN)


def _lines(spark: SparkSession, paths: list[str], separator: str) -> DataFrame:
    reader = spark.read.option(
        "mapreduce.input.linerecordreader.line.maxlength", MAX_HEADER_BYTES
    )
    return reader.text(
        list(map(literal_path, paths)), lineSep=separator, recursiveFileLookup=True
    )


def _get_first_lines(lines: DataFrame) -> DataFrame:
    return (
        lines.filter("_metadata.file_block_start = 0")
        .selectExpr("_metadata.file_path", "_metadata.file_size", "value")
        .withColumn("row_id", monotonically_increasing_id())
        .groupBy("file_path", "file_size")
        # collect_set makes Spark use object hash aggregation instead of sorting all lines by file.
        .agg(
            min_by("value", "row_id").alias("line"),
            collect_set("file_size").alias("sizes"),
        )
        .groupBy("line")
        .agg(collect_list(struct("file_path", col("sizes")[0])))
    )

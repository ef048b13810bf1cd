"""Split a wide table into rows that do and do not match a batch of keys, without shuffling them.

Only the key column is joined to the batch. Matches are recorded in bitmaps of row positions per
file, which are small enough to broadcast to the full-row scan regardless of the keys.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, col, expr

from starloom.operators.upsert import KeyedRows, matching
from starloom.sources.files import scanned_path
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import Snapshot

# Blocks per broadcast. At 64 words of 64 bits each, they take about 70 MB and cover 400 million rows.
BLOCKS_PER_TURN = 100_000
_POSITION_COLUMNS = ("_metadata.file_path AS _file", "_metadata.row_index AS _row")
_IS_IN_BITMAP = (
    "coalesce(getbit(_words[int(_row DIV 64 % 64)], int(_row % 64)) = 1, false)"
)


class SplitFiles(NamedTuple):
    """A group of table files, with their rows split by whether they match the batch's keys."""

    files: set[str]
    matched: DataFrame
    others: DataFrame


def split_by_keys(tables: Snapshot, name: str, batch: KeyedRows) -> list[SplitFiles]:
    """Split the files that contain a batch key, in groups that each need one bounded broadcast."""
    columns = tables[name].columns
    bitmaps = _build_row_bitmaps(tables[name], batch)

    def split_files(uris: list[str]) -> SplitFiles:
        files = set(map(scanned_path, uris))
        file_bitmaps = bitmaps.filter(col("_file").isin(uris))
        rows = (
            tables.scan(name, files)
            .selectExpr("*", *_POSITION_COLUMNS)
            .withColumn("_block", expr("_row DIV 4096"))
            .join(broadcast(file_bitmaps), ["_file", "_block"], "left")
        )
        splits = (
            rows.filter(condition).select(columns)
            for condition in (_IS_IN_BITMAP, f"NOT {_IS_IN_BITMAP}")
        )
        return SplitFiles(files, *splits)

    return [
        split_files(uris)
        for uris in _batch_files(bitmaps.groupBy("_file").count().collect())
    ]


def _build_row_bitmaps(existing: DataFrame, batch: KeyedRows) -> DataFrame:
    """Build a bitmap of matching row positions for each file and block that contains a batch key."""
    words_sql = (
        "transform(sequence(0, 63), word -> try_element_at(words, word)) AS _words"
    )
    return materialize(
        matching(existing.selectExpr(*batch.key, *_POSITION_COLUMNS), batch)
        .groupBy("_file", expr("_row DIV 64 AS word"))
        .agg(expr("bit_or(shiftleft(1L, int(_row % 64))) AS bits"))
        .groupBy("_file", expr("word DIV 64 AS _block"))
        .agg(
            expr(
                "map_from_entries(collect_list(struct(int(word % 64), bits))) AS words"
            )
        )
        .selectExpr("_file", "_block", words_sql)
    )


def _batch_files(block_counts: Iterable[Row]) -> Iterator[list[str]]:
    files, total_blocks = [], 0
    for file, num_blocks in sorted(block_counts):
        if files and total_blocks + num_blocks > BLOCKS_PER_TURN:
            yield files
            files, total_blocks = [], 0
        files.append(file)
        total_blocks += num_blocks
    if files:
        yield files

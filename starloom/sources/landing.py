"""The landed feed: parsed lines partitioned by sale date, so a daily load reads one partition."""

from pyspark.sql import DataFrame, SparkSession

from starloom.model import FEED_COLUMN_NAMES, SOURCE_SCHEMA
from starloom.sources.feed import (
    open_feed,
    read_raw_feed,
    parse_lines,
    with_provenance,
    clear_raw_for_valid_lines,
)
from starloom.sources.files import Files, literal_path
from starloom.sources.scratch import create_scratch_folder, scratch_scope
from starloom.sources.unseen import continuation


def land_feed(feed: DataFrame, path: str) -> None:
    """Parse and append the lines not yet landed; see ``find_new_rows`` for how they are detected.

    Idempotent: landed lines are never lost or duplicated, and a rerun only adds missing ones.
    Undated lines go to the null partition. A skewed date is written by several tasks.
    """
    spark = feed.sparkSession
    lines = clear_raw_for_valid_lines(parse_lines(with_provenance(feed)))
    with scratch_scope():
        if Files(spark).names(path):
            lines = continuation(lines, read_landed(spark, path))
        rebalanced_df = lines.hint("rebalance", "sale_date")
        rebalanced_df.write.mode("append").partitionBy("sale_date").parquet(path)


def import_feed(feed: DataFrame, path: str) -> None:
    """Append new lines like ``land_feed``, but unparsed, for jobs that inspect raw values."""
    spark = feed.sparkSession
    feed = with_provenance(feed)
    with scratch_scope():
        if Files(spark).names(path):
            feed = continuation(feed, read_raw_feed(spark, path, SOURCE_SCHEMA))
        feed.write.mode("append").parquet(path)


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """Read the landed lines with the output schema of ``parse_lines``."""
    schema = parse_lines(spark.createDataFrame([], SOURCE_SCHEMA)).schema
    return spark.read.schema(schema).parquet(literal_path(path)).select(schema.names)


def land_typed_feed(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Land the feed and return parsed lines with status ``undated``, ``faulty`` or ``sound``."""
    target = target or create_scratch_folder(spark, "landed")
    land_feed(open_feed(spark, data_dir), target)
    return read_landed(spark, target).select("line_no", *FEED_COLUMN_NAMES, "status")

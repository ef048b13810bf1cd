"""Split very large CSV files into records in parallel, even when fields contain line breaks.

A task cannot know whether its split starts inside a quoted field, so it tracks both candidate
states. One summary row per split is then used to resolve the actual state. Two-element arrays in
this module are indexed by start state: 0 for outside quotes, 1 for inside.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    lag,
    last,
    lead,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from starloom.sources.feed import UNCLOSED_QUOTE, FeedError
from starloom.sources.files import literal_path, scanned_path
from starloom.sources.scratch import materialize, materialize_measured

# Source position of a row in a text or CSV scan. Row IDs are consecutive within a split.
PROVENANCE_COLUMNS = (
    "_metadata.file_path AS file",
    "_metadata.file_block_start AS split",
    "monotonically_increasing_id() AS row_id",
    "CAST(_metadata.file_modification_time AS timestamp_ntz) AS received_at",
)
_OPEN_QUOTE_PATTERN = '"(?:[^"]++|"")*+'
# Complete fields followed by an unclosed one. A quote that does not start a field is a literal.
_ENDS_IN_QUOTES_PATTERN = (
    rf'^(?:(?:{_OPEN_QUOTE_PATTERN}"|(?!"))[^,]*+,)*+{_OPEN_QUOTE_PATTERN}\z'
)
# A record is valid if every field that starts with a quote ends with its closing quote.
_CELL_PATTERN = f'(?:{_OPEN_QUOTE_PATTERN}"|(?!")[^,]*+)'
VALID_RECORD_PATTERN = rf"^(?:{_CELL_PATTERN},)*+{_CELL_PATTERN}\r?\z"
BAD_QUOTES_MESSAGE = (
    "ends inside a quoted cell, or has text after the quote that closes one"
)
_IS_BLANK = r"value IN ('', '\r')"


def read_records(
    spark: SparkSession, files: Sequence[str], separator: str
) -> DataFrame:
    """Return the text of each non-blank ``record`` and its 1-based ``record_no`` per ``file``."""
    lines = spark.read.text([literal_path(file) for file in files], lineSep=separator)
    lines = materialize(
        _with_candidate_quote_states(lines.selectExpr(*PROVENANCE_COLUMNS, "value"))
    )
    resolved_df = (
        lines.join(_resolve_split_start_states(lines), ["file", "split"])
        .filter(f"was_open[start] = 1 OR NOT {_IS_BLANK}")
        .withColumn("record_no", expr("records_before + records[start]"))
        .withColumn("is_whole", expr("was_open[start] + open[start] = 0"))
    )
    record_key = ["file", "received_at", "record_no"]
    fragments = sort_array(collect_list(struct("split", "row_id", "value")))
    record_text = array_join(fragments["value"], separator)
    multiline_df = (
        resolved_df.filter("NOT is_whole")
        .groupBy(record_key)
        .agg(record_text.alias("value"))
    )
    return (
        resolved_df.filter("is_whole")
        .select(*record_key, "value")
        .unionByName(multiline_df)
        .selectExpr(*record_key, r"regexp_replace(value, r'\r\z', '') AS record")
    )


def _with_candidate_quote_states(lines: DataFrame) -> DataFrame:
    """Add the candidate quote states before (``was_open``) and after (``open``) each line.

    ``records`` is the running count of records started in the split, including the current line.
    """
    split_window = Window.partitionBy("file", "split").orderBy("row_id")

    def ends_in_quotes(prefix: str) -> Column:
        return concat(lit(prefix), "value").rlike(_ENDS_IN_QUOTES_PATTERN).cast("int")

    def count_records(start: int) -> Column:
        return count_if(expr(f"was_open[{start}] = 0 AND NOT {_IS_BLANK}")).over(
            split_window
        )

    identity = lit([0, 1])
    transition = when(
        col("value").contains('"'), array(ends_in_quotes(""), ends_in_quotes('"'))
    )
    return (
        _accumulate_quote_state(
            lines.withColumn("open", transition.otherwise(identity)), split_window
        )
        .withColumn("was_open", coalesce(lag("open").over(split_window), identity))
        .withColumn("records", array(count_records(0), count_records(1)))
    )


def _accumulate_quote_state(transitions_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace each row's state transition in ``open`` with the cumulative one over the window.

    A transition preserves the state, flips it, or resets it to a constant. The result therefore
    depends only on the last reset and the number of flips since.
    """
    flips = count_if(expr("open[0] > open[1]")).over(window)
    last_reset = last(expr("if(open[0] = open[1], open[0] + flips, NULL)"), True).over(
        window
    )
    states = (expr(f"int((coalesce(anchor, {start}) + flips) % 2)") for start in (0, 1))
    return (
        transitions_df.withColumn("flips", flips)
        .withColumn("anchor", last_reset)
        .withColumn("open", array(*states))
        .drop("flips", "anchor")
    )


def _resolve_split_start_states(lines: DataFrame) -> DataFrame:
    """Return each split's actual ``start`` state and the number of records started before it."""
    file_window = Window.partitionBy("file").orderBy("split")
    end_states_df = lines.groupBy("file", "split").agg(
        *(max_by(name, "row_id").alias(name) for name in ("open", "records"))
    )
    splits_df, metrics = materialize_measured(
        _accumulate_quote_state(end_states_df, file_window)
        .withColumn("start", lag(expr("open[0]"), default=0).over(file_window))
        .withColumn("begun", expr("records[start]"))
        .withColumn("records_before", F.sum("begun").over(file_window) - col("begun"))
        .withColumn("is_last", lead("split").over(file_window).isNull()),
        unclosed="min(if(is_last AND open[0] = 1, file, NULL))",
    )
    if metrics["unclosed"]:
        raise FeedError(
            f"{scanned_path(metrics['unclosed'])} {BAD_QUOTES_MESSAGE}.", UNCLOSED_QUOTE
        )
    return splits_df.select("file", "split", "start", "records_before")

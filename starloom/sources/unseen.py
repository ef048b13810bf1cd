"""Telling the new lines of an export from those that an earlier one brought.

A Parquet feed numbers its own lines. CSV lines are numbered anew by every read, so they are known
by their ``source_file`` and their content instead. A file that has grown, or was replaced under the
same name, then brings just the lines that it did not hold before.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, lit, row_number

from starloom.operators.frames import union_all
from starloom.sources.feed import FeedError
from starloom.sources.scratch import materialize, materialize_measured

# These say where and when a line was read, which may change from one export to the next.
_VOLATILE_COLUMNS = ("line_no", "source_row", "donor_line", "received_at")


def find_new_rows(rows: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows that ``kept`` lacks. Of a repeated one, the copies beyond those that it has."""
    content = ", ".join(name for name in rows.columns if name not in _VOLATILE_COLUMNS)
    if "source_file" in rows.columns:
        content += ", if(source_file IS NULL, line_no, NULL) AS line_no"
        # Written, the names have a known size and are broadcast instead of shuffling ``kept``.
        files = materialize(rows.selectExpr("source_file AS wanted").distinct())
        kept = kept.join(files, expr("source_file <=> wanted"), "left_semi")
    identity = f"unhex(md5(to_json(struct({content})))) AS identity"
    identified = materialize(rows.selectExpr("*", identity))
    offers = identified.selectExpr("identity", "true AS new")
    tallies = (
        offers.union(kept.selectExpr(identity, "false"))
        .groupBy("identity")
        .agg(expr("count_if(new) AS offered"), expr("count_if(NOT new) AS held"))
    )
    known, found = materialize_measured(
        tallies.filter("held > 0"),
        offered="sum(offered)",
        repeated="count_if(offered > held)",
    )
    # Either join moves all the rows, so it is made only if the tallies show that it finds some.
    parts = [identified.limit(0)]
    if found["offered"] != identified.count():
        parts.append(identified.join(known, "identity", "left_anti"))
    if found["repeated"]:
        copy_no = row_number().over(Window.partitionBy("identity").orderBy("line_no"))
        copies = identified.join(known.filter("offered > held"), "identity")
        parts.append(copies.withColumn("copy_no", copy_no).filter("copy_no > held"))
    return union_all(part.select(rows.columns) for part in parts)


def continuation(lines: DataFrame, kept: DataFrame) -> DataFrame:
    """The unseen lines, ready to be appended: those from CSV are numbered after all kept ones.

    A line whose own number is already kept with another content is a ``FeedError``.
    """
    new, found = materialize_measured(
        find_new_rows(lines, kept), numbered="count_if(source_file IS NULL)"
    )
    if found["numbered"]:
        taken = kept.join(new.filter("source_file IS NULL"), "line_no", "left_semi")
        if (number := taken.agg(F.min("line_no")).first()[0]) is not None:
            raise FeedError(
                f"Line {number} differs from the one that had that number before."
            )
    return offset_line_numbers(new, kept)


def offset_line_numbers(lines: DataFrame, kept: DataFrame) -> DataFrame:
    """Shift the numbers of lines from CSV beyond all that are kept."""
    last = kept.agg(greatest(F.max("line_no"), lit(0))).first()[0]
    return lines.withColumn(
        "line_no", expr(f"line_no + if(source_file IS NULL, 0, {last}L)")
    )

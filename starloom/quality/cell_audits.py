"""Audit which raw feed values the parsers replace with defaults, alter or reject.

The audits group by raw value first, so each distinct value is parsed once instead of once per line.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from starloom.functions import cells
from starloom.model import FEED_COLUMN_NAMES
from starloom.operators.frames import row_count, unpivot_sql
from starloom.operators.quarantine import to_raw_with_reasons
from starloom.sources.feed import open_feed, parse_lines
from starloom.sources.files import literal_path
from starloom.sources.scratch import create_scratch_folder


def _spellings(feed_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return (
        feed_df.selectExpr(
            unpivot_sql({name: name for name in columns}, "column_name", "raw_value")
        )
        .groupBy("column_name", "raw_value")
        .agg(count("*").alias("lines"))
    )


def quarantine_faulty_cells(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """List every value that would fail a load, with its rejection reason.

    A single pass writes each raw line to either the ``table=quarantine`` or the ``table=accepted``
    partition under ``target``. The result is read back from the quarantine partition.
    """
    target = target or f"{create_scratch_folder(spark, 'screened')}/lines"
    classified_df = to_raw_with_reasons(
        parse_lines(open_feed(spark, data_dir))
    ).withColumn("table", expr("if(size(reasons) > 0, 'quarantine', 'accepted')"))
    classified_df.write.partitionBy("table").parquet(target)
    return (
        spark.read.schema(classified_df.schema)
        .parquet(literal_path(target))
        .filter(col("table") == "quarantine")
        .selectExpr(
            "line_no", f"{cells.as_date('sale_date')} AS sale_date", "inline(reasons)"
        )
        .select("line_no", "column_name", "sale_date", "raw_value", "reason")
    )


def parse_discount_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw discount with its parsed fraction and how the parser handled it."""
    integer_part = cells.truncate_to_bigint("number")
    exceeds_100 = f"""coalesce(
        {integer_part} > 100 OR ({integer_part} = 100 AND {cells.exceeds_scale("number", 0)}), true)"""
    handling_expr = f"""CASE
        WHEN {cells.is_empty_percent("raw_value")} THEN 'default'
        WHEN fraction IS NULL THEN 'unreadable'
        WHEN {cells.is_negative("number")} OR {exceeds_100} THEN 'clamped'
        WHEN {cells.exceeds_scale("number", 2)} THEN 'rounded'
        ELSE 'exact'
    END"""
    return (
        _spellings(open_feed(spark, data_dir), ["discount_percent"])
        .withColumn("fraction", expr(cells.as_percent("raw_value")))
        .withColumn("number", expr(cells.extract_percent_number("raw_value")))
        .selectExpr("raw_value", "lines", "fraction", f"{handling_expr} AS handling")
    )


def audit_date_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group raw dates by format pattern (digits as 9, letters as a) and report parse failures."""
    pattern_expr = "regexp_replace(regexp_replace(text, '[0-9]', '9'), '[A-Za-z]', 'a')"
    return (
        _spellings(open_feed(spark, data_dir), ["sale_date", "signup_date"])
        .withColumn("text", expr(cells.trim_whitespace(cells.as_text("raw_value"))))
        .withColumn("day", expr(cells.as_date("raw_value")))
        .groupBy("column_name", expr(pattern_expr).alias("shape"))
        .agg(
            F.sum("lines").alias("lines"),
            expr("sum(if(day IS NULL, 0, lines)) AS readable"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            expr("min(if(day IS NULL, text, NULL)) AS unreadable_example"),
        )
    )


def audit_numeric_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the missing, rejected, altered and exact values per amount or quantity column."""
    columns = ["total_amount", "cost_price", "original_price", "quantity"]
    value_expr = f"""CAST(CASE column_name
        WHEN 'quantity' THEN {cells.as_count("raw_value")}
        WHEN 'total_amount' THEN {cells.as_money("raw_value")}
        ELSE {cells.as_price("raw_value")}
    END AS decimal(12,2))"""
    is_altered = f"""if(column_name = 'quantity',
        {cells.exceeds_scale("raw_value", 0)}, {cells.exceeds_scale("raw_value", 2)})"""
    handling_expr = f"""CASE
        WHEN {cells.is_missing("raw_value")} THEN 'missing'
        WHEN NOT {cells.is_number("raw_value")} THEN 'unreadable'
        WHEN value IS NULL THEN 'overflow'
        WHEN {is_altered} THEN 'altered'
        ELSE 'exact'
    END"""
    return (
        _spellings(open_feed(spark, data_dir), columns)
        .withColumn("value", expr(value_expr))
        .groupBy("column_name", expr(handling_expr).alias("handling"))
        .agg(
            F.sum("lines").alias("lines"),
            expr("sum(if(value < 0, lines, 0)) AS negative"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            expr("sum(value * lines) AS sum_value"),
        )
    )


def count_missing_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing-value tokens per column. Some may be real values, such as a brand named NA."""
    feed_df = open_feed(spark, data_dir)
    unpivot_expr = unpivot_sql(
        {name: f"string({name})" for name in FEED_COLUMN_NAMES}, "column_name", "token"
    )
    return (
        feed_df.filter(
            " OR ".join(
                cells.is_missing(f"string({name})") for name in FEED_COLUMN_NAMES
            )
        )
        .selectExpr("line_no", unpivot_expr)
        .filter(cells.is_missing("token"))
        .groupBy("column_name", "token")
        .agg(
            count("*").alias("lines"),
            F.min("line_no").alias("first_line_no"),
            F.max("line_no").alias("last_line_no"),
        )
        .withColumn("share", col("lines") / row_count(feed_df))
    )

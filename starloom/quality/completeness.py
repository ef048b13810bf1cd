"""Completeness checks for late-arriving lines and gaps in the sale id sequence."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from starloom.functions.amounts import safe_divide
from starloom.operators.ordering import with_previous_row
from starloom.operators.winners import drop_null_ids
from starloom.sources.feed import DELAY_DAYS, open_feed, parse_valid_lines, parse_lines
from starloom.sources.warehouse import open_tables


def feed_arrival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of valid lines received per channel, by days since the sale.

    Use it to decide how long to keep reloading a sale date before treating its figures as final.
    """
    running_total_expr = "sum(lines) OVER (PARTITION BY channel ORDER BY delay_days)"
    return (
        parse_valid_lines(open_feed(spark, data_dir))
        .groupBy("channel", expr(f"{DELAY_DAYS} AS delay_days"))
        .agg(count("*").alias("lines"))
        .withColumn(
            "arrived_share",
            safe_divide(running_total_expr, "sum(lines) OVER (PARTITION BY channel)"),
        )
    )


def sale_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of sale ids that are missing from both the warehouse and the feed.

    If a shop assigns sale ids sequentially, a large gap indicates a missing export. The earliest
    dates of the sales on either side of the gap give the date range to request.
    """
    incoming_df = drop_null_ids(parse_lines(open_feed(spark, data_dir)), "sale_id")
    stored_df = open_tables(spark, data_dir)["fact_sale"]
    sales_df = (
        incoming_df.select("sale_id", "sale_date")
        .unionByName(stored_df.select("sale_id", "sale_date"))
        .groupBy("sale_id")
        .agg(F.min("sale_date").alias("sale_date"))
    )
    return (
        with_previous_row(sales_df, [], ["sale_id"], sales_df.columns)
        .filter("previous.sale_id + 1 < sale_id")
        .selectExpr(
            "previous.sale_id + 1 AS first_missing_id",
            "sale_id - 1 AS last_missing_id",
            "previous.sale_date AS date_before",
            "sale_date AS date_after",
        )
    )

"""SCD Type 2 history for products and customers, whose dimension tables keep only current values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lag, lead, struct

from starloom.model import CUSTOMER, PRODUCT, Entity
from starloom.operators.winners import deduplicate_per_day
from starloom.sources.feed import open_feed, parse_valid_lines
from starloom.sources.scratch import save_result


def build_version_history(
    lines: DataFrame, entity: Entity, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build the SCD Type 2 history of a dimension's tracked columns, as daily loads change them.

    A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive). Lines are
    deduplicated first, so the windows process only one row per id and day.
    """
    tracked_values = struct(*tracked_cols)
    date_window = Window.partitionBy(entity.key).orderBy("sale_date")
    version_window = Window.partitionBy(entity.key).orderBy("version_no")
    return (
        deduplicate_per_day(lines, entity, tracked_cols)
        .withColumn(
            "starts", ~tracked_values.eqNullSafe(lag(tracked_values).over(date_window))
        )
        .withColumn("version_no", count_if("starts").over(date_window).cast("int"))
        .groupBy(entity.key, "version_no", *tracked_cols)
        .agg(F.min("sale_date").alias("valid_from"), count("*").alias("days_seen"))
        .withColumn("valid_to", lead("valid_from").over(version_window))
        .select(
            entity.key,
            "version_no",
            *tracked_cols,
            "valid_from",
            "valid_to",
            "days_seen"
        )
    )


def product_price_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the history of each product's cost and list price, with validity dates."""
    lines = parse_valid_lines(open_feed(spark, data_dir))
    return save_result(
        build_version_history(lines, PRODUCT, ["cost_price", "original_price"]), target
    )


def customer_detail_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the history of each customer's details, for point-in-time lookups."""
    lines = parse_valid_lines(open_feed(spark, data_dir))
    return save_result(build_version_history(lines, CUSTOMER, CUSTOMER.cells), target)

"""Approximate sales metrics based on sketches and sampling."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    row_number,
    shiftright,
    trunc,
    xxhash64,
)

from starloom.functions.amounts import safe_divide
from starloom.functions.cells import MONEY_TYPE
from starloom.operators.frames import join_aggregate
from starloom.operators.star import join_sales_to_channels
from starloom.sources.scratch import save_result
from starloom.sources.warehouse import open_tables

ACTIVE_WINDOW_DAYS = 28
# 2**14 HyperLogLog registers take at most 16 KiB and have a standard error of 0.8%.
SKETCH_BITS = 14
QUANTILE_ACCURACY = 10_000
SAMPLE_ONE_IN = 20
# Sales are assigned to 2**12 buckets by the leading bits of their hash.
BUCKET_BITS = 12


def build_buyer_sketches(sales: DataFrame) -> DataFrame:
    """Compute the sale count and a mergeable HyperLogLog sketch of buyers per channel and day."""
    return sales.groupBy("channel_name", "sale_date").agg(
        count("*").alias("sales"),
        hll_sketch_agg("customer_id", SKETCH_BITS).alias("buyers"),
    )


def estimate_rolling_buyers(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches over the 28 days ending on each sale date, per channel and overall."""
    return (
        sketches.withColumn(
            "age", expr(f"explode(sequence(0, {ACTIVE_WINDOW_DAYS - 1}))")
        )
        .withColumn("channel_name", expr("explode(array(channel_name, NULL))"))
        .groupBy("channel_name", expr("date_add(sale_date, age) AS sale_date"))
        .agg(
            F.sum("sales").alias("sales_28d"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("customers_28d"),
            F.min("age").alias("youngest"),
        )
        .filter("youngest = 0")
        .drop("youngest")
    )


def approx_active_customers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Estimate distinct buyers over rolling 28 days from daily sketches written to ``target``."""
    sketches = build_buyer_sketches(
        join_sales_to_channels(open_tables(spark, data_dir))
    )
    return estimate_rolling_buyers(save_result(sketches, target))


def approx_sale_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of sale totals per month and channel.

    Each estimate is an observed total with a relative rank error of at most 1/10,000.
    """
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    total_cents = expr("bigint(total_amount * 100)")
    return (
        join_sales_to_channels(open_tables(spark, data_dir))
        .groupBy(trunc("sale_date", "month").alias("sale_month"), "channel_name")
        .agg(
            count("*").alias("sales"),
            percentile_approx(
                total_cents, list(percentiles.values()), QUANTILE_ACCURACY
            ).alias("cents"),
        )
        .selectExpr(
            *("sale_month", "channel_name", "sales"),
            *(
                f"CAST(cents[{i}] * 0.01 AS {MONEY_TYPE}) AS {name}"
                for i, name in enumerate(percentiles)
            ),
        )
    )


def draw_sales(sales: DataFrame, seed: int) -> DataFrame:
    """Sample exactly 5% of each channel's sales, rounded up, and add the sampling ``weight``.

    Selects the sales with the lowest seeded hash of their id. Hashes are counted per bucket, so
    buckets beyond the quota are dropped unsorted and each sort is limited to one bucket.
    """
    hashed_sales = sales.withColumn("lot", xxhash64("sale_id", lit(seed)))
    hashed_sales = hashed_sales.withColumn("pile", shiftright("lot", 64 - BUCKET_BITS))
    channel_window = Window.partitionBy("channel_name")
    bucket_quotas = (
        hashed_sales.groupBy("channel_name", "pile")
        .count()
        .withColumn("population", F.sum("count").over(channel_window))
        .withColumn(
            "before", F.sum("count").over(channel_window.orderBy("pile")) - col("count")
        )
        .withColumn(
            "drawn", expr(f"(population + {SAMPLE_ONE_IN - 1}) DIV {SAMPLE_ONE_IN}")
        )
        .filter("before < drawn")
        .select(
            "channel_name",
            "pile",
            expr("drawn - before AS quota"),
            safe_divide("population", "drawn").alias("weight"),
        )
    )
    bucket_window = Window.partitionBy("channel_name", "pile").orderBy("lot", "sale_id")
    return (
        join_aggregate(hashed_sales, bucket_quotas, ["channel_name", "pile"])
        .withColumn("place", row_number().over(bucket_window))
        .filter("place <= quota")
        .select(*sales.columns, "weight")
    )


def sample_sales_by_channel(
    spark: SparkSession, data_dir: str, target: str | None = None, seed: int = 1
) -> DataFrame:
    """Take a reproducible 5% sample of whole sales per channel, written as ``sales`` and ``items``."""
    tables = open_tables(spark, data_dir)
    sales = save_result(
        draw_sales(join_sales_to_channels(tables), seed), target and f"{target}/sales"
    )
    items = save_result(
        tables["fact_sale_item"].join(sales, "sale_id", "left_semi"),
        target and f"{target}/items",
    )
    return (
        sales.join(
            items.groupBy("sale_id").agg(count("*").alias("items")), "sale_id", "left"
        )
        .fillna(0, ["items"])
        .select(
            "sale_id", "channel_name", "sale_date", "total_amount", "items", "weight"
        )
    )

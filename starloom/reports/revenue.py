"""Revenue reports by day, channel, campaign and customer segment."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_distinct,
    count_if,
    date_sub,
    explode,
    expr,
    grouping_id,
    lead,
    sequence,
    struct,
    trunc,
)

from starloom.functions.amounts import (
    TOTAL_CENTS_TYPE,
    safe_divide,
    sum_cents,
    sum_exact,
)
from starloom.model import CHANNEL
from starloom.operators.star import (
    join_sales_to_channels,
    join_parents,
    aggregate_star_by_sale,
)
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import (
    Snapshot,
    open_tables_with_scaled_partitions,
    open_tables,
)


def summarize_by_day_and_channel(tables: Snapshot) -> DataFrame:
    """Aggregate items, sales, customers and net revenue from the star schema per day and channel."""
    return (
        aggregate_star_by_sale(tables)
        .groupBy("sale_date", "channel_name")
        .agg(
            F.sum("items").alias("items"),
            count("*").alias("sales"),
            count_distinct("customer_id").alias("customers"),
            sum_exact("net").alias("net"),
        )
    )


def with_daily_sales(df: DataFrame, tables: Snapshot) -> DataFrame:
    """Add the number of stored ``sales`` and their ``total_amount`` for each ``sale_date``."""
    measures = count("*").alias("sales"), sum_cents("total_amount").alias(
        "total_amount"
    )
    daily_sales = tables["fact_sale"].groupBy("sale_date").agg(*measures)
    return df.join(daily_sales, "sale_date", "left").fillna(
        0, ["sales", "total_amount"]
    )


def rollup_daily_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue per day and channel, per day and overall, counting each sale's total once."""
    level_sql = "CASE grouping_id() WHEN 0 THEN 'channel' WHEN 1 THEN 'day' ELSE 'all' END AS level"
    totals = (
        aggregate_star_by_sale(open_tables_with_scaled_partitions(spark, data_dir))
        .rollup("sale_date", "channel_name")
        .agg(
            F.sum("items").alias("items"),
            F.sum("units").alias("units"),
            count("*").alias("sales"),
            count_distinct("customer_id").alias("customers"),
            sum_cents("gross").alias("gross"),
            sum_exact("net").alias("net"),
            sum_cents("total_amount").alias("total_amount"),
            expr(level_sql),
        )
    )
    return materialize(totals.selectExpr("level", "* EXCEPT (level)"), spark)


def cube_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate buyers and revenue for every combination of country, gender and age range.

    ``rolled_up`` distinguishes subtotals from stored nulls. Each customer belongs to exactly one
    group at the finest grain, so the cube only needs those few pre-aggregated rows.
    """
    dimensions = ("country_name", "gender", "age_range")
    sum_columns = ("items", "discounted_items", "net", "total_amount")
    return (
        aggregate_star_by_sale(open_tables(spark, data_dir))
        .groupBy(*dimensions)
        .agg(
            count_distinct("customer_id").alias("customers"),
            count("*").alias("sales"),
            *(F.sum(name).alias(name) for name in sum_columns),
        )
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            *(
                F.sum(c).alias(c)
                for c in ("customers", "sales", "items", "discounted_items")
            ),
            sum_exact("net").alias("net"),
            sum_cents("total_amount").alias("total_amount"),
        )
        .selectExpr("rolled_up", "* EXCEPT (rolled_up)")
    )


def campaign_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each campaign's sales, buyers, first-time buyers and share of its channel's revenue."""
    tables = open_tables(spark, data_dir)
    # A customer has at most one row per campaign here, so the window stays small for any customer.
    buyer_campaign_totals = (
        tables["fact_sale"]
        .groupBy("customer_id", "campaign_id")
        .agg(
            count("*").alias("sales"),
            F.sum("total_amount").alias("total_amount"),
            F.min(struct("sale_date", "sale_id")).alias("first_sale"),
            F.max("sale_date").alias("last_date"),
        )
        .selectExpr(
            "*", "first_sale = min(first_sale) OVER (PARTITION BY customer_id) AS won"
        )
    )
    campaign_totals = buyer_campaign_totals.groupBy("campaign_id").agg(
        F.sum("sales").alias("sales"),
        count("*").alias("customers"),
        count_if("won").alias("won_customers"),
        F.min("first_sale.sale_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        sum_cents("total_amount").alias("total_amount"),
    )
    channel_total_sql = "sum(total_amount) OVER (PARTITION BY channel_id)"
    return (
        join_parents(tables["dim_campaign"], tables, CHANNEL, how="left")
        .join(campaign_totals, "campaign_id", "left")
        .fillna(0, ["sales", "customers", "won_customers", "total_amount"])
        .withColumn("average_sale", safe_divide("total_amount", "sales"))
        .withColumn("channel_share", safe_divide("total_amount", channel_total_sql))
        .drop("channel_id")
    )


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per channel and calendar day, with rolling sums and week-over-week growth."""
    channel_window = Window.partitionBy("channel_name").orderBy("sale_date")
    month_to_date_window = channel_window.partitionBy(
        "channel_name", trunc("sale_date", "month")
    )

    def sum_rolling_revenue(start: int, end: int) -> Column:
        return F.sum("total_amount").over(channel_window.rowsBetween(start, end))

    gap_end_date = coalesce(
        date_sub(lead("sale_date").over(channel_window), 1), "sale_date"
    )
    return (
        join_sales_to_channels(open_tables(spark, data_dir))
        .groupBy("channel_name", "sale_date")
        .agg(count("*").alias("sales"), F.sum("total_amount").alias("total_amount"))
        .withColumn("until", gap_end_date)
        .withColumn("day", explode(sequence("sale_date", "until")))
        .selectExpr(
            "channel_name",
            "day",
            "if(day = sale_date, sales, 0) AS sales",
            f"CAST(if(day = sale_date, total_amount, 0) AS {TOTAL_CENTS_TYPE}) AS total_amount",
        )
        .withColumnRenamed("day", "sale_date")
        .withColumns(
            {
                "total_7d": sum_rolling_revenue(-6, 0),
                "total_28d": sum_rolling_revenue(-27, 0),
                "month_to_date": F.sum("total_amount").over(month_to_date_window),
                "week_before": sum_rolling_revenue(-13, -7),
            }
        )
        .withColumn("week_ratio", safe_divide("total_7d", "week_before"))
        .drop("week_before")
    )

"""Customer reports: RFM scores, cohort retention, lifecycle status and channel transitions."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    datediff,
    expr,
    lag,
    lead,
    lit,
    months_between,
    trunc,
)

from starloom.functions.amounts import safe_divide, sum_cents
from starloom.operators.frames import unpivot_sql
from starloom.operators.ordering import (
    compute_exact_quantiles,
    compute_cumulative_counts,
    with_previous_row,
)
from starloom.operators.star import join_sales_to_channels
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import open_tables

SCORE_LEVELS = 5


def summarize_buyers(sales: DataFrame) -> DataFrame:
    """Compute each buyer's recency in days (as of the latest sale overall), sale count and spend."""
    latest_sale_date = sales.agg(F.max("sale_date")).scalar()
    return (
        sales.groupBy("customer_id")
        .agg(
            F.max("sale_date").alias("last_date"),
            count("*").alias("sales"),
            sum_cents("total_amount").alias("spend"),
        )
        .select(
            "customer_id",
            datediff(latest_sale_date, "last_date").alias("recency_days"),
            "sales",
            "spend",
        )
    )


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and spend; ties get the same score.

    A buyer gains a point for each quintile threshold they strictly exceed. Using twelve exact
    thresholds avoids a global ranking of all buyers.
    """
    buyers = materialize(summarize_buyers(open_tables(spark, data_dir)["fact_sale"]))
    metric_exprs = {"r_score": "-recency_days", "f_score": "sales", "m_score": "spend"}
    quintiles = {f"cut_{n}": Fraction(n, SCORE_LEVELS) for n in range(1, SCORE_LEVELS)}
    metric_values = buyers.selectExpr(unpivot_sql(metric_exprs, "score", "merit"))
    cumulative_counts = compute_cumulative_counts(metric_values, ["score"], "merit")
    thresholds = {
        score: metric_values
        for score, *metric_values in compute_exact_quantiles(
            cumulative_counts, ["score"], "merit", **quintiles
        ).collect()
    }
    return buyers.withColumns(
        {
            score: sum(
                (
                    (expr(metric_sql) > threshold).cast("int")
                    for threshold in thresholds.get(score, ())
                ),
                lit(1),
            )
            for score, metric_sql in metric_exprs.items()
        }
    )


def _get_active_months(sales: DataFrame) -> DataFrame:
    """Aggregate sales by customer and month, which bounds row counts even for the guest account."""
    return sales.groupBy(
        "customer_id", trunc("sale_date", "month").alias("sale_month")
    ).agg(count("*").alias("sales"), F.sum("total_amount").alias("total_amount"))


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and spend by signup month and months since signup."""
    tables = open_tables(spark, data_dir)
    cohort_members = (
        tables["dim_customer"]
        .filter("signup_date IS NOT NULL")
        .select("customer_id", trunc("signup_date", "month").alias("cohort_month"))
    )
    cohort_sizes = cohort_members.groupBy("cohort_month").agg(
        count("*").alias("cohort_size")
    )
    cumulative_window = Window.partitionBy("cohort_month").orderBy("month_no")
    return (
        _get_active_months(tables["fact_sale"])
        .join(cohort_members, "customer_id")
        .withColumn(
            "month_no", months_between("sale_month", "cohort_month").cast("int")
        )
        .filter("month_no >= 0")
        .groupBy("cohort_month", "month_no")
        .agg(
            count("*").alias("buyers"), sum_cents("total_amount").alias("total_amount")
        )
        .join(cohort_sizes, "cohort_month")
        .select(
            *("cohort_month", "month_no", "cohort_size", "buyers"),
            safe_divide("buyers", "cohort_size").alias("retention"),
            "total_amount",
            F.sum("total_amount").over(cumulative_window).alias("cumulative_amount"),
        )
    )


def monthly_customer_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returned and lapsed customers per month, with their sales and revenue."""
    sales = open_tables(spark, data_dir)["fact_sale"]
    customer_window = Window.partitionBy("customer_id").orderBy("sale_month")
    status_sql = """CASE
        WHEN month_before IS NULL THEN 'new'
        WHEN month_before = add_months(sale_month, -1) THEN 'retained'
        ELSE 'returned'
    END"""
    lapsed_sql = "if(month_after = add_months(sale_month, 1), NULL, 'lapsed')"
    return (
        _get_active_months(sales)
        .withColumn("month_before", lag("sale_month").over(customer_window))
        .withColumn("month_after", lead("sale_month").over(customer_window))
        .selectExpr(f"""stack(2,
                sale_month, {status_sql}, sales, total_amount,
                add_months(sale_month, 1), {lapsed_sql}, 0L, NULL
            ) AS (sale_month, status, sales, total_amount)""")
        .filter("status IS NOT NULL")
        .groupBy("sale_month", "status")
        .agg(
            count("*").alias("customers"),
            F.sum("sales").alias("sales"),
            sum_cents("total_amount").alias("total_amount"),
        )
        .filter(col("sale_month") <= sales.agg(F.max("sale_date")).scalar())
    )


def repurchase_channel_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize channel transitions and days elapsed between customers' consecutive purchases."""
    transition_keys = ["from_channel", "to_channel"]
    sales = join_sales_to_channels(open_tables(spark, data_dir))
    lag_columns = ["sale_date", "channel_name"]
    sales = sales.select("customer_id", "sale_id", *lag_columns)
    transitions = materialize(
        with_previous_row(sales, ["customer_id"], ["sale_date", "sale_id"], lag_columns)
        .filter("previous IS NOT NULL")
        .selectExpr(
            "previous.channel_name AS from_channel",
            "channel_name AS to_channel",
            "customer_id",
            "datediff(sale_date, previous.sale_date) AS gap",
        )
    )
    median_gaps = compute_exact_quantiles(
        compute_cumulative_counts(transitions, transition_keys, "gap"),
        transition_keys,
        "gap",
        median_gap=Fraction(1, 2),
    )
    return (
        transitions.groupBy(transition_keys)
        .agg(
            count("*").alias("steps"),
            count_distinct("customer_id").alias("customers"),
            avg("gap").alias("mean_gap"),
        )
        .join(median_gaps, transition_keys)
        .withColumn(
            "share", safe_divide("steps", "sum(steps) OVER (PARTITION BY from_channel)")
        )
    )

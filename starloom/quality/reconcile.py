"""Reconciliation checks: sale totals vs. items, feed vs. warehouse, original vs. restated revenue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, trunc

from starloom.functions import amounts
from starloom.functions.amounts import TOLERANCE, TOTAL_EXACT_TYPE, sum_cents, sum_exact
from starloom.model import ITEM, PRODUCT, SALE
from starloom.operators.frames import join_aggregate
from starloom.operators.star import join_parents
from starloom.operators.winners import (
    deduplicate_per_day,
    drop_null_ids,
    get_latest_records,
)
from starloom.sources.feed import open_feed, parse_valid_lines
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import open_tables


def reconcile_sale_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stored sale's total with the net amount of its items at the stored prices."""
    tables = open_tables(spark, data_dir)
    item_totals = (
        join_parents(tables["fact_sale_item"], tables, PRODUCT, how="left")
        .groupBy("sale_id")
        .agg(
            count("*").alias("items"),
            expr("count_if(original_price IS NULL) AS unpriced_items"),
            F.sum(amounts.net_amount()).alias("items_net"),
        )
    )
    status_sql = f"""CASE
        WHEN items = 0 THEN 'no_items'
        WHEN unpriced_items > 0 THEN 'unpriced'
        WHEN abs(difference) <= {TOLERANCE} THEN 'match'
        WHEN difference > 0 THEN 'over'
        ELSE 'under'
    END"""
    return (
        tables["fact_sale"]
        .select("sale_id", "total_amount")
        .join(item_totals, "sale_id", "left")
        .fillna(0, ["items", "unpriced_items", "items_net"])
        .withColumn(
            "difference", expr("total_amount - items_net").cast(TOTAL_EXACT_TYPE)
        )
        .withColumn("status", expr(status_sql))
    )


def reconcile_feed_with_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unloaded, mismatched, matching and warehouse-only sales per sale date."""
    lines = parse_valid_lines(open_feed(spark, data_dir))
    feed_sales = drop_null_ids(
        deduplicate_per_day(lines, SALE, ["total_amount", "customer_id"]), *SALE.needs
    )
    stored_sales = open_tables(spark, data_dir)["fact_sale"]
    finding_sql = """CASE
        WHEN stored.sale_date IS NULL THEN 'not_stored'
        WHEN stored.sale_date <> fed.sale_date THEN 'stored_elsewhere'
        WHEN stored.total_amount <> fed.total_amount OR stored.customer_id <> fed.customer_id
            THEN 'differing'
        ELSE 'matching'
    END"""
    finding_types = ("not_stored", "stored_elsewhere", "differing", "matching")
    return (
        feed_sales.alias("fed")
        .join(stored_sales.alias("stored"), "sale_id", "left")
        .selectExpr("fed.sale_date", "fed.total_amount", f"{finding_sql} AS finding")
        .unionByName(
            stored_sales.selectExpr("sale_date", "total_amount", "'stored' AS finding")
        )
        .groupBy("sale_date")
        .agg(
            *(
                expr(f"count_if(finding = '{name}') AS {name}")
                for name in finding_types
            ),
            expr(
                "count_if(finding = 'stored') - count_if(finding IN ('differing', 'matching'))"
            ).alias("stored_only"),
            sum_cents(expr("if(finding = 'stored', NULL, total_amount)")).alias(
                "feed_total"
            ),
            sum_cents(expr("if(finding = 'stored', total_amount, NULL)")).alias(
                "stored_total"
            ),
        )
    )


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue change per month and category from applying the latest product prices."""
    columns = [
        "product_id",
        "sale_date",
        "quantity",
        "discount_percent",
        "original_price",
    ]
    lines = drop_null_ids(parse_valid_lines(open_feed(spark, data_dir)), "product_id")
    lines = materialize(lines.select("line_no", "item_id", "category", *columns))
    latest_products = get_latest_records(lines, PRODUCT, ["category", "original_price"])
    monthly_sales = (
        get_latest_records(lines, ITEM, columns)
        .groupBy(
            "product_id",
            trunc("sale_date", "month").alias("sale_month"),
            "original_price",
        )
        .agg(count("*").alias("items"), amounts.sum_paid_units().alias("paid_units"))
    )
    return (
        join_aggregate(
            monthly_sales,
            latest_products.withColumnRenamed("original_price", "final_price"),
            "product_id",
        )
        .groupBy("sale_month", "category")
        .agg(
            F.sum("items").alias("items"),
            expr("sum(if(original_price = final_price, 0, items)) AS repriced_items"),
            sum_exact(expr("paid_units * original_price")).alias("net_as_sold"),
            sum_exact(expr("paid_units * final_price")).alias("net_restated"),
        )
        .withColumn(
            "restatement", expr("net_restated - net_as_sold").cast(TOTAL_EXACT_TYPE)
        )
    )

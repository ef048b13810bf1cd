"""Checks for two constraints that valid lines can still violate: items need a sale; emails are unique."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from starloom.operators.upsert import KeyedRows, keyed, prune_by_key_range
from starloom.operators.winners import drop_null_ids
from starloom.sources.warehouse import Snapshot

SALE_DAY_KEY = ["sale_id", "sale_date"]


def find_skipped_sales(lines: DataFrame, days_add_up: bool) -> KeyedRows:
    """Find sales that a daily load skips because their first line has no customer.

    With ``days_add_up``, sales loaded on an earlier day in ``lines`` are excluded. Returns one row
    per ``sale_id`` and ``sale_date``, marked ``repairable`` if a later line has a customer id.
    """
    sales = (
        drop_null_ids(lines, "sale_id")
        .groupBy(SALE_DAY_KEY)
        .agg(
            expr("min(line_no) AS sale_line_no"),
            expr("min_by(customer_id, line_no) IS NOT NULL AS loaded"),
            expr("count(customer_id) > 0 AS repairable"),
        )
    )
    if days_add_up:
        cumulative_window = Window.partitionBy("sale_id").orderBy("sale_date")
        sales = sales.withColumn("loaded", F.max("loaded").over(cumulative_window))
    return keyed(sales.filter("NOT loaded").drop("loaded"), SALE_DAY_KEY)


def find_missing_sales(skipped: KeyedRows, tables: Snapshot) -> DataFrame:
    """The skipped sales that are not stored either, which leaves their items without a sale."""
    existing = prune_by_key_range(tables["fact_sale"], skipped).join(
        skipped.keys, "sale_id", "left_semi"
    )
    return skipped.rows.join(existing, "sale_id", "left_anti")


def email_clashes(
    customers: DataFrame, tables: Snapshot, per: Sequence[str] = ()
) -> DataFrame:
    """Count the incoming customers who would have a duplicate email after the upsert.

    Each group of ``per`` columns is evaluated independently and must have one row per customer.
    Customers are counted per email rather than paired, so a common placeholder address adds no
    extra cost. Only existing customers that match an incoming id or email are considered.
    """
    existing = tables["dim_customer"].filter("email IS NOT NULL")
    replaced = existing.join(
        customers.select("customer_id"), "customer_id", "left_semi"
    )
    old_emails = replaced.selectExpr("customer_id", "email AS old_email")
    email_deltas = (
        customers.join(old_emails, "customer_id", "left")
        .selectExpr(*per, "stack(2, email, 1, old_email, -1) AS (email, change)")
        .filter("email IS NOT NULL")
        .groupBy(*per, "email")
        .agg(expr("sum(change) AS change"), expr("count_if(change > 0) AS incoming"))
    )
    email_matches = existing.join(
        customers.select("email").distinct(), "email", "left_semi"
    )
    existing_counts = email_matches.groupBy("email").agg(count("*").alias("holders"))
    conflict_count_sql = "if(coalesce(holders, 0) + change > 1, incoming, 0)"
    return (
        email_deltas.join(existing_counts, "email", "left")
        .groupBy(*per)
        .agg(expr(f"coalesce(sum({conflict_count_sql}), 0) AS email_clashes"))
    )

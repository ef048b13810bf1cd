"""Identity resolution for customer accounts."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr

from starloom.functions import cells
from starloom.operators.components import connected_components
from starloom.operators.frames import join_aggregate
from starloom.sources.feed import open_feed
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import open_tables

# An email shared by more accounts than this is treated as a placeholder and not used for matching.
MAX_ACCOUNTS_PER_EMAIL = 10


def link_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked directly or transitively by any email they have ever used.

    ``person_id`` is the lowest customer id of the group and ``accounts`` is its size.
    """
    stored_emails = open_tables(spark, data_dir)["dim_customer"].select(
        "customer_id", "email"
    )
    feed_emails = open_feed(spark, data_dir).selectExpr(
        "customer_id", f"{cells.as_text('email')} AS email"
    )
    normalized_email_sql = f"translate({cells.trim_whitespace('email')}, '{ascii_uppercase}', '{ascii_lowercase}')"
    account_emails = materialize(
        stored_emails.unionByName(feed_emails.filter("customer_id IS NOT NULL"))
        .selectExpr("customer_id", f"{normalized_email_sql} AS email")
        .distinct()
    )
    linkable_emails = (
        account_emails.filter("email <> ''")
        .groupBy("email")
        .agg(count("*").alias("users"), F.min("customer_id").alias("first_user"))
        .filter(col("users").between(2, MAX_ACCOUNTS_PER_EMAIL))
    )
    edges = join_aggregate(account_emails, linkable_emails, "email").select(
        "customer_id", "first_user"
    )
    components = connected_components(edges).toDF("customer_id", "person_id")
    component_sizes = components.groupBy("person_id").agg(
        expr("count(*) + 1 AS accounts")
    )
    resolved_accounts = (
        account_emails.select("customer_id")
        .distinct()
        .join(components, "customer_id", "left")
        .withColumn("person_id", coalesce("person_id", "customer_id"))
    )
    return join_aggregate(
        resolved_accounts, component_sizes, "person_id", "left"
    ).selectExpr("customer_id", "person_id", "coalesce(accounts, 1) AS accounts")

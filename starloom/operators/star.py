"""The denormalized star view: each sale item joined to its ten parent tables, with derived measures.

Parents are joined as stored tables, so Spark knows their size and broadcasts them only while they
are small. Larger ones are shuffled, and adaptive query execution splits partitions skewed by a hot
product, customer or sale key.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from starloom.functions import amounts
from starloom.model import (
    CAMPAIGN,
    CHANNEL,
    COUNTRY,
    CUSTOMER,
    PRODUCT,
    STAR_EXPRESSIONS,
    STAR_VIEW,
    Entity,
    Lookup,
)
from starloom.operators.upsert import keyed, prune_by_key_range
from starloom.session import get_setting_bytes
from starloom.sources.files import Files, scanned_path
from starloom.sources.warehouse import Snapshot, open_tables

SALE_PARENTS = (CUSTOMER, COUNTRY, CAMPAIGN, CHANNEL)


def join_parents(
    rows: DataFrame, tables: Snapshot, *parents: Entity | Lookup, how: str = "inner"
) -> DataFrame:
    """Join the rows to each parent table in order, on the parent's primary key."""
    for parent in parents:
        rows = rows.join(tables[parent.table.name], parent.table.key, how)
    return rows


def join_sales_to_channels(tables: Snapshot) -> DataFrame:
    """Inner-join sales to their campaign and channel, adding both names."""
    return join_parents(tables["fact_sale"], tables, CAMPAIGN, CHANNEL)


def join_sale_dimensions(tables: Snapshot) -> DataFrame:
    """Join sales to the customer, country, campaign and channel dimensions."""
    return join_parents(tables["fact_sale"], tables, *SALE_PARENTS)


def join_product_dimensions(items: DataFrame, tables: Snapshot) -> DataFrame:
    """Join items to the product dimension and its lookups, and add gross, net and cost."""
    return join_parents(items, tables, PRODUCT, *PRODUCT.lookups).withColumns(
        {
            "gross": amounts.gross_amount(),
            "net": amounts.net_amount(),
            "cost": amounts.cost_amount(),
        }
    )


def build_star(
    tables: Snapshot, items: DataFrame | None = None, sales: DataFrame | None = None
) -> DataFrame:
    """Return one row per item whose parents all exist; pass ``items`` or ``sales`` for a subset.

    ``total_amount`` belongs to the sale and is repeated on its items, so summing it over-counts.
    """
    items = tables["fact_sale_item"] if items is None else items
    sales = tables.spread("fact_sale") if sales is None else sales
    sales = join_parents(sales, tables, CUSTOMER)
    if _is_broadcastable(tables, PRODUCT):
        joined = join_parents(items.join(sales, "sale_id"), tables, PRODUCT)
    else:
        # Join products first to avoid shuffling every item with its customer columns.
        joined = join_parents(items, tables, PRODUCT).join(sales, "sale_id")
    # Join the lookups last, so that shuffles carry ids instead of names.
    denormalized = join_parents(
        joined, tables, COUNTRY, CAMPAIGN, CHANNEL, *PRODUCT.lookups
    )
    return denormalized.selectExpr(*STAR_EXPRESSIONS)


def _is_broadcastable(tables: Snapshot, parent: Entity) -> bool:
    threshold = get_setting_bytes(tables.spark, "spark.sql.autoBroadcastJoinThreshold")
    files = map(scanned_path, tables[parent.table.name].inputFiles())
    return not Files(tables.spark).exceeds(files, threshold)


def build_star_for_day(tables: Snapshot, sale_date: date) -> DataFrame:
    """Build the star view for one sale date, pruning items to that date's range of sale ids."""
    date_filter = col("sale_date") == sale_date
    sale_keys = keyed(
        tables["fact_sale"].filter(date_filter).select("sale_id"), ["sale_id"]
    )
    return build_star(
        tables, prune_by_key_range(tables["fact_sale_item"], sale_keys)
    ).filter(date_filter)


def aggregate_star_by_sale(tables: Snapshot) -> DataFrame:
    """Aggregate the star view to one row per sale, the grain at which ``total_amount`` is additive."""
    sale_totals = (
        join_product_dimensions(tables["fact_sale_item"], tables)
        .groupBy("sale_id")
        .agg(
            count("*").alias("items"),
            expr("count_if(discount_percent > 0) AS discounted_items"),
            F.sum("quantity").alias("units"),
            F.sum("gross").alias("gross"),
            F.sum("net").alias("net"),
        )
    )
    return sale_totals.join(join_sale_dimensions(tables), "sale_id")


def aggregate_star_by_product(
    tables: Snapshot, *extra_group_cols: Column | str
) -> DataFrame:
    """Aggregate the star view by product, joining the product dimension afterwards to avoid skew."""
    product_totals = (
        tables["fact_sale_item"]
        .join(join_sale_dimensions(tables), "sale_id")
        .groupBy("product_id", *extra_group_cols)
        .agg(
            count("*").alias("items"),
            F.sum("quantity").alias("units"),
            amounts.sum_paid_units().alias("paid_units"),
        )
    )
    return with_product_amounts(product_totals, tables)


def with_product_amounts(product_totals: DataFrame, tables: Snapshot) -> DataFrame:
    """Join the product dimensions and derive gross, net and cost from ``units`` and ``paid_units``."""
    return join_parents(product_totals, tables, PRODUCT, *PRODUCT.lookups).selectExpr(
        "*",
        "units * original_price AS gross",
        "paid_units * original_price AS net",
        "units * cost_price AS cost",
    )


def create_star_view(tables: Snapshot, name: str = STAR_VIEW) -> DataFrame:
    """Create or replace the temporary star view, pinned to this snapshot of the tables."""
    rows = build_star(tables)
    rows.createOrReplaceTempView(name)
    return rows


def sales_star_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the star view as ``vw_sales_star`` for SQL queries and return its rows."""
    return create_star_view(open_tables(spark, data_dir))

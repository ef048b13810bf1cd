"""Sales reports by category, brand, discount, size and product."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit, trunc

from starloom.functions.amounts import (
    TOTAL_EXACT_TYPE,
    sum_paid_units,
    safe_divide,
    sum_exact,
)
from starloom.operators.ordering import with_running_totals, get_top_n_per_group
from starloom.operators.star import (
    with_product_amounts,
    aggregate_star_by_product,
    join_sale_dimensions,
    join_product_dimensions,
)
from starloom.sources.scratch import materialize, materialize_measured
from starloom.sources.warehouse import open_tables

# Inclusive upper bound of each discount band; larger discounts are clearance.
DISCOUNT_BANDS = {"none": "0", "light": "0.10", "medium": "0.25", "deep": "0.50"}
# A product is in a class if higher-ranked products make up less than this percentage of net revenue.
ABC_LIMITS = {"A": 80, "B": 95}


def _revenue_aggregates() -> list[Column]:
    return [
        sum_exact("net").alias("net"),
        sum_exact(expr("gross - net")).alias("discount"),
        sum_exact(expr("net - cost")).alias("margin"),
    ]


def rollup_category_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue, discounts and margin per category and brand, per category and overall."""
    level_sql = "CASE grouping_id() WHEN 0 THEN 'brand' WHEN 1 THEN 'category' ELSE 'all' END AS level"
    return (
        aggregate_star_by_product(open_tables(spark, data_dir))
        .rollup("category_name", "brand_name")
        .agg(
            expr(level_sql),
            F.sum("items").alias("items"),
            F.sum("units").alias("units"),
            F.count("*").alias("products"),
            *_revenue_aggregates(),
            safe_divide("sum(net - cost)", "sum(if(cost IS NULL, NULL, net))").alias(
                "margin_rate"
            ),
        )
        .selectExpr("level", "* EXCEPT (level)")
    )


def discount_depth_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume, revenue, discounts, margin and loss-making items by category and discount band."""
    when_clauses = (
        f"WHEN discount_percent <= {upper_bound} THEN '{name}'"
        for name, upper_bound in DISCOUNT_BANDS.items()
    )
    band = expr(f"CASE {' '.join(when_clauses)} ELSE 'clearance' END AS band")
    # Among items with the same product, discount and quantity sign, either all or none make a loss.
    item_groups = aggregate_star_by_product(
        open_tables(spark, data_dir),
        "discount_percent",
        expr("int(sign(quantity)) AS direction"),
    )
    return (
        item_groups.groupBy("category_name", band)
        .agg(
            F.sum("items").alias("items"),
            F.sum("units").alias("units"),
            expr("sum(if(net < cost, items, 0)) AS loss_items"),
            *_revenue_aggregates(),
        )
        .withColumn(
            "item_share",
            safe_divide("items", "sum(items) OVER (PARTITION BY category_name)"),
        )
    )


def top_products_by_country(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top products by net revenue per month and country; ties go to the lower product id."""
    tables = open_tables(spark, data_dir)
    sale_product_units = (
        tables["fact_sale_item"]
        .groupBy("sale_id", "product_id")
        .agg(F.sum("quantity").alias("units"), sum_paid_units().alias("paid_units"))
    )
    monthly_units = (
        sale_product_units.join(join_sale_dimensions(tables), "sale_id")
        .groupBy(
            trunc("sale_date", "month").alias("sale_month"),
            "country_name",
            "product_id",
        )
        .agg(
            F.sum("units").alias("units"),
            F.count("*").alias("sales"),
            F.sum("paid_units").alias("paid_units"),
        )
    )
    monthly_revenue = with_product_amounts(monthly_units, tables).withColumn(
        "net", expr("coalesce(net, 0)").cast(TOTAL_EXACT_TYPE)
    )
    top_products = get_top_n_per_group(
        monthly_revenue,
        ["sale_month", "country_name"],
        [desc("net"), "product_id"],
        count,
    )
    return top_products.select(
        "sale_month",
        "country_name",
        "place",
        "product_id",
        "product_name",
        "units",
        "sales",
        "net",
    )


def size_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each country's size mix per category with the overall mix, including unsold sizes."""
    tables = open_tables(spark, data_dir)
    country_size_units = materialize(
        join_product_dimensions(tables["fact_sale_item"].filter("quantity > 0"), tables)
        .join(join_sale_dimensions(tables), "sale_id")
        .groupBy("country_name", "category_name", "size_label")
        .agg(F.sum("quantity").alias("units"))
    )
    category_units_sql = "sum(size_units) OVER (PARTITION BY category_name)"
    overall_size_mix = (
        country_size_units.groupBy("category_name", "size_label")
        .agg(F.sum("units").alias("size_units"))
        .withColumn("overall_share", safe_divide("size_units", category_units_sql))
    )
    return (
        country_size_units.groupBy("country_name", "category_name")
        .agg(F.sum("units").alias("country_units"))
        .join(overall_size_mix, "category_name")
        .join(
            country_size_units, ["country_name", "category_name", "size_label"], "left"
        )
        .fillna(0, ["units"])
        .withColumn("share", safe_divide("units", "country_units"))
        .select(
            *(
                "country_name",
                "category_name",
                "size_label",
                "units",
                "share",
                "overall_share",
            ),
            safe_divide("share", "overall_share").alias("size_index"),
        )
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by net revenue into classes A, B and C, or D if it is zero or negative."""
    tables = open_tables(spark, data_dir)
    units_sold = (
        tables["fact_sale_item"]
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units"), sum_paid_units().alias("paid_units"))
    )
    products, metrics = materialize_measured(
        tables["dim_product"]
        .join(units_sold, "product_id", "left")
        .selectExpr(
            "product_id",
            "coalesce(units, 0) AS units",
            f"CAST(coalesce(paid_units * original_price, 0) AS {TOTAL_EXACT_TYPE}) AS net",
        ),
        total="coalesce(sum(greatest(net, 0)), 0)",
    )
    total_net_sql = f"{metrics['total']:f}"
    when_clauses = (
        f"WHEN (through - net) * 100 < {total_net_sql} * {limit} THEN '{name}'"
        for name, limit in ABC_LIMITS.items()
    )
    ranked_products = with_running_totals(
        products.filter("net > 0"),
        [],
        [desc("net"), "product_id"],
        place="1",
        through="net",
    ).select(
        *("product_id", "units", "net", "place"),
        safe_divide("through", total_net_sql).alias("cumulative_share"),
        expr(f"CASE {' '.join(when_clauses)} ELSE 'C' END AS abc_class"),
    )
    class_d_products = products.filter("net <= 0").withColumn("abc_class", lit("D"))
    return ranked_products.unionByName(class_d_products, allowMissingColumns=True)

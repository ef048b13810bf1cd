"""Market basket analysis."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, expr, size

from starloom.functions.amounts import safe_divide
from starloom.model import PRODUCT
from starloom.operators.frames import row_count
from starloom.operators.pairs import find_frequent_pairs
from starloom.operators.star import join_parents
from starloom.sources.scratch import materialize, materialize_measured
from starloom.sources.warehouse import open_tables

MIN_PAIR_BASKETS = 3
MIN_SET_BASKETS = 5
MIN_SET_SUPPORT = Fraction(2, 1000)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that co-occur in at least three sales, with confidence and lift."""
    items = open_tables(spark, data_dir)["fact_sale_item"].filter("quantity > 0")
    basket_products = materialize(items.select("sale_id", "product_id").distinct())
    return (
        find_frequent_pairs(basket_products, MIN_PAIR_BASKETS)
        .withColumn(
            "all_baskets", row_count(basket_products.select("sale_id").distinct())
        )
        .select(
            *("product_a", "product_b", "baskets", "baskets_a", "baskets_b"),
            safe_divide("baskets", "baskets_a").alias("confidence_ab"),
            safe_divide("baskets", "baskets_b").alias("confidence_ba"),
            safe_divide(
                "double(baskets) * all_baskets", "double(baskets_a) * baskets_b"
            ).alias("lift"),
        )
    )


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find category itemsets that occur in at least 0.2% of sales and in at least five sales.

    A basket holds each category once, so its size is bounded by the category lookup.
    """
    tables = open_tables(spark, data_dir)
    baskets, metrics = materialize_measured(
        join_parents(tables["fact_sale_item"].filter("quantity > 0"), tables, PRODUCT)
        .groupBy("sale_id")
        .agg(collect_set("category_id").alias("items"))
        .select("items"),
        count="count(*)",
    )
    basket_count = metrics["count"]
    min_baskets = max(MIN_SET_BASKETS, math.ceil(basket_count * MIN_SET_SUPPORT))
    # FP-growth rounds minSupport up to a basket count; subtract 0.5 to avoid floating-point overshoot.
    fp_growth = FPGrowth(
        minSupport=(min_baskets - 0.5) / max(basket_count, min_baskets)
    )
    frequent_itemsets = materialize(
        fp_growth.fit(baskets)
        .freqItemsets.filter(col("freq") >= min_baskets)
        .selectExpr("sort_array(items) AS categories", "freq AS baskets")
    )
    non_maximal_itemsets = (
        frequent_itemsets.selectExpr("categories", "explode(categories) AS left_out")
        .selectExpr(
            "array_remove(categories, left_out) AS categories", "true AS has_superset"
        )
        .distinct()
    )
    return frequent_itemsets.join(non_maximal_itemsets, "categories", "left").select(
        expr("array_join(CAST(categories AS array<string>), ',') AS category_ids"),
        size("categories").alias("set_size"),
        "baskets",
        safe_divide("baskets", str(basket_count)).alias("support"),
        expr("has_superset IS NULL AS is_maximal"),
    )

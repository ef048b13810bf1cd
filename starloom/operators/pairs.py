"""Exact co-occurrence counts for product pairs, avoiding quadratic blowup on very large baskets.

Uses prefix filtering (Chaudhuri et al., "A Primitive Operator for Similarity Joins in Data
Cleaning", 2006). A pair that shares t baskets still shares one after each product's t - 1 largest
are excluded. Excluded baskets therefore generate no candidate pairs; they are only probed to
complete the counts of candidates found in other baskets.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_union, col, collect_list, count, desc, explode

from starloom.operators.ordering import get_top_n_per_group
from starloom.sources.scratch import materialize

# Baskets with more products than this are large, and are self-joined in blocks of about this size.
BLOCK_SIZE = 32


def find_frequent_pairs(basket_items: DataFrame, min_support: int) -> DataFrame:
    """Return all pairs ``product_a`` < ``product_b`` sharing at least ``min_support`` baskets.

    ``baskets`` counts the shared baskets, and ``baskets_a`` and ``baskets_b`` those of each product.
    ``basket_items`` must hold distinct (``sale_id``, ``product_id``) rows and is read several times.
    """
    large_baskets = materialize(
        basket_items.groupBy("sale_id")
        .agg(count("*").alias("size"))
        .filter(f"size > {BLOCK_SIZE}")
    )
    items_with_size = basket_items.join(large_baskets, "sale_id", "left")
    large_basket_items = items_with_size.filter("size IS NOT NULL")
    products = materialize(
        _find_frequent_products(basket_items, large_basket_items, min_support)
    )
    prefix_items = items_with_size.join(products, "product_id").filter(
        "NOT array_contains(aside, sale_id)"
    )
    candidates = materialize(
        _prune_candidate_pairs(_count_pairs(prefix_items), products, min_support)
    )
    pair_cols = ["product_a", "product_b", "baskets_a", "baskets_b"]
    probes = candidates.select(*pair_cols, explode("unprobed").alias("sale_id"))
    for product_col in ("product_a", "product_b"):
        basket_products = large_basket_items.withColumnRenamed(
            "product_id", product_col
        )
        probes = probes.join(basket_products, ["sale_id", product_col], "left_semi")
    return (
        probes.selectExpr(*pair_cols, "1L AS baskets")
        .unionByName(candidates.drop("unprobed"))
        .groupBy(pair_cols)
        .agg(F.sum("baskets").alias("baskets"))
        .filter(col("baskets") >= min_support)
    )


def _find_frequent_products(
    basket_items: DataFrame, large_basket_items: DataFrame, min_support: int
) -> DataFrame:
    """Return products that meet ``min_support``, with their excluded large baskets in ``aside``."""
    largest_baskets = get_top_n_per_group(
        large_basket_items, ["product_id"], [desc("size"), "sale_id"], min_support - 1
    )
    excluded_baskets = largest_baskets.groupBy("product_id").agg(
        collect_list("sale_id").alias("aside")
    )
    return (
        basket_items.groupBy("product_id")
        .count()
        .filter(col("count") >= min_support)
        .join(excluded_baskets, "product_id", "left")
        .selectExpr("product_id", "count", "coalesce(aside, array()) AS aside")
    )


def _count_pairs(basket_items: DataFrame) -> DataFrame:
    """Count pairs with a self-join on basket and block pair, which bounds the rows per join key."""
    num_blocks_sql = f"int(ceil(coalesce(size, 1) / {BLOCK_SIZE}))"
    replicated_items = basket_items.selectExpr(
        "sale_id",
        "product_id",
        f"int(pmod(xxhash64(product_id), {num_blocks_sql})) AS own",
        f"explode(sequence(0, {num_blocks_sql} - 1)) AS other",
    )
    left = replicated_items.toDF("sale_id", "product_a", "block_a", "block_b")
    right = replicated_items.toDF("sale_id", "product_b", "block_b", "block_a")
    return (
        left.join(right, ["sale_id", "block_a", "block_b"])
        .filter("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(count("*").alias("baskets"))
    )


def _prune_candidate_pairs(
    pairs: DataFrame, products: DataFrame, min_support: int
) -> DataFrame:
    """Attach both products' excluded baskets and drop pairs below ``min_support`` even with them."""
    return (
        pairs.join(products.toDF("product_a", "baskets_a", "aside_a"), "product_a")
        .join(products.toDF("product_b", "baskets_b", "aside_b"), "product_b")
        .withColumn("unprobed", array_union("aside_a", "aside_b"))
        .filter(f"baskets + size(unprobed) >= {min_support}")
        .drop("aside_a", "aside_b")
    )

"""Product recommendations based on clusters of buyers with similar purchases.

Each cluster is seeded with the buyers of one best-seller. Every buyer is then reassigned to the
cluster that best fits their purchases and is recommended its top products. All products are ranked
per cluster and buyers are never cross-joined with the catalogue, so the cost scales linearly with
the number of purchases.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, desc, lit

from starloom.model import SALE
from starloom.operators.ordering import with_running_totals, get_top_n_per_group
from starloom.operators.star import join_parents
from starloom.period import parse_run_date
from starloom.sources.scratch import materialize, materialize_measured
from starloom.sources.warehouse import open_tables

NUM_CLUSTERS = 24
# Pseudo-count of purchases that smooths each cluster's ranking toward overall popularity.
PRIOR_PURCHASES = 500
# A buyer's candidate ranks are generated in blocks of this size to spread them across tasks.
RANK_BLOCK_SIZE = 1_000


def recommend_products(
    spark: SparkSession, data_dir: str, cut_off: str = "20250415", count: int = 10
) -> DataFrame:
    """Recommend new products (ten by default) per buyer at the cut-off and flag later purchases."""
    cut_off_date = parse_run_date(cut_off)
    tables = open_tables(spark, data_dir)
    purchases_df = materialize(
        join_parents(tables["fact_sale_item"].filter("quantity > 0"), tables, SALE)
        .groupBy("customer_id", "product_id")
        .agg((F.min("sale_date") > cut_off_date).alias("bought_later"))
    )
    return (
        recommend(purchases_df.filter("NOT bought_later").drop("bought_later"), count)
        .join(
            purchases_df.filter("bought_later"), ["customer_id", "product_id"], "left"
        )
        .select("customer_id", "place", "product_id", "score", "bought_later")
        .fillna(False)
    )


def recommend(purchases_df: DataFrame, count: int) -> DataFrame:
    """Return each buyer's top ``count`` unpurchased products from distinct buyer-product pairs."""
    assignments_df = _reassign_clusters(purchases_df, _init_clusters(purchases_df))
    ranking_df = _rank_products(purchases_df, assignments_df)
    # For a buyer with n purchased products, the cluster's top n + count contain enough new ones.
    max_rank = f"owned + {count}"
    block_end = f"least(first + {RANK_BLOCK_SIZE - 1}, {max_rank})"
    candidates_df = (
        assignments_df.selectExpr(
            "*", f"explode(sequence(1, {max_rank}, {RANK_BLOCK_SIZE})) AS first"
        )
        .repartition("customer_id", "first")
        .selectExpr("*", f"explode(sequence(first, {block_end})) AS rank")
        .join(ranking_df, ["taste", "rank"])
        .join(purchases_df, ["customer_id", "product_id"], "left_anti")
    )
    return get_top_n_per_group(candidates_df, ["customer_id"], ["rank"], count).select(
        "customer_id", "place", "product_id", "score"
    )


def _init_clusters(purchases_df: DataFrame) -> DataFrame:
    """Assign each buyer to the cluster of the least popular best-seller they bought, if any."""
    popularity_df = (
        purchases_df.groupBy("product_id").count().orderBy(desc("count"), "product_id")
    )
    best_sellers = lit(
        [row.product_id for row in popularity_df.take(NUM_CLUSTERS)]
    ).cast("array<bigint>")
    return materialize(
        purchases_df.withColumn(
            "taste", array_position(best_sellers, col("product_id")) - 1
        )
        .filter("taste >= 0")
        .groupBy("customer_id")
        .agg(F.max("taste").cast("int").alias("taste"))
    )


def _count_buyers_by_cluster(
    purchases_df: DataFrame, assignments_df: DataFrame
) -> tuple[DataFrame, dict]:
    """Count each product's buyers overall (``everyone``) and by cluster (``t<n>``), with totals."""
    cluster_exprs = {
        f"t{cluster}": f"count_if(taste = {cluster})" for cluster in range(NUM_CLUSTERS)
    }
    count_exprs = {"everyone": "count(*)", **cluster_exprs}
    return materialize_measured(
        purchases_df.join(assignments_df, "customer_id", "left")
        .groupBy("product_id")
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in count_exprs.items())),
        **{name: f"coalesce(sum({name}), 0)" for name in count_exprs},
    )


def _reassign_clusters(purchases_df: DataFrame, assignments_df: DataFrame) -> DataFrame:
    """Reassign each buyer to the cluster where their products have the highest total log lift.

    Counts exclude the buyer's own purchases (leave-one-out); otherwise no buyer would change
    cluster.
    """
    counts_df, totals = _count_buyers_by_cluster(purchases_df, assignments_df)

    def log_lift(cluster: int) -> str:
        share = totals[f"t{cluster}"] / max(totals["everyone"], 1)
        expected = f"(everyone - 1) * {share}D"
        observed = f"t{cluster} - int(taste <=> {cluster})"
        return f"sum(ln(({observed} + {expected} + 1) / (2 * {expected} + 1)))"

    return materialize(
        purchases_df.join(assignments_df, "customer_id", "left")
        .join(counts_df, "product_id")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("owned"),
            F.expr(f"array({', '.join(map(log_lift, range(NUM_CLUSTERS)))}) AS fits"),
        )
        .withColumn("taste", F.expr("int(array_position(fits, array_max(fits))) - 1"))
        .drop("fits")
    )


def _rank_products(purchases_df: DataFrame, assignments_df: DataFrame) -> DataFrame:
    """Rank all products in each cluster by ``score``, their smoothed share of its purchases."""
    counts_df, totals = _count_buyers_by_cluster(purchases_df, assignments_df)
    prior = f"everyone * {PRIOR_PURCHASES} / {max(totals['everyone'], 1)}"
    shares = (
        f"(t{n} + {prior}) / {totals[f't{n}'] + PRIOR_PURCHASES}"
        for n in range(NUM_CLUSTERS)
    )
    scores_df = counts_df.selectExpr(
        "product_id", f"posexplode(array({', '.join(shares)})) AS (taste, score)"
    )
    return with_running_totals(
        scores_df, ["taste"], [desc("score"), "product_id"], rank="1"
    )

"""Customer segmentation and repeat-purchase prediction."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    datediff,
    exp,
    lit,
)

from starloom.period import parse_run_date
from starloom.reports.customers import summarize_buyers
from starloom.sources.scratch import materialize_measured
from starloom.sources.warehouse import open_tables

NUM_SEGMENTS = 5
REPEAT_WITHIN_DAYS = 60
# Time constants for exponentially decayed sale counts: a weight falls to 1/e after this many days.
DECAY_DAYS = (30, 120)


def customer_segments(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Cluster buyers into five k-means segments, numbered by ascending mean spend.

    Recency, frequency and spend are log-transformed and standardised, so that they carry equal
    weight and a few very large accounts do not dominate.
    """
    feature_exprs = [
        f"log1p(greatest({name}, 0))" for name in ("recency_days", "sales", "spend")
    ]
    buyers_df, metrics = materialize_measured(
        summarize_buyers(open_tables(spark, data_dir)["fact_sale"]),
        scales=f"array({', '.join(f'stddev_pop({expr})' for expr in feature_exprs)})",
    )
    if not any(metrics["scales"]):
        # All features have zero variance, so there is nothing to cluster.
        return buyers_df.withColumn("segment", lit(1))
    scaled = array(
        *(
            F.expr(expr) / (scale or 1)
            for expr, scale in zip(feature_exprs, metrics["scales"])
        )
    )
    features_df = buyers_df.withColumn("features", array_to_vector(scaled))
    model = KMeans(k=NUM_SEGMENTS, seed=seed, maxIter=50, tol=0.01).fit(features_df)
    predictions_df = model.transform(features_df)
    clusters = (
        predictions_df.groupBy("prediction").agg(avg("spend").alias("spend")).collect()
    )
    clusters_by_spend = [
        row.prediction for row in sorted(clusters, key=lambda row: row.spend)
    ]
    segment = array_position(lit(clusters_by_spend), col("prediction")).cast("int")
    return predictions_df.select(*buyers_df.columns, segment.alias("segment"))


def build_purchase_features(sales_df: DataFrame, as_of: date) -> DataFrame:
    """Build point-in-time features and the ``bought_again`` label for each buyer as of a date."""
    decayed_counts = [f"log1p(sum(exp(-past / {days})))" for days in DECAY_DAYS]
    feature_exprs = [
        "ln(count(past))",
        "log1p(min(past))",
        "sqrt(min(past))",
        "log1p(max(past))",
        *decayed_counts,
    ]
    return (
        sales_df.withColumn("age", datediff(lit(as_of), "sale_date"))
        .filter(col("sale_date") <= as_of + timedelta(REPEAT_WITHIN_DAYS))
        .withColumn("past", F.expr("if(age >= 0, age, NULL)"))
        .groupBy("customer_id")
        .agg(
            count("past").alias("past_sales"),
            F.min("past").alias("recency_days"),
            F.expr("min(age) < 0 AS bought_again"),
            F.expr(f"array({', '.join(feature_exprs)}) AS traits"),
        )
        .filter("past_sales > 0")
    )


def repeat_purchase_scores(
    spark: SparkSession, data_dir: str, cut_off: str = "20250415"
) -> DataFrame:
    """Return each buyer's 60-day repurchase probability at the cut-off and the actual outcome.

    A logistic regression is trained on buyers as of 60 days before the cut-off, so that all
    training labels are known by the cut-off.
    """
    cut_off_date = parse_run_date(cut_off)
    sales_df = open_tables(spark, data_dir)["fact_sale"]
    train_df, metrics = materialize_measured(
        build_purchase_features(sales_df, cut_off_date - timedelta(REPEAT_WITHIN_DAYS)),
        buyers="count(*)",
        repeaters="count_if(bought_again)",
    )
    if 0 < metrics["repeaters"] < metrics["buyers"]:
        score = _fit_probability_expr(train_df)
    else:
        # Training needs both classes, so fall back to the Laplace-smoothed base rate.
        score = lit((metrics["repeaters"] + 1) / (metrics["buyers"] + 2))
    return (
        build_purchase_features(sales_df, cut_off_date)
        .withColumn("score", score)
        .drop("traits")
    )


def _fit_probability_expr(train_df: DataFrame) -> Column:
    """Fit the model and return it as an expression over ``traits``, so scoring uses codegen."""
    labelled_df = train_df.select(
        array_to_vector(col("traits")).alias("features"),
        F.expr("double(bought_again) AS label"),
    )
    model = LogisticRegression(regParam=0.003, maxIter=30, tol=1e-4).fit(labelled_df)
    terms = (
        col("traits")[i] * float(weight) for i, weight in enumerate(model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))

"""Predict a product's category from its name, since a missing category fails a load."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr

from starloom.model import CATEGORY
from starloom.operators.frames import join_aggregate
from starloom.operators.star import join_parents
from starloom.operators.winners import drop_null_ids
from starloom.sources.feed import open_feed, parse_lines
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import open_tables

# Smoothing pseudo-count per word, distributed across categories in proportion to their priors.
PRIOR_NAME_COUNT = 2


def _words() -> Column:
    """Tokenize the product name into distinct case-folded words, plus an empty token."""
    tokens_expr = (
        r"regexp_extract_all(lower(upper(product_name)), r'[\p{L}\p{M}\p{N}]+', 0)"
    )
    return expr(f"sort_array(array_union({tokens_expr}, array(''))) AS words")


def fit_word_weights(train_df: DataFrame) -> DataFrame:
    """Fit naive Bayes and return the log-odds weight of each observed (word, category) pair.

    Names are deduplicated within each category, so color and size variants count once. The empty
    token's weight is the log prior.
    """
    counts_df = materialize(
        train_df.select(_words(), "category_name")
        .distinct()
        .select(explode("words").alias("word"), "category_name")
        .groupBy("word", "category_name")
        .count()
    )
    priors_df = counts_df.filter("word = ''").selectExpr(
        "category_name", "count / sum(count) OVER (PARTITION BY word) AS prior"
    )
    weight = f"if(word = '', ln(prior), log1p(count / ({PRIOR_NAME_COUNT} * prior)))"
    return counts_df.join(priors_df, "category_name").selectExpr(
        "word", "category_name", f"{weight} AS weight"
    )


def with_suggested_category(products_df: DataFrame, weights_df: DataFrame) -> DataFrame:
    """Add the most probable ``suggested_category`` and its probability, ``confidence``."""
    products_df = materialize(products_df.select("*", _words()))
    words_df = (
        products_df.select("words").distinct().withColumn("word", explode("words"))
    )
    predictions_df = (
        join_aggregate(words_df, weights_df, "word")
        .groupBy("words", "category_name")
        .agg(F.sum("weight").alias("score"))
        .withColumn(
            "behind", F.max("score").over(Window.partitionBy("words")) - col("score")
        )
        .groupBy("words")
        .agg(
            expr("min(if(behind = 0, category_name, NULL)) AS suggested_category"),
            expr("1 / sum(exp(-behind)) AS confidence"),
        )
    )
    return join_aggregate(products_df, predictions_df, "words", "left").drop("words")


def suggest_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a category for feed products that are new or have a missing category.

    The model is trained only on stored products; ``feed_category`` is included for comparison.
    """
    tables = open_tables(spark, data_dir)

    def last_non_null(column: str) -> Column:
        return expr(f"max_by({column}, if({column} IS NULL, NULL, line_no))")

    stored_df = tables["dim_product"].selectExpr("product_id", "true AS stored")
    products_df = (
        drop_null_ids(parse_lines(open_feed(spark, data_dir)), "product_id")
        .groupBy("product_id")
        .agg(
            last_non_null("product_name").alias("product_name"),
            last_non_null("category").alias("feed_category"),
            expr("bool_or(category IS NULL) AS lacks_category"),
        )
        .join(stored_df, "product_id", "left")
        .filter("product_name IS NOT NULL AND (stored IS NULL OR lacks_category)")
        .drop("stored", "lacks_category")
    )
    train_df = join_parents(tables["dim_product"], tables, CATEGORY)
    return with_suggested_category(products_df, fit_word_weights(train_df))

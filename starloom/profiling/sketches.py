"""Approximate profiles using fixed-size sketches, for feeds too large for exact value counts.

Each task emits one sketch per column, so individual values are never shuffled.
"""

from pyspark.sql import DataFrame, SparkSession

from starloom.model import FEED_COLUMN_NAMES
from starloom.operators.frames import unpivot_sql
from starloom.sources.feed import open_feed, raw_text_sql, parse_lines

# 2**14 HyperLogLog registers have a standard error of 0.8%.
SKETCH_BITS = 14
KEY_COLUMNS = ("sale_id", "customer_id", "product_id", "email", "brand")
# With 10,000 counters, the estimation error is below 0.04% of the line count. A 0.15% threshold
# therefore includes every value with a frequency of at least 0.2% and none below 0.1%, so at most
# 1,000 values can qualify.
MAX_TRACKED_VALUES = 10_000
HEAVY_HITTER_SHARE = "0.0015"
MAX_HEAVY_HITTERS = 1_000


def approx_feed_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact non-missing count and approximate distinct count of each raw column."""
    # Hash first: sketches process numbers much faster than strings.
    hash_exprs = (
        f"if({raw_text_sql(n)} IS NULL, NULL, xxhash64({n})) AS {n}"
        for n in FEED_COLUMN_NAMES
    )
    profile_exprs = (
        f"""struct('{name}' AS column_name, count({name}) AS present,
            hll_sketch_estimate(hll_sketch_agg({name}, {SKETCH_BITS})) AS distinct_estimate)"""
        for name in FEED_COLUMN_NAMES
    )
    return (
        open_feed(spark, data_dir)
        .selectExpr(*hash_exprs)
        .selectExpr(f"array({', '.join(profile_exprs)}) AS columns")
        .selectExpr("inline(columns)")
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters among ids, emails and brands, such as guest accounts and placeholders."""
    top_k_exprs = (
        f"approx_top_k(string({name}), {MAX_HEAVY_HITTERS + 1}, {MAX_TRACKED_VALUES}) AS {name}"
        for name in KEY_COLUMNS
    )
    return (
        parse_lines(open_feed(spark, data_dir))
        .selectExpr("count(*) AS total_lines", *top_k_exprs)
        .selectExpr(
            "total_lines",
            unpivot_sql({n: n for n in KEY_COLUMNS}, "column_name", "frequent"),
        )
        .selectExpr(
            "column_name",
            "inline(frequent) AS (key_value, lines_estimate)",
            "total_lines",
        )
        .filter(
            f"key_value IS NOT NULL AND lines_estimate >= total_lines * {HEAVY_HITTER_SHARE}"
        )
    )

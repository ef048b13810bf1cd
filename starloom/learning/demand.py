"""Demand forecasting and discount sensitivity by category."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    regr_intercept,
    regr_slope,
    sequence,
)

from starloom.functions.amounts import safe_divide
from starloom.model import CATEGORY, PRODUCT, SALE
from starloom.operators.star import join_parents
from starloom.period import parse_run_date
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import open_tables

HORIZON_DAYS = 28
BASELINE_DAYS = 28
# Decay half-lives in weeks. The overall sales level changes quickly and has plenty of data; the
# category and weekday mix is stable and needs a longer history.
LEVEL_HALF_LIFE = 1
MIX_HALF_LIFE = 26


def forecast_units(history_df: DataFrame, cut_off: date) -> DataFrame:
    """Forecast daily units per category from daily ``units`` up to the cut-off.

    The forecast is the product of the recent overall weekly level, the category share and the
    weekday share. Pooling the level and weekday shares across categories reduces noise for
    low-volume categories.
    """
    weighted_df = history_df.withColumn(
        "weeks_ago", expr(f"datediff(DATE '{cut_off}', sale_date) DIV 7")
    )
    weighted_df = weighted_df.withColumn(
        "remembered", expr(f"units * pow(0.5, weeks_ago / {MIX_HALF_LIFE})")
    )
    decay = 0.5 ** (1 / LEVEL_HALF_LIFE)
    weight_sum = f"(1 - pow({decay}, max(weeks_ago) + 1)) / (1 - {decay})"
    level = f"sum(units * pow({decay}, weeks_ago)) / ({weight_sum})"
    weekday_shares = ", ".join(
        f"try_divide(sum(if(weekday(sale_date) = {weekday}, remembered, 0)), sum(remembered))"
        for weekday in range(7)
    )
    shop_stats_df = weighted_df.selectExpr(
        f"struct({level} AS level, sum(remembered) AS remembered, array({weekday_shares}) AS days)"
    )
    dates = sequence(
        lit(cut_off + timedelta(1)), lit(cut_off + timedelta(HORIZON_DAYS))
    )
    category_share = "try_divide(remembered, shop.remembered)"
    forecast = f"shop.level * {category_share} * shop.days[weekday(sale_date)]"
    return (
        weighted_df.groupBy("category_id")
        .agg(
            F.sum("remembered").alias("remembered"),
            expr(f"sum(if(weeks_ago * 7 < {BASELINE_DAYS}, units, 0)) AS recent_units"),
        )
        .withColumn("shop", shop_stats_df.scalar())
        .withColumn("sale_date", explode(dates))
        .selectExpr(
            "category_id",
            "sale_date",
            f"recent_units / {BASELINE_DAYS} AS baseline_units",
            f"coalesce({forecast}, 0) AS forecast_units",
        )
    )


def forecast_category_demand(
    spark: SparkSession, data_dir: str, cut_off: str = "20250518"
) -> DataFrame:
    """Forecast four weeks of daily units per category, alongside a flat baseline and actuals."""
    cut_off_date = parse_run_date(cut_off)
    tables = open_tables(spark, data_dir)
    daily_df = materialize(
        join_parents(
            tables["fact_sale_item"].filter("quantity > 0"), tables, PRODUCT, SALE
        )
        .groupBy("category_id", "sale_date")
        .agg(F.sum("quantity").alias("units"))
    )
    return (
        forecast_units(daily_df.filter(col("sale_date") <= cut_off_date), cut_off_date)
        .join(daily_df, ["category_id", "sale_date"], "left")
        .selectExpr(
            *("category_id", "sale_date", "coalesce(units, 0) AS actual_units"),
            *("baseline_units", "forecast_units"),
        )
    )


def discount_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares regression of item quantity on discount for each category."""
    tables = open_tables(spark, data_dir)
    items_df = tables["fact_sale_item"].filter(
        "quantity > 0 AND discount_percent BETWEEN 0 AND 1"
    )
    return (
        join_parents(items_df, tables, PRODUCT, CATEGORY)
        .selectExpr(
            "category_name", "double(discount_percent) AS x", "double(quantity) AS y"
        )
        .groupBy("category_name")
        .agg(
            count("*").alias("items"),
            regr_slope("y", "x").alias("slope"),
            regr_intercept("y", "x").alias("intercept"),
            safe_divide("pow(covar_pop(y, x), 2)", "var_pop(x) * var_pop(y)").alias(
                "r_squared"
            ),
        )
        .withColumn("units_at_20", expr("intercept + slope * 0.20"))
    )

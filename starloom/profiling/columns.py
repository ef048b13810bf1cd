"""Exact column profiles of the feed. Each profile covers all its columns in a single scan."""

from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, length, sqrt

from starloom.functions import cells
from starloom.functions.amounts import safe_divide
from starloom.model import (
    FEED_COLUMN_NAMES,
    ID_COLUMN_NAMES,
    NUMERIC_COLUMN_NAMES,
    REQUIRED_FEED_COLUMNS,
)
from starloom.operators.frames import unpivot_sql, fill_missing_groups
from starloom.operators.ordering import (
    compute_exact_quantiles,
    get_top_n_per_group,
    compute_cumulative_counts,
)
from starloom.sources.feed import (
    DELAY_DAYS,
    is_refused,
    open_feed,
    raw_text_sql,
    parse_valid_lines,
    open_repartitioned_feed,
    parse_lines,
)
from starloom.sources.scratch import materialize_partitions, materialize_measured

# Represents every amount, quantity and discount without loss of precision.
NUMERIC_TYPE = "decimal(14,4)"

ANOMALY_RULES = {
    **{f"faulty_{column.name}": is_refused(column) for column in REQUIRED_FEED_COLUMNS},
    "undated": "sale_date IS NULL",
    "missing_id": " OR ".join(f"{name} IS NULL" for name in ID_COLUMN_NAMES),
    "no_country": "country IS NULL",
    "unreadable_signup": f"signup_date IS NULL AND NOT {cells.is_missing('raw.signup_date')}",
    "signup_after_sale": "signup_date > sale_date",
    "sale_after_arrival": f"{DELAY_DAYS} < 0",
    "cost_above_price": "cost_price > original_price",
}


def _count_raw_values(feed_df: DataFrame) -> DataFrame:
    """Count lines per column and raw value, grouping all missing values under null."""
    unpivot_expr = unpivot_sql(
        {name: raw_text_sql(name) for name in FEED_COLUMN_NAMES},
        "column_name",
        "raw_value",
    )
    grouped = feed_df.selectExpr(unpivot_expr).groupBy("column_name", "raw_value")
    return grouped.agg(F.count("*").alias("lines"))


def profile_feed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness, cardinality, min/max values and lengths of every raw column."""
    profile_df = (
        _count_raw_values(open_repartitioned_feed(spark, data_dir))
        .withColumn("length", length("raw_value"))
        .withColumn("present", expr("if(raw_value IS NULL, 0, lines)"))
        .groupBy("column_name")
        .agg(
            F.sum("lines").alias("lines"),
            expr("sum(lines - present) AS missing"),
            F.count("raw_value").alias("distinct_values"),
            expr(
                f"sum(if(raw_value <> {cells.trim_whitespace('raw_value')}, lines, 0)) AS padded"
            ),
            F.min("raw_value").alias("min_text"),
            F.max("raw_value").alias("max_text"),
            F.min("length").alias("min_length"),
            F.max("length").alias("max_length"),
            safe_divide("sum(length * lines)", "sum(present)").alias("mean_length"),
        )
    )
    count_columns = ["lines", "missing", "distinct_values", "padded"]
    return fill_missing_groups(
        profile_df, ["column_name"], zip(FEED_COLUMN_NAMES), count_columns
    )


def profile_frequent_values(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return each column's most frequent raw values to reveal domains, placeholders and skew."""
    value_counts_df = _count_raw_values(
        open_repartitioned_feed(spark, data_dir)
    ).filter("raw_value IS NOT NULL")
    totals_df = value_counts_df.groupBy("column_name").agg(
        F.sum("lines").alias("present")
    )
    return (
        get_top_n_per_group(
            value_counts_df, ["column_name"], [desc("lines"), "raw_value"], count
        )
        .join(totals_df, "column_name")
        .selectExpr(
            "column_name", "place", "raw_value", "lines", "lines / present AS share"
        )
    )


def _compute_numeric_distributions(df: DataFrame, weight_expr: str = "1") -> DataFrame:
    cast_exprs = {
        name: f"CAST({name} AS {NUMERIC_TYPE})" for name in NUMERIC_COLUMN_NAMES
    }
    values_df = df.selectExpr(
        unpivot_sql(cast_exprs, "column_name", "value"), f"{weight_expr} AS weight"
    )
    return compute_cumulative_counts(
        values_df.filter("value IS NOT NULL"), ["column_name"], "value", "weight"
    )


def profile_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and exact quartiles for amounts, quantities and discounts."""
    distribution_df = _compute_numeric_distributions(
        parse_lines(open_feed(spark, data_dir))
    )
    quartiles = {"p25": Fraction(1, 4), "p50": Fraction(1, 2), "p75": Fraction(3, 4)}
    means_df = distribution_df.groupBy("column_name").agg(
        safe_divide("sum(value * copies)", "sum(copies)").alias("mean")
    )
    profile_df = (
        distribution_df.join(means_df, "column_name")
        .groupBy("column_name", "mean")
        .agg(
            F.sum("copies").alias("n"),
            expr("sum(if(value = 0, copies, 0)) AS zeros"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            sqrt(
                safe_divide("sum(pow(value - mean, 2) * copies)", "sum(copies) - 1")
            ).alias("stddev"),
        )
        .join(
            compute_exact_quantiles(
                distribution_df, ["column_name"], "value", **quartiles
            ),
            "column_name",
        )
        .select(
            "column_name",
            "n",
            "zeros",
            "min_value",
            *quartiles,
            "max_value",
            "mean",
            "stddev",
        )
    )
    return fill_missing_groups(
        profile_df, ["column_name"], zip(NUMERIC_COLUMN_NAMES), ["n", "zeros"]
    )


def profile_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson and Spearman correlations between the numeric columns of valid lines.

    Ranks are computed per distinct value rather than per line, and lines with identical numeric
    values are aggregated before the join to their ranks. After mean-centring the values and ranks,
    each correlation reduces to a ratio of sums.
    """
    grouped = parse_valid_lines(open_feed(spark, data_dir)).groupBy(
        *NUMERIC_COLUMN_NAMES
    )
    weighted_df, metrics = materialize_measured(
        grouped.agg(F.count("*").alias("lines")),
        count="coalesce(sum(lines), 0)",
        **{
            n: f"coalesce(sum(double({n}) * lines) / sum(lines), 0)"
            for n in NUMERIC_COLUMN_NAMES
        },
    )
    centred_rank_expr = f"last_position - (copies + {metrics['count']}) / 2 AS rank"
    ranks_df = _compute_numeric_distributions(weighted_df, "lines").selectExpr(
        "column_name", "value", centred_rank_expr
    )
    for name, column_ranks_df in materialize_partitions(
        ranks_df, "column_name", NUMERIC_COLUMN_NAMES
    ).items():
        weighted_df = weighted_df.join(column_ranks_df.toDF(name, f"{name}_rank"), name)
    centred_df = weighted_df.withColumns(
        {name: col(name) - metrics[name] for name in NUMERIC_COLUMN_NAMES}
    )

    def comoment_sql(x: str, y: str) -> str:
        return f"sum({x} * {y} * lines)"

    def correlation_sql(a: str, b: str, suffix: str = "") -> str:
        # Check variance on the ranks: unlike its centred values, a constant column's centred ranks
        # are exactly 0.
        has_variance = " AND ".join(
            f"{comoment_sql(f'{name}_rank', f'{name}_rank')} > 0" for name in (a, b)
        )
        x, y = a + suffix, b + suffix
        return f"if({has_variance}, {comoment_sql(x, y)} / sqrt({comoment_sql(x, x)} * {comoment_sql(y, y)}), NULL)"

    pair_exprs = (
        f"""struct('{a}' AS column_a, '{b}' AS column_b, coalesce(sum(lines), 0) AS n,
            {correlation_sql(a, b)} AS pearson, {correlation_sql(a, b, "_rank")} AS spearman)"""
        for a, b in combinations(sorted(NUMERIC_COLUMN_NAMES), 2)
    )
    return centred_df.selectExpr(f"array({', '.join(pair_exprs)}) AS pairs").selectExpr(
        "inline(pairs)"
    )


def profile_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines that violate each data quality rule, by arrival week."""
    return (
        parse_lines(open_feed(spark, data_dir))
        .groupBy(expr("trunc(to_date(received_at), 'week') AS week_start"))
        .agg(
            F.count("*").alias("lines"),
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in ANOMALY_RULES.items()
            ),
        )
        .unpivot(["week_start", "lines"], list(ANOMALY_RULES), "rule_name", "hits")
        .select(
            "week_start",
            "rule_name",
            "lines",
            "hits",
            safe_divide("hits", "lines").alias("share"),
        )
    )

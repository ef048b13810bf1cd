"""Warehouse quality checks: constraint violations, rows dropped by star joins and outlier totals."""

from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit

from starloom.functions import amounts
from starloom.model import CUSTOMER, PRODUCT, CONSTRAINTS, SALE, TABLES, Entity, Lookup
from starloom.operators.constraints import (
    CONSTRAINT_COLUMNS,
    dangling_references,
    heading,
    find_violations,
)
from starloom.operators.frames import (
    join_aggregate,
    unpivot_sql,
    fill_missing_groups,
    union_all,
)
from starloom.operators.ordering import (
    compute_exact_quantiles,
    compute_cumulative_counts,
)
from starloom.operators.star import SALE_PARENTS, join_sales_to_channels
from starloom.session import run_in_parallel
from starloom.sources.feed import open_feed, parse_valid_lines
from starloom.sources.scratch import materialize, save_result
from starloom.sources.warehouse import (
    Snapshot,
    open_tables_with_scaled_partitions,
    open_tables,
)

OUTLIER_SPREADS = 3


def audit_warehouse_constraints(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Count the rows that violate each declared constraint, and write their keys to ``target``."""
    tables = open_tables(spark, data_dir)
    violations = save_result(find_violations(tables), target)
    violation_counts = violations.groupBy(CONSTRAINT_COLUMNS).agg(
        count("*").alias("violations")
    )
    table_row_counts = (
        union_all(
            tables[t.name].selectExpr(f"'{t.name}' AS table_name") for t in TABLES
        )
        .groupBy("table_name")
        .agg(count("*").alias("rows_checked"))
    )
    return (
        fill_missing_groups(
            violation_counts,
            CONSTRAINT_COLUMNS,
            map(heading, CONSTRAINTS),
            ["violations"],
        )
        .join(table_row_counts, "table_name", "left")
        .selectExpr(
            *CONSTRAINT_COLUMNS,
            "coalesce(rows_checked, 0) AS rows_checked",
            "violations",
        )
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys and flag whether each missing id appears on a valid feed line."""
    feed_key_columns = {entity.key: entity.key for entity in (SALE, CUSTOMER, PRODUCT)}
    feed_ids = (
        parse_valid_lines(open_feed(spark, data_dir))
        .selectExpr(unpivot_sql(feed_key_columns, "column_name", "missing_id"))
        .distinct()
        .withColumn("in_feed", lit(True))
    )
    tables = open_tables(spark, data_dir)
    feed_ids, orphans = run_in_parallel(
        spark, [partial(materialize, feed_ids), partial(dangling_references, tables)]
    )
    orphans = orphans.withColumnRenamed("column_names", "column_name")
    return orphans.join(feed_ids, ["column_name", "missing_id"], "left").selectExpr(
        "table_name",
        "column_name",
        "row_id",
        "missing_id",
        "in_feed IS NOT NULL AS in_feed",
    )


def _with_parent_indicators(
    df: DataFrame, tables: Snapshot, *parents: Entity | Lookup
) -> DataFrame:
    """Left-join each parent, adding an indicator column named after its table (null if unmatched)."""
    for parent in parents:
        parent_df = tables[parent.table.name].selectExpr(
            "*", f"true AS {parent.table.name}"
        )
        df = df.join(parent_df, parent.table.key, "left")
    return df


def star_excluded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List items and sales dropped by the star schema's inner joins, with reason and net amount."""
    tables = open_tables_with_scaled_partitions(spark, data_dir)
    sales = _with_parent_indicators(tables["fact_sale"], tables, *SALE_PARENTS)
    items = _with_parent_indicators(
        tables["fact_sale_item"], tables, PRODUCT, *PRODUCT.lookups
    )
    missing_lookup_sql = " OR ".join(
        f"{lookup.table.name} IS NULL" for lookup in PRODUCT.lookups
    )
    reason_sql = f"""CASE
        WHEN sale_date IS NULL THEN 'no_sale'
        WHEN dim_customer IS NULL THEN 'no_customer'
        WHEN dim_country IS NULL THEN 'no_country'
        WHEN dim_product IS NULL THEN 'no_product'
        WHEN {missing_lookup_sql} THEN 'no_product_lookup'
        WHEN dim_campaign IS NULL THEN 'no_campaign'
        WHEN dim_channel IS NULL THEN 'no_channel'
    END"""
    dropped_items = (
        items.join(sales, "sale_id", "left")
        .select(
            "sale_id",
            "item_id",
            expr(reason_sql).alias("reason"),
            amounts.net_amount().alias("net"),
        )
        .filter("reason IS NOT NULL")
    )
    empty_sales = (
        tables["fact_sale"]
        .join(
            tables["fact_sale_item"].select("sale_id").distinct(),
            "sale_id",
            "left_anti",
        )
        .selectExpr("sale_id", "'no_items' AS reason")
    )
    return materialize(
        dropped_items.unionByName(empty_sales, allowMissingColumns=True), spark
    )


def sale_total_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales with totals over three interquartile ranges outside their channel's quartiles."""
    sales = join_sales_to_channels(open_tables(spark, data_dir))
    cumulative_counts = compute_cumulative_counts(
        sales, ["channel_name"], "total_amount"
    )
    quartiles = compute_exact_quantiles(
        cumulative_counts,
        ["channel_name"],
        "total_amount",
        q1=Fraction(1, 4),
        q3=Fraction(3, 4),
    )
    iqr_margin_sql = f"{OUTLIER_SPREADS} * (q3 - q1)"
    return (
        join_aggregate(sales, quartiles, "channel_name")
        .filter(
            f"total_amount NOT BETWEEN q1 - {iqr_margin_sql} AND q3 + {iqr_margin_sql}"
        )
        .selectExpr(
            *("sale_id", "channel_name", "total_amount", "q1", "q3"),
            "if(total_amount > q3, 'high', 'low') AS side",
        )
    )

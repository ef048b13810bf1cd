"""Pre-load checks that report potential problems without modifying the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, expr, lit

from starloom.model import (
    CAMPAIGN,
    CHANNEL,
    COUNTRY,
    CUSTOMER,
    ENTITIES,
    ITEM,
    LOOKUPS,
    PRODUCT,
    Entity,
)
from starloom.operators.frames import (
    join_aggregate,
    filter_without_pushdown,
    unpivot_sql,
    fill_missing_groups,
    union_all,
)
from starloom.operators.integrity import (
    SALE_DAY_KEY,
    find_missing_sales,
    email_clashes,
    find_skipped_sales,
)
from starloom.operators.lookups import read_in_feed_schema, with_lookup_ids
from starloom.operators.winners import (
    deduplicate_per_day,
    get_latest_records,
    loadable_by_day,
)
from starloom.sources.feed import (
    DELAY_DAYS,
    IS_INVALID,
    IS_LATE,
    open_feed,
    parse_valid_lines,
    parse_lines,
)
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import Snapshot, open_tables


def feed_day_precheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines a load would read, skip for missing ids and flag as late, per sale date."""

    def missing_id_sql(entity: Entity) -> str:
        return " OR ".join(f"{name} IS NULL" for name in (entity.key, *entity.needs))

    flags = {
        "faulty_lines": IS_INVALID,
        **{f"skipped_for_{entity.name}": missing_id_sql(entity) for entity in ENTITIES},
    }
    lines_df = parse_lines(open_feed(spark, data_dir)).selectExpr(
        "sale_date",
        *(entity.key for entity in ENTITIES),
        *(f"{condition} AS {name}" for name, condition in flags.items()),
        f"{IS_LATE} AS late",
        f"{DELAY_DAYS} AS delay",
    )
    return lines_df.groupBy("sale_date").agg(
        count("*").alias("lines"),
        *(count_if(name).alias(name) for name in flags),
        *(count_distinct(entity.key).alias(f"{entity.name}s") for entity in ENTITIES),
        count_if("late").alias("late_lines"),
        F.max("delay").alias("max_delay"),
    )


def _read_dated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_without_pushdown(
        parse_lines(open_feed(spark, data_dir)), "sale_date IS NOT NULL"
    )


def _find_orphan_items(lines_df: DataFrame, tables: Snapshot) -> DataFrame:
    missing_sales_df = find_missing_sales(
        find_skipped_sales(lines_df, days_add_up=False), tables
    )
    return join_aggregate(
        loadable_by_day(lines_df, ITEM), missing_sales_df, SALE_DAY_KEY
    )


def check_orphan_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items whose parent sale would be skipped by that day's load and is not yet stored."""
    return _find_orphan_items(
        _read_dated_lines(spark, data_dir), open_tables(spark, data_dir)
    ).select(
        "sale_date",
        "item_id",
        "sale_id",
        "product_id",
        "line_no",
        "sale_line_no",
        "repairable",
    )


def dry_run_strict_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each day would pass a strict load on its own, with violation counts."""
    lines_df = _read_dated_lines(spark, data_dir)
    tables = open_tables(spark, data_dir)
    orphans_by_date = _find_orphan_items(lines_df, tables).groupBy("sale_date")
    customers_df = deduplicate_per_day(lines_df, CUSTOMER, ["email"])
    return (
        lines_df.groupBy("sale_date")
        .agg(count("*").alias("lines"), expr(f"count_if({IS_INVALID}) AS faulty_lines"))
        .join(
            orphans_by_date.agg(count("*").alias("orphan_items")), "sale_date", "left"
        )
        .join(
            email_clashes(customers_df, tables, per=["sale_date"]), "sale_date", "left"
        )
        .fillna(0)
        .selectExpr(
            "*",
            "if(faulty_lines + orphan_items + email_clashes = 0, 'OK', 'FAILED') AS verdict",
        )
    )


def check_unique_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers who would have duplicate emails after merging the entire feed."""
    incoming_df = get_latest_records(
        parse_valid_lines(open_feed(spark, data_dir)), CUSTOMER, ["email"]
    )
    stored_df = open_tables(spark, data_dir)["dim_customer"]
    merged_df = materialize(
        incoming_df.withColumn("in_feed", lit(True))
        .join(
            stored_df.selectExpr("customer_id", "email AS stored_email"),
            "customer_id",
            "full",
        )
        .withColumn("email", expr("if(in_feed, email, stored_email)"))
        .filter("email IS NOT NULL")
        .selectExpr(
            "customer_id", "email", "NOT email <=> stored_email AS is_new_holder"
        )
    )
    duplicate_emails_df = (
        merged_df.groupBy("email")
        .agg(count("*").alias("holders"))
        .filter("holders > 1")
    )
    return join_aggregate(merged_df, duplicate_emails_df, "email").select(
        "customer_id", "email", "holders", "is_new_holder"
    )


def resolve_lookup_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each line's lookup names to stored ids and flag whether all required ids were resolved.

    The country lookup is optional.
    """
    lines_df = parse_lines(open_feed(spark, data_dir))
    required_id_columns = [
        lookup.id for lookup in (*PRODUCT.lookups, CHANNEL, CAMPAIGN)
    ]
    is_resolved = " AND ".join(f"{name} IS NOT NULL" for name in required_id_columns)
    return with_lookup_ids(lines_df, open_tables(spark, data_dir), LOOKUPS).selectExpr(
        "line_no", COUNTRY.id, *required_id_columns, f"{is_resolved} AS resolved"
    )


def preview_dimension_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored values a merge would fill, erase or change per customer and product column."""
    lines_df = parse_valid_lines(open_feed(spark, data_dir))
    tables = open_tables(spark, data_dir)
    dimensions = (CUSTOMER, PRODUCT)
    change_types = ("unchanged", "filled", "erased", "changed")

    def change_type_sql(column: str) -> str:
        return f"""CASE
            WHEN old.{column} <=> new.{column} THEN 'unchanged'
            WHEN old.{column} IS NULL THEN 'filled'
            WHEN new.{column} IS NULL THEN 'erased'
            ELSE 'changed'
        END"""

    def classify_changes(entity: Entity) -> DataFrame:
        stored_df = read_in_feed_schema(tables, entity).alias("old")
        incoming_df = get_latest_records(lines_df, entity).alias("new")
        unpivot_expr = unpivot_sql(
            {name: change_type_sql(name) for name in entity.cells},
            "column_name",
            "effect",
        )
        return incoming_df.join(stored_df, entity.key).selectExpr(
            f"'{entity.name}' AS entity", unpivot_expr
        )

    counts_df = (
        union_all(map(classify_changes, dimensions))
        .groupBy("entity", "column_name")
        .agg(*(expr(f"count_if(effect = '{name}') AS {name}") for name in change_types))
    )
    expected_groups = [
        (entity.name, name) for entity in dimensions for name in entity.cells
    ]
    return fill_missing_groups(
        counts_df, ["entity", "column_name"], expected_groups, change_types
    )

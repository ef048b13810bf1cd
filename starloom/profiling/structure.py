"""Structural profiles for the normalised model: redundancy, keys, foreign keys and data loss."""

from collections.abc import Sequence
from functools import partial
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    struct,
)

from starloom.functions.amounts import safe_divide
from starloom.functions.compare import differing_columns
from starloom.model import (
    FEED_COLUMN_NAMES,
    CUSTOMER,
    ENTITIES,
    ID_COLUMN_NAMES,
    ITEM,
    PRODUCT,
    REFERENCES,
    SALE,
    TABLES,
    Entity,
)
from starloom.operators.frames import join_aggregate, fill_missing_groups, union_all
from starloom.operators.versions import group_entity_versions
from starloom.operators.winners import drop_null_ids, get_latest_records
from starloom.session import run_in_parallel
from starloom.sources.feed import (
    open_feed_with_scaled_partitions,
    open_feed,
    parse_valid_lines,
    open_repartitioned_feed,
    parse_lines,
)
from starloom.sources.scratch import materialize, materialize_measured
from starloom.sources.warehouse import open_tables

KEY_CANDIDATES = ("customer_id", "item_id", "product_id", "sale_date", "sale_id")
MAX_KEY_COLUMNS = 3
NEAR_KEY_PERCENT = 90


def profile_redundancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates and conflicting versions for each entity and for whole feed lines."""
    entity_specs = {entity.name: (entity.key, entity.cells) for entity in ENTITIES}
    entity_specs["line"] = ("item_id", FEED_COLUMN_NAMES[1:])
    # A scan cannot split a row group, however large, so repartition before exploding the lines.
    feed_df = open_feed_with_scaled_partitions(spark, data_dir).repartition(
        expr("line_no DIV 256")
    )
    profile_df = (
        group_entity_versions(parse_lines(feed_df), entity_specs)
        .groupBy("entity", "entity_id")
        .agg(F.sum("lines").alias("id_lines"), count("*").alias("id_versions"))
        .groupBy("entity")
        .agg(
            F.sum("id_lines").alias("lines"),
            count("*").alias("ids"),
            F.sum("id_versions").alias("versions"),
            expr("count_if(id_lines > 1) AS repeated_ids"),
            expr("count_if(id_versions > 1) AS conflicting_ids"),
            F.max("id_lines").alias("max_lines"),
        )
    )
    report_df = fill_missing_groups(
        profile_df, ["entity"], zip(entity_specs), profile_df.columns[1:]
    )
    return materialize(report_df, spark)


def candidate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which sets of up to three columns are keys, near keys and minimal on distinct lines."""
    column_sets = [
        s
        for n in range(1, MAX_KEY_COLUMNS + 1)
        for s in combinations(KEY_CANDIDATES, n)
    ]
    lines_df = parse_lines(open_repartitioned_feed(spark, data_dir))
    name_exprs = ", ".join(
        f"if(grouping({c}) = 0, '{c}', NULL)" for c in KEY_CANDIDATES
    )
    has_null = " OR ".join(
        f"(grouping({c}) = 0 AND {c} IS NULL)" for c in KEY_CANDIDATES
    )
    counts_df = (
        lines_df.select(*FEED_COLUMN_NAMES)
        .distinct()
        .groupingSets(column_sets, *KEY_CANDIDATES)
        .agg(
            expr(f"concat_ws(',', {name_exprs}) AS column_names"),
            expr(f"{has_null} AS has_null"),
            count("*").alias("copies"),
        )
        .groupBy("column_names")
        .agg(
            F.sum("copies").alias("total_rows"),
            expr("sum(if(has_null, copies, 0)) AS null_rows"),
            expr("count_if(NOT has_null) AS distinct_keys"),
        )
    )
    contains_near_key = """exists(near_keys, other ->
        size(other) < size(members) AND size(array_except(other, members)) = 0)"""
    return (
        fill_missing_groups(
            counts_df,
            ["column_names"],
            zip(map(",".join, column_sets)),
            counts_df.columns[1:],
        )
        .selectExpr(
            "*",
            "distinct_keys = total_rows AS is_key",
            f"distinct_keys * 100 >= total_rows * {NEAR_KEY_PERCENT} AS is_near_key",
            "split(column_names, ',') AS members",
        )
        .selectExpr(
            "*", "collect_list(if(is_near_key, members, NULL)) OVER () AS near_keys"
        )
        .selectExpr(
            "* EXCEPT (members, near_keys)",
            f"is_near_key AND NOT {contains_near_key} AS is_minimal",
        )
    )


def discover_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure inclusion dependencies between every id column and every key, regardless of name.

    Avoids a join per pair by using one shuffle to build a bitmask of the columns containing each id.
    """
    tables = open_tables(spark, data_dir)
    dfs_by_table = {table.name: tables[table.name] for table in TABLES}
    dfs_by_table["sales_feed"] = open_feed(spark, data_dir)
    child_columns = [
        (reference.child.name, reference.column) for reference in REFERENCES
    ]
    child_columns += [("sales_feed", name) for name in ID_COLUMN_NAMES]
    parent_columns = [(table.name, table.key) for table in TABLES]
    column_bits = {
        column: 1 << position
        for position, column in enumerate(child_columns + parent_columns)
    }

    def explode_columns_sql(columns: list[tuple[str, str]], role: str) -> str:
        entries = ", ".join(
            f"'{'.'.join(column)}', {column_bits[column]}" for column in columns
        )
        return f"explode(map({entries})) AS ({role}, {role}_bit)"

    def count_ids_sql(mask: str) -> str:
        return f"sum(if(places & ({mask}) = ({mask}), ids, 0))"

    tagged_id_dfs = (
        dfs_by_table[table].selectExpr(f"{column} AS id", f"{bit} AS bit")
        for (table, column), bit in column_bits.items()
    )
    mask_counts_df = (
        union_all(tagged_id_dfs)
        .filter("id IS NOT NULL")
        .groupBy("id")
        .agg(bit_or("bit").alias("places"))
        .groupBy("places")
        .agg(count("*").alias("ids"))
        .unionByName(spark.sql("SELECT 0 AS places, 0L AS ids"))
    )
    child_count_expr = count_ids_sql("child_bit")
    parent_count_expr = count_ids_sql("parent_bit")
    overlap_count_expr = count_ids_sql("child_bit | parent_bit")
    return (
        mask_counts_df.selectExpr("*", explode_columns_sql(child_columns, "child"))
        .selectExpr("*", explode_columns_sql(parent_columns, "parent"))
        .groupBy("child", "parent")
        .agg(
            expr(child_count_expr).alias("child_values"),
            expr(overlap_count_expr).alias("contained"),
            safe_divide(overlap_count_expr, child_count_expr).alias("containment"),
            safe_divide(overlap_count_expr, parent_count_expr).alias("coverage"),
        )
    )


def normalisation_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per column, the lines that change when normalised into entities and joined back.

    Each join shuffles only the columns needed for the subsequent comparison, never whole lines.
    """
    lines_df = drop_null_ids(
        parse_valid_lines(open_feed_with_scaled_partitions(spark, data_dir)),
        *ID_COLUMN_NAMES,
    )
    lines_df, metrics = materialize_measured(
        lines_df.select("line_no", *FEED_COLUMN_NAMES), count="count(*)"
    )
    columns = FEED_COLUMN_NAMES[1:]

    def materialize_latest(entity: Entity) -> DataFrame:
        return materialize(get_latest_records(lines_df, entity, entity.cells))

    customers_df, products_df, sales_df, items_df = run_in_parallel(
        spark, [partial(materialize_latest, e) for e in ENTITIES]
    )
    fact_columns = (*ITEM.cells, *SALE.cells)
    facts_df = lines_df.select("item_id", struct(*fact_columns).alias("own"))
    facts_df = facts_df.join(items_df, "item_id").join(sales_df, "sale_id")
    fact_mismatches_df = materialize(
        _find_reconstruction_mismatches(
            facts_df, fact_columns, CUSTOMER.key, PRODUCT.key
        )
    )

    def find_dimension_mismatches(entity: Entity, dimension_df: DataFrame) -> DataFrame:
        """Compare each line with its customer or product, using the new id if its id changed."""
        key_mismatches_df = fact_mismatches_df.filter(col("column_name") == entity.key)
        key_mapping_df = key_mismatches_df.selectExpr(
            "item_id", f"{entity.key} AS moved_to"
        ).distinct()
        original_df = lines_df.select(
            "item_id", entity.key, struct(*entity.cells).alias("own")
        )
        remapped_df = join_aggregate(original_df, key_mapping_df, "item_id", "left")
        remapped_df = remapped_df.withColumn(
            entity.key, coalesce("moved_to", entity.key)
        )
        return _find_reconstruction_mismatches(
            remapped_df.join(dimension_df, entity.key), entity.cells
        )

    mismatch_counts_df = (
        fact_mismatches_df.select("item_id", "column_name")
        .union(find_dimension_mismatches(CUSTOMER, customers_df))
        .union(find_dimension_mismatches(PRODUCT, products_df))
        .groupBy("column_name")
        .agg(
            count("*").alias("differing_lines"),
            count_distinct("item_id").alias("differing_items"),
        )
    )
    count_columns = mismatch_counts_df.columns[1:]
    report_df = fill_missing_groups(
        mismatch_counts_df, ["column_name"], zip(columns), count_columns
    )
    report_df = report_df.selectExpr(
        "column_name", f"{metrics['count']}L AS lines", *count_columns
    )
    return materialize(report_df, spark)


def _find_reconstruction_mismatches(
    df: DataFrame, columns: Sequence[str], *passthrough_columns: str
) -> DataFrame:
    """Return one row per line and ``column_name`` that differs from the original value in ``own``."""
    return (
        df.withColumn("rebuilt", struct(*columns))
        .withColumn("differing", expr(differing_columns("own", "rebuilt", columns)))
        .selectExpr(
            "item_id",
            *passthrough_columns,
            "explode(split(nullif(differing, ''), ',')) AS column_name",
        )
    )

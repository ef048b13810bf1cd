"""Repair invalid lines with values from other lines or the warehouse, then load them."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit

from starloom.functions import amounts
from starloom.model import ITEM, PRODUCT, REQUIRED_FEED_COLUMNS, SALE, Entity
from starloom.operators.quarantine import QUARANTINE
from starloom.operators.upsert import keyed, matching
from starloom.operators.winners import (
    deduplicate_per_day,
    drop_null_ids,
    get_latest_records,
)
from starloom.plans.load import ErrorMode, LoadReport, load_lines
from starloom.quality.repairs import get_repairable_cells, get_valid_stored_values
from starloom.reports.revenue import with_daily_sales
from starloom.session import run_in_parallel
from starloom.sources.feed import (
    is_refused,
    open_feed,
    parse_lines,
    typed_value_sql,
    with_provenance,
    clear_raw_for_valid_lines,
)
from starloom.sources.scratch import materialize, materialize_partitions, scratch_scope
from starloom.sources.warehouse import Snapshot, Warehouse

REPAIRED_CELLS = "mended_cells"
_DONOR_ENTITIES = (PRODUCT, SALE, ITEM)


def load_with_repairs(warehouse: Warehouse, lines: DataFrame) -> LoadReport:
    """Load the dated lines, first repairing those whose invalid cells can all be imputed.

    Each value comes from an originally valid donor line with the same product, sale or item: the
    deduplicated record for the same day, or else for the latest day. The stored value is the final
    fallback. Repairs are logged in ``mended_cells``; the remaining invalid lines are quarantined.
    """
    with scratch_scope():
        lines = clear_raw_for_valid_lines(with_provenance(lines))
        valid_lines, invalid_lines = materialize_partitions(
            lines, "status", ("sound", "faulty")
        ).values()
        candidates = _with_repair_candidates(
            invalid_lines, valid_lines, warehouse.create_tables()
        )
        repairable = candidates.filter("mendable")
        repaired_columns = {
            cell.name: expr(
                f"if({is_refused(cell)}, {cell.name}_offer.value, {cell.name})"
            )
            for cell in REQUIRED_FEED_COLUMNS
        }
        loadable = valid_lines.union(
            repairable.withColumns(repaired_columns).select(valid_lines.columns)
        )
        unrepairable = candidates.filter("NOT mendable").select(
            *valid_lines.columns, lit("faulty")
        )
        batch = loadable.withColumn("status", lit("sound")).union(unrepairable)
        logs = {REPAIRED_CELLS: _build_repair_log(repairable)}
        return load_lines(warehouse, batch, ErrorMode.QUARANTINE, logs=logs)


def _with_repair_candidates(
    invalid_lines: DataFrame, valid_lines: DataFrame, tables: Snapshot
) -> DataFrame:
    """Add a candidate ``value`` and ``donor_line`` per cell, and a ``mendable`` flag per line."""

    def find_donors(entity: Entity) -> list[DataFrame]:
        key = entity.key
        cells = get_repairable_cells(entity)
        ids = keyed(drop_null_ids(invalid_lines, key).select(key).distinct(), [key])
        by_day = materialize(
            deduplicate_per_day(matching(valid_lines, ids), entity, ["line_no", *cells])
        )
        latest = get_latest_records(by_day, entity, ["line_no", *cells])
        stored = get_valid_stored_values(tables, entity, ids).join(
            by_day, key, "left_anti"
        )
        fallback = materialize(latest.unionByName(stored, allowMissingColumns=True))
        donor = f"struct(line_no, {', '.join(cells)})"
        return [
            by_day.selectExpr(key, "sale_date", f"{donor} AS {entity.name}_that_day"),
            fallback.selectExpr(key, f"{donor} AS {entity.name}_otherwise"),
        ]

    donors = run_in_parallel(
        tables.spark, [partial(find_donors, entity) for entity in _DONOR_ENTITIES]
    )
    rows, candidate_exprs = invalid_lines, []
    for entity, (same_day, fallback) in zip(_DONOR_ENTITIES, donors):
        rows = rows.join(same_day, [entity.key, "sale_date"], "left")
        rows = rows.join(fallback, entity.key, "left")
        donor = f"coalesce({entity.name}_that_day, {entity.name}_otherwise)"
        candidate_exprs += [
            f"struct({donor}.{name} AS value, {donor}.line_no AS donor_line) AS {name}_offer"
            for name in get_repairable_cells(entity)
        ]
    unrepairable_sql = " OR ".join(
        f"{is_refused(c)} AND {c.name}_offer.value IS NULL"
        for c in REQUIRED_FEED_COLUMNS
    )
    candidates = materialize(rows.selectExpr(*invalid_lines.columns, *candidate_exprs))
    return candidates.withColumn(
        "mendable", expr(f"unreadable_ids IS NULL AND NOT ({unrepairable_sql})")
    )


def _build_repair_log(repairable: DataFrame) -> DataFrame:
    line_columns = ("line_no", "sale_date", "source_file")
    entries = (
        f"""struct('{c.name}' AS column_name, raw.{c.name} AS raw_value, {is_refused(c)} AS refused,
            string({c.name}_offer.value) AS new_value, {c.name}_offer.donor_line AS donor_line)"""
        for c in REQUIRED_FEED_COLUMNS
    )
    return (
        repairable.selectExpr(*line_columns, f"array({', '.join(entries)}) AS entries")
        .selectExpr(*line_columns, "inline(entries)")
        .filter("refused")
        .selectExpr(
            "* EXCEPT (refused)", "if(donor_line IS NULL, 'warehouse', 'feed') AS donor"
        )
    )


def replay_quarantined_lines(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return repair counts and post-load sales metrics for each day with invalid lines."""
    fork = Warehouse(spark, data_dir).fork(target)
    load_with_repairs(fork, parse_lines(open_feed(spark, data_dir)))
    tables = fork.current()
    outcomes = spark.sql("SELECT date(NULL) AS sale_date, true AS mended LIMIT 0")
    if REPAIRED_CELLS in tables:
        repaired_lines = (
            tables[REPAIRED_CELLS].select("line_no", "sale_date").distinct()
        )
        outcomes = outcomes.union(repaired_lines.selectExpr("sale_date", "true"))
    if QUARANTINE in tables:
        outcomes = outcomes.union(
            tables[QUARANTINE].selectExpr(typed_value_sql("sale_date"), "false")
        )
    daily_counts = outcomes.groupBy("sale_date").agg(
        expr("count_if(mended) AS mended_lines"),
        expr("count_if(NOT mended) AS unmended_lines"),
    )
    item_totals = (
        tables["fact_sale_item"]
        .join(
            tables["fact_sale"].join(daily_counts, "sale_date", "left_semi"), "sale_id"
        )
        .join(tables["dim_product"], "product_id", "left")
        .groupBy("sale_date")
        .agg(
            count("*").alias("items"),
            amounts.sum_exact(amounts.net_amount()).alias("net"),
        )
    )
    return (
        with_daily_sales(daily_counts, tables)
        .join(item_totals, "sale_date", "left")
        .fillna(0)
    )

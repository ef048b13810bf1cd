"""Dry runs that execute a real load on a fork of the warehouse and report the result.

The tables and the feed in ``data_dir`` are not modified. All results are read back from the
versions published to the fork.
"""

import uuid
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, count_if, expr, lit, to_date

from starloom.functions.amounts import sum_cents, sum_exact
from starloom.model import ENTITIES, STAR_VIEW
from starloom.operators.changes import TABLE_KEYS, summarize_table_changes
from starloom.operators.frames import create_labels_df, union_all
from starloom.operators.quarantine import QUARANTINE
from starloom.operators.star import create_star_view, build_star_for_day
from starloom.period import Period, parse_run_date
from starloom.plans import ingest
from starloom.plans.load import ErrorMode, load_lines
from starloom.plans.star_table import STAR_CHANGES, refresh_star
from starloom.reports.revenue import summarize_by_day_and_channel, with_daily_sales
from starloom.session import with_scaled_partitions
from starloom.sources.catalog import DEFAULT_SCHEMA
from starloom.sources.feed import feed_path, open_feed, typed_value_sql
from starloom.sources.scratch import materialize, create_scratch_folder
from starloom.sources.source import FeedSource
from starloom.sources.warehouse import Snapshot, Warehouse

LOADED_ITEM_COLUMNS = (
    *(
        "item_id",
        "sale_id",
        "sale_date",
        "total_amount",
        "quantity",
        "discount_percent",
    ),
    *(
        "item_total AS net",
        "customer_id",
        "email",
        "signup_date",
        "country_name",
        "product_id",
    ),
    *(
        "product_name",
        "category_name",
        "brand_name",
        "color_name",
        "size_label",
        "cost_price",
    ),
    *("original_price", "channel_name", "campaign_name"),
)


def _get_feed_source(data_dir: str) -> FeedSource:
    return FeedSource(feed_path(data_dir), "parquet")


def _load_day(fork: Warehouse, data_dir: str, run_date: str) -> Snapshot:
    ingest.load_day(
        fork.spark, run_date, _get_feed_source(data_dir), fork, ErrorMode.QUARANTINE
    )
    return fork.current()


def ingest_day(
    spark: SparkSession,
    data_dir: str,
    run_date: str = "20250616",
    export: str | None = None,
) -> DataFrame:
    """Load one day in strict mode and return its star rows with the load's ``outcome``.

    Reads the CSV files at ``export`` if given, otherwise the stored feed.
    """
    source = FeedSource(export, "csv") if export else _get_feed_source(data_dir)
    fork = Warehouse(spark, data_dir).fork()
    report = ingest.run_scheduled(spark, run_date, source, fork)
    rows = build_star_for_day(fork.current(), parse_run_date(run_date))
    return rows.selectExpr(*LOADED_ITEM_COLUMNS).withColumn(
        "outcome", lit(report.outcome)
    )


def ingest_scheduled_days(
    spark: SparkSession,
    data_dir: str,
    first_date: str = "20250616",
    last_date: str = "20250619",
) -> DataFrame:
    """Return the outcome of each scheduled run in a period and the warehouse totals after it."""
    fork = Warehouse(spark, data_dir).fork()
    runs_by_version = defaultdict(list)
    for run_date in Period.parse(first_date, last_date).run_dates():
        report = ingest.run_scheduled(spark, run_date, _get_feed_source(data_dir), fork)
        runs_by_version[fork.latest_version()].append((run_date, report.outcome))
    return union_all(
        _with_table_totals(
            create_labels_df(spark, ["run_date", "outcome"], runs), fork.at(version)
        )
        for version, runs in runs_by_version.items()
    ).withColumn("run_date", to_date("run_date", "yyyyMMdd"))


def _with_table_totals(runs: DataFrame, tables: Snapshot) -> DataFrame:
    tables_by_metric = {
        "campaigns": "dim_campaign",
        "customers": "dim_customer",
        "products": "dim_product",
        "sales": "fact_sale",
        "items": "fact_sale_item",
    }
    row_counts = {
        name: tables[table].agg(count("*")).scalar()
        for name, table in tables_by_metric.items()
    }
    revenue = tables["fact_sale"].agg(sum_cents("total_amount")).scalar()
    return runs.withColumns({**row_counts, "total_amount": revenue})


def warehouse_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load into a new warehouse and return its star rows."""
    warehouse = Warehouse(spark, create_scratch_folder(spark, "warehouse"))
    ingest.run_full_load(spark, _get_feed_source(data_dir), warehouse)
    return create_star_view(warehouse.current()).selectExpr(*LOADED_ITEM_COLUMNS)


def ingest_day_quarantine(
    spark: SparkSession, data_dir: str, run_date: str = "20250617"
) -> DataFrame:
    """Load one day in quarantine mode and return insert and update counts per table."""
    fork = Warehouse(spark, data_dir).fork()
    before = fork.current()
    after = _load_day(fork, data_dir, run_date)
    return summarize_table_changes(
        before, after, {**TABLE_KEYS, QUARANTINE: "line_no"}
    ).drop("deleted")


def backfill_date_range(
    spark: SparkSession,
    data_dir: str,
    first_date: str = "20250613",
    last_date: str = "20250731",
) -> DataFrame:
    """Backfill a date range in one load and summarize the star by day and channel."""
    fork = Warehouse(spark, data_dir).fork()
    ingest.load_range(spark, first_date, last_date, _get_feed_source(data_dir), fork)
    return summarize_by_day_and_channel(fork.current())


def reload_day_idempotent(
    spark: SparkSession, data_dir: str, run_date: str = "20250616"
) -> DataFrame:
    """Load the same day twice and count the rows each run adds and removes per table."""
    fork = Warehouse(spark, data_dir).fork()
    runs = []
    for run_no in (1, 2):
        before = fork.current()
        after = _load_day(fork, data_dir, run_date)
        runs.append(
            summarize_table_changes(before, after).withColumn("run_no", lit(run_no))
        )
    return union_all(runs).selectExpr(
        "run_no",
        "table_name",
        "inserted + updated AS rows_added",
        "deleted + updated AS rows_removed",
        "rows_after",
    )


class _SimulatedOutageError(RuntimeError):
    """Simulates a job or storage failure during a recovery drill."""


class _FailBeforeFacts(Warehouse):
    """Fails on the first fact table write or, on a day without facts, just before publishing."""

    def record(self, *version) -> Snapshot:
        raise _SimulatedOutageError("publishing")

    def write_rows(self, name: str, rows: DataFrame) -> str:
        if any(entity.is_fact and entity.table.name == name for entity in ENTITIES):
            raise _SimulatedOutageError(name)
        return super().write_rows(name, rows)


def _run_interrupted_load(fork: Warehouse, data_dir: str, run_date: str) -> None:
    """Run a load with a failure injected partway. Only a day without lines may finish normally."""
    failing_warehouse = _FailBeforeFacts(fork.spark, fork.root)
    source = _get_feed_source(data_dir)
    try:
        report = ingest.load_day(
            fork.spark, run_date, source, failing_warehouse, ErrorMode.QUARANTINE
        )
    except _SimulatedOutageError:
        return
    if report.lines:
        raise RuntimeError(f"The drill could not interrupt the load of {run_date}.")


def ingest_restart_after_stop(
    spark: SparkSession, data_dir: str, run_date: str = "20250616"
) -> DataFrame:
    """Report the visible table state after a load fails before writing facts, and after a rerun."""
    fork = Warehouse(spark, data_dir).fork()
    baseline = fork.current()
    _run_interrupted_load(fork, data_dir, run_date)
    stages = {"stopped": fork.current(), "resumed": _load_day(fork, data_dir, run_date)}
    return union_all(
        summarize_table_changes(baseline, snapshot).withColumn("stage", lit(stage))
        for stage, snapshot in stages.items()
    ).selectExpr(
        "stage",
        "table_name",
        "rows_after AS row_count",
        "inserted + updated AS changed_rows",
    )


def reload_late_days(
    spark: SparkSession,
    data_dir: str,
    first_date: str = "20250701",
    last_date: str = "20250707",
) -> DataFrame:
    """Return the days reloaded for a period's late arrivals, with their sales before and after."""
    fork = Warehouse(spark, data_dir).fork()
    before = fork.current()
    days = ingest.load_late_arrivals(
        spark, first_date, last_date, _get_feed_source(data_dir), fork
    )
    for stage, tables in (("before", before), ("after", fork.current())):
        sales = tables["fact_sale"].groupBy("sale_date")
        totals = sales.agg(
            count("*").alias(f"sales_{stage}"),
            sum_cents("total_amount").alias(f"total_{stage}"),
        )
        days = days.join(totals, "sale_date", "left")
    return days.fillna(0).select(
        *("sale_date", "late_lines", "lines"),
        *("sales_before", "sales_after", "total_before", "total_after"),
    )


def refresh_star_table(
    spark: SparkSession, data_dir: str, run_date: str = "20250616"
) -> DataFrame:
    """Return the change set of the materialized star table after loading one day."""
    fork = Warehouse(spark, data_dir).fork()
    refresh_star(fork)
    _load_day(fork, data_dir, run_date)
    return refresh_star(fork)[STAR_CHANGES].selectExpr(
        "item_id",
        "change",
        "before.sale_date AS sale_date_before",
        "after.sale_date AS sale_date_after",
        "before.item_total AS net_before",
        "after.item_total AS net_after",
    )


def recover_undated_lines(
    spark: SparkSession,
    data_dir: str,
    date_formats: str = "yyyy/MM/dd,dd/MM/yyyy,yyyyMMdd",
) -> DataFrame:
    """Load with fallback date formats and return recovered line counts and sales per day."""
    fork = Warehouse(spark, data_dir).fork()
    source = FeedSource(feed_path(data_dir), "parquet", tuple(date_formats.split(",")))
    load_lines(fork, source.lines(spark), ErrorMode.QUARANTINE)

    def count_recovered(name: str) -> Column:
        return count_if(
            expr(typed_value_sql(name)).isNull() & source.date(name).isNotNull()
        )

    daily_counts = (
        open_feed(spark, data_dir)
        .groupBy(source.date("sale_date").alias("day"))
        .agg(count("*"), count_recovered("sale_date"), count_recovered("signup_date"))
        .toDF("sale_date", "lines", "recovered_lines", "recovered_signups")
    )
    return with_daily_sales(daily_counts, fork.current())


def serve_star_schema(
    spark: SparkSession,
    data_dir: str,
    run_date: str = "20250616",
    schema: str = DEFAULT_SCHEMA,
) -> DataFrame:
    """Summarize the shared star view by country and category, before and after a load.

    The view is queried from a separate session. If the schema already exists, it is left untouched
    and a new one is created with a random suffix.
    """
    if spark.catalog.databaseExists(schema):
        schema = f"{schema}_{uuid.uuid4().hex[:8]}"
    fork = Warehouse(spark, data_dir).fork()
    reader_session = with_scaled_partitions(spark, fork.current().paths)
    fork.share(schema)

    def summarize_star(stage: str) -> DataFrame:
        summary = (
            reader_session.table(f"{schema}.{STAR_VIEW}")
            .groupBy(lit(stage).alias("stage"), "country_name", "category_name")
            .agg(
                count("*").alias("items"),
                count_distinct("sale_id").alias("sales"),
                count_distinct("customer_id").alias("customers"),
                sum_exact("item_total").alias("net"),
            )
        )
        return materialize(summary, spark)

    before = summarize_star("before")
    _load_day(fork, data_dir, run_date)
    return before.union(summarize_star("after"))

"""Tests for the query plan properties that determine scalability on a cluster."""

import re
from datetime import date

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, count, expr, sha2, spark_partition_id

from starloom.model import PRODUCT
from starloom.operators import upsert
from starloom.operators.frames import join_aggregate
from starloom.operators.integrity import email_clashes
from starloom.operators.ordering import SLICE_COLUMN, assign_range_slices
from starloom.operators.star import build_star, build_star_for_day
from starloom.operators.upsert import keyed, matching, prune_by_key_range
from starloom.operators.winners import get_latest_records
from starloom.period import Period
from starloom.plans import ingest
from starloom.plans.load import load_lines
from starloom.profiling.columns import profile_correlations
from starloom.profiling.dependencies import discover_dependencies
from starloom.sources.feed import (
    feed_path,
    build_sentinel_schema,
    open_feed,
    parse_valid_lines,
    parse_lines,
    fail_on_missing_columns,
    clear_raw_for_valid_lines,
)
from starloom.sources.scratch import materialize
from starloom.sources.source import FeedSource
from starloom.sources.warehouse import Warehouse, open_tables
from starloom.streaming.replay import replay
from tests.support import make_line, rows_of, write_test_dataset

JIT_METHOD_SIZE_LIMIT = 8_000


@pytest.fixture
def plan_of(capsys, settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(df, mode: str = "simple") -> str:
        df.explain(mode=mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def hot_rows(spark, settings):
    """Return a DataFrame where half the rows share one key, and lower AQE thresholds to match."""
    settings(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        }
    )
    return spark.range(0, 100_000, 1, 8).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "id"
    )


def test_star_join_respects_auto_broadcast_threshold(spark, shop, settings, plan_of):
    assert (
        plan_of(build_star(open_tables(spark, shop))).count("BroadcastHashJoin") == 10
    )
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = plan_of(build_star(open_tables(spark, shop)))
    assert plan.count("SortMergeJoin") == 10 and "Broadcast" not in plan


def test_daily_star_join_pushes_filters_to_both_fact_scans(spark, shop, plan_of):
    plan = plan_of(build_star_for_day(open_tables(spark, shop), date(2025, 6, 2)))
    pushed_filters = dict(
        re.findall(r"(fact_\w+)\.parquet.*PushedFilters: \[(.*?)\]", plan)
    )
    assert "EqualTo(sale_date,2025-06-02)" in pushed_filters["fact_sale"]
    assert "GreaterThanOrEqual(sale_id" in pushed_filters["fact_sale_item"]


def test_batch_key_range_is_pushed_down(spark, shop, plan_of):
    batch = keyed(spark.range(5, 9).toDF("item_id"), ["item_id"])
    plan = plan_of(matching(open_tables(spark, shop)["fact_sale_item"], batch))
    assert "GreaterThanOrEqual(item_id,5), LessThanOrEqual(item_id,8)" in plan


def test_outlier_key_does_not_cause_full_table_shuffle(spark, monkeypatch):
    monkeypatch.setattr(upsert, "STRETCHES", 100)
    existing_df = spark.range(-5_000, 5_000)
    batch = keyed(existing_df.where("id = -4321 OR id >= 4800"), ["id"])
    assert prune_by_key_range(existing_df, batch).count() < 500
    assert rows_of(matching(existing_df, batch)) == rows_of(batch.keys)


def test_sale_date_filter_is_pushed_down(spark, shop, plan_of):
    lines_df = FeedSource(feed_path(shop), "parquet").lines(
        spark, Period.parse("20250616")
    )
    assert "StringContains(sale_date,2025-06-16)" in plan_of(lines_df)


def test_late_arrival_load_pushes_down_received_at_range(
    spark, tmp_path, monkeypatch, plan_of
):
    plans = []
    monkeypatch.setattr(
        ingest, "materialize", lambda df: plans.append(plan_of(df)) or materialize(df)
    )
    data_dir = write_test_dataset(tmp_path, [make_line(2, 2)])
    source = FeedSource(feed_path(data_dir), "parquet")
    ingest.load_late_arrivals(spark, "20250701", "20250707", source, data_dir)
    pushed_filters = re.search(r"PushedFilters: \[(.*?)\]", plans[0])[1]
    assert "GreaterThanOrEqual(received_at,2025-07-01" in pushed_filters
    assert "LessThan(received_at,2025-07-08" in pushed_filters


def test_duplicate_email_check_aggregates_only_batch_emails(spark, shop, plan_of):
    batch_df = materialize(
        spark.sql("SELECT 1L AS customer_id, 'a@shop.example' AS email")
    )
    plan = plan_of(email_clashes(batch_df, open_tables(spark, shop)))
    assert re.search(
        r"partial_count\(1\)\]\)\n.*BroadcastHashJoin \[email.*LeftSemi", plan
    )


def test_dependency_discovery_uses_no_python_udfs(spark, awkward_shop, plan_of):
    assert not re.search(
        "Python|Arrow|Pandas", plan_of(discover_dependencies(spark, awkward_shop))
    )


def test_correlations_broadcast_only_small_rank_tables(spark, shop, settings, plan_of):
    settings({"spark.sql.autoBroadcastJoinThreshold": "4k"})
    plan = plan_of(profile_correlations(spark, shop))
    assert plan.count("BroadcastHashJoin") >= 2 and "SortMergeJoin" in plan


def test_parsing_codegen_stays_under_jit_limit(spark, shop, plan_of):
    feed_df = open_feed(spark, shop)
    for lines_df in (
        clear_raw_for_valid_lines(parse_lines(feed_df)),
        parse_valid_lines(feed_df).select("line_no"),
    ):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", plan_of(lines_df, "codegen")
        )
        assert max(map(int, method_sizes)) < JIT_METHOD_SIZE_LIMIT


def test_streaming_column_check_keeps_codegen_under_jit_limit(spark, tmp_path, plan_of):
    path = feed_path(write_test_dataset(tmp_path, [make_line(2, 2)]))
    feed_df = fail_on_missing_columns(
        spark.read.schema(build_sentinel_schema()).parquet(path)
    )
    for lines_df in (
        clear_raw_for_valid_lines(parse_lines(feed_df)),
        parse_valid_lines(feed_df).select("line_no"),
    ):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", plan_of(lines_df, "codegen")
        )
        assert max(map(int, method_sizes)) < JIT_METHOD_SIZE_LIMIT
        assert rows_of(lines_df, "line_no") == [(1,)]


def test_single_row_group_feed_is_streamed_by_multiple_tasks(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": "4m"})
    template_df = open_feed(
        spark, write_test_dataset(tmp_path / "small", [make_line(2, 2)])
    ).drop("line_no")
    # Use synthetic product names that are long and incompressible.
    product_name = concat(
        *(sha2(expr(f"string(line_no * 4 + {n})"), 512) for n in range(4))
    )
    feed_df = (
        spark.range(40_000)
        .toDF("line_no")
        .crossJoin(template_df)
        .withColumn("product_name", product_name)
    )
    feed_df.coalesce(1).write.parquet(feed_path(f"{tmp_path}/large"))

    def record_partition_ids(stream):
        lines_df = stream.raw().select("line_no", spark_partition_id().alias("task"))
        return stream.start(
            "tasks", lines_df, lambda txn, batch_df: txn.append("tasks", batch_df)
        )

    tasks_df = replay(
        spark, f"{tmp_path}/large", record_partition_ids, deliveries=1
    ).current()["tasks"]
    assert rows_of(tasks_df, "count(*)", "count(DISTINCT line_no)") == [
        (40_000, 40_000)
    ]
    assert tasks_df.groupBy("task").count().agg(F.max("count")).first()[0] < 20_000


def test_get_latest_records_prunes_columns_and_aggregates_before_shuffle(
    spark, shop, plan_of
):
    plan = plan_of(
        get_latest_records(parse_valid_lines(open_feed(spark, shop)), PRODUCT)
    )
    assert (
        plan.count("Exchange") == 1 and "partial_max_by" in plan and "email" not in plan
    )


def test_join_aggregate_uses_skew_join_for_hot_key(hot_rows, plan_of):
    joined_df = join_aggregate(hot_rows, hot_rows.groupBy("key").count(), "key")
    totals_df = joined_df.agg(count("*"), F.max("count"), F.max("id"))
    assert rows_of(totals_df) == [(100_000, 50_000, 99_999)]
    assert "skew=true" in plan_of(totals_df)


def test_skewed_group_is_range_partitioned_evenly(hot_rows):
    slice_sizes_df = (
        assign_range_slices(hot_rows, ["key", "id"]).groupBy(SLICE_COLUMN).count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 6_000


def test_task_retries_do_not_duplicate_load_counts_or_rows(spark, tmp_path):
    def yield_then_fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is gone")

    data_dir = write_test_dataset(tmp_path, [make_line(2, 2), make_line(3, 2)])
    feed_df = open_feed(spark, data_dir)
    warehouse = Warehouse(spark, data_dir)
    lines_df = parse_lines(
        feed_df.mapInArrow(yield_then_fail_first_attempt, feed_df.schema)
    )
    assert load_lines(warehouse, lines_df).outcome == "OK:2"
    assert rows_of(warehouse.current()["fact_sale_item"], "item_id") == [
        (1,),
        (2,),
        (3,),
    ]

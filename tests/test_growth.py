"""Tests for shuffle and partitioning behaviour when tables are too large to broadcast."""

import re
from functools import partial

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import length

from starloom.operators import majorities
from starloom.operators.star import build_star
from starloom.plans.ingest import load_day
from starloom.plans.intake import DELIVERED_LINES, ingest_delivery
from starloom.plans.rehearsals import serve_star_schema
from starloom.plans.star_table import STAR_CHANGES, STAR_TABLE, refresh_star
from starloom.profiling.dependencies import discover_dependencies
from starloom.profiling.structure import normalisation_loss, profile_redundancy
from starloom.quality.stored_checks import star_excluded_rows
from starloom.reports.revenue import rollup_daily_channel
from starloom.sources import feed_csv
from starloom.sources.feed import feed_path, open_feed
from starloom.sources.scratch import materialize
from starloom.sources.source import FeedSource
from starloom.sources.warehouse import Warehouse, open_tables
from tests.support import make_line, rows_of, write_csv, write_test_dataset


@pytest.fixture
def plans(settings, monkeypatch) -> list[str]:
    """Disable automatic broadcast joins and capture the physical plan of each Parquet write."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    captured_plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **options):
        df = writer._df
        explain = df.sparkSession._jvm.PythonSQLUtils.explainString
        captured_plans.append(explain(df._jdf.queryExecution(), "formatted"))
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return captured_plans


def get_shuffle_columns(*plans: str) -> list[set[str]]:
    """Return the input column names of each shuffle exchange."""
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", "\n".join(plans))
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


@pytest.mark.parametrize("in_turns", [False, True])
def test_refresh_does_not_shuffle_unchanged_rows(
    spark, tmp_path, monkeypatch, plans, in_turns
):
    if in_turns:
        monkeypatch.setattr("starloom.operators.positions.BLOCKS_PER_TURN", 1)
    monkeypatch.setattr("starloom.sources.warehouse.ROWS_PER_FILE", 5_000)
    items = [(n, 1, 1, 1, "0") for n in range(9_000)]
    changed_ids = [0, 63, 64, 4_095, 4_096, 4_999, 5_000, 8_999]
    data_dir = write_test_dataset(
        tmp_path, [make_line(n, 2) for n in changed_ids], fact_sale_item=items
    )
    warehouse = Warehouse(spark, data_dir).fork(f"{tmp_path}/a 50% fork")
    refresh_star(warehouse)
    load_day(spark, "20250616", FeedSource(feed_path(data_dir), "parquet"), warehouse)
    plans.clear()
    snapshot = refresh_star(warehouse)
    assert rows_of(snapshot[STAR_CHANGES], "item_id", "change") == [
        (n, "update") for n in changed_ids
    ]
    assert rows_of(snapshot[STAR_TABLE]) == rows_of(build_star(snapshot))
    assert not any("item_total" in columns for columns in get_shuffle_columns(*plans))
    [change_set_plan] = [
        plan for plan in plans if "FullOuter" in plan and "item_total" in plan
    ]
    assert "LeftSemi" not in change_set_plan


@pytest.fixture
def assert_tasks_multiply(spark, tmp_path, monkeypatch, plans):
    """Check that shuffle partitions scale with input size without changing the caller's config."""
    monkeypatch.setattr(
        "starloom.session.INPUT_BYTES_PER_PARTITION", 4_000, raising=False
    )

    def get_max_shuffle_partitions(job, num_rows: int) -> int:
        feed = [make_line(n, 1, sale_date="2025-06-02") for n in range(num_rows)]
        items = [(n, n, 1, 1, "0") for n in range(num_rows)]
        plans.clear()
        materialize(
            job(
                spark,
                write_test_dataset(
                    tmp_path / str(num_rows), feed, fact_sale_item=items
                ),
            )
        )
        return max(
            map(
                int,
                re.findall(r"hashpartitioning\(.*, (\d+)\), ENSURE", "".join(plans)),
            )
        )

    def assert_partitions_scale(job) -> None:
        original_conf = spark.conf.getAll
        assert get_max_shuffle_partitions(job, 8_000) >= 2 * get_max_shuffle_partitions(
            job, 2
        )
        assert spark.conf.getAll == original_conf

    return assert_partitions_scale


def test_excluded_rows_check_scales_partitions_with_table_size(assert_tasks_multiply):
    assert_tasks_multiply(star_excluded_rows)


@pytest.fixture
def texts_by_group(spark, monkeypatch):
    monkeypatch.setattr(majorities, "MANY_TEXTS", 1, raising=False)
    rows = [
        (1, "a"),
        (1, "b"),
        (1, "a"),
        (2, None),
        (2, None),
        (2, ""),
        (3, "c"),
        (None, "c"),
    ]
    return spark.createDataFrame(rows, "id int, note string")


def test_majorities_avoid_string_shuffles_and_aggregate_small_groups_directly(
    texts_by_group, plans
):
    result_df = materialize(majorities.majority_lines(texts_by_group, ["id"], ["note"]))
    assert rows_of(result_df) == [("id", "note", 5)]
    assert not any({"id", "note"} <= columns for columns in get_shuffle_columns(*plans))
    per_value_aggregates = re.findall(
        r"Keys .*value#.*\nFunctions .*partial_count", plans[-1]
    )
    assert len(per_value_aggregates) == 1


def test_majorities_are_exact_despite_hash_collisions(texts_by_group, monkeypatch):
    monkeypatch.setattr(majorities, "_hash", lambda name: length(name).cast("bigint"))
    result_df = majorities.majority_lines(texts_by_group, ["id"], ["note"])
    assert rows_of(result_df) == [("id", "note", 5)]


def test_dependency_discovery_scales_partitions_with_feed_size(
    assert_tasks_multiply, plans
):
    assert_tasks_multiply(discover_dependencies)
    assert not re.search("Python|Arrow|Pandas", "".join(plans))


def test_normalisation_loss_does_not_shuffle_full_rows(spark, tmp_path, plans):
    feed = [
        make_line(1, 1),
        make_line(2, 1, customer_id=2),
        make_line(1, 1, product_id=2, color="Blue"),
    ]
    report_df = materialize(
        normalisation_loss(spark, write_test_dataset(tmp_path, feed))
    )
    expected = [
        (name, 3, 1, 1) for name in ("color", "customer_id", "email", "product_id")
    ]
    assert rows_of(report_df.where("differing_lines > 0")) == expected
    assert not any(
        {"own", "email"} <= columns for columns in get_shuffle_columns(*plans)
    )


def test_detects_duplicate_export_without_shuffling_full_rows(spark, tmp_path, plans):
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    path = write_csv(
        tmp_path / "export.csv", [make_line(1, 1), make_line(1, 1), make_line(2, 1)]
    )
    assert [ingest_delivery(warehouse, "daily", path) for _ in range(2)] == [
        "landed",
        "already_landed",
    ]
    assert not any(
        {"identity", "email"} <= columns for columns in get_shuffle_columns(*plans)
    )
    write_csv(
        tmp_path / "export.csv",
        [*[make_line(1, 1)] * 3, make_line(2, 1), make_line(3, 1)],
    )
    assert ingest_delivery(warehouse, "daily", path) == "landed"
    assert rows_of(warehouse.current()[DELIVERED_LINES], "item_id") == list(
        zip([1, 1, 1, 2, 3])
    )


def test_export_file_count_scales_with_feed_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(feed_csv, "LINES_PER_FILE", 50, raising=False)
    feed_df = open_feed(
        spark, write_test_dataset(tmp_path, [make_line(n, 1) for n in range(1, 601)])
    )
    feed_csv.write_feed_csv(feed_df, f"{tmp_path}/export", files=2)
    assert (
        max(file.read_text().count("\n") for file in tmp_path.glob("export/*.csv"))
        < 100
    )
    round_trip_df = feed_csv.read_feed_csv(spark, f"{tmp_path}/export")
    assert rows_of(round_trip_df, "line_no", "item_id") == [
        (n, n) for n in range(1, 601)
    ]


def test_redundancy_profile_scales_partitions_with_feed_size(assert_tasks_multiply):
    assert_tasks_multiply(profile_redundancy)


def test_revenue_rollup_scales_partitions_with_table_size(assert_tasks_multiply):
    assert_tasks_multiply(rollup_daily_channel)


def test_serve_star_schema_scales_partitions_with_table_size(assert_tasks_multiply):
    assert_tasks_multiply(partial(serve_star_schema, schema="growing"))


def test_splits_large_files_regardless_of_file_count(
    spark, tmp_path, monkeypatch, plans
):
    monkeypatch.setattr(feed_csv, "HUGE_FILE_BYTES", 100)
    num_files = spark.sparkContext.defaultParallelism
    for n in range(1, num_files + 1):
        write_csv(tmp_path / f"{n:04}.csv", [make_line(n, 1, email="two\nlines")])
    actual = rows_of(
        feed_csv.read_feed_csv(spark, str(tmp_path)), "line_no", "item_id", "email"
    )
    assert actual == [(n, n, "two\nlines") for n in range(1, num_files + 1)]
    assert not any("Scan csv" in plan for plan in plans)


def test_star_join_does_not_shuffle_customer_columns_by_product(spark, tmp_path, plans):
    star_df = materialize(build_star(open_tables(spark, write_test_dataset(tmp_path))))
    assert rows_of(star_df, "item_id", "email", "brand_name") == [
        (1, "1@shop.example", "Norra")
    ]
    product_shuffles = re.findall(
        r"Input .*\nArguments: hashpartitioning\(product_id", plans[0]
    )
    assert len(product_shuffles) == 2 and "email" not in "".join(product_shuffles)

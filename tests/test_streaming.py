"""Test that streaming results do not depend on batching, restarts or replay. Data is synthetic."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from starloom.jobs import JOBS, STREAMS
from starloom.plain_sql import load_named_query
from starloom.session import run_in_parallel
from starloom.sources.warehouse import Warehouse
from starloom.streaming import ingest, monitors, sales
from starloom.streaming.checkpoints import Checkpoint, StreamMismatchError
from starloom.streaming.feed_stream import FeedStream
from tests.support import (
    assert_matches_sql,
    make_line,
    rows_of,
    write_feed,
    write_test_dataset,
)


class CrashOnPublishWarehouse(Warehouse):
    """Warehouse that simulates a crash just before or just after a batch is published."""

    def __init__(self, warehouse: Warehouse, publishes: bool):
        super().__init__(warehouse.spark, warehouse.root)
        self.publishes = publishes

    def record(self, *args):
        if self.publishes:
            super().record(*args)
        raise OSError("the job is gone")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, write_test_dataset(tmp_path / "shop"))


@pytest.fixture
def deliver(tmp_path, warehouse):
    """Return a helper that writes feed lines to the inbox and runs a stream to completion."""

    def run(
        start_job, first_line_no: int, *lines: dict, target: Warehouse = warehouse
    ) -> None:
        write_feed(
            tmp_path / "inbox" / f"{first_line_no}.parquet", list(lines), first_line_no
        )
        start_job(FeedStream(f"{tmp_path}/inbox", target)).awaitTermination()

    return run


@pytest.mark.parametrize("deliveries", [1, 4])
def test_batching_does_not_change_results(spark, awkward_shop, deliveries):
    def make_check(name: str):
        return lambda: assert_matches_sql(
            JOBS[name](spark, awkward_shop, deliveries),
            awkward_shop,
            load_named_query(name),
        )

    run_in_parallel(
        spark, [make_check(name) for name in JOBS if name.startswith("stream_")]
    )


@pytest.mark.parametrize("published", [False, True])
@pytest.mark.parametrize(
    ("start_job", "table", "measure", "expected"),
    [
        (monitors.start_customer_log, monitors.CUSTOMER_CHANGES, "count(*)", 3),
        (monitors.start_feed_health, monitors.FEED_HEALTH, "sum(lines)", 4 * 3),
    ],
)
def test_crash_recovery_processes_lines_exactly_once(
    warehouse, deliver, start_job, table, measure, expected, published
):
    lines = [make_line(2, 2, country="Borea"), make_line(3, 3, country="Côte")]
    with pytest.raises(StreamingQueryException, match="the job is gone"):
        deliver(
            start_job, 1, *lines, target=CrashOnPublishWarehouse(warehouse, published)
        )
    deliver(start_job, 3, make_line(4, 4))
    assert rows_of(warehouse.current()[table], measure) == [(expected,)]


def test_health_monitor_limits_state_store_count(spark, settings, deliver, tmp_path):
    settings({"spark.sql.shuffle.partitions": "500"})
    deliver(monitors.start_feed_health, 1, make_line(2, 2))
    state_dirs = (tmp_path / "shop" / "streams" / monitors.FEED_HEALTH).glob(
        "state/0/[0-9]*"
    )
    assert len(list(state_dirs)) == monitors.HEALTH_STATE_STORES
    assert spark.conf.get("spark.sql.shuffle.partitions") == "500"


def test_late_arriving_line_does_not_overwrite_newer_data(warehouse, deliver):
    deliver(
        ingest.start_ingest, 1, make_line(2, 2, original_price="12"), make_line(None, 2)
    )
    deliver(
        ingest.start_ingest,
        3,
        make_line(3, 2, sale_date="2025-06-10", original_price="11"),
    )
    tables = warehouse.current()
    assert rows_of(tables["dim_product"], "original_price") == [(12,)]
    assert rows_of(tables["fact_sale"].filter("sale_id = 2"), "sale_date") == [
        (date(2025, 6, 16),)
    ]
    assert rows_of(tables["fact_sale_item"], "item_id") == [(1,), (2,), (3,)]
    assert rows_of(tables["quarantine"], "line_no", "reasons.column_name") == [
        (2, ["item_id"])
    ]


def test_sale_date_change_removes_item_from_previous_date(warehouse, deliver):
    deliver(sales.start_channel_revenue, 1, make_line(2, 2, discount_percent="50%"))
    deliver(
        sales.start_channel_revenue,
        2,
        make_line(2, 2, sale_date="2025-06-17", quantity="3"),
    )
    revenue_df = warehouse.current()[sales.CHANNEL_REVENUE]
    assert rows_of(revenue_df) == [(date(2025, 6, 17), "Web", 1, 3, 0, 30, 30)]


def test_deduplication_keeps_lowest_line_number_regardless_of_arrival_order(
    warehouse, deliver
):
    deliver(sales.start_first_items, 8, make_line(2, 2, quantity="8"))
    deliver(sales.start_first_items, 5, make_line(2, 2, quantity="5"))
    assert rows_of(warehouse.current()[sales.FIRST_ITEMS], "line_no", "quantity") == [
        (5, 5)
    ]


@pytest.mark.parametrize("job", STREAMS)
def test_file_with_missing_columns_fails_stream(warehouse, tmp_path, job):
    write_feed(tmp_path / "inbox" / "1.parquet", [make_line(2, 2)])
    write_feed(
        tmp_path / "inbox" / "2.parquet",
        [make_line(3, 3)],
        2,
        ["email", "original_price"],
    )
    message = "2.parquet lacks the columns email, original_price"
    with pytest.raises(StreamingQueryException, match=message):
        STREAMS[job](FeedStream(f"{tmp_path}/inbox", warehouse)).awaitTermination()
    assert warehouse.versions() == []


@pytest.fixture
def lose_checkpoints(monkeypatch, tmp_path):
    return lambda: monkeypatch.setattr(
        Checkpoint, "folder", f"{tmp_path}/another checkpoint"
    )


@pytest.mark.parametrize(
    "start_job", [sales.start_first_items, monitors.start_price_check]
)
def test_rejects_restart_with_missing_checkpoint(deliver, lose_checkpoints, start_job):
    deliver(start_job, 1, make_line(2, 2))
    lose_checkpoints()
    with pytest.raises(
        StreamMismatchError, match="is not the checkpoint that made the results"
    ):
        deliver(start_job, 2, make_line(3, 3))


def test_rejects_checkpoint_from_another_query(warehouse, deliver, lose_checkpoints):
    deliver(sales.start_first_items, 1, make_line(2, 2))
    lose_checkpoints()
    deliver(sales.start_first_items, 2, make_line(3, 3), target=warehouse.fork())
    with pytest.raises(
        StreamMismatchError, match="is not the checkpoint that made the results"
    ):
        deliver(sales.start_first_items, 3, make_line(4, 4))


def test_restore_blocks_stream_until_checkpoint_matches(
    warehouse, deliver, lose_checkpoints
):
    for line_no in (1, 2):
        deliver(sales.start_first_items, line_no, make_line(line_no, 2))
    warehouse.restore(1)
    with pytest.raises(StreamMismatchError, match="lack batches 1 to 1"):
        deliver(sales.start_first_items, 3, make_line(3, 2))
    warehouse.restore(0)
    lose_checkpoints()
    deliver(sales.start_first_items, 4, make_line(4, 2))
    assert rows_of(warehouse.current()[sales.FIRST_ITEMS], "item_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]


@pytest.mark.parametrize(
    "start_job", [monitors.start_customer_log, sales.start_sale_completion]
)
def test_out_of_order_file_fails_order_dependent_streams(warehouse, deliver, start_job):
    deliver(start_job, 8, make_line(2, 2))
    with pytest.raises(StreamingQueryException, match="line 5 came after line 8"):
        deliver(start_job, 5, make_line(3, 2, country="Borea"))
    assert warehouse.versions() == [1]

"""Check that catalog views track the warehouse across sessions. All data is synthetic."""

import pytest

from starloom.operators.star import build_star
from starloom.plans.ingest import load_day
from starloom.sources.source import FeedSource
from starloom.sources.warehouse import Warehouse
from tests.support import make_line, rows_of, write_csv, write_test_dataset


def test_second_session_sees_each_new_version(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("starloom.operators.upsert.SMALL_TABLE_BYTES", 0)
    warehouse = Warehouse(spark, write_test_dataset(tmp_path / "my [1], shop"))
    other_session = spark.newSession()
    warehouse.share("retail")
    assert rows_of(other_session.table("retail.vw_sales_star"), "item_id") == [(1,)]

    lines = [make_line(2, 2, discount_percent="10%"), make_line(3, 2, quantity="0")]
    source = FeedSource(write_csv(tmp_path / "export.csv", lines))
    load_day(spark, "20250616", source, warehouse.root, "quarantine")
    view_df = other_session.table("retail.vw_sales_star")
    expected_df = build_star(warehouse.current())
    assert view_df.dtypes == expected_df.dtypes
    assert rows_of(view_df) == rows_of(expected_df) and view_df.count() == 2
    assert rows_of(other_session.table("retail.quarantine"), "item_id") == [(3,)]

    warehouse.restore(0)
    load_day(spark, "20250616", source, warehouse.fork(), "quarantine")
    assert rows_of(other_session.table("retail.fact_sale_item"), "item_id") == [(1,)]


def test_empty_tables_and_forks_can_be_shared(spark, tmp_path):
    Warehouse(spark, f"{tmp_path}/new").share("fresh")
    assert spark.table("fresh.vw_sales_star").count() == 0
    fork = Warehouse(spark, write_test_dataset(tmp_path / "a, b")).fork(
        f"{tmp_path}/fork"
    )
    transaction = fork.begin()
    transaction.append("fact_sale_item", transaction["fact_sale_item"])
    transaction.publish("doubled the items")
    fork.share("forked")
    assert spark.table("forked.vw_sales_star").count() == 2


def test_rejects_invalid_schema_name(spark, tmp_path):
    with pytest.raises(ValueError, match="no name for a schema"):
        Warehouse(spark, str(tmp_path)).share("a`b")

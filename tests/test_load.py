"""Tests for load results, rejection rules and atomicity, using synthetic data."""

import logging
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from starloom.model import CUSTOMER, ENTITIES, ITEM, LOOKUPS, PRODUCT, SALE, TABLES
from starloom.operators import ordering, upsert
from starloom.operators.lookups import read_in_feed_schema
from starloom.period import parse_run_date
from starloom.plans import ingest, merges, rehearsals
from starloom.plans.load import ErrorMode, LoadRefusedError
from starloom.sources.feed import FeedError, feed_path, open_feed, parse_valid_lines
from starloom.sources.source import FeedSource
from starloom.sources.warehouse import Warehouse
from tests.by_hand import ReferenceLoader
from tests.support import STORED_ROWS, contents, make_line, rows_of, write_test_dataset


def make_feed_source(data_dir: str) -> FeedSource:
    return FeedSource(feed_path(data_dir), "parquet")


@pytest.fixture
def shop_with(spark, tmp_path):
    def build_dataset(
        *feed_lines: dict, **tables: list[tuple]
    ) -> tuple[FeedSource, Warehouse]:
        data_dir = write_test_dataset(tmp_path, list(feed_lines), **tables)
        return make_feed_source(data_dir), Warehouse(spark, data_dir)

    return build_dataset


class FlakyWarehouse(Warehouse):
    """Warehouse whose fact_sale writes fail with a storage error a given number of times."""

    def __init__(self, warehouse: Warehouse, failures: int):
        super().__init__(warehouse.spark, warehouse.root)
        self.failures = failures

    def write_rows(self, table_name, df):
        if table_name == "fact_sale" and self.failures:
            self.failures -= 1
            raise OSError("storage is gone")
        return super().write_rows(table_name, df)


def test_deduplication_keeps_first_line_for_facts_and_last_for_dimensions(
    spark, shop_with
):
    source, warehouse = shop_with(
        make_line(1, 1, quantity="2", total_amount="20"),
        make_line(
            1,
            1,
            quantity="9",
            total_amount="90",
            gender=None,
            brand=" Vinter ",
            cost_price="",
        ),
        make_line(2, 1, product_id=None, gender=None),
        make_line(3, 3, sale_date="2025-06-17"),
    )
    assert ingest.load_day(spark, "20250616", source, warehouse).outcome == "OK:3"
    tables = contents(warehouse.current())
    assert tables["fact_sale"] == [(1, date(2025, 6, 16), 20, 1, 9)]
    assert tables["fact_sale_item"] == [(1, 1, 1, 2, 0)]
    assert tables["dim_brand"] == [(7, "Norra"), (8, "Vinter")]
    assert tables["dim_product"] == [(1, "Linen Tee", 2, 8, 3, 5, 0, 10)]
    assert rows_of(warehouse.current()["dim_customer"], "gender") == [(None,)]


@pytest.mark.parametrize(
    ("problem", "lines"),
    [
        ("bad lines", [make_line(2, 2), make_line(3, 2, quantity="0")]),
        (
            "items without a sale",
            [make_line(2, 2, customer_id=None), make_line(None, 2)],
        ),
        (
            "customers sharing an email",
            [make_line(2, 2, customer_id=2, email="1@shop.example")],
        ),
    ],
)
def test_strict_load_is_rejected_before_writing(
    spark, shop_with, tmp_path, problem, lines
):
    source, warehouse = shop_with(*lines)
    files_before = set(tmp_path.rglob("*"))
    with pytest.raises(LoadRefusedError) as exc_info:
        ingest.load_day(spark, "20250616", source, warehouse)
    assert exc_info.value.report.problems == {problem: 1}
    assert set(tmp_path.rglob("*")) == files_before


def test_strict_load_accepts_reassigned_email_and_item_of_existing_sale(
    spark, shop_with
):
    source, warehouse = shop_with(
        make_line(2, 1, customer_id=None),
        make_line(3, 3, customer_id=2, email="1@shop.example"),
        make_line(4, 4, email="new@shop.example"),
    )
    assert str(ingest.load_day(spark, "20250616", source, warehouse)) == "OK:3"


def test_quarantine_preserves_raw_lines_and_is_idempotent(spark, shop_with):
    invalid_line = make_line(3, 2, quantity=" two", brand="")
    source, warehouse = shop_with(
        make_line(2, 2), invalid_line, invalid_line, make_line(4, 4, customer_id=None)
    )
    for _ in range(2):
        report = ingest.load_day(
            spark, "20250616", source, warehouse, ErrorMode.QUARANTINE
        )
        assert str(report) == "OK:4; bad lines: 2; items without a sale: 1"
    tables = warehouse.current()
    assert contents(tables) == contents(warehouse.at(1))
    reasons = [("quantity", " two", "unreadable"), ("brand", "", "missing")]
    quarantined = rows_of(tables["quarantine"], "line_no", "quantity", "reasons")
    assert quarantined == [(2, " two", reasons), (3, " two", reasons)]
    assert rows_of(tables["skipped_items"], "item_id") == [(4,)]
    assert rows_of(tables["fact_sale_item"], "item_id") == [(1,), (2,)]


def test_day_with_only_invalid_lines_updates_only_quarantine(spark, shop_with):
    source, warehouse = shop_with(make_line(2, 2, brand="Vinter", total_amount="-1"))
    before = contents(warehouse.current())
    ingest.load_day(spark, "20250616", source, warehouse, ErrorMode.QUARANTINE)
    after = contents(warehouse.current())
    assert len(after.pop("quarantine")) == 1
    assert after == before


def test_range_load_matches_daily_loads_including_ids(spark, awkward_shop, monkeypatch):
    source = make_feed_source(awkward_shop)
    reference_loader = ReferenceLoader(awkward_shop)
    daily_warehouse, range_warehouse = (
        Warehouse(spark, awkward_shop).fork() for _ in range(2)
    )
    for run_date in ("20250613", "20250616", "20250617"):
        report = ingest.load_day(
            spark, run_date, source, daily_warehouse, ErrorMode.QUARANTINE
        )
        assert report.outcome == reference_loader.load(
            parse_run_date(run_date), strict=False
        )
    for entity in ENTITIES:
        assert rows_of(
            read_in_feed_schema(daily_warehouse.current(), entity)
        ) == reference_loader.rows(entity)

    # Force the range load onto the code paths for large tables and lookups with many new names.
    monkeypatch.setattr(upsert, "SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr(upsert, "STRETCHES", 4)
    monkeypatch.setattr(ordering, "MAX_ROWS_IN_ONE_TASK", 0)
    ingest.load_range(spark, "20250613", "20250617", source, range_warehouse)
    assert contents(range_warehouse.current()) == contents(daily_warehouse.current())


def test_scheduled_days_match_reference_loader(spark, shop):
    reference_loader = ReferenceLoader(shop)
    expected = []
    for day in (date(2025, 6, day_of_month) for day_of_month in range(16, 20)):
        outcome = reference_loader.load(day, strict=True)
        row_counts = [
            len(reference_loader.tables[entity])
            for entity in (CUSTOMER, PRODUCT, SALE, ITEM)
        ]
        revenue = sum(
            (sale["total_amount"] for sale in reference_loader.tables[SALE].values()),
            Decimal(0),
        )
        expected.append(
            (day, outcome, len(reference_loader.campaigns), *row_counts, revenue)
        )
    assert rows_of(rehearsals.ingest_scheduled_days(spark, shop)) == expected


def test_scheduled_run_uses_run_date_override_and_retries_once(
    spark, shop_with, caplog
):
    source, warehouse = shop_with(make_line(2, 2))
    with caplog.at_level(logging.INFO, "starloom"):
        ingest.run_scheduled(
            spark, "20250701", source, FlakyWarehouse(warehouse, 1), "20250616"
        )
    assert "tried again" in caplog.text and "Run for 2025-06-16: OK:1" in caplog.text
    assert rows_of(warehouse.current()["fact_sale"], "sale_id") == [(1,), (2,)]


def test_partial_writes_are_not_published_when_retries_are_exhausted(
    spark, shop_with, tmp_path
):
    source, warehouse = shop_with(make_line(2, 2, customer_id=2, brand="Vinter"))
    flaky_warehouse = FlakyWarehouse(warehouse, 3)
    with pytest.raises(OSError, match="storage is gone"):
        ingest.run_scheduled(spark, "20250616", source, flaky_warehouse)
    assert flaky_warehouse.failures == 1
    assert (tmp_path / "data" / "dim_customer").exists()
    assert warehouse.versions() == []
    assert rows_of(warehouse.current()["dim_customer"]) == STORED_ROWS["dim_customer"]


def test_rejected_loads_and_empty_days_are_reported_without_retry(
    spark, shop_with, caplog
):
    source, warehouse = shop_with(make_line(2, 2, discount_percent="half"))
    assert (
        ingest.run_scheduled(spark, "20250616", source, warehouse).outcome == "FAILED"
    )
    assert (
        ingest.run_scheduled(spark, "20250618", source, warehouse).outcome == "NO_DATA"
    )
    with pytest.raises(FeedError):
        ingest.run_scheduled(
            spark, "20250616", FeedSource(f"{source.path}.gone"), warehouse
        )
    assert "tried again" not in caplog.text
    assert warehouse.versions() == []


def test_full_load_is_rejected_on_constraint_violation(spark, shop_with):
    source, warehouse = shop_with(make_line(2, 2), fact_sale_item=[(1, 99, 1, 1, "0")])
    with pytest.raises(LoadRefusedError, match="broken constraints: 1"):
        ingest.run_full_load(spark, source, warehouse)
    assert warehouse.versions() == []


def test_new_surrogate_key_does_not_reuse_dangling_foreign_key(spark, shop_with):
    orphan_product = (5, "Wool Cap", 2, 8, 3, 5, "4.00", "10.00")
    source, warehouse = shop_with(
        make_line(2, 2, brand="Vinter"), dim_product=[orphan_product]
    )
    ingest.load_day(spark, "20250616", source, warehouse)
    assert rows_of(warehouse.current()["dim_brand"]) == [(7, "Norra"), (9, "Vinter")]


@pytest.mark.parametrize("entity", ENTITIES, ids=lambda entity: entity.name)
def test_merge_entity_is_idempotent(spark, awkward_shop, entity):
    warehouse = Warehouse(spark, awkward_shop).fork()
    lines_df = parse_valid_lines(open_feed(spark, awkward_shop))
    merges.merge_entity(warehouse, lines_df, entity)
    after_first_merge = contents(warehouse.current())
    actions_df = (
        merges.merge_entity(warehouse, lines_df, entity).select("action").distinct()
    )
    assert {action for (action,) in actions_df.collect()} - {"kept"} == {"unchanged"}
    assert contents(warehouse.current()) == after_first_merge


def test_merge_names_is_idempotent(spark, awkward_shop):
    warehouse = Warehouse(spark, awkward_shop).fork()
    lines_df = parse_valid_lines(open_feed(spark, awkward_shop))
    first_df, second_df = (
        merges.merge_names(warehouse, lines_df, LOOKUPS) for _ in range(2)
    )
    assert rows_of(second_df) == rows_of(first_df.withColumn("is_new", lit(False)))


def test_merge_detects_changes_by_lookup_name_not_id(spark, tmp_path):
    orphan_customer = (*STORED_ROWS["dim_customer"][0][:-1], 99)
    data_dir = write_test_dataset(
        tmp_path, [make_line(2, 2, country=None)], dim_customer=[orphan_customer]
    )
    merged_df = merges.upsert_dim_customer(spark, data_dir)
    assert rows_of(merged_df, "country_name", "action") == [(None, "unchanged")]


def test_new_tables_are_empty_and_declare_their_constraints(spark, tmp_path):
    warehouse = Warehouse(spark, f"{tmp_path}/new")
    warehouse.create_tables()
    tables = warehouse.create_tables()
    assert tables.version == 1
    assert contents(tables) == {table.name: [] for table in TABLES}
    constraints = tables.tables["fact_sale_item"].constraints
    assert {"sale_id REFERENCES fact_sale", "CHECK (quantity >= 1)"} < set(constraints)

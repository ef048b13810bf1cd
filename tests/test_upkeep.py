"""Test ingestion, cell repair, spelling merges and constraint enforcement on synthetic data."""

from datetime import date

from starloom.cli import main
from starloom.model import FEED_COLUMN_NAMES, TABLES
from starloom.operators.star import build_star
from starloom.plans import intake
from starloom.plans.enforcement import enforce_constraints, rejects_table_name
from starloom.plans.mending import REPAIRED_CELLS, load_with_repairs
from starloom.plans.spellings import MERGED_MEMBERS
from starloom.plans.star_table import STAR_CHANGES, STAR_TABLE, refresh_star
from starloom.sources.source import FeedSource
from starloom.sources.warehouse import Warehouse
from tests.support import STORED_ROWS, make_line, rows_of, write_csv, write_test_dataset


def test_delivery_ingestion_is_idempotent_and_atomic(spark, tmp_path):
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")

    def ingest_csv(
        name: str, filename: str, *item_ids, columns=FEED_COLUMN_NAMES
    ) -> str:
        path = write_csv(
            tmp_path / filename,
            [make_line(item_id, 1) for item_id in item_ids],
            columns,
        )
        return intake.ingest_delivery(warehouse, name, path)

    assert ingest_csv("june", "a.csv", 1, "A-1", 1) == "landed"
    assert (
        ingest_csv("july", "b.csv", 2, columns=FEED_COLUMN_NAMES[1:])
        == "missing_column"
    )
    assert ingest_csv("june", "moved here.csv", 1, "A-1", 1) == "already_landed"
    assert ingest_csv("june", "grown.csv", 3, 1, "A-1", 1) == "landed"
    tables = warehouse.current()
    ingested_rows = rows_of(tables[intake.DELIVERED_LINES], "line_no", "item_id")
    assert ingested_rows == [(1, 1), (3, 1), (4, 3)]
    quarantine_df = tables[intake.DELIVERED_QUARANTINE]
    assert rows_of(quarantine_df, "source_file", "source_row", "unreadable_ids") == [
        ("june", 2, [("item_id", "A-1", "unreadable")])
    ]
    [(problem,)] = rows_of(
        tables[intake.DELIVERIES].filter("delivery_no = 2"), "problem"
    )
    assert problem.endswith("b.csv lacks the columns item_id.")


def test_cell_repair_prefers_same_day_then_latest_then_warehouse_value(spark, tmp_path):
    lines = [
        make_line(2, 2, color=None),
        make_line(3, 3, color="Blue"),
        make_line(4, 4, color="Green", sale_date="2025-06-18"),
        make_line(5, 5, color=" ", sale_date="2025-06-17"),
        make_line(1, 1, quantity="0"),
        make_line(6, 6, color=None, quantity="0"),
        make_line(7, 7, color=None, sale_date=None),
    ]
    warehouse = Warehouse(spark, write_test_dataset(tmp_path))
    load_with_repairs(
        warehouse, FeedSource(write_csv(tmp_path / "export.csv", lines)).lines(spark)
    )
    tables = warehouse.current()
    assert rows_of(tables[REPAIRED_CELLS].drop("sale_date", "source_file")) == [
        (1, "color", None, "Blue", 2, "feed"),
        (4, "color", " ", "Green", 3, "feed"),
        (5, "quantity", "0", "1", None, "warehouse"),
    ]
    assert rows_of(tables["quarantine"], "line_no", "color", "quantity") == [
        (6, None, "0")
    ]
    assert rows_of(tables["fact_sale_item"], "item_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
        (5,),
    ]


def test_merge_spellings_remaps_foreign_keys_to_canonical_member(spark, tmp_path):
    dataset_dir = write_test_dataset(
        tmp_path,
        dim_channel=[(4, "Web"), (5, "WEB"), (6, "App")],
        dim_campaign=[
            (9, 4, "Spring"),
            (10, 5, "spring"),
            (11, 5, "Fall"),
            (12, 6, "spring"),
        ],
        fact_sale=[(n, date(2025, 6, 1), "1.00", 1, n) for n in (10, 11, 12, 77)],
    )
    source = write_csv(tmp_path / "export.csv", [make_line(1, 1)])
    for _ in range(2):
        assert (
            main(["merge-spellings", "--source", source, "--target", dataset_dir]) == 0
        )
        tables = Warehouse(spark, dataset_dir).current()
        assert rows_of(tables[MERGED_MEMBERS]) == [
            ("channel", 5, 4),
            ("channel_campaigns", 10, 9),
        ]
        expected_campaigns = [(9, 4, "Spring"), (11, 4, "Fall"), (12, 6, "spring")]
        assert rows_of(tables["dim_campaign"]) == expected_campaigns
        assert rows_of(tables["fact_sale"], "campaign_id") == [
            (9,),
            (11,),
            (12,),
            (77,),
        ]


def test_rejection_cascades_only_to_children_and_is_idempotent(spark, tmp_path):
    customer_row = STORED_ROWS["dim_customer"][0]
    dataset_dir = write_test_dataset(
        tmp_path,
        dim_customer=[customer_row, (2, *customer_row[1:])],
        fact_sale=[(n, date(2025, 6, 1), "1.00", n, 9) for n in (1, 2)],
        fact_sale_item=[(1, 1, 77, 0, "0"), (2, 2, 1, 1, "0"), (3, 2, 77, 1, "0")],
    )
    for _ in range(2):
        tables = enforce_constraints(Warehouse(spark, dataset_dir))
        rejects = {
            t.name: rows_of(tables[rejects_table_name(t)], t.key, "reason", "depth")
            for t in TABLES
        }
        assert {name: rows for name, rows in rejects.items() if rows} == {
            "dim_customer": [(2, "duplicate", 0)],
            "fact_sale": [(2, "rejected_parent", 1)],
            "fact_sale_item": [
                (1, "range", 0),
                (2, "rejected_parent", 2),
                (3, "absent_parent", 0),
            ],
        }
        assert (tables["fact_sale"].count(), tables["fact_sale_item"].count()) == (1, 0)


def test_star_refresh_deletes_rejected_item(spark, tmp_path):
    items = [(1, 1, 1, 1, "0"), (2, 1, 1, 0, "0")]
    warehouse = Warehouse(spark, write_test_dataset(tmp_path, fact_sale_item=items))
    assert rows_of(refresh_star(warehouse)[STAR_TABLE], "item_id") == [(1,), (2,)]
    enforce_constraints(warehouse)
    tables = refresh_star(warehouse)
    assert rows_of(tables[STAR_CHANGES], "item_id", "change") == [(2, "delete")]
    assert rows_of(tables[STAR_TABLE]) == rows_of(build_star(tables))


def test_star_refresh_updates_campaign_channel_after_merge(spark, tmp_path):
    dataset_dir = write_test_dataset(
        tmp_path, dim_channel=[(4, "Web"), (5, "WEB")], dim_campaign=[(9, 5, "Fall")]
    )
    refresh_star(Warehouse(spark, dataset_dir))
    source = write_csv(tmp_path / "export.csv", [make_line(1, 1)])
    assert main(["merge-spellings", "--source", source, "--target", dataset_dir]) == 0
    tables = refresh_star(Warehouse(spark, dataset_dir))
    assert rows_of(tables[STAR_CHANGES], "item_id", "change") == [(1, "update")]
    assert rows_of(tables[STAR_TABLE]) == rows_of(build_star(tables))


def test_additional_date_formats_are_parsed_strictly(spark):
    valid_dates = {"03/07/2025": date(2025, 7, 3), " 20250703\t": date(2025, 7, 3)}
    invalid_dates = (
        "2025-6-1 30/02/2025 3/7/2025 0000/01/01 +02025/07/03 -2025/07/03".split()
    )
    invalid_dates += ["202507031", "2025/07/03 10:00", "２０２５/07/03"]
    expected = valid_dates | dict.fromkeys(invalid_dates)
    source = FeedSource("", date_formats=("yyyy/MM/dd", "dd/MM/yyyy", "yyyyMMdd"))
    raw_df = spark.createDataFrame(zip(expected), "sale_date string")
    assert (
        dict(raw_df.withColumn("day", source.date("sale_date")).collect()) == expected
    )

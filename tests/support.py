"""Helpers for building small test datasets and comparing results. All data is synthetic."""

import csv
import math
from datetime import date, datetime
from decimal import Decimal
from functools import partial
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from starloom.model import FEED_COLUMN_NAMES, FEED_COLUMNS, TABLES
from starloom.session import run_in_parallel
from starloom.sources.warehouse import Snapshot

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(5,4)": pa.decimal128(5, 4),
}
FEED_SCHEMA = pa.schema(
    [("line_no", pa.int64()), ("received_at", pa.timestamp("us"))]
    + [(column.name, ARROW_TYPES[column.raw_type]) for column in FEED_COLUMNS]
)

STORED_ROWS = {
    "dim_channel": [(4, "Web")],
    "dim_campaign": [(9, 4, "Spring")],
    "dim_category": [(2, "Tops")],
    "dim_brand": [(7, "Norra")],
    "dim_color": [(3, "Red")],
    "dim_size": [(5, "M")],
    "dim_country": [(6, "Aland")],
    "dim_customer": [
        (1, "Ada", "Moss", "1@shop.example", "F", "25-34", date(2024, 1, 2), 6)
    ],
    "dim_product": [(1, "Linen Tee", 2, 7, 3, 5, "4.00", "10.00")],
    "fact_sale": [(1, date(2025, 6, 1), "10.00", 1, 9)],
    "fact_sale_item": [(1, 1, 1, 1, "0")],
}


def make_line(item_id: int | None, sale_id: int | None, **overrides) -> dict:
    """Build a valid feed line consistent with ``STORED_ROWS``, then apply ``overrides``."""
    return {
        "received_at": datetime(2025, 6, 16, 12),
        "item_id": item_id,
        "sale_id": sale_id,
        "sale_date": "2025-06-16",
        "total_amount": "10.00",
        "quantity": "1",
        "discount_percent": "0.00%",
        "customer_id": 1,
        "first_name": "Ada",
        "last_name": "Moss",
        "email": f"{overrides.get('customer_id', 1)}@shop.example",
        "gender": "F",
        "age_range": "25-34",
        "signup_date": "2024-01-02",
        "country": "Aland",
        "product_id": 1,
        "product_name": "Linen Tee",
        "category": "Tops",
        "brand": "Norra",
        "color": "Red",
        "size": "M",
        "cost_price": "4.00",
        "original_price": "10.00",
        "channel": "Web",
        "channel_campaigns": "Spring",
        **overrides,
    }


def write_feed(
    path: Path, lines: list[dict], first_line_no: int = 1, without=()
) -> str:
    records = [{"line_no": n, **line} for n, line in enumerate(lines, first_line_no)]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, FEED_SCHEMA).drop_columns(without), path
    )
    return str(path)


def write_csv(
    path: Path, lines: list[dict], columns=FEED_COLUMN_NAMES, **dialect
) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", encoding=dialect.pop("encoding", "utf-8"), newline="") as file:
        writer = csv.DictWriter(file, columns, extrasaction="ignore", **dialect)
        writer.writeheader()
        writer.writerows(lines)
    return str(path)


def write_test_dataset(
    folder: Path, feed: list[dict] | None = None, **tables: list[tuple]
) -> str:
    """Write a feed and all eleven tables, using ``STORED_ROWS`` for any table not provided."""
    write_feed(folder / "sales_feed.parquet", feed or [])
    for table in TABLES:
        rows = tables.get(table.name, STORED_ROWS[table.name])
        columns = {}
        for i, field in enumerate(table.fields):
            values = [row[i] for row in rows]
            if field.type.startswith("decimal"):
                values = [None if value is None else Decimal(value) for value in values]
            columns[field.name] = pa.array(values, ARROW_TYPES[field.type])
        pq.write_table(pa.table(columns), folder / f"{table.name}.parquet")
    return str(folder)


def run_duckdb_query(data_dir: str, sql: str) -> duckdb.DuckDBPyConnection:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    connection = duckdb.connect()
    for name in ("sales_feed", *(table.name for table in TABLES)):
        connection.execute(
            f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
        )
    return connection.execute(sql)


def sort_rows(rows) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (v is not None, round(v, 6) if isinstance(v, float) else v) for v in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def rows_of(frame: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows((frame.selectExpr(*columns) if columns else frame).collect())


def contents(tables: Snapshot) -> dict[str, list[tuple]]:
    """Collect the rows of every table in a snapshot, keyed by table name."""
    tasks = [partial(rows_of, tables[name]) for name in tables.tables]
    return dict(zip(tables.tables, run_in_parallel(tables.spark, tasks)))


def assert_same_rows(actual, expected) -> None:
    def values_match(a, b) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
        return a == b

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for got, want in zip(actual, expected):
        assert len(got) == len(want) and all(
            map(values_match, got, want)
        ), f"{got} != {want}"
    assert len(actual) == len(expected)


def assert_matches_sql(frame: DataFrame, data_dir: str, sql: str) -> None:
    expected = run_duckdb_query(data_dir, sql)
    assert frame.columns == [column[0] for column in expected.description]
    assert_same_rows(frame.collect(), expected.fetchall())

"""Tests for profiling jobs with no plain SQL equivalent, and for reports on an empty dataset."""

from functools import partial

import pytest

from starloom.jobs import JOBS
from starloom.model import FEED_COLUMN_NAMES, TABLES
from starloom.profiling.schema_design import propose_normalised_schema
from starloom.profiling.stored import warehouse_dictionary
from starloom.session import run_in_parallel
from tests.support import run_duckdb_query, rows_of, write_test_dataset

# Row counts of the reports that always return a fixed set of rows.
EXPECTED_ROW_COUNTS = {
    "audit_warehouse_constraints": 55,
    "candidate_keys": 25,
    "discover_dependencies": 184,
    "discover_references": 154,
    "ingest_day_quarantine": 12,
    "normalisation_loss": 23,
    "preview_dimension_overwrites": 14,
    "profile_correlations": 10,
    "profile_feed_columns": 24,
    "profile_numeric_columns": 5,
    "profile_redundancy": 5,
}


def test_proposed_schema_identifies_entities(spark, shop):
    schema_rows = propose_normalised_schema(spark, shop).collect()
    key_by_table = {
        row.table_name: row.column_name for row in schema_rows if row.role == "key"
    }
    references = {
        (row.table_name, row.referenced_table)
        for row in schema_rows
        if row.role == "reference"
    }
    table_by_column = {
        row.column_name: row.table_name for row in schema_rows if row.role != "key"
    }
    assert {("item", "sale"), ("item", "product"), ("sale", "customer")} <= references
    assert {parent for _, parent in references} <= key_by_table.keys()
    assert sorted(
        row.column_name for row in schema_rows if row.role != "key"
    ) == sorted(FEED_COLUMN_NAMES)
    expected = {
        "quantity": "item",
        "sale_date": "sale",
        "last_name": "customer",
        "size": "product",
    }
    assert expected.items() <= table_by_column.items()


def test_data_dictionary_describes_every_warehouse_column(spark, awkward_shop):
    dictionary_rows = warehouse_dictionary(spark, awkward_shop).collect()
    assert len(dictionary_rows) == sum(len(table.fields) for table in TABLES)
    for row in dictionary_rows:
        column = row.column_name
        aggregates = f"count(*), count(*) - count({column}), min({column})::TEXT, max({column})::TEXT"
        expected = run_duckdb_query(
            awkward_shop, f"SELECT {aggregates} FROM {row.table_name}"
        ).fetchone()
        assert (row.row_count, row.null_count, row.min_value, row.max_value) == expected


def test_data_dictionary_flags_ids_exceeding_32_bits(spark, tmp_path):
    data_dir = write_test_dataset(
        tmp_path, fact_sale_item=[(2**31, 2**31 - 1, -(2**31), 1, "0")]
    )
    item_columns_df = warehouse_dictionary(spark, data_dir).filter(
        "table_name = 'fact_sale_item'"
    )
    assert rows_of(item_columns_df, "column_name", "constraints", "fits_int") == [
        ("discount_percent", "not_null,range", None),
        ("item_id", "primary_key", False),
        ("product_id", "foreign_key,not_null", True),
        ("quantity", "not_null,range", None),
        ("sale_id", "foreign_key,not_null", True),
    ]


@pytest.fixture(scope="module")
def empty_reports(spark, tmp_path_factory) -> dict[str, list[tuple]]:
    data_dir = write_test_dataset(
        tmp_path_factory.mktemp("empty"), **{table.name: [] for table in TABLES}
    )

    def run_report(name: str) -> list[tuple]:
        return rows_of(JOBS[name](spark, data_dir))

    return dict(
        zip(
            EXPECTED_ROW_COUNTS,
            run_in_parallel(
                spark, [partial(run_report, name) for name in EXPECTED_ROW_COUNTS]
            ),
        )
    )


@pytest.mark.parametrize("name", EXPECTED_ROW_COUNTS)
def test_empty_dataset_returns_all_report_rows_with_zero_or_null_metrics(
    empty_reports, name
):
    rows = empty_reports[name]
    assert len(set(rows)) == len(rows) == EXPECTED_ROW_COUNTS[name]
    metric_values = {
        value for row in rows for value in row if not isinstance(value, str | bool)
    }
    assert metric_values <= {0, None}

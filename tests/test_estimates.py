"""Check that sketches and samples stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right

import pytest

from starloom.operators.star import join_sales_to_channels
from starloom.plain_sql import load_named_query
from starloom.profiling import sketches
from starloom.reports import estimates
from starloom.sources.warehouse import open_tables
from tests.support import run_duckdb_query, rows_of

SALES_JOIN_SQL = "fact_sale JOIN dim_campaign USING (campaign_id) JOIN dim_channel USING (channel_id)"


@pytest.fixture(params=["large_shop", "awkward_shop"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_close_counts(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match, allowing the last column to differ by the larger of 5% and 2."""
    exact_counts = {row[:-1]: row[-1] for row in expected}
    assert len(actual) == len(exact_counts)
    for row in actual:
        assert abs(row[-1] - exact_counts[row[:-1]]) <= max(
            2, 0.05 * exact_counts[row[:-1]]
        )


def test_approx_feed_cardinality(spark, data_dir):
    exact_sql = f"""WITH {load_named_query("feed_cells")}
        SELECT column_name, count(present), count(DISTINCT present) FROM cells GROUP BY ALL"""
    actual = rows_of(sketches.approx_feed_cardinality(spark, data_dir))
    assert_close_counts(actual, run_duckdb_query(data_dir, exact_sql).fetchall())


def test_approx_active_customers(spark, data_dir):
    exact_sql = f"""WITH sales AS (
            SELECT unnest([channel_name, NULL]) AS channel, sale_date, customer_id FROM {SALES_JOIN_SQL}
        )
        SELECT d.channel, d.sale_date, count(*), count(DISTINCT customer_id)
        FROM (SELECT DISTINCT channel, sale_date FROM sales) d
        JOIN sales s ON s.channel IS NOT DISTINCT FROM d.channel
            AND s.sale_date BETWEEN d.sale_date - 27 AND d.sale_date
        GROUP BY ALL"""
    actual = rows_of(estimates.approx_active_customers(spark, data_dir))
    assert_close_counts(actual, run_duckdb_query(data_dir, exact_sql).fetchall())


def test_approx_heavy_keys(spark, data_dir):
    exact_sql = f"""WITH {load_named_query("feed_cells")}
        SELECT (column_name, cell_value), count(*) FROM cells
        WHERE column_name IN {sketches.KEY_COLUMNS} AND cell_value IS NOT NULL GROUP BY ALL"""
    exact_counts = dict(run_duckdb_query(data_dir, exact_sql).fetchall())
    (total,) = run_duckdb_query(data_dir, "SELECT count(*) FROM sales_feed").fetchone()
    actual = rows_of(sketches.approx_heavy_keys(spark, data_dir))
    assert {key for key, count in exact_counts.items() if count >= 0.002 * total} <= {
        r[:2] for r in actual
    }
    for column, value, estimate, total_lines in actual:
        assert total_lines == total
        assert (
            exact_counts[column, value]
            >= 0.001 * total
            >= abs(estimate - exact_counts[column, value])
        )


def test_approx_sale_quantiles(spark, data_dir):
    totals_sql = f"""SELECT (date_trunc('month', sale_date)::DATE, channel_name),
        list(total_amount ORDER BY total_amount) FROM {SALES_JOIN_SQL} GROUP BY ALL"""
    totals_by_group = dict(run_duckdb_query(data_dir, totals_sql).fetchall())
    actual = rows_of(estimates.approx_sale_quantiles(spark, data_dir))
    assert len(actual) == len(totals_by_group)
    for month, channel, count, *quantiles in actual:
        totals = totals_by_group[month, channel]
        tolerance = 0.002 * count + 1
        assert count == len(totals)
        for q, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(totals, value) + 1
            max_rank = bisect_right(totals, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= q * count <= max_rank + tolerance
            )


def test_stratified_sample_takes_five_percent_per_channel_with_all_items(
    spark, data_dir, tmp_path
):
    dates_sql = f"SELECT channel_name, list(sale_date ORDER BY sale_date) FROM {SALES_JOIN_SQL} GROUP BY ALL"
    sample = estimates.sample_sales_by_channel(spark, data_dir, str(tmp_path)).collect()
    for channel, dates in run_duckdb_query(data_dir, dates_sql).fetchall():
        channel_sample = [sale for sale in sample if sale.channel_name == channel]
        size = len(channel_sample)
        sample_dates = sorted(sale.sale_date for sale in channel_sample)
        assert size == math.ceil(len(dates) / 20)
        assert {sale.weight for sale in channel_sample} == {len(dates) / size}
        for day in set(dates):
            cdf_diff = bisect_right(sample_dates, day) / size - bisect_right(
                dates, day
            ) / len(dates)
            assert abs(cdf_diff) <= 2.5 / math.sqrt(size)

    item_counts_sql = "SELECT sale_id, count(*) FROM fact_sale_item GROUP BY ALL"
    item_counts = dict(run_duckdb_query(data_dir, item_counts_sql).fetchall())
    assert all(sale["items"] == item_counts.get(sale.sale_id, 0) for sale in sample)
    assert spark.read.parquet(f"{tmp_path}/items").count() == sum(
        sale["items"] for sale in sample
    )


def test_sample_depends_on_seed_not_row_order(spark, shop):
    sales_df = join_sales_to_channels(open_tables(spark, shop))
    baseline = rows_of(estimates.draw_sales(sales_df, seed=1))
    assert rows_of(estimates.draw_sales(sales_df.repartition(5), seed=1)) == baseline
    assert rows_of(estimates.draw_sales(sales_df, seed=2)) != baseline

"""Tests comparing shared operators with brute-force results on synthetic, multi-partition data."""

import math
import random
from collections import Counter, defaultdict
from datetime import date
from fractions import Fraction
from itertools import combinations, pairwise, product

import pytest

from starloom.operators.components import connected_components
from starloom.operators.constraints import find_violations
from starloom.operators.majorities import majority_lines
from starloom.operators.ordering import (
    compute_exact_quantiles,
    with_running_totals,
    compute_cumulative_counts,
    with_previous_row,
)
from starloom.operators.pairs import BLOCK_SIZE, find_frequent_pairs
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import open_tables
from tests.support import sort_rows, rows_of, write_test_dataset


@pytest.fixture
def amounts(spark, settings):
    """Return (part, step, amount) rows as a list and a DataFrame, skewed towards one group."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(5)
    rows = [
        (rng.choice("abbbbbbc"), step, rng.randint(-450, 450)) for step in range(500)
    ]
    return rows, spark.createDataFrame(rows, "part string, step int, amount int")


def test_running_totals_span_partitions(amounts):
    rows, df = amounts
    totals, expected = Counter(), []
    for group, step, amount in rows:
        totals[group] += amount
        expected.append((step, totals[group]))
    result_df = with_running_totals(df, ["part"], ["step"], total="amount")
    assert rows_of(result_df, "step", "total") == expected


def test_previous_row_spans_partitions_but_not_groups(amounts):
    rows, df = amounts
    last_amount_by_group, expected = {}, []
    for group, step, amount in rows:
        expected.append((step, last_amount_by_group.get(group)))
        last_amount_by_group[group] = amount
    result_df = with_previous_row(df, ["part"], ["step"], ["amount"])
    assert rows_of(result_df, "step", "previous.amount") == expected


def test_quantiles_are_exact(amounts):
    rows, df = amounts
    quantiles = {"low": Fraction(1, 4), "half": Fraction(1, 2), "top": Fraction(1)}
    amounts_by_group = {
        group: sorted(amount for key, _, amount in rows if key == group)
        for group in "abc"
    }
    expected = [
        (
            group,
            *(
                values[math.ceil(len(values) * quantile) - 1]
                for quantile in quantiles.values()
            ),
        )
        for group, values in amounts_by_group.items()
    ]
    cumulative_df = compute_cumulative_counts(df, ["part"], "amount")
    assert (
        rows_of(compute_exact_quantiles(cumulative_df, ["part"], "amount", **quantiles))
        == expected
    )


@pytest.mark.parametrize("large_from", [1, 4, 10_000])
def test_majority_counts_are_exact_for_any_large_group_threshold(
    spark, monkeypatch, large_from
):
    monkeypatch.setattr("starloom.operators.majorities.LARGE_GROUP_LINES", large_from)
    rng = random.Random(6)
    texts = [None, "", "%", "|", "%7C", "%25", "a|b"]
    columns = ["hot", "rare", "text"]
    rows = [
        (n, rng.choice([1, 1, 1, 2, None]), rng.randrange(90), rng.choice(texts))
        for n in range(301)
    ]
    expected = []
    for (group_index, group_column), (value_index, value_column) in product(
        enumerate(columns, start=1), repeat=2
    ):
        groups = defaultdict(Counter)
        for row in rows:
            groups[row[group_index]][row[value_index]] += 1
        groups.pop(None, None)
        expected.append(
            (
                group_column,
                value_column,
                sum(max(counts.values()) for counts in groups.values()),
            )
        )
    lines_df = materialize(
        spark.createDataFrame(rows, "line_no int, hot int, rare int, text string")
    )
    assert rows_of(majority_lines(lines_df, columns, columns)) == sort_rows(expected)


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = random.Random(2).sample(range(100, 160), 60)
    hub_edges = [(9, spoke) for spoke in range(1, 40)]
    edges = [*pairwise(chain), *hub_edges, (70, 70), (81, 80), (80, 81)]
    roots = (
        dict.fromkeys(range(2, 40), 1) | {81: 80} | dict.fromkeys(range(101, 160), 100)
    )
    assert rows_of(connected_components(spark.createDataFrame(edges))) == list(
        roots.items()
    )


def test_frequent_pairs_are_exact_with_large_baskets(spark):
    rng = random.Random(4)
    sizes = [rng.randint(1, 6) for _ in range(300)] + [
        BLOCK_SIZE,
        BLOCK_SIZE + 1,
        50,
        70,
        70,
        120,
    ]
    baskets = [sorted(rng.sample(range(120), size)) for size in sizes]
    basket_items = [
        (sale_id, product_id)
        for sale_id, basket in enumerate(baskets)
        for product_id in basket
    ]
    product_counts = Counter(product_id for _, product_id in basket_items)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    expected = [
        (a, b, product_counts[a], product_counts[b], count)
        for (a, b), count in pair_counts.items()
        if count >= 3
    ]
    df = materialize(
        spark.createDataFrame(basket_items, "sale_id bigint, product_id bigint")
    )
    assert rows_of(find_frequent_pairs(df, 3)) == sort_rows(expected)


def test_valid_warehouse_has_no_constraint_violations(spark, tmp_path):
    assert find_violations(open_tables(spark, write_test_dataset(tmp_path))).isEmpty()


def test_detects_each_constraint_violation_type(spark, tmp_path):
    day = date(2025, 6, 1)
    data_dir = write_test_dataset(
        tmp_path,
        dim_brand=[
            (7, "Norra"),
            (8, "Norra"),
            (None, "Vinter"),
            (10, None),
            (11, None),
        ],
        dim_campaign=[(9, 4, "Spring"), (10, 4, "Spring"), (11, 5, "Spring")],
        fact_sale=[(1, day, "10.00", 1, 9), (1, day, "-0.01", 1, 9)],
        fact_sale_item=[(1, 1, None, 1, "1"), (2, 2, 1, 0, "1.0001")],
    )
    violations = defaultdict(list)
    for *rule, row_id in rows_of(find_violations(open_tables(spark, data_dir))):
        violations[" ".join(rule)].append(row_id)
    assert violations == {
        "dim_brand primary_key brand_id": [None],
        "dim_brand unique brand_name": [7, 8],
        "dim_brand not_null brand_name": [10, 11],
        "dim_campaign unique channel_id,campaign_name": [9, 10],
        "dim_campaign foreign_key channel_id": [11],
        "fact_sale primary_key sale_id": [1, 1],
        "fact_sale range total_amount": [1],
        "fact_sale_item not_null product_id": [1],
        "fact_sale_item foreign_key sale_id": [2],
        "fact_sale_item range quantity": [2],
        "fact_sale_item range discount_percent": [2],
    }

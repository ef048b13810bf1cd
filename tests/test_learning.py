"""Check that the models beat their baselines on held-out sales without data leakage."""

from collections import Counter, defaultdict
from datetime import date
from itertools import islice
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from starloom.learning.buyers import customer_segments, repeat_purchase_scores
from starloom.learning.categories import suggest_product_category
from starloom.learning.demand import forecast_category_demand
from starloom.learning.recommend import recommend_products
from tests.support import (
    assert_same_rows,
    make_line,
    run_duckdb_query,
    rows_of,
    write_test_dataset,
)


def to_pandas(df) -> pd.DataFrame:
    return pd.DataFrame(df.collect(), columns=df.columns)


def test_segments_are_compact_and_ordered_by_spend(spark, shop):
    buyers = to_pandas(customer_segments(spark, shop)).astype({"spend": float})
    features = np.log1p(buyers[["recency_days", "sales", "spend"]].clip(lower=0))
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(buyers.segment).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert (
        squared_distances[buyers.index, buyers.segment - 1].sum()
        <= 0.35 * features.size
    )
    assert (squared_distances.argmin(axis=1) + 1 == buyers.segment).mean() >= 0.95
    assert buyers.groupby("segment").spend.mean().is_monotonic_increasing


def test_repeat_purchase_scores_meet_auc_and_calibration_thresholds(spark, shop):
    buyers = to_pandas(repeat_purchase_scores(spark, shop))
    positives = buyers.bought_again.sum()
    negatives = (~buyers.bought_again).sum()
    rank_sum = buyers.score.rank()[buyers.bought_again].sum()
    assert (rank_sum - positives * (positives + 1) / 2) / (
        positives * negatives
    ) >= 0.75
    assert abs(buyers.score.mean() - buyers.bought_again.mean()) <= 0.1


def test_forecast_beats_flat_baseline(spark, large_shop):
    forecast = to_pandas(forecast_category_demand(spark, large_shop))
    errors = (
        forecast[["forecast_units", "baseline_units"]]
        .sub(forecast.actual_units, axis=0)
        .abs()
        .sum()
    )
    assert set(forecast.groupby("category_id").sale_date.nunique()) == {28}
    assert (forecast.forecast_units >= 0).all()
    assert errors.forecast_units <= 0.85 * errors.baseline_units


def test_category_suggestions_meet_accuracy_threshold(spark, large_shop):
    products = to_pandas(suggest_product_category(spark, large_shop))
    (categories,) = run_duckdb_query(
        large_shop, "SELECT list(category_name) FROM dim_category"
    ).fetchone()
    labelled = products[products.feed_category.isin(categories)]
    assert (
        products.suggested_category.isin(categories).all()
        and products.confidence.between(0, 1).all()
    )
    assert (labelled.suggested_category == labelled.feed_category).mean() >= 0.75


def test_category_suggestion_depends_only_on_product_name(spark, tmp_path):
    names = ["wool cap", "  WOOL Cap\t", "Linen shirt", "???"]
    data_dir = write_test_dataset(
        tmp_path,
        [
            make_line(n, n, product_id=n, product_name=name)
            for n, name in enumerate(names, start=11)
        ],
        dim_category=[(2, "Tops"), (3, "Hats")],
        dim_product=[
            (n, name, category, 7, 3, 5, None, None)
            for n, name, category in [
                (1, "Linen Tee", 2),
                (2, "Silk Tee", 2),
                (3, "Wool Cap", 3),
            ]
        ],
    )
    actual = rows_of(
        suggest_product_category(spark, data_dir), "product_id", "suggested_category"
    )
    assert actual == [(11, "Hats"), (12, "Hats"), (13, "Tops"), (14, "Tops")]


@pytest.mark.parametrize("data", ["large_shop", "awkward_shop"])
def test_recommendations_are_unseen_complete_and_beat_popularity_baseline(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    purchases_sql = """SELECT DISTINCT customer_id, product_id, sale_date > '2025-04-15'
        FROM fact_sale_item JOIN fact_sale USING (sale_id) WHERE quantity > 0"""
    train = defaultdict(set)
    held_out = defaultdict(set)
    recommendations = defaultdict(list)
    for customer, product, is_held_out in run_duckdb_query(
        data_dir, purchases_sql
    ).fetchall():
        (held_out if is_held_out else train)[customer].add(product)
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    for customer, *entry in rows_of(recommend_products(spark, data_dir)):
        recommendations[customer].append(entry)

    hits = baseline_hits = 0
    for customer, products in train.items():
        baseline = set(
            islice((product for product in best_sellers if product not in products), 10)
        )
        entries = recommendations.pop(customer, [])
        ranks, recommended, scores, hit_flags = (
            [entry[i] for entry in entries] for i in range(4)
        )
        assert ranks == list(range(1, len(baseline) + 1))
        assert len((buyer_counts.keys() & recommended) - products) == len(baseline)
        assert scores == sorted(scores, reverse=True)
        assert hit_flags == [product in held_out[customer] for product in recommended]
        hits += sum(hit_flags)
        baseline_hits += len(baseline & held_out[customer])
    assert not recommendations
    assert baseline_hits < 200 or hits >= 1.1 * baseline_hits


@pytest.mark.parametrize(
    ("job", "cut_off", "outcome"),
    [
        (repeat_purchase_scores, date(2025, 4, 15), "bought_again"),
        (recommend_products, date(2025, 4, 15), "bought_later"),
        (forecast_category_demand, date(2025, 5, 18), "actual_units"),
    ],
)
def test_sales_after_cutoff_do_not_leak_into_predictions(
    spark, shop, tmp_path, job, cut_off, outcome
):
    for name in ("fact_sale_item.parquet", "dim_product.parquet"):
        pq.write_table(pq.read_table(Path(shop, name)), tmp_path / name)
    train_sales = pq.read_table(
        f"{shop}/fact_sale.parquet", filters=[("sale_date", "<=", cut_off)]
    )
    pq.write_table(train_sales, tmp_path / "fact_sale.parquet")
    train_only_df, full_data_df = (
        job(spark, data_dir).drop(outcome) for data_dir in (str(tmp_path), shop)
    )
    assert_same_rows(train_only_df.collect(), full_data_df.collect())


def test_models_handle_single_buyer(spark, tmp_path):
    data_dir = write_test_dataset(
        tmp_path, fact_sale=[(1, date(2025, 4, 1), "-3.00", 1, 9)]
    )
    assert rows_of(customer_segments(spark, data_dir)) == [(1, 0, 1, -3, 1)]
    assert rows_of(repeat_purchase_scores(spark, data_dir)) == [(1, 1, 14, False, 0.5)]

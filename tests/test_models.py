"""Tests that evaluate the models on holdout data and against simple baselines."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from tests.samples import line
from tests.support import get_fixture_dir, query, rows
from tillwise.operators import clustering
from tillwise.operators.periods import filter_days
from tillwise.plans.models import outlook
from tillwise.plans.models.peers import store_peer_groups
from tillwise.plans.models.suggestions import product_suggestions
from tillwise.plans.report.sql import PERIOD_KPIS_SQL
from tillwise.plans.sql import STORE_DAYS
from tillwise.settings import DEFAULT_REPORT_DATE as DAY
from tillwise.sources.tables import Tables

FORECAST_DATES = [DAY + timedelta(days=offset) for offset in range(1, 29)]


def revenue_by_day(data_dir: str) -> dict[tuple, float]:
    store_days = query(
        data_dir,
        f"WITH {STORE_DAYS} SELECT store_id, sale_day, revenue FROM store_days",
    )
    return defaultdict(
        float, {(store, day): float(revenue) for store, day, revenue in store_days}
    )


def get_forecast_store_dates(data_dir: str) -> list[tuple]:
    stores = query(data_dir, "SELECT store_id FROM stores")
    return sorted((store, day) for (store,) in stores for day in FORECAST_DATES)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_seasonal_naive_baseline(spark, scale):
    data_dir = get_fixture_dir(scale)
    predictions = rows(outlook.revenue_forecast(spark, data_dir))
    revenue = revenue_by_day(data_dir)
    assert [row[:2] for row in predictions] == get_forecast_store_dates(data_dir)
    forecast, actual, baseline = np.array(
        [
            (value, revenue[s, day], revenue[s, day - timedelta(days=28)])
            for s, day, value in predictions
        ]
    ).T
    assert np.sum((forecast - actual) ** 2) < 0.8 * np.sum((baseline - actual) ** 2)
    assert forecast.sum() == pytest.approx(actual.sum(), rel=0.1)


def test_forecast_does_not_leak_future_data(spark, messy_chain):
    tables = Tables(spark, messy_chain)
    history_df = filter_days(tables.lines, date.min, DAY).repartition(3)
    actual = rows(outlook.revenue_forecast(spark, messy_chain))
    assert actual == rows(
        outlook.forecast_revenue(history_df, tables.products, tables.stores, DAY)
    )
    assert all(0 <= value < float("inf") for _, _, value in actual)
    assert {value for store, _, value in actual if store == "IDLE"} == {0}


def test_outlier_cap_limits_effect_of_extreme_quantity_on_forecast(spark, chain_with):
    lines = [
        line(1, str(DAY - timedelta(days=offset)), "S01", "X1", 1)
        for offset in range(364)
    ]
    data_dir = chain_with(
        till_lines=[*lines, line(2, "2024-10-01", "S01", "X1", 10**9)]
    )
    capped_df = outlook.revenue_forecast(spark, data_dir, freak_factor=10)
    assert max(rows(capped_df, "forecast")) < (1500,)
    assert max(rows(outlook.revenue_forecast(spark, data_dir), "forecast")) > (10**6,)


def test_forecast_learns_weekday_seasonality_from_full_history(spark, chain_with):
    lines = [
        line(1, str(DAY - timedelta(days=offset)), "S01", "X1", 1)
        for offset in range(70)
    ]
    old_monday = line(2, "2019-05-06", "S02", "X1", 70)
    forecast_df = outlook.revenue_forecast(
        spark, chain_with(till_lines=[*lines, old_monday])
    )
    forecast = dict(
        rows(forecast_df.where("store_id = 'S01'"), "forecast_day", "forecast")
    )
    assert (forecast[date(2024, 12, 2)], forecast[date(2024, 12, 3)]) == (2000, 250)


def test_miss_risk_trains_on_full_history(spark, chain_with):
    days = [date(2023, 1, 2) + timedelta(days=offset) for offset in range(350)]
    lines = [line(1, str(day), "S01", "X1", 2) for day in days if day.weekday() == 0]
    risk_df = outlook.target_miss_risk(spark, chain_with(till_lines=lines))
    risk = dict(rows(risk_df.where("store_id = 'S01'"), "sale_day", "risk"))
    assert risk[date(2024, 12, 2)] < risk[date(2024, 12, 3)] - 0.01


def test_forecast_with_short_history_matches_mean_revenue(spark, chain_with):
    days = [str(DAY - timedelta(days=offset)) for offset in range(10)]
    data_dir = chain_with(till_lines=[line(1, day, "S01", "X1", 1) for day in days])
    forecast_df = outlook.revenue_forecast(spark, data_dir).where("store_id = 'S01'")
    assert rows(forecast_df, "forecast") == [(500,)] * 28


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_miss_risk_meets_auc_and_calibration_thresholds(spark, scale):
    data_dir = get_fixture_dir(scale)
    predictions = rows(outlook.target_miss_risk(spark, data_dir))
    revenue = revenue_by_day(data_dir)
    expected = [
        (*key, revenue[key] < 1000) for key in get_forecast_store_dates(data_dir)
    ]
    assert [row[:3] for row in predictions] == expected
    pdf = pd.DataFrame(predictions, columns=["store", "day", "missed", "risk"])
    missed_count = pdf.missed.sum()
    met_count = (~pdf.missed).sum()
    assert (
        pdf.risk.rank()[pdf.missed].mean() - (missed_count + 1) / 2
    ) / met_count > 0.75
    assert (
        pdf.risk.between(0, 1).all() and abs(pdf.risk.mean() - pdf.missed.mean()) < 0.1
    )


def test_miss_risk_does_not_leak_future_data(spark, messy_chain):
    tables = Tables(spark, messy_chain)
    cutoff = FORECAST_DATES[9]
    history_df = filter_days(tables.lines, date.min, cutoff - timedelta(days=1))
    from_history, from_all_data = (
        rows(
            outlook.predict_target_misses(
                lines, tables.products, tables.stores, DAY, 1000
            ).drop("missed")
        )
        for lines in (history_df, tables.lines)
    )
    assert [row for row in from_history if row[1] <= cutoff] == [
        row for row in from_all_data if row[1] <= cutoff
    ]


def test_stores_without_sales_have_zero_forecast_and_high_miss_risk(spark, chain_with):
    data_dir = chain_with(till_lines=[])
    assert (
        rows(outlook.revenue_forecast(spark, data_dir), "forecast") == [(0,)] * 6 * 28
    )
    risks = rows(outlook.target_miss_risk(spark, data_dir), "missed", "risk")
    assert len(risks) == 6 * 28 and all(
        missed and risk > 0.99 for missed, risk in risks
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_peer_groups_converge_with_lower_inertia_than_revenue_quintiles(spark, scale):
    data_dir = get_fixture_dir(scale)
    actual = rows(store_peer_groups(spark, data_dir))
    assert [row[:4] for row in actual] == query(
        data_dir,
        f"""SELECT store_id, revenue, distinct_products, avg_ticket FROM ({PERIOD_KPIS_SQL})
            WHERE period = 'ytd' AND avg_ticket > 0 ORDER BY store_id""",
    )
    points, groups = np.log([row[1:4] for row in actual]), np.array(
        [row[4] - 1 for row in actual]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def compute_sq_distances(labels: np.ndarray) -> np.ndarray:
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in range(5)]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    quintiles = points[:, 0].argsort().argsort() * 5 // len(points)
    indices = np.arange(len(points))
    assert set(groups) == set(range(5))
    assert np.mean(compute_sq_distances(groups).argmin(axis=1) == groups) >= 0.95
    assert (
        compute_sq_distances(groups)[indices, groups].sum()
        < compute_sq_distances(quintiles)[indices, quintiles].sum()
    )


def test_peer_groups_raise_when_clustering_does_not_converge(spark, monkeypatch):
    monkeypatch.setattr(clustering, "MAX_PASSES", 1)
    with pytest.raises(RuntimeError, match="not settled"):
        store_peer_groups(spark, get_fixture_dir("sf0.01"))


def test_product_sold_by_few_similar_stores_is_still_scored(spark, chain_with):
    stores = [(f"T{i}", None) for i in range(10)]
    lines = [line(1, "2023-05-01", store, "COMMON", 1) for store, _ in stores]
    lines.append(line(1, "2023-05-01", "T0", "RARE", 1))
    data_dir = chain_with(stores=stores, till_lines=lines)
    actual = rows(product_suggestions(spark, data_dir), "product_id", "score")
    assert actual == [("RARE", pytest.approx(1 / 11, abs=1e-5))] * 9


def test_fewer_stores_than_peer_groups(spark, chain_with):
    identical_sales = [
        line(1, "2024-05-01", store, "X1", 1) for store in ("S01", "S02")
    ]
    actual = rows(
        store_peer_groups(spark, chain_with(till_lines=identical_sales)), "peer_group"
    )
    assert len(actual) == 2 and all(1 <= group <= 5 for (group,) in actual)


def split_sold_products_at_cutoff(data_dir: str) -> tuple[dict, dict]:
    train = defaultdict(set)
    holdout = defaultdict(set)
    for store, product, is_before_cutoff in query(
        data_dir,
        """SELECT DISTINCT store_id, product_id, year(sale_date) < 2024
           FROM till_lines JOIN stores USING (store_id)
           WHERE quantity > 0 AND product_id IS NOT NULL AND sale_date IS NOT NULL""",
    ):
        (train if is_before_cutoff else holdout)[store].add(product)
    return train, holdout


def assert_ten_candidates_per_store(
    actual: list[tuple], sold_by_store: dict[str, set]
) -> None:
    all_products = set().union(*sold_by_store.values())
    suggestions = defaultdict(list)
    for store, *suggestion in actual:
        suggestions[store].append(suggestion)
    assert suggestions.keys() == {
        store for store, sold in sold_by_store.items() if sold != all_products
    }
    for store, store_suggestions in suggestions.items():
        ranks, products, scores = zip(*store_suggestions)
        candidates = all_products - sold_by_store[store]
        assert ranks == tuple(range(1, min(10, len(candidates)) + 1))
        assert len(candidates.intersection(products)) == len(products)
        assert list(scores) == sorted(scores, reverse=True)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_suggestions_beat_popularity_baseline(spark, scale):
    data_dir = get_fixture_dir(scale)
    actual = rows(product_suggestions(spark, data_dir))
    train, holdout = split_sold_products_at_cutoff(data_dir)
    assert_ten_candidates_per_store(actual, train)
    store_counts = Counter(product for sold in train.values() for product in sold)
    popular = sorted(
        store_counts, key=lambda product: (-store_counts[product], product)
    )
    baseline_hits = sum(
        len(
            holdout[store].intersection(
                [product for product in popular if product not in sold][:10]
            )
        )
        for store, sold in train.items()
    )
    assert (
        sum(product in holdout[store] for store, _, product, _ in actual)
        >= 1.5 * baseline_hits
    )


def test_stores_without_product_overlap_still_get_ten_suggestions(
    many_tasks, chain_with
):
    product_ranges = {"S01": range(600), "S02": range(600, 604), "S03": range(604, 605)}
    lines = [
        line(1, "2023-05-01", s, f"P{n}", 1)
        for s, ids in product_ranges.items()
        for n in ids
    ]
    data_dir = chain_with(till_lines=lines, products=[("P0", "Belt", Decimal(1))])
    actual = rows(product_suggestions(many_tasks, data_dir))
    assert_ten_candidates_per_store(actual, split_sold_products_at_cutoff(data_dir)[0])


@pytest.mark.parametrize(
    "job", [store_peer_groups, product_suggestions, outlook.target_miss_risk]
)
def test_model_output_is_independent_of_partitioning(spark, request, job):
    expected = rows(job(spark, get_fixture_dir("sf0.001")))
    assert (
        rows(job(request.getfixturevalue("many_tasks"), get_fixture_dir("sf0.001")))
        == expected
    )

"""Edge cases for time-series KPIs that randomly generated tables do not cover."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.samples import line
from tests.support import rows
from tillwise.plans.trends.periods import year_over_year_kpis
from tillwise.plans.trends.revenue import fit_linear_trends, detect_anomalous_days
from tillwise.plans.trends.targets import find_miss_streaks, target_pacing
from tillwise.settings import PeriodTargets, Targets

START = date(2023, 12, 20)


def store_days(spark, step_days: int = 1, **revenues_by_store: list):
    """Build daily revenue per store starting at ``START``; ``None`` marks a day without sales."""
    data = [
        (store, START + timedelta(days=step_days * index), Decimal(str(revenue)))
        for store, revenues in revenues_by_store.items()
        for index, revenue in enumerate(revenues)
        if revenue is not None
    ]
    return spark.createDataFrame(
        data, "store_id string, sale_day date, revenue decimal(38,2)"
    )


def test_constant_series_has_zero_slope_and_null_r_squared(many_tasks):
    series = {f"S{cents}": [cents / 100] * 45 for cents in range(10_001, 10_400, 7)}
    trends_df = fit_linear_trends(store_days(many_tasks, **series).repartition(7))
    assert rows(trends_df, "slope", "r_squared") == [(0, None)] * len(series)


def test_trend_treats_missing_days_as_zero_revenue(spark):
    daily_df = store_days(
        spark, line=range(0, 280, 10), gap=[5, *[None] * 26, 5], short=range(27)
    )
    assert rows(
        fit_linear_trends(daily_df), "store_id", "mean_revenue", "slope", "r_squared"
    ) == [
        ("gap", 10 / 28, 0, 0),
        ("line", 135, 10, pytest.approx(1)),
    ]


def test_miss_streak_requires_seven_days_and_ends_when_target_is_met(spark):
    daily_df = store_days(
        spark, S=[1000, *[None] * 7, 1000, *[999.99] * 6, 1000, *[None] * 6, -50]
    )
    assert rows(find_miss_streaks(daily_df, 1000).drop("store_id")) == [
        (date(2023, 12, 21), date(2023, 12, 27), 7, 7, 7000),
        (date(2024, 1, 5), date(2024, 1, 11), 7, 6, 7050),
    ]


def test_anomaly_must_exceed_six_median_absolute_deviations(spark):
    baseline = [99.9, 99.9, 100, 100, 100, 100.1, 100.1]
    daily_df = store_days(
        spark,
        7,
        at=[*baseline, 100.6],
        beyond=[*baseline, 100.61],
        flat=[5] * 8 + [900],
    )
    assert rows(detect_anomalous_days(daily_df), "store_id", "revenue") == [
        ("beyond", 100.61)
    ]


def test_year_over_year_compares_leap_day_with_february_28(spark, chain_with):
    lines = [
        line(1, day, "S01", "X1", 1)
        for day in ("2023-02-28", "2023-03-01", "2024-02-29")
    ]
    kpis_df = year_over_year_kpis(
        spark, chain_with(till_lines=lines), report_date=date(2024, 2, 29)
    )
    assert rows(kpis_df, "revenue", "prior_revenue") == [(500, 500)]


def test_pacing_uses_prior_year_seasonality(spark, chain_with):
    units_by_day = {f"2023-{month:02}-01": 1 for month in range(1, 12)}
    units_by_day |= {"2023-12-01": 33, "2024-02-01": 2}
    data_dir = chain_with(
        till_lines=[line(1, day, "S01", "X1", n) for day, n in units_by_day.items()]
    )
    targets = Targets(ytd=PeriodTargets(4_000, 1, 1))
    pacing_df = target_pacing(
        spark, data_dir, report_date=date(2024, 11, 1), targets=targets
    )
    assert rows(pacing_df)[:2] == [
        ("S01", 1_000, 1_000, "green", 4_000, 3_000 / 60),
        ("S02", 0, 1_000, "red", 0, 4_000 / 60),
    ]


def test_pacing_ignores_seasonality_when_prior_year_is_incomplete(spark, chain_with):
    days = [date(2023, 11, 27) + timedelta(days=offset) for offset in range(369)]
    data_dir = chain_with(
        till_lines=[line(1, str(day), "S01", "X1", 1) for day in days]
    )
    pacing_rows = rows(
        target_pacing(spark, data_dir), "store_id", "status", "projected_revenue"
    )
    assert pacing_rows[0] == ("S01", "red", pytest.approx(183_000))

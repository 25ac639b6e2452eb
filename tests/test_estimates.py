"""Tests that sketches and samples match exact results within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from tests.support import get_fixture_dir, query, rows
from tillwise.operators.periods import filter_ytd
from tillwise.plans.estimates import sketches
from tillwise.plans.estimates.samples import audit_sample, sample_sales
from tillwise.plans.sql import PRICED, YTD
from tillwise.settings import DEFAULT_REPORT_DATE
from tillwise.sources.tables import Tables


@pytest.fixture(params=["given", "messy"])
def data_dir(request, messy_chain) -> str:
    return get_fixture_dir("sf0.1") if request.param == "given" else messy_chain


def test_approx_distinct_counts_are_within_error_bounds(spark, data_dir):
    expected = query(
        data_dir,
        """SELECT grain, left(strftime(sale_date, '%Y-%m'), if(grain = 'chain_month', 7, 4)),
                  if(grain = 'store_year', store_id, 'ALL'), count(*), count(DISTINCT product_id),
                  count(DISTINCT (store_id, sales_code)) FILTER (sales_code IS NOT NULL)
           FROM till_lines, (VALUES ('store_year'), ('chain_month'), ('chain_year')) g(grain)
           WHERE sale_date IS NOT NULL AND store_id IS NOT NULL GROUP BY 1, 2, 3 ORDER BY ALL""",
    )
    actual = rows(sketches.approx_distinct_rollup(spark, data_dir))
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    counts = [
        pair
        for row, exact_row in zip(actual, expected)
        for pair in zip(row[4:], exact_row[4:])
    ]
    assert all(
        abs(estimate - exact) <= max(2, 0.05 * exact) for estimate, exact in counts
    )
    assert all(estimate == 0 for estimate, exact in counts if exact == 0)


def test_approx_distinct_counts_ignore_duplicates_and_row_order(spark):
    lines = Tables(spark, get_fixture_dir("sf0.01")).lines
    baseline, with_duplicates = (
        rows(sketches.roll_up_summaries(sketches.monthly_summaries(df)))
        for df in (lines, lines.union(lines).repartition(5))
    )
    assert with_duplicates == [(*row[:3], 2 * row[3], *row[4:]) for row in baseline]


def test_ticket_quantile_rank_error_is_within_half_percent(spark, data_dir):
    tickets = dict(
        query(
            data_dir,
            f"""WITH {PRICED}
                SELECT month, list(ticket ORDER BY ticket) FROM (
                    SELECT date_trunc('month', sale_day)::DATE AS month,
                           sum(amount)::DOUBLE AS ticket
                    FROM lines WHERE COLUMNS('sale_day|store_id|sales_code') IS NOT NULL
                    GROUP BY month, store_id, sales_code
                ) GROUP BY month""",
        )
    )
    actual = rows(sketches.approx_ticket_quantiles(spark, data_dir))
    assert {row[0]: row[1] for row in actual} == {
        month: len(t) for month, t in tickets.items()
    }
    for month, count, *estimates in actual:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert (
                bisect_left(tickets[month], estimate) <= (quantile + 0.005) * count + 1
            )
            assert (
                bisect_right(tickets[month], estimate) >= (quantile - 0.005) * count - 1
            )


def assert_bestseller_estimates_valid(
    actual: list[tuple], exact_counts: list[tuple]
) -> None:
    estimates = {(month, product): rest for month, product, *rest in actual}
    for month, product, line_count, month_total in exact_counts:
        if (month, product) in estimates:
            estimate, reported_total = estimates.pop((month, product))
            assert reported_total == month_total and line_count >= 0.004 * month_total
            assert abs(estimate - line_count) <= 0.001 * month_total
        else:
            assert line_count < 0.005 * month_total
    assert actual and not estimates


def test_approx_bestsellers_has_no_false_negatives(spark, data_dir):
    exact_counts = query(
        data_dir,
        """SELECT *, sum(lines) OVER (PARTITION BY month) FROM (
               SELECT date_trunc('month', sale_date)::DATE AS month, product_id, count(*) AS lines
               FROM till_lines WHERE quantity > 0 AND COLUMNS('sale_date|product_id') IS NOT NULL
               GROUP BY ALL)""",
    )
    assert_bestseller_estimates_valid(
        rows(sketches.approx_bestsellers(spark, data_dir)), exact_counts
    )


def test_bestsellers_when_cardinality_exceeds_sketch_capacity(spark):
    lines = spark.range(300_000).selectExpr(
        "TIMESTAMP_NTZ '2024-05-01' AS sale_date",
        "string(if(id % 200 = 0, -1, if(id % 260 = 1, -2, id))) AS product_id",
        "1 AS quantity",
    )
    actual = rows(sketches.monthly_bestsellers(lines))
    assert_bestseller_estimates_valid(actual, [(actual[0][0], "-1", 1500, 300_000)])


def test_audit_sample_is_complete_uniform_and_deterministic(spark, data_dir):
    sales = defaultdict(dict)
    for store, code, exact_line_count in query(
        data_dir,
        f"""SELECT store_id, sales_code, count(*) FROM till_lines
            WHERE {YTD} AND COLUMNS('store_id|sales_code') IS NOT NULL GROUP BY ALL ORDER BY ALL""",
    ):
        sales[store][code] = exact_line_count
    sample = rows(audit_sample(spark, data_dir))
    assert (
        len(set(sample))
        == len(sample)
        == sum(min(20, len(codes)) for codes in sales.values())
    )
    in_lower_half = []
    for store, code, line_count, sale_count, weight in sample:
        assert (line_count, sale_count) == (sales[store][code], len(sales[store]))
        assert weight == sale_count / min(20, sale_count)
        in_lower_half.append(list(sales[store]).index(code) < sale_count / 2)
    assert 0.4 < sum(in_lower_half) / len(in_lower_half) < 0.6

    shuffled_df = filter_ytd(
        Tables(spark, data_dir).lines, DEFAULT_REPORT_DATE
    ).repartition(5)
    assert (
        rows(sample_sales(shuffled_df))
        == sample
        != rows(sample_sales(shuffled_df, seed=1))
    )

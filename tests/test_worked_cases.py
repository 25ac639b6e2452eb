"""Edge cases for each job's business rules, with hand-calculated expected results.

The tests use the small chain's price list: X1 costs 500, X2 250, X3 150, X4 100 and X5 1,650; X6
has a null price, and X9 is not in the products table. Email addresses are synthetic.
"""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.samples import at, line
from tests.support import rows
from tillwise import catalog

DAY = "2024-11-29"
JUST_AFTER = "2024-11-29 00:00:00.000001"


@pytest.fixture
def result(spark, chain_with):
    """Return a helper that runs a job on the small chain with the given lines and tables.

    The helper collects the result rows, optionally selecting only the named columns.
    """

    def run(
        job_name: str, lines: list[tuple], columns: str = "", **tables
    ) -> list[tuple]:
        data_dir = chain_with(till_lines=lines, **tables)
        return rows(catalog.jobs()[job_name](spark, data_dir), *columns.split())

    return run


def test_priced_lines_keep_unlisted_stores_and_drop_unlisted_products(result):
    lines = [
        line(1, DAY, "S77", "X1", -2),
        line(2, DAY, "S01", "X6", 1),
        line(3, DAY, "S01", "X9", 1),
    ]
    actual = result("priced_lines", lines, "sales_code store_name revenue")
    assert actual == [(1, None, -1000), (2, "North Market", None)]


def test_recipient_without_daily_match_has_null_ytd_kpis(result):
    lines = [line(1, DAY, "S01", "X1", 1), line(2, DAY, "S01", "X9", 1)]
    lines += [
        line(3, "2024-05-01", "S02", "X1", 1),
        line(4, JUST_AFTER, "S02", "X1", 1),
    ]
    actual = result("recipient_kpis", lines, "source_row avg_ticket_daily revenue_ytd")
    assert actual == [(1, 250, 500), *((row, None, None) for row in range(2, 8))]


def test_chain_rollup_counts_distinct_products_globally_and_sale_codes_per_store(
    result,
):
    lines = [
        line(1, "2024-01-31 23:59", "S01", "X1", 1),
        line(1, "2024-02-01", "S01", "X1", 1),
    ]
    actual = result("kpi_rollup", [*lines, line(1, "2024-02-01", "S02", "X1", 1)])
    assert actual[:3] == [
        ("chain_month", "2024-01", "ALL", 500, 1, 1, 500),
        ("chain_month", "2024-02", "ALL", 1000, 1, 2, 500),
        ("chain_year", "2024", "ALL", 1500, 1, 2, 750),
    ]


def test_profile_counts_empty_string_as_padded_but_not_leading_tab(result):
    lines = [
        line(1, DAY, store, "X1", 1) for store in ("a", "a", "A", "a ", "", "\ta", None)
    ]
    actual = result("input_profile", lines)
    assert len(actual) == 15 and ("till_lines", "store_id", 7, 1, 5, 2, 2) in actual


def test_unmatched_key_suggestion_ignores_only_spaces_and_ascii_case(result):
    lines = [
        line(1, DAY, " s01", "X1", None),
        line(1, None, "é", "X1", 2, received=DAY),
    ]
    stores = [("S01", None), ("s01", None), ("É", None)]
    actual = result(
        "unmatched_keys", lines, "id_value units first_seen suggestion", stores=stores
    )
    assert actual == [(" s01", 0, at(DAY), "S01"), ("é", 2, None, None)]


def test_reconciliation_assigns_first_matching_reason(result):
    sales = [
        (None, "X9"),
        ("S77", "X9"),
        ("S77", "X1"),
        ("S06", "X2"),
        ("S01", "X3"),
        ("S02", "X9"),
    ]
    lines = [line(1, DAY, store, product, 1) for store, product in sales]
    assert result(
        "revenue_reconciliation", [*lines, line(1, "2024-01-01", "S02", "X4", 1)]
    ) == [
        ("idle_store", 1, 1, 100),
        ("no_store", 1, 1, 0),
        ("reported", 1, 1, 150),
        ("unknown_product", 2, 2, 0),
        ("unlisted_store", 1, 1, 500),
        ("unmanaged_store", 1, 1, 250),
    ]


def test_duplicate_audit_requires_sale_code_but_allows_null_store(result):
    duplicates = [
        line(1, DAY, None, "X4", 2, received) for received in (DAY, DAY, "2024-12-01")
    ]
    null_code_lines = [line(None, DAY, "S01", "X1", 1)] * 2
    actual = result(
        "repeated_lines_audit",
        duplicates + null_code_lines,
        "copies arrivals excess_revenue",
    )
    assert actual == [(3, 2, 400)]


def test_sale_code_conflicts_ignore_time_of_day_and_null_store(result):
    lines = [line(1, DAY, "S01", "X1", 1), line(1, "2024-11-29 23:59", None, "X1", 1)]
    lines += [line(2, None, store, "X1", 1, received=DAY) for store in ("S01", "s01")]
    assert result("sale_code_conflicts", lines) == [(2, 2, 0, None, None, 2)]


def test_late_arrival_starts_at_6am_and_excludes_non_midnight_sales(result):
    lines = [
        line(1, DAY, "S01", "X1", 1, received="2024-11-30 05:59:59"),
        line(2, DAY, "S01", "X2", 1, received="2024-11-30 06:00"),
        line(3, JUST_AFTER, "S01", "X4", 1, received="2024-12-24"),
    ]
    assert result("missed_daily_lines", lines) == [
        ("S01", date(2024, 11, 1), 3, 1, 1, 350, 1)
    ]


def test_late_line_causes_drift_in_each_month_end_snapshot_that_missed_it(result):
    late_line = line(1, "2024-01-31", "S01", "X4", 1, received="2024-03-01 06:00")
    assert result(
        "snapshot_drift", [line(1, "2024-01-02", "S01", "X1", 1), late_line]
    ) == [
        (month_end, "S01", 1, 500, 600, 1, 1)
        for month_end in (date(2024, 1, 31), date(2024, 2, 29))
    ]


def test_recipient_coverage_reports_first_failed_check_per_store(result):
    store_emails = [
        ("A", "a@example.org"),
        ("A", " A@EXAMPLE.ORG"),
        ("B", " "),
        ("D", "d@example.org"),
    ]
    actual = result(
        "recipient_coverage",
        [
            line(1, DAY, "A", None, 1),
            line(1, JUST_AFTER, "D", "X1", 1),
            line(1, DAY, "E", "X1", 1),
        ],
        "addresses finding",
        stores=[(store, None) for store in "ABCD"],
        recipients=[
            (row, store, None, email) for row, (store, email) in enumerate(store_emails)
        ],
    )
    assert actual == [
        (0, "no_address"),
        (0, "no_recipient"),
        (0, "unlisted"),
        (1, "no_sales"),
        (1, "ok"),
    ]


def test_duplicate_log_row_is_not_counted_as_duplicate_delivery(result):
    attempts = [(1, 27, "A", "sent"), (1, 27, "A", "sent"), (2, 27, None, None)]
    attempts += [(3, 29, "A", "sent"), (4, 29, "A", "sent"), (5, 29, "B", "Sent")]
    log = [
        (n, at(DAY), date(2024, 11, day), to, None, status, None)
        for n, day, to, status in attempts
    ]
    columns = "attempts delivered doubled undelivered skipped"
    assert result("delivery_audit", [], columns, mail_log=log) == [
        (2, 1, 0, 1, 0),
        (3, 1, 1, 1, 1),
    ]


def test_rolling_windows_use_calendar_days_across_year_boundary(result):
    product_by_day = {
        "2023-12-26": "X1",
        "2024-01-01": "X4",
        "2024-01-02": "X4",
        "2024-01-23": "X9",
    }
    lines = [line(1, day, "S01", product, 1) for day, product in product_by_day.items()]
    assert [row[2:] for row in result("rolling_store_kpis", lines)] == [
        (500, 500, 500, 1, 1),
        (100, 600, 600, 2, 2),
        (100, 200, 700, 2, 3),
        (0, 0, 200, 2, 3),
    ]


def test_hit_rate_counts_exact_target_but_not_null_average_ticket(result):
    on_target_lines = [line(n // 2, DAY, "S01", f"X{n + 1}", 1) for n in range(4)]
    other_lines = [
        line(None, "2024-11-01", "S01", "X5", 1),
        line(9, "2024-11-02", "S01", "X9", 1),
    ]
    actual = result("target_hit_rates", on_target_lines + other_lines)
    assert actual == [("S01", date(2024, 11, 1), 2, 2, 1, 1, 1, 0.5)]


def test_annual_target_date_uses_end_of_day_totals_and_ignores_later_returns(result):
    sales = [
        ("2024-03-01", 1000),
        ("2024-03-01 18:00", -1),
        ("2024-03-02", 1),
        ("2024-03-03", -500),
    ]
    actual = result(
        "annual_target_dates", [line(1, day, "S01", "X5", n) for day, n in sales]
    )
    assert actual == [("S01", 2024, 825_000, 0.5, date(2024, 3, 2), 1, None)]


def test_rank_movement_compares_only_consecutive_weeks(result):
    sales = [
        ("11-03", "S01", 1),
        ("11-03", "S02", 1),
        ("11-04", "S02", 1),
        ("11-11", "S01", 1),
    ]
    lines = [line(1, f"2024-{day}", store, "X1", units) for day, store, units in sales]
    assert result("rank_movement", [*lines, line(1, "2024-11-17", "S02", "X1", 2)]) == [
        (date(2024, 10, 28), "S01", 500, 1, None, None, 1),
        (date(2024, 10, 28), "S02", 500, 2, None, None, 2),
        (date(2024, 11, 4), "S02", 500, 1, 2, 1, 1),
        (date(2024, 11, 11), "S01", 500, 2, None, None, 1),
        (date(2024, 11, 11), "S02", 1000, 1, 1, 0, 1),
    ]


def test_ticket_percentiles_use_nearest_rank_method(result):
    lines = [
        line(code, DAY, "S01", "X4", units) for code, units in enumerate([-1, 2, 5, 9])
    ]
    actual = result("ticket_distribution", [*lines, line(9, DAY, "S01", "X9", 1)])
    assert actual == [("S01", 5, -100, 0, 200, 900, 900, 0.4)]


def test_top_products_break_ties_by_id_and_have_null_share_for_zero_total(result):
    units_by_product = {"X1": 1, "X2": 2, "X3": 0, "X4": -10, "X5": 0, "X6": 7}
    lines = [
        line(1, DAY, "S01", product, units)
        for product, units in units_by_product.items()
    ]
    actual = result("top_products_per_store", lines, "position product_id share")
    assert actual == [
        (n, product, None) for n, product in enumerate("X1 X2 X3 X5 X6".split(), 1)
    ]


def test_abc_class_changes_when_preceding_cumulative_share_reaches_threshold(result):
    units_by_product = {"X1": 16, "X3": 10, "X4": 5, "X2": -1}
    lines = [
        line(1, DAY, None, product, units)
        for product, units in units_by_product.items()
    ]
    actual = result(
        "product_abc_classes", lines, "product_id cumulative_share abc_class"
    )
    assert actual == [("X1", 0.8, "A"), ("X3", 0.95, "B"), ("X4", 1, "C")]


def test_return_rate_can_exceed_one_and_is_null_without_sales(result):
    sales = [("S01", "X1", 2), ("S01", "X1", -1), (None, "X1", -2), ("S02", "X9", -1)]
    actual = result("product_return_rates", [line(1, DAY, *sale) for sale in sales])
    assert actual == [("X1", 2, 3, 1.5, 1, 1500), ("X9", 0, 1, None, 1, 0)]


def test_assortment_gaps_suggest_only_listed_products_sold_by_listed_stores(result):
    sales = [
        ("A", "X2", -1),
        ("A", "X9", 1),
        ("B", "X2", 1),
        ("B", "X1", 0),
        ("Z", "X3", 1),
    ]
    lines = [line(1, DAY, *sale) for sale in sales]
    stores = [(store, None) for store in "ABC"]
    assert result("assortment_gaps", lines, stores=stores) == [
        ("A", 1, "X1", 1, 118),
        ("C", 1, "X2", 2, 120),
        ("C", 2, "X1", 1, 120),
    ]


def test_elasticity_requires_eight_weeks_with_price_effective_at_week_start(result):
    sundays = [str(date(2024, 1, 7) + timedelta(weeks=week)) for week in range(8)]
    lines = [
        line(1, sunday, "S01", product, units)
        for sunday, x1_units in zip(sundays, [4] * 4 + [1] * 4)
        for product, units in (("X1", x1_units), ("X2", 10 - x1_units))
    ]
    prices = [("X1", sundays[0], 10), ("X1", sundays[4], 20)]
    prices += [("X2", f"{sundays[0]} 00:00:01", 10), ("X2", sundays[4], 20)]
    edits = [
        (n, key, at(day), None, Decimal(p), None)
        for n, (key, day, p) in enumerate(prices)
    ]
    assert result("price_elasticity", lines, price_edits=edits) == [
        ("X1", 8, 2, pytest.approx(-2))
    ]


def test_feed_dates_deduplicate_redelivered_records(result):
    feed = [(record_id, at(DAY), "1,2024/11/29,S01,X1,1") for record_id in (1, 1, 2)]
    assert result("feed_dates", [], till_feed=feed) == [("2024/11/29", 2, at(DAY))]


def test_workbook_path_collisions_are_case_insensitive(result):
    stores = [("A", "Twin"), ("B", "TWIN"), ("C", "Solo"), ("D", None), ("E", None)]
    actual = result("workbook_paths", [], "store_id collides", stores=stores)
    assert [collides for _, collides in actual] == [True, True, False, False, False]


def test_store_target_override_applies_until_reset_by_null_entry(result):
    overrides = [
        (1, "revenue", Decimal(1), date(2024, 1, 1)),
        (2, "revenue", None, date(2024, 11, 29)),
        (3, "avg_ticket", Decimal(900), date(2024, 6, 1)),
        (4, "avg_ticket", Decimal("0.10"), date(2024, 6, 1)),
        (5, "distinct_products", Decimal(0), date(2024, 11, 30)),
    ]
    actual = result(
        "own_target_scorecard",
        [line(code, DAY, "S01", "P", 1) for code in range(3)],
        "store_id period kpi target origin status",
        products=[("P", None, Decimal("0.10"))],
        store_targets=[
            (entry_id, "S01", "daily", *rest) for entry_id, *rest in overrides
        ],
    )
    assert [row[2:] for row in actual[:3]] == [
        ("avg_ticket", 0.1, "own", "green"),
        ("distinct_products", 4, "chain", "red"),
        ("revenue", 1000, "chain", "red"),
    ]

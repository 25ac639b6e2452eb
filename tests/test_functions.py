"""Tests for column expressions, using plain Python as the reference implementation."""

from __future__ import annotations

import html
import re
import sys
import unicodedata
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillwise.functions import dates, naming, numbers, text

fast_hypothesis_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def evaluate(spark, column_fn, values, data_type="string") -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


@fast_hypothesis_settings
@given(st.lists(st.floats(-1e12, 1e12), min_size=50))
@example([2.675, 0.125, 0.375, -1234.5, 499.996, 1_651_000.0])
def test_format_currency_matches_python_formatting(spark, amounts):
    actual = evaluate(spark, numbers.format_currency, amounts, "double")
    assert actual == [f"${amount:,.2f}" for amount in amounts]


def test_format_count_truncates_and_omits_separators(spark):
    assert evaluate(spark, numbers.format_count, [1200.9, None], "double") == [
        "1200",
        None,
    ]


def test_target_status_is_inclusive_and_uses_unrounded_value(spark):
    values = [500.0, 499.996, None]
    actual = evaluate(
        spark, lambda value: numbers.target_status(value, 500), values, "double"
    )
    assert actual == ["green", "red", "no_data"]


@fast_hypothesis_settings
@given(
    st.lists(
        st.tuples(st.integers(-(10**20), 10**20), st.integers(1, 10**17)), min_size=30
    )
)
@example(
    [
        (10010, 1),
        (30030, 3),
        (-1, 3),
        (-2, 6),
        (10**16, 10**16 + 1),
        (10**16 - 1, 10**16),
    ]
)
def test_quotient_sort_keys_match_exact_fraction_order(spark, fractions):
    data = [
        (i, Decimal(cents) / 100, count) for i, (cents, count) in enumerate(fractions)
    ]
    df = spark.createDataFrame(data, "i int, money decimal(38,2), count long")
    sorted_df = df.orderBy(
        *numbers.quotient_sort_keys(F.col("money"), F.col("count")), "i"
    )
    expected = sorted(range(len(fractions)), key=lambda i: Fraction(*fractions[i]))
    assert [row.i for row in sorted_df.collect()] == expected


def test_casefold_matches_python_for_all_cased_characters(spark):
    characters = map(chr, range(sys.maxunicode + 1))
    cased = "".join(
        c for c in characters if c != c.casefold() or unicodedata.category(c) == "Ll"
    )
    names = [cased[start : start + 40] for start in range(0, len(cased), 40)]
    names += ["ΟΔΟΣ", "Plain", ""]
    assert evaluate(spark, text.casefold, [*names, None]) == [
        *map(str.casefold, names),
        None,
    ]


def test_first_name_splits_on_first_ascii_space(spark):
    names = ["Cy de la Cruz", "Bo", " Al", "Jo\u00a0Ann Lee", "", None]
    assert evaluate(spark, text.first_name, names) == [
        "Cy",
        "Bo",
        "",
        "Jo\u00a0Ann",
        "",
        None,
    ]


def test_escape_html_escapes_markup_and_replaces_control_characters(spark):
    actual = evaluate(spark, text.escape_html, ["A & <B> \"C\" 'D' &amp;", "bell\x07"])
    assert actual == [html.escape("A & <B> \"C\" 'D' &amp;"), "bell\ufffd"]


@pytest.mark.parametrize("mailbox", ["qa", "q$1\\a"])
def test_redirect_address_rewrites_only_placeholders(spark, mailbox):
    # These addresses are fictitious.
    addresses = [
        "email+a@address.example; email+@address.example",
        "email+a@old.example; email+b@address.example",
        "Email+a@address.example email+a@addressXexample",
        "email+a\nb@address.example email+a\rb\u2028@address.example",
    ]
    actual = evaluate(
        spark,
        lambda address: text.redirect_address(
            address, f"{mailbox}@in.test", "address.example"
        ),
        addresses,
    )
    placeholder = re.compile(r"email\+([^\n]*?)@address\.example")
    assert actual == [
        placeholder.sub(lambda m: f"{mailbox}+{m[1]}@in.test", a) for a in addresses
    ]


def test_is_safe_slug_rejects_path_traversal_and_invalid_names(spark):
    unsafe = [None, "", ".", "..", "a/b", "a\\b", "a\nb", "a\x7fb", "a\x85b", "é" * 101]
    safe = ["a", "...", "a..b", "é" * 100, "a_&_<b>"]
    expected = [False] * len(unsafe) + [True] * len(safe)
    assert evaluate(spark, naming.is_safe_slug, unsafe + safe) == expected


def test_unsafe_names_are_hashed_to_unique_folders(spark):
    folders = evaluate(
        spark, naming.own_folder, ["north_1", "..", "", "a/b", "a\n", "x" * 500]
    )
    assert folders[0] == "north_1" and len(set(folders)) == 6
    assert all(re.fullmatch("~[0-9a-f]{64}", folder) for folder in folders[1:])


def test_report_period_on_january_first_covers_previous_year(spark):
    [period] = evaluate(spark, dates.report_period, [date(2024, 1, 1)], "date")
    assert period == (
        date(2023, 12, 31),
        2023,
        datetime(2023, 1, 1),
        datetime(2023, 12, 31),
    )

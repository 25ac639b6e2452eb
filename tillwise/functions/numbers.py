"""Column expressions for totals, ratios and number formatting.

Monetary values stay decimal until output, so totals never depend on how rows are partitioned.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def money(amount: float) -> Column:
    """Return ``amount`` as a decimal literal so that comparisons with revenue are exact."""
    return F.lit(Decimal(str(amount))).cast("decimal(18,2)")


def zero_if_null(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Sum ``amount``, optionally filtered by ``where``; return 0 if there are no non-null values."""
    return zero_if_null(
        F.sum(amount if where is None else F.when(where, _to_column(amount)))
    )


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is 0."""
    return F.try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def as_double(name: str) -> Column:
    """Cast the named column to double, the output type for monetary values."""
    return F.col(name).cast("double").alias(name)


def average_ticket(revenue: Column | str, sale_count: Column | str) -> Column:
    """Return revenue per distinct sale (not per line), or null for a store with no sale codes."""
    return safe_divide(revenue, sale_count)


def quotient_sort_keys(amount: Column, count: Column) -> list[Column]:
    """Return sort keys that order ``amount / count`` exactly; all are null if ``count`` is 0.

    Floating-point error would make 100.10 / 1 differ from 300.30 / 3. The keys are the whole cents
    followed by two 18-digit groups from long division, enough to distinguish any unequal quotients.
    """
    divisor = F.when(count != 0, count)
    cents = (amount * 100).cast("decimal(38,0)")
    remainder = F.pmod(cents, divisor).cast("decimal(19,0)")
    keys = [(cents - remainder) / divisor]
    for _ in range(2):
        scaled_remainder = remainder * 10**18
        keys.append(F.call_function("div", scaled_remainder, divisor))
        remainder = (scaled_remainder % divisor).cast("decimal(19,0)")
    return keys


def target_status(value: Column, target: Column | float) -> Column:
    """Return ``green`` if the unrounded value meets the target, ``no_data`` if null, else ``red``."""
    return (
        F.when(value.isNull(), "no_data")
        .when(value >= target, "green")
        .otherwise("red")
    )


def format_currency(amount: Column) -> Column:
    """Format an amount like ``$1,234.50`` or ``$-5.00``, using half-even rounding."""
    return F.concat(F.lit("$"), F.format_number(amount, 2))


def format_count(count: Column) -> Column:
    """Format a count without thousands separators, truncating any fractional part."""
    return count.cast("long").cast("string")

"""Arithmetic expressions that propagate nulls and never raise on division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expm1,
    greatest,
    least,
    lit,
    log1p,
    rint,
    try_divide,
    when,
)

MONTHS_PER_YEAR = 12


def clip(value: Column, low: float, high: float | None = None) -> Column:
    """Clip a value to a range. Preserves nulls, which ``greatest`` and ``least`` alone would not."""
    clipped = greatest(value, lit(low))
    if high is not None:
        clipped = least(clipped, lit(high))
    return when(value.isNotNull(), clipped)


def round_half_even(value: Column, digits: int = 2) -> Column:
    """Scale, round half to even and scale back in double precision, matching NumPy: 31.745 rounds to 31.74."""
    scale = 10.0**digits
    return rint(value * scale) / scale


def finite_or_null(value: Column) -> Column:
    """Replace NaN and +/-infinity with null. Spark orders NaN above infinity, so one comparison covers all three."""
    return when(F.abs(value) < float("inf"), value)


def percent_of(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return try_divide(part, total) * 100


def percent_change(new: Column, old: Column) -> Column:
    """Return the percentage change from ``old`` to ``new``."""
    return percent_of(new - old, old)


def annuity_payment(principal: Column, annual_rate_pct: Column, years: int) -> Column:
    """Return the fixed monthly payment on an amortizing loan, or null if the rate is negative."""
    monthly_rate = annual_rate_pct / (100 * MONTHS_PER_YEAR)
    months = years * MONTHS_PER_YEAR
    payment_factor = try_divide(monthly_rate, -expm1(-months * log1p(monthly_rate)))
    return finite_or_null(
        principal
        * when(monthly_rate == 0, 1 / months).when(monthly_rate > 0, payment_factor)
    )


def gross_yield(monthly_rent: Column, price: Column) -> Column:
    """Return annual rent as a percentage of the price, before costs."""
    return finite_or_null(percent_of(monthly_rent * float(MONTHS_PER_YEAR), price))

"""Monetary amounts, ratios and date keys. Amounts stay decimal; only ratios use floating point."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(38,2)"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def amount(value: Column | str) -> Column:
    """Cast ``value`` to the decimal type used for all reported amounts."""
    return _to_column(value).cast(AMOUNT_TYPE)


def coalesce_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def total(value: Column | str) -> Column:
    """Sum an amount column, returning 0 if there are no non-null values."""
    return amount(coalesce_zero(F.sum(value)))


def line_revenue() -> Column:
    """Compute order line revenue at the price charged, which may differ from the list price."""
    return F.col("quantity") * F.col("unit_price")


def safe_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Divide as doubles to avoid decimal rounding, returning null if ``divisor`` is 0."""
    return F.try_divide(
        _to_column(dividend).cast("double"), _to_column(divisor).cast("double")
    )


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date, "month")


def month_range(start: Column, end: Column) -> Column:
    """Return the first day of each month from ``start``'s month to ``end``'s month, inclusive.

    Stepping a date by a month interval would depend on the session time zone, and can drop the
    last month in zones with a DST transition at midnight.
    """
    months = (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
    return F.transform(
        F.sequence(F.lit(0), months), lambda n: F.add_months(month_start(start), n)
    )


def date_key(date: Column | str) -> Column:
    """Return the date as a yyyyMMdd integer key, or 0 if it is null."""
    return coalesce_zero(
        F.year(date) * 10_000 + F.month(date) * 100 + F.dayofmonth(date)
    )

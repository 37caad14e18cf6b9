"""Series windows: trailing means and change against an earlier row, counted
in rows or in calendar periods.

Row windows count rows within each series ordered by the given columns
(nulls first), so after a gap they reach further back. Calendar windows use
a period number (consecutive periods differ by one) as a range frame, so a
missing period never shifts the comparison; a change needs exactly one row
at the earlier period. Means and changes are rounded half away from zero to
two places from the exact value. All windows over the same series and order
share one shuffle and one sort. ``decimal`` is as in ``exact_mean``.
"""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from larder.functions.numbers import exact_mean, pct_change


def series_order(keys: list[str], order: list[Column]):
    return Window.partitionBy(*keys).orderBy(*[o.asc_nulls_first() for o in order])


def rolling_mean(value: Column, keys: list[str], order: list[Column], rows: int, decimal: Column | None = None) -> Column:
    """Mean of the non-null values of the row and up to ``rows - 1`` rows before it."""
    w = series_order(keys, order).rowsBetween(-(rows - 1), 0)
    return exact_mean(value, w, decimal)


def period_change(value: Column, keys: list[str], order: list[Column], rows_back: int) -> Column:
    """Percent change against the value ``rows_back`` rows earlier."""
    return pct_change(value, F.lag(value, rows_back).over(series_order(keys, order)))


def calendar_mean(value: Column, keys: list[str], period: Column, periods: int, decimal: Column | None = None) -> Column:
    """Mean of the non-null values of the series within the last ``periods``
    calendar periods up to this one; null for a null period."""
    w = Window.partitionBy(*keys).orderBy(period).rangeBetween(-(periods - 1), 0)
    return F.when(period.isNotNull(), exact_mean(value, w, decimal))


def calendar_change(value: Column, keys: list[str], period: Column, periods_back: int) -> Column:
    """Percent change against the series' single row exactly ``periods_back``
    periods earlier; null without exactly one such row or for a null period."""
    w = Window.partitionBy(*keys).orderBy(period).rangeBetween(-periods_back, -periods_back)
    prev = F.when(F.count(F.lit(1)).over(w) == 1, F.max(value).over(w))
    return F.when(period.isNotNull(), pct_change(value, prev))

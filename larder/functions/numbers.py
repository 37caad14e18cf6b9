"""Measures read from text, and arithmetic rounded exactly.

Doubles are turned into decimals before dividing or averaging, so that
rounding half away from zero to two places works on the exact value rather
than on binary floating-point error.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

# A finite decimal number, optionally signed, optionally with an exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Decimal type used for exact arithmetic on measures.
EXACT = "decimal(24,6)"

_INF = float("inf")


def to_measure(text: Column) -> Column:
    """Text trimmed of spaces and read as a finite double; null when null,
    non-numeric, NaN or infinite."""
    trimmed = F.trim(text)
    value = trimmed.try_cast("double")
    return F.when(
        trimmed.rlike(NUMBER_PATTERN) & ~F.isnan(value) & (F.abs(value) < F.lit(_INF)),
        value,
    )


def exact(value: Column) -> Column:
    """A double as an exact decimal (its shortest decimal form); null when the
    decimal type can't hold it, so that no digit is ever dropped."""
    decimal = value.try_cast(EXACT)
    return F.when(decimal.cast("double") == value, decimal)


def round2(value: Column) -> Column:
    """Round a decimal half away from zero to 2 places and return a double."""
    return F.round(value, 2).cast("double")


def pct_change(cur: Column, prev: Column) -> Column:
    """``(cur - prev) / prev * 100`` rounded half away from zero to 2 places;
    null when either side is null or ``prev`` is 0."""
    exact_result = round2(F.try_divide((exact(cur) - exact(prev)) * F.lit(100), exact(prev)))
    # Values too large for the exact type fall back to double arithmetic.
    double_result = F.round(F.try_divide((cur - prev) * F.lit(100.0), prev), 2)
    return F.when(
        cur.isNotNull() & prev.isNotNull() & (prev != F.lit(0.0)),
        F.coalesce(exact_result, double_result),
    )


def _aggregate(value: Column, function, window: WindowSpec | None, decimal: Column | None = None) -> tuple[Column, Column, Column]:
    """Whether some value has no exact decimal, and the aggregates of the
    decimals and of the doubles."""
    over = (lambda c: c) if window is None else (lambda c: c.over(window))
    decimal = exact(value) if decimal is None else decimal
    return over(F.count(value)) > over(F.count(decimal)), over(function(decimal)), over(function(value))


def exact_mean(value: Column, window: WindowSpec | None = None, decimal: Column | None = None) -> Column:
    """Mean of the non-null values of a group or window, rounded half away from
    zero to 2 places; null when every value is null. ``decimal`` may name a column
    that holds ``exact(value)``, so that several windows share the conversion."""
    inexact, decimal, double = _aggregate(value, F.avg, window, decimal)
    return F.when(inexact, F.round(double, 2)).otherwise(round2(decimal))


def exact_sum(value: Column, window: WindowSpec | None = None) -> Column:
    """Sum of the non-null values of a group or window, as a double."""
    inexact, decimal, double = _aggregate(value, F.sum, window)
    return F.when(inexact, double).otherwise(decimal.cast("double"))


def exact_gap(high: Column, low: Column) -> Column:
    """``high - low`` rounded half away from zero to 2 places."""
    return F.coalesce(round2(exact(high) - exact(low)), F.round(high - low, 2))


def ratio_pct(part: Column, whole: Column) -> Column:
    """``part / whole * 100`` as a double; null when ``whole`` is 0 or null."""
    return F.when(whole != F.lit(0.0), F.try_divide(part * F.lit(100.0), whole))

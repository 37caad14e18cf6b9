"""Period texts (``yyyy-MM`` months, ``yyyy-Qn`` quarters) and calendar helpers."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# A monthly period: four-digit year, '-', two-digit month 01-12.
MONTH_PATTERN = r"^[0-9]{4}-(0[1-9]|1[0-2])\z"
# A quarterly period: four-digit year, '-Q', quarter digit 1-4.
QUARTER_PATTERN = r"^[0-9]{4}-Q[1-4]\z"


def is_valid_month(period: Column) -> Column:
    """True when the text is a valid ``yyyy-MM`` month, false otherwise (never null)."""
    return F.coalesce(period.rlike(MONTH_PATTERN), F.lit(False))


def is_valid_quarter(period: Column) -> Column:
    """True when the text is a valid ``yyyy-Qn`` quarter, false otherwise (never null)."""
    return F.coalesce(period.rlike(QUARTER_PATTERN), F.lit(False))


def parse_month(period: Column) -> Column:
    """First day of a ``yyyy-MM`` month as a date; null for anything else."""
    return F.when(
        is_valid_month(period),
        F.make_date(
            F.substring(period, 1, 4).cast("int"),
            F.substring(period, 6, 2).cast("int"),
            F.lit(1),
        ),
    )


def month_number(date: Column) -> Column:
    """Months since year 0 (``year * 12 + month - 1``): consecutive months differ by one."""
    return F.year(date) * 12 + F.month(date) - 1


def quarter_number(period: Column) -> Column:
    """Quarters since year 0 for a valid ``yyyy-Qn`` text, else null."""
    return F.when(
        is_valid_quarter(period),
        F.substring(period, 1, 4).cast("int") * 4 + F.substring(period, 7, 1).cast("int") - 1,
    )


def quarter_text(year: Column, quarter: Column) -> Column:
    """``yyyy-Qn`` text for a year and a quarter number."""
    return F.concat(F.lpad(year.cast("string"), 4, "0"), F.lit("-Q"), quarter.cast("string"))


def utc_wall_clock(ts: Column) -> Column:
    """The UTC wall-clock reading of a timestamp as ``timestamp_ntz``, whatever
    the session time zone, so date parts come out in UTC."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))


def utc_instant(text: str) -> Column:
    """A literal timestamp for a ``yyyy-MM-dd HH:mm:ss`` text read as UTC."""
    moment = datetime.fromisoformat(text).replace(tzinfo=timezone.utc)
    return F.timestamp_micros(F.lit(int(moment.timestamp() * 1_000_000)))


def week_start(date: Column) -> Column:
    """The Monday on or before a date."""
    return F.date_sub(date, (F.dayofweek(date) + 5) % 7)

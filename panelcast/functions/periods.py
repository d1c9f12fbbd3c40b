"""Column expressions that read period text and years.

All expressions are built-in Spark functions, so they stay inside whole-stage
code generation and behave the same with ANSI mode on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Years a valid observation may carry.
FIRST_VALID_YEAR = 1950
LAST_VALID_YEAR = 2100

# Exact period forms per frequency code: a year, a quarter 1-4, a month 01-12.
ANNUAL_FORM = r"^[0-9]{4}\z"
QUARTER_FORM = r"^[0-9]{4}-Q[1-4]\z"
MONTH_FORM = r"^[0-9]{4}-(0[1-9]|1[0-2])\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def in_year_range(year: Column) -> Column:
    return year.between(FIRST_VALID_YEAR, LAST_VALID_YEAR)


def trimmed_year(time: Column | str) -> Column:
    """Year of an annual period whose text, after trimming spaces, is an integer
    in the valid range; NULL otherwise (``2019.0``, ``2O19``, ``2019-Q3`` ...)."""
    t = F.trim(_col(time))
    year = F.when(t.rlike(r"^[+-]?[0-9]+\z"), t.try_cast("int"))
    return F.when(in_year_range(year), year)


def period_parts(frequency: Column | str, time: Column | str) -> Column:
    """Struct ``(year, quarter, month)`` read from a period text by its frequency.

    ``A`` needs ``YYYY``, ``Q`` needs ``YYYY-Qn`` and ``M`` needs ``YYYY-MM``;
    codes and text are matched exactly, so padding, lower case or a form that
    does not fit the code gives all-NULL parts.
    """
    f, t = _col(frequency), _col(time)
    year4 = F.substring(t, 1, 4).try_cast("int")
    annual = (f == "A") & t.rlike(ANNUAL_FORM)
    quarterly = (f == "Q") & t.rlike(QUARTER_FORM)
    monthly = (f == "M") & t.rlike(MONTH_FORM)
    month = F.when(monthly, F.substring(t, 6, 2).try_cast("int"))
    quarter = F.when(quarterly, F.substring(t, 7, 1).try_cast("int")).when(
        monthly, F.floor((month + 2) / 3).cast("int")
    )
    year = F.when(annual | quarterly | monthly, year4)
    return F.struct(year.alias("year"), quarter.alias("quarter"), month.alias("month"))


def period_end_by_form(time: Column | str) -> Column:
    """End of the period written as ``YYYY``, ``YYYY-Qn`` or ``YYYY-MM`` (exact
    forms, any frequency code), as a UTC timestamp: the first instant after the
    period.  NULL for any other text."""
    t = _col(time)
    year = F.substring(t, 1, 4).try_cast("int")
    next_month = (
        F.when(t.rlike(ANNUAL_FORM), F.lit(13))
        .when(t.rlike(QUARTER_FORM), F.substring(t, 7, 1).try_cast("int") * 3 + 1)
        .when(t.rlike(MONTH_FORM), F.substring(t, 6, 2).try_cast("int") + 1)
    )
    return year_month_start(year, next_month)


def year_end(year: Column | str) -> Column:
    """First instant after calendar year ``year``, UTC."""
    return year_month_start(_col(year), F.lit(13))


def year_month_start(year: Column, month: Column) -> Column:
    """UTC timestamp of the first day of ``month`` in ``year``; month 13 rolls over."""
    rolled_year = F.when(month > 12, year + 1).otherwise(year)
    rolled_month = F.when(month > 12, month - 12).otherwise(month)
    return F.try_make_timestamp(
        rolled_year, rolled_month, F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC")
    )


def seconds_between(later: Column, earlier: Column) -> Column:
    """Exact difference of two timestamps in seconds, as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(days)

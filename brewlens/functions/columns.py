"""Column expressions shared by every report.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation and never send rows through Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sales span covered by the exports and the reporting year most reports use.
SPAN_START = "2023-01-01"
SPAN_END = "2025-01-01"
YEAR_START = "2024-01-01"
YEAR_END = "2025-01-01"
SPAN_LAST_DAY = "2024-12-31"

MONEY = "decimal(38,4)"
AMOUNT = "decimal(38,2)"


def ts(value: str | dt.date | dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal (branch wall-clock time)."""
    return F.lit(str(value)).cast("timestamp_ntz")


def day(value: str | dt.date) -> Column:
    """A DATE literal."""
    return F.lit(str(value)).cast("date")


def day_after(value: str) -> str:
    """The day after an ISO date."""
    return (dt.date.fromisoformat(value) + dt.timedelta(days=1)).isoformat()


def month_after(value: str) -> str:
    """The first day of the month after an ISO date's."""
    return (dt.date.fromisoformat(value).replace(day=1) + dt.timedelta(days=32)).replace(day=1).isoformat()


def in_period(col: str | Column, start: str | None, end: str | None) -> Column:
    """``start <= col < end`` on a timestamp column; either bound may be omitted."""
    c = F.col(col) if isinstance(col, str) else col
    cond = F.lit(True)
    if start is not None:
        cond = cond & (c >= ts(start))
    if end is not None:
        cond = cond & (c < ts(end))
    return cond


def discount(col: str = "discount_rate") -> Column:
    """The discount applied to a line: NULL counts as 0 and anything above 1 as 1."""
    zero = F.lit(0).cast("decimal(3,2)")
    one = F.lit(1).cast("decimal(3,2)")
    return F.least(F.coalesce(F.col(col), zero), one)


def net_amount(gross: str = "gross_amount", rate: str = "discount_rate") -> Column:
    """Net revenue of a line, ``gross × (1 − discount)``, in exact decimal arithmetic."""
    return F.col(gross) * (F.lit(1).cast("decimal(3,2)") - discount(rate))


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double; NULL when the denominator is 0 or NULL."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.try_divide(n.cast("double"), d.cast("double"))


def growth(current: str | Column, prior: str | Column) -> Column:
    """``current / prior − 1``; NULL when the prior value is 0 or NULL."""
    return ratio(current, prior) - F.lit(1.0)


def month_start(col: str | Column) -> Column:
    """First day of the month of a date or timestamp."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(c.cast("date"), "month")


def month_index(col: str | Column) -> Column:
    """``12 × year + month``: differences give whole calendar months."""
    c = F.col(col) if isinstance(col, str) else col
    return F.year(c) * 12 + F.month(c)


def money(c: Column) -> Column:
    """Cast an exact revenue figure to the reporting type decimal(38,4)."""
    return c.cast(MONEY)


def zero_if_null(c: Column, type_: str) -> Column:
    return F.coalesce(c, F.lit(0).cast(type_))


def open_on(day_col: Column, opened: str = "opened_on", closed: str = "closed_on") -> Column:
    """A branch is open on a day from ``opened_on`` up to, but not including, ``closed_on``."""
    return (F.col(opened) <= day_col) & (F.col(closed).isNull() | (F.col(closed) > day_col))

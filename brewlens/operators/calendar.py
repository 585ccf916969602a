"""Calendars built on the executors from the rows that need them.

A calendar is generated per row with ``explode(sequence(...))`` so it is a narrow,
per-row expansion; nothing is collected and no cross join is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewlens.functions import day


def days_between(start: Column, end_inclusive: Column) -> Column:
    """Array of every date from ``start`` to ``end_inclusive`` (empty if start > end)."""
    return F.when(start <= end_inclusive, F.sequence(start, end_inclusive, F.expr("interval 1 day"))).otherwise(
        F.array().cast("array<date>")
    )


def months_between_inclusive(first_month: Column, last_month: Column) -> Column:
    """Array of first-of-month dates from ``first_month`` to ``last_month``."""
    return F.when(first_month <= last_month, F.sequence(first_month, last_month, F.expr("interval 1 month"))).otherwise(
        F.array().cast("array<date>")
    )


def with_months(df: DataFrame, first: str, last: str, name: str = "month") -> DataFrame:
    """Repeat each row once per month from ``first`` to ``last`` (first days, inclusive)."""
    return df.withColumn(name, F.explode(months_between_inclusive(day(first), day(last))))


def with_days(df: DataFrame, first: str | Column, last: str | Column, name: str = "sale_date") -> DataFrame:
    """Repeat each row once per day from ``first`` to ``last`` inclusive."""
    f = day(first) if isinstance(first, str) else first
    lst = day(last) if isinstance(last, str) else last
    return df.withColumn(name, F.explode(days_between(f, lst)))

"""Shared column expressions."""

from brewlens.functions.columns import (
    AMOUNT,
    MONEY,
    SPAN_END,
    SPAN_LAST_DAY,
    SPAN_START,
    YEAR_END,
    YEAR_START,
    day,
    day_after,
    discount,
    growth,
    in_period,
    month_index,
    month_start,
    money,
    net_amount,
    open_on,
    ratio,
    ts,
    zero_if_null,
)

__all__ = [
    "AMOUNT", "MONEY", "SPAN_END", "SPAN_LAST_DAY", "SPAN_START", "YEAR_END", "YEAR_START", "day", "day_after", "discount",
    "growth", "in_period", "month_index", "month_start", "money", "net_amount", "open_on", "ratio", "ts",
    "zero_if_null",
]

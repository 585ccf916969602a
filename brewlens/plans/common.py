"""Building blocks shared by the member and revisit reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brewlens.functions import SPAN_END, SPAN_START
from brewlens.operators.versions import current_lines, latest_rows


def current_members(members: DataFrame) -> DataFrame:
    """One row per member from its latest profile version (rows equal in member_id and
    updated_at are identical copies)."""
    return latest_rows(members, ["member_id"], "updated_at")


def visits_of(lines: DataFrame) -> DataFrame:
    """Visit history from member lines: revenue, receipts, visit number and gap in days."""
    v = lines.groupBy("member_id", "sale_date").agg(
        F.sum("net").alias("revenue"), F.count_distinct("branch_id", "receipt_id").alias("receipts")
    )
    w = Window.partitionBy("member_id").orderBy("sale_date")
    return v.select(
        "member_id",
        "sale_date",
        "revenue",
        "receipts",
        F.row_number().over(w).cast("bigint").alias("visit_no"),
        F.datediff("sale_date", F.lag("sale_date").over(w)).cast("bigint").alias("gap_days"),
    )


def member_lines(t, start: str = SPAN_START, end: str = SPAN_END) -> DataFrame:
    return current_lines(t.pos_lines, start, end, members_only=True)



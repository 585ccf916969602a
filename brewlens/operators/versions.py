"""Keeping the current version of a row among re-sent copies and later corrections.

Exports resend whole batches and correct rows by sending a new row with the same key
and a later arrival time. The current row of a key is the one with the latest version
timestamp; rows equal in key and version timestamp are identical copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brewlens.functions import in_period, month_start, net_amount

LINE_KEY = ("branch_id", "receipt_id", "line_no")
RECEIPT_KEY = ("branch_id", "receipt_id")
TASK_LINES = 1_000_000  # lines that one task sorts and groups, about


def latest_rows(
    df: DataFrame,
    keys: Sequence[str],
    version_col: str,
    tiebreak: Sequence[Column] = (),
    cluster_by: Sequence[str] | None = None,
    parts: int | None = None,
) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``version_col``.

    NULL keys form their own group. This costs one shuffle on the key (hash
    partitioned, so a hot branch or product spreads over many tasks) and a sort inside
    each partition. ``cluster_by`` may name a prefix of ``keys`` to hash on instead, so
    that later steps grouping by that prefix reuse the partitioning without another
    shuffle, and ``parts`` the number of tasks for it.
    """
    if cluster_by:
        df = df.repartition(parts, *cluster_by) if parts else df.repartition(*cluster_by)
    order = [F.col(version_col).desc()] + list(tiebreak)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_version_rank", F.row_number().over(w)).where("_version_rank = 1").drop("_version_rank")


def current_lines(
    pos_lines: DataFrame,
    start: str | None,
    end: str | None,
    members_only: bool = False,
    by_receipt: bool = False,
) -> DataFrame:
    """Sold lines with ``sold_at`` in ``[start, end)``, one per line: the latest ingested row.

    Adds ``net`` (gross × (1 − discount), exact decimal), ``sale_date`` and ``month``.
    The period filter sits below the shuffle, so Parquet row groups outside the period
    are skipped and only rows in the period move. ``members_only`` drops guest lines
    before the shuffle. ``by_receipt`` hashes the shuffle on (branch_id, receipt_id) so
    receipt-level aggregation that follows needs no second shuffle; the number of tasks
    then grows with the table, so that the memory of one does not.
    """
    df = pos_lines.where(in_period("sold_at", start, end))
    if members_only:
        df = df.where(F.col("member_id").isNotNull())
    if not by_receipt:
        return _with_amounts(latest_rows(df, LINE_KEY, "ingested_at"))
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = max(least, -(-pos_lines.count() // TASK_LINES))
    return _with_amounts(latest_rows(df, LINE_KEY, "ingested_at", cluster_by=RECEIPT_KEY, parts=parts))


def settled_lines(pos_lines: DataFrame, start: str | None = None, end: str | None = None, by_receipt: bool = False) -> DataFrame:
    """As :func:`current_lines`, but the latest row of a line is chosen before the period
    applies: a correction that moves a sale out of the period takes the line with it.

    Versions of a line can lie anywhere in the history, so all of it passes the version
    shuffle; only the columns that a report uses move."""
    cur = latest_rows(pos_lines, LINE_KEY, "ingested_at", cluster_by=RECEIPT_KEY if by_receipt else None)
    return _with_amounts(cur.where(in_period("sold_at", start, end)))


def _with_amounts(lines: DataFrame) -> DataFrame:
    return lines.select(
        "*",
        net_amount().alias("net"),
        F.to_date("sold_at").alias("sale_date"),
        month_start("sold_at").alias("month"),
    )

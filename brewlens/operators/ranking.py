"""Per-group top-k and cumulative classes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brewlens.session import materialize


def top_k(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int, position: str = "position") -> DataFrame:
    """The first ``k`` rows per ``by`` group in ``order``, numbered 1..k in ``position``.

    The filter sits directly on ``row_number``, which Spark turns into a group limit
    that is applied before and after the shuffle.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(position, F.row_number().over(w).cast("int")).where(F.col(position) <= k)


def abc_classes(df: DataFrame, value: str, tiebreak: str, cuts: tuple[float, float] = (0.8, 0.95)) -> DataFrame:
    """Add ``prior_share`` (share of the total held by the rows ranked before) and
    ``class`` A/B/C, ranking by ``value`` descending then ``tiebreak`` ascending.

    The running total is computed without one global order: a distributed sort deals the
    rows out by value and tiebreak, each part is added up in its own task, and what the parts
    before it hold is its offset. Many rows with equal values, such as unsold products, spread
    over several parts. NULL values rank last.
    """
    order = [F.col(value).desc_nulls_last(), F.col(tiebreak).asc()]
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Stored, because a second sort could draw other borders between the parts.
    placed = materialize(df.sparkSession, df.repartitionByRange(parts, *order).withColumn("_part", F.spark_partition_id()))
    # One row per part, so these windows run over at most ``parts`` rows.
    totals = placed.groupBy("_part").agg(F.coalesce(F.sum(value), F.lit(0)).alias("_held"))
    offsets = totals.select(
        "_part", (F.sum("_held").over(Window.orderBy("_part")) - F.col("_held")).alias("_offset"), F.sum("_held").over(Window.partitionBy()).alias("_total")
    )
    within = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("_offset") + F.coalesce(F.sum(value).over(within), F.lit(0))
    share = F.when(F.col("_total") != 0, before.cast("double") / F.col("_total").cast("double"))
    first, second = cuts
    kind = F.when(F.col("prior_share").isNull() | (F.col("prior_share") < first), "A").when(F.col("prior_share") < second, "B").otherwise("C")
    out = placed.join(F.broadcast(offsets), "_part").withColumn("prior_share", share).withColumn("class", kind)
    return out.drop("_part", "_offset", "_total")

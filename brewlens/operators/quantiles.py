"""Quantiles that stay distributed.

``discrete_cut_points`` finds exact discrete percentiles (the smallest value whose
cumulative share reaches p) without sorting the whole column in one task. Values are
first spread over buckets whose edges come from Spark's approximate quantile sketch;
every bucket is ordered in its own task, bucket totals give each bucket's offset, and
the cut point is the smallest value whose global cumulative count reaches p × N. Only
the bucket edges (a few hundred numbers) ever reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _bucket_expr(value, edges: Sequence[float]):
    """Index of the bucket of ``value``: the number of edges at or below it.

    The edges are a short sorted list, so the bucket is found by a balanced tree of
    comparisons that stays inside generated code.
    """
    def build(lo: int, hi: int):
        if lo >= hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(value < F.lit(edges[mid]), build(lo, mid)).otherwise(build(mid + 1, hi))

    return build(0, len(edges))


def discrete_cut_points(
    df: DataFrame, col: str, probs: Sequence[float], buckets: int = 256, rel_error: float = 0.001
) -> DataFrame:
    """One row with columns ``cut_0 .. cut_{k-1}``: exact discrete percentiles of ``col``.

    For each p the cut point is the smallest value v with count(x ≤ v) / N ≥ p. NULLs
    are ignored. The result has the type of ``col``.
    """
    vals = df.select(F.col(col).alias("v")).where(F.col("v").isNotNull())
    counts = vals.groupBy("v").agg(F.count(F.lit(1)).alias("c"))
    grid = [i / buckets for i in range(1, buckets)]
    raw_edges = counts.select(F.col("v").cast("double").alias("v")).approxQuantile("v", grid, rel_error)
    edges = sorted(set(e for e in raw_edges if e is not None))
    b = counts.withColumn("bucket", _bucket_expr(F.col("v").cast("double"), edges))
    totals = b.groupBy("bucket").agg(F.sum("c").alias("bucket_rows"))
    offsets = totals.select(
        "bucket",
        F.coalesce(
            F.sum("bucket_rows").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("offset"),
        F.sum("bucket_rows").over(Window.partitionBy()).alias("n"),
    )
    within = Window.partitionBy("bucket").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    cum = b.withColumn("run", F.sum("c").over(within)).join(offsets, "bucket").withColumn(
        "cum", F.col("offset") + F.col("run")
    )
    aggs = [
        F.min(F.when(F.col("cum").cast("double") / F.col("n").cast("double") >= F.lit(float(p)), F.col("v"))).alias(
            f"cut_{i}"
        )
        for i, p in enumerate(probs)
    ]
    return cum.agg(*aggs)


def count_below(value, cuts: Sequence) -> F.Column:
    """How many of the cut-point columns lie strictly below ``value``."""
    total = F.lit(0)
    for c in cuts:
        total = total + F.when(c < value, 1).otherwise(0)
    return total

"""Least-squares fits computed from per-group sums.

A fit needs only a handful of sums per group (n, Σx, Σx², Σy, Σxy, Σy²), so it is a
single aggregation with map-side combining, whatever the group sizes. Σy and Σxy are
exact decimal sums; the rest is double arithmetic on those sums.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def line_fit(df: DataFrame, keys: Sequence[str], x: str, y: str) -> DataFrame:
    """Per ``keys``: n, intercept, slope and r² of ``y = intercept + slope × x``.

    ``x`` is an integer column, ``y`` a number. Slope and intercept are NULL when x is
    constant; r² = 1 − residual / total sum of squares is NULL when y is constant.
    """
    xd = F.col(x).cast("bigint")
    s = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(xd).alias("sx"),
        F.sum(xd * xd).alias("sxx"),
        F.sum(F.col(y)).alias("sy"),
        F.sum(F.col(y) * xd).alias("sxy"),
        F.sum(F.col(y).cast("double") * F.col(y).cast("double")).alias("syy"),
        (F.min(y) == F.max(y)).alias("flat"),
    )
    n = F.col("n").cast("double")
    sx, sxx = F.col("sx").cast("double"), F.col("sxx").cast("double")
    sy, sxy, syy = F.col("sy").cast("double"), F.col("sxy").cast("double"), F.col("syy")
    cov = n * sxy - sx * sy
    varx = n * sxx - sx * sx
    vary = n * syy - sy * sy
    slope = F.when(varx != 0, cov / varx)
    intercept = (sy - slope * sx) / n
    r2 = F.when((varx != 0) & ~F.col("flat"), (cov * cov) / (varx * vary))
    return s.select(*keys, "n", intercept.alias("intercept"), slope.alias("slope"), r2.alias("r2"))


def least_squares(df: DataFrame, y: str, predictors: Sequence[str]) -> tuple[list[float], int] | None:
    """Ordinary least squares of ``y`` on an intercept and ``predictors``.

    The normal equations XᵀX and Xᵀy are summed on the executors in one aggregation
    (their size depends only on the number of predictors); the small system is then
    solved on the driver. Returns (coefficients, rows) or None if XᵀX is singular.
    """
    import numpy as np

    cols = ["_one"] + list(predictors)
    d = df.select(F.lit(1.0).alias("_one"), *[F.col(c).cast("double").alias(c) for c in predictors],
                  F.col(y).cast("double").alias("_y"))
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, a in enumerate(cols):
        for b in cols[i:]:
            aggs.append(F.sum(F.col(a) * F.col(b)).alias(f"xx_{a}_{b}"))
        aggs.append(F.sum(F.col(a) * F.col("_y")).alias(f"xy_{a}"))
    row = d.agg(*aggs).first()
    rows = int(row["rows"])
    k = len(cols)
    if rows == 0:
        return None
    xtx = np.zeros((k, k))
    xty = np.zeros(k)
    for i, a in enumerate(cols):
        for j in range(i, k):
            v = row[f"xx_{a}_{cols[j]}"] or 0.0
            xtx[i, j] = xtx[j, i] = v
        xty[i] = row[f"xy_{a}"] or 0.0
    if rows < k or np.linalg.matrix_rank(xtx) < k:
        return None
    return list(np.linalg.solve(xtx, xty)), rows

"""Mergeable distinct-count sketches and seeded sampling keys.

Distinct counts use Spark's HyperLogLog sketches (``hll_sketch_agg``): a sketch per
group is small, can be stored, and sketches of several groups merge with
``hll_union_agg`` without rereading the rows. With ``lg_k = 14`` the relative standard
error is about 0.8%, and small sets are counted exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LG_K = 14


def distinct_sketches(df: DataFrame, by: Sequence[str], col: str, lg_k: int = LG_K) -> DataFrame:
    """One HLL sketch of the distinct values of ``col`` per ``by`` group (column ``sketch``)."""
    return df.groupBy(*by).agg(F.hll_sketch_agg(F.col(col), lg_k).alias("sketch"))


def merge_sketches(sketches: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge stored sketches into coarser groups (for example days into weeks)."""
    return sketches.groupBy(*by).agg(F.hll_union_agg("sketch", True).alias("sketch"))


def estimate(sketch: str = "sketch") -> Column:
    return F.round(F.hll_sketch_estimate(F.col(sketch))).cast("bigint")


def uniform_key(seed: int, *cols: str) -> Column:
    """A reproducible pseudo-random number in [0, 1) per row, from a hash of ``cols``
    and ``seed``: the same seed always gives the same value for the same row."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(float(1 << 53))

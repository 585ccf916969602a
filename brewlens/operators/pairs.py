"""Co-occurrence counts of item pairs.

Groups (receipts, members) are first reduced to their item sets, and identical sets
are counted together. Pairs are then expanded once per distinct item set, weighted by
how many groups hold it, so the pair expansion never runs per receipt or per member
and shrinks with repetition in the data: most groups share a few common sets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def item_sets(df: DataFrame, group: Sequence[str], item: str) -> DataFrame:
    """Distinct sorted item sets with the number of groups holding each (``groups``).
    Groups whose items are all NULL hold the empty set."""
    sets = df.groupBy(*group).agg(F.array_sort(F.collect_set(item)).alias("items"))
    return sets.groupBy("items").agg(F.count(F.lit(1)).alias("groups"))


def single_counts(sets: DataFrame) -> DataFrame:
    """Groups holding each item: ``item``, ``n``."""
    return sets.select(F.explode("items").alias("item"), "groups").groupBy("item").agg(F.sum("groups").alias("n"))


def pair_counts(sets: DataFrame) -> DataFrame:
    """Groups holding both items of each pair ``a < b``: ``item_a``, ``item_b``, ``n_ab``.

    The sets are sorted, so an item is paired with those after it, one row at a time."""
    return (
        sets.where(F.size("items") >= 2)
        .select("items", "groups", F.posexplode("items").alias("at", "item_a"))
        .select("item_a", "groups", F.explode(F.expr("slice(items, at + 2, size(items))")).alias("item_b"))
        .groupBy("item_a", "item_b")
        .agg(F.sum("groups").alias("n_ab"))
    )

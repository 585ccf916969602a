"""Basket analysis: frequent product sets, cross-selling rules and branches sharing
buyers."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlens.functions import YEAR_END, YEAR_START
from brewlens.operators.pairs import item_sets, pair_counts, single_counts
from brewlens.operators.versions import current_lines
from brewlens.session import materialize
from brewlens.sources import as_tables


def product_baskets(t, start: str = YEAR_START, end: str = YEAR_END) -> DataFrame:
    """One row per receipt with the sorted distinct menu products sold on it (lines with
    a positive quantity and a product on the menu)."""
    lines = current_lines(t.pos_lines, start, end, by_receipt=True).where(F.col("quantity") > 0)
    lines = lines.join(t.products.select("product_id"), "product_id", "left_semi")
    return lines.groupBy("branch_id", "receipt_id").agg(F.array_sort(F.collect_set("product_id")).alias("items"))


def _fp_model(spark: SparkSession, data, min_support: float, min_confidence: float, start: str, end: str):
    t = as_tables(spark, data)
    baskets = materialize(spark, product_baskets(t, start, end).select("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    n = baskets.agg(F.count(F.lit(1))).scalar()
    return model, n


def frequent_itemsets(
    spark: SparkSession, data, min_support: float = 0.002, start: str = YEAR_START, end: str = YEAR_END
) -> DataFrame:
    """Every product set bought together on at least ``min_support`` of receipts, of any
    size, with its receipt count and support (distributed FP-Growth)."""
    model, n = _fp_model(spark, data, min_support, 0.0, start, end)
    fi = model.freqItemsets
    return fi.select(
        F.array_sort("items").cast("array<bigint>").alias("itemset"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").cast("bigint").alias("receipts"),
        (F.col("freq").cast("double") / n.cast("double")).alias("support"),
    )


def association_rules(
    spark: SparkSession, data, min_support: float = 0.002, min_confidence: float = 0.2,
    start: str = YEAR_START, end: str = YEAR_END,
) -> DataFrame:
    """Cross-selling rules X → y from the frequent sets: support of X ∪ {y}, confidence
    and lift, for rules with confidence of at least ``min_confidence``."""
    model, _ = _fp_model(spark, data, min_support, min_confidence, start, end)
    r = model.associationRules
    return r.select(
        F.array_sort("antecedent").cast("array<bigint>").alias("antecedent"),
        F.col("consequent")[0].cast("bigint").alias("consequent"),
        F.col("support").cast("double").alias("support"),
        F.col("confidence").cast("double").alias("confidence"),
        F.col("lift").cast("double").alias("lift"),
    )


def branch_member_overlap(
    spark: SparkSession, data, min_shared: int = 5, start: str = YEAR_START, end: str = YEAR_END
) -> DataFrame:
    """Pairs of branches sharing at least ``min_shared`` member buyers, with the shared
    count, both buyer counts and the Jaccard overlap.

    Members are reduced to the set of branches they bought at; identical sets are
    counted together and pairs are expanded once per distinct set.
    """
    t = as_tables(spark, data)
    rows = current_lines(t.pos_lines, start, end, members_only=True).select("member_id", "branch_id")
    sets = item_sets(rows, ["member_id"], "branch_id")
    buyers = single_counts(sets)
    pairs = pair_counts(sets).where(F.col("n_ab") >= min_shared)
    ba = buyers.select(F.col("item").alias("branch_a"), F.col("n").alias("buyers_a"))
    bb = buyers.select(F.col("item").alias("branch_b"), F.col("n").alias("buyers_b"))
    j = pairs.withColumnRenamed("item_a", "branch_a").withColumnRenamed("item_b", "branch_b").join(
        ba, "branch_a"
    ).join(bb, "branch_b")
    shared = F.col("n_ab")
    return j.select(
        "branch_a", "branch_b", shared.cast("bigint").alias("shared"), F.col("buyers_a").cast("bigint"),
        F.col("buyers_b").cast("bigint"),
        (shared.cast("double") / (F.col("buyers_a") + F.col("buyers_b") - shared).cast("double")).alias("jaccard"),
    )

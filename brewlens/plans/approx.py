"""Approximate and sampled reports for very large histories: distinct buyers from
stored sketches, approximate ticket percentiles and RFM cut points, heavy-hitter
products and a reproducible receipt sample for audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brewlens.functions import SPAN_END, SPAN_LAST_DAY, SPAN_START, in_period, money, month_start
from brewlens.operators.sketches import distinct_sketches, estimate, merge_sketches, uniform_key
from brewlens.operators.versions import current_lines
from brewlens.plans.members import RFM_PROBS, rfm_measures
from brewlens.operators.quantiles import count_below
from brewlens.session import new_work_dir
from brewlens.session import materialize
from brewlens.sources import as_tables

KEY_RANGES = 1024


def _member_rows(t, start: str, end: str) -> DataFrame:
    """Member lines in the period, without de-duplication: copies and corrections
    never change a set of members, so no shuffle is spent on them."""
    return t.pos_lines.where(in_period("sold_at", start, end) & F.col("member_id").isNotNull())


def buyer_sketches(spark: SparkSession, data, start: str = SPAN_START, end: str = SPAN_END) -> DataFrame:
    """Distinct-member sketch per branch and sale date."""
    t = as_tables(spark, data)
    rows = _member_rows(t, start, end).withColumn("sale_date", F.to_date("sold_at"))
    return distinct_sketches(rows, ["branch_id", "sale_date"], "member_id")


def approx_daily_buyers(
    spark: SparkSession, data, sketch_dir: str | None = None, start: str = SPAN_START, end: str = SPAN_END
) -> DataFrame:
    """Estimated distinct member buyers per branch and day.

    The per-day sketches are stored at ``sketch_dir``; weeks, months or any other
    period can be estimated later from them with :func:`buyers_over_periods` without
    rereading lines.
    """
    out = sketch_dir or new_work_dir(spark, "buyer_sketches")
    buyer_sketches(spark, data, start, end).write.mode("overwrite").parquet(out)
    stored = spark.read.parquet(out)
    return stored.select("branch_id", "sale_date", estimate().alias("buyers_est"))


def buyers_over_periods(spark: SparkSession, sketch_dir: str, unit: str = "week") -> DataFrame:
    """Estimated distinct buyers per branch and ``unit`` (week, month, quarter, year)
    merged from stored daily sketches."""
    stored = spark.read.parquet(sketch_dir).withColumn("period", F.date_trunc(unit, "sale_date").cast("date"))
    merged = merge_sketches(stored, ["branch_id", "period"])
    return merged.select("branch_id", "period", estimate().alias("buyers_est"))


def approx_product_reach(spark: SparkSession, data, start: str = SPAN_START, end: str = SPAN_END) -> DataFrame:
    """Estimated distinct member buyers per product and month."""
    t = as_tables(spark, data)
    rows = _member_rows(t, start, end).withColumn("month", month_start("sold_at"))
    s = distinct_sketches(rows, ["product_id", "month"], "member_id")
    return s.select("product_id", "month", estimate().alias("buyers_est"))


def approx_ticket_percentiles(
    spark: SparkSession, data, accuracy: int = 1000, start: str = SPAN_START, end: str = SPAN_END
) -> DataFrame:
    """Exact receipt counts and approximate median and 90th percentile of receipt net
    per branch and month (rank error at most 1 / ``accuracy``)."""
    t = as_tables(spark, data)
    lines = current_lines(t.pos_lines, start, end, by_receipt=True)
    r = lines.groupBy("branch_id", "receipt_id").agg(F.min("sold_at").alias("first"), F.sum("net").alias("net"))
    pct = F.percentile_approx(F.col("net").cast("double"), [0.5, 0.9], accuracy)
    per = r.groupBy("branch_id", month_start("first").alias("month")).agg(
        F.count(F.lit(1)).alias("receipts"), pct.alias("p")
    )
    return per.select("branch_id", "month", "receipts", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90"))


def approx_member_rfm(spark: SparkSession, data, as_of: str = SPAN_LAST_DAY, accuracy: int = 10000) -> DataFrame:
    """RFM scores with approximate quintile cut points from a mergeable quantile sketch
    (rank error at most 1 / ``accuracy``); the measures themselves are exact."""
    t = as_tables(spark, data)
    m = rfm_measures(t, as_of)
    cuts = m.agg(*[
        F.percentile_approx(F.col(c).cast("double"), list(RFM_PROBS), accuracy).alias(c)
        for c in ("recency_days", "frequency", "monetary")
    ])
    arr = cuts.select(F.struct(*cuts.columns)).scalar()

    def n(c):
        return count_below(F.col(c).cast("double"), [arr[c][i] for i in range(len(RFM_PROBS))])

    return m.select(
        "member_id", "recency_days", "frequency", money(F.col("monetary")).alias("monetary"),
        (F.lit(5) - n("recency_days")).cast("int").alias("r_score"),
        (F.lit(1) + n("frequency")).cast("int").alias("f_score"),
        (F.lit(1) + n("monetary")).cast("int").alias("m_score"),
    )


def daily_heavy_hitter_products(
    spark: SparkSession, data, share: float = 0.01, start: str = SPAN_START, end: str = SPAN_END
) -> DataFrame:
    """Per day, the products that sold at least ``share`` of the chain's units.

    The menu is a bounded list, so per-day product counters fit in every task: the
    counts are exact partial aggregates combined once, which is tighter than any
    sketch and still a single pass over the lines.
    """
    t = as_tables(spark, data)
    lines = current_lines(t.pos_lines, start, end).where(F.col("quantity") > 0)
    per = lines.groupBy("sale_date", "product_id").agg(F.sum("quantity").alias("units"))
    day_units = per.withColumn("day_units", F.sum("units").over(Window.partitionBy("sale_date")))
    return day_units.where(F.col("units").cast("double") >= F.lit(share) * F.col("day_units").cast("double")).select(
        "sale_date", "product_id", F.col("units").cast("bigint").alias("units_est")
    )


def sampled_receipt_audit(
    spark: SparkSession, data, seed: int = 20240101, rate: float = 0.01, minimum: int = 5,
    start: str = SPAN_START, end: str = SPAN_END,
) -> DataFrame:
    """A reproducible uniform sample of receipts per branch and month: exactly
    min(R, max(``minimum``, ceil(``rate`` × R))) of the R receipts.

    Every receipt gets a seeded hash key; the sample is the receipts with the smallest
    keys. Keys are counted in ranges: ranges that fit into the sample are taken whole, and
    only the one on the border is ordered, so a busy branch-month is never sorted whole.
    """
    t = as_tables(spark, data)
    lines = current_lines(t.pos_lines, start, end, by_receipt=True)
    receipts = lines.groupBy("branch_id", "receipt_id").agg(
        month_start(F.min("sold_at")).alias("month"), F.count(F.lit(1)).alias("lines"), F.sum("net").alias("net")
    ).withColumn("u", uniform_key(seed, "branch_id", "receipt_id"))
    receipts = materialize(spark, receipts.withColumn("range", F.floor(F.col("u") * KEY_RANGES)))
    group = Window.partitionBy("branch_id", "month")
    counts = receipts.groupBy("branch_id", "month", "range").agg(F.count(F.lit(1)).alias("held"))
    r, upto = F.sum("held").over(group), F.sum("held").over(group.orderBy("range"))
    size = F.least(r, F.greatest(F.lit(minimum), F.ceil(F.lit(rate) * r)))
    counts = counts.withColumn("take", size - upto + F.col("held")).where("take > 0")
    pool = receipts.join(counts, ["branch_id", "month", "range"])
    border = pool.where("held > take").withColumn("k", F.row_number().over(group.orderBy("u", "receipt_id")))
    picked = pool.where("held <= take").unionByName(border.where("k <= take").drop("k"))
    return picked.select("branch_id", "receipt_id", "month", F.col("lines").cast("bigint"),
                         money(F.col("net")).alias("net"))

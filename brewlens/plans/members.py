"""Member analysis: the member base, spend per segment, members against guests, RFM
scores, category preferences, activity status, tier migration, the member 360 view and
the win-back mailing list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewlens.functions import (
    SPAN_END,
    SPAN_LAST_DAY,
    SPAN_START,
    YEAR_END,
    YEAR_START,
    day,
    day_after,
    money,
    open_on,
    ratio,
    zero_if_null,
)
from brewlens.operators.quantiles import count_below, discrete_cut_points
from brewlens.operators.versions import RECEIPT_KEY, current_lines, settled_lines
from brewlens.plans.common import current_members, member_lines, visits_of
from brewlens.session import materialize, new_work_dir
from brewlens.sources import as_tables, read_partitions, write_partitions

RFM_PROBS = (0.2, 0.4, 0.6, 0.8)


def member_profile(spark: SparkSession, data) -> DataFrame:
    """Member count and share of the member base per segment and tier."""
    t = as_tables(spark, data)
    m = current_members(t.members)
    per = m.groupBy("segment", "tier").agg(F.count(F.lit(1)).alias("members"))
    total = F.sum("members").over(Window.partitionBy())
    return per.select("segment", "tier", F.col("members").cast("bigint"), ratio(F.col("members"), total).alias("share"))


def member_spend(spark: SparkSession, data, start: str = YEAR_START, end: str = YEAR_END) -> DataFrame:
    """Per segment: members, buyers, visits, receipts, revenue, revenue per member,
    visits per buyer and average ticket. Members who never bought stay in the count."""
    t = as_tables(spark, data)
    m = current_members(t.members).select("member_id", "segment")
    # Rows of unknown members go before a line's latest row is chosen.
    known = t.pos_lines.where(F.col("member_id").isNotNull()).join(m.select("member_id"), "member_id", "left_semi")
    lines = current_lines(known, start, end, by_receipt=True)
    receipts = lines.groupBy("branch_id", "receipt_id", "member_id", "sale_date").agg(F.sum("net").alias("net"))
    r = receipts.join(m, "member_id", "inner")
    spend = r.groupBy("segment").agg(
        F.count_distinct("member_id").alias("buyers"),
        F.count_distinct("member_id", "sale_date").alias("visits"),
        F.count_distinct("branch_id", "receipt_id").alias("receipts"),
        F.sum("net").alias("revenue"),
    )
    base = m.groupBy("segment").agg(F.count(F.lit(1)).alias("members"))
    j = base.join(spend, base["segment"].eqNullSafe(spend["segment"]), "left").select(
        base["segment"], "members", "buyers", "visits", "receipts", "revenue"
    )
    revenue = zero_if_null(F.col("revenue"), "decimal(27,4)")
    return j.select(
        "segment",
        F.col("members").cast("bigint"),
        F.coalesce(F.col("buyers"), F.lit(0)).cast("bigint").alias("buyers"),
        F.coalesce(F.col("visits"), F.lit(0)).cast("bigint").alias("visits"),
        F.coalesce(F.col("receipts"), F.lit(0)).cast("bigint").alias("receipts"),
        money(revenue).alias("revenue"),
        ratio(revenue, F.col("members")).alias("revenue_per_member"),
        ratio("visits", "buyers").alias("visits_per_buyer"),
        ratio("revenue", "receipts").alias("avg_ticket"),
    )


def member_vs_guest(spark: SparkSession, data, start: str = YEAR_START, end: str = YEAR_END) -> DataFrame:
    """Per branch: revenue, receipts, average ticket and revenue share of member lines
    and of guest lines."""
    t = as_tables(spark, data)
    lines = current_lines(t.pos_lines, start, end)
    kind = F.when(F.col("member_id").isNull(), "guest").otherwise("member")
    per = lines.groupBy("branch_id", kind.alias("buyer_type")).agg(
        F.sum("net").alias("revenue"), F.count_distinct("receipt_id").alias("receipts")
    )
    total = F.sum("revenue").over(Window.partitionBy("branch_id"))
    return per.select(
        "branch_id", "buyer_type", money(F.col("revenue")).alias("revenue"), F.col("receipts").cast("bigint"),
        ratio("revenue", "receipts").alias("avg_ticket"), F.when(total != 0, ratio(F.col("revenue"), total)).alias("share"),
    )


def rfm_measures(t, as_of: str, start: str = SPAN_START, end: str = SPAN_END) -> DataFrame:
    """Per buying member: recency in days to ``as_of``, visit days and net spend."""
    v = visits_of(member_lines(t, start, end))
    return v.groupBy("member_id").agg(
        F.datediff(day(as_of), F.max("sale_date")).cast("bigint").alias("recency_days"),
        F.count(F.lit(1)).cast("bigint").alias("frequency"),
        F.sum("revenue").alias("monetary"),
    )


def score_rfm(measures: DataFrame, cuts: dict[str, DataFrame]) -> DataFrame:
    """Attach the 1-5 scores given a one-row table of cut points per measure.

    Each cut-point table enters as a scalar subquery (one array value), so no join is
    needed to compare every member with it.
    """
    arrays = {name: c.select(F.array(*c.columns)).scalar() for name, c in cuts.items()}

    def n(name):
        return count_below(F.col(name), [arrays[name][i] for i in range(len(RFM_PROBS))])

    return measures.select(
        "member_id", "recency_days", "frequency", money(F.col("monetary")).alias("monetary"),
        (F.lit(5) - n("recency_days")).cast("int").alias("r_score"),
        (F.lit(1) + n("frequency")).cast("int").alias("f_score"),
        (F.lit(1) + n("monetary")).cast("int").alias("m_score"),
    )


def member_rfm(spark: SparkSession, data, as_of: str = SPAN_LAST_DAY) -> DataFrame:
    """Recency, frequency and monetary value per buying member with exact quintile
    scores: the cut points are the discrete 20/40/60/80% percentiles over all buyers,
    found without ordering the whole member base in one task."""
    t = as_tables(spark, data)
    measures = materialize(spark, rfm_measures(t, as_of))
    cuts = {c: discrete_cut_points(measures, c, RFM_PROBS) for c in ("recency_days", "frequency", "monetary")}
    return score_rfm(measures, cuts)


def member_preferences(
    spark: SparkSession, data, k: int = 3, start: str = YEAR_START, end: str = YEAR_END
) -> DataFrame:
    """Per segment, the ``k`` categories its buyers favour most relative to all buyers:
    penetration within the segment divided by penetration among all buyers."""
    t = as_tables(spark, data)
    lines = current_lines(t.pos_lines, start, end, members_only=True)
    cats = lines.join(t.products.select("product_id", "category"), "product_id", "inner").where(
        F.col("category").isNotNull()
    ).select("member_id", "category").distinct()
    seg = current_members(t.members).select("member_id", "segment")
    mc = cats.join(seg, "member_id", "left")
    group_cat = mc.groupBy("segment", "category").agg(F.count(F.lit(1)).alias("n_gc"))
    group = mc.groupBy("segment").agg(F.count_distinct("member_id").alias("n_g"))
    overall_cat = mc.groupBy("category").agg(F.count(F.lit(1)).alias("n_c"))
    n_all = mc.agg(F.count_distinct("member_id")).scalar()
    j = group_cat.join(group, group_cat["segment"].eqNullSafe(group["segment"])).drop(group["segment"]).join(
        overall_cat, "category"
    )
    pen = ratio("n_gc", "n_g")
    all_pen = ratio(F.col("n_c"), n_all)
    scored = j.select("segment", "category", pen.alias("penetration"), (pen / all_pen).alias("affinity"))
    w = Window.partitionBy("segment").orderBy(F.col("affinity").desc(), F.col("category").asc())
    best = scored.withColumn("position", F.row_number().over(w).cast("int")).where(F.col("position") <= k)
    return best.select("segment", "position", "category", "penetration", "affinity")


def status_of(days_since, active_days: int, lapsed_days: int):
    return (
        F.when(days_since.isNull(), "never_purchased")
        .when(days_since <= active_days, "active")
        .when(days_since <= lapsed_days, "at_risk")
        .otherwise("lapsed")
    )


def member_status(
    spark: SparkSession, data, as_of: str = SPAN_LAST_DAY, active_days: int = 90, lapsed_days: int = 365
) -> DataFrame:
    """Every member labelled active, at_risk, lapsed or never_purchased by days since
    the last visit (thresholds inclusive)."""
    t = as_tables(spark, data)
    last = member_lines(t).groupBy("member_id").agg(F.max("sale_date").alias("last_visit"))
    m = t.members.select("member_id").distinct()
    j = m.join(last, "member_id", "left")
    since = F.datediff(day(as_of), F.col("last_visit")).cast("bigint")
    return j.select("member_id", "last_visit", since.alias("days_since"),
                    status_of(since, active_days, lapsed_days).alias("status"))


def member_tier_migration(spark: SparkSession, data) -> DataFrame:
    """Members per (first recorded tier, current tier) and whether that is a move."""
    t = as_tables(spark, data)
    per = t.members.groupBy("member_id").agg(
        F.min_by("tier", "updated_at").alias("from_tier"), F.max_by("tier", "updated_at").alias("to_tier")
    )
    agg = per.groupBy("from_tier", "to_tier").agg(F.count(F.lit(1)).alias("members"))
    return agg.select("from_tier", "to_tier", F.col("members").cast("bigint"),
                      (~F.col("from_tier").eqNullSafe(F.col("to_tier"))).alias("moved"))


def member_360(
    spark: SparkSession, data, as_of: str = SPAN_LAST_DAY, active_days: int = 90, lapsed_days: int = 365
) -> DataFrame:
    """One row per member: segment, tier, visit days, revenue, last visit, status and
    favourite category by net revenue."""
    t = as_tables(spark, data)
    m = current_members(t.members).select("member_id", "segment", "tier")
    lines = member_lines(t)
    act = lines.groupBy("member_id").agg(
        F.count_distinct("sale_date").alias("visits"), F.sum("net").alias("revenue"),
        F.max("sale_date").alias("last_visit"),
    )
    cat_rev = lines.join(t.products.select("product_id", "category"), "product_id", "inner").where(
        F.col("category").isNotNull()
    ).groupBy("member_id", "category").agg(F.sum("net").alias("cat_revenue"))
    w = Window.partitionBy("member_id").orderBy(F.col("cat_revenue").desc(), F.col("category").asc())
    top = cat_rev.withColumn("rn", F.row_number().over(w)).where("rn = 1").select(
        "member_id", F.col("category").alias("top_category")
    )
    j = m.join(act, "member_id", "left").join(top, "member_id", "left")
    since = F.datediff(day(as_of), F.col("last_visit"))
    return j.select(
        "member_id", "segment", "tier",
        F.coalesce(F.col("visits"), F.lit(0)).cast("bigint").alias("visits"),
        money(zero_if_null(F.col("revenue"), "decimal(27,4)")).alias("revenue"),
        "last_visit", status_of(since, active_days, lapsed_days).alias("status"), "top_category",
    )


WINBACK = "member_id bigint, email_hash string, last_visit date, branch_id bigint, product_id bigint, as_of date"


def winback_campaign_list(
    spark: SparkSession, data, as_of: str = SPAN_LAST_DAY, quiet_days: tuple[int, int] = (91, 365), out_dir: str | None = None
) -> DataFrame:
    """The mailing list for members who consent to marketing and have gone quiet, each with the
    open branch they visited most and the product of the current menu they bought most.

    Ties go to the lowest id. The list is written to the folder of its date under ``out_dir``;
    a rerun replaces that date's list and no other."""
    t = as_tables(spark, data)
    out = out_dir or new_work_dir(spark, "winback")
    lines = settled_lines(t.pos_lines, SPAN_START, day_after(as_of)).where("member_id is not null")
    last = lines.groupBy("member_id").agg(F.max("sale_date").alias("last_visit"))
    quiet = last.where(F.datediff(day(as_of), "last_visit").between(*quiet_days))
    asked = current_members(t.members).where("marketing_opt_in").select("member_id", "email_hash").join(quiet, "member_id")
    lines = lines.join(asked.select("member_id"), "member_id", "left_semi")
    on_menu = t.products.where(open_on(day(as_of), "launched_on", "retired_on")).select("product_id")
    open_branches = t.branches.where(open_on(day(as_of))).select("branch_id")
    visits = lines.join(open_branches, "branch_id", "left_semi").groupBy("member_id", "branch_id").agg(F.count_distinct("sale_date").alias("n"))
    bought = lines.where("quantity > 0").join(on_menu, "product_id", "left_semi").select("member_id", "product_id", *RECEIPT_KEY).distinct()
    bought = bought.groupBy("member_id", "product_id").agg(F.count(F.lit(1)).alias("n"))
    most = lambda df, col: df.groupBy("member_id").agg(F.min_by(col, F.struct(-F.col("n"), F.col(col))).alias(col))
    rows = asked.join(most(visits, "branch_id"), "member_id", "left").join(most(bought, "product_id"), "member_id", "left").withColumn("as_of", day(as_of))
    schema = T.StructType.fromDDL(WINBACK)
    write_partitions(rows.select(*schema.fieldNames()), out, ("as_of",))
    return read_partitions(spark, out, schema).where(F.col("as_of") == day(as_of)).drop("as_of")

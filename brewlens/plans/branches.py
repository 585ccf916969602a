"""Branch performance: yearly summary, ranking within the market, monthly trend, time
slots, geographic rollup, daily sales, ramp-up of new sites, trend fits and
same-store growth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brewlens.functions import (
    SPAN_END,
    SPAN_LAST_DAY,
    SPAN_START,
    YEAR_END,
    YEAR_START,
    day,
    growth,
    money,
    month_index,
    open_on,
    ratio,
    zero_if_null,
)
from brewlens.functions.columns import day_after, month_after
from brewlens.operators.calendar import days_between, with_months
from brewlens.operators.regression import line_fit
from brewlens.operators.versions import current_lines
from brewlens.sources import as_tables

ZERO4 = "decimal(27,4)"


def branch_summary(spark: SparkSession, data, start: str = YEAR_START, end: str = YEAR_END) -> DataFrame:
    """Revenue, units, receipts, buyers, trading days and average ticket per branch.

    Lines are first reduced to receipt grain inside the partitions of the de-duplication
    shuffle (hashed on branch and receipt). Receipts are counted there, so their numbers
    aren't shuffled again; buyers and days are counted from receipts, not from lines.
    """
    t = as_tables(spark, data)
    lines = current_lines(t.pos_lines, start, end, by_receipt=True)
    receipts = lines.groupBy("branch_id", "receipt_id", "member_id", "sale_date").agg(
        F.sum("net").alias("net"), F.sum("quantity").alias("units")
    )
    # A receipt with several members or days has several rows, of which one is counted.
    row = F.row_number().over(Window.partitionBy("branch_id", "receipt_id").orderBy("sale_date"))
    receipts = receipts.withColumn("counts", (row == 1) & F.col("receipt_id").isNotNull())
    per_branch = receipts.groupBy("branch_id").agg(
        F.sum("net").alias("revenue"),
        F.sum("units").alias("units"),
        F.count_if("counts").alias("receipts"),
        F.count_distinct("member_id").alias("buyers"),
        F.count_distinct("sale_date").alias("sale_days"),
    )
    j = t.branches.select("branch_id").join(per_branch, "branch_id", "left")
    return j.select(
        "branch_id",
        money(zero_if_null(F.col("revenue"), ZERO4)).alias("revenue"),
        F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.col("receipts"), F.lit(0)).cast("bigint").alias("receipts"),
        F.coalesce(F.col("buyers"), F.lit(0)).cast("bigint").alias("buyers"),
        F.coalesce(F.col("sale_days"), F.lit(0)).cast("bigint").alias("sale_days"),
        ratio("revenue", "receipts").alias("avg_ticket"),
    )


def branch_revenue(t, start: str, end: str) -> DataFrame:
    """Net revenue per branches row over ``[start, end)``, 0 without lines."""
    rev = current_lines(t.pos_lines, start, end).groupBy("branch_id").agg(F.sum("net").alias("revenue"))
    j = t.branches.select("branch_id", "market_id").join(rev, "branch_id", "left")
    return j.withColumn("revenue", zero_if_null(F.col("revenue"), ZERO4))


def branch_ranking(spark: SparkSession, data, start: str = YEAR_START, end: str = YEAR_END) -> DataFrame:
    """Rank of each branch's revenue within its market (NULL market is one group), with
    its share of market revenue and ratio to the market's mean branch.

    The window runs over one row per branch, partitioned by market.
    """
    t = as_tables(spark, data)
    rev = branch_revenue(t, start, end)
    w = Window.partitionBy("market_id")
    total = F.sum("revenue").over(w)
    return rev.select(
        "branch_id",
        "market_id",
        money(F.col("revenue")).alias("revenue"),
        F.rank().over(w.orderBy(F.col("revenue").desc())).cast("int").alias("rank_in_market"),
        F.count(F.lit(1)).over(w).alias("branches_in_market"),
        F.when(total != 0, ratio(F.col("revenue"), total)).alias("market_share"),
        F.when(total != 0, ratio(F.col("revenue") * F.count(F.lit(1)).over(w), total)).alias("ratio_to_mean"),
    )


def branch_trend(
    spark: SparkSession, data, first_month: str = SPAN_START, last_month: str = "2024-12-01"
) -> DataFrame:
    """Monthly revenue per branch on a full calendar with month-on-month and
    year-on-year growth and a trailing three-month mean.

    The calendar is one exploded row per branch and month, so ``lag`` always looks at
    the true previous month even where a branch had no sales.
    """
    t = as_tables(spark, data)
    lines = current_lines(t.pos_lines, first_month, month_after(last_month))
    monthly = lines.groupBy("branch_id", "month").agg(F.sum("net").alias("revenue"))
    grid = with_months(t.branches.select("branch_id"), first_month, last_month)
    g = grid.join(monthly, ["branch_id", "month"], "left").withColumn(
        "revenue", zero_if_null(F.col("revenue"), ZERO4)
    )
    w = Window.partitionBy("branch_id").orderBy("month")
    prev1 = F.lag("revenue", 1).over(w)
    prev12 = F.lag("revenue", 12).over(w)
    frame = w.rowsBetween(-2, 0)
    return g.select(
        "branch_id",
        "month",
        money(F.col("revenue")).alias("revenue"),
        F.when(prev1 != 0, growth(F.col("revenue"), prev1)).alias("mom_growth"),
        F.when(prev12 != 0, growth(F.col("revenue"), prev12)).alias("yoy_growth"),
        F.when(F.count(F.lit(1)).over(frame) == 3, F.sum("revenue").over(frame).cast("double") / F.lit(3.0)).alias(
            "mean_3m"
        ),
    )


def branch_time_slots(spark: SparkSession, data, start: str = YEAR_START, end: str = YEAR_END) -> DataFrame:
    """Revenue and receipts per branch, weekday (Monday = 0) and hour of sale, each
    slot's share of branch revenue, and the peak slot flagged (earliest on a tie)."""
    t = as_tables(spark, data)
    lines = current_lines(t.pos_lines, start, end)
    slots = lines.groupBy(
        "branch_id", F.weekday("sold_at").alias("weekday"), F.hour("sold_at").alias("hour")
    ).agg(F.sum("net").alias("revenue"), F.count_distinct("receipt_id").alias("receipts"))
    wb = Window.partitionBy("branch_id")
    peak = Window.partitionBy("branch_id").orderBy(F.col("revenue").desc(), "weekday", "hour")
    total = F.sum("revenue").over(wb)
    return slots.select(
        "branch_id",
        F.col("weekday").cast("int").alias("weekday"),
        F.col("hour").cast("int").alias("hour"),
        money(F.col("revenue")).alias("revenue"),
        "receipts",
        F.when(total != 0, ratio(F.col("revenue"), total)).alias("share"),
        (F.row_number().over(peak) == 1).alias("is_peak"),
    )


def branch_rollup(spark: SparkSession, data, start: str = YEAR_START, end: str = YEAR_END) -> DataFrame:
    """Revenue, receipts and buyers at branch, market, region and chain level.

    Receipts belong to one branch, so they are counted per branch and summed upwards.
    Buyers do not add up; they are counted distinct per level from the distinct
    (branch, member) pairs, a much smaller table than the lines.
    """
    t = as_tables(spark, data)
    lines = current_lines(t.pos_lines, start, end)
    geo = t.branches.select("branch_id", "market_id").join(
        t.markets.select("market_id", "region"), "market_id", "left"
    )
    levels = ["region", "market_id", "branch_id"]
    level_name = (
        F.when(F.grouping_id() == 0, "branch")
        .when(F.grouping_id() == 1, "market")
        .when(F.grouping_id() == 3, "region")
        .otherwise("total")
    )
    per_branch = lines.groupBy("branch_id").agg(
        F.sum("net").alias("revenue"), F.count_distinct("receipt_id").alias("receipts")
    )
    money_side = (
        per_branch.join(geo, "branch_id", "left")
        .rollup(*levels)
        .agg(F.sum("revenue").alias("revenue"), F.sum("receipts").alias("receipts"), level_name.alias("level"))
    )
    pairs = lines.where(F.col("member_id").isNotNull()).select("branch_id", "member_id").distinct()
    buyer_side = (
        pairs.join(geo, "branch_id", "left")
        .rollup(*levels)
        .agg(F.count_distinct("member_id").alias("buyers"), level_name.alias("level"))
    )
    m, b = money_side.alias("m"), buyer_side.alias("b")
    cond = [F.col("m.level") == F.col("b.level")] + [F.col(f"m.{c}").eqNullSafe(F.col(f"b.{c}")) for c in levels]
    j = m.join(b, cond, "left")
    return j.select(
        F.col("m.level").alias("level"),
        F.col("m.region").alias("region"),
        F.col("m.market_id").alias("market_id"),
        F.col("m.branch_id").alias("branch_id"),
        money(F.col("m.revenue")).alias("revenue"),
        F.col("m.receipts").cast("bigint").alias("receipts"),
        F.coalesce(F.col("b.buyers"), F.lit(0)).cast("bigint").alias("buyers"),
    )


def branch_daily_sales(
    spark: SparkSession, data, first_day: str = SPAN_START, last_day: str = SPAN_LAST_DAY
) -> DataFrame:
    """Daily revenue and receipts per branch for every day it was open, zero days kept,
    plus any other day with sales; ``open_flag`` tells which days were open."""
    t = as_tables(spark, data)
    lines = current_lines(t.pos_lines, first_day, day_after(last_day))
    daily = lines.groupBy("branch_id", "sale_date").agg(
        F.sum("net").alias("revenue"), F.count_distinct("receipt_id").alias("receipts")
    )
    b = t.branches.select("branch_id", "opened_on", "closed_on")
    open_first = F.greatest(F.col("opened_on"), day(first_day))
    open_last = F.least(F.coalesce(F.date_sub("closed_on", 1), day(last_day)), day(last_day))
    calendar = b.select("branch_id", F.explode(days_between(open_first, open_last)).alias("sale_date"))
    days = calendar.join(daily, ["branch_id", "sale_date"], "full").join(b, "branch_id", "inner")
    return days.select(
        "branch_id",
        "sale_date",
        money(zero_if_null(F.col("revenue"), ZERO4)).alias("revenue"),
        F.coalesce(F.col("receipts"), F.lit(0)).cast("bigint").alias("receipts"),
        open_on(F.col("sale_date")).alias("open_flag"),
    )


def branch_opening_ramp(
    spark: SparkSession, data, first_day: str = SPAN_START, last_day: str = SPAN_LAST_DAY
) -> DataFrame:
    """Revenue of branches opened during the span by 30-day period since opening."""
    t = as_tables(spark, data)
    new = t.branches.where((F.col("opened_on") >= day(first_day)) & (F.col("opened_on") <= day(last_day))).select(
        "branch_id", "opened_on"
    )
    lines = (
        current_lines(t.pos_lines, first_day, day_after(last_day))
        .join(new, "branch_id", "inner")
        .where(F.col("sale_date") >= F.col("opened_on"))
        .withColumn("months_open", F.floor(F.datediff("sale_date", "opened_on") / 30).cast("int"))
    )
    ramp = lines.groupBy("branch_id", "months_open").agg(
        F.sum("net").alias("revenue"), F.count_distinct("receipt_id").alias("receipts")
    )
    last = F.floor(F.datediff(day(last_day), F.col("opened_on")) / 30).cast("int")
    grid = new.select("branch_id", "opened_on", F.explode(F.sequence(F.lit(0), last)).alias("months_open"))
    window_start = F.date_add("opened_on", F.col("months_open") * 30)
    days = F.least(F.lit(30), F.datediff(day(last_day), window_start) + 1)
    g = grid.join(ramp, ["branch_id", "months_open"], "left")
    return g.select(
        "branch_id",
        "months_open",
        money(zero_if_null(F.col("revenue"), ZERO4)).alias("revenue"),
        F.coalesce(F.col("receipts"), F.lit(0)).cast("bigint").alias("receipts"),
        days.cast("int").alias("days"),
    )


def branch_revenue_trend_fit(
    spark: SparkSession, data, first_month: str = SPAN_START, last_month: str = "2024-12-01", min_months: int = 6
) -> DataFrame:
    """Least-squares line through each branch's monthly revenue (months it traded for
    the whole month, empty ones as 0): intercept, slope per month and r²."""
    t = as_tables(spark, data)
    lines = current_lines(t.pos_lines, first_month, month_after(last_month))
    monthly = lines.groupBy("branch_id", "month").agg(F.sum("net").alias("revenue"))
    b = t.branches.select("branch_id", "opened_on", "closed_on")
    grid = with_months(b, first_month, last_month).where(
        (F.col("month") >= F.trunc("opened_on", "month"))
        & (F.col("closed_on").isNull() | (F.last_day("month") < F.col("closed_on")))
    )
    g = grid.join(monthly, ["branch_id", "month"], "left").select(
        "branch_id",
        (month_index("month") - month_index(day(first_month))).alias("t"),
        zero_if_null(F.col("revenue"), ZERO4).alias("y"),
    )
    fit = line_fit(g, ["branch_id"], "t", "y").where(F.col("n") >= min_months)
    return fit.select(
        "branch_id",
        F.col("n").cast("int").alias("months"),
        "intercept",
        "slope",
        "r2",
    )


def same_store_sales_growth(spark: SparkSession, data, year: int = 2024) -> DataFrame:
    """Year-on-year monthly revenue growth over branches open through both months, per
    market (NULL market one group) and chain-wide."""
    t = as_tables(spark, data)
    prior_start, cur_end = f"{year - 1}-01-01", f"{year + 1}-01-01"
    lines = current_lines(t.pos_lines, prior_start, cur_end)
    monthly = lines.groupBy("branch_id", "month").agg(F.sum("net").alias("revenue"))
    months = with_months(t.branches.select("branch_id", "market_id", "opened_on", "closed_on"),
                         f"{year}-01-01", f"{year}-12-01")
    prior_month = F.add_months("month", -12)
    comparable = months.where(
        (F.col("opened_on") <= prior_month)
        & (F.col("closed_on").isNull() | (F.col("closed_on") > F.last_day("month")))
    ).withColumn("prior_month", prior_month)
    cur = monthly.select("branch_id", "month", F.col("revenue").alias("current"))
    pri = monthly.select("branch_id", F.col("month").alias("prior_month"), F.col("revenue").alias("prior"))
    c = comparable.join(cur, ["branch_id", "month"], "left").join(pri, ["branch_id", "prior_month"], "left")
    c = c.withColumn("current", zero_if_null(F.col("current"), ZERO4)).withColumn(
        "prior", zero_if_null(F.col("prior"), ZERO4)
    )
    per_market = c.groupBy("market_id", "month").agg(
        F.count(F.lit(1)).alias("comparable_branches"), F.sum("prior").alias("revenue_prior"),
        F.sum("current").alias("revenue_current"),
    ).withColumn("scope", F.lit("market"))
    chain = (
        per_market.groupBy("month")
        .agg(
            F.sum("comparable_branches").alias("comparable_branches"),
            F.sum("revenue_prior").alias("revenue_prior"),
            F.sum("revenue_current").alias("revenue_current"),
        )
        .withColumn("scope", F.lit("chain"))
        .withColumn("market_id", F.lit(None).cast("bigint"))
    )
    out = per_market.unionByName(chain)
    return out.select(
        "scope",
        "market_id",
        "month",
        F.col("comparable_branches").cast("bigint").alias("comparable_branches"),
        money(F.col("revenue_prior")).alias("revenue_prior"),
        money(F.col("revenue_current")).alias("revenue_current"),
        F.when(F.col("revenue_prior") != 0, growth("revenue_current", "revenue_prior")).alias("growth"),
    )

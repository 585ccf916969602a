"""Till and load operations: channel mix, voids and returns, arrival lag, receipts,
basket sizes and data-quality checks on raw exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brewlens.functions import (
    AMOUNT,
    SPAN_END,
    SPAN_START,
    YEAR_END,
    YEAR_START,
    in_period,
    money,
    ratio,
)
from brewlens.operators.versions import LINE_KEY, current_lines
from brewlens.sources import as_tables


def lag_seconds(later: str, earlier: str) -> F.Column:
    """Whole seconds from ``earlier`` to ``later``, rounded down; wall-clock timestamps,
    so no time zone is involved."""
    return F.floor(F.expr(f"timestampdiff(MICROSECOND, {earlier}, {later})") / F.lit(1_000_000)).cast("bigint")


def channel_mix(spark: SparkSession, data, start: str = SPAN_START, end: str = SPAN_END) -> DataFrame:
    """Receipts, revenue and revenue share per branch, month and sales channel."""
    t = as_tables(spark, data)
    lines = current_lines(t.pos_lines, start, end)
    per = lines.groupBy("branch_id", "month", "channel").agg(
        F.count_distinct("receipt_id").alias("receipts"), F.sum("net").alias("revenue")
    )
    total = F.sum("revenue").over(Window.partitionBy("branch_id", "month"))
    return per.select("branch_id", "month", "channel", F.col("receipts").cast("bigint"),
                      money(F.col("revenue")).alias("revenue"),
                      F.when(total != 0, ratio(F.col("revenue"), total)).alias("share"))


def void_return_rate(spark: SparkSession, data, start: str = SPAN_START, end: str = SPAN_END) -> DataFrame:
    """Voided (quantity 0) and returned (quantity below 0) lines per branch and month,
    the amount returned, zero-price sales and the share of voids and returns."""
    t = as_tables(spark, data)
    lines = current_lines(t.pos_lines, start, end)
    per = lines.groupBy("branch_id", "month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("quantity") == 0).alias("void_lines"),
        F.count_if(F.col("quantity") < 0).alias("return_lines"),
        F.coalesce(F.sum(F.when(F.col("quantity") < 0, F.col("gross_amount"))), F.lit(0)).alias("returned"),
        F.count_if((F.col("unit_price") == 0) & (F.col("quantity") > 0)).alias("zero_price_lines"),
    )
    return per.select(
        "branch_id", "month", F.col("lines").cast("bigint"), F.col("void_lines").cast("bigint"),
        F.col("return_lines").cast("bigint"), (-F.col("returned")).cast(AMOUNT).alias("return_amount"),
        F.col("zero_price_lines").cast("bigint"),
        ratio(F.col("void_lines") + F.col("return_lines"), F.col("lines")).alias("void_return_share"),
    )


def arrival_lag_report(spark: SparkSession, data, start: str = SPAN_START, end: str = SPAN_END) -> DataFrame:
    """Per branch and sale date, over every exported row (copies and superseded versions
    included): rows, lower-median and maximum arrival lag in seconds, and rows later than
    a day."""
    t = as_tables(spark, data)
    rows = t.pos_lines.where(in_period("sold_at", start, end)).select(
        "branch_id", F.to_date("sold_at").alias("sale_date"), lag_seconds("ingested_at", "sold_at").alias("lag")
    )
    per = rows.groupBy("branch_id", "sale_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.expr("percentile_disc(0.5) within group (order by lag)").alias("median"),
        F.max("lag").alias("max_lag_s"),
        F.count_if(F.col("lag") > 86400).alias("late_rows"),
    )
    return per.select("branch_id", "sale_date", F.col("rows").cast("bigint"),
                      F.col("median").cast("bigint").alias("median_lag_s"), "max_lag_s",
                      F.col("late_rows").cast("bigint"), ratio("late_rows", "rows").alias("late_share"))


def receipts_of(lines: DataFrame) -> DataFrame:
    """Receipt grain from current lines (expects lines hashed by branch and receipt)."""
    return lines.groupBy("branch_id", "receipt_id").agg(
        F.min("sold_at").alias("sold_at"),
        F.min("member_id").alias("member_id"),
        F.min_by("channel", "line_no").alias("channel"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("product_id").alias("distinct_products"),
        F.sum("quantity").alias("units"),
        F.sum("gross_amount").alias("gross"),
        F.sum("net").alias("net"),
    )


def receipt_summary(spark: SparkSession, data, start: str = SPAN_START, end: str = SPAN_END) -> DataFrame:
    """One row per receipt: first sale time, member, channel of the first line, lines,
    distinct products, units, gross and net. Built inside the partitions of the line
    de-duplication shuffle, which is hashed on the receipt."""
    t = as_tables(spark, data)
    r = receipts_of(current_lines(t.pos_lines, start, end, by_receipt=True))
    return r.select(
        "branch_id", "receipt_id", "sold_at", "member_id", "channel", F.col("lines").cast("bigint"),
        F.col("distinct_products").cast("bigint"), F.col("units").cast("bigint"),
        F.col("gross").cast(AMOUNT).alias("gross"), money(F.col("net")).alias("net"),
    )


def basket_size_profile(spark: SparkSession, data, start: str = YEAR_START, end: str = YEAR_END) -> DataFrame:
    """Per branch: receipts by number of lines, and the mean, median and 90th percentile
    of receipt net (linear interpolation)."""
    t = as_tables(spark, data)
    lines = current_lines(t.pos_lines, start, end, by_receipt=True)
    r = lines.groupBy("branch_id", "receipt_id").agg(F.count(F.lit(1)).alias("n"), F.sum("net").alias("net"))
    pct = F.percentile(F.col("net").cast("double"), F.array(F.lit(0.5), F.lit(0.9)))
    per = r.groupBy("branch_id").agg(
        F.count(F.lit(1)).alias("receipts"),
        F.count_if(F.col("n") == 1).alias("one_line"),
        F.count_if(F.col("n") == 2).alias("two_lines"),
        F.count_if(F.col("n") >= 3).alias("three_plus"),
        F.sum("net").alias("total"),
        pct.alias("p"),
    )
    return per.select(
        "branch_id", F.col("receipts").cast("bigint"), F.col("one_line").cast("bigint"),
        F.col("two_lines").cast("bigint"), F.col("three_plus").cast("bigint"),
        ratio("total", "receipts").alias("mean_ticket"), F.col("p")[0].alias("median_ticket"),
        F.col("p")[1].alias("p90_ticket"),
    )


QUALITY_CHECKS = (
    "exact_repeat", "superseded", "out_of_span", "unknown_branch", "unknown_product", "unknown_member",
    "nonpositive_quantity", "null_discount", "discount_above_one", "late_arrival", "arrived_before_sale",
)


def sales_quality_checks(spark: SparkSession, data, start: str = SPAN_START, end: str = SPAN_END) -> DataFrame:
    """Raw POS rows failing each data-quality check, one row per check (0 when none fail).

    One scan serves all checks. Each row is marked with the checks it fails; the marks are added
    up per distinct row, then per line, where copies and superseded versions show, and then
    in total. Both sums happen where one shuffle has brought the rows of a line together.
    Guest rows have no member to look up: each gets a key of its own in that join, so that they
    don't pile up in one task.
    """
    t = as_tables(spark, data)
    pos, copy = t.pos_lines, F.xxhash64(*[f.name for f in t.pos_lines.schema.fields])
    rows = pos.select(*LINE_KEY, "ingested_at", "product_id", "member_id", "sold_at", "quantity", "discount_rate", copy.alias("copy"))
    # Ids are positive, so the keys of guests can't meet a member's.
    rows = rows.withColumn("member_key", F.coalesce("member_id", -F.abs(F.col("copy") % 1_000_000_007) - 1))
    for col, key, dim in (("branch_id", "branch_id", t.branches), ("product_id", "product_id", t.products), ("member_id", "member_key", t.members)):
        known = dim.select(F.col(col).alias(key)).distinct().withColumn(f"known_{col}", F.lit(True))
        rows = rows.join(known, key, "left")
    unknown = lambda col: F.col(col).isNotNull() & F.col(f"known_{col}").isNull()
    failed = {
        "out_of_span": ~in_period("sold_at", start, end),
        "unknown_branch": unknown("branch_id"), "unknown_product": unknown("product_id"), "unknown_member": unknown("member_id"),
        "nonpositive_quantity": F.col("quantity") <= 0,
        "null_discount": F.col("discount_rate").isNull(),
        "discount_above_one": F.col("discount_rate") > 1,
        "late_arrival": F.col("ingested_at") > F.col("sold_at") + F.expr("INTERVAL 24 HOURS"),
        "arrived_before_sale": F.col("ingested_at") < F.col("sold_at"),
    }
    sums = [F.sum(c).alias(c) for c in failed]
    lines = rows.repartition(*LINE_KEY)
    distinct = lines.groupBy(*LINE_KEY, "ingested_at", "copy").agg(
        (F.count(F.lit(1)) - 1).alias("exact_repeat"), *[F.count_if(test).alias(c) for c, test in failed.items()]
    )
    versions = distinct.groupBy(*LINE_KEY, "ingested_at").agg(F.count("ingested_at").alias("rows"), F.sum("exact_repeat").alias("exact_repeat"), *sums)
    per_line = versions.groupBy(*LINE_KEY).agg(
        (F.sum("rows") - F.coalesce(F.max_by("rows", "ingested_at"), F.lit(0))).alias("superseded"), F.sum("exact_repeat").alias("exact_repeat"), *sums
    )
    one = per_line.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in QUALITY_CHECKS])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("check"), F.col(c).cast("bigint").alias("bad_rows")) for c in QUALITY_CHECKS
    ])).alias("c")
    return one.select(stacked).select("c.check", "c.bad_rows")

"""What the menu's promotions, prices and options do to sales.

All reports count a line by its latest row, chosen before any filter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlens.functions import SPAN_END, SPAN_START, YEAR_END, YEAR_START, money, ratio
from brewlens.operators.versions import settled_lines
from brewlens.sources import as_tables

BASE_WEEKS = 4
COFFEE = ("espresso", "brewed_coffee", "cold_drinks")
FOOD = ("bakery", "food")


def promotion_lift(spark: SparkSession, data, start: str = SPAN_START, end: str = SPAN_END) -> DataFrame:
    """Revenue and units of each promoted product on its promoted days, against the same
    branches on the same weekday one to four weeks earlier.

    A day counts only where the branch sold anything, and an earlier day only if the product
    was on the menu and not promoted there. Promotions are spread into days, which are few, so
    that every join is on branch, product and day; overlapping promotions share the figures
    of a day. Promoted days without an earlier day to compare with are left out."""
    t = as_tables(spark, data)
    lines = settled_lines(t.pos_lines, start, end)
    open_days = lines.select("branch_id", F.col("sale_date").alias("day")).distinct()
    sold = lines.groupBy("branch_id", "product_id", F.col("sale_date").alias("day")).agg(F.sum("net").alias("net"), F.sum("quantity").alias("units"))
    span = F.explode(F.sequence("starts_on", "ends_on")).alias("day")
    promoted = t.promotions.where("starts_on <= ends_on").select("promotion_id", "branch_id", "product_id", span).distinct()
    covered = promoted.select("branch_id", "product_id", "day").distinct()
    menu = t.products.select("product_id", "launched_on")

    earlier = F.explode(F.array(*[F.date_sub("day", 7 * w) for w in range(1, BASE_WEEKS + 1)])).alias("earlier")
    days = covered.join(open_days, ["branch_id", "day"], "left_semi").join(menu, "product_id")
    base = days.select("branch_id", "product_id", F.col("day").alias("promoted_day"), "launched_on", earlier).withColumnRenamed("earlier", "day")
    base = base.where("launched_on <= day").join(open_days, ["branch_id", "day"], "left_semi").join(covered, ["branch_id", "product_id", "day"], "left_anti")
    matched = base.join(sold, ["branch_id", "product_id", "day"], "left").groupBy("branch_id", "product_id", F.col("promoted_day").alias("day")).agg(
        ratio(F.coalesce(F.sum("net"), F.lit(0)), F.count(F.lit(1))).alias("base_net"),
        ratio(F.coalesce(F.sum("units"), F.lit(0)), F.count(F.lit(1))).alias("base_units"),
    )
    figures = matched.join(sold, ["branch_id", "product_id", "day"], "left")
    per = promoted.join(figures, ["branch_id", "product_id", "day"]).groupBy("promotion_id", "product_id").agg(
        F.count(F.lit(1)).alias("branch_days"), F.coalesce(F.sum("net"), F.lit(0)).alias("revenue"), F.coalesce(F.sum("units"), F.lit(0)).alias("units"),
        F.sum("base_net").alias("base_revenue"), F.sum("base_units").alias("base_units"),
    )
    return per.select(
        "promotion_id", "product_id", "branch_days", money(F.col("revenue")).alias("revenue"), F.col("units").cast("bigint"), "base_revenue", "base_units",
        (ratio("revenue", "base_revenue") - 1).alias("revenue_lift"), (ratio("units", "base_units") - 1).alias("units_lift"),
    )


def price_rise_impact(
    spark: SparkSession, data, windows: tuple[str, str, str] = ("2024-01-05", "2024-03-01", "2024-04-26"), year_days: int = 364
) -> DataFrame:
    """Units of each product in the weeks before and after a price rise, corrected for the
    same weeks ``year_days`` earlier, and the price elasticity that follows.

    Only branches open through all four windows count, and only products sold in each. One
    pass over the lines fills all windows."""
    t = as_tables(spark, data)
    start, rise, end = (F.lit(w).cast("date") for w in windows)
    start_ly, rise_ly, end_ly = (F.date_sub(w, year_days) for w in (start, rise, end))
    steady = t.branches.where((F.col("opened_on") <= start_ly) & (F.col("closed_on").isNull() | (F.col("closed_on") >= end))).select("branch_id")
    lines = settled_lines(t.pos_lines).where("quantity > 0").join(steady, "branch_id", "left_semi")
    within = lambda low, high: (F.col("sale_date") >= low) & (F.col("sale_date") < high)
    parts = {
        "before": within(start, rise), "after": within(rise, end), "before_ly": within(start_ly, rise_ly), "after_ly": within(rise_ly, end_ly),
    }
    sums = [F.sum(F.when(test, F.col("quantity"))).alias(f"units_{name}") for name, test in parts.items()]
    sums += [F.sum(F.when(parts[name], F.col("gross_amount"))).alias(f"gross_{name}") for name in ("before", "after")]
    per = lines.groupBy("product_id").agg(*sums).dropna(subset=[f"units_{name}" for name in parts])
    per = t.products.select("product_id").join(per, "product_id")
    price = lambda name: ratio(f"gross_{name}", f"units_{name}")
    change = F.try_divide(price("after"), price("before")) - 1
    effect = ratio("units_after", "units_before") / ratio("units_after_ly", "units_before_ly") - 1
    per = per.withColumn("price_change", change).withColumn("units_effect", effect)
    return per.select(
        "product_id", *[F.col(f"units_{name}").cast("bigint") for name in parts], "price_change", "units_effect",
        F.try_divide("units_effect", "price_change").alias("elasticity"),
    )


def options_of(modifiers: Column) -> Column:
    """The drink options in a till's free text, each once: parts between commas, in lower case
    and with single spaces. Texts that begin with ``note:`` are order notes without options."""
    tidy = lambda part: F.trim(F.regexp_replace(F.lower(part), " +", " "))
    parts = F.array_distinct(F.filter(F.transform(F.split(modifiers, ","), tidy), lambda part: part != ""))
    return F.when(modifiers.isNull() | modifiers.rlike("(?i)^ *note:"), F.array().cast("array<string>")).otherwise(parts)


def drink_option_demand(spark: SparkSession, data, start: str = SPAN_START, end: str = SPAN_END) -> DataFrame:
    """How many lines ask for each option per month and category, and their share of all lines
    there. An option counts once per line. Lines are reduced to distinct option texts first,
    which repeat a lot, before texts are taken apart."""
    t = as_tables(spark, data)
    lines = settled_lines(t.pos_lines, start, end).where("quantity > 0").join(t.products.select("product_id", "category"), "product_id", "left")
    texts = lines.groupBy("month", "category", "modifiers").agg(F.count(F.lit(1)).alias("lines"))
    asked = texts.select("month", "category", "lines", F.explode_outer(options_of(F.col("modifiers"))).alias("option"))
    per = asked.where("option is not null").groupBy("month", "category", "option").agg(F.sum("lines").alias("lines"))
    total = texts.groupBy(F.col("month").alias("_month"), F.col("category").alias("_category")).agg(F.sum("lines").alias("total"))
    same = (F.col("month") == F.col("_month")) & F.col("category").eqNullSafe(F.col("_category"))
    return per.join(total, same).select("month", "category", "option", "lines", ratio("lines", "total").alias("share"))


def part_of_day(hour: Column) -> Column:
    return F.when(hour.between(5, 10), "morning").when(hour.between(11, 13), "midday").when(hour.between(14, 16), "afternoon").when(
        hour.between(17, 21), "evening"
    ).otherwise("night")


def basket_attach_rate(spark: SparkSession, data, start: str = YEAR_START, end: str = YEAR_END) -> DataFrame:
    """Of the receipts with a coffee drink, how many also carry a bakery or food item, per
    branch and part of the day."""
    t = as_tables(spark, data)
    lines = settled_lines(t.pos_lines, start, end, by_receipt=True).where("quantity > 0").join(t.products.select("product_id", "category"), "product_id", "left")
    has = lambda kinds: F.coalesce(F.bool_or(F.col("category").isin(*kinds)), F.lit(False))
    receipts = lines.groupBy("branch_id", "receipt_id").agg(F.min("sold_at").alias("sold_at"), has(COFFEE).alias("coffee"), has(FOOD).alias("food"))
    per = receipts.where("coffee").groupBy("branch_id", part_of_day(F.hour("sold_at")).alias("daypart")).agg(
        F.count(F.lit(1)).alias("coffee_receipts"), F.count_if("food").alias("attached_receipts")
    )
    return per.withColumn("attach_rate", ratio("attached_receipts", "coffee_receipts"))

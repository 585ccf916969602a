"""Watching and mending the branch network: alerts, markets of branches, effects of openings.

Sales reports count a line by its latest row, chosen before any filter."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brewlens.functions import SPAN_LAST_DAY, SPAN_START, YEAR_START, day, money, ratio
from brewlens.operators.versions import settled_lines
from brewlens.sources import as_tables

WEEKS = 8
AROUND = 90  # days compared before and after an opening


def branch_sales_alerts(spark: SparkSession, data, first_day: str = YEAR_START, last_day: str = SPAN_LAST_DAY) -> DataFrame:
    """Days on which an open branch sold far less or more than on the eight same weekdays before.

    ``no_sales``: nothing sold, though each of those days had revenue; ``low``: less than half
    of the lowest; ``high``: more than twice the highest. Each branch has a full calendar, so
    that days without sales take part as zeros, and its weekdays are compared in order."""
    t = as_tables(spark, data)
    daily = settled_lines(t.pos_lines).groupBy("branch_id", "sale_date").agg(F.sum("net").alias("net"))
    start = (dt.date.fromisoformat(first_day) - dt.timedelta(days=7 * WEEKS)).isoformat()
    calendar = t.branches.select("branch_id", "opened_on", "closed_on", F.explode(F.sequence(day(start), day(last_day))).alias("sale_date"))
    days = calendar.join(daily, ["branch_id", "sale_date"], "left").withColumn("revenue", F.coalesce("net", F.lit(0).cast("decimal(27,4)")))
    before = Window.partitionBy("branch_id", F.weekday("sale_date")).orderBy("sale_date").rowsBetween(-WEEKS, -1)
    days = days.withColumn("lowest", F.min("revenue").over(before)).withColumn("highest", F.max("revenue").over(before))
    checked = days.where(
        (F.col("sale_date") >= day(first_day)) & (F.col("opened_on") <= F.date_sub("sale_date", 7 * WEEKS))
        & (F.col("closed_on").isNull() | (F.col("closed_on") > F.col("sale_date")))
    )
    sold = F.col("net").isNotNull()
    alert = F.when(~sold & (F.col("lowest") > 0), "no_sales").when(sold & (F.col("revenue") * 2 < F.col("lowest")), "low").when(
        sold & (F.col("revenue") > F.col("highest") * 2), "high"
    )
    return checked.withColumn("alert", alert).where("alert is not null").select(
        "branch_id", "sale_date", *[money(F.col(c)).alias(c) for c in ("revenue", "lowest", "highest")], "alert"
    )


def plain_place(name: Column) -> Column:
    """A typed place name without differences of case, spacing or the spelling of "Saint"."""
    spaced = F.trim(F.regexp_replace(F.lower(name), " +", " "))
    return F.regexp_replace(spaced, r"^(saint|st\.?)(?= |$)", "st")


def branch_market_repair(spark: SparkSession, data) -> DataFrame:
    """The market of every branch, found from its typed city and state where the id is missing
    or unknown, and whether id and city agree. A city that fits several markets decides nothing."""
    t = as_tables(spark, data)
    known = t.markets.select(F.col("market_id").alias("known_id")).distinct()
    places = t.markets.groupBy(plain_place(F.col("market_name")).alias("city_key"), plain_place(F.col("state")).alias("state_key")).agg(
        F.when(F.count(F.lit(1)) == 1, F.min("market_id")).alias("city_market_id")
    )
    branches = t.branches.select("branch_id", "market_id", plain_place(F.col("city")).alias("city_key"), plain_place(F.col("state")).alias("state_key"))
    found = branches.join(known, F.col("market_id") == F.col("known_id"), "left").join(places, ["city_key", "state_key"], "left")
    own, city = F.col("known_id"), F.col("city_market_id")
    status = (
        F.when(own == city, "confirmed").when(own.isNotNull() & city.isNotNull(), "conflict")
        .when(city.isNotNull(), "found").when(own.isNotNull(), "unconfirmed").otherwise("unresolved")
    )
    return found.select("branch_id", own.alias("market_id"), "city_market_id", F.coalesce(own, city).alias("final_market_id"), status.alias("status"))


def new_branch_impact(
    spark: SparkSession, data, first_opening: str = "2023-04-01", last_opening: str = "2024-10-03", calendar_start: str = SPAN_START
) -> DataFrame:
    """What each new branch did to the revenue of its market's existing branches in the 90 days
    after its opening, against the rest of the chain.

    Running totals by branch and day give the revenue of any window as a difference, so each
    existing branch is looked up once per opening *date*, of which there are few, and never
    paired with every new branch. The chain's figures are summed per date, the neighbours' per
    date and market; the others are what is left."""
    t = as_tables(spark, data)
    lines = settled_lines(t.pos_lines)
    new = t.branches.where(F.col("opened_on").between(day(first_opening), day(last_opening)) & F.col("market_id").isNotNull()).select(
        F.col("branch_id").alias("new_id"), "market_id", F.col("opened_on").alias("opening")
    )
    daily = lines.groupBy("branch_id", "sale_date").agg(F.sum("net").alias("net"))
    last = F.date_add(day(last_opening), AROUND)
    calendar = t.branches.select("branch_id", F.explode(F.sequence(day(calendar_start), last)).alias("sale_date")).join(daily, ["branch_id", "sale_date"], "left")
    upto = Window.partitionBy("branch_id").orderBy("sale_date").rowsBetween(Window.unboundedPreceding, -1)
    held = calendar.select("branch_id", F.col("sale_date").alias("opening"), F.coalesce(F.sum("net").over(upto), F.lit(0)).alias("held"))
    own = Window.partitionBy("branch_id").orderBy("opening")
    around = held.select(
        "branch_id", "opening", (F.col("held") - F.lag("held", AROUND).over(own)).alias("before"), (F.lead("held", AROUND).over(own) - F.col("held")).alias("after")
    ).join(new.select("opening").distinct(), "opening", "left_semi")
    steady = (F.col("opened_on") <= F.date_sub("opening", AROUND)) & (F.col("closed_on").isNull() | (F.col("closed_on") >= F.date_add("opening", AROUND)))
    existing = around.join(t.branches.select("branch_id", "market_id", "opened_on", "closed_on"), "branch_id").where(steady)
    sums = lambda name: [F.sum("before").alias(f"{name}_before"), F.sum("after").alias(f"{name}_after")]
    chain = existing.groupBy("opening").agg(*sums("chain"))
    near = existing.groupBy("opening", "market_id").agg(F.count(F.lit(1)).alias("neighbours"), *sums("near"))

    # Members who bought at a neighbour before and at the new branch after its opening.
    visits = lines.where("member_id is not null").select("member_id", "branch_id", "sale_date").distinct()
    arrived = visits.join(new, F.col("branch_id") == F.col("new_id")).where(F.col("sale_date") < F.date_add("opening", AROUND)).where("sale_date >= opening")
    arrived = arrived.select("new_id", "market_id", "opening", "member_id").distinct()
    earlier = visits.join(t.branches.select("branch_id", "market_id", "opened_on", "closed_on"), "branch_id")
    moved = arrived.join(earlier, ["member_id", "market_id"]).where(
        steady & (F.col("sale_date") < F.col("opening")) & (F.col("sale_date") >= F.date_sub("opening", AROUND))
    ).groupBy("new_id").agg(F.count_distinct("member_id").alias("moved_members"))

    zero = lambda c: F.coalesce(F.col(c), F.lit(0).cast("decimal(38,4)"))
    out = new.join(near, ["opening", "market_id"], "left").join(chain, "opening", "left").join(moved, "new_id", "left")
    out = out.withColumns({c: zero(c) for c in ("near_before", "near_after", "chain_before", "chain_after")})
    change = ratio("near_after", "near_before") - 1
    other = ratio(F.col("chain_after") - F.col("near_after"), F.col("chain_before") - F.col("near_before")) - 1
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
    return out.select(
        F.col("new_id").alias("branch_id"), count("neighbours"), money(F.col("near_before")).alias("revenue_before"), money(F.col("near_after")).alias("revenue_after"),
        change.alias("change"), other.alias("other_change"), (change - other).alias("impact"), count("moved_members"),
    )

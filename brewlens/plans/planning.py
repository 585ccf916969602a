"""Scores and forecasts that say what to do: why members leave, how many staff a branch needs.

Lines count by their latest row, chosen before any filter, and only what was sold before the
cut-off is used. Models are fitted on aggregated features; only their few coefficients reach
the driver, and scores are plain column expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlens.functions import SPAN_START, day, money, open_on, ratio
from brewlens.operators.versions import settled_lines
from brewlens.session import materialize
from brewlens.sources import as_tables

WINDOW = 90  # days without a visit that count as churn, and days compared for a change
MEASURES = ("recency", "visits", "spend")
LEVEL_DAYS = 56
CHAIN_WEEKS = 8.0  # how many weeks of its own a branch needs to outweigh the chain's weekday pattern


def _habits(visits: DataFrame, cutoff: dt.date) -> DataFrame:
    """Per member with a visit before ``cutoff``: days since the last one, and how visits and
    spend of the last 90 days differ from the 90 days before."""
    cut = day(cutoff)
    sign = F.when(F.col("sale_date") >= F.date_sub(cut, WINDOW), 1).when(F.col("sale_date") >= F.date_sub(cut, 2 * WINDOW), -1).otherwise(0)
    return visits.where(F.col("sale_date") < cut).groupBy("member_id").agg(
        F.datediff(cut, F.max("sale_date")).cast("bigint").alias("recency_days"),
        F.sum(sign).cast("bigint").alias("visits_change"), money(F.sum(sign * F.col("net"))).alias("spend_change"),
    )


def _inputs(recency: Column, visits: Column, spend: Column) -> list[Column]:
    """The model's inputs. Changes are damped, so that a few heavy buyers don't decide the fit."""
    damped = lambda x: F.signum(x.cast("double")) * F.log1p(F.abs(x.cast("double")))
    return [F.log1p(recency.cast("double")), damped(visits), damped(spend)]


def _fit(train: DataFrame) -> tuple[float, list[float]]:
    """Intercept and coefficients of the chance of ``churned``; without any row a chance of a half."""
    if train.isEmpty():
        return 0.0, [0.0] * len(MEASURES)
    inputs = _inputs(F.col("recency_days"), F.col("visits_change"), F.col("spend_change"))
    rows = VectorAssembler(inputCols=list(MEASURES), outputCol="x").transform(train.select("churned", *[c.alias(m) for m, c in zip(MEASURES, inputs)]))
    model = LogisticRegression(featuresCol="x", labelCol="churned", maxIter=100, regParam=0.001, family="binomial").fit(rows)
    return float(model.intercept), [float(c) for c in model.coefficients]


def member_churn_reasons(spark: SparkSession, data, cutoff: str = "2024-10-03", start: str = SPAN_START) -> DataFrame:
    """Each member's chance of not coming back within 90 days of ``cutoff``, and what drives it.

    The model learns from the same figures 90 days earlier, whose outcome is known at the
    cut-off. A measure's effect is how much the score falls if only that measure moves to the
    members' median. The reason of a likely loss is the measure with the largest such effect;
    visits and spend are named only where they fell."""
    t = as_tables(spark, data)
    cut = dt.date.fromisoformat(cutoff)
    lines = settled_lines(t.pos_lines, start, cutoff).where("member_id is not null")
    visits = materialize(spark, lines.groupBy("member_id", "sale_date").agg(F.sum("net").alias("net")))
    known_from = cut - dt.timedelta(days=WINDOW)
    returned = visits.where(F.col("sale_date") >= day(known_from)).select("member_id").distinct().withColumn("returned", F.lit(True))
    train = _habits(visits, known_from).join(returned, "member_id", "left").withColumn("churned", F.when(F.col("returned"), 0.0).otherwise(1.0))
    intercept, weights = _fit(materialize(spark, train))

    now = materialize(spark, _habits(visits, cut))
    names = ["recency_days", "visits_change", "spend_change"]
    medians = [F.lit(m) for m in now.agg(*[F.percentile_approx(c, 0.5, 1_000_000) for c in names]).first()]

    def score(values: list[Column]) -> Column:
        z = sum((w * x for w, x in zip(weights, _inputs(*values))), F.lit(intercept))
        return 1 / (1 + F.exp(-z))

    own = [F.col(c) for c in names]
    scored = now.withColumn("score", score(own))
    for i, measure in enumerate(MEASURES):
        scored = scored.withColumn(f"{measure}_effect", F.col("score") - score([medians[j] if i == j else own[j] for j in range(len(own))]))
    counts = {"recency": F.lit(True), "visits": F.col("visits_change") < 0, "spend": F.col("spend_change") < 0}
    driving = [F.when(counts[m] & (F.col(f"{m}_effect") > 0), F.col(f"{m}_effect")).otherwise(0.0) for m in MEASURES]
    most = F.greatest(*driving)
    reason = F.when(F.col("score") < 0.5, None).when(most == 0, "other")
    for measure, effect in zip(MEASURES, driving):
        reason = reason.when(effect == most, measure)
    return scored.select("member_id", "score", *names, *[f"{m}_effect" for m in MEASURES], reason.alias("reason"))


def branch_staffing_demand(spark: SparkSession, data, start: str = "2024-12-04", days: int = 28, history_days: int = 364) -> DataFrame:
    """Expected receipts per branch, day and hour for staff rosters.

    A day's receipts are the branch's daily mean of the last 56 days times a weekday factor: the
    branch's own over those weeks, drawn towards the chain's where the branch has few of them.
    They are split by hour as the branch's receipts of that weekday were over the history, or of
    all weekdays if it has none."""
    t = as_tables(spark, data)
    first = day(start)
    receipts = settled_lines(t.pos_lines, None, start, by_receipt=True).groupBy("branch_id", "receipt_id").agg(F.min("sold_at").alias("sold_at"))
    past = receipts.where(F.to_date("sold_at") >= F.date_sub(first, history_days)).groupBy(
        "branch_id", F.to_date("sold_at").alias("sale_date"), F.hour("sold_at").alias("hour")
    ).agg(F.count(F.lit(1)).alias("n"))
    past = materialize(spark, past.withColumn("weekday", F.weekday("sale_date")))

    # Open days of the last weeks, by weekday; days without receipts count as zeros.
    recent = t.branches.select("branch_id", "opened_on", "closed_on", F.explode(F.sequence(F.date_sub(first, LEVEL_DAYS), F.date_sub(first, 1))).alias("sale_date"))
    recent = recent.where(open_on(F.col("sale_date"))).join(past.groupBy("branch_id", "sale_date").agg(F.sum("n").alias("n")), ["branch_id", "sale_date"], "left")
    by_day = recent.groupBy("branch_id", F.weekday("sale_date").alias("weekday")).agg(F.count(F.lit(1)).alias("open"), F.coalesce(F.sum("n"), F.lit(0)).alias("n"))
    level = by_day.groupBy("branch_id").agg(ratio(F.sum("n"), F.sum("open")).alias("level"))
    together = by_day.agg(ratio(F.sum("n"), F.sum("open"))).scalar()
    # One row per weekday.
    chain = by_day.groupBy("weekday").agg(F.coalesce(F.try_divide(ratio(F.sum("n"), F.sum("open")), together), F.lit(1.0)).alias("usual"))

    hours = past.groupBy("branch_id", "weekday", "hour").agg(F.sum("n").alias("n"))
    share = lambda df, keys, name: df.join(df.groupBy(*keys).agg(F.sum("n").alias("total")), keys).select(*keys, "hour", ratio("n", "total").alias(name))
    own_share = share(hours, ["branch_id", "weekday"], "own_share")
    any_share = share(hours.groupBy("branch_id", "hour").agg(F.sum("n").alias("n")), ["branch_id"], "any_share")
    has_weekday = hours.select("branch_id", "weekday").distinct().withColumn("has_weekday", F.lit(True))

    roster = t.branches.join(past.select("branch_id").distinct(), "branch_id", "left_semi").select(
        "branch_id", "opened_on", "closed_on", F.explode(F.sequence(first, F.date_add(first, days - 1))).alias("forecast_date")
    ).where(open_on(F.col("forecast_date"))).withColumn("weekday", F.weekday("forecast_date"))
    roster = roster.join(level, "branch_id", "left").join(by_day, ["branch_id", "weekday"], "left").join(F.broadcast(chain), "weekday", "left")
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("double")
    expected = zero("level") * F.coalesce("usual", F.lit(1.0))
    daily = (zero("n") + CHAIN_WEEKS * expected) / (zero("open") + CHAIN_WEEKS)
    rows = roster.select("branch_id", "forecast_date", "weekday", daily.alias("daily_receipts"), F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    rows = rows.join(has_weekday, ["branch_id", "weekday"], "left").join(own_share, ["branch_id", "weekday", "hour"], "left").join(any_share, ["branch_id", "hour"], "left")
    hour_share = F.coalesce(F.when(F.col("has_weekday"), F.col("own_share")).otherwise(F.col("any_share")), F.lit(0.0))
    return rows.select(
        "branch_id", "forecast_date", F.col("hour").cast("int"), F.col("weekday").cast("int"), hour_share.alias("hour_share"), "daily_receipts",
        (F.col("daily_receipts") * hour_share).alias("receipts"),
    )

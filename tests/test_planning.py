"""Churn reasons and staffing forecasts: worked examples on made-up sales, and quality on later sales."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from brewlens.operators.versions import settled_lines
from brewlens.plans import planning
from brewlens.sources import as_tables
from tests.made_up import line, tables


def test_reasons_follow_the_scores(spark, data_root):
    folder = str(data_root / "sf0.01")
    got = planning.member_churn_reasons(spark, folder).toPandas()
    later = settled_lines(as_tables(spark, folder).pos_lines, "2024-10-03", "2025-01-01").where("member_id is not null")
    back = got["member_id"].isin([r[0] for r in later.select("member_id").distinct().collect()])
    ranks = got["score"].rank()
    auc = (ranks[~back].sum() - (~back).sum() * ((~back).sum() + 1) / 2) / (back.sum() * (~back).sum())
    assert got["member_id"].is_unique and auc > 0.7
    named = {"recency": got["recency_effect"], "visits": got["visits_effect"].where(got["visits_change"] < 0, 0), "spend": got["spend_effect"].where(got["spend_change"] < 0, 0)}
    for i, row in got.iterrows():
        effects = {m: max(e[i], 0) for m, e in named.items()}
        best = max(effects, key=effects.get)
        assert row["reason"] == (None if row["score"] < 0.5 else best if effects[best] > 0 else "other")


def test_habits_compare_two_windows(spark):
    visit = lambda i, when, amount: line(i, f"{when} 09:00", amount=amount, member_id=5)
    sales = [visit(1, "2024-04-05", "1.00"), visit(2, "2024-04-06", "9.00"), visit(3, "2024-09-30", "4.00"), visit(4, "2024-10-03", "99.00"), visit(5, "2024-01-01", "50.00"), visit(6, "2024-09-30", "1.00")]
    got = planning.member_churn_reasons(spark, tables(spark, pos_lines=sales)).collect()
    # 30 September against 6 April: one visit day each, 5.00 against 9.00.
    assert [(r.member_id, r.recency_days, r.visits_change, float(r.spend_change)) for r in got] == [(5, 3, 0, -4.0)]


def test_staffing_splits_days_by_hour(spark):
    tuesdays = [dt.date(2024, 12, 3) - dt.timedelta(days=7 * i) for i in range(8)]
    sales = [line(10 * i + k, f"{d} {hour}:00") for i, d in enumerate(tuesdays) for k, hour in enumerate(("09", "09", "09", "15"))]
    sales += [line(1, "2024-12-03 08:00", "2024-12-03 20:00", line_no=2), line(999, "2024-12-04 09:00")]
    branches = [{"branch_id": 1, "opened_on": dt.date(2020, 1, 1), "closed_on": dt.date(2024, 12, 12)}, {"branch_id": 2, "opened_on": dt.date(2020, 1, 1)}]
    got = planning.branch_staffing_demand(spark, tables(spark, pos_lines=sales, branches=branches)).collect()
    assert len(got) == 8 * 24 and {r.branch_id for r in got} == {1}
    by = {(r.forecast_date.day, r.hour): r for r in got}
    # One Tuesday receipt starts at 8 by a second line that arrived later.
    assert (by[10, 9].weekday, by[10, 8].hour_share, by[10, 9].hour_share, by[10, 15].hour_share, by[10, 3].hour_share) == (1, 1 / 32, 23 / 32, 8 / 32, 0)
    assert by[5, 9].hour_share == 23 / 32 and by[5, 9].daily_receipts == 0.0  # Thursdays have no history of their own
    assert by[10, 9].daily_receipts == pytest.approx(4.0) and by[10, 9].receipts == pytest.approx(4 * 23 / 32)


def test_staffing_forecast_keeps_its_error_bound(spark, data_root):
    folder = str(data_root / "sf0.01")
    forecast = planning.branch_staffing_demand(spark, folder).groupBy("branch_id", "forecast_date").agg(F.first("daily_receipts").alias("daily"), F.sum("receipts").alias("total"))
    receipts = settled_lines(as_tables(spark, folder).pos_lines).groupBy("branch_id", "receipt_id").agg(F.to_date(F.min("sold_at")).alias("forecast_date"))
    actual = receipts.groupBy("branch_id", "forecast_date").agg(F.count("*").alias("actual"))
    mean = receipts.where("forecast_date >= '2024-10-09' and forecast_date < '2024-12-04'").groupBy("branch_id").agg((F.count("*") / 56).alias("mean"))
    joined = forecast.join(actual, ["branch_id", "forecast_date"], "left").join(mean, "branch_id", "left").fillna(0)
    row = joined.agg(
        F.sum(F.abs(F.col("daily") - F.col("actual"))).alias("own"), F.sum(F.abs(F.col("mean") - F.col("actual"))).alias("plain"), F.max(F.abs(F.col("daily") - F.col("total"))).alias("gap")
    ).first()
    assert row.own <= 1.25 * row.plain and row.gap < 1e-9

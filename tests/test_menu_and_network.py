"""Reports on promotions, prices, options, alerts and openings. Expected figures are worked out
by hand from a few made-up sales."""

from __future__ import annotations

import datetime as dt

import pytest

from brewlens.plans import members, menu, network
from tests.made_up import line, tables

day = dt.date.fromisoformat
MOVED = [line(90, "2024-05-06 09:00", amount="99.00"), line(90, "2020-01-01 09:00", "2024-06-01 00:00", amount="99.00")]  # corrected to a day out of span


def test_promotion_lift_compares_with_free_earlier_weekdays(spark):
    branch_days = ["2024-05-06", "2024-05-13", "2024-05-20", "2024-05-27"]  # Mondays
    sales = [line(i, f"{d} 08:00", product=2) for i, d in enumerate(branch_days)]  # the branch is open
    sales += [line(10, "2024-05-06 09:00", amount="4.00"), line(11, "2024-05-20 09:00", amount="6.00"), line(12, "2024-05-27 09:00", amount="15.00", quantity=3)]
    promotion = lambda i, product, start, end: {"promotion_id": i, "branch_id": 1, "product_id": product, "starts_on": day(start), "ends_on": day(end)}
    calendar = [promotion(1, 1, "2024-05-27", "2024-05-29")] * 2 + [promotion(2, 1, "2024-05-20", "2024-05-20"), promotion(3, 9, "2024-05-20", "2024-05-20"), promotion(4, 2, "2024-05-06", "2024-05-04")]
    products = [{"product_id": i, "launched_on": day("2024-05-05")} for i in (1, 2)]
    got = {r.promotion_id: r for r in menu.promotion_lift(spark, tables(spark, pos_lines=sales + MOVED, promotions=calendar, products=products)).collect()}
    # 27 May: of the Mondays before, the 20th is promoted too; the 13th has no sale, the 6th one of 4.00.
    assert set(got) == {1, 2}
    assert (got[1].branch_days, float(got[1].revenue), got[1].units, got[1].base_revenue, got[1].base_units) == (1, 15.0, 3, 2.0, 0.5)
    assert (got[1].revenue_lift, got[1].units_lift) == (6.5, 5.0)
    assert (got[2].branch_days, float(got[2].revenue), got[2].base_revenue) == (1, 6.0, 2.0)


def test_price_rise_is_corrected_for_last_year(spark):
    sale = lambda i, when, units, amount, branch=1: line(i, f"{when} 09:00", quantity=units, amount=amount, branch=branch)
    sales = [
        sale(1, "2023-01-10", 10, "40.00"), sale(2, "2023-03-10", 20, "80.00"), sale(3, "2024-01-10", 10, "40.00"), sale(4, "2024-03-10", 10, "50.00"),
        sale(5, "2024-03-10", 70, "70.00", branch=2),
    ]
    branches = [{"branch_id": 1, "opened_on": day("2020-01-01")}, {"branch_id": 2, "opened_on": day("2023-06-01")}]
    got = menu.price_rise_impact(spark, tables(spark, pos_lines=sales, branches=branches, products=[{"product_id": 1}, {"product_id": 2}])).collect()
    assert [tuple(r) for r in got] == [(1, 10, 10, 10, 20, 0.25, -0.5, -2.0)]


def test_options_are_tidied_and_notes_left_out(spark):
    texts = ["Oat  Milk , extra shot", "extra shot,OAT MILK,oat milk", "  Note: oat milk", None, " , "]
    sales = [line(i, "2024-05-06 09:00", modifiers=t) for i, t in enumerate(texts)] + [line(9, "2024-05-06 09:00", modifiers="oat milk", quantity=0)]
    got = {(r.category, r.option): (r.lines, r.share) for r in menu.drink_option_demand(spark, tables(spark, pos_lines=sales)).collect()}
    assert got == {(None, "oat milk"): (2, 0.4), (None, "extra shot"): (2, 0.4)}


def test_attach_rate_counts_receipts(spark):
    products = [{"product_id": i, "category": c} for i, c in enumerate(["espresso", "bakery", None])]
    item = lambda receipt, no, product, hour=8: line(receipt, f"2024-05-06 {hour:02}:30", product=product, line_no=no)
    sales = [item(1, 1, 0), item(1, 2, 1), item(1, 3, 1), item(2, 1, 0), item(2, 2, 2), item(3, 1, 1), item(4, 1, 0, 12), item(4, 2, 1, 10)]
    got = {r.daypart: (r.coffee_receipts, r.attached_receipts, r.attach_rate) for r in menu.basket_attach_rate(spark, tables(spark, pos_lines=sales, products=products)).collect()}
    assert got == {"morning": (3, 2, pytest.approx(2 / 3))}


def test_alerts_compare_same_weekdays(spark):
    mondays = [day("2024-03-04") + dt.timedelta(days=7 * i) for i in range(10)]
    amounts = ["10.00"] * 7 + ["12.00", "4.90", None]  # the ninth is low; on the tenth nothing is sold
    sales = [line(i, f"{d} 09:00", amount=a) for i, (d, a) in enumerate(zip(mondays, amounts)) if a]
    sales.append(line(50, f"{mondays[0] + dt.timedelta(days=1)} 09:00"))  # a first Tuesday: more than twice nothing
    branches = [{"branch_id": 1, "opened_on": day("2023-12-01")}, {"branch_id": 2, "opened_on": day("2024-12-01")}]
    got = {(r.sale_date, r.alert): (float(r.revenue), float(r.lowest), float(r.highest)) for r in network.branch_sales_alerts(spark, tables(spark, pos_lines=sales, branches=branches)).collect()}
    assert got == {
        (mondays[0], "high"): (10.0, 0.0, 0.0), (mondays[0] + dt.timedelta(days=1), "high"): (5.0, 0.0, 0.0),
        (mondays[8], "low"): (4.9, 10.0, 12.0), (mondays[9], "no_sales"): (0.0, 4.9, 12.0),
    }


def test_markets_are_found_from_typed_cities(spark):
    place = lambda i, name, state="MO": {"market_id": i, "market_name": name, "state": state}
    markets = [place(1, "St. Louis"), place(2, "Springfield"), place(3, "springfield "), place(4, "Springfield", "IL")]
    branch = lambda i, market, city, state="MO": {"branch_id": i, "market_id": market, "city": city, "state": state}
    branches = [
        branch(1, None, " SAINT  louis"), branch(2, 1, "St Louis"), branch(3, 2, "st. louis"), branch(4, None, "Springfield"),
        branch(5, 77, "springfield", "il"), branch(6, 1, None), branch(7, 77, "Stlouis"),
    ]
    got = {r.branch_id: tuple(r)[1:] for r in network.branch_market_repair(spark, tables(spark, branches=branches, markets=markets)).collect()}
    assert got == {
        1: (None, 1, 1, "found"), 2: (1, 1, 1, "confirmed"), 3: (2, 1, 2, "conflict"), 4: (None, None, None, "unresolved"),
        5: (None, 4, 4, "found"), 6: (1, None, 1, "unconfirmed"), 7: (None, None, None, "unresolved"),
    }


def test_openings_are_set_against_the_chain(spark):
    branch = lambda i, market, opened, closed=None: {"branch_id": i, "market_id": market, "opened_on": day(opened), "closed_on": closed and day(closed)}
    branches = [branch(1, 5, "2020-01-01"), branch(2, 6, "2020-01-01"), branch(3, 5, "2024-05-01"), branch(4, 5, "2020-01-01", "2024-06-01"), branch(5, None, "2024-05-01")]
    sale = lambda i, when, where, amount, member=None: line(i, f"{when} 09:00", branch=where, amount=amount, member_id=member)
    sales = [
        sale(1, "2024-04-30", 1, "10.00", 7), sale(2, "2024-05-01", 1, "5.00"), sale(3, "2024-02-01", 1, "10.00", 8), sale(4, "2024-01-31", 1, "99.00", 9),
        sale(5, "2024-03-01", 2, "10.00", 10), sale(6, "2024-07-29", 2, "10.00"), sale(7, "2024-07-30", 2, "99.00"),
        *[sale(20 + m, "2024-05-02", 3, "1.00", m) for m in (7, 8, 9, 10)], sale(8, "2024-03-01", 4, "50.00", 10),
    ]
    got = [tuple(r) for r in network.new_branch_impact(spark, tables(spark, pos_lines=sales, branches=branches)).collect()]
    assert [(r[0], r[1], float(r[2]), float(r[3]), *r[4:]) for r in got] == [(3, 1, 20.0, 5.0, -0.75, 0.0, -0.75, 2)]


def test_winback_list_is_replaced_by_date(spark, tmp_path):
    member = lambda i, consent: {"member_id": i, "email_hash": f"hash-{i}", "marketing_opt_in": consent, "updated_at": dt.datetime(2024, 1, 1)}
    visit = lambda i, when, who, where, product=1: line(i, f"{when} 09:00", branch=where, product=product, member_id=who)
    sales = [visit(1, "2024-05-01", 1, 2), visit(2, "2024-05-02", 1, 1), visit(3, "2024-05-03", 1, 3, 2), visit(4, "2024-05-04", 1, 3, 2), visit(5, "2024-12-01", 2, 1), visit(6, "2024-05-01", 3, 1), visit(7, "2024-05-01", 4, 3, 2)]
    branches = [{"branch_id": i, "opened_on": day("2020-01-01"), "closed_on": day("2024-12-31") if i == 3 else None} for i in (1, 2, 3)]
    products = [{"product_id": i, "launched_on": day("2020-01-01"), "retired_on": day("2024-11-01") if i == 2 else None} for i in (1, 2)]
    data = tables(spark, pos_lines=sales, branches=branches, products=products, members=[member(1, True), member(2, True), member(3, None), member(4, True)])
    out = str(tmp_path / "lists")
    for _ in range(2):
        got = {tuple(r) for r in members.winback_campaign_list(spark, data, out_dir=out).collect()}
        assert got == {(1, "hash-1", day("2024-05-04"), 1, 1), (4, "hash-4", day("2024-05-01"), None, None)}
    assert members.winback_campaign_list(spark, data, as_of="2024-05-30", out_dir=out).count() == 0
    assert spark.read.parquet(out).count() == 2

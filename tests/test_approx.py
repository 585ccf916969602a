"""Approximate and sampled reports against exact answers computed by DuckDB."""

from __future__ import annotations

import math

import pytest

from brewlens.plans import approx, members
from tests.oracle import duck_rows

FOLDERS = ["sf0.001", "odd"]

CURRENT_LINES = """
    select *, gross_amount * (1 - least(coalesce(discount_rate, 0), 1)) as net from pos_lines
    where sold_at >= timestamp '2023-01-01' and sold_at < timestamp '2025-01-01'
    qualify row_number() over (partition by branch_id, receipt_id, line_no order by ingested_at desc) = 1
"""


def _by_key(rows, n_key):
    return {tuple(r[:n_key]): r[n_key:] for r in rows}


@pytest.mark.parametrize("folder", FOLDERS)
def test_daily_buyers_within_error(spark, data_root, folder):
    path = data_root / folder
    got = _by_key(approx.approx_daily_buyers(spark, str(path)).collect(), 2)
    _, exact = duck_rows(
        "select branch_id, sold_at::date, count(distinct member_id) from pos_lines where member_id is not null"
        " and sold_at >= timestamp '2023-01-01' and sold_at < timestamp '2025-01-01' group by all", path)
    assert len(got) == len(exact)
    for b, d, n in exact:
        est = got[(b, d)][0]
        assert abs(est - n) <= max(0.05 * n, 2)


@pytest.mark.parametrize("folder", FOLDERS)
def test_weekly_buyers_from_stored_sketches(spark, data_root, folder, tmp_path):
    path = data_root / folder
    approx.approx_daily_buyers(spark, str(path), sketch_dir=str(tmp_path / "sk")).count()
    got = _by_key(approx.buyers_over_periods(spark, str(tmp_path / "sk"), "week").collect(), 2)
    _, exact = duck_rows(
        "select branch_id, date_trunc('week', sold_at)::date, count(distinct member_id) from pos_lines"
        " where member_id is not null and sold_at >= timestamp '2023-01-01' and sold_at < timestamp '2025-01-01'"
        " group by all", path)
    assert len(got) == len(exact)
    for b, w, n in exact:
        assert abs(got[(b, w)][0] - n) <= max(0.05 * n, 2)


@pytest.mark.parametrize("folder", FOLDERS)
def test_product_reach_within_error(spark, data_root, folder):
    path = data_root / folder
    got = _by_key(approx.approx_product_reach(spark, str(path)).collect(), 2)
    _, exact = duck_rows(
        "select product_id, date_trunc('month', sold_at)::date, count(distinct member_id) from pos_lines"
        " where member_id is not null and sold_at >= timestamp '2023-01-01' and sold_at < timestamp '2025-01-01'"
        " group by all", path)
    assert len(got) == len(exact)
    for p, m, n in exact:
        assert abs(got[(p, m)][0] - n) <= max(0.05 * n, 2)


def _rank_ok(values, v, target, tol=0.01):
    """``v`` is one of ``values`` and its rank fraction can be within ``tol`` of target."""
    s = sorted(values)
    if v not in s:
        return False
    n = len(s)
    lo = sum(1 for x in s if x < v) / n
    hi = sum(1 for x in s if x <= v) / n
    return lo - tol <= target <= hi + tol


@pytest.mark.parametrize("folder", FOLDERS)
def test_ticket_percentiles_rank_error(spark, data_root, folder):
    path = data_root / folder
    got = approx.approx_ticket_percentiles(spark, str(path)).collect()
    _, rec = duck_rows(
        f"with l as ({CURRENT_LINES}) select branch_id, date_trunc('month', min(sold_at))::date, sum(net)::double"
        " from l group by branch_id, receipt_id", path)
    groups = {}
    for b, m, net in rec:
        groups.setdefault((b, m), []).append(net)
    assert len(got) == len(groups)
    for r in got:
        vals = groups[(r.branch_id, r.month)]
        assert r.receipts == len(vals)
        assert _rank_ok(vals, r.p50, 0.5) and _rank_ok(vals, r.p90, 0.9)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_rfm_close_to_exact(spark, data_root, folder):
    path = data_root / folder
    a = {r.member_id: r for r in approx.approx_member_rfm(spark, str(path)).collect()}
    e = {r.member_id: r for r in members.member_rfm(spark, str(path)).collect()}
    assert a.keys() == e.keys()
    for k, r in a.items():
        assert (r.recency_days, r.frequency, r.monetary) == (e[k].recency_days, e[k].frequency, e[k].monetary)
    diff = sum(1 for k in a if (a[k].r_score, a[k].f_score, a[k].m_score) != (e[k].r_score, e[k].f_score, e[k].m_score))
    assert diff <= 0.05 * len(a)


@pytest.mark.parametrize("folder", FOLDERS)
def test_receipt_sample_sizes_and_reproducibility(spark, data_root, folder):
    path = data_root / folder
    s1 = approx.sampled_receipt_audit(spark, str(path), seed=7).collect()
    s2 = approx.sampled_receipt_audit(spark, str(path), seed=7).collect()
    s3 = approx.sampled_receipt_audit(spark, str(path), seed=8).collect()
    assert sorted(s1) == sorted(s2)
    assert {(r.branch_id, r.receipt_id) for r in s1} != {(r.branch_id, r.receipt_id) for r in s3}
    _, rec = duck_rows(
        f"with l as ({CURRENT_LINES}) select branch_id, receipt_id, date_trunc('month', min(sold_at))::date,"
        " count(*), sum(net)::decimal(38,4) from l group by branch_id, receipt_id", path)
    full = {(b, r): (m, n, net) for b, r, m, n, net in rec}
    sizes = {}
    for b, r, m, n, net in rec:
        sizes[(b, m)] = sizes.get((b, m), 0) + 1
    picked = {}
    for row in s1:
        assert full[(row.branch_id, row.receipt_id)] == (row.month, row.lines, row.net)
        picked[(row.branch_id, row.month)] = picked.get((row.branch_id, row.month), 0) + 1
    assert len({(r.branch_id, r.receipt_id) for r in s1}) == len(s1)
    for g, r in sizes.items():
        assert picked.get(g, 0) == min(r, max(5, math.ceil(0.01 * r)))

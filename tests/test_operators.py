"""Reusable operators checked against brute force on small built tables."""

from __future__ import annotations

import math

import pytest

from brewlens.operators.pairs import item_sets, pair_counts
from brewlens.operators.ranking import abc_classes


def _abc_brute(rows, cuts=(0.8, 0.95)):
    ranked = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    total = sum(r[1] for r in rows if r[1] is not None)
    out, before = {}, 0
    for pid, value in ranked:
        share = before / total if total != 0 else None
        cls = "A" if share is None or share < cuts[0] else ("B" if share < cuts[1] else "C")
        out[pid] = (share, cls)
        before += value or 0
    return out


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_abc_classes_match_brute_force(spark, parts):
    # Ties inside and across rows, zero values and NULLs.
    values = [50, 20, 20, 20, 5, 5, 0, 0, None, 3, 1, 120, 7, 7, 7, 7, 2]
    rows = [(i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "product_id long, revenue long").repartition(3)
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    try:
        got = {r["product_id"]: (r["prior_share"], r["class"]) for r in abc_classes(df, "revenue", "product_id").collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    want = _abc_brute(rows)
    assert set(got) == set(want)
    for pid, (share, cls) in want.items():
        assert got[pid][1] == cls
        assert (share is None and got[pid][0] is None) or math.isclose(got[pid][0], share, rel_tol=1e-12)


def test_abc_classes_all_zero(spark):
    df = spark.createDataFrame([(1, 0), (2, 0)], "product_id long, revenue long")
    got = abc_classes(df, "revenue", "product_id").collect()
    assert {(r["product_id"], r["prior_share"], r["class"]) for r in got} == {(1, None, "A"), (2, None, "A")}


def test_pair_counts_match_a_count_by_hand(spark):
    groups = {1: [3, 1, 2], 2: [1, 2, None], 3: [2, 2], 4: [None], 5: [1, 2, 3]}
    rows = spark.createDataFrame([(g, i) for g, items in groups.items() for i in items], "g int, item int")
    got = {(r.item_a, r.item_b): r.n_ab for r in pair_counts(item_sets(rows, ["g"], "item")).collect()}
    assert got == {(1, 2): 3, (1, 3): 2, (2, 3): 2}

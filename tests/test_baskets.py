"""Frequent itemsets and rules against a brute-force count of every product subset."""

from __future__ import annotations

import itertools
import math
from collections import Counter

import pytest

from brewlens.plans import baskets
from tests.oracle import duck_rows

FOLDERS = ["sf0.001", "odd"]

BASKETS = """
    with l as (
        select * from pos_lines
        where sold_at >= timestamp '2024-01-01' and sold_at < timestamp '2025-01-01'
        qualify row_number() over (partition by branch_id, receipt_id, line_no order by ingested_at desc) = 1
    )
    select list(distinct product_id order by product_id) from l
    where quantity > 0 and product_id in (select product_id from products)
    group by branch_id, receipt_id
"""


def brute_force(folder, min_support=0.002):
    _, rows = duck_rows(BASKETS, folder)
    sets = [tuple(r[0]) for r in rows]
    n = len(sets)
    counts = Counter()
    for s in sets:
        for k in range(1, len(s) + 1):
            for sub in itertools.combinations(s, k):
                counts[sub] += 1
    need = math.ceil(min_support * n - 1e-9)
    return {k: v for k, v in counts.items() if v >= need}, n


@pytest.mark.parametrize("folder", FOLDERS)
def test_frequent_itemsets_match_brute_force(spark, data_root, folder):
    path = data_root / folder
    expected, n = brute_force(path)
    got = {tuple(r.itemset): r for r in baskets.frequent_itemsets(spark, str(path)).collect()}
    assert set(got) == set(expected)
    for k, r in got.items():
        assert r.receipts == expected[k] and r.size == len(k)
        assert math.isclose(r.support, expected[k] / n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_association_rules_match_brute_force(spark, data_root, folder):
    path = data_root / folder
    freq, n = brute_force(path)
    expected = {}
    for s, c in freq.items():
        if len(s) < 2:
            continue
        for y in s:
            x = tuple(i for i in s if i != y)
            conf = c / freq[x]
            if conf >= 0.2:
                expected[(x, y)] = (c / n, conf, conf / (freq[(y,)] / n))
    got = {(tuple(r.antecedent), r.consequent): (r.support, r.confidence, r.lift)
           for r in baskets.association_rules(spark, str(path)).collect()}
    assert set(got) == set(expected)
    for k, v in got.items():
        assert all(math.isclose(a, b) for a, b in zip(v, expected[k]))

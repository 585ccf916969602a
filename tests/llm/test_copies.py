"""Exact copies, near copies and shared passages against brute force on small made-up tables."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from brewlens.llm import common, exact_copies, near_copies, repeated_passages
from brewlens.llm.common import without

SCHEMA = "doc_id long, text string, hash string, row long, dropped_id long, class string"


def _table(spark, texts: list[tuple]):
    """Documents with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "h", 1, i, "c") for i, t in texts], SCHEMA).repartition(3)


def _words(text: str | None) -> list[str]:
    lowered = (text or "").translate({i: i + 32 for i in range(65, 91)})
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


def _shingles(text: str | None, n: int) -> set[tuple]:
    words = _words(text)
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if len(words) >= n else {tuple(words)} - {()}


def _linked(rows: list[tuple], n: int) -> dict:
    """Component of each id by comparing every two documents."""
    sets = {i: _shingles(t, n) for i, t in rows}
    head = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for i in sets:
            for j in sets:
                both = len(sets[i] & sets[j])
                if both and 100 * both >= 80 * len(sets[i] | sets[j]) and head[j] < head[i]:
                    head[i], changed = head[j], True
    return head


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """Groups of edited copies, exact copies with other spacing or case, short and empty texts."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    rows, next_id = [], 1
    for size in (1, 1, 2, 3, 5, 8, 40):
        base = rng.choices(vocabulary, k=rng.choice((12, 60, 300)))
        for _ in range(size):
            words = list(base)
            for _ in range(rng.randrange(0, 1 + len(words) // 12)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            rows.append((next_id, rng.choice((" ", "  ", "\n")).join(words)))
            next_id += 1
    for text in ("", None, " \t", "Word", "word", "two words", "Two\nWords", "É", "é"):
        rows.append((next_id, text))
        next_id += 1
    rng.shuffle(rows)
    return rows


def test_exact_copies(spark, corpus):
    rows = corpus + [(1000 + i, t) for i, t in corpus[:20]] + [(None, corpus[0][1])]
    key = lambda t: re.sub(r"[\x20\x09-\x0D]+", " ", t or "")
    groups: dict[str, list] = {}
    for i, t in rows:
        groups.setdefault(key(t), []).append(i)
    lowest = lambda ids: min((i for i in ids if i is not None), default=None)
    want = sorted(
        (i or 0, lowest(groups[key(t)]), len(groups[key(t)]), i == lowest(groups[key(t)]), hashlib.sha256(key(t).encode()).hexdigest()) for i, t in rows
    )
    for bits in (exact_copies.MOST_BITS, 1 << 11):  # small filters take several ranges of keys
        got = exact_copies.find_copies(_table(spark, rows), filter_bits=bits).collect()
        assert sorted((r.doc_id or 0, r.keep_id, r.group_size, r.kept, r.text_sha256) for r in got) == want
        kept = exact_copies.drop_copies(_table(spark, rows), filter_bits=bits)
        assert kept.columns == ["doc_id", "text", "hash", "row", "dropped_id", "class"]
        assert sorted(r.doc_id for r in kept.collect()) == sorted(lowest(ids) for ids in groups.values())


def test_ranges_of_keys_leave_no_gap():
    for rows, most in ((0, 1 << 28), (1, 1 << 11), (1000, 1 << 11), (20_000_000_000, 1 << 28)):
        bounds = exact_copies._ranges(rows, most)
        assert bounds[0][0] == -(2**63) and bounds[-1][1] == 2**63 - 1
        assert all(a[1] + 1 == b[0] for a, b in zip(bounds, bounds[1:]))
        assert rows * 16 <= most * len(bounds)


@pytest.mark.parametrize("n", [2, 5])
def test_near_copies(spark, corpus, n):
    head = _linked(corpus, n)
    got = near_copies.near_copies(_table(spark, corpus), shingle_words=n).collect()
    assert {r.doc_id: r.component_id for r in got} == head
    assert {r.doc_id: r.n_shingles for r in got} == {i: len(_shingles(t, n)) for i, t in corpus}
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_near_copies_in_split_blocks(spark, corpus, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK", 7)
    got = near_copies.near_copies(_table(spark, corpus), shingle_words=2).collect()
    assert {r.doc_id: r.component_id for r in got} == _linked(corpus, 2)


def test_one_row_of_each_near_group_stays(spark, corpus):
    kept = near_copies.drop_near_copies(_table(spark, corpus), shingle_words=2)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(_linked(corpus, 2).values()))
    # Two texts under one id: only the one that repeats another document goes.
    text = " ".join(f"t{i}" for i in range(50))
    rows = [(1, text), (2, text + " more"), (2, "something else altogether"), (None, "no id"), (3, "")]
    left = near_copies.drop_near_copies(_table(spark, rows)).collect()
    assert sorted(r.text for r in left) == ["", "no id", "something else altogether", text]


def test_repeated_passages(spark):
    rng = random.Random(8)
    fresh = lambda n: [f"u{rng.random()}" for _ in range(n)]
    shared, short = fresh(70), fresh(49)
    rows = [
        (1, fresh(30) + shared + fresh(10)), (2, shared + fresh(25)), (3, fresh(5) + shared),
        (4, fresh(9) + short), (5, short + fresh(9)), (6, fresh(80)), (7, fresh(60) * 2), (8, []),
    ]
    got = repeated_passages.repeated_passages(_table(spark, [(i, " ".join(w)) for i, w in rows] + [(9, None)])).collect()
    assert sorted((r.doc_id, r.start_word, r.end_word) for r in got) == [(1, 30, 100), (2, 0, 70), (3, 5, 75)]
    assert all(r.other_id in {1, 2, 3} - {r.doc_id} for r in got)


@pytest.mark.parametrize("per_task", [30, 200_000])
def test_repeated_passages_of_random_texts(spark, monkeypatch, per_task):
    """Few different words, so that passages overlap, repeat and differ on either side."""
    monkeypatch.setattr(repeated_passages, "SUFFIXES_PER_TASK", per_task)
    rng, n = random.Random(per_task), 8
    phrases = [rng.choices("abcde", k=rng.randrange(3, 14)) for _ in range(12)]
    rows = [(i, [w for p in rng.choices(phrases, k=rng.randrange(0, 9)) for w in p + rng.choices("vwxyz", k=rng.randrange(0, 3))]) for i in range(60)]
    holders: dict[tuple, set] = {}
    for i, words in rows:
        for a in range(len(words) - n + 1):
            holders.setdefault(tuple(words[a : a + n]), set()).add(i)
    want = []
    for i, words in rows:
        for a in range(len(words) - n + 1):
            others = holders[tuple(words[a : a + n])] - {i}
            if others:
                other = min(others) if min(others) < i else max(others)
                if want and want[-1][0] == i and want[-1][2] >= a:
                    want[-1] = (i, want[-1][1], a + n, min(want[-1][3], other))
                else:
                    want.append((i, a, a + n, other))
    docs = _table(spark, [(i, " ".join(w)) for i, w in rows])
    got = repeated_passages.repeated_passages(docs, words=n, gram=4).collect()
    assert len(want) > 40 and sorted((r.doc_id, r.start_word, r.end_word, r.other_id) for r in got) == want


def test_a_passage_is_found_among_many_that_share_part_of_it(spark):
    rng = random.Random(3)
    fresh = lambda n: [f"u{rng.random()}" for _ in range(n)]
    licence = fresh(45)
    rows = [(i, fresh(12) + licence + fresh(12)) for i in range(200)]
    for i in range(0, 40, 2):  # each of 20 pairs also has the ten words before the licence in common
        rows[i + 1][1][2:12] = rows[i][1][2:12]
    got = repeated_passages.repeated_passages(_table(spark, [(i, " ".join(w)) for i, w in rows])).collect()
    assert sorted((r.doc_id, r.start_word, r.end_word, r.other_id) for r in got) == [(i, 2, 57, i ^ 1) for i in range(40)]


def test_a_passage_that_one_document_repeats_often_is_found_each_time(spark):
    rng = random.Random(5)
    fresh = lambda n: [f"u{rng.random()}" for _ in range(n)]
    shared, often = fresh(50), []
    for _ in range(400):  # more copies than one task sorts
        often += shared + fresh(1)
    got = repeated_passages.repeated_passages(_table(spark, [(1, " ".join(often)), (2, " ".join(shared))])).collect()
    assert sorted((r.doc_id, r.start_word, r.end_word, r.other_id) for r in got) == [(1, 51 * i, 51 * i + 50, 2) for i in range(400)] + [(2, 0, 50, 1)]


def test_rows_without_an_id_are_left_out_of_the_passages(spark):
    shared, other = (" ".join(f"{x}{i}" for i in range(60)) for x in "st")
    rows = [(None, shared), (None, f"{shared} {other}"), (1, shared), (2, other), (3, f"three {other}")]
    got = repeated_passages.repeated_passages(_table(spark, rows)).collect()
    assert sorted((r.doc_id, r.other_id) for r in got) == [(2, 3), (3, 2)]
    left = {(r.doc_id, r.text) for r in repeated_passages.cut_repeats(_table(spark, rows)).collect()}
    assert left == {*rows[:4], (3, "three ")}


def test_a_repeated_passage_stays_once(spark):
    shared = " ".join(f"s{i}" for i in range(60))
    docs = _table(spark, [(1, f"one {shared} end"), (2, f"two {shared} end of it"), (3, "Alone  here")])
    got = {r.doc_id: r.text for r in repeated_passages.cut_repeats(docs).collect()}
    assert got[1] == f"one {shared} end" and got[3] == "Alone  here"
    assert got[2].split() == ["two", "of", "it"]


def test_all_copies_of_a_common_passage_but_the_first_are_cut(spark):
    rng = random.Random(4)
    fresh = lambda n: " ".join(f"u{rng.random()}" for _ in range(n))
    shared = fresh(60)
    rows = [(i, (fresh(25), fresh(25))) for i in range(80)]
    docs = _table(spark, [(i, f"{a} {shared} {b}") for i, (a, b) in rows])
    got = {r.doc_id: r.text.split() for r in repeated_passages.cut_repeats(docs).collect()}
    assert got == {i: f"{a} {shared if i == 0 else ''} {b}".split() for i, (a, b) in rows}


def test_empty_tables(spark):
    none = _table(spark, [(1, "x")]).filter("doc_id > 1")
    for result in (
        exact_copies.find_copies(none), exact_copies.drop_copies(none), near_copies.near_copies(none),
        near_copies.drop_near_copies(none), repeated_passages.repeated_passages(none), repeated_passages.cut_repeats(none),
    ):
        assert result.count() == 0


def test_exact_copies_are_dropped_without_storing_texts(spark, monkeypatch):
    tables, store = [], exact_copies.stored
    monkeypatch.setattr(exact_copies, "stored", lambda df, label: tables.append(df.columns) or store(df, label))
    rows = [(3, "a  b"), (1, "a b"), (2, "c"), (None, "a\tb"), (4, None), (5, "")]  # made up
    assert sorted(r.doc_id for r in exact_copies.drop_copies(_table(spark, rows)).collect()) == [1, 2, 4]
    assert tables and all(set(t) <= {"hash", "key"} for t in tables)


def test_only_texts_that_may_go_are_shuffled(spark):
    docs = _table(spark, [(1, "a"), (1, "b"), (2, "a"), (None, "a"), (None, None), (3, None)])  # made up
    gone = docs.filter("(doc_id = 1 and text = 'b') or (doc_id is null and text is null)").select(F.col("doc_id").alias("gone_id"), F.xxhash64("text").alias("text_key"))
    left = without(docs, gone, "doc_id", "text")
    assert sorted((r.doc_id or 0, r.text or "") for r in left.collect()) == [(0, "a"), (1, "a"), (2, "a"), (3, "")]
    plan = left._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Union") < plan.index("Join")


@pytest.mark.parametrize("most_bits", [common.MOST_BITS, 100, 1])
def test_named_rows_go_however_small_the_bit_table_is(spark, monkeypatch, most_bits):
    monkeypatch.setattr(common, "MOST_BITS", most_bits)
    docs = spark.range(2000).select(F.col("id").alias("word"), F.concat(F.lit("text "), F.col("id") % 7).alias("mask"))
    gone = docs.filter("word % 3 = 0").select(F.col("word").alias("gone_id"), F.xxhash64("mask").alias("text_key"))
    left = without(docs, gone, "word", "mask")
    assert left.columns == docs.columns
    assert sorted(r.word for r in left.collect()) == [i for i in range(2000) if i % 3]

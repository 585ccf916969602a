"""Benchmark passages in documents against a word-by-word search. All texts are made up."""

from __future__ import annotations

import hashlib
import random
import re

from brewlens.llm import decontaminate


def _words(text: str | None) -> list[str]:
    lowered = (text or "").translate({i: i + 32 for i in range(65, 91)})
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def _search(text: str | None, items: list[tuple]) -> tuple:
    words, hit, found = _words(text), set(), set()
    for name, item in items:
        own = _words(item)
        size = min(13, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            for at in range(len(words) - size + 1):
                if words[at : at + size] == own[i : i + size]:
                    hit.update(range(at, at + size))
                    found.add(name)
    return len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit) and 20 * len(hit) >= len(words)


def test_matches_equal_a_plain_search(spark):
    rng = random.Random(3)
    vocabulary = [f"v{i}" for i in range(30)] + ["the"] * 20 + ["Ünder", "Ａ"]
    items = [(f"q{i}", " ".join(rng.choices(vocabulary, k=rng.choice((1, 3, 13, 14, 25, 40))))) for i in range(25)]
    items += [("twin", items[3][1]), ("same same", "go go go"), ("empty", "..."), ("null", None), ("THE", "THE")]
    docs = []
    for i in range(60):
        parts = [" ".join(rng.choices(vocabulary, k=rng.randrange(0, 40)))]
        for _ in range(rng.randrange(0, 3)):
            words = (rng.choice(items)[1] or "").split()
            cut = rng.randrange(0, 3)
            parts.append(", ".join(words[cut:]).upper() if rng.random() < 0.5 else "-".join(words[cut:]))
            parts.append(" ".join(rng.choices(vocabulary, k=rng.randrange(0, 60))))
        docs.append((i, " ".join(parts)))
    docs += [(100, None), (101, ""), (102, "go go go go"), (102, "go"), (None, items[5][1])]
    table = spark.createDataFrame([(i, t, 1, "w") for i, t in docs], "doc_id long, text string, row int, words string").repartition(3)
    bench = spark.createDataFrame([(a, b, 0) for a, b in items], "item_id string, text string, item int")
    got = decontaminate.contamination(table, bench).collect()
    want = sorted((str(i), *_search(t, items)) for i, t in docs)
    assert sorted((str(r.doc_id), r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in got) == want

    clean = decontaminate.drop_contaminated(table, bench)
    assert clean.columns == table.columns
    assert sorted(str(r.text) for r in clean.collect()) == sorted(str(t) for _, t in docs if not _search(t, items)[-1])


def test_contaminated_rows_are_dropped_by_dataframe_operations(spark):
    docs = spark.createDataFrame([(1, "one two three"), (2, "four five"), (None, None)], "doc_id long, text string")
    bench = spark.createDataFrame([("q", "two three")], "item_id string, text string")
    clean = decontaminate.drop_contaminated(docs, bench)
    assert sorted(str(r.doc_id) for r in clean.collect()) == ["2", "None"]
    plan = clean._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow", plan)


def test_close_words_are_a_proximity_match(spark):
    passage = [f"p{i}" for i in range(13)]
    docs = spark.createDataFrame([(1, " ".join(passage[:6] + ["extra"] + passage[6:])), (2, "p0 and nothing else")], "doc_id long, text string")
    bench = spark.createDataFrame([("q", " ".join(passage))], "item_id string, text string")
    got = {r.doc_id: (r.n_hit, r.n_near_items) for r in decontaminate.contamination(docs, bench).collect()}
    assert got == {1: (0, 1), 2: (0, 0)}


def test_a_long_text_that_repeats_one_word(spark):
    """Its word pairs would be 1.6 billion if every place were compared with every other."""
    docs = spark.createDataFrame([(1, "go " * 40_000), (2, "go " * 12 + "away")], "doc_id long, text string")
    bench = spark.createDataFrame([("q", "go " * 15)], "item_id string, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r.contaminated) for r in decontaminate.contamination(docs, bench).collect()}
    assert got == {1: (40_000, 40_000, True), 2: (13, 0, False)}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words here")], "doc_id long, text string")
    bench = spark.createDataFrame([("q", "some words")], "item_id string, text string")
    assert decontaminate.contamination(docs.filter("false"), bench).count() == 0
    row = decontaminate.contamination(docs, bench.filter("false")).first()
    assert (row.n_words, row.n_hit, row.contaminated) == (3, 0, False)

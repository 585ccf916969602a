"""The whole pipeline on a small made-up corpus: what each stage should remove goes, the rest is packed."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_stage_removes_its_documents_and_no_others(spark, tmp_path):
    rng = random.Random(11)
    plain, rude = [f"w{i}" for i in range(3000)], [f"insult{i}" for i in range(8)]
    text = lambda words, n=40: " ".join(rng.choices(words, k=n))
    clean = {i: text(plain) for i in range(400)}
    toxic = {i: text(plain + rude * 300) for i in range(400, 600)}
    passage = text(plain, 30)
    other = {
        1001: clean[1].replace(" ", "\n"),  # an exact copy but for its white space
        1002: clean[2] + " more",  # a near copy
        1003: f"{text(plain)} {passage}",  # holds a benchmark item
        1004: "", 1005: None,  # equal texts, of which one stays
        1006: text(plain, 3000),  # longer than a sequence
    }
    rows = [(i, t, "en", "a", len(t or ""), "x") for i, t in {**clean, **toxic, **other}.items()]
    rng.shuffle(rows)
    tables = {
        "documents": (rows, "doc_id long, text string, lang string, source string, n_chars int, score string"),
        "labels": ([(i, 1, int(i in toxic)) for i in [*clean, *toxic]], "doc_id long, quality int, toxic int"),
        "benchmark": ([("q1", passage), ("q2", None)], "item_id string, text string"),
    }
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in pieces} == {*clean, 1004, 1006}
    ends: dict[int, int] = {}
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 1024


def test_an_empty_corpus_gives_no_sequences(spark, tmp_path):
    for name, schema in {
        "documents": "doc_id long, text string, lang string", "labels": "doc_id long, toxic int", "benchmark": "item_id string, text string"
    }.items():
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

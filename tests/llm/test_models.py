"""The trained operators: toxicity scores on held-out labels and the main text of pages."""

from __future__ import annotations

import itertools
import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from brewlens.llm import html_text, toxicity


def _auc(scores: np.ndarray, labels: np.ndarray) -> float:
    above = scores[labels == 1][:, None] - scores[labels == 0][None]
    return float((above > 0).mean() + 0.5 * (above == 0).mean())


def test_toxicity_on_labels_that_training_never_saw(spark, data_root):
    folder = data_root / "sf0.1"
    docs, labels = (spark.read.parquet(str(folder / f"{t}.parquet")) for t in ("documents", "labels"))
    got = toxicity.classify(docs, labels)
    assert got.count() == docs.count()
    rows = got.filter("held_out").join(labels, "doc_id").filter("toxic is not null").toPandas()
    assert _auc(rows["score"].to_numpy(), rows["toxic"].to_numpy()) >= 0.9
    right = [(rows["predicted"] == rows["toxic"])[rows["toxic"] == y].mean() for y in (0, 1)]
    assert min(right) >= 0.8


def test_toxicity_without_labels_or_texts(spark):
    docs = spark.createDataFrame([(1, "some text", None, "a"), (2, None, "en", "b"), (None, "", "en", "c")], "doc_id long, text string, lang string, score string")
    labels = spark.createDataFrame([(1, None), (2, 1)], "doc_id long, toxic int")
    assert {r.score for r in toxicity.classify(docs, labels).collect()} == {0.0}
    kept = toxicity.drop_toxic(docs, labels)
    assert kept.columns == docs.columns and kept.count() == 3
    assert toxicity.classify(docs.filter("false"), labels).count() == 0


def test_word_counts_reach_the_driver_without_an_object_for_each(spark):
    # Made-up texts that hold every word bucket, in two languages and both classes.
    every = np.repeat(np.arange(toxicity.BUCKETS, dtype=np.uint16), 2).tobytes()
    texts = spark.createDataFrame([(every, lang, toxic) for lang in ("de", "en") for toxic in (0, 1)], "rows binary, lang string, toxic int")
    tracemalloc.start()
    counts = toxicity._word_counts(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(counts) == 4 * toxicity.BUCKETS and (counts[["texts", "uses"]] == 1).all(None)
    assert peak < 100 * len(counts)


def test_toxicity_learns_from_every_labelled_text(spark):
    # Made-up texts; every tenth is labelled toxic and holds the word that marks it.
    toxic = (F.col("id") % 10 == 0).cast("int")
    docs = spark.range(9000).select(F.col("id").alias("doc_id"), F.concat_ws(" ", F.lit("word"), F.col("id") % 97, F.when(toxic == 1, "grubby").otherwise("tidy")).alias("text"), F.lit("en").alias("lang"))
    labels = spark.range(9000).select(F.col("id").alias("doc_id"), toxic.alias("toxic"))
    learnable = labels.filter(toxicity.fold("doc_id") != 0)
    used = toxicity.labelled_texts(docs, labels)
    assert used.count() == learnable.count() > 6000
    assert used.agg(F.sum("toxic")).first()[0] == learnable.agg(F.sum("toxic")).first()[0]
    assert toxicity.classify(docs, labels).join(labels, "doc_id").filter("predicted != toxic").count() == 0


def test_texts_meet_their_labels_as_word_buckets(spark, monkeypatch):
    plans, store = {}, toxicity.stored

    def noted(df, label):
        plans[label] = df._jdf.queryExecution().optimizedPlan().toString()
        return store(df, label)

    monkeypatch.setattr(toxicity, "stored", noted)
    docs = spark.createDataFrame([(i, f"made up {i}", "en") for i in range(20)], "doc_id long, text string, lang string")
    assert toxicity.labelled_texts(docs, spark.createDataFrame([(i, i % 2) for i in range(10)], "doc_id long, toxic int")).count() > 0
    assert plans["labelled-texts"].index("Join") < plans["labelled-texts"].index("MapInArrow")
    assert "EvalPython" not in plans["labelled-texts"]  # a second Python process for each task


def test_tree_marginals_equal_enumeration():
    rng = np.random.default_rng(1)
    parent, unary, edge = [-1, 0, 0, 1, 1, 2], rng.normal(0, 1, 6), rng.normal(0, 1, (2, 2))
    weight, ones = 0.0, np.zeros(6)
    for values in itertools.product((0, 1), repeat=6):
        w = np.exp(np.dot(unary, values) + sum(edge[values[parent[i]], values[i]] for i in range(1, 6)))
        weight, ones = weight + w, ones + w * np.array(values)
    np.testing.assert_allclose(html_text.marginals(unary, parent, edge)[0], ones / weight, rtol=1e-9)


# A made-up page with everything around its article that readers skip.
PAGE = """<html><head><title>t</title><style>p{}</style></head><body>
<nav class="menu"><ul><li><a href="/">Home</a></li><li><a href="/b">Beans</a></li></ul></nav>
<article><h1>Slow &amp; steady</h1><p>Water moves through the   ground
coffee for about four&nbsp;minutes before the cup is ready.</p><script>var x = "no";</script>
<p>Then it rests &lt;briefly&gt;.</p></article>
<div class="comments"><h3>Comments</h3><div class="comment"><p>I liked this very much indeed.</p></div></div>
<aside class="sidebar"><a href="/x">Related</a></aside>
<footer>&copy; The Company, all rights reserved</footer></body></html>"""


def test_main_text_of_pages(spark):
    pages = spark.createDataFrame([(1, "u", PAGE, "x"), (2, "v", None, "x"), (3, None, "", "x"), (3, "w", "<p", "x")], "page_id long, url string, html string, text string")
    got = {(r.page_id, r.url): (r.text, r.n_chars) for r in html_text.extract_text(pages).collect()}
    want = "Slow & steady Water moves through the ground coffee for about four minutes before the cup is ready. Then it rests <briefly>."
    assert got[1, "u"] == (want, len(want))
    assert got[2, "v"] == got[3, None] == ("", 0)
    assert html_text.extract_text(pages.filter("false")).count() == 0


def test_main_text_without_a_closed_head_and_with_formulas():
    model = html_text.train(html_text.sample_pages())
    want = html_text.main_text(PAGE, model)
    assert want.startswith("Slow & steady")
    assert html_text.main_text(PAGE.replace("</head>", ""), model) == want
    assert html_text.main_text(PAGE.replace("</head><body>", ""), model) == want
    assert html_text.main_text("<head><title>t</title>Only a line of text", model) == html_text.main_text("Only a line of text", model)
    formula = "<math><mi>t</mi><mo>=</mo><mfrac><mn>4</mn></mfrac></math>"
    assert html_text.main_text(PAGE.replace("four&nbsp;minutes", formula), model) == want.replace("four minutes", "t=4")


def test_main_text_leaves_out_forms_buttons_and_drawings():
    model = html_text.train(html_text.sample_pages())
    before, after = "The roasters of the old harbour open at dawn.", "They sell their last beans by noon."
    page = "<body><nav><a href=/>Home</a> <a href=/x>Shop</a></nav>{}<footer>&copy; 2024</footer></body>"
    article = "<article><h1>Harbour roasters</h1><p>" + before + "</p>{}<p>" + after + "</p></article>"
    want = f"Harbour roasters {before} {after}"
    for extra in (
        '<form action=/join><p>Get our letter every week</p><label for=m>Your address</label><input id=m><button>Send</button></form>',
        "<p><label>Amount</label> <select><option>One<option>Two</select> <button><b>Buy</b> now</button></p>",
        "<p><svg viewBox='0 0 9 9'><title>Chart</title><g><text x=1>42 kg</text><path d=''/></g></svg></p>",
    ):
        assert html_text.main_text(page.format(article.format(extra)), model) == want, extra
    assert html_text.main_text(page.format(article.format("<p>Kaffee<wbr>rösterei</p>")), model) == f"Harbour roasters {before} Kaffeerösterei {after}"
    wrapped = f"<body><form id=page method=post>{page.format(article.format(''))}</form></body>"
    assert html_text.main_text(wrapped, model) == want


def test_content_blocks_of_unseen_layouts():
    model = html_text.train(html_text.sample_pages(300))
    wrong = total = 0
    for html in html_text.sample_pages(60, seed=99):
        page = html_text.Page(html)
        guess, _ = html_text.marginals(np.array([model[0][f].sum() for f in page.features()]), page.parent, model[1])
        for node, text in page.runs:
            wrong += len(text) * ((guess[node] >= 0.5) != page.main[node])
            total += len(text)
    assert wrong / total < 0.05


def test_folds_come_from_the_id_alone(spark):
    got = spark.range(5).select(toxicity.fold("id").alias("fold"), (F.crc32(F.col("id").cast("string").cast("binary")) % 5).alias("want")).collect()
    assert all(r.fold == r.want for r in got)

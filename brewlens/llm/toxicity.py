"""A convolutional toxicity classifier in numpy, trained on labelled rows.

A word's vector is the sum of two hashed embeddings, of the word and of its first bytes, so
inflected forms share what their stem has learnt. Filters one, two and three words wide run
over the whole text, the strongest response of each filter is kept, and a logistic layer
turns these into a score. One embedding dimension starts from how often a bucket occurs in
toxic and in clean texts; the rest start at random.

Thresholds are calibrated by language on labelled rows that training did not use. The
language is told from the text's own words, so a score depends on the text alone. Scores are
shifted so that 0.5 is the threshold in every language.

Training takes every labelled row outside the held-out fold. Word counts and thresholds are
aggregates over all of them. For the weights, the rows are dealt into parts; each part learns from
the same start, and the mean of all parts is the model. Only word counts, score counts and one
model reach the driver. Without labelled rows of both classes every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewlens.llm.common import stored
from brewlens.llm.words import word_parts
from brewlens.operators.key_filter import build_filter

PART_TEXTS = 4000  # texts that one part learns from, about
PART_BYTES = 32 << 20
SLICE = 8192  # weights that travel together when models are averaged
STEP = 0.01  # width of a score bin for the thresholds
BUCKETS = 1 << 16
SIZE = 6
WIDTHS = (1, 2, 3)
FILTERS = 4
EPOCHS = 4
FOLDS = 5


def fold(id_col: str | Column) -> Column:
    """The id's fold, 0 to 4. Fold 0 is held out: its labels are never learnt."""
    return F.crc32(F.encode(F.coalesce(F.col(id_col).cast("string"), F.lit("")), "UTF-8")) % FOLDS


def buckets(text: str | None) -> np.ndarray:
    """Embedding rows of each word: two columns, for the word and for its stem."""
    words, _, _, stems = word_parts(text)
    return np.stack((words % np.uint64(BUCKETS), stems % np.uint64(BUCKETS)), 1).astype(np.int32)


@dataclass
class Model:
    embed: np.ndarray  # BUCKETS x SIZE
    filters: list[np.ndarray]  # for each width: width x SIZE x FILTERS
    out: np.ndarray
    bias: float
    languages: np.ndarray  # BUCKETS x languages: log probabilities
    thresholds: np.ndarray
    scale: float = 1.0

    def _responses(self, x: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The strongest response of each filter and where it starts (-1: nowhere above 0)."""
        top, places = [], []
        for w in self.filters:
            n = len(x) - len(w) + 1
            if n < 1:
                top.append(np.zeros(FILTERS, np.float32))
                places.append(np.full(FILTERS, -1))
                continue
            z = x[:n] @ w[0]
            for j in range(1, len(w)):
                z += x[j : n + j] @ w[j]
            at = z.argmax(0)
            best = z[at, np.arange(FILTERS)]
            top.append(np.maximum(best, 0))
            places.append(np.where(best > 0, at, -1))
        return np.concatenate(top), places

    def raw(self, rows: np.ndarray) -> float:
        return float(self._responses(self.embed[rows].sum(1))[0] @ self.out + self.bias)

    def language(self, rows: np.ndarray) -> int:
        return int(self.languages[rows[:, 0]].sum(0).argmax()) if len(rows) else 0

    def score(self, rows: np.ndarray) -> float:
        shifted = self.scale * (self.raw(rows) - self.thresholds[self.language(rows)])
        return float(1 / (1 + np.exp(-np.clip(shifted, -30, 30))))

    def learn(self, rows: np.ndarray, y: float, rate: float) -> None:
        """One gradient step on one text; only the winning positions change."""
        x = self.embed[rows].sum(1)
        top, places = self._responses(x)
        error = 1 / (1 + np.exp(-np.clip(top @ self.out + self.bias, -30, 30))) - y
        back = error * self.out
        self.out -= rate * (error * top + 1e-4 * self.out)
        self.bias -= rate * error
        for k, (w, at) in enumerate(zip(self.filters, places)):
            for f in np.flatnonzero(at >= 0):
                pull = rate * back[k * FILTERS + f]
                seen = slice(at[f], at[f] + len(w))
                change = pull * w[:, :, f]
                w[:, :, f] -= pull * x[seen]
                for column in (0, 1):
                    np.subtract.at(self.embed, rows[seen, column], change)


def _log_odds(toxic: np.ndarray, clean: np.ndarray, n: tuple[int, int]) -> np.ndarray:
    """How much more often each bucket occurs in toxic texts, in units of the noise that
    ``PART_TEXTS`` texts have (or fewer, if there are no more). ``n`` counts clean and toxic texts."""
    odds = np.log((toxic + 0.5) / (n[1] - toxic + 0.5)) - np.log((clean + 0.5) / (n[0] - clean + 0.5))
    noise = np.sqrt(1 / (toxic + 0.5) + 1 / (clean + 0.5) + 1 / (n[1] - toxic + 0.5) + 1 / (n[0] - clean + 0.5))
    return np.clip(odds / noise * min(1.0, (PART_TEXTS / max(sum(n), 1)) ** 0.5), 0, 10)


def _best_threshold(scores: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> float:
    """The cut with the fewest errors, classes weighted equally; between two of the ascending
    ``scores``, of which each has its number of toxic and clean texts."""
    missed = np.concatenate(([0], np.cumsum(toxic))) / max(toxic.sum(), 1)
    false = 1 - np.concatenate(([0], np.cumsum(clean))) / max(clean.sum(), 1)
    ends = np.concatenate(([scores[0] - 2], scores, [scores[-1] + 2]))
    cost = missed + false
    best = np.flatnonzero(cost <= cost.min() + 1e-9)
    cut = best[np.argmax(ends[best + 1] - ends[best])]
    return float((ends[cut] + ends[cut + 1]) / 2)


def _each(column: pa.Array) -> Iterator:
    """The column's values one by one: long texts are not all copied into Python at once."""
    return (value.as_py() for value in column)


def _unpack(rows: bytes) -> np.ndarray:
    return np.frombuffer(rows, np.uint16).reshape(-1, 2).astype(np.int32)


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``rows, lang, toxic, mark`` of every labelled text outside fold 0: its word buckets and a
    hash of them, by which texts are dealt.

    ``docs`` has doc_id, text and lang; ``labels`` has doc_id and toxic. Texts meet their labels as
    word buckets, and a Bloom filter of the labelled ids keeps the others out of that shuffle."""
    known = labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & (fold("doc_id") != 0))
    known = stored(known.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")), "labels")
    key = F.xxhash64(F.col("doc_id").cast("string"))
    found = build_filter(known.select(key), known.count())
    shared = docs.sparkSession.sparkContext.broadcast(found)
    asked = docs.filter(fold("doc_id") != 0).select("doc_id", "text", F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang"), key.alias("key"))

    # Ids are looked up here and not in a filter of their own: a task then needs one Python process, not two.
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(shared.value.may_occur(batch.column(3).to_numpy())))
            rows = [buckets(t).astype(np.uint16).tobytes() for t in _each(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary()), batch.column(2)], ["doc_id", "rows", "lang"])

    texts = asked.mapInArrow(hashed, f"doc_id {asked.dtypes[0][1]}, rows binary, lang string")
    # Labels grow with the documents, so they are never broadcast.
    texts = texts.join(known.hint("merge"), "doc_id").select("rows", "lang", "toxic")
    return stored(texts.withColumn("mark", F.xxhash64("rows")), "labelled-texts")


def _word_counts(texts: DataFrame) -> pd.DataFrame:
    """``lang, toxic, bucket, texts, uses``: how many texts hold a bucket, and how often it is a word's.

    Each language has up to ``2 * BUCKETS`` rows, so they are collected as Arrow columns: as row
    objects they would take about ten times the memory."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[str, int], np.ndarray] = {}
        for batch in batches:
            for rows, lang, toxic in zip(*map(_each, batch.columns)):
                held, uses = found.setdefault((lang, toxic), np.zeros((2, BUCKETS), np.int64))
                rows = _unpack(rows)
                held[np.unique(rows)] += 1
                np.add.at(uses, rows[:, 0], 1)
        for (lang, toxic), counts in found.items():
            at = np.flatnonzero(counts.any(0))
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(at), "toxic": pa.array([toxic] * len(at), pa.int32()), "bucket": pa.array(at, pa.int32()), "texts": counts[0, at], "uses": counts[1, at]})

    counts = texts.select("rows", "lang", "toxic").mapInArrow(count, "lang string, toxic int, bucket int, texts long, uses long")
    return counts.groupBy("lang", "toxic", "bucket").agg(F.sum("texts").alias("texts"), F.sum("uses").alias("uses")).toArrow().to_pandas()


def _start(texts: DataFrame, n: tuple[int, int], names: list[str], seed: int) -> Model:
    """The model before training: word counts, and the rest at random."""
    rng, counts = np.random.default_rng(seed), _word_counts(texts)
    held, profile = np.zeros((2, BUCKETS)), np.full((BUCKETS, len(names)), 0.1, np.float32)
    np.add.at(held, (counts["toxic"], counts["bucket"]), counts["texts"])
    np.add.at(profile, (counts["bucket"], [names.index(x) for x in counts["lang"]]), counts["uses"])
    embed = rng.normal(0, 0.05, (BUCKETS, SIZE)).astype(np.float32)
    embed[:, 0] = _log_odds(held[1], held[0], n) / 4
    filters = [rng.normal(0, 0.1, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
    for w in filters:
        w[:, 0] = np.abs(w[:, 0]) + 0.5 / len(w)
    return Model(embed, filters, np.full(len(WIDTHS) * FILTERS, 0.2, np.float32), -1.0, np.log(profile / profile.sum(0)), np.zeros(len(names)))


def _fit_weights(texts: DataFrame, model: Model, parts: int, seed: int) -> None:
    """Let each part of ``texts`` learn from ``model``, and take the mean weights into it."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def learn(part: pd.DataFrame) -> pd.DataFrame:
        start, part = shared.value, part.sort_values(["mark", "toxic"])
        own = Model(start.embed.copy(), [w.copy() for w in start.filters], start.out.copy(), start.bias, start.languages, start.thresholds)
        rows, rng = part["rows"].to_numpy(), np.random.default_rng(seed)
        labels = part["toxic"].to_numpy(float)
        for epoch in range(EPOCHS):
            for i in rng.permutation(len(rows)):
                own.learn(_unpack(rows[i]), labels[i], 0.05 / (1 + epoch))
        flat = np.concatenate([own.embed.ravel(), *(w.ravel() for w in own.filters), own.out, [own.bias]]).astype(np.float32)
        starts = range(0, len(flat), SLICE)
        return pd.DataFrame({"slice": [i // SLICE for i in starts], "part": part["part"].iloc[0], "texts": len(rows), "weights": [flat[i : i + SLICE].tobytes() for i in starts]})

    def mean(same: pd.DataFrame) -> pd.DataFrame:
        same = same.sort_values("part")
        weights = sum(n * np.frombuffer(w, np.float32).astype(float) for n, w in zip(same["texts"], same["weights"])) / same["texts"].sum()
        return pd.DataFrame({"slice": same["slice"][:1], "weights": [weights.astype(np.float32).tobytes()]})

    dealt = texts.select(F.pmod(F.shiftright("mark", 8), F.lit(parts)).alias("part"), "rows", "toxic", "mark")
    learnt = dealt.groupBy("part").applyInPandas(learn, "slice int, part long, texts long, weights binary")
    slices = sorted(learnt.groupBy("slice").applyInPandas(mean, "slice int, weights binary").collect())
    flat = np.concatenate([np.frombuffer(r.weights, np.float32) for r in slices])
    sizes = [model.embed.size, *(w.size for w in model.filters), model.out.size]
    embed, *filters, out, bias = np.split(flat, np.cumsum(sizes))
    model.embed, model.out, model.bias = embed.reshape(model.embed.shape), out, float(bias[0])
    model.filters = [new.reshape(w.shape) for new, w in zip(filters, model.filters)]


def _set_thresholds(texts: DataFrame, model: Model) -> None:
    """Calibrate ``model`` by language on ``texts``, from counts by score in steps of ``STEP``."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spoken = [shared.value.language(r) for r in map(_unpack, _each(batch.column(0)))]
            at = [round(min(max(shared.value.raw(r), -30.0), 30.0) / STEP) for r in map(_unpack, _each(batch.column(0)))]
            yield pa.RecordBatch.from_arrays([pa.array(spoken, pa.int32()), pa.array(at, pa.int32()), batch.column(1)], ["spoken", "at", "toxic"])

    rated = texts.select("rows", "toxic").mapInArrow(rate, "spoken int, at int, toxic int")
    bins = rated.groupBy("spoken", "at").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")).toPandas()
    if bins.empty:
        return

    def cut(some: pd.DataFrame) -> float:
        some = some.groupby("at")[["toxic", "clean"]].sum().sort_index()
        return _best_threshold(some.index.to_numpy() * STEP, some["toxic"].to_numpy(), some["clean"].to_numpy())

    model.thresholds[:] = cut(bins)
    for k, own in bins.groupby("spoken"):
        if min(own["toxic"].sum(), own["clean"].sum()) >= 5:
            model.thresholds[k] = cut(own)


def train(docs: DataFrame, labels: DataFrame, seed: int = 7) -> Model | None:
    """Fit on all labelled texts. About every fifth sets the thresholds, the others the weights."""
    texts = labelled_texts(docs, labels)
    held = F.pmod("mark", F.lit(5)) == 0
    fit = texts.filter(~held)
    sums = texts.groupBy("lang").agg(
        F.sum("toxic").alias("toxic"), F.count("*").alias("texts"), F.count_if(~held).alias("fit"),
        F.sum(F.when(~held, F.col("toxic")).otherwise(0)).alias("fit_toxic"), F.sum(F.length("rows")).alias("bytes"),
    ).collect()  # one row for each language
    total = {c: sum(r[c] for r in sums) for c in ("toxic", "texts", "fit", "fit_toxic", "bytes")}
    if total["toxic"] in (0, total["texts"]):
        return None
    model = _start(fit, (total["fit"] - total["fit_toxic"], total["fit_toxic"]), sorted(r.lang for r in sums), seed)
    if total["fit"]:
        _fit_weights(fit, model, max(1, round(total["fit"] / PART_TEXTS), total["bytes"] // PART_BYTES), seed)
    _set_thresholds(texts.filter(held), model)
    return model


def score_texts(docs: DataFrame, model: Model | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score`` for every row; null and empty texts get the score of no words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            scores = [known.score(buckets(t)) if known else 0.0 for t in _each(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return rows.mapInArrow(work, f"doc_id {rows.dtypes[0][1]}, score double")


def classify(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``."""
    scored = score_texts(docs, train(docs, labels))
    return scored.select("doc_id", (fold("doc_id") == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows scored 0.5 or more, all columns as they were."""
    shared = docs.sparkSession.sparkContext.broadcast(train(docs, labels))

    @F.arrow_udf("boolean")
    def clean(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value is None or shared.value.score(buckets(t)) < 0.5 for t in _each(texts)], pa.bool_())

    return docs.filter(clean("text"))

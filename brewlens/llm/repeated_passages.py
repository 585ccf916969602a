"""Passages that stand in several documents, found with a sparse suffix array.

Of the suffixes of a text only those at anchors are kept. The anchor of a run of ``words``
words is its part of ``gram`` words with the smallest hash, so it depends on the run alone:
a passage that stands in two documents has its anchors at the same places in both. About one
word in eleven is an anchor. Anchors that occur in one text only are sifted out first.

The suffixes are sorted over the cluster and each is compared with its neighbours, which tells
how far to the right it can agree with any other suffix. From there matches are extended to the
left: a run that begins k words before the anchor needs k words fewer on the right. Suffixes
that agree on the right can differ on the left, so runs that reach far enough are compared once
more as a whole. This finds each run that stands in several documents, with the smallest and
largest of them, without pairing the documents. Runs that overlap or touch make a passage.

Words are separated by white space and compared after A-Z are lower-cased. Repeats within
one document don't count. Null texts have no words; rows that share an id are one document. Rows with a null id are left
out: their passages are neither reported nor cut, and don't count as copies of others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from brewlens.llm.batches import byte_blocks
from brewlens.llm.common import stored
from brewlens.operators.key_filter import build_filter
from brewlens.llm.words import gram_hashes, word_parts

WORDS = 50
GRAM = 30
SUFFIXES_PER_TASK = 200_000
BLOCK_BYTES = 4 << 20


def anchors(words: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all parts of ``gram`` words, and for each run of ``length`` words the place
    of the part with the smallest one, the first of equals. The places never fall."""
    heads = gram_hashes(words, gram)
    if len(words) < length:
        return heads, np.empty(0, np.int64)
    at, width = np.arange(len(heads)), 1
    while width < length - gram + 1:
        step = min(width, length - gram + 1 - width)
        left, right = at[:-step], at[step:]
        at, width = np.where(heads[left] <= heads[right], left, right), width + step
    return heads, at


def _anchor_hashes(docs: DataFrame, length: int, gram: int) -> DataFrame:
    def distinct(text: str | None) -> np.ndarray:
        heads, at = anchors(word_parts(text)[0], length, gram)
        return np.unique(heads[at]).view(np.int64)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in byte_blocks(batches, 0, BLOCK_BYTES):
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([distinct(t) for t in part.column(0).to_pylist()]))], ["head"])

    return docs.select("text").mapInArrow(work, "head long")


def _suffixes(docs: DataFrame, shared, length: int, gram: int) -> DataFrame:
    """One row for each suffix at an anchor that may recur: ``head`` (hash of its first ``gram``
    words), ``tail`` (16 bits of each word after them, as far as a run can reach), ``doc_id``,
    ``start`` (of the first run with this anchor), ``left`` (words from there to the anchor) and
    ``runs`` (hashes of all runs with this anchor, one word apart)."""
    names = ["head", "tail", "doc_id", "start", "left", "runs"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in byte_blocks(batches, 1, BLOCK_BYTES):
            found = []
            for i, text in enumerate(part.column(1).to_pylist()):
                words = word_parts(text)[0]
                heads, at = anchors(words, length, gram)
                start = np.flatnonzero(np.diff(at, prepend=-1))
                sizes = np.diff(start, append=len(at))
                often = shared.value.may_occur(heads[at[start]].view(np.int64))
                if often.any():
                    runs = gram_hashes(words, length)[np.repeat(often, sizes)].view(np.int64)
                    start, sizes = start[often], sizes[often]
                    place = at[start]
                    short = np.append((words >> np.uint64(48)).astype(np.uint16), np.zeros(length, np.uint16))
                    tails = short[(place + gram)[:, None] + np.arange(length - gram)]
                    found.append((heads[place].view(np.int64), tails, np.full(len(start), i), start, place - start, sizes, runs))
            if found:
                head, tails, owner, start, left, sizes, runs = (np.concatenate(x) for x in zip(*found))
                width = tails.shape[1] * tails.itemsize
                ends = pa.py_buffer(np.arange(0, (len(head) + 1) * width, width, dtype=np.int32)[: len(head) + 1])
                tail = pa.Array.from_buffers(pa.binary(), len(head), [None, ends, pa.py_buffer(tails.tobytes())])
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(runs))
                yield pa.RecordBatch.from_arrays([pa.array(head), tail, part.column(0).take(pa.array(owner)), pa.array(start), pa.array(left), lists], names)

    return docs.mapInArrow(work, f"head long, tail binary, doc_id {docs.dtypes[0][1]}, start long, left long, runs array<long>")


def _reach(head: np.ndarray, tail: np.ndarray, length: int, gram: int) -> np.ndarray:
    """How many words each sorted suffix can share with another, by comparing neighbours. The
    outermost have neighbours in other tasks and may share all."""
    same = np.logical_and.accumulate(tail[1:] == tail[:-1], axis=1).sum(axis=1) + gram
    same[head[1:] != head[:-1]] = 0
    return np.maximum(np.append(length, same), np.append(same, length))


def _in_several(suffixes: DataFrame, length: int, gram: int) -> DataFrame:
    """``doc_id, start, other_id`` of each run that stands in several documents. ``other_id``
    is the smallest other document that has it, or for the smallest itself the largest."""
    order = ["head", "tail", "doc_id", "start"]
    parts = max(int(suffixes.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-suffixes.count() // SUFFIXES_PER_TASK))
    kind = dict(suffixes.dtypes)["doc_id"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = [b for b in batches if b.num_rows]
        if filled:
            rows = pa.Table.from_batches(filled)
            head, start, left = (rows[c].to_numpy() for c in ("head", "start", "left"))
            tail = np.frombuffer(b"".join(rows["tail"].to_pylist()), np.uint16).reshape(len(head), length - gram)
            doc, rank = rows["doc_id"].combine_chunks(), pc.rank(rows["doc_id"], tiebreaker="dense").to_numpy()
            # Extend to the left: run number k of a suffix ends length - left + k words after its anchor.
            sizes, run = pc.list_value_length(rows["runs"]).to_numpy(), pc.list_flatten(rows["runs"]).to_numpy()
            row = np.repeat(np.arange(len(head)), sizes)
            k = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            fits = np.flatnonzero(length - left[row] + k <= _reach(head, tail, length, gram)[row])
            fits = fits[np.lexsort((rank[row[fits]], run[fits]))]
            row, start, run = row[fits], start[row[fits]] + k[fits], run[fits]
            edge = np.flatnonzero(np.concatenate(([True], run[1:] != run[:-1], [True])))
            low, high = row[edge[:-1]], row[edge[1:] - 1]
            # Suffixes that begin like the first or last one may go on in other tasks; their runs keep their hash.
            outer = ((head == head[0]) | (head == head[-1]))[low]
            keep = (rank[low] != rank[high]) | outer
            sizes, at = np.diff(edge)[keep], np.flatnonzero(np.repeat(keep, np.diff(edge)))
            places = pa.StructArray.from_arrays([doc.take(pa.array(row[at])), pa.array(start[at])], ["doc_id", "start"])
            yield from pa.table({
                "run": pa.array(run[edge[:-1]][keep], mask=~outer[keep]), "low": doc.take(pa.array(low[keep])), "high": doc.take(pa.array(high[keep])),
                "places": pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), places),
            }).to_batches(10_000)

    array = suffixes.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    schema = f"run long, low {kind}, high {kind}, places array<struct<doc_id: {kind}, start: long>>"
    found = stored(array.mapInArrow(work, schema), "passage-runs")
    # A task has one row for each run, however often it occurs, so few rows are joined.
    outer = found.filter("run is not null")
    ends = outer.groupBy("run").agg(F.min("low").alias("low"), F.max("high").alias("high")).filter("low != high")
    # Written first, so that Spark knows its size when it chooses the join.
    outer = outer.drop("low", "high").join(stored(ends, "passage-ends"), "run")
    return found.filter("run is null").unionByName(outer).select("low", "high", F.inline("places")).select(
        "doc_id", "start", F.when(F.col("low") != F.col("doc_id"), F.col("low")).otherwise(F.col("high")).alias("other_id")
    )


def join_runs(runs: DataFrame, length: int) -> DataFrame:
    """Runs of ``length`` words that overlap or touch as one: ``doc_id, start, end, other_id`` (the smallest)."""
    own = Window.partitionBy("doc_id").orderBy("start")
    opened = runs.withColumn("new", F.when(F.lag("start").over(own) + length >= F.col("start"), 0).otherwise(1))
    return opened.withColumn("part", F.sum("new").over(own.rowsBetween(Window.unboundedPreceding, 0))).groupBy("doc_id", "part").agg(
        F.min("start").alias("start"), (F.max("start") + length).alias("end"), F.min("other_id").alias("other_id")
    ).drop("part")


def shared_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS, gram: int = GRAM) -> DataFrame:
    """``doc_id, start, other_id`` of every run of ``words`` words that stands in several documents."""
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).filter("doc_id is not null")
    often = stored(_anchor_hashes(docs, words, gram).groupBy("head").agg(F.count("*").alias("n")).filter("n > 1").select("head"), "passage-anchors")
    shared = docs.sparkSession.sparkContext.broadcast(build_filter(often, often.count()))
    return _in_several(stored(_suffixes(docs, shared, words, gram), "suffixes"), words, gram)


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS, gram: int = GRAM) -> DataFrame:
    """``doc_id, start_word, end_word, n_words, other_id``: each passage of at least ``words``
    words that also stands in another document, of which ``other_id`` is one."""
    joined = join_runs(shared_runs(docs, id_col, text_col, words, gram), words)
    return joined.select("doc_id", F.col("start").alias("start_word"), F.col("end").alias("end_word"), (F.col("end") - F.col("start")).alias("n_words"), "other_id")


def cut_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS, gram: int = GRAM) -> DataFrame:
    """``docs`` with repeated passages cut, except in the document with the smallest id that has them."""
    later = join_runs(shared_runs(docs, id_col, text_col, words, gram).filter("other_id < doc_id"), words)
    cuts = later.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.array("start", "end"))).alias("cuts")).withColumnRenamed("doc_id", "cut_id")

    @F.pandas_udf("string")
    def without(texts: pd.Series, cuts: pd.Series) -> pd.Series:
        out = []
        for text, spans in zip(texts, cuts):
            if spans is not None and text:
                _, starts, ends, _ = word_parts(text)
                raw, kept, at = text.encode(), [], 0
                for a, b in spans:
                    kept.append(raw[at : starts[a]])
                    at = ends[b - 1]
                text = b"".join([*kept, raw[at:]]).decode()
            out.append(text)
        return pd.Series(out, dtype=object)

    joined = docs.join(cuts, docs[id_col] == cuts["cut_id"], "left")
    return joined.select(*[without(docs[text_col], cuts["cuts"]).alias(c) if c == text_col else docs[c] for c in docs.columns])

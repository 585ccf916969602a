"""Near-duplicate documents: bottom-k sketches, inverted lists, exact confirmation.

A document is the set of hashes of its ``n``-word shingles, and its sketch is the ``k``
smallest of them, so one hash function serves the whole corpus. Two documents are linked
when the Jaccard similarity of their full sets reaches the threshold; linked documents, and
those linked through others, form a component.

1. Documents with equal sets are one class; from here on only classes are compared. A Bloom
   filter finds the sets that may occur twice, and only their rows are shuffled.
2. Inverted lists hold, for each retained value, the classes that retain it. Similar
   sketches share at least ``least_overlap`` values, so each class needs a place only on
   the lists of its rarest values, as many as that bound requires. Values that many
   documents share stay out of the lists unless a sketch has little else. A list is
   kept by size of the set, as sets of very different sizes can't be similar.
3. Lists with the same smallest member are one block, so any two classes that share a list
   meet in a block, mostly in one. Within it, common retained values are counted and the
   union sketch (the ``k`` smallest values of both) tells which classes may have a partner.
4. For these the full shingle sets are compared exactly. A block returns its components, not
   its pairs, so its output never exceeds its members.

Blocks over ``BLOCK`` members are split. Members of different parts meet only if the first
round has left one of them outside the component of the block's first member; a large group
of near copies is thus never paired with itself.

The sketches can miss a pair at the threshold with a probability below one in 10**8; sets of
up to 0.8 k shingles are compared without any such chance. Texts without words are linked
with nothing. Rows that share an id are one document. A row with a null id can link others but
its own component is null if no linked row has an id.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from brewlens.llm.common import stored, without
from brewlens.llm.components import components
from brewlens.operators.key_filter import build_filter, filter_column
from brewlens.llm.words import shingle_set

SKETCH = 64
MISS = 1e-8
BLOCK = 2000
COLUMNS = 4096
SIGN = ["sign_a", "sign_b", "n_shingles"]


def least_overlap(k: int, percent: int) -> int:
    """The number of common values that a union sketch of size ``k`` has with probability
    of at least 1 - MISS when the similarity is ``percent``."""
    p, total = percent / 100, 0.0
    for hits in range(k + 1):
        total += math.comb(k, hits) * p**hits * (1 - p) ** (k - hits)
        if total > MISS:
            return hits
    return k


def _signature(shingles: np.ndarray) -> tuple[int, int]:
    """Two 64-bit sums over a set that are equal for equal sets."""
    spread = shingles * (shingles | np.uint64(1))
    return int(shingles.sum().astype(np.int64)), int((spread ^ (spread >> np.uint64(29))).sum().astype(np.int64))


def _sketches(docs: DataFrame, n: int, k: int) -> DataFrame:
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (b.slice(i, 1000) for b in batches for i in range(0, b.num_rows, 1000)):
            sizes, signs, heads = [], [], []
            for text in part.column(2).to_pylist():
                found = shingle_set(text, n)
                sizes.append(len(found))
                signs.append(_signature(found))
                heads.append(found[:k].view(np.int64).copy())
            a, b = np.array(signs, np.int64).T
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array(sizes, pa.int64()), pa.array(a), pa.array(b), pa.array(heads, pa.list_(pa.int64()))],
                ["doc_id", "text_key", "n_shingles", "sign_a", "sign_b", "sketch"],
            )

    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    return rows.mapInArrow(work, f"doc_id {docs.dtypes[0][1]}, text_key long, n_shingles long, sign_a long, sign_b long, sketch array<long>")


def _classes(rows: DataFrame) -> DataFrame:
    """One row per distinct set, ``class`` being the number of one of its rows. Sets that
    surely occur once are classes as they stand."""
    rows = rows.filter("n_shingles > 0").withColumn("first", F.struct(F.isnull("doc_id").alias("none"), "doc_id", "text_key"))
    again = filter_column(rows, build_filter(rows.select("sign_a"), rows.count()), F.col("sign_a"), repeated=True)
    copies = rows.filter(again).groupBy(*SIGN).agg(F.min("first").alias("first"), F.min("row").alias("class"), F.first("sketch").alias("sketch"))
    return stored(copies, "near-classes").union(rows.filter(~again).select(*SIGN, "first", F.col("row").alias("class"), "sketch"))


def _size_bands(percent: int) -> Column:
    """Bands of set sizes; two sets whose sizes allow the similarity have one in common."""
    place = F.log("n_shingles") / (3 * math.log(100 / min(percent, 99)))
    return F.array_distinct(F.array(F.floor(place), F.floor(place + 1 / 3 + 1e-9)))


def _lists(classes: DataFrame, k: int, percent: int) -> DataFrame:
    """``value, band, class``: the inverted lists, by size of the set."""
    posted = classes.select("class", "n_shingles", F.explode("sketch").alias("value"))
    common = posted.groupBy("value").agg(F.count("*").alias("members")).filter("members > 1")
    own = Window.partitionBy("class")
    small = F.ceil(F.col("n_shingles") * percent / 100)
    bound = F.when(F.col("n_shingles") * 100 <= k * percent, small).otherwise(F.lit(least_overlap(k, percent)))
    return (
        # Both sides grow with the documents, so neither is broadcast.
        posted.join(common.hint("merge"), "value")
        .withColumn("place", F.row_number().over(own.orderBy("members", "value")))
        .withColumn("shared", F.count("*").over(own))
        .filter(F.col("place") <= F.col("shared") - bound + 1)
        .select("value", F.explode(_size_bands(percent)).alias("band"), "class")
    )


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two sets have in common, as a matrix."""
    values, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    keep = uses[column] > 1
    row, column = row[keep], (np.cumsum(uses > 1) - 1)[column[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    out = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, (low, low + COLUMNS))
        has = np.zeros((len(sets), int(column[b - 1]) - low + 1), np.float32)
        has[row[a:b], column[a:b] - low] = 1
        out += has @ has.T
    np.fill_diagonal(out, 0)
    return out


def _may_have_partner(sketches: list[np.ndarray], sizes: np.ndarray, k: int, percent: int) -> np.ndarray:
    """Which members of a block may be similar to another, by their union sketches."""
    bound, found = least_overlap(k, percent), np.zeros(len(sizes), bool)
    least = np.where(sizes * 100 <= k * percent, -(-sizes * percent // 100), bound)
    close = np.minimum.outer(sizes, sizes) * 100 >= np.maximum.outer(sizes, sizes) * percent
    for i, j in np.argwhere(np.triu(close & (_common(sketches) >= np.minimum.outer(least, least)), 1)):
        if not (found[i] and found[j]):
            both, counts = np.unique(np.concatenate((sketches[i], sketches[j])), return_counts=True)
            shared = int((counts[:k] == 2).sum())
            whole = sizes[i] <= k and sizes[j] <= k and len(both) <= k
            if shared * 100 >= percent * len(both) if whole else shared >= bound:
                found[[i, j]] = True
    return found


def _linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set of a block the first one in its component, by exact similarity."""
    sizes, shared = np.array([len(s) for s in sets], float), _common(sets)
    near = 100 * shared >= percent * (np.add.outer(sizes, sizes) - shared)
    np.fill_diagonal(near, True)
    first = np.arange(len(sets))
    while True:
        lower = np.where(near, first, len(sets)).min(1)
        if (lower == first).all():
            return first
        first = lower


def _by_block(rows: DataFrame, keys: list[str], work: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Deal rows out by block, and apply ``work`` to each block as a whole."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            key = rest[keys].to_numpy()
            cuts = [0, *(np.flatnonzero((key[1:] != key[:-1]).any(1)) + 1)]
            done = [work(rest.iloc[a:b]) for a, b in zip(cuts, cuts[1:]) if b - a > 1]
            if done:
                yield pd.concat(done, ignore_index=True)
            rest = rest.iloc[cuts[-1] :]
        if rest is not None and len(rest) > 1:
            yield work(rest)

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(run, schema)


def _texts(docs: DataFrame, classes: DataFrame, members: DataFrame, keys: list[str]) -> DataFrame:
    """The members' texts with their blocks. A Bloom filter keeps other texts out of the
    shuffle, and each text moves once before it is copied to its blocks."""
    places = members.groupBy("class").agg(F.collect_list(F.struct(*keys)).alias("places"))
    asked = stored(places.join(classes.select("class", "first"), "class").select("class", "places", "first.*"), "near-asked")
    key = F.xxhash64("doc_id", "text_key")
    found = build_filter(asked.select(key), asked.count())
    rows = docs.withColumn("text_key", F.xxhash64("text"))
    rows = rows.filter(filter_column(docs, found, key, repeated=False))
    match = rows["doc_id"].eqNullSafe(asked["doc_id"]) & (rows["text_key"] == asked["text_key"])
    # What is asked for grows with the documents, so it is never broadcast.
    return rows.join(asked.hint("merge"), match).select(F.inline("places"), "class", "text")


def _blocks(lists: DataFrame) -> DataFrame:
    """``hub, part, parts, class``: each list's members under its smallest one."""
    hubs = lists.groupBy("value", "band").agg(F.min("class").alias("hub"), F.count("*").alias("n")).filter("n > 1")
    members = lists.join(hubs.hint("merge"), ["value", "band"]).select("hub", "class").distinct()
    parts = members.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"), F.count("*").alias("n")).filter("n > 1").drop("n")
    own = F.array(F.pmod(F.xxhash64("class"), F.col("parts")).cast("int"))
    part = F.when(F.col("class") == F.col("hub"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(own)
    return members.join(parts, "hub").select("hub", F.explode(part).alias("part"), "parts", "class")


def _across(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Blocks for members of split ones that are not yet linked with their hub: each part's
    with every other part."""
    split = members.filter("parts > 1").join(labels, F.col("class") == F.col("node"), "left").drop("node")
    split = split.withColumn("component", F.coalesce("component", "class"))
    hub = split.filter("class = hub").select("hub", F.col("component").alias("main")).distinct()
    loose = split.join(hub, "hub").filter("component <> main").select("hub", "part", "parts", "class")
    others = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    ask = loose.select("hub", "part", others, "class").filter("part <> other")
    have = split.select("hub", F.col("part").alias("other"), "class").join(loose.select("hub", "part").distinct(), "hub").filter("part <> other")
    return ask.unionByName(have).distinct()


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = 5, percent: int = 80, sketch: int = SKETCH) -> DataFrame:
    """As :func:`near_copies`, with a hash of each row's text."""
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    rows = stored(_sketches(docs, shingle_words, sketch).withColumn("row", F.monotonically_increasing_id()), "near-sketches")
    classes = _classes(rows)
    members = stored(_blocks(_lists(classes, sketch, percent)), "near-blocks")

    def promising(block: pd.DataFrame) -> pd.DataFrame:
        sketches = [s.view(np.uint32) for s in block["sketch"]]
        return block.loc[_may_have_partner(sketches, block["n_shingles"].to_numpy(), sketch, percent), kept]

    def linked(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("class")
        name = block["class"].to_numpy()
        head = name[_linked([shingle_set(t, shingle_words) for t in block["text"]], percent)]
        return pd.DataFrame({"a": name[name != head], "b": head[name != head]})

    def links(found: DataFrame, keys: list[str]) -> DataFrame:
        return stored(_by_block(_texts(docs, classes, found, keys), keys, linked, "a long, b long"), "near-links")

    kept = ["hub", "part", "parts", "class"]
    # The upper halves of the retained values tell them apart well enough to choose.
    halves = F.transform("sketch", lambda v: F.shiftright(v, 32).cast("int")).alias("sketch")
    sketched = members.join(classes.select("class", "n_shingles", halves), "class")
    found = stored(_by_block(sketched, ["hub", "part"], promising, "hub long, part int, parts int, class long"), "near-partners")
    edges = links(found, ["hub", "part"])
    labels = components(edges, "near-components")
    if members.filter("parts > 1").limit(1).count():
        more = stored(_across(members, labels), "near-across")
        labels = components(labels.union(links(more, ["hub", "part", "other"])), "near-components")

    named = classes.select(*SIGN, "class", F.col("first.doc_id").alias("first_id")).join(labels, F.col("class") == F.col("node"), "left")
    named = named.withColumn("component", F.coalesce("component", "class"))
    lowest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = stored(named.join(lowest, "component").select(*SIGN, "component_id"), "near-names")
    out = rows.select("doc_id", "text_key", *SIGN).join(named, SIGN, "left")
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return out.select("doc_id", "text_key", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.isnull("component_id"))
    )


def near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80, sketch: int = SKETCH
) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    ``component_id`` is the smallest id among the documents linked with this one, itself
    included, and ``kept`` marks the document of that id."""
    return _grouped(docs, id_col, text_col, shingle_words, percent, sketch).drop("text_key")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each component, all columns as they were. Of rows that
    share an id, only those whose own text repeats another document's go."""
    gone = _grouped(docs, id_col, text_col, **options).filter("not kept").select(F.col("doc_id").alias("gone_id"), "text_key")
    return without(docs, gone, id_col, text_col)

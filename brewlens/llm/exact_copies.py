"""Exact de-duplication in two passes, with a Bloom filter between them.

The first pass hashes every text and notes in a Bloom filter which hashes may occur more
than once. In the second pass only rows with such a hash are shuffled and grouped; all
others are known to be unique and pass straight through.

A filter has a fixed largest size. More hashes than it holds well are divided into ranges, and
the two passes run once for each range. Each stored file is sorted by hash, so a range
reads its own pages of every file, and all ranges together read the table about once.

Texts are equal when they are identical after each run of white space (space, tab, line
feed, vertical tab, form feed, carriage return) becomes one space. Null counts as the empty
text. Of equal texts the row with the smallest id stays; a null id comes last, and of rows
that share the smallest id one stays.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewlens.llm.common import stored, whole
from brewlens.operators.key_filter import BITS_PER_KEY, MOST_BITS, build_filter, filter_column

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_hash(text: str | Column) -> Column:
    """SHA-256 of the normalised text, as 32 bytes."""
    return F.unhex(F.sha2(F.regexp_replace(whole(text), WHITE_SPACE, " "), 256))


def _ranges(rows: int, filter_bits: int) -> list[tuple[int, int]]:
    """First and last key of each range; none has more keys than one filter holds well."""
    parts = max(1, -(-rows * BITS_PER_KEY // filter_bits))
    edges = [(i << 64) // parts - (1 << 63) for i in range(parts + 1)]
    return [(low, high - 1) for low, high in zip(edges, edges[1:])]


def _by_range(hashed: DataFrame, label: str, filter_bits: int, group: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``group`` applied to the rows of each range of keys, with a column ``maybe`` that tells
    whether a row's key may repeat. Each range's result is stored before the next filter is built."""
    hashed = stored(hashed.withColumn("key", F.xxhash64("hash")).sortWithinPartitions("key"), f"{label}-hashed")
    rows, done = hashed.count(), []
    ranges = _ranges(rows, filter_bits)
    for first, last in ranges:
        part = hashed.filter(F.col("key").between(first, last))
        found = build_filter(part.select("key"), -(-rows // len(ranges)), filter_bits)
        done.append(stored(group(part.withColumn("maybe", filter_column(part, found, F.col("key"), repeated=True))), label))
    return reduce(DataFrame.union, done)


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", filter_bits: int = MOST_BITS) -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id`` (the id that stays of its group),
    ``group_size``, ``kept`` and ``text_sha256``."""

    def group(rows: DataFrame) -> DataFrame:
        single = rows.filter(~F.col("maybe")).select(
            "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "hash"
        )
        maybe = rows.filter("maybe")
        groups = stored(
            maybe.groupBy("hash").agg(
                F.min(F.struct(F.isnull("doc_id").alias("none"), "doc_id", "row")).alias("first"), F.count("*").alias("group_size")
            ),
            "copy-groups",
        )
        grouped = maybe.join(groups, "hash").select(
            "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("first.row")).alias("kept"), "hash"
        )
        return single.unionByName(grouped)

    hashed = docs.select(F.col(id_col).alias("doc_id"), text_hash(text_col).alias("hash"), F.monotonically_increasing_id().alias("row"))
    return _by_range(hashed, "copies", filter_bits, group).withColumn("text_sha256", F.lower(F.hex("hash"))).drop("hash")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", filter_bits: int = MOST_BITS) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns as they were.

    Only hashes are stored. Those that do repeat fill a last filter, and the rows it finds are
    the only ones whose texts are shuffled."""

    def group(rows: DataFrame) -> DataFrame:
        return rows.filter("maybe").groupBy("hash").agg(F.count("*").alias("n")).filter("n > 1").select("hash")

    again = _by_range(docs.select(text_hash(text_col).alias("hash")), "repeated", filter_bits, group)
    found = build_filter(again.select(F.xxhash64("hash")), again.count(), filter_bits)
    rows = docs.select(F.struct("*").alias("doc"), text_hash(text_col).alias("hash"))
    maybe = filter_column(rows, found, F.xxhash64("hash"), repeated=False)
    first = F.min_by("doc", F.struct(F.isnull(f"doc.{id_col}"), F.col(f"doc.{id_col}"))).alias("doc")
    kept = rows.filter(~maybe).select("doc").union(rows.filter(maybe).groupBy("hash").agg(first).select("doc"))
    return kept.select("doc.*")

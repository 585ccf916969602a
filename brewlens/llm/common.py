"""Steps that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlens.session import new_work_dir

BITS_PER_ROW = 16
MOST_BITS = 1 << 26  # a million rows of 64 bits: what is broadcast never exceeds this


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and go on from the copy.

    Later steps then reread a small table instead of repeating the work above it, and a
    lost executor costs one task, not the whole history. The folder stays until whoever
    owns the checkpoint folder clears it, as with Spark's own checkpoints."""
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def whole(text: str | Column) -> Column:
    """The text column with null as the empty text."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def without(docs: DataFrame, gone: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``docs`` without the rows named in ``gone``: ``gone_id`` and ``text_key``, a hash of the text.

    Each named row sets one bit of a small table, 64 bits to a row. Rows of ``docs`` whose bit
    isn't set surely stay; only the texts of the others are shuffled."""
    gone = stored(gone.select("gone_id", "text_key").distinct(), "gone")
    bits = min(max(gone.count(), 4) * BITS_PER_ROW, MOST_BITS)

    def place(row_id: Column, text_key: Column) -> tuple[Column, Column]:
        bit = F.pmod(F.xxhash64(row_id, text_key), F.lit(bits))
        return F.shiftright(bit, 6), bit.bitwiseAND(63).cast("int")

    word, bit = place(gone["gone_id"], gone["text_key"])
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    table = F.broadcast(gone.groupBy(word.alias("word")).agg(F.bit_or(mask).alias("mask")))
    text_key = F.xxhash64(docs[text_col])
    word, bit = place(docs[id_col], text_key)
    maybe = (word == table["word"]) & (F.getbit(table["mask"], bit) == 1)
    match = docs[id_col].eqNullSafe(gone["gone_id"]) & (text_key == gone["text_key"])
    # What goes grows with the documents, so it is never broadcast.
    return docs.join(table, maybe, "left_anti").union(docs.join(table, maybe, "left_semi").join(gone.hint("merge"), match, "left_anti"))

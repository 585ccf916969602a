"""Splitting a table into shards of near-equal bytes by sampled splitters.

Rows are ordered by a hash of their text, so copies of a text lie side by side. A sample, in
which a row's chance grows with its size, gives the quantiles that bound many small key
ranges. The real size of each range is then measured, ranges that turn out overfull (one
text may hold a large part of all rows) are subdivided by a hash of the id, and consecutive
ranges fill the shards. Shards over the mean give their smallest ranges to the emptiest.

Only splitters and range totals reach the driver; their number depends on the number of
shards and on one range per million rows.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from brewlens.llm.common import stored, whole

ROW_BYTES = 16
RANGES_PER_SHARD = 64
DRAWS_PER_RANGE = 16


def _splitters(keyed: DataFrame, total: int, ranges: int) -> np.ndarray:
    """Key quantiles from a sample in which each row counts by its size."""
    draws = F.col("size") * (ranges * DRAWS_PER_RANGE / max(total, 1))
    chance = F.pmod(F.xxhash64("key", "doc_id", F.lit(1)), F.lit(1 << 30)) / (1 << 30)
    sample = keyed.filter(chance < draws).select("key", F.greatest(draws, F.lit(1.0)).alias("weight")).toPandas().sort_values("key")
    reached = sample["weight"].cumsum().to_numpy()
    at = np.searchsorted(reached, np.linspace(0, reached[-1] if len(reached) else 0, ranges + 1)[1:-1])
    return np.unique(sample["key"].to_numpy()[np.minimum(at, len(sample) - 1)]) if len(sample) else np.empty(0, np.int64)


def deal_ranges(sizes: list[int], shards: int) -> list[int]:
    """The shard of each range: consecutive ones by running total, then the smallest ranges
    of shards over the mean go to whichever shard is emptiest."""
    total = sum(sizes)
    shard = [min(shards - 1, int((at - size / 2) * shards // max(total, 1))) for size, at in zip(sizes, np.cumsum(sizes).tolist())]
    load, own = [0] * shards, [[] for _ in range(shards)]
    for i, s in enumerate(shard):
        load[s] += sizes[i]
        own[s].append(i)
    spare = []
    for s in range(shards):
        for i in sorted(own[s], key=sizes.__getitem__):
            if load[s] * shards <= total:
                break
            load[s] -= sizes[i]
            spare.append(i)
    heap = [(n, s) for s, n in enumerate(load)]
    heapq.heapify(heap)
    for i in sorted(spare, key=sizes.__getitem__, reverse=True):
        n, s = heap[0]
        shard[i] = s
        heapq.heapreplace(heap, (n + sizes[i], s))
    return shard


def assign_shards(docs: DataFrame, shards: int = 40, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` per row. ``size`` is the text's UTF-8 bytes
    plus 16 (null: 16 alone); slots count from 0 in each shard without gaps."""
    text = whole(text_col)
    keyed = stored(
        docs.select(
            F.col(id_col).alias("doc_id"), (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
            F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.xxhash64(text).alias("key"),
        ),
        "shard-keys",
    )
    rows, total = keyed.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    ranges = shards * max(RANGES_PER_SHARD, rows // (shards * 1_000_000))
    bounds = _splitters(keyed, total, ranges)

    @F.pandas_udf("int")
    def range_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, keys.to_numpy(), side="left").astype("int32"))

    spark = docs.sparkSession
    ranged = stored(keyed.withColumn("range", range_of("key")), "shard-ranges")
    full = ranged.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).filter(F.col("bytes") * ranges > 2 * total)
    parts = F.ceil(F.col("bytes") * ranges / F.lit(max(total, 1))).alias("parts")
    part = F.pmod(F.xxhash64("doc_id", "key"), F.coalesce("parts", F.lit(1))).cast("int").alias("part")
    # At most half of the ranges can hold twice their share.
    cells = ranged.join(F.broadcast(full.select("range", parts)), "range", "left").select(*ranged.columns, part)
    found = cells.groupBy("range", "part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).orderBy("range", "part").collect()
    used, plan = [0] * shards, []
    for cell, shard in zip(found, deal_ranges([c.bytes for c in found], shards)):
        plan.append((cell["range"], cell.part, shard, used[shard]))
        used[shard] += cell.rows
    plan = spark.createDataFrame(plan, "range int, part int, shard int, first long")
    place = F.row_number().over(Window.partitionBy("range", "part").orderBy("key", "doc_id")) - 1
    return cells.withColumn("place", place).join(F.broadcast(plan), ["range", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("place")).alias("slot")
    )

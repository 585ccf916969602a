"""Bloom filters over a 64-bit key column, built by the tasks and held to a size limit.

The filter has two planes of bits. ``seen`` answers "may this key occur?", ``repeated``
answers "may this key occur twice or more?". Both can say yes wrongly, never no. Each
task fills its own planes; two tasks merge by OR, and a bit set by both also counts as
repeated. The planes travel in pages, so the merge is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PROBES = 3
BITS_PER_KEY = 16
MOST_BITS = 1 << 28  # 32 MB a plane: what is broadcast never exceeds this
PAGE = 4096


def _slots(keys: np.ndarray, bits: int) -> list[np.ndarray]:
    keys = keys.astype(np.int64).view(np.uint64)
    step = (keys >> np.uint64(31)) | np.uint64(1)
    return [((keys + np.uint64(i) * step) & np.uint64(bits - 1)).astype(np.int64) for i in range(PROBES)]


def _has(plane: np.ndarray, slots: list[np.ndarray]) -> np.ndarray:
    return np.logical_and.reduce([(plane[s >> 3] >> (s & 7).astype(np.uint8)) & 1 == 1 for s in slots])


def _put(plane: np.ndarray, slots: list[np.ndarray]) -> None:
    for s in slots:
        np.bitwise_or.at(plane, s >> 3, (1 << (s & 7)).astype(np.uint8))


@dataclass(frozen=True)
class KeyFilter:
    seen: np.ndarray
    repeated: np.ndarray

    def may_occur(self, keys: np.ndarray) -> np.ndarray:
        return _has(self.seen, _slots(keys, len(self.seen) * 8))

    def may_repeat(self, keys: np.ndarray) -> np.ndarray:
        return _has(self.repeated, _slots(keys, len(self.repeated) * 8))


def build_filter(keys: DataFrame, rows: int, most_bits: int = MOST_BITS) -> KeyFilter:
    """The filter of a one-column frame of longs. ``rows`` sets its size up to
    ``most_bits``; past that it only answers yes wrongly more often. Nulls are ignored."""
    bits = PAGE * 8
    while bits < min(rows * BITS_PER_KEY, most_bits):
        bits *= 2

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, repeated = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
        for batch in batches:
            values, counts = np.unique(batch.column(0).drop_null().to_numpy(zero_copy_only=False), return_counts=True)
            if len(values):
                slots = _slots(values, bits)
                again = (counts > 1) | _has(seen, slots)
                _put(repeated, [s[again] for s in slots])
                _put(seen, slots)
        pages = [i for i in range(len(seen) // PAGE) if seen[i * PAGE : (i + 1) * PAGE].any()]
        if pages:
            cut = lambda plane: [plane[i * PAGE : (i + 1) * PAGE].tobytes() for i in pages]
            yield pa.RecordBatch.from_arrays(
                [pa.array(pages, pa.int32()), pa.array(cut(seen), pa.binary()), pa.array(cut(repeated), pa.binary())],
                ["page", "seen", "repeated"],
            )

    def merge(part: pd.DataFrame) -> pd.DataFrame:
        seen, repeated = np.zeros(PAGE, np.uint8), np.zeros(PAGE, np.uint8)
        for s, r in zip(part["seen"], part["repeated"]):
            s = np.frombuffer(s, np.uint8)
            repeated |= np.frombuffer(r, np.uint8) | (seen & s)
            seen |= s
        return pd.DataFrame({"page": part["page"][:1], "seen": [seen.tobytes()], "repeated": [repeated.tobytes()]})

    schema = "page int, seen binary, repeated binary"
    pages = keys.mapInArrow(fill, schema).groupBy("page").applyInPandas(merge, schema)
    out = KeyFilter(np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8))
    for page, seen, repeated in pages.toLocalIterator():
        out.seen[page * PAGE : (page + 1) * PAGE] = np.frombuffer(seen, np.uint8)
        out.repeated[page * PAGE : (page + 1) * PAGE] = np.frombuffer(repeated, np.uint8)
    return out


def filter_column(df: DataFrame, found: KeyFilter, key: Column, repeated: bool) -> Column:
    """A boolean column: may ``key`` occur in the filter (or repeat in it)?"""
    shared = df.sparkSession.sparkContext.broadcast(found)

    @F.pandas_udf("boolean")
    def test(keys: pd.Series) -> pd.Series:
        values = keys.to_numpy()
        return pd.Series(shared.value.may_repeat(values) if repeated else shared.value.may_occur(values))

    return test(key)


def split_by_keys(df: DataFrame, keys: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` whose ``columns`` surely don't occur in ``keys``, and the others. Only the
    others need a join with ``keys``, so the rest isn't shuffled."""
    key = F.xxhash64(*columns)
    maybe = filter_column(df, build_filter(keys.select(key), keys.count()), key, repeated=False)
    return df.where(~maybe), df.where(maybe)

"""Packing documents into token sequences of a fixed length.

A document becomes its token ids and an end id. Longer documents are cut into pieces of the
full length, of which only the first may be shorter. Pieces are then placed one by one, the
longest first, by the sum-of-squares rule: among the open sequences with room, take the
residual gap for which the squared counts of open sequences per gap become smallest (ties:
the tightest fit). A new sequence is opened only when no open one has room.

Pieces are dealt into groups of a bounded size by a hash, and each group is packed in one
task. A group of this size wastes no more than a few sequences.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlens.llm.common import stored

LENGTH = 1024
END_ID = 2
GROUP = 200_000
#: How the vocabulary's byte-pair merges see a text: contractions, words, numbers, signs, space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Tokens of the vocabulary that the ranked file leaves out; in a text they count as one token.
SPECIAL = {"<|endoftext|>": 50256}
_encoders: dict[int, object] = {}


def encoder(ranks: bytes):
    """A byte-pair encoder from a file of ranked tokens; made once in each Python process."""
    key = zlib.crc32(ranks)
    if key not in _encoders:
        import tiktoken

        pairs = (line.split() for line in ranks.splitlines() if line)
        table = {base64.b64decode(token): int(rank) for token, rank in pairs}
        _encoders[key] = tiktoken.Encoding(f"ranks-{key}", pat_str=SPLIT, mergeable_ranks=table, special_tokens=SPECIAL)
    return _encoders[key]


def token_pieces(docs: DataFrame, ranks: bytes, length: int = LENGTH, end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` and, if asked for, the token ``ids``."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    kind = docs.dtypes[0][1]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(shared.value).encode_to_numpy
        for batch in batches:
            owner, rows, ids_of = [], [], []
            for i, text in enumerate(batch.column(1).to_pylist()):
                ids = np.append(encode(text or "", allowed_special="all"), end_id).astype("<u4")
                cuts = [0, *range(len(ids) % length or length, len(ids), length), len(ids)] if len(ids) > length else [0, len(ids)]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    owner.append(i)
                    rows.append((k, a, b - a, zlib.crc32(ids[a:b].tobytes())))
                    if with_ids:
                        ids_of.append(ids[a:b].astype(np.int32))
            piece, start, size, crc = np.array(rows, np.int64).reshape(-1, 4).T
            columns = [batch.column(0).take(pa.array(owner, pa.int64())), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(size), pa.array(crc)]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                columns.append(pa.array(ids_of, pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.mapInArrow(work, schema)


def place(sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset for each size (1 to ``length``)."""
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    open_by_gap: list[list[int]] = [[] for _ in range(length + 1)]
    count = np.zeros(length + 1)
    made = 0
    for i in np.argsort(-sizes, kind="stable"):
        size = int(sizes[i])
        # By gap left: one more sequence there, one less at the gap that is used.
        change = np.where(count[size:length] > 0, count[: length - size] - count[size:length], np.inf)
        if len(change) and count[size]:
            change[0] = -count[size]  # a full sequence is no longer open
        left = int(change.argmin()) if len(change) else 0
        if len(change) and np.isfinite(change[left]):
            gap = left + size
            bins[i], offsets[i] = open_by_gap[gap].pop(), length - gap
            count[gap] -= 1
        else:
            left = length - size
            bins[i] = made
            made += 1
        if left:
            open_by_gap[left].append(int(bins[i]))
            count[left] += 1
    return bins, offsets


def pack(pieces: DataFrame, length: int = LENGTH, group_size: int = GROUP) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``. Sequences are full or end in a gap."""
    pieces = stored(pieces.withColumn("spot", F.monotonically_increasing_id()), "pieces")
    groups = max(1, -(-pieces.count() // group_size))

    def place_group(part: pd.DataFrame) -> pd.DataFrame:
        bins, offsets = place(part["length"].to_numpy(), length)
        return pd.DataFrame({"place": part["spot"], "sequence_id": part["deal"] * (1 << 32) + bins, "offset": offsets})

    dealt = pieces.select("spot", "length", F.pmod(F.xxhash64("spot"), F.lit(groups)).alias("deal"))
    placed = dealt.groupBy("deal").applyInPandas(place_group, "place long, sequence_id long, offset long")
    return pieces.join(placed, F.col("spot") == F.col("place")).drop("spot", "place")


def pack_documents(
    docs: DataFrame, tokenizer_dir: str | None = None, id_col: str = "doc_id", text_col: str = "text",
    length: int = LENGTH, end_id: int = END_ID, with_ids: bool = False,
) -> DataFrame:
    """One row per piece of each document, with its place in a sequence.

    The vocabulary is ``byte_bpe_50k.tiktoken`` in ``tokenizer_dir`` (default: the folder in
    the environment variable TOKENIZER_DIR). Null texts count as empty and hold the end id alone."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = f.read()
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return pack(token_pieces(docs, ranks, length, end_id, with_ids), length)

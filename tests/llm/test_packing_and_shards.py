"""Packing keeps every token in its place; shards are even and hold every row. Texts are made up."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np

from brewlens.llm import packing, sharding

ODD = [None, "", " ", "  a  b ", "it's we'LL 12 3½ ٣٤", "é́ ＡＢ 漢字かな", "\n\n\t x\r\n", "<|endoftext|> as text", "a <|endoftext|><|endoftext|>\n b<|endoftext|", "a" * 5000, "😀👩‍👩‍👧 ok", "  x​", "x" + " " * 900 + "y"]


def _documents(spark):
    rng = random.Random(2)
    words = ["the", "coffee", "Röstung", "12", "(beans)", "tasse", "naïve", "..."]
    texts = ODD + [" ".join(rng.choices(words, k=rng.choice((3, 40, 300, 3000)))) for _ in range(80)]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, length string").repartition(3)


def test_pieces_hold_the_vocabulary_ids_and_fill_sequences(spark):
    from tokenizers import Tokenizer

    rows, docs = _documents(spark)
    vocabulary = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = defaultdict(list)
    got = packing.pack_documents(docs, with_ids=True).collect()
    for r in got:
        pieces[r.doc_id].append(r)
    for i, text, _ in rows:
        own = sorted(pieces[i], key=lambda r: r.piece)
        ids = [t for r in own for t in r.ids]
        assert ids == [*vocabulary.encode(text or "", add_special_tokens=False).ids, 2], text
        assert [r.piece for r in own] == list(range(len(own)))
        assert [r.start for r in own] == [0, *np.cumsum([r.length for r in own])[:-1]]
        assert all(r.length == 1024 for r in own[1:]) and own[0].length <= 1024
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in own)
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [a for a, _ in places] == [0, *np.cumsum([n for _, n in places])[:-1]]
        assert sum(n for _, n in places) <= 1024
    total = sum(r.length for r in got)
    assert len(sequences) <= -(-total // 1024) + 1


def test_sum_of_squares_leaves_little_room():
    rng = np.random.default_rng(4)
    sizes = np.concatenate((rng.integers(1, 1025, 3000), rng.integers(1, 80, 3000)))
    bins, _ = packing.place(sizes, 1024)
    assert bins.max() + 1 <= np.ceil(sizes.sum() / 1024) * 1.01 + 1
    assert np.bincount(bins, sizes).max() <= 1024


def test_shards_are_even_and_whole(spark):
    rows, docs = _documents(spark)
    hot = docs.unionByName(spark.range(500, 4500).selectExpr("id as doc_id", "'the same text again' as text", "'x' as length"))
    got = sharding.assign_shards(hot, 8).collect()
    assert sorted(r.doc_id for r in got) == [*range(len(rows)), *range(500, 4500)]
    load, slots = defaultdict(int), defaultdict(list)
    for r in got:
        text = "the same text again" if r.doc_id >= 500 else rows[r.doc_id][1] or ""
        assert (r.size, r.text_crc32) == (len(text.encode()) + 16, zlib.crc32(text.encode()))
        load[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    largest = max(r.size for r in got)
    assert set(load) == set(range(8)) and max(load.values()) - min(load.values()) <= largest


def test_empty_tables(spark):
    none = _documents(spark)[1].filter("false")
    assert packing.pack_documents(none).count() == 0
    assert sharding.assign_shards(none).count() == 0

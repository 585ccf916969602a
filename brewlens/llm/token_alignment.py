"""Which tokens of two vocabularies cover the same bytes of a text, over a whole corpus.

Both vocabularies cut the same bytes into tokens. Where a token of A and one of B end at the same
byte, the two are linked, and the tokens since the last such place form a group. This module
returns each document's groups and how usual its links are in the corpus, as needed to carry
scores or embeddings from one vocabulary to another.

*Long texts* are cut into byte ranges that tasks work on apart. A range owns the tokens that end
in it and yields a :class:`Fragment`: an open beginning (tokens up to the first common end,
which may belong to a group of the range before), closed groups, and an open end. Joining
fragments is associative, so neighbours are joined in a tree, a few at a time in many tasks.

*Words* repeat, and no token reaches over a single space into the next word. Each distinct word
of a batch is therefore encoded and aligned once, and documents are put together from these.

*Links* are counted over the corpus first. Linked tokens end together, so the bytes of one are the
end of the other's; there are at most as many different links as the two vocabularies have
bytes (about a million), and this table can be broadcast at any corpus size.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlens.llm.batches import SAFE, byte_blocks
from brewlens.llm.common import stored
from brewlens.llm.packing import encoder

RANGE = 1 << 16  # characters of a long text that one fragment covers
REACH = 1 << 12  # how far from a range's border a safe space is looked for
FAN = 16  # fragments joined at a time
BLOCK_BYTES = 8 << 20
TOGETHER = 500  # words encoded in one call
SHIFT = 32  # a link is one number: A's id, then B's
_aligners: dict[int, Aligner] = {}


class Fragment(NamedTuple):
    """Part of a text's token groups, as decimal ids. Without a common end (``cut``) all of it is
    open and stands in ``head``; identity: an empty fragment."""

    cut: bool = False
    head_a: str = ""
    head_b: str = ""
    body: str = ""
    tail_a: str = ""
    tail_b: str = ""

    def __add__(self, other: Fragment) -> Fragment:
        if not self.cut:
            return other._replace(head_a=_list(self.head_a, other.head_a), head_b=_list(self.head_b, other.head_b))
        open_a, open_b = _list(self.tail_a, other.head_a), _list(self.tail_b, other.head_b)
        if not other.cut:
            return self._replace(tail_a=open_a, tail_b=open_b)
        body = ";".join(x for x in (self.body, f"{open_a}|{open_b}", other.body) if x)
        return Fragment(True, self.head_a, self.head_b, body, other.tail_a, other.tail_b)

    def text(self) -> str:
        """The groups of a whole text: nothing is open any more."""
        return ";".join(x for x in (f"{self.head_a}|{self.head_b}" if self.cut else "", self.body) if x)


def _list(*ids: str) -> str:
    return ",".join(x for x in ids if x)


def _common(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which tokens of A, and of B, end where one of the other ends."""
    both = np.intersect1d(ends_a, ends_b, assume_unique=True)
    return np.searchsorted(ends_a, both), np.searchsorted(ends_b, both)


def fragment(a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray) -> Fragment:
    """The fragment of tokens with ids ``a`` and ``b`` that end at the given bytes."""
    ids = lambda x: ",".join(map(str, x.tolist()))
    at_a, at_b = _common(ends_a, ends_b)
    if not len(at_a):
        return Fragment(False, ids(a), ids(b))
    parts_a, parts_b = np.split(a, at_a + 1), np.split(b, at_b + 1)
    body = ";".join(f"{ids(x)}|{ids(y)}" for x, y in zip(parts_a[1:-1], parts_b[1:-1]))
    return Fragment(True, ids(parts_a[0]), ids(parts_b[0]), body, ids(parts_a[-1]), ids(parts_b[-1]))


class Words(NamedTuple):
    """Distinct words of a batch with their aligned tokens. ``ok``: both vocabularies give the
    word's bytes back. The links of word ``i`` are ``links[first[i] : first[i + 1]]``."""

    place: dict[str, int]
    ok: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    first: np.ndarray
    links: np.ndarray
    tokens: tuple[np.ndarray, ...]

    def groups(self) -> list[str]:
        """Each word's groups as text."""
        return _group_texts(*self.tokens, self.first)


class Aligner:
    """Both encoders with the bytes of their tokens."""

    def __init__(self, ranks: bytes, pieces: bytes):
        from sentencepiece import SentencePieceProcessor

        self.a, self.b = encoder(ranks), SentencePieceProcessor(model_proto=pieces)
        of_piece = lambda i: bytes([int(self.b.id_to_piece(i)[1:-1], 16)]) if self.b.is_byte(i) else self.b.id_to_piece(i).replace("▁", " ").encode()
        self.bytes_a = _Bytes([self.a.decode_single_token_bytes(i) for i in range(self.a.max_token_value)])
        self.bytes_b = _Bytes([of_piece(i) for i in range(self.b.get_piece_size())])

    def tokens(self, text: str) -> tuple[np.ndarray, ...] | None:
        """Ids and byte ends of a space and ``text`` in both vocabularies; None if either loses bytes."""
        raw = np.frombuffer(f" {text}".encode(), np.uint8)
        a = self.a.encode_to_numpy(f" {text}", disallowed_special=()).astype(np.int64)
        b = np.array(self.b.encode(text), np.int64)
        if np.array_equal(self.bytes_a.of(a), raw) and np.array_equal(self.bytes_b.of(b), raw):
            return a, b, np.cumsum(self.bytes_a.size[a]), np.cumsum(self.bytes_b.size[b])
        return None

    def words(self, found: set[str]) -> Words:
        """Encode and align distinct words, many in one call. Words with white space at an
        edge, and batches in which bytes are lost, are taken word by word."""
        plain = [w for w in found if w and w == w.strip()]
        runs = [plain[i : i + TOGETHER] for i in range(0, len(plain), TOGETHER)] + [[w] for w in found if not w or w != w.strip()]
        order, ok, sizes, streams, at = [], [], [], [], 0
        while runs:
            run = runs.pop()
            got = self.tokens(" ".join(run))
            if got is None and len(run) > 1:
                runs.extend([w] for w in run)
                continue
            order += run
            ok += [got is not None] * len(run)
            sizes += [len(w.encode()) + 1 if got else 0 for w in run]
            if got:
                streams.append((got[0], got[1], got[2] + at, got[3] + at))
                at = int(streams[-1][2][-1])
        none = np.empty(0, np.int64)
        a, b, ends_a, ends_b = map(np.concatenate, zip(*streams)) if streams else (none, none, none, none)
        word_ends, (at_a, at_b) = np.cumsum(sizes), _common(ends_a, ends_b)
        count = lambda ends: np.bincount(np.searchsorted(word_ends, ends), minlength=len(order))
        n_groups = count(ends_a[at_a])
        first = np.concatenate(([0], np.cumsum(n_groups)))
        return Words(
            {w: i for i, w in enumerate(order)}, np.array(ok, bool), count(ends_a), count(ends_b), first,
            (a[at_a] << SHIFT) | b[at_b], (a, b, at_a, at_b),
        )


class _Bytes:
    """The bytes of a vocabulary's tokens, joined for many tokens at once."""

    def __init__(self, tokens: list[bytes]):
        self.size = np.array([len(t) for t in tokens])
        self.start = np.cumsum(self.size) - self.size
        self.all = np.frombuffer(b"".join(tokens), np.uint8)

    def of(self, ids: np.ndarray) -> np.ndarray:
        size = self.size[ids]
        shift = self.start[ids] - (np.cumsum(size) - size)
        return self.all[np.repeat(shift, size) + np.arange(size.sum())]


def _group_texts(a: np.ndarray, b: np.ndarray, at_a: np.ndarray, at_b: np.ndarray, first: np.ndarray) -> list[str]:
    """For each word its groups as text. All tokens are put in order (a group's of A, then its of B)
    and written at once: every id in a field of fixed width, whose padding is taken out."""
    size_a, size_b = np.diff(at_a, prepend=-1), np.diff(at_b, prepend=-1)
    place_a = np.arange(len(a)) + np.repeat(np.cumsum(size_b) - size_b, size_a)
    place_b = np.arange(len(b)) + np.repeat(np.cumsum(size_a), size_b)
    kinds = np.array([f"{i}{mark}" for i in range(max(a.max(initial=0), b.max(initial=0)) + 1) for mark in ",|;"], "S")
    kind = np.zeros(len(a) + len(b), np.int64)
    kind[place_a], kind[place_b] = 3 * a, 3 * b
    kind[place_a[at_a]] += 1  # a group's last token of A
    kind[place_b[at_b]] += 2
    last = np.concatenate(([0], place_b[at_b] + 1))[first]  # where each word's tokens end
    width = np.concatenate(([0], np.cumsum(np.char.str_len(kinds)[kind])))[last]
    text = kinds[kind].tobytes().replace(b"\0", b"").decode()
    return [text[x : max(x, y - 1)] for x, y in zip(width[:-1].tolist(), width[1:].tolist())]


def _aligner(shared: Broadcast) -> Aligner:
    """The aligner of the broadcast vocabularies, made once in each Python process."""
    key = hash(shared.value)
    if key not in _aligners:
        _aligners[key] = Aligner(*shared.value)
    return _aligners[key]


def _split(texts: list[str]) -> list[list[str]]:
    """Each text's words: what stands between single spaces."""
    words = [t.split(" ") for t in texts]
    rough = {w for w in set().union(*words) if w != w.strip() or not w}
    return [SAFE.split(t) if rough and not rough.isdisjoint(w) else w for t, w in zip(texts, words)] if rough else words


class Block(NamedTuple):
    """A batch of texts by their distinct words: the words of text ``i`` are
    ``places[first[i] : first[i + 1]]``; ``ok`` marks texts that both vocabularies give back."""

    words: Words
    places: np.ndarray
    first: np.ndarray
    ok: np.ndarray

    def sums(self, of_word: np.ndarray) -> np.ndarray:
        """A figure of the words, added up by text; 0 for texts that aren't ``ok``."""
        upto = np.concatenate(([0], np.cumsum(of_word[self.places])))[self.first]
        return np.where(self.ok, np.diff(upto), 0).astype(np.int64)


def _block(aligner: Aligner, texts: list[str | None]) -> Block:
    split = iter(_split([t for t in texts if t]))
    words = [next(split) if t else [] for t in texts]
    aligned = aligner.words(set().union(*words))
    first = np.concatenate(([0], np.cumsum([len(w) for w in words])))
    places = np.fromiter((aligned.place[w] for own in words for w in own), np.int64, first[-1])
    lost = np.concatenate(([0], np.cumsum(~aligned.ok[places])))[first]
    return Block(aligned, places, first, np.diff(lost) == 0)


def _link_counts(texts: DataFrame, shared: Broadcast) -> DataFrame:
    """``link, n`` of a one-column frame of texts; the caller adds them up."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in byte_blocks(batches, 0, BLOCK_BYTES):
            block = _block(_aligner(shared), part.column(0).to_pylist())
            good = np.repeat(block.ok, np.diff(block.first))
            uses = np.bincount(block.places[good], minlength=len(block.words.ok))
            links, place = np.unique(block.words.links, return_inverse=True)
            n = np.bincount(place, np.repeat(uses, np.diff(block.words.first)), len(links)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(links[n > 0]), pa.array(n[n > 0])], ["link", "n"])

    return texts.mapInArrow(work, "link long, n long")


class Counts(NamedTuple):
    """All links of the corpus in order, how often each occurs, and whether its B token is
    linked with no other A token more often."""

    link: np.ndarray
    n: np.ndarray
    best: np.ndarray

    def of(self, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.link, links)
        return self.best[at].astype(np.int64), self.n[at]


def _counts(rows: DataFrame) -> Counts:
    """Add up ``link, n``. The result is bounded by the vocabularies, not by the corpus."""
    table = rows.groupBy("link").agg(F.sum("n").alias("n")).toArrow().sort_by("link")
    link, n = table["link"].to_numpy().astype(np.int64), table["n"].to_numpy().astype(np.int64)
    b = link & ((1 << SHIFT) - 1)
    most = np.zeros(int(b.max(initial=0)) + 1, np.int64)
    np.maximum.at(most, b, n)
    return Counts(link, n, n == most[b])


def text_ranges(text: str, size: int = RANGE, reach: int = REACH) -> Iterator[tuple[str, int, int]]:
    """Byte ranges of a space and ``text``, each with the words it touches: their text without
    the leading space, and the range's first and last byte counted from that space. A border
    without safe spaces near by is left out, which makes the range longer."""
    text = f" {text}"
    borders = [(0, 0, 0)]
    for at in range(size, len(text), size):
        before = [m.start() for m in SAFE.finditer(text, at - min(reach, at), at)]
        after = SAFE.search(text, at, at + reach)
        if before and after:
            borders.append((before[-1], at, after.start()))
    borders.append((0, len(text), len(text)))
    for (start, low, _), (_, high, end) in zip(borders, borders[1:]):
        yield text[start + 1 : end], len(text[start:low].encode()), len(text[start:high].encode())


NUMBERS = ["n_a", "n_b", "n_groups"]
PARTS = "doc_id {kind}, row long, part int, ok boolean, n_a long, n_b long, n_groups long, {more}cut boolean, head_a string, head_b string, body string, tail_a string, tail_b string"


def _long_texts(docs: DataFrame, shared: Broadcast) -> DataFrame:
    """Fragments of long texts with their links, a row per byte range."""
    kind = dict(docs.dtypes)["doc_id"]

    def ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc_id, row, text in batch.itertuples(index=False):
                for part, (piece, low, high) in enumerate(text_ranges(text)):
                    yield pd.DataFrame({"doc_id": [doc_id], "row": [row], "part": [part], "text": [piece], "low": [low], "high": [high]})

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc_id, row, part, text, low, high in batch.itertuples(index=False):
                got, links, found, sizes = _aligner(shared).tokens(text), [], Fragment(), (0, 0)
                if got:
                    a, b, ends_a, ends_b = got
                    own_a, own_b = (ends_a > low) & (ends_a <= high), (ends_b > low) & (ends_b <= high)
                    a, b, ends_a, ends_b = a[own_a], b[own_b], ends_a[own_a], ends_b[own_b]
                    at_a, at_b = _common(ends_a, ends_b)
                    links, found, sizes = (a[at_a] << SHIFT) | b[at_b], fragment(a, b, ends_a, ends_b), (len(a), len(b))
                row = (doc_id, row, part, got is not None, *sizes, len(links), links, *found)
                yield pd.DataFrame([row], columns=["doc_id", "row", "part", "ok", *NUMBERS, "links", *Fragment._fields])

    rows = docs.withColumn("row", F.monotonically_increasing_id()).select("doc_id", "row", "text")
    parts = rows.mapInPandas(ranges, f"doc_id {kind}, row long, part int, text string, low long, high long")
    return stored(parts.repartition("row", "part").mapInPandas(align, PARTS.format(kind=kind, more="links array<long>, ")), "text-ranges")


def _join_ranges(parts: DataFrame) -> DataFrame:
    """Join the fragments of each text in a tree of groups of FAN neighbours."""
    schema = parts.schema
    sums = ["n_a", "n_b", "n_groups", "n_best", "count_sum"]

    def join(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("part")
        whole = sum((Fragment(*x) for x in group[list(Fragment._fields)].itertuples(index=False)), Fragment())
        first = group.iloc[:1].assign(part=group["part"].iloc[0] // FAN, ok=group["ok"].all(), **group[sums].sum())
        return first.assign(**whole._asdict())

    last = parts.agg(F.max("part")).first()[0] or 0
    while last:
        parts = parts.groupBy("row", F.floor(F.col("part") / FAN)).applyInPandas(join, schema)
        last //= FAN
    return parts


def align_tokens(docs: DataFrame, tokenizer_dir: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: ``doc_id``, numbers of tokens ``n_a`` and ``n_b``, ``n_groups``,
    ``n_links``, ``n_best`` (links that are the most usual of their B token), ``count_sum`` (how
    often the document's links occur in the corpus, added up) and ``groups_sha256``, a digest of
    the groups written as ``a1,a2|b1;a3|b2,b3``.

    A is ``byte_bpe_50k.tiktoken`` and B ``piece_bpe_32k.model`` in ``tokenizer_dir`` (default: the
    folder in TOKENIZER_DIR). Names of special tokens in a text are plain text. Null and empty
    texts, and texts whose bytes a vocabulary doesn't give back, have no tokens: zeros and an
    empty digest. Rows with a null or repeated id are taken one by one."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    files = [open(os.path.join(folder, name), "rb") for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]
    with files[0], files[1]:
        shared = docs.sparkSession.sparkContext.broadcast(tuple(f.read() for f in files))
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    is_long = F.length(F.coalesce("text", F.lit(""))) > RANGE
    short, parts = docs.filter(~is_long), _long_texts(docs.filter(is_long), shared)
    of_parts = parts.join(parts.filter("not ok").select("row").distinct(), "row", "left_anti")
    counts = _counts(_link_counts(short.select("text"), shared).union(of_parts.select(F.explode("links").alias("link"), F.lit(1).cast("long"))))
    corpus, kind = docs.sparkSession.sparkContext.broadcast(counts), docs.dtypes[0][1]

    def whole_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in byte_blocks(batches, 1, BLOCK_BYTES):
            block = _block(_aligner(shared), part.column(1).to_pylist())
            words, groups = block.words, np.array(block.words.groups(), object)
            by_word = lambda of_link: np.diff(np.concatenate(([0], np.cumsum(of_link)))[words.first])
            known = np.isin(words.links, corpus.value.link)  # links of lost texts alone aren't in the corpus
            best, n = np.zeros(len(known), np.int64), np.zeros(len(known), np.int64)
            best[known], n[known] = corpus.value.of(words.links[known])
            n_groups = block.sums(np.diff(words.first))
            digests = [
                hashlib.sha256(";".join(groups[block.places[x:y]]).encode()).hexdigest() if size else ""
                for x, y, size in zip(block.first[:-1], block.first[1:], n_groups)
            ]
            numbers = [block.sums(words.n_a), block.sums(words.n_b), n_groups, n_groups, block.sums(by_word(best)), block.sums(by_word(n))]
            yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, numbers), pa.array(digests, pa.string())], names)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [corpus.value.of(np.asarray(links, np.int64)) if ok else (np.zeros(1), np.zeros(1)) for ok, links in zip(batch["whole"], batch["links"])]
            yield batch.drop(columns=["links", "whole"]).assign(n_best=[int(x.sum()) for x, _ in found], count_sum=[int(x.sum()) for _, x in found])

    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    texts = short.mapInArrow(whole_texts, f"doc_id {kind}, " + ", ".join(f"{c} long" for c in names[1:-1]) + ", groups_sha256 string")
    lost = parts.groupBy("row").agg(F.bool_and("ok").alias("whole"))
    scored = parts.join(lost, "row").select(*parts.columns, "whole").mapInPandas(score, PARTS.format(kind=kind, more="") + ", n_best long, count_sum long")
    joined = _join_ranges(scored)
    groups = F.concat_ws(";", F.concat_ws("|", "head_a", "head_b"), F.when(F.col("body") != "", F.col("body")))
    number = lambda c: F.when(F.col("ok"), F.col(c)).otherwise(0).alias(c)
    return texts.union(joined.select(
        "doc_id", number("n_a"), number("n_b"), number("n_groups"), number("n_groups").alias("n_links"), number("n_best"), number("count_sum"),
        F.when(F.col("ok"), F.sha2(groups, 256)).otherwise("").alias("groups_sha256"),
    ))

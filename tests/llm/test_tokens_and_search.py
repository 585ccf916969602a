"""Token counts, token alignment and ranked search against plain versions. Texts are made up."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from brewlens.llm import lexical_search, token_alignment, token_counts
from brewlens.llm.token_alignment import Fragment, fragment

ODD = [
    None, "", " ", "  a  b ", "x\n  y \n\n z\t", "it's we'LL 12 3½ ٣٤", "é́ ＡＢ 漢字かな", "<|endoftext|> <s> as text</s>", "a <|endoftext|>b",
    "a" * 5000, "😀👩‍👩‍👧 ok", "under▁score ▁", "nbsp  x 　y", "x" + " " * 900 + "y", "\x00 \x01", "<0x41> A",
]
WORDS = ["the", "coffee", "Röstung", "12", "(beans)", "tasse", "naïve", "...", "The", "豆", "x-ray", "coffee"]


def _texts() -> list[str | None]:
    rng = random.Random(5)
    long = " ".join(rng.choices(WORDS, k=60_000))
    gap = "漢字" * 50_000  # no space to cut at
    return [*ODD, long, f"{long[:70_000]} {gap} {long[:9000]}", long + " ▁", *(" ".join(rng.choices(WORDS, k=rng.choice((1, 3, 40)))) for _ in range(60))]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "x", 1) for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, score long").repartition(3)


def _file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", [None, "byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_counts_are_those_of_the_vocabulary_library(spark, documents, name):
    if name and name.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        count = lambda t, m=SentencePieceProcessor(model_file=_file(name)): len(m.encode(t))
    else:
        from tokenizers import Tokenizer

        count = lambda t, m=Tokenizer.from_file(_file(name or "byte_bpe_50k.json")): len(m.encode(t, add_special_tokens=False).ids)
    got = {r.doc_id: r for r in token_counts.count_tokens(documents, name and _file(name)).collect()}
    for i, text in enumerate(_texts()):
        n = count(text or "")
        assert (got[i].n_bytes, got[i].n_tokens, got[i].over_limit) == (len((text or "").encode()), n, n > 512), (i, (text or "")[:40])


def _aligned(text: str | None, a, b) -> list[tuple[list[int], list[int]]]:
    """Groups of a text, found token by token."""
    raw = f" {text}".encode()
    if not text:
        return []
    ids_a, ids_b = a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)
    to_byte = {c: i for i, c in _byte_letters().items()}
    bytes_a = [bytes(to_byte[c] for c in a.id_to_token(i)) for i in ids_a]
    piece = lambda i: bytes([int(b.id_to_piece(i)[3:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    bytes_b = [piece(i) for i in ids_b]
    if b"".join(bytes_a) != raw or b"".join(bytes_b) != raw:
        return []
    groups, i, j, end_a, end_b, own_a, own_b = [], 0, 0, 0, 0, [], []
    while i < len(ids_a) or j < len(ids_b):
        if end_a <= end_b and i < len(ids_a):
            end_a += len(bytes_a[i])
            own_a.append(ids_a[i])
            i += 1
        else:
            end_b += len(bytes_b[j])
            own_b.append(ids_b[j])
            j += 1
        if end_a == end_b:
            groups.append((own_a, own_b))
            own_a, own_b = [], []
    return groups


def _byte_letters() -> dict[int, str]:
    """How byte-level vocabularies write bytes: printable ones as themselves, the others from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [x for x in range(256) if x not in plain]
    return {x: chr(x) for x in plain} | {x: chr(256 + i) for i, x in enumerate(others)}


def test_alignment_equals_a_walk_over_the_tokens(documents):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(_file("byte_bpe_50k.json")), SentencePieceProcessor(model_file=_file("piece_bpe_32k.model"))
    a.encode_special_tokens = True
    want = [_aligned(t, a, b) for t in _texts()]
    links = Counter((x[-1], y[-1]) for groups in want for x, y in groups)
    most = Counter()
    for (_, y), n in links.items():
        most[y] = max(most[y], n)
    got = {r.doc_id: r for r in token_alignment.align_tokens(documents).collect()}
    assert len(got) == len(want)
    for i, groups in enumerate(want):
        own = [links[x[-1], y[-1]] for x, y in groups]
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        assert tuple(got[i]) == (
            i, sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), len(groups),
            sum(n == most[y[-1]] for n, (_, y) in zip(own, groups)), sum(own), hashlib.sha256(text.encode()).hexdigest() if groups else "",
        ), (i, (_texts()[i] or "")[:40])


def test_fragments_join_in_any_grouping():
    rng = np.random.default_rng(3)
    cuts = lambda: np.unique(np.append(rng.integers(1, 60, 25), 60))
    for _ in range(200):
        ends_a, ends_b = cuts(), cuts()
        a, b = rng.integers(0, 99, len(ends_a)), rng.integers(0, 99, len(ends_b))
        part = lambda low, high: fragment(*(x[(e > low) & (e <= high)] for x, e in ((a, ends_a), (b, ends_b), (ends_a, ends_a), (ends_b, ends_b))))
        x, y, z = part(0, 13), part(13, 31), part(31, 60)
        assert (x + y) + z == x + (y + z) == part(0, 60)
        assert x + Fragment() == Fragment() + x == x


def _ranking(texts: dict[int, str | None], query: str | None, k: int) -> list[tuple[int, int, int]]:
    """The ranking by its definition, a document at a time."""
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    found = {i: Counter(terms(t)) for i, t in texts.items()}
    n_docs, total = sum(bool(c) for c in found.values()), sum(sum(c.values()) for c in found.values())
    scores = []
    for i, own in found.items():
        m, score = 25 + 75 * sum(own.values()) * n_docs // (total or 1), 0
        for t in terms(query):
            weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in c for c in found.values()) + 1)))
            score += weight * (1_000_000_000 * own[t] // (1000 * own[t] + 8 * m)) if own[t] else 0
        if score:
            scores.append((-score, i))
    return [(rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]


def test_search_equals_the_definition(spark):
    rng = random.Random(8)
    vocabulary = [*WORDS, *(f"w{i}" for i in range(200))]
    texts = dict(enumerate([*ODD, *(" ".join(rng.choices(vocabulary, k=rng.randint(1, 60))) for _ in range(150)), *["the same coffee"] * 30]))
    queries = [(7, "coffee, COFFEE the X-ray"), (8, None), (9, ""), (10, "absent"), (11, "tasse ROSTUNG Röstung röstung"), (11, "w3 w4 w5"), (12, " ".join(vocabulary))]
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, rank int").repartition(4)
    got = lexical_search.search(docs, spark.createDataFrame(queries, "item_id long, text string"), k=7).collect()
    want = sorted((item, *row) for item, query in queries for row in _ranking(texts, query, 7))
    assert sorted(map(tuple, got)) == want


def test_scores_stay_exact_beyond_doubles():
    weights = np.array([[20_000 * 300_000, 1, 3], [7, 0, 20_000 * 900_000]])
    term, column, impact = np.array([0, 1, 2, 2]), np.array([0, 0, 0, 1]), np.array([999_999, 999_998, 7, 999_997])
    want = np.zeros((2, 2), object)
    for t, c, x in zip(term.tolist(), column.tolist(), impact.tolist()):
        want[:, c] += [int(w) * x for w in weights[:, t]]
    assert lexical_search.tile_scores(weights, term, column, impact, 2).tolist() == want.tolist()


def test_empty_tables(spark, documents):
    none, queries = documents.filter("false"), spark.createDataFrame([(1, "coffee")], "item_id long, text string")
    assert token_counts.count_tokens(none).count() == token_alignment.align_tokens(none).count() == 0
    assert lexical_search.search(none, queries).count() == lexical_search.search(documents, queries.filter("false")).count() == 0

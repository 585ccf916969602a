"""Ranked word search: the best documents for each of a set of query texts.

The score is BM25-like and computed in whole numbers, so it is the same on every cluster: a
term's weight times its impact in the document, summed over the query's terms. Queries are
taken in blocks. For each block

1. documents are reduced to the terms they share with the block's queries, with counts;
2. document frequencies and total length follow from these;
3. a tile of documents becomes a dense matrix of impacts (terms x documents). It is multiplied
   with the weights of a tile of queries (queries x terms) over the terms that those queries
   use. Products are sums of whole numbers in float64; every tile is held below 2**53, where
   they are exact, and tiles are added up as 64-bit integers;
4. each tile returns its ``k`` best documents per query, equal scores by id, and the best of all
   tiles remain.

Terms are runs of letters and digits; only A-Z are lower-cased, and every character beyond ASCII
counts as a letter. They are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brewlens.llm.common import stored
from brewlens.llm.words import word_hashes

TOP = 10
QUERIES = 1000  # a block of queries: what is broadcast at a time
BLOCK_BYTES = 8 << 20
QUERY_TILE, TERM_TILE, DOCUMENT_TILE = 32, 1024, 4096
EXACT = 1 << 53
MOST_IMPACT = 1_000_000
#: ASCII control characters, space and punctuation stand between terms.
BREAKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _blocks(queries: DataFrame) -> Iterator[list[tuple]]:
    """Queries (id, text) a bounded block at a time."""
    block, size = [], 0
    for row in queries.toLocalIterator():
        block.append(tuple(row))
        size += len(row[1] or "")
        if len(block) == QUERIES or size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def _counted(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """``doc_id, n, term, tf``: each document's number of terms, and which of ``terms``
    (ascending hashes; by their place) it has how often."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for part in (b.slice(i, 1000) for b in batches for i in range(0, b.num_rows, 1000)):
            sizes, places, counts = [], [], []
            for text in part.column(1).to_pylist():
                words = word_hashes(text, BREAKS)
                at = np.minimum(np.searchsorted(known, words), len(known) - 1)
                place, count = np.unique(at[known[at] == words], return_counts=True)
                sizes.append(len(words))
                places.append(place.astype(np.int32))
                counts.append(count.astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(sizes, pa.int64()), pa.array(places, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32()))],
                ["doc_id", "n", "term", "tf"],
            )

    return docs.mapInArrow(work, f"doc_id {docs.dtypes[0][1]}, n long, term array<int>, tf array<int>")


def _slices(weights: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of at most TERM_TILE terms whose scores can't reach 2**53 (or of one term)."""
    most, at = np.cumsum(weights.max(0, initial=0).astype(float)) * MOST_IMPACT, 0
    while at < len(most):
        held = int(np.searchsorted(most, (most[at - 1] if at else 0.0) + EXACT, "left"))
        end = max(at + 1, min(at + TERM_TILE, held))
        yield at, end
        at = end


def tile_scores(weights: np.ndarray, term: np.ndarray, column: np.ndarray, impact: np.ndarray, columns: int) -> np.ndarray:
    """Scores (queries x documents) in exact whole numbers, from weights (queries x terms) and
    the impacts of ``term`` in document ``column``."""
    total = np.zeros((len(weights), columns), np.int64)
    for low, high in _slices(weights):
        here = (term >= low) & (term < high)
        own = weights[:, low:high]
        # A term that a query repeats a million times may pass the limit; it is taken in integers.
        kind = np.float64 if float(own.max(0).sum()) * MOST_IMPACT < EXACT else np.int64
        dense = np.zeros((high - low, columns), kind)
        dense[term[here] - low, column[here]] = impact[here]
        total += (own.astype(kind) @ dense).astype(np.int64)
    return total


def _best(counted: DataFrame, queries: list[tuple[np.ndarray, np.ndarray]], totals: tuple[int, int], k: int) -> DataFrame:
    """``query, doc_id, score``: of each tile of documents the ``k`` best for each query.
    ``queries`` has the terms and weights of each; ``totals`` are the corpus's documents and terms."""
    shared, kind = counted.sparkSession.sparkContext.broadcast(queries), dict(counted.dtypes)["doc_id"]
    n_docs, n_terms = totals

    def tile(part: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        sizes = pc.list_value_length(part["term"]).to_numpy(zero_copy_only=False)
        column = np.repeat(np.arange(part.num_rows), sizes)
        term, tf = part["term"].flatten().to_numpy(), part["tf"].flatten().to_numpy().astype(np.int64)
        m = 25 + 75 * part["n"].to_numpy() * n_docs // n_terms
        impact = 1_000_000_000 * tf // (1000 * tf + 8 * m[column])
        for low in range(0, len(shared.value), QUERY_TILE):
            own = shared.value[low : low + QUERY_TILE]
            used = np.unique(np.concatenate([terms for terms, _ in own]))  # the tile's own small vocabulary
            if not len(used):
                continue
            weights = np.zeros((len(own), len(used)), np.int64)
            for i, (terms, weight) in enumerate(own):
                weights[i, np.searchsorted(used, terms)] = weight
            place = np.minimum(np.searchsorted(used, term), len(used) - 1)
            here = used[place] == term
            scores = tile_scores(weights, place[here], column[here], impact[here], part.num_rows)
            first = np.argsort(-scores, axis=1, kind="stable")[:, :k]  # columns are in order of id
            score = np.take_along_axis(scores, first, 1).ravel()
            yield np.repeat(np.arange(low, low + len(own)), first.shape[1])[score > 0], first.ravel()[score > 0], score[score > 0]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (b.slice(i, DOCUMENT_TILE) for b in batches for i in range(0, b.num_rows, DOCUMENT_TILE)):
            part = part.take(pc.sort_indices(part["doc_id"]))
            query, column, score = map(np.concatenate, zip(*tile(part)))
            yield pa.RecordBatch.from_arrays([pa.array(query), part["doc_id"].take(pa.array(column)), pa.array(score)], ["query", "doc_id", "score"])

    return counted.filter("size(term) > 0").mapInArrow(work, f"query long, doc_id {kind}, score long")


def _search_block(docs: DataFrame, queries: list[tuple], k: int) -> DataFrame | None:
    """``query, doc_id, score, rank`` for one block; ``query`` is the place in the block."""
    found = [np.unique(word_hashes(text, BREAKS), return_counts=True) for _, text in queries]
    terms = np.unique(np.concatenate([t for t, _ in found]))
    if not len(terms):
        return None
    counted = stored(_counted(docs, terms), "query-terms")
    n_docs, n_terms = counted.filter("n > 0").agg(F.count("*"), F.sum("n")).first()
    held = np.zeros(len(terms))
    for term, n in counted.select(F.explode("term").alias("term")).groupBy("term").count().collect():  # terms of this block only
        held[term] = n
    weight = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * held + 1))).astype(np.int64)
    places = [np.searchsorted(terms, own) for own, _ in found]
    weighted = [(at, weight[at] * repeats) for at, (_, repeats) in zip(places, found)]
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    best = _best(counted, weighted, (n_docs, n_terms or 1), k)
    return stored(best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k), "query-results")


def search(
    docs: DataFrame, queries: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    query_id_col: str = "item_id", query_text_col: str = "text", k: int = TOP,
) -> DataFrame:
    """``item_id, rank, doc_id, score``: for each query the ``k`` best documents with a score
    above 0, equal scores by ascending id (null last).

    Null and empty texts have no terms: such documents are never found and don't count in the
    statistics, and such queries find nothing. Rows that share an id are ranked one by one."""
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    queries = queries.select(F.col(query_id_col).alias("item_id"), F.col(query_text_col).alias("text"))
    spark, id_field = docs.sparkSession, queries.schema["item_id"]
    columns = ["item_id", "rank", "doc_id", "score"]
    out = spark.createDataFrame([], f"item_id {id_field.dataType.simpleString()}, rank int, doc_id {docs.dtypes[0][1]}, score long")
    for block in _blocks(queries):
        if (found := _search_block(docs, block, k)) is not None:
            names = spark.createDataFrame([(i, row[0]) for i, row in enumerate(block)], f"query long, item_id {id_field.dataType.simpleString()}")
            out = out.union(found.join(F.broadcast(names), "query").select(*columns))
    return out

"""The corpus operators applied to the tables of a folder.

Each function reads whole tables under ``folder`` and returns one row per document, page,
piece or passage. Spans are given as text, ``kind:start:end`` joined by commas, with a
SHA-256 digest of the plain ones, so that two runs can be compared cheaply.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlens.llm import (
    decontaminate,
    exact_copies,
    html_text,
    lexical_search,
    near_copies,
    packing,
    personal_data,
    repeated_passages,
    secrets,
    sharding,
    token_alignment,
    token_counts,
    toxicity,
)
from brewlens.llm.common import read_table

Span = tuple[str, int, int]


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    return toxicity.classify(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def _span_report(docs: DataFrame, find: Callable[[str | None], tuple[list[Span], list[Span]]], kinds: tuple[str, ...]) -> DataFrame:
    """Counts of the plain spans by kind, their digest, and all spans. ``find`` returns both lists."""
    rows = docs.select("doc_id", "text")
    names = ["doc_id", *(f"n_{k}" for k in kinds), "base_sha256", "spans"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_of = lambda spans: ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        for batch in batches:
            found = [find(t) for t in batch.column(1).to_pylist()]
            counts = [pa.array([sum(s[0] == k for s in plain) for plain, _ in found], pa.int64()) for k in kinds]
            digests = pa.array([hashlib.sha256(text_of(plain).encode()).hexdigest() for plain, _ in found], pa.string())
            spans = pa.array([text_of(every) for _, every in found], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), *counts, digests, spans], names)

    counted = ", ".join(f"n_{k} long" for k in kinds)
    return rows.mapInArrow(work, f"doc_id {rows.dtypes[0][1]}, {counted}, base_sha256 string, spans string")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    return _span_report(read_table(spark, folder, "documents"), personal_data.find_personal_data, personal_data.KINDS)


def passages_in_several_documents(spark: SparkSession, folder: str) -> DataFrame:
    return repeated_passages.repeated_passages(read_table(spark, folder, "documents"))


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    return exact_copies.find_copies(read_table(spark, folder, "documents"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies by word pairs, which also link short texts that differ in a word."""
    return near_copies.near_copies(read_table(spark, folder, "documents"), shingle_words=2)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    return decontaminate.contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    return html_text.extract_text(read_table(spark, folder, "pages"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    return packing.pack_documents(read_table(spark, folder, "documents"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens with a right checksum are in ``spans`` only; the digest covers the other kinds."""

    def find(text: str | None) -> tuple[list[Span], list[Span]]:
        every = secrets.find_secrets(text)
        return [s for s in every if s[0] != "checked"], every

    return _span_report(read_table(spark, folder, "documents"), find, secrets.KINDS[:3])


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """40 shards of near-equal bytes. ``grown_shard`` is null: ranges move when a shard is added."""
    return sharding.assign_shards(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return token_alignment.align_tokens(read_table(spark, folder, "documents"))


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for the text of each benchmark item."""
    return lexical_search.search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    return token_counts.count_tokens(read_table(spark, folder, "documents"))

"""How many tokens each text has, for budgets and length limits, without keeping any token.

Texts are encoded inside Arrow functions that return lengths only. The rows of a task are cut
into batches of about equal bytes, and a long text goes through the encoder in parts that end
at safe spaces, so memory follows the batch size and not the longest text.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlens.llm.batches import byte_blocks, text_parts
from brewlens.llm.packing import encoder

BATCH_BYTES = 4 << 20
PART = 1 << 18
LIMIT = 512
_counters: dict[tuple[str, int], Callable[[list[str]], list[int]]] = {}


def _counter(kind: str, vocabulary: bytes) -> Callable[[list[str]], list[int]]:
    """A function from texts to token counts; made once in each Python process."""
    key = (kind, hash(vocabulary))
    if key not in _counters:
        if kind == ".tiktoken":
            encode = encoder(vocabulary).encode_to_numpy
            _counters[key] = lambda texts: [len(encode(t, allowed_special="all")) for t in texts]
        elif kind == ".json":
            os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
            from tokenizers import Tokenizer

            made = Tokenizer.from_str(vocabulary.decode())
            made.no_truncation()
            made.no_padding()
            _counters[key] = lambda texts: [len(e) for e in made.encode_batch_fast(texts, add_special_tokens=False)]
        elif kind == ".model":
            from sentencepiece import SentencePieceProcessor

            pieces = SentencePieceProcessor(model_proto=vocabulary)
            _counters[key] = lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)]
        else:
            raise ValueError(f"no encoder for vocabulary files of the kind {kind!r}")
    return _counters[key]


def count_tokens(
    docs: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id", text_col: str = "text", limit: int = LIMIT
) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs``.

    ``vocabulary`` is a file of ranked tokens (.tiktoken), a tokenizer (.json) or a piece model
    (.model); by default ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names. No
    begin or end tokens are counted. ``n_bytes`` is the text's size in UTF-8, and
    ``over_limit`` tells whether it has more than ``limit`` tokens. Null texts count as empty;
    rows with a null or repeated id are counted one by one."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    kind = os.path.splitext(path)[1]
    with open(path, "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(kind, shared.value)
        for block in byte_blocks(batches, 1, BATCH_BYTES):
            parts, owner = [], []
            for i, text in enumerate(block.column(1).to_pylist()):
                for part in text_parts(text or "", PART, keep_space=kind != ".model"):
                    parts.append(part)
                    owner.append(i)
            tokens = np.bincount(owner, count(parts), block.num_rows).astype(np.int64)
            size = pc.fill_null(pc.binary_length(block.column(1)), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [block.column(0), size, pa.array(tokens), pa.array(tokens > limit)], ["doc_id", "n_bytes", "n_tokens", "over_limit"]
            )

    return rows.mapInArrow(work, f"doc_id {rows.dtypes[0][1]}, n_bytes long, n_tokens long, over_limit boolean")

"""Work of an even size: Arrow batches cut by bytes, long texts cut where no token crosses."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: A single space between two other characters. Byte-pair vocabularies start a new token here,
#: whatever stands before and after.
SAFE = re.compile(r"(?<=\S) (?=\S)")


def byte_blocks(batches: Iterable[pa.RecordBatch], column: int, most: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, cut so that the texts in ``column`` come to at most
    ``most`` bytes a block. A longer text is a block of its own; null counts as empty."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, at = np.cumsum(sizes, dtype=np.int64), 0
        while at < batch.num_rows:
            before = int(ends[at - 1]) if at else 0
            end = max(at + 1, int(np.searchsorted(ends, before + most, "right")))
            yield batch.slice(at, end - at)
            at = end


def text_parts(text: str, most: int, keep_space: bool = True) -> Iterator[str]:
    """``text`` in parts of about ``most`` characters, cut at safe spaces only. The space opens
    the next part, or is left out where the encoder adds one itself. A stretch without such a
    space stays whole."""
    at = 0
    while len(text) - at > most and (cut := SAFE.search(text, at + most)):
        yield text[at : cut.start()]
        at = cut.start() if keep_space else cut.end()
    yield text[at:]

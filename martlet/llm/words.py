"""Split whole columns of texts into words at once, inside Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = 32
CHUNK_BYTES = 4 << 20


def chunks(batch: pa.RecordBatch, column: str = "text", rows: int = 1 << 16, most: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Pieces of a batch of at most ``rows`` rows and about ``most`` bytes of text; a longer text is a piece of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        upto = min(max(int(np.searchsorted(ends, before + most, side="right")), at + 1), at + rows)
        yield batch.slice(at, upto - at)
        at = upto


def split_words(texts: pa.Array, table: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in order, each with one space after it, and the row that each comes from.

    ``table`` gives for each byte what it becomes; those that become a space part words. A null text has none.
    """
    texts = pc.fill_null(texts.cast(pa.binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[offsets[0] : offsets[-1]]
    text_ends = offsets[1:] - offsets[0]
    data = np.insert(table[data], text_ends, SPACE)
    space = data == SPACE
    keep = ~space
    keep[1:] |= ~space[:-1]  # one space after a word stays
    ends = np.flatnonzero(space & keep)
    rows = np.searchsorted(text_ends + np.arange(len(texts)), ends)
    data = data[keep]
    starts = np.concatenate([[0], np.flatnonzero(data == SPACE) + 1]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(starts), pa.py_buffer(data)]), rows

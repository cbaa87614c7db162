"""Texts as arrays of bytes, for operators that work on whole batches with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE = 1 << 20


def slices(batches: Iterator[pa.RecordBatch], text: int = 0, size: int = SLICE) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in runs whose texts hold about ``size`` bytes together.

    A longer text comes alone.  Null texts count as empty.
    """
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(batch):
            limit = size + (ends[start - 1] if start else 0)
            stop = max(start + 1, int(np.searchsorted(ends, limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def joined(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts in UTF-8 with A-Z lower-cased, a line break after each, and their starts."""
    data = "\n".join([*pc.fill_null(texts, "").to_pylist(), ""]).encode().lower()
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    return np.frombuffer(data, np.uint8), np.cumsum(lengths + 1) - lengths - 1


def words(data: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of bytes that the table ``is_word`` marks.

    ``data`` must end with a byte outside words.
    """
    inside = is_word[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if len(inside) and inside[0]:
        edges = np.concatenate([[0], edges])
    return edges[::2], edges[1::2]

"""Small helpers for operators that run Python over Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

# Rows turned into Python objects at a time, so that a batch of long texts is
# never held twice.
ROWS_AT_ONCE = 256


def rows(batch: pa.RecordBatch, *columns: str) -> Iterator[tuple]:
    """The named columns of a batch as tuples, converted a few rows at a time."""
    for start in range(0, batch.num_rows, ROWS_AT_ONCE):
        part = batch.slice(start, ROWS_AT_ONCE)
        yield from zip(*(part.column(name).to_pylist() for name in columns))


def chunks(items: Iterator, size: int) -> Iterator[list]:
    """Lists of up to ``size`` items; none for an empty iterator."""
    held = []
    for item in items:
        held.append(item)
        if len(held) == size:
            yield held
            held = []
    if held:
        yield held

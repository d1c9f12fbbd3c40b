"""Whole groups of rows from a sorted stream of Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield ``(rows, bounds)``: rows of complete groups and where each group begins and ends.

    The input is sorted by the integer columns ``keys``; only a group that spans
    batches is held back until its last row has come.
    """
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch.column(k).to_numpy(zero_copy_only=False) for k in keys])
        new = np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1
        if held and (values[:, 0] != last).any():
            yield _joined(held, keys)
            held = []
        if len(new):
            held.append(batch.slice(0, new[-1]))
            yield _joined(held, keys)
            held = [batch.slice(new[-1])]
        else:
            held.append(batch)
        last = values[:, -1]
    if held:
        yield _joined(held, keys)


def _joined(parts: list[pa.RecordBatch], keys: list[str]) -> tuple[pa.RecordBatch, np.ndarray]:
    rows = parts[0] if len(parts) == 1 else pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
    values = np.stack([rows.column(k).to_numpy(zero_copy_only=False) for k in keys])
    new = np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1
    return rows, np.concatenate(([0], new, [rows.num_rows]))


def binary_rows(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a binary column without NULLs, and the offsets of its rows in them."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]

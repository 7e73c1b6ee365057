"""Shuffle numbers by the thousand: one row per bucket holds the packed values that a slice of the input sends there."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def scatter(bucket: np.ndarray, columns: list[np.ndarray]) -> pa.RecordBatch:
    """One row for each bucket that occurs, with every column's values for it in their order, compressed."""
    order = np.argsort(bucket, kind="stable")
    keys, first = np.unique(bucket[order], return_index=True)
    ends = np.append(first, len(order))[1:]
    packed = [[pa.compress(c[a:b].tobytes(), "zstd", asbytes=True) for a, b in zip(first, ends, strict=True)] for c in (c[order] for c in columns)]
    arrays = [pa.array(keys.astype(np.int32)), pa.array((ends - first).astype(np.int32)), *(pa.array(p, pa.binary()) for p in packed)]
    return pa.RecordBatch.from_arrays(arrays, ["bucket", "n", *(f"c{i}" for i in range(len(columns)))])


def schema(columns: int) -> str:
    """Column names and types of the rows that :func:`scatter` makes."""
    return ", ".join(["bucket int", "n int", *(f"c{i} binary" for i in range(columns))])


def gather(rows: pa.Table, types: list[str]) -> list[np.ndarray]:
    """The values of all rows, column by column; ``types`` are those that went in."""
    sizes = rows.column("n").to_pylist()
    out = []
    for i, t in enumerate(types):
        parts = [np.frombuffer(pa.decompress(p.as_buffer(), n * np.dtype(t).itemsize, "zstd"), t) for p, n in zip(rows.column(f"c{i}"), sizes, strict=True)]
        out.append(np.concatenate(parts) if parts else np.zeros(0, t))
    return out

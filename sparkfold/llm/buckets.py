"""Shuffling packed arrays: many small records travel as a few binary rows.

A task that makes a record of some bytes for every word or two would pay more
for Spark's row format than for the record. Here it sorts its records by bucket
and sends one binary value a column and bucket. The receiving task gets the
columns of its bucket back as NumPy arrays. Spark still partitions, shuffles,
spills and retries; buckets are sized from the input, so that each fits a task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text of a sample that only places splitters or orders features; it never decides a result.
SAMPLE_BYTES = 8 << 20

#: Records that a task collects before it sends them on.
FLUSH_RECORDS = 1 << 19

Columns = dict[str, np.ndarray]


def text_bytes(docs: DataFrame, column: str = "text") -> int:
    """Bytes of all texts of the table."""
    return docs.agg(F.sum(F.octet_length(column).cast("long"))).first()[0] or 0


def bucket_count(total_bytes: int, bytes_per_bucket: int) -> int:
    return max(1, -(-total_bytes // bytes_per_bucket))


def packed_schema(columns: Iterable[str]) -> str:
    return ", ".join(["bucket int", *(f"{c} binary" for c in columns)])


def collected(parts: Iterable[Columns], records: int = FLUSH_RECORDS) -> Iterator[Columns]:
    """Join small sets of arrays into sets of about ``records`` records."""
    held, count = [], 0
    for part in parts:
        held.append(part)
        count += len(next(iter(part.values())))
        if count >= records:
            yield {c: np.concatenate([p[c] for p in held]) for c in part}
            held, count = [], 0
    if count:
        yield {c: np.concatenate([p[c] for p in held]) for c in held[0]}


def pack(bucket: np.ndarray, columns: Columns, names: Iterable[str] | None = None) -> pa.RecordBatch:
    """One row for each bucket that occurs, its records in their given order; ``names`` not in ``columns`` are null."""
    order = np.argsort(bucket, kind="stable")
    found, first = np.unique(bucket[order], return_index=True)
    bounds = np.append(first, len(order))
    rows = {"bucket": pa.array(found.astype(np.int32))}
    for name, values in columns.items():
        held = values[order].view(np.uint8).reshape(len(order), values.dtype.itemsize)
        # first bytes of all records, then second bytes, ...: bytes that are mostly zero compress away
        rows[name] = pa.array([held[a:b].T.tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())
    rows = {n: rows.get(n, pa.nulls(len(found), pa.binary())) for n in ("bucket", *(names or columns))}
    return pa.RecordBatch.from_pydict(rows)


def unpack(table: pa.Table, types: dict[str, type]) -> Columns:
    """The arrays that ``pack`` sent, those of several tasks after one another."""
    out = {}
    for name, kind in types.items():
        width = np.dtype(kind).itemsize
        parts = [np.frombuffer(x.as_buffer(), np.uint8).reshape(width, -1).T for x in table.column(name)]
        held = np.empty((sum(map(len, parts)), width), np.uint8)  # filled in place, the only copy of the column
        if parts:
            np.concatenate(parts, out=held)
        out[name] = held.view(kind).ravel()
    return out

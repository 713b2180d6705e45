"""Very many short rows of numbers, packed into binary blocks that Spark deals by key.

A row is ``(key, other, n, value)``. Spark shuffles and groups the blocks by the leading
bits of the rows' hashed keys; numpy counts, joins or sums the rows of one such bucket.
A row then costs its bytes and not the handling of a row of a DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bidscope.llm.words import MAP_BITS
from bidscope.session import RunTables

BUCKET_BITS = 9
FLUSH = 1 << 19
BLOCKS = "bucket int, key binary, other binary, n binary, value binary"
_KINDS = {"key": np.uint64, "other": np.uint64, "n": np.int64, "value": np.float64}
_SHIFT = np.uint64(64 - BUCKET_BITS)
_FIRST = np.arange(1 << BUCKET_BITS, dtype=np.uint64) << _SHIFT

Rows = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def ordered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(order, sorted keys)``. Numpy sorts plain numbers much faster than it finds an order, so places are sorted along in the low bits."""
    bits = np.uint64(len(keys).bit_length())
    order = np.sort((keys >> bits << bits) | np.arange(len(keys), dtype=np.uint64)) & ((np.uint64(1) << bits) - np.uint64(1))
    order = order.astype(np.int64)
    found = keys[order]
    if np.any(found[1:] < found[:-1]):
        order = order[np.argsort(found, kind="stable")]
        found = keys[order]
    return order, found


def heads(found: np.ndarray) -> np.ndarray:
    """Where each distinct key begins among sorted ones."""
    return np.flatnonzero(np.concatenate([np.ones(min(1, len(found)), bool), found[1:] != found[:-1]]))


def rows(key: np.ndarray, other=0, n=0, value=0.0) -> Rows:
    """Rows from arrays, or from one value for all."""
    return tuple(np.broadcast_to(np.asarray(v, kind), len(key)) for v, kind in zip((key, other, n, value), _KINDS.values(), strict=True))


def joined(parts: list[Rows]) -> Rows:
    return tuple(np.concatenate(c) for c in zip(*parts, strict=True))


def pack(found: Rows, by: np.ndarray | None = None) -> pa.RecordBatch:
    """One block for each bucket of the sorted keys ``by``; without them a single block."""
    size = len(found[0])
    starts = np.zeros(1, np.int64) if by is None else np.searchsorted(by, _FIRST)
    full = np.flatnonzero(np.diff(starts, append=size))
    cuts = np.append(starts[full], size)
    planes = [
        pa.Array.from_buffers(pa.binary(), len(full), [None, pa.py_buffer((cuts * 8).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(c))])
        for c in found
    ]
    return pa.RecordBatch.from_arrays([pa.array(full.astype(np.int32)), *planes], names=["bucket", *_KINDS])


def unpack(blocks: pa.RecordBatch | pa.Table) -> Rows:
    """All rows of some blocks."""
    out = []
    for name, kind in _KINDS.items():
        column, parts = blocks.column(name), [np.zeros(0, kind)]
        for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
            _, ends, data = chunk.buffers()
            if len(chunk) and data is not None:
                ends = np.frombuffer(ends, np.int32)[chunk.offset : chunk.offset + len(chunk) + 1]
                parts.append(np.frombuffer(data, np.uint8)[ends[0] : ends[-1]].view(kind))
        out.append(np.concatenate(parts))
    return tuple(out)


def gathered(parts: Iterator[Rows]) -> Iterator[Rows]:
    """The same rows in parts of about ``FLUSH``."""
    held, size = [], 0
    for part in parts:
        held.append(part)
        size += len(part[0])
        if size > FLUSH:
            yield joined(held)
            held, size = [], 0
    if size:
        yield joined(held)


def changed(blocks: DataFrame, change: Callable[..., Rows]) -> DataFrame:
    """Blocks of ``change(key, other, n, value)``, dealt by the new keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in gathered(change(*unpack(batch)) for batch in batches):
            order, by = ordered(part[0])
            yield pack(tuple(c[order] for c in part), by)

    return blocks.mapInArrow(run, BLOCKS)


def per_bucket(dealt: DataFrame, work: Callable[..., Rows]) -> DataFrame:
    """``work(key, other, n, value)`` on all rows of each bucket; one block for each."""
    return dealt.groupBy("bucket").applyInArrow(lambda blocks: pa.Table.from_batches([pack(work(*unpack(blocks)))]), BLOCKS)


def block_bitmap(blocks: DataFrame, change: Callable[..., Rows], tables: RunTables) -> np.ndarray | None:
    """As ``words.bitmap``, of the keys that ``change`` makes of some blocks. Its parts are written first, so no shuffle files stay behind."""

    def bits(group: pa.Table) -> pa.Table:
        held = np.zeros(1 << (MAP_BITS - BUCKET_BITS), bool)
        held[(unpack(group)[0] >> np.uint64(64 - MAP_BITS)) & np.uint64(len(held) - 1)] = True
        return pa.table({"bucket": group.column("bucket")[:1], "bits": [np.packbits(held, bitorder="little").tobytes()]})

    keys = changed(blocks, lambda *columns: rows(change(*columns)[0]))
    found = tables.write(keys.groupBy("bucket").applyInArrow(bits, "bucket int, bits binary"), "bitmap").toArrow()
    tables.drop("bitmap")
    if not found.num_rows:
        return None
    out = np.zeros((1 << BUCKET_BITS, 1 << (MAP_BITS - BUCKET_BITS - 6)), np.uint64)
    for bucket, held in zip(found.column("bucket").to_pylist(), found.column("bits").to_pylist(), strict=True):
        out[bucket] = np.frombuffer(held, np.uint64)
    return out.ravel()

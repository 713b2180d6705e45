"""Packing of token sequences by Karmarkar-Karp multiway differencing.

A document's ids are cut at every ``LENGTH`` ids: whole pieces fill a sequence
each. What is left of the documents, cut into pieces of ``PIECE`` ids at most, is
dealt to groups of bounded size by a hash, and each group is packed on its own.
There, every piece starts as a partition with one loaded window. The two
partitions with the widest spread of loads are merged again and again, the
heaviest window of one with the lightest of the other, so that their imbalances
cancel out. When the heaviest window of the result exceeds ``LENGTH``, the group is
packed again with one more window.

Null and empty texts hold just the closing id. Rows that repeat a document are
packed each on its own.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidscope.llm.tokens import encoder
from bidscope.llm.words import text_parts

LENGTH = 1024
PIECE = 256
GROUP_PIECES = 1024
GROUP_BITS = 24
_PIECES = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"


def spread(lengths: list[int], windows: int) -> list[list[int]]:
    """Piece numbers of each of ``windows`` windows, with loads as even as differencing makes them."""
    heap = []
    for i, n in enumerate(lengths):
        loads = np.zeros(windows, np.int64)
        loads[-1] = n
        heap.append((-n, i, loads, [None] * (windows - 1) + [(i, None, None)]))
    heapq.heapify(heap)
    ticket = len(lengths)
    while len(heap) > 1:
        _, _, a, in_a = heapq.heappop(heap)
        _, _, b, in_b = heapq.heappop(heap)
        loads = a + b[::-1]
        order = np.argsort(loads, kind="stable")
        both = [(None, x, y) if x and y else x or y for x, y in zip(in_a, reversed(in_b), strict=True)]
        loads = loads[order]
        heapq.heappush(heap, (int(loads[0] - loads[-1]), ticket, loads - loads[0], [both[i] for i in order.tolist()]))
        ticket += 1
    return [_members(tree) for tree in heap[0][3]] if heap else []


def _members(tree) -> list[int]:
    out, stack = [], [tree]
    while stack:
        node = stack.pop()
        if node is not None:
            own, left, right = node
            out += [own] if own is not None else []
            stack += [left, right]
    return out


def pack_lengths(lengths: list[int], capacity: int) -> list[list[int]]:
    """Windows of at most ``capacity``, as few as differencing finds from the least possible number up."""
    windows = max(1, -(-sum(lengths) // capacity))
    while True:
        packed = spread(lengths, windows)
        if all(sum(lengths[i] for i in w) <= capacity for w in packed):
            return [w for w in packed if w]
        windows += 1


def _cut(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path).encode
        for part in text_parts(batches):
            out = [[], [], [], [], []]
            for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist(), strict=True):
                ids = encode(text or "") + b"\0\0\0\0"
                total, at = len(ids) // 4, 0
                while at < total:
                    n = LENGTH if total - at >= LENGTH else min(PIECE, total - at)
                    for column, value in zip(out, (doc_id, at, n, total, ids[4 * at : 4 * (at + n)]), strict=True):
                        column.append(value)
                    at += n
            kinds = [pa.int64()] * 4 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(out, kinds, strict=True)], names=["doc_id", "start", "length", "doc_tokens", "ids"])

    return run


def _pack(table: pa.Table) -> pa.Table:
    table = table.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    lengths, group = table.column("length").to_pylist(), table.column("group")[0].as_py()
    whole = [[i] for i, n in enumerate(lengths) if n == LENGTH]
    rest = [i for i, n in enumerate(lengths) if n < LENGTH]
    packed = whole + ([[rest[i] for i in sorted(w)] for w in pack_lengths([lengths[i] for i in rest], LENGTH)] if rest else [])
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for number, window in enumerate(packed):
        at = 0
        for i in window:
            sequence[i], offset[i] = (group << (63 - GROUP_BITS)) + number, at
            at += lengths[i]
    return table.drop(["group"]).append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))


def pack_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Pieces of the token ids of ``docs(doc_id, text)`` with their places in sequences of at most ``LENGTH`` ids.

    Columns: doc_id, start, length, doc_tokens, ids (little-endian 32-bit), sequence_id,
    offset. ``tokenizer`` is the path of the tokenizer file, on every executor.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    groups = max(1, -(-rows.count() // (GROUP_PIECES // 4)))
    group = F.pmod(F.xxhash64("doc_id", F.when(F.col("doc_tokens") > LENGTH * 64, F.col("start")), F.crc32("ids")), F.lit(groups).cast("bigint"))
    pieces = rows.mapInArrow(_cut(tokenizer), _PIECES).withColumn("group", group)
    return pieces.groupBy("group").applyInArrow(_pack, f"{_PIECES}, sequence_id bigint, offset bigint")

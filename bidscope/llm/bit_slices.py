"""Exact top-k inner products from a bit-sliced index.

Vectors are quantised to whole numbers, ``floor(SCALE * x)``. A block of rows is
indexed as bitmaps: slice b of a component holds bit b of that component for all
rows of the block. A query adds the slices of every component, each at the places
of the set bits of its own component, with carry-save adders: three bitmaps of one
place value become one of that value and one of the next. The sum is a set of
slices too, and the best rows are selected from its most significant slice
downward. Rows that tie at the boundary are resolved by the smaller vec_id.

Queries are every ``QUERY_STEP``-th vec_id, and they meet all rows block by block:
both sides are dealt to blocks of bounded size, and each pair of blocks is one
task's group that returns ``k`` rows per query.

Null vectors, vectors with null or non-finite components, and rows without a
vec_id take no part. A component that a shorter vector lacks counts as 0. Equal
rows count once; a query never finds rows with its own vec_id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE = 256
QUERY_STEP = 50
ROW_BLOCK = 1 << 16
QUERY_BLOCK = 1 << 9


def pack(bits: np.ndarray) -> np.ndarray:
    """A bitmap of 64-bit words from an array of 0 and 1."""
    padded = np.zeros(-(-len(bits) // 64) * 64, np.uint8)
    padded[: len(bits)] = bits
    return np.packbits(padded, bitorder="little").view(np.uint64)


class BitSlices:
    """Slices of every component of a block of rows, lowest bit first.

    Components are shifted to be 0 or more; the shift is taken back from a sum
    as one number per query.
    """

    def __init__(self, values: np.ndarray):
        self.rows = len(values)
        self.low = values.min(axis=0) if self.rows else np.zeros(values.shape[1], np.int64)
        shifted = values - self.low
        self.slices = [
            [pack((column >> b & 1).astype(np.uint8)) for b in range(int(column.max()).bit_length())] if self.rows else []
            for column in shifted.T
        ]
        self.top = shifted.max(axis=0) if self.rows else self.low

    def scores(self, query: np.ndarray) -> tuple[list[np.ndarray], int]:
        """``(slices, shift)``: the inner product of each row is its number in the slices plus the shift.

        Components with a negative factor add the complement of their slices.
        """
        places: dict[int, list[np.ndarray]] = {}
        shift = int(query @ self.low)
        for factor, slices in zip(query.tolist(), self.slices, strict=True):
            if factor < 0:
                shift += factor * ((1 << len(slices)) - 1)
                slices = [~s for s in slices]
            for a in range(abs(factor).bit_length()):
                if abs(factor) >> a & 1:
                    for b, s in enumerate(slices):
                        places.setdefault(a + b, []).append(s)
        out, place = [], 0
        while places and place <= max(places):
            column = places.setdefault(place, [])
            carry = places.setdefault(place + 1, []) if len(column) > 1 else []
            while len(column) > 2:
                x, y, z = column.pop(), column.pop(), column.pop()
                half = x ^ y
                column.insert(0, half ^ z)
                carry.append((x & y) | (half & z))
            if len(column) == 2:
                x, y = column
                column[:] = [x ^ y]
                carry.append(x & y)
            out.append(column[0] if column else np.zeros(-(-self.rows // 64), np.uint64))
            place += 1
        return out, shift


def top_rows(slices: list[np.ndarray], allowed: np.ndarray, k: int) -> np.ndarray:
    """Row numbers of the ``k`` largest sums among the allowed rows, with all rows that tie at the boundary."""

    def count(bitmap: np.ndarray) -> int:
        return int(np.bitwise_count(bitmap).sum())

    sure, open_ = np.zeros_like(allowed), allowed
    for s in reversed(slices):
        higher = open_ & s
        if count(sure) + count(higher) <= k:
            sure, open_ = sure | higher, open_ & ~s
        else:
            open_ = higher
    return np.flatnonzero(np.unpackbits((sure | open_).view(np.uint8), bitorder="little"))


def numbers(slices: list[np.ndarray], rows: np.ndarray) -> np.ndarray:
    """The sums that the slices hold for some rows."""
    word, bit = rows >> 6, (rows & 63).astype(np.uint64)
    return sum((((s[word] >> bit) & np.uint64(1)).astype(np.int64) << b for b, s in enumerate(slices)), np.zeros(len(rows), np.int64))


def _search(k: int):
    def run(table: pa.Table) -> pa.Table:
        ids = table.column("vec_id").to_numpy()
        lists = table.column("v").combine_chunks()
        counts = np.diff(lists.offsets.to_numpy())
        values = np.zeros((len(ids), max(1, int(counts.max()))), np.int64)
        values[np.repeat(np.arange(len(ids)), counts), np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)] = lists.flatten().to_numpy()
        asks = table.column("is_query").to_numpy().astype(bool)
        order = np.argsort(ids[~asks], kind="stable")
        rows, row_ids = values[~asks][order], ids[~asks][order]
        out = [[], [], []]
        if len(rows):
            index = BitSlices(rows)
            every = pack(np.ones(len(rows), np.uint8))
            for query, query_id in zip(values[asks], ids[asks], strict=True):
                slices, shift = index.scores(query)
                own = slice(*np.searchsorted(row_ids, [query_id, query_id + 1]))
                allowed = every
                if own.stop > own.start:
                    mask = np.ones(len(rows), np.uint8)
                    mask[own] = 0
                    allowed = pack(mask)
                found = top_rows(slices, allowed, k)
                score = numbers(slices, found) + shift
                best = np.lexsort((row_ids[found], -score))[:k]
                out[0] += [query_id] * len(best)
                out[1] += row_ids[found][best].tolist()
                out[2] += score[best].tolist()
        return pa.table({n: pa.array(x, pa.int64()) for n, x in zip(("query_id", "vec_id", "score"), out, strict=True)})

    return run


def top_inner_products(vectors: DataFrame, k: int = 5) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` best rows of ``vectors(vec_id, embedding)`` for each query."""
    usable = F.col("vec_id").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf"))
    )
    rows = (
        vectors.where(usable)
        .select(
            F.col("vec_id").cast("bigint").alias("vec_id"),
            F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("bigint")).alias("v"),
        )
        .distinct()
    )
    asks = F.col("vec_id") % QUERY_STEP == 0
    n, q = rows.agg(F.count("vec_id"), F.count_if(asks)).first()
    row_blocks, query_blocks = -(-n // ROW_BLOCK) or 1, -(-q // QUERY_BLOCK) or 1

    def deal(blocks: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(blocks).cast("bigint"))

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint")))

    stored = rows.select("vec_id", "v", F.lit(False).alias("is_query"), deal(row_blocks).alias("rows"), every(query_blocks).alias("queries"))
    asked = rows.where(asks).select("vec_id", "v", F.lit(True).alias("is_query"), every(row_blocks).alias("rows"), deal(query_blocks).alias("queries"))
    found = stored.union(asked).groupBy("rows", "queries").applyInArrow(_search(k), "query_id bigint, vec_id bigint, score bigint")
    rank = F.expr("row_number() over (partition by query_id order by score desc, vec_id)")
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

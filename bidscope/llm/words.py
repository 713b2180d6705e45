"""Words of whole texts as 64-bit hashes, computed on Arrow buffers with numpy.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased.
A batch is cut into parts of about a megabyte of text, so memory follows the
longest single text and not the batch. Equal words have equal hashes in every
task and every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART_BYTES = 1 << 20
MAP_BITS = 27
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (splitmix finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def multipliers(n: int, seed: int = 1) -> np.ndarray:
    """``n`` odd 64-bit multipliers, the same for every process."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed)) | np.uint64(1)


_LETTER = multipliers(256, seed=7)[_LOWER]
_RADIX = np.uint64(0xD6E8FEB86659FD93)


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case; every other character as it is."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, upper, upper.lower()))


def text_parts(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches holding about ``limit`` bytes of text each, one row at least."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        part = np.cumsum(sizes) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:], strict=False):
            if b > a:
                yield batch.slice(a, b - a)


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """``_RADIX`` to the powers 1, 2, ..., and what takes the power of a word's first place back to 1."""
    inverse = np.uint64(pow(int(_RADIX), -1, 1 << 64))
    back = np.full(1 << bits, inverse, np.uint64)
    back[0] = 1
    return np.cumprod(np.full(1 << bits, _RADIX, np.uint64)), np.cumprod(back)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, offsets)``: the words of text i are ``hashes[offsets[i]:offsets[i + 1]]``; a null text has none."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, ends, data = texts.buffers()
    bounds = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    none = np.zeros(len(texts) + 1, np.int64)
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint64), none
    text = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    inside = ~_SPACE[text]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = bounds[:-1][bounds[:-1] < len(text)]
    begins[firsts] = inside[firsts]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), none
    closes = inside.copy()
    closes[:-1] &= ~inside[1:] | begins[1:]
    ends = np.flatnonzero(closes) + 1
    powers, back = _powers(max(21, len(text).bit_length()))
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(_LETTER[text] * powers[: len(text)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * back[starts]), np.searchsorted(starts, bounds)


def shingles(words: np.ndarray, offsets: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, offsets)`` of the runs of ``k`` words of each text; fewer words than ``k`` make one run of all."""
    counts = np.diff(offsets)
    n = np.where(counts >= k, counts - k + 1, np.minimum(counts, 1))
    out = np.concatenate([[0], np.cumsum(n)])
    at = np.arange(out[-1]) + np.repeat(offsets[:-1] - out[:-1], n)
    last = np.repeat(offsets[1:], n)
    total = np.zeros(len(at), np.uint64)
    for j, m in enumerate(multipliers(k, seed=k)):
        ok = at + j < last
        total[ok] += words[at[ok] + j] * m
    return mix(total), out


def bitmap(keys: DataFrame) -> np.ndarray | None:
    """Which leading ``MAP_BITS`` bits occur among the keys, in words of 64; None without keys."""
    slot = F.shiftrightunsigned("key", 64 - MAP_BITS)
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {64 - MAP_BITS}) & 63 as int))")
    found = keys.groupBy(F.shiftright(slot, 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    if not found.num_rows:
        return None
    out = np.zeros(1 << (MAP_BITS - 6), np.uint64)
    out[found.column("word").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
    return out


def in_bitmap(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys may be in a bitmap; those that made it always are."""
    slot = keys >> np.uint64(64 - MAP_BITS)
    return (bits[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1

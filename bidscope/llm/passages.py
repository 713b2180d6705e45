"""Fuzzy passages that repeat across documents, by collinear chaining of shared seeds.

1. Every run of ``SEED`` words is hashed, and the smallest hash of each ``WINDOW``
   neighbours is a seed. Any ``SEED + WINDOW - 1`` equal words in a row hold one.
2. Seeds are joined to the first document (smallest doc_id) that holds them, and not
   to each other: a passage in a million documents gives a million matches.
   Parts of a long passage may each have a first document of their own. So longer
   runs of words, up to whole passages, are joined to their first documents as well,
   wherever seeds repeat.
3. The matches between a document and a first document are chained: a Fenwick
   tree over places in the first document finds, for each run of matches, the best
   chain before it, less a small cost for the words between them on either side.
   Seeds are sparse, so most of these words are equal too; the next step tells. A
   lone seed, or a chain shorter than a passage has between its outer seeds where
   its words are equal, is not aligned.
4. Each chain is aligned on the words themselves, from its first match outward.
   Differing words are skipped where the texts meet again soon after; the
   alignment ends where it stops paying, and the next one starts at the chain's
   next match. Every part of an alignment that is long and equal enough is kept.

A passage counts from ``MIN_WORDS`` words up, ``MIN_SAME`` percent of them equal. Null
and short texts have no passages. One word or phrase repeated many times in a row
has one place in the first document, so it makes no chain of its own. Rows that
share a doc_id count as one document; rows without one take no part.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidscope.llm.words import bitmap, in_bitmap, mix, shingles, text_parts, word_hashes
from bidscope.operators.joins import join_groups
from bidscope.session import RunTables

SEED = 6
WINDOW = 10
LONGER = (20, 41, 50)
MIN_WORDS = 50
MIN_SAME = 80
GAP_COST = 0.1
MAX_GAP = 30
MEET = 3
DROP = 20
MARGIN = WINDOW + SEED
_RADIX = np.uint64(0x9E3779B97F4A7C15)
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Columns beside those of the caller's documents.
_CUT_ID, _SPANS = "_cut_from_doc_id", "_spans_to_cut"
_CHAIN = "doc_id bigint, source_id bigint, x0 int, x1 int, y0 int, y1 int, x array<int>, y array<int>"
_PASSAGE = "doc_id bigint, start int, n_words int, source_id bigint, source_start int, source_words int, same int"


def seeds(words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(hash, text number, place)`` of the seeds of each text that has a whole window."""
    return _least(*shingles(words, offsets, SEED))


def _least(grams: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    if len(grams) < WINDOW:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    text = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    first = np.flatnonzero(text[: len(grams) - WINDOW + 1] == text[WINDOW - 1 :])
    best, at = grams[first], first
    for step in range(1, WINDOW):
        lower = grams[first + step] < best
        best, at = np.where(lower, grams[first + step], best), np.where(lower, first + step, at)
    at = np.unique(at)
    return grams[at], text[at], at - ends[text[at]]


def _hashed(part: pa.RecordBatch, code: np.ndarray, text: np.ndarray, place: np.ndarray, asked) -> pa.RecordBatch:
    """Hashes with their documents and places; with ``asked`` only those that its bitmap holds."""
    if asked is not None:
        kept = in_bitmap(asked.value, code)
        code, text, place = code[kept], text[kept], place[kept]
    columns = [pa.array(code.view(np.int64)), part.column("doc_id").take(pa.array(text)), pa.array(place.astype(np.int32))]
    return pa.RecordBatch.from_arrays(columns, names=["seed", "doc_id", "place"])


def _seeds(asked=None):
    """The seeds of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_parts(batches):
            yield _hashed(part, *seeds(*word_hashes(part.column("text"))), asked)

    return run


def _long_runs(words: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """As ``shingles``, but from hashes of halves, and without the texts of fewer than ``n`` words."""
    grams, k = words, 1
    while k < n:
        step = min(k, n - k)
        grams, k = mix(grams[: max(0, len(grams) - step)] * _RADIX + grams[step:]), k + step
    counts = np.maximum(0, np.diff(offsets) - n + 1)
    ends = np.concatenate([[0], np.cumsum(counts)])
    return grams[np.arange(ends[-1]) + np.repeat(offsets[:-1] - ends[:-1], counts)], ends


def _longer(repeated, asked=None):
    """Chosen runs of ``LONGER`` words that begin and end with repeated seeds; the low bits of a hash tell its length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_parts(batches):
            words, offsets = word_hashes(part.column("text"))
            code, text, place = seeds(words, offsets)
            again = in_bitmap(repeated.value, code)
            marks = np.zeros(len(words) + 1, np.int64)
            marks[offsets[text[again]] + place[again] + 1] = 1
            marks = np.cumsum(marks)
            for k, n in enumerate(LONGER):
                code, text, place = _least(*_long_runs(words, offsets, n))
                at = offsets[text] + place
                ends = at + n - SEED + 1
                held = (marks[at + WINDOW] > marks[at]) & (marks[ends] > marks[ends - WINDOW])
                code = (code[held] & ~np.uint64(3)) | np.uint64(k)
                yield _hashed(part, code, text[held], place[held], asked)

    return run


class Fenwick:
    """Largest value and its owner among the first places, updated place by place."""

    def __init__(self, n: int):
        self.best = [(0.0, -1)] * (n + 1)

    def put(self, place: int, value: float, owner: int) -> None:
        place += 1
        while place < len(self.best):
            if value > self.best[place][0]:
                self.best[place] = (value, owner)
            place += place & -place

    def before(self, place: int) -> tuple[float, int]:
        found = (0.0, -1)
        while place > 0:
            found = max(found, self.best[place])
            place -= place & -place
        return found


def chains(x: np.ndarray, y: np.ndarray) -> list[tuple[list[int], list[int]]]:
    """``(places x, places y)`` of the matches in the best chains; each match is in one at most.

    Neighbouring matches on one diagonal are a single run of the chain.
    """
    order = np.lexsort((x, y - x))
    x, y = x[order], y[order]
    cut = np.flatnonzero((np.diff(y - x) != 0) | (np.diff(x) > MAX_GAP)) + 1
    heads, tails = np.concatenate([[0], cut]), np.concatenate([cut, [len(x)]]) - 1
    runs = sorted(zip(x[heads].tolist(), x[tails].tolist(), y[heads].tolist(), y[tails].tolist(), heads.tolist(), tails.tolist(), strict=True))
    ranks = {v: i for i, v in enumerate(sorted({r[k] for r in runs for k in (2, 3)}))}
    tree, score, before = Fenwick(len(ranks)), [], []
    waiting = sorted(range(len(runs)), key=lambda i: runs[i][1], reverse=True)
    for i, (x0, x1, y0, *_) in enumerate(runs):
        while waiting and runs[waiting[-1]][1] < x0:
            j = waiting.pop()
            tree.put(ranks[runs[j][3]], score[j] + GAP_COST * (runs[j][1] + runs[j][3] + 2 * SEED), j)
        value, j = tree.before(ranks[y0])
        value -= GAP_COST * (x0 + y0)
        near = j >= 0 and value > 0 and x0 - runs[j][1] <= MAX_GAP and y0 - runs[j][3] <= MAX_GAP
        score.append(x1 - x0 + SEED + (value if near else 0.0))
        before.append(j if near else -1)
    found, used = [], set()
    for i in sorted(range(len(runs)), key=lambda i: -score[i]):
        path, at = [], i
        while at >= 0 and at not in used:
            used.add(at)
            path.append(runs[at])
            at = before[at]
        if path:
            at = np.concatenate([np.arange(r[4], r[5] + 1) for r in reversed(path)])
            found.append((x[at].tolist(), y[at].tolist()))
    return found


def _extend(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int, int]]:
    """``(place in a, place in b, words)`` of the equal runs in the best alignment that starts at both beginnings."""
    i = j = score = best = kept = 0
    runs = []
    while i < len(a) and j < len(b):
        n = min(len(a) - i, len(b) - j)
        differ = np.flatnonzero(a[i : i + n] != b[j : j + n])
        run = int(differ[0]) if len(differ) else n
        if run:
            runs.append((i, j, run))
        i, j, score = i + run, j + run, score + run
        if score >= best:
            best, kept = score, len(runs)
        x, y = a[i : i + MAX_GAP], b[j : j + MAX_GAP]
        if len(x) < MEET or len(y) < MEET:
            break
        equal = x[:, None] == y[None]
        meet = equal[: len(x) - MEET + 1, : len(y) - MEET + 1].copy()
        for k in range(1, MEET):
            meet &= equal[k : len(x) - MEET + 1 + k, k : len(y) - MEET + 1 + k]
        p, q = np.nonzero(meet)
        if not len(p):
            break
        nearest = int(np.argmin(np.maximum(p, q) * 100 + p + q))
        i, j, score = i + int(p[nearest]), j + int(q[nearest]), score - int(max(p[nearest], q[nearest]))
        if score < best - DROP:
            break
    return runs[:kept]


def _parts(runs: list[tuple[int, int, int]]) -> list[tuple[int, int, int, int, int]]:
    """``(from a, to a, from b, to b, equal words)`` of every part of an alignment that counts and lies in no larger one."""
    a, b, n = np.array(runs, np.int64).reshape(-1, 3).T
    sums, found, reached = np.concatenate([[0], np.cumsum(n)]), [], -1
    for s in range(len(n)):
        t = np.arange(max(s, reached + 1), len(n))
        own, other, same = a[t] + n[t] - a[s], b[t] + n[t] - b[s], sums[t + 1] - sums[s]
        good = np.flatnonzero((own >= MIN_WORDS) & (same * 100 >= MIN_SAME * np.maximum(own, other)))
        if len(good):
            k = good[-1]
            reached = int(t[k])
            found.append((int(a[s]), int(a[s] + own[k]), int(b[s]), int(b[s] + other[k]), int(same[k])))
    return found


def align(a: np.ndarray, b: np.ndarray, matches: list[tuple[int, int]]) -> list[tuple[int, int, int, int, int]]:
    """The parts that count in the alignments of two word lists through a chain of places where they are equal.

    The next alignment starts at the first match after the end of the one before.
    """
    found, end_a, end_b = [], 0, 0
    for x, y in matches:
        if x >= end_a and y >= end_b:
            left = [(x - i - n, y - j - n, n) for i, j, n in reversed(_extend(a[end_a:x][::-1], b[end_b:y][::-1]))]
            runs = left + [(x + i, y + j, n) for i, j, n in _extend(a[x:], b[y:])]
            if runs:
                found += _parts(runs)
                end_a, end_b = runs[-1][0] + runs[-1][2], runs[-1][1] + runs[-1][2]
    return found


def _documents(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Whole groups of rows that are equal in ``keys``, from rows sorted by them."""
    held = []
    for batch in batches:
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        cuts = np.flatnonzero(np.any([np.diff(c) != 0 for c in columns], axis=0)) + 1 if batch.num_rows > 1 else []
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            part = batch.slice(a, b - a)
            if held and part.num_rows and any(held[-1].column(k)[0] != part.column(k)[0] for k in keys):
                yield pa.Table.from_batches(held)
                held = []
            held += [part] if part.num_rows else []
    if held:
        yield pa.Table.from_batches(held)


def _places(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The equal places of two documents, each once; a longer run stands for its beginning, middle and end."""
    x, y, kind = (group.column(c).to_numpy() for c in ("place", "source_place", "kind"))
    shifts = [np.zeros(1, np.int64), *(np.array([0, (n - SEED) // 2, n - SEED]) for n in LONGER)]
    parts = [np.column_stack([(v[kind == k, None] + shift).ravel() for v in (x, y)]) for k, shift in enumerate(shifts)]
    return tuple(np.unique(np.concatenate(parts), axis=0).T)


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out = []
    for group in _documents(batches, ["doc_id", "source_id"]):
        ids = group.column("doc_id")[0].as_py(), group.column("source_id")[0].as_py()
        for x, y in chains(*_places(group)):
            if x[-1] - x[0] + SEED + 2 * MARGIN >= MIN_WORDS:
                out.append((*ids, x[0], x[-1] + SEED, y[0], y[-1] + SEED, x, y))
        if len(out) > 10_000:
            yield _rows(out)
            out = []
    yield _rows(out)


def _rows(out: list[tuple]) -> pa.RecordBatch:
    names, kinds = ("doc_id", "source_id", "x0", "x1", "y0", "y1", "x", "y"), [pa.int64()] * 2 + [pa.int32()] * 4 + [pa.list_(pa.int32())] * 2
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], k) for i, k in enumerate(kinds)], names=list(names))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_parts(batches):
        words, offsets = word_hashes(part.column("text"))
        words = words.astype(np.uint32)
        out = [[], [], [], []]
        for row, (doc_id, spans) in enumerate(zip(part.column("doc_id").to_pylist(), part.column("spans").to_pylist(), strict=True)):
            own = words[offsets[row] : offsets[row + 1]]
            for span in spans:
                a, b = span["a"], span["b"]
                for column, value in zip(out, (doc_id, a, b, own[max(0, a - MARGIN - MIN_WORDS) : b + MARGIN + MIN_WORDS].tobytes()), strict=True):
                    column.append(value)
        kinds = [pa.int64(), pa.int32(), pa.int32(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(out, kinds, strict=True)], names=["id", "a", "b", "words"])


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = [[] for _ in range(7)]
        for r in batch.to_pylist():
            a, b = np.frombuffer(r["words"], np.uint32), np.frombuffer(r["source_words"], np.uint32)
            low_a, low_b = max(0, r["x0"] - MARGIN - MIN_WORDS), max(0, r["y0"] - MARGIN - MIN_WORDS)
            for a0, a1, b0, b1, same in align(a, b, [(x - low_a, y - low_b) for x, y in zip(r["x"], r["y"], strict=True)]):
                for column, value in zip(out, (r["doc_id"], low_a + a0, a1 - a0, r["source_id"], low_b + b0, b1 - b0, same), strict=True):
                    column.append(value)
        kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.int32()]
        names = ["doc_id", "start", "n_words", "source_id", "source_start", "source_words", "same"]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(out, kinds, strict=True)], names=names)


def _matches(texts: DataFrame, runs, tables: RunTables, name: str) -> tuple[np.ndarray | None, DataFrame]:
    """``(bitmap of repeated runs, places that later documents share with the first one that holds a run)``.

    Most runs occur once. They are read again rather than kept, and only those that may
    repeat are sent to their first documents.
    """
    kind = "seed bigint, doc_id bigint, place int"
    found = texts.mapInArrow(runs(), kind)
    first = found.groupBy("seed").agg(F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last_id")).where("source_id < last_id")
    first = tables.write(first.select("seed", "source_id"), f"{name}_first")
    repeated = bitmap(first.select(F.col("seed").alias("key")))
    again = texts.mapInArrow(runs(texts.sparkSession.sparkContext.broadcast(repeated)), kind) if repeated is not None else found.limit(0)
    shared = tables.write(join_groups(again, first, ["seed"]), f"{name}_shared")
    tables.drop(f"{name}_first")
    source = shared.where("doc_id = source_id").groupBy("seed").agg(F.min("place").alias("source_place"))
    matches = join_groups(shared.where("doc_id > source_id"), source, ["seed"])
    return repeated, matches.select("seed", "doc_id", "source_id", "place", "source_place")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """One row per passage of ``docs(doc_id, text)`` that an earlier document holds too.

    Columns: doc_id, start and n_words (in words), source_id, source_start and
    source_words (where the earlier document has it), same (equal words).
    """
    tables = RunTables(docs.sparkSession, "passages")
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = texts.where("doc_id is not null and text is not null")
    repeated, matches = _matches(texts, _seeds, tables, "seeds")
    matches = matches.withColumn("kind", F.lit(0))
    if repeated is not None:
        bits = docs.sparkSession.sparkContext.broadcast(repeated)
        _, longer = _matches(texts, lambda asked=None: _longer(bits, asked), tables, "longer")
        matches = matches.union(longer.withColumn("kind", F.col("seed").bitwiseAND(F.lit(3)).cast("int") + 1))
    dealt = matches.drop("seed").repartition("doc_id", "source_id").sortWithinPartitions("doc_id", "source_id")
    chained = tables.write(dealt.mapInArrow(_chain, _CHAIN), "chained")
    tables.drop("seeds_shared", *(["longer_shared"] if repeated is not None else []))
    spans = chained.select(F.col("doc_id").alias("id"), F.col("x0").alias("a"), F.col("x1").alias("b")).union(chained.select("source_id", "y0", "y1"))
    asked = spans.distinct().groupBy("id").agg(F.collect_list(F.struct("a", "b")).alias("spans"))
    one = texts.join(asked, texts["doc_id"] == asked["id"]).select("doc_id", "text", "spans")
    words = tables.write(one.mapInArrow(_slices, "id bigint, a int, b int, words binary").dropDuplicates(["id", "a", "b"]), "words")
    own = words.toDF("doc_id", "x0", "x1", "words")
    other = words.toDF("source_id", "y0", "y1", "source_words")
    pairs = chained.join(own, ["doc_id", "x0", "x1"]).join(other, ["source_id", "y0", "y1"])
    aligned = pairs.select("doc_id", "source_id", "x0", "y0", "x", "y", "words", "source_words").mapInArrow(_align, _PASSAGE)
    return aligned.distinct()


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, left = [], []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column(_SPANS).to_pylist(), strict=True):
            if text and spans:
                words, kept, at = [m.span() for m in _WORD.finditer(text)], [], 0
                for start, n in sorted((s["start"], s["n_words"]) for s in spans):
                    if start < len(words) and words[min(start + n, len(words)) - 1][1] > at:
                        kept.append(text[at : max(at, words[start][0])])
                        at = words[min(start + n, len(words)) - 1][1]
                text = "".join([*kept, text[at:]]).strip()
            texts.append(text)
            left.append(text != "" or not spans)
        place = batch.schema.get_field_index("text")
        yield batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type)).drop_columns([_SPANS]).filter(pa.array(left, pa.bool_()))


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with every repeated passage cut out of the later documents.

    A document of nothing but repeated passages goes; other texts stay as they are.
    """
    spans = passages.groupBy(F.col("doc_id").alias(_CUT_ID)).agg(F.collect_set(F.struct("start", "n_words")).alias(_SPANS))
    joined = docs.join(spans, docs["doc_id"] == spans[_CUT_ID], "left").drop(spans[_CUT_ID])
    return joined.mapInArrow(_cut, docs.schema)

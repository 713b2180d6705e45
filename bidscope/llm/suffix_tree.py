"""Language-model scores from a probabilistic suffix tree over words.

A text is its words (A-Z lower-cased) and one closing end symbol. The root of
the tree is the smoothed unigram distribution: ``(c + 0.5) / (N + 0.5 (V + 1))``
for a word seen ``c`` times among ``N`` training symbols of ``V`` kinds. Deeper
states are contexts of one or more preceding words. The tree grows one word at a
time, for as long as that adds states: a context becomes a state when its
next-word distribution diverges enough from that of the next shorter context,
which is a state itself. Runs of words count from ``MIN_COUNT`` occurrences up,
whatever the size of the corpus. A state whose next words are nearly certain
isn't grown further, because no longer context could diverge enough from it.

A state gives the share ``(c - DISCOUNT) / c(context)`` to each of its runs and
leaves the rest to the next shorter context, scaled so that everything sums to
one. Every symbol is scored in the longest suffix that is a state.

That score is a sum of weights of the runs of words that end at the symbol, so the
whole tree is one written table of weights: one row for a run that a state gives a
share to, one for a run that is a state itself, with the same count in both. The
``SENT`` most frequent ones at most go to every task, which also keeps hot keys out
of the shuffle; the others are joined to the texts by key. Runs are many and short,
so they are shuffled and kept in packed blocks, see ``blocks``. Bitmaps of fixed size spare most runs
without a weight the way through the shuffle. They only ever let too much through.

Null texts count as empty ones, which hold just the end symbol. Repeated rows are
scored each on its own and count each time in training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidscope.llm.blocks import (
    BLOCKS,
    BUCKET_BITS,
    FLUSH,
    Rows,
    block_bitmap,
    changed,
    gathered,
    heads,
    joined,
    ordered,
    pack,
    per_bucket,
    rows,
    unpack,
)
from bidscope.llm.words import in_bitmap, mix, text_parts, word_hashes
from bidscope.session import RunTables

MIN_COUNT = 2
DISCOUNT = 0.75
DIVERGENCE = 10.0
SENT = 1 << 21
END = np.uint64(0x0DD00E4D0DD00E4D)
WORD, WEIGHT, GROWS, GROWING_STATE = 1, 2, 3, 4
_RADIX = np.uint64(0xD6E8FEB86659FD93)


@dataclass
class Weights:
    """Weights by position in ``keys`` (mixed and sorted); ``base`` is 0 for all but single words."""

    keys: np.ndarray
    base: np.ndarray
    score: np.ndarray
    shift: np.uint64
    first: np.ndarray

    @staticmethod
    def of(keys: np.ndarray, base: np.ndarray, score: np.ndarray) -> Weights:
        """From sorted, distinct keys."""
        bits = max(4, (2 * len(keys)).bit_length())
        shift = np.uint64(64 - bits)
        filled = np.bincount((keys >> shift).astype(np.int64), minlength=1 << bits)
        return Weights(keys, base, score, shift, np.concatenate([[0], np.cumsum(filled)]).astype(np.int32))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Position of each key, -1 where there is none."""
        out = np.full(len(keys), -1, np.int64)
        slot = (keys >> self.shift).astype(np.int64)
        at, end = self.first[slot], self.first[slot + 1]
        left = np.flatnonzero(at < end)
        step = 0
        while len(left):
            here = at[left] + step
            hit = self.keys[here] == keys[left]
            out[left[hit]] = here[hit]
            step += 1
            left = left[~hit & (here + 1 < end[left])]
        return out


def _before(keys: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The key at the place before each, 0 at the start of a text."""
    out = np.empty_like(keys)
    out[1:] = keys[:-1]
    out[offsets[:-1]] = 0
    return out


def _joined(context: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Keys of runs from those of all words but the last and all but the first; 0 where a text has no such run."""
    return np.where(context == 0, np.uint64(0), mix(context * _RADIX + shorter))


def _symbols(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    words, offsets = word_hashes(part.column("text"))
    return np.insert(words, offsets[1:], END), offsets + np.arange(len(offsets))


def _count(length: int, maps=None):
    """Counts the runs that are one word longer than ``length``, and their contexts with 0 for ``shorter``.

    Rows are (context, shorter, count), dealt by the run. ``maps`` holds the repeated
    pairs of words, and the contexts that are to grow with their runs; a context counts
    only where its first pair is a repeated one and the rest of it grows. Without
    ``maps`` all runs count. Contexts of one or two words were counted as runs before,
    so they aren't counted again.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[Rows]:
        for part in text_parts(batches):
            keys, offsets = _symbols(part)
            if length == 0:
                yield keys, keys, np.zeros_like(keys)
                continue
            for k in range(1, length):
                rest, keys = keys, _joined(_before(keys, offsets), keys)
                first = keys if k == 1 else first
            context = _before(keys, offsets)
            runs = np.flatnonzero(context)
            if maps is not None:
                pairs, growing = maps.value
                runs = runs[in_bitmap(growing, rest[runs - 1])]
                runs = runs[in_bitmap(pairs, first[runs - length + 1])]
                if length > 2:
                    yield context[runs], context[runs], np.zeros(len(runs), np.uint64)
                runs = runs[in_bitmap(growing, keys[runs])]
            yield _joined(context[runs], keys[runs]), context[runs], keys[runs]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, context, shorter in gathered(found(batches)):
            order, by = ordered(keys)
            first = heads(by)
            at = order[first]
            yield pack(rows(context[at], shorter[at], np.diff(first, append=len(by))), by[first])

    return run


def _run_keys(context: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    return np.where(shorter == 0, context, _joined(context, shorter))


def _summed(least: int):
    """One row for each run that occurs ``least`` times or more."""

    def work(context: np.ndarray, shorter: np.ndarray, n: np.ndarray, _: np.ndarray) -> Rows:
        order, by = ordered(_run_keys(context, shorter))
        first = heads(by)
        n = np.add.reduceat(n[order], first) if len(first) else n
        at = order[first][n >= least]
        return rows(context[at], shorter[at], n[n >= least])

    return work


def _with_fallback(key: np.ndarray, context: np.ndarray, n: np.ndarray, log_p: np.ndarray) -> Rows:
    """Counted runs, which come by what is left without their first word, with its probability as their value.

    The probabilities come as rows without a context. Runs without one are dropped.
    """
    above = np.flatnonzero(context == 0)
    order, known = ordered(key[above])
    runs = np.flatnonzero(context)
    at = np.searchsorted(known, key[runs])
    hit = known[np.minimum(at, len(known) - 1)] == key[runs] if len(known) else np.zeros(len(runs), bool)
    runs, at = runs[hit], at[hit]
    return rows(context[runs], key[runs], n[runs], log_p[above][order][at])


def _states(context: np.ndarray, shorter: np.ndarray, n: np.ndarray, fallback: np.ndarray) -> Rows:
    """States among contexts, from their runs and, as rows without ``shorter``, how often the contexts occur.

    ``other`` tells the rows apart: the weights of states and of their runs, the
    probabilities of runs that are to grow, and the states that are.
    """
    totals = np.flatnonzero(shorter == 0)
    order, known = ordered(context[totals])
    totals = n[totals][order]
    runs = np.flatnonzero(np.isin(context, known) & (shorter != 0))
    order, by = ordered(context[runs])
    runs, first = runs[order], heads(by)
    if not len(runs):
        return rows(by)
    shorter, n, fallback = shorter[runs], n[runs], fallback[runs]
    total = totals[np.searchsorted(known, by[first])]
    sizes = np.diff(first, append=len(by))
    share, held = (n - DISCOUNT) / np.repeat(total, sizes), 10.0**fallback
    kept, below, gain, left = (np.add.reduceat(v, first) for v in (share, held, n * np.log(share / held), -n * np.log(share)))
    state = (gain >= DIVERGENCE) & (kept < 1) & (below < 1)
    grows = state & (left >= DIVERGENCE)
    rest = np.log10((1 - kept[state]) / (1 - below[state]))
    own, more = np.repeat(state, sizes), np.repeat(grows, sizes)
    keys, log_p = _joined(by, shorter), np.log10(share)
    return joined(
        [
            rows(by[first][state], WEIGHT, total[state], rest),
            rows(keys[own], WEIGHT, n[own], (log_p - fallback)[own] - np.repeat(rest, sizes[state])),
            rows(keys[more], GROWS, n[more], log_p[more]),
            rows(by[first][grows], GROWING_STATE),
        ]
    )


def _only(*kinds: int):
    """Rows of some kinds, with 0 for the kind."""

    def change(key: np.ndarray, kind: np.ndarray, n: np.ndarray, value: np.ndarray) -> Rows:
        at = np.isin(kind, kinds)
        return rows(key[at], 0, n[at], value[at])

    return change


def _flat(change, columns: str):
    """Blocks as rows of a DataFrame, with the arrays that ``change`` makes of them as columns."""
    names = [column.split()[0] for column in columns.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in change(*unpack(batch))], names=names)

    return lambda blocks: blocks.mapInArrow(run, columns)


_SCORES = "row bigint, doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double"
_ASKED = f"{BLOCKS}, {_SCORES}"


def _table(columns: dict, schema: str) -> pa.RecordBatch:
    """A batch with these columns of the schema and nulls for the others."""
    kinds = {"int": pa.int32(), "bigint": pa.int64(), "double": pa.float64(), "boolean": pa.bool_(), "binary": pa.binary()}
    fields = [column.split() for column in schema.split(", ")]
    size = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[name], kinds[kind]) if name in columns else pa.nulls(size, kinds[kind]) for name, kind in fields],
        names=[name for name, _ in fields],
    )


def _score(model):
    """Sums the weights of the runs that end at each symbol, shortest first.

    A run has a weight only if the run without its first word has one too, so the
    search at a symbol ends with the first run that has none. Each text gives a row
    with the sums of the weights at hand; the other runs go out in blocks, as (run, row).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        sent, others, length, unseen = model.value
        sent = Weights.of(*sent)
        held, size = [], 0
        for part in text_parts(batches):
            keys, offsets = _symbols(part)
            texts = len(offsets) - 1
            text = np.repeat(np.arange(texts), np.diff(offsets))
            known, base, score = np.zeros(texts), unseen * np.diff(offsets), unseen * np.diff(offsets)
            live = np.arange(len(keys))
            for _ in range(length):
                at = sent.find(keys[live])
                hit, missed = live[at >= 0], live[at < 0]
                at = at[at >= 0]
                known += np.bincount(text[hit], sent.base[at] > 0, texts)
                base += np.bincount(text[hit], sent.base[at], texts)
                score += np.bincount(text[hit], sent.score[at], texts)
                more = missed[:0] if others is None else missed[in_bitmap(others, keys[missed])]
                held.append(rows(keys[more], text[more] + row))
                size += len(more)
                keys = _joined(_before(keys, offsets), keys)
                live = np.concatenate([hit, more])
                live = live[keys[live] != 0]
            sums = {"n_tokens": np.diff(offsets), "n_known": known.astype(np.int64), "base_score": base, "score": score}
            numbers = np.arange(row, row + texts)
            ids = {"bucket": numbers % (1 << BUCKET_BITS), "row": numbers, "doc_id": part.column("doc_id"), "held_out": part.column("held_out")}
            yield _table(ids | sums, _ASKED)
            row += texts
            if size > FLUSH:
                yield _asked(held)
                held, size = [], 0
        if size:
            yield _asked(held)

    return run


def _asked(held: list[Rows]) -> pa.RecordBatch:
    found = joined(held)
    order, by = ordered(found[0])
    blocks = pack(tuple(c[order] for c in found), by)
    return _table(dict(zip(blocks.schema.names, blocks.columns, strict=True)), _ASKED)


def _answer(group: pa.Table) -> pa.Table:
    """The weights of the runs that were asked for, as blocks of (row, bits of the base weight, whether it is a known word, weight).

    Rows of texts pass. Runs that were asked for have no count, and weights have one.
    """
    key, other, n, value = unpack(group)
    weights, asked = np.flatnonzero(n), np.flatnonzero(n == 0)
    order, by = ordered(key[weights])
    first = heads(by)
    texts = group.filter(pc.is_valid(group.column("row")))
    if not len(first) or not len(asked):
        return texts
    weights, by = weights[order], by[first]
    word = other[weights] == WORD
    word, base, value = (np.add.reduceat(v, first) for v in (word.astype(np.int64), np.where(word, value[weights], 0.0), value[weights]))
    at = np.searchsorted(by, key[asked])
    hit = by[np.minimum(at, len(by) - 1)] == key[asked]
    at = at[hit]
    blocks = pack(rows(other[asked][hit], base[at].view(np.uint64), word[at], value[at]))
    return pa.concat_tables([texts, pa.Table.from_batches([_table(dict(zip(blocks.schema.names, blocks.columns, strict=True)), _ASKED)])])


def _by_row(row: np.ndarray, base: np.ndarray, word: np.ndarray, value: np.ndarray) -> Rows:
    order, by = ordered(row)
    first = heads(by)
    base, word, value = (np.add.reduceat(v[order], first) for v in (base.view(np.float64), word, value))
    return by[first], base.view(np.uint64), word, value


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of texts as they are, and the sums of answered weights by row."""

    def answers() -> Iterator[Rows]:
        for batch in batches:
            texts.append(batch.filter(pc.is_valid(batch.column("row"))).select(names))
            yield unpack(batch)

    def summed(sums: Rows) -> pa.RecordBatch:
        row, base, word, value = sums
        return _table({"row": row.view(np.int64), "n_known": word, "base_score": base.view(np.float64), "score": value}, _SCORES)

    texts, names, sums = [], [column.split()[0] for column in _SCORES.split(", ")], None
    for part in gathered(answers()):
        yield from texts
        texts.clear()
        part = _by_row(*part)
        sums = part if sums is None else _by_row(*joined([sums, part]))
        if len(sums[0]) > 2 * FLUSH:
            yield summed(sums)
            sums = None
    yield from texts
    if sums is not None:
        yield summed(sums)


def _least_sent(weights: DataFrame) -> int:
    """The count from which on weights are sent to tasks: a power of two that ``SENT`` of them reach at most."""

    def sizes(key: np.ndarray, other: np.ndarray, n: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        count = np.bincount(np.frexp(n)[1] - 1)
        return np.arange(len(count)), count

    counts = _flat(sizes, "size bigint, n bigint")(weights).groupBy("size").agg(F.sum("n")).orderBy(F.desc("size")).collect()
    least, sent = 1 << 62, 0
    for size, n in counts:
        sent += n
        if sent > SENT:
            break
        least = 1 << size
    return least


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Scores of all rows of ``docs(doc_id, text)`` by a model of those where ``held_out`` is not true.

    Columns: doc_id, held_out, n_tokens, n_known (seen in training), train_tokens,
    base_score (log10 probability by the unigram root alone), score (by the tree).
    """
    spark = docs.sparkSession
    tables = RunTables(spark, "suffix_tree")
    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
    )
    training = texts.where(~F.col("held_out")).select("text")

    def counted(length: int, maps=None) -> DataFrame:
        runs = per_bucket(training.mapInArrow(_count(length, maps), BLOCKS), _summed(MIN_COUNT if length else 1))
        return tables.write(runs, f"counted_{length}")

    words = counted(0)
    sizes = _flat(lambda key, other, n, value: ([n.sum()], [len(n)]), "n bigint, kinds bigint")(words)
    total, kinds = sizes.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("kinds"), F.lit(0))).first()
    norm = total + 0.5 * (kinds + 1)
    above = changed(words, lambda key, other, n, value: rows(key, 0, 0, np.log10((n + 0.5) / norm)))
    totals = changed(words, rows)
    weights = changed(words, lambda key, other, n, value: rows(key, WORD, n, np.log10((n + 0.5) / 0.5)))
    length, maps, pairs = 1, None, None
    while True:
        runs = counted(length, maps)
        if maps is not None:
            maps.destroy()
        if length > 2:
            totals = changed(runs, lambda context, shorter, n, _: rows(context[shorter == 0], 0, n[shorter == 0]))
        by_rest = changed(runs, lambda context, shorter, n, _: rows(shorter[shorter != 0], context[shorter != 0], n[shorter != 0]))
        # Written in between, so that a task needs no second Python worker for the next step.
        by_context = changed(tables.write(per_bucket(by_rest.union(above), _with_fallback), "with_fallback"), rows)
        grown = tables.write(per_bucket(by_context.union(totals), _states), f"grown_{length}")
        tables.drop("with_fallback")
        weights = weights.union(changed(grown, lambda key, kind, n, value: rows(*(c[kind == WEIGHT] for c in (key, kind, n, value)))))
        growing = block_bitmap(grown, _only(GROWS, GROWING_STATE), tables)
        if growing is None:
            break
        above = changed(grown, _only(GROWS))
        if length == 1:
            totals = changed(runs, lambda context, shorter, n, _: rows(_run_keys(context, shorter), 0, n))
            pairs = block_bitmap(runs, lambda context, shorter, n, _: rows(_run_keys(context, shorter)), tables)
        length += 1
        maps = spark.sparkContext.broadcast((pairs, growing))
    weights = tables.write(weights, "weights")
    tables.drop(*(f"counted_{k}" for k in range(length + 1)), *(f"grown_{k}" for k in range(1, length + 1)))
    least = _least_sent(weights)

    def frequent(key: np.ndarray, kind: np.ndarray, n: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, ...]:
        at = n >= least
        return key[at].view(np.int64), np.where(kind == WORD, value, 0.0)[at], value[at]

    def rare(key: np.ndarray, kind: np.ndarray, n: np.ndarray, value: np.ndarray) -> Rows:
        return rows(*(c[n < least] for c in (key, kind, n, value)))

    sent = _flat(frequent, "key bigint, base double, score double")(weights).toArrow()
    order, keys = ordered(sent.column("key").to_numpy().view(np.uint64))
    first = heads(keys)
    sums = [np.add.reduceat(sent.column(c).to_numpy()[order], first) if len(first) else np.zeros(0) for c in ("base", "score")]
    model = spark.sparkContext.broadcast(((keys[first], *sums), block_bitmap(weights, rare, tables), length + 1, float(np.log10(0.5 / norm))))
    asked = texts.mapInArrow(_score(model), _ASKED).unionByName(changed(weights, rare), allowMissingColumns=True)
    parts = asked.groupBy("bucket").applyInArrow(_answer, _ASKED).mapInArrow(_add_up, _SCORES)
    scores = parts.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"),
        F.max("held_out").alias("held_out"),
        F.sum("n_tokens").alias("n_tokens"),
        F.sum("n_known").alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        F.sum("base_score").alias("base_score"),
        F.sum("score").alias("score"),
    )
    scores = tables.write(scores.drop("row"), "scores")
    model.destroy()
    tables.drop("weights")
    return scores

"""Toxicity scores from a support vector machine on a gapped subsequence kernel.

Two words are alike when they share many subsequences of three bytes. A byte
skipped inside a subsequence halves its weight, and up to two may be skipped, so
an insult still matches with characters put between its letters (``id.iot``) or
with an ending of any kind. Word boundaries count as bytes.

Labels belong to whole texts, while an insult is a word or two of one sentence.
So the words that occur in clearly more toxic texts than their share are the
positive examples, and other words of texts that are not toxic the negative ones;
a second round adds the negatives that the first machine finds hardest. The
machine works on landmark words (Nyström features) with a squared hinge loss.

A kernel machine is a weighted sum over landmarks, and each landmark a weighted
sum over its subsequences. Both collapse into one weight per subsequence: a
fixed table of ``2**TABLE_BITS`` numbers, which is all that tasks receive.
Every word of every text is scored. The strongest word and the number of words
above a few levels are turned into a probability by a logistic model, fitted on
training texts that the machine has not seen.

Null and empty texts score as a text without evidence. Without labels of both
kinds there is nothing to learn, and all texts score 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidscope.llm.words import multipliers, text_parts
from bidscope.session import materialize, run_dir

TABLE_BITS = 18
PATTERNS = [(1, 2, 1.0), (1, 3, 0.5), (2, 3, 0.5), (1, 4, 0.25), (2, 4, 0.25), (3, 4, 0.25)]
MAX_TEXTS = 1500
LANDMARKS = 512
ROUNDS = 2
NEGATIVES = 8000
CLEAN_WORDS = 500_000
EVIDENCE = 2.5
COST = 2000.0
PRIOR = 0.1
RIDGE = 1.0
LEVELS = tuple(np.arange(0.0, 1.0, 0.1))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOWER[9:14] = 32
_CODES = (multipliers(768, seed=17) >> np.uint64(32)).astype(np.uint32).reshape(3, 256)


@dataclass
class Words:
    """Padded, lower-cased bytes of texts, and the words in them."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of(texts: pa.Array) -> Words:
        space, none = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
        padded = pc.binary_join_element_wise(space, pc.fill_null(texts, "").cast(pa.large_string()), space, none)
        _, ends, data = padded.buffers()
        bounds = np.frombuffer(ends, np.int64)[padded.offset : padded.offset + len(padded) + 1]
        data = _LOWER[np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]]
        space = data == 32
        starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
        stops = np.flatnonzero(~space[:-1] & space[1:]) + 1
        return Words(data, starts, stops - starts, np.searchsorted(starts, bounds - bounds[0]))

    def subsequences(self) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Per pattern: the table slot of the subsequence at each place, whether it lies in one word, and its weight."""
        codes = [c[self.data] for c in _CODES]
        inner = self.data != 32
        for second, third, weight in PATTERNS:
            n = max(0, len(self.data) - third)
            slot = (codes[0][:n] + codes[1][second : second + n] + codes[2][third : third + n]) >> np.uint32(32 - TABLE_BITS)
            inside = inner[1 : 1 + n].copy()
            for k in range(2, third):
                inside &= inner[k : k + n]
            yield slot, inside, weight

    def norms(self) -> np.ndarray:
        """Length of each word's vector of subsequences, each counted once."""
        return np.sqrt(np.maximum(sum(w * w * np.maximum(0, self.lengths + 2 - third) for _, third, w in PATTERNS), 1e-9))

    def score(self, table: np.ndarray) -> np.ndarray:
        """Sum of the table over each word's subsequences, divided by its norm."""
        if not len(self.starts):
            return np.zeros(0, np.float32)
        total = np.zeros(len(self.data), np.float32)
        for slot, inside, weight in self.subsequences():
            total[: len(slot)] += np.float32(weight) * table[slot] * inside
        return np.add.reduceat(total, self.starts - 1) / self.norms()

    def matrix(self, rows: np.ndarray, index: np.ndarray) -> np.ndarray:
        """As ``score`` for many tables at once: ``rows[index[slot]]`` holds a slot's weights."""
        total = np.zeros((len(self.data), rows.shape[1]), np.float32)
        for slot, inside, weight in self.subsequences():
            total[: len(slot)] += np.float32(weight) * rows[np.where(inside, index[slot], 0)]
        return np.add.reduceat(total, self.starts - 1, axis=0) / self.norms()[:, None].astype(np.float32)

    def evidence(self, scores: np.ndarray) -> np.ndarray:
        """Per text: its strongest word's score, and the logarithm of how many words reach each level."""
        out = np.zeros((len(self.offsets) - 1, 1 + len(LEVELS)))
        full = np.flatnonzero(np.diff(self.offsets))
        if len(full):
            heads = self.offsets[:-1][full]
            out[full, 0] = np.maximum.reduceat(scores, heads)
            for k, level in enumerate(LEVELS, 1):
                out[full, k] = np.log1p(np.add.reduceat((scores >= level).astype(np.int64), heads))
        return out


class _Landmarks:
    """Nyström features: kernel values against landmark words, whitened."""

    def __init__(self, words: list[bytes]):
        own = Words.of(_arrow(words))
        table = {}
        word = np.repeat(np.arange(len(own.starts)), np.diff(np.append(own.starts - 1, len(own.data))))
        for slot, inside, weight in own.subsequences():
            for s, w in zip(slot[inside].tolist(), word[: len(slot)][inside].tolist(), strict=True):
                table[s, w] = table.get((s, w), 0.0) + weight
        slots = sorted({s for s, _ in table})
        self.index = np.zeros(1 << TABLE_BITS, np.int32)
        self.index[slots] = np.arange(1, len(slots) + 1)
        self.rows = np.zeros((len(slots) + 1, len(own.starts)), np.float32)
        norms = own.norms()
        for (s, w), weight in table.items():
            self.rows[self.index[s], w] = weight / norms[w]
        values, vectors = np.linalg.eigh(own.matrix(self.rows, self.index).astype(np.float64))
        good = values > 1e-3
        self.white = vectors[:, good] / np.sqrt(values[good])

    def features(self, words: list[bytes]) -> np.ndarray:
        parts = [words[i : i + 500] for i in range(0, len(words), 500)]
        kernel = [Words.of(_arrow(p)).matrix(self.rows, self.index) for p in parts]
        return np.concatenate(kernel) @ self.white

    def table(self, weights: np.ndarray) -> np.ndarray:
        return (self.rows @ (self.white @ weights))[self.index].astype(np.float32)


def _machine(x: np.ndarray, y: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Weights and bias (last) of a linear machine with squared hinge loss, by Newton steps."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w, ridge = np.zeros(x.shape[1]), RIDGE * np.eye(x.shape[1])
    for _ in range(30):
        active = y * (x @ w) < 1
        part = x[active] * cost[active, None]
        new = np.linalg.solve(part.T @ x[active] + ridge, part.T @ y[active])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def _probability(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -30, 30)))


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights and offset (last) that turn evidence into the probability of label 1."""
    x, w = np.column_stack([x, np.ones(len(x))]), np.zeros(x.shape[1] + 1)
    for _ in range(50):
        p = _probability(x[:, :-1], w)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + PRIOR * np.eye(len(w))
        w += np.clip(np.linalg.solve(hessian, x.T @ (y - p) - PRIOR * w), -3, 3)
    return w


def _arrow(words: list[bytes]) -> pa.Array:
    return pa.array([w.decode("utf-8", "replace") for w in words], pa.large_string())


def _score_words(words: list[bytes], table: np.ndarray) -> np.ndarray:
    return np.concatenate([Words.of(_arrow(words[i : i + 20_000])).score(table) for i in range(0, max(1, len(words)), 20_000)])


def _machine_table(positive: list[bytes], surplus: np.ndarray, clean: list[bytes]) -> tuple[np.ndarray, float]:
    """``(weight per subsequence, bias)`` of a machine that tells the positive words from the clean ones."""
    negative = clean[:NEGATIVES]
    for _ in range(ROUNDS):
        marks = _Landmarks([*positive[: LANDMARKS // 2], *negative[: LANDMARKS // 2]])
        weight = surplus**2
        cost = COST * np.concatenate([weight / weight.sum(), np.full(len(negative), 1 / max(1, len(negative)))])
        y = np.repeat([1.0, -1.0], [len(positive), len(negative)])
        machine = _machine(marks.features([*positive, *negative]), y, cost)
        table = marks.table(machine[:-1])
        value = _score_words(clean, table)
        negative = list(dict.fromkeys([*(clean[i] for i in np.argsort(value)[::-1][: NEGATIVES // 4]), *clean]))[:NEGATIVES]
    return table, machine[-1]


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_parts(batches):
        for text, toxic in zip(part.column("text").to_pylist(), part.column("toxic").to_pylist(), strict=True):
            words = list(set(text.encode("utf-8", "replace").lower().split()))
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array([toxic] * len(words), pa.int32())], names=["word", "toxic"])


def _evidence(machine):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, bias = machine.value
        for part in text_parts(batches):
            words = Words.of(part.column("text"))
            rows = words.evidence(words.score(table) + np.float32(bias))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("toxic"), pa.array(rows.tolist())], names=["doc_id", "toxic", "evidence"])

    return run


def _train(sample: DataFrame, path: str) -> tuple[np.ndarray, float, np.ndarray] | None:
    """``(weight per subsequence, bias, weights of the evidence)``, or None without texts of both labels.

    Half of the texts give the words, the others the evidence. Both are read in tasks
    and as a whole; words and a few numbers per text are all that the driver gets.
    """
    half = F.xxhash64("doc_id").bitwiseAND(F.lit(1)) == 0
    sizes = {r.half: (r.toxic, r.n) for r in sample.groupBy(half.alias("half")).agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).collect()}
    if len(sizes) < 2 or any(toxic in (0, n) for toxic, n in sizes.values()):
        return None
    expected = F.col("n") * (sizes[True][0] / sizes[True][1])
    counts = sample.where(half).select("text", "toxic").mapInArrow(_distinct_words, "word binary, toxic int")
    counts = counts.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
    counts = materialize(counts.withColumn("surplus", (F.col("toxic") - expected) / F.sqrt(expected + 0.5)), f"{path}/words")
    positive = counts.where(F.col("surplus") >= EVIDENCE).orderBy(F.desc("surplus"), "word").limit(NEGATIVES).toArrow()
    if not positive.num_rows:
        return None
    clean = counts.where((F.col("surplus") < EVIDENCE) & (F.col("toxic") < F.col("n"))).orderBy(F.crc32("word"), "word").limit(CLEAN_WORDS).toArrow()
    table, bias = _machine_table(positive.column("word").to_pylist(), positive.column("surplus").to_numpy(), clean.column("word").to_pylist())
    machine = sample.sparkSession.sparkContext.broadcast((table, bias))
    rows = sample.where(~half).select("doc_id", "text", "toxic").mapInArrow(_evidence(machine), "doc_id bigint, toxic int, evidence array<double>")
    rows = rows.orderBy(F.xxhash64("doc_id"), "toxic", "evidence").limit(2 * MAX_TEXTS).toArrow()
    return table, bias, _logistic(np.array(rows.column("evidence").to_pylist()), rows.column("toxic").to_numpy().astype(float))


def _probabilities(model, texts: pa.Array) -> np.ndarray:
    if model is None:
        return np.zeros(len(texts))
    table, bias, weights = model
    words = Words.of(texts)
    return _probability(words.evidence(words.score(table) + np.float32(bias)), weights)


def _score(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_parts(batches):
            score = pa.array(_probabilities(model.value, part.column("text")))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("held_out"), score], names=["doc_id", "held_out", "score"])

    return run


def _keep(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_parts(batches):
            yield part.filter(pa.array(_probabilities(model.value, part.column("text")) < 0.5))

    return run


def _held_out(buckets: int) -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % buckets == 0, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, buckets: int = 5):
    """A broadcast model, learnt from ``labels(doc_id, toxic)`` of documents with ``crc32(doc_id) % buckets != 0``.

    It sees ``MAX_TEXTS`` texts of each label at most, chosen by a hash of their
    id, and each of them whole.
    """
    known = labels.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
    known = known.where("doc_id is not null and toxic in (0, 1)").where(~_held_out(buckets)).distinct()
    chosen = [known.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_TEXTS) for k in (0, 1)]
    texts = docs.where("text is not null").select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    path = run_dir(docs.sparkSession, "string_kernel")
    model = _train(materialize(texts.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id"), f"{path}/sample"), path)
    return docs.sparkSession.sparkContext.broadcast(model)


def toxicity_scores(docs: DataFrame, labels: DataFrame, buckets: int = 5) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every row of ``docs(doc_id, text)``; see ``fit`` for the labels."""
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"), _held_out(buckets).alias("held_out"))
    scored = texts.mapInArrow(_score(fit(docs, labels, buckets)), "doc_id bigint, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def without_toxic(docs: DataFrame, labels: DataFrame, buckets: int = 5) -> DataFrame:
    """The rows of ``docs`` that aren't predicted to be toxic, with all their columns."""
    return docs.mapInArrow(_keep(fit(docs, labels, buckets)), docs.schema)

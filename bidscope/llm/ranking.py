"""Documents ranked for a set of queries by dense matrix products.

Every document is read once: its length, and how often it holds each word that
some query has. From these counts come the corpus statistics and each document's
integer impact for a word. Then tiles of query words (word weights, a row for each
query) are multiplied by tiles of documents (impacts, a column for each) in BLAS.
Weights stay below 2**17 and impacts below 2**20, so the sum over a tile of words
stays below 2**53, where doubles are exact; tiles are added as 64-bit integers.

Queries are taken in blocks of about ``BLOCK_LINKS`` words, one after another, so
what a task holds depends neither on the number of queries nor of documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidscope.llm.words import ascii_lower, text_parts
from bidscope.session import materialize, run_dir

BLOCK_LINKS = 1 << 19
TILE_WORDS = 1 << 12
TILE_DOCS = 1 << 10
TILE_QUERIES = 1 << 8

# Words: ASCII letters and digits and every character beyond ASCII.
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_WORD_BYTES = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


def query_words(queries: DataFrame) -> DataFrame:
    """``(item_id, word)``, once each; rows of one ``item_id`` make one query."""
    words = F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(_WORD), 0)
    named = queries.where(F.col("item_id").isNotNull())
    return named.select("item_id", F.explode(F.array_distinct(words)).alias("word")).distinct()


def _count_words(vocabulary: dict[bytes, int]):
    """Each document's number of words, and its counts of the vocabulary's words; texts without words give no row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_parts(batches):
            kept, totals, words, counts = [], [], [], []
            for row, text in enumerate(part.column("text").to_pylist()):
                found = _WORD_BYTES.findall((text or "").encode().lower())
                if found:
                    held = Counter(map(vocabulary.get, found))
                    held.pop(None, None)
                    kept.append(row)
                    totals.append(len(found))
                    words.append(list(held))
                    counts.append(list(held.values()))
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id").take(pa.array(kept, pa.int64())),
                    pa.array(totals, pa.int64()),
                    pa.array(words, pa.list_(pa.int32())),
                    pa.array(counts, pa.list_(pa.int32())),
                ],
                names=["doc_id", "total", "words", "counts"],
            )

    return run


class _Best:
    """The ``k`` best documents so far of each query of a tile; equal scores go to the smaller id."""

    def __init__(self, queries: int, k: int):
        self.k, self.scores, self.ids = k, [np.zeros(0, np.int64)] * queries, [np.zeros(0, np.int64)] * queries

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """Takes in the scores of more documents: a row for each query, a column for each document."""
        floor = np.array([s[-1] if len(s) == self.k else 1 for s in self.scores])
        wanted = scores >= floor[:, None]
        for query in np.flatnonzero(wanted.any(axis=1)):
            score = np.concatenate([self.scores[query], scores[query, wanted[query]]])
            doc = np.concatenate([self.ids[query], ids[wanted[query]]])
            order = np.lexsort((doc, -score))[: self.k]
            self.scores[query], self.ids[query] = score[order], doc[order]


def _multiply(query: np.ndarray, word: np.ndarray, weight: np.ndarray, queries: int, corpus: tuple[int, int], k: int):
    """Multiplies the queries' weights (``query`` and ``word`` sorted by word) with every document of a task."""
    documents, total_words = corpus

    def scores(first: int, row: np.ndarray, column: np.ndarray, impact: np.ndarray, docs: int) -> np.ndarray:
        """Scores of ``docs`` documents for a tile of queries."""
        size = min(TILE_QUERIES, queries - first)
        mine = (query >= first) & (query < first + size)
        rows, words, weights = query[mine] - first, word[mine], weight[mine]
        out = np.zeros((size, docs), np.int64)
        for low in range(0, int(word[-1]) + 1, TILE_WORDS):
            of_query = slice(*np.searchsorted(words, [low, low + TILE_WORDS]))
            of_docs = (row >= low) & (row < low + TILE_WORDS)
            if of_query.start == of_query.stop or not of_docs.any():
                continue
            left, right = np.zeros((size, TILE_WORDS)), np.zeros((TILE_WORDS, docs))
            left[rows[of_query], words[of_query] - low] = weights[of_query]
            right[row[of_docs] - low, column[of_docs]] = impact[of_docs]
            out += (left @ right).astype(np.int64)
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = [_Best(min(TILE_QUERIES, queries - first), k) for first in range(0, queries, TILE_QUERIES)]
        for batch in batches:
            for start in range(0, batch.num_rows, TILE_DOCS):
                docs = batch.slice(start, TILE_DOCS)
                ids, total = docs.column("doc_id").to_numpy(), docs.column("total").to_numpy()
                words, counts = docs.column("words"), docs.column("counts").flatten().to_numpy().astype(np.int64)
                column = np.repeat(np.arange(len(ids)), np.diff(words.offsets.to_numpy()))
                length = 50 + 50 * total * documents // total_words
                impact = 1_000_000_000 * counts // (1000 * counts + 20 * length[column])
                row = words.flatten().to_numpy()
                for number, best in enumerate(tiles):
                    best.add(scores(number * TILE_QUERIES, row, column, impact, len(ids)), ids)
        task = TaskContext.get().partitionId()
        for number, best in enumerate(tiles):
            sizes = [len(s) for s in best.scores]
            columns = [np.repeat(np.arange(len(sizes)) + number * TILE_QUERIES, sizes), *map(np.concatenate, (best.ids, best.scores))]
            yield pa.RecordBatch.from_arrays(
                [*map(pa.array, columns), pa.array(np.full(sum(sizes), task, np.int64))], names=["query", "doc_id", "score", "task"]
            )

    return run


def _best_rows(rows: DataFrame, keys: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _rank_block(docs: DataFrame, links: DataFrame, k: int, work_dir: str) -> DataFrame:
    """The best documents for the queries of one block of ``(item_id, word)``."""
    spark = docs.sparkSession
    block = links.toArrow()
    names = block.column("item_id").combine_chunks().dictionary_encode()
    words = block.column("word").combine_chunks().dictionary_encode()
    vocabulary = {word.encode(): number for number, word in enumerate(words.dictionary.to_pylist())}
    counted = docs.mapInArrow(_count_words(vocabulary), "doc_id long, total long, words array<int>, counts array<int>")
    counted = materialize(counted, f"{work_dir}/counts")
    documents, total_words = counted.agg(F.count("total"), F.coalesce(F.sum("total"), F.lit(0))).first()
    held = counted.select(F.explode("words").alias("word")).groupBy("word").count().toArrow()
    frequency = np.zeros(len(vocabulary), np.int64)
    frequency[held.column("word").to_numpy()] = held.column("count").to_numpy()
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in frequency.tolist()])
    query, word = names.indices.to_numpy(), words.indices.to_numpy()
    order = np.argsort(word, kind="stable")
    query, word = query[order], word[order]
    product = _multiply(query, word, weights[word], len(names.dictionary), (documents, total_words), k)
    found = counted.mapInArrow(product, "query long, doc_id long, score long, task long")
    # One task of a thousand may hold many rows of a query; they are thinned out in groups before one task ranks them.
    thinned = _best_rows(found.withColumn("task", F.col("task") % 1000), ["query", "task"], k).drop("rank", "task")
    ids = pa.table({"query": pa.array(range(len(names.dictionary)), pa.int64()), "item_id": names.dictionary})
    ranked = _best_rows(thinned, ["query"], k).join(F.broadcast(spark.createDataFrame(ids)), "query")
    return ranked.select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` highest-scoring documents of each query: ``(item_id, rank, doc_id, score)``.

    Words are runs of ASCII letters, digits and characters beyond ASCII, with A-Z in
    lower case. A query's score for a document sums, over its distinct words, the
    word's weight (the rarer, the higher) times its impact, which grows with the
    word's count and falls with the document's length. Only scores above 0 rank;
    equal ones rank by ``doc_id``, so ranks are 1, 2, 3 and so on.

    Null and wordless texts rank nowhere and count in no statistic; nor do rows without
    a ``doc_id``. Repeated documents rank one by one. A query without an ``item_id``,
    without words, or whose words no document holds, has no rows. Other columns of both tables are not read.
    """
    work = run_dir(docs.sparkSession, "ranking")
    links = materialize(query_words(queries), f"{work}/queries")
    texts = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    blocks = max(1, math.ceil(links.count() / BLOCK_LINKS))
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    parts = [_rank_block(texts, links.where(block == n), k, f"{work}/{n}") for n in range(blocks)]
    ranked = parts[0]
    for part in parts[1:]:
        ranked = ranked.unionByName(part)
    return ranked

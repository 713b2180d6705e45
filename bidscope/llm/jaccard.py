"""Exact-threshold Jaccard join of documents on word shingles, with signature trees.

1. One pass over the texts keeps, per document, the size of its shingle set, a
   128-bit fingerprint of the set and a few min-wise samples. Documents with
   equal sets form one class and are represented by one document from there on,
   so a million exact copies cost one comparison.
2. Classes that share a group of min-wise samples hang under a common root. The
   number of groups is chosen so that a pair at the threshold shares none with a
   probability below one in a billion.
3. Under a root, classes are dealt to nodes by size range, each of bounded
   weight. A signature tree is built over every node: inner nodes hold the
   OR of their members' token bitmaps, the range of their set sizes, and how
   much a bitmap may understate a set. Two trees are walked against each other,
   and a pair of tree nodes is left out when its largest possible overlap is too
   small, or when all its members are known to be connected. What remains is
   compared on the sets themselves.
4. Connected components over the found links give every document the smallest
   doc_id that it can reach.

Null and empty texts, and texts of white space, have an empty set and link with
nothing. Rows that share a doc_id count as one document with several texts. A
null doc_id gets the smallest id among its linked documents, or null.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidscope.llm.words import mix, multipliers, shingles, text_parts, word_hashes
from bidscope.operators.identity import connected_components
from bidscope.operators.joins import join_groups
from bidscope.session import materialize, run_dir

ROWS_PER_BAND = 4
MISS = 1e-9
NODE_SHINGLES = 1 << 19
BITMAP_WORDS = 32
LEAF = 32
FAN_OUT = 8
SKETCH = "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>"


def band_count(percent: int) -> int:
    """Groups of min-wise samples so that a pair at the threshold shares one with probability 1 - MISS at least."""
    same = (percent / 100) ** ROWS_PER_BAND
    return 1 if same >= 1 else math.ceil(math.log(MISS) / math.log1p(-same))


def _sketches(shingle_words: int, percent: int):
    bands = band_count(percent)
    family = multipliers(bands * ROWS_PER_BAND, seed=11)
    weights = multipliers(ROWS_PER_BAND, seed=13)

    def of(unique: np.ndarray) -> np.ndarray:
        lowest = np.full(len(family), np.iinfo(np.uint64).max)
        for a in range(0, len(unique), 2048):
            np.minimum(lowest, (unique[None, a : a + 2048] * family[:, None]).min(axis=1), out=lowest)
        return mix((mix(lowest).reshape(bands, ROWS_PER_BAND) * weights).sum(axis=1) + np.arange(bands, dtype=np.uint64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_parts(batches):
            grams, offsets = shingles(*word_hashes(part.column("text")), shingle_words)
            n, a, b, found = [], [], [], []
            for lo, hi in zip(offsets[:-1], offsets[1:], strict=True):
                unique = np.unique(grams[lo:hi])
                n.append(len(unique))
                a.append(unique.sum(dtype=np.uint64))
                b.append(mix(unique ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64))
                found.append(of(unique).view(np.int64) if len(unique) else None)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id").cast(pa.int64()),
                    pa.array(n, pa.int64()),
                    pa.array(np.array(a, np.uint64).view(np.int64)),
                    pa.array(np.array(b, np.uint64).view(np.int64)),
                    pa.array(found, pa.list_(pa.int64())),
                ],
                names=["doc_id", "n_shingles", "set_a", "set_b", "bands"],
            )

    return run


class _Forest:
    """Union-find over row numbers."""

    def __init__(self, n: int):
        self.parent = list(range(n))

    def find(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def join(self, i: int, j: int) -> bool:
        i, j = self.find(i), self.find(j)
        self.parent[max(i, j)] = min(i, j)
        return i != j


class SignatureTree:
    """Bitmaps and size ranges of a list of sets, level by level from the leaves to the root.

    ``slack`` is the least difference between a member's set bits and its size:
    tokens that share a bit make it negative.
    """

    def __init__(self, sets: list[np.ndarray]):
        self.bits = np.zeros((len(sets), BITMAP_WORDS), np.uint64)
        for row, s in zip(self.bits, sets, strict=True):
            bit = s >> np.uint64(64 - int(math.log2(BITMAP_WORDS * 64)))
            np.bitwise_or.at(row, (bit >> np.uint64(6)).astype(np.int64), np.uint64(1) << (bit & np.uint64(63)))
        self.sizes = np.array([len(s) for s in sets], np.int64)
        self.slack = np.bitwise_count(self.bits).sum(axis=1).astype(np.int64) - self.sizes
        self.levels = []
        level, width = (self.bits, self.sizes, self.sizes, self.slack), LEAF
        while not self.levels or len(level[0]) > 1:
            cuts = np.arange(0, len(level[0]), width)
            level = (
                np.bitwise_or.reduceat(level[0], cuts),
                np.minimum.reduceat(level[1], cuts),
                np.maximum.reduceat(level[2], cuts),
                np.minimum.reduceat(level[3], cuts),
            )
            self.levels.append(level)
            width = FAN_OUT

    def rows(self, level: int, node: int) -> range:
        width = LEAF * FAN_OUT**level
        return range(node * width, min((node + 1) * width, len(self.sizes)))

    def children(self, level: int, node: int) -> range:
        return range(node * FAN_OUT, min((node + 1) * FAN_OUT, len(self.levels[level - 1][0])))


def links(sets: list[np.ndarray], percent: int, known: int = 0) -> list[tuple[int, int]]:
    """Pairs of rows that connect every group of sets linked at the threshold, without pairs already connected.

    Sets are sorted arrays of distinct 64-bit hashes. The first ``known`` rows
    are not compared among themselves, nor are the rest: 0 compares all with all.
    """
    if len(sets) < 2:
        return []
    order = sorted(range(len(sets)), key=lambda i: (i >= known, len(sets[i]), int(sets[i][0]) if len(sets[i]) else 0))
    sets = [sets[i] for i in order]
    share = percent / (100 + percent)
    forest, found = _Forest(len(sets)), []
    sides = [SignatureTree(sets[:known]), SignatureTree(sets[known:])] if known else [SignatureTree(sets)] * 2
    a, b = sides
    stack = [(len(a.levels) - 1, 0, len(b.levels) - 1, 0)]
    while stack:
        la, i, lb, j = stack.pop()
        bits_a, low_a, high_a, slack_a = (x[i] for x in a.levels[la])
        bits_b, low_b, high_b, slack_b = (x[j] for x in b.levels[lb])
        if high_a * 100 < low_b * percent or high_b * 100 < low_a * percent:
            continue
        if np.bitwise_count(bits_a & bits_b).sum() < share * (low_a + low_b) + max(slack_a, slack_b) - 1e-6:
            continue
        rows_a, rows_b = a.rows(la, i), b.rows(lb, j)
        if len({forest.find(x) for x in rows_a} | {forest.find(known + y) for y in rows_b}) == 1:
            continue
        if la or lb:
            down_a = a.children(la, i) if la >= lb and la else [i]
            down_b = b.children(lb, j) if lb >= la and lb else [j]
            pairs = [(la - (la >= lb and la > 0), x, lb - (lb >= la and lb > 0), y) for x in down_a for y in down_b]
            stack += [p for p in pairs if known or p[0] != p[2] or p[1] <= p[3]]
            continue
        ra, rb = slice(rows_a.start, rows_a.stop), slice(rows_b.start, rows_b.stop)
        common = np.bitwise_count(a.bits[ra][:, None] & b.bits[rb][None]).sum(axis=2, dtype=np.int64)
        need = share * (a.sizes[ra][:, None] + b.sizes[rb][None])
        possible = common >= need + np.maximum(a.slack[ra][:, None], b.slack[rb][None]) - 1e-6
        for x, y in zip(*np.nonzero(possible), strict=True):
            x, y = int(x) + ra.start, int(y) + rb.start + known
            if (not known and x >= y) or forest.find(x) == forest.find(y):
                continue
            both = len(np.intersect1d(sets[x], sets[y], assume_unique=True))
            if both * 100 >= percent * (len(sets[x]) + len(sets[y]) - both):
                forest.join(x, y)
                found.append((order[x], order[y]))
    return found


def _link_nodes(shingle_words: int, percent: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("side")
        ids, sets = table.column("class_id").to_pylist(), []
        for part in text_parts(table.to_batches()):
            grams, offsets = shingles(*word_hashes(part.column("text")), shingle_words)
            sets += [np.unique(grams[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        second = table.column("side").to_numpy()
        known = int((second == 0).sum()) if len(second) and second[-1] else 0
        found = links(sets, percent, known)
        return pa.table({"src": pa.array([ids[i] for i, _ in found], pa.int64()), "dst": pa.array([ids[j] for _, j in found], pa.int64())})

    return run


def _nodes(classes: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """``(class_id, root, band, part)``: where each class with possible partners hangs; a light root is one node."""
    placed = classes.join(roots.withColumnRenamed("id", "class_id").withColumnRenamed("person_id", "root"), "class_id")
    weight = placed.groupBy("root").agg(F.sum("n_shingles").alias("weight"))
    step = math.log(100 / percent) if percent < 100 else 1.0
    light = F.col("weight") <= NODE_SHINGLES
    banded = join_groups(placed, weight, ["root"]).withColumn("band", F.when(light, 0).otherwise(F.floor(F.log("n_shingles") / step)))
    bands = banded.groupBy("root", "band").agg(F.ceil(F.sum("n_shingles") / NODE_SHINGLES).alias("parts"))
    return join_groups(banded, bands, ["root", "band"]).select(
        "class_id", "root", "band", F.pmod(F.xxhash64("class_id"), "parts").alias("part")
    )


def jaccard_components(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs(doc_id, text)``.

    Two documents link when ``100 * |A & B| >= percent * |A | B|`` over their
    sets of ``shingle_words``-word shingles.
    """
    spark = docs.sparkSession
    work = run_dir(spark, "jaccard")
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = materialize(texts.mapInArrow(_sketches(shingle_words, percent), SKETCH), f"{work}/sketches")
    key = ["n_shingles", "set_a", "set_b"]
    classes = materialize(
        sketches.where("n_shingles > 0").groupBy(*key).agg(F.min("doc_id").alias("class_id"), F.first("bands").alias("bands")),
        f"{work}/classes",
    )
    hung = classes.where("class_id is not null").select("class_id", F.explode("bands").alias("band_key"))
    firsts = materialize(
        hung.groupBy("band_key").agg(F.min("class_id").alias("dst"), F.max("class_id").alias("last")).where("dst < last"),
        f"{work}/firsts",
    )
    roots = materialize(
        connected_components(hung.join(firsts, "band_key").select(F.col("class_id").alias("src"), "dst").distinct()),
        f"{work}/roots",
    )
    nodes = materialize(_nodes(classes.select("class_id", "n_shingles"), roots, percent), f"{work}/nodes")
    one = nodes.select("root", "band", "part").distinct()
    near = one.select("root", F.col("band").alias("band_a"), F.col("part").alias("part_a"), F.explode(F.array("band", F.col("band") + 1)).alias("band"))
    pairs = near.join(one, ["root", "band"]).where("band_a < band or part_a <= part").select(
        "root", F.struct("band_a", "part_a", "band", "part").alias("pair")
    )
    same = (F.col("pair.band_a") == F.col("pair.band")) & (F.col("pair.part_a") == F.col("pair.part"))
    ends = pairs.select("root", "pair.band_a", "pair.part_a", "pair", F.lit(0).alias("side")).union(
        pairs.where(~same).select("root", "pair.band", "pair.part", "pair", F.lit(1).alias("side"))
    ).toDF("root", "band", "part", "pair", "side")
    members = nodes.join(ends, ["root", "band", "part"]).select("class_id", "root", "pair", "side")
    found = (
        members.join(texts, members["class_id"] == texts["doc_id"])
        .select("class_id", "root", "pair", "side", "text")
        .groupBy("root", "pair")
        .applyInArrow(_link_nodes(shingle_words, percent), "src bigint, dst bigint")
    )
    linked = materialize(connected_components(found.distinct()), f"{work}/components")
    named = materialize(
        classes.select(*key, "class_id")
        .join(linked, F.col("class_id") == F.col("id"), "left")
        .select(*key, F.coalesce("person_id", "class_id").alias("component_id")),
        f"{work}/named",
    )
    return sketches.drop("bands").join(named, key, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def without_near_copies(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each linked group, that of the smallest doc_id.

    Repeated rows stay once. Rows without a doc_id can't be told apart by it and stay.
    """
    groups = jaccard_components(docs, shingle_words, percent)
    dropped = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("dropped_id")).distinct()
    return docs.join(dropped, docs["doc_id"] == dropped["dropped_id"], "left_anti").dropDuplicates(["doc_id", "text"])

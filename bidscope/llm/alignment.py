"""Which tokens of two tokenizers cover the same text, counted over a whole corpus.

A byte-level tokenizer (A) and a piece tokenizer (B) cut the same bytes. Every
byte range between neighbouring token ends lies in one token of each, so these
ranges are the links of a text: all pairs of an A token and a B token that overlap.

How many documents hold a pair of ids linked comes from an inverted index. The
documents of a task are dealt into blocks. For each pair, a block keeps one
compressed bitmap of its documents for every binary digit of the link count; the
OR of these planes is the pair's document bitmap, and its set bits are counted.
Spark adds the counts of all blocks, sends them back to the blocks, and each
block's bitmaps add them to its documents. Texts are encoded once.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from bidscope.llm.tokens import Encoder, _byte_characters
from bidscope.llm.words import text_parts
from bidscope.operators.joins import join_groups
from bidscope.session import materialize, run_dir

BLOCK_DOCS = 1 << 16
BLOCK_ENTRIES = 1 << 22
CACHE_PIECES = 500_000
SPACE = "▁"

# A run of spaces with the word after it; spaces that end a text stay with its last word.
_WORD = re.compile(r" +[^ ]+(?: +\Z)?| +")


class ByteTokens(Encoder):
    """Byte-level tokens, which always spell out their text; the strings of special tokens are plain text."""

    def __init__(self, path: str):
        super().__init__(path)
        self.added, self.tokenizer.encode_special_tokens = None, True
        vocabulary = self.tokenizer.get_vocab()
        if self.lower or not vocabulary.keys() >= set(_byte_characters()):
            raise ValueError(f"{path} holds no byte-level tokenizer that keeps texts as they are")
        self.lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, number in vocabulary.items():
            self.lengths[number] = len(token)

    def ids(self, text: str) -> np.ndarray:
        """Token ids of a space and the text."""
        if len(self.merged) > CACHE_PIECES:
            self.merged.clear()
        return np.frombuffer(self.encode(" " + text), np.uint32)


class PieceTokens(dict):
    """Pieces of a sentencepiece model, which puts a space before the text itself.

    No piece holds a space after another character, so merges never cross the
    start of a word, and words can be encoded one by one and remembered. A word that
    its pieces don't spell out has no ids here, so the lengths of its text's ids fall
    short of the text.
    """

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.by_word = not any(SPACE in p.lstrip(SPACE) for p in pieces)
        self.spelling = [
            bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)
        ]
        self.lengths = np.array([len(s) for s in self.spelling])

    def __missing__(self, word: str) -> bytes:
        found = self.model.encode(word[1:])
        exact = b"".join(map(self.spelling.__getitem__, found)) == word.encode()
        self[word] = ids = array("I", found).tobytes() if exact else b""
        return ids

    def ids(self, text: str) -> np.ndarray:
        """Token ids of a space and the text."""
        if len(self) > CACHE_PIECES:
            self.clear()
        words = _WORD.findall(" " + text) if self.by_word else [" " + text]
        return np.frombuffer(b"".join(map(self.__getitem__, words)), np.uint32)


class _Aligner:
    """Aligns texts under two tokenizers; keeps what both need for every text."""

    def __init__(self, byte_file: str, piece_file: str):
        self.sides = ByteTokens(byte_file), PieceTokens(piece_file)
        largest = max(len(side.lengths) for side in self.sides)
        self.labels = [f"{i}{mark}" for i in range(largest) for mark in ",|;"]

    def align(self, text: str | None) -> tuple[int, int, int, str, np.ndarray] | None:
        """Tokens of A and of B, groups, the groups as text, and the linked id pairs; None without tokens."""
        if not text:
            return None
        a, b = (side.ids(text) for side in self.sides)
        ends_a, ends_b = (np.cumsum(side.lengths[ids]) for side, ids in zip(self.sides, (a, b), strict=True))
        if not len(b) or ends_a[-1] != ends_b[-1]:
            return None
        ends = np.sort(np.concatenate([ends_a, ends_b]), kind="stable")
        cuts = ends[np.append(ends[1:] != ends[:-1], True)]
        at_a, at_b = np.searchsorted(ends_a, cuts), np.searchsorted(ends_b, cuts)
        closes_a, closes_b = ends_a[at_a] == cuts, ends_b[at_b] == cuts
        last_a, last_b = closes_b[closes_a], closes_a[closes_b]
        pairs = a[at_a].astype(np.uint64) << np.uint64(32) | b[at_b]
        # Tokens of A before those of B in each group; the last of each takes another mark.
        group = np.concatenate([2 * (np.cumsum(last_a) - last_a), 2 * (np.cumsum(last_b) - last_b) + 1])
        label = np.concatenate([3 * a.astype(np.int64) + last_a, 3 * b.astype(np.int64) + 2 * last_b])
        ordered = label[np.argsort(group, kind="stable")].tolist()
        return len(a), len(b), int(last_a.sum()), "".join(map(self.labels.__getitem__, ordered))[:-1], pairs


def _pack(slots: np.ndarray, width: int) -> bytes:
    """A set of slots: their 16-bit numbers, or ``width`` bytes of bits where those are no longer."""
    if 2 * len(slots) < width:
        return slots.astype("<u2").tobytes()
    bits = np.zeros(8 * width, np.uint8)
    bits[slots] = 1
    return np.packbits(bits).tobytes()


def _unpack(packed: bytes, width: int) -> np.ndarray:
    """The bits of a packed set of slots."""
    if len(packed) == width:
        return np.unpackbits(np.frombuffer(packed, np.uint8))
    bits = np.zeros(8 * width, np.uint8)
    bits[np.frombuffer(packed, "<u2")] = 1
    return bits


def _width(docs: int) -> int:
    """Bytes of a bitmap over ``docs`` slots; odd, so that no list of 16-bit numbers is as long."""
    return docs // 8 + 1 | 1


def _postings(entries: list[tuple[np.ndarray, np.ndarray, int]], docs: int) -> Iterator[tuple[int, int, int, list[bytes]]]:
    """``(a, b, documents, planes)`` of every pair linked in a block of documents."""
    pairs = np.concatenate([e[0] for e in entries])
    links = np.concatenate([e[1] for e in entries])
    slots = np.concatenate([np.full(len(e[0]), e[2]) for e in entries])
    order = np.argsort(pairs, kind="stable")
    pairs, links, slots = pairs[order], links[order], slots[order]
    starts = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1]))
    width = _width(docs)
    for lo, hi in zip(starts, np.append(starts[1:], len(pairs)), strict=True):
        count = links[lo:hi]
        planes = [_pack(slots[lo:hi][count >> digit & 1 == 1], width) for digit in range(int(count.max()).bit_length())]
        merged = np.bitwise_or.reduce([_unpack(plane, width) for plane in planes])
        yield int(pairs[lo]) >> 32, int(pairs[lo]) & 0xFFFFFFFF, int(np.count_nonzero(merged)), planes


_ROW = (
    "block long, slot int, n_a long, n_b long, n_groups long, n_links long, groups string, "
    "a long, b long, documents long, width int, planes array<binary>"
)
_ARROW = pa.schema(
    [("block", pa.int64()), ("slot", pa.int32())]
    + [(name, pa.int64()) for name in ("n_a", "n_b", "n_groups", "n_links")]
    + [("groups", pa.string()), ("a", pa.int64()), ("b", pa.int64()), ("documents", pa.int64())]
    + [("width", pa.int32()), ("planes", pa.list_(pa.binary()))]
)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts of the batches that fit in one block, whatever a batch holds."""
    for part in text_parts(batches):
        for first in range(0, part.num_rows, BLOCK_DOCS // 2):
            yield part.slice(first, BLOCK_DOCS // 2)


def _index(byte_file: str, piece_file: str):
    """Aligns the texts of a task: a row for each document, and the postings of each block after its documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _Aligner(byte_file, piece_file)
        block, slot, size, entries = TaskContext.get().partitionId() << 32, 0, 0, []

        def rows(found: list[dict], ids: pa.Array | None = None) -> pa.RecordBatch:
            table = pa.RecordBatch.from_pylist(found, schema=_ARROW)
            ids = pa.nulls(len(found), id_type) if ids is None else ids
            return pa.RecordBatch.from_arrays([ids, *table.columns], names=["doc_id", *_ARROW.names])

        def postings() -> Iterator[pa.RecordBatch]:
            found = []
            for a, b, documents, planes in _postings(entries, slot) if entries else ():
                found.append({"block": block, "a": a, "b": b, "documents": documents, "width": _width(slot), "planes": planes})
                if len(found) == 10_000:
                    yield rows(found)
                    found = []
            if found:
                yield rows(found)

        id_type = None
        for part in _parts(batches):
            id_type = part.column("doc_id").type
            found = []
            for text in part.column("text").to_pylist():
                row = {"block": block, "slot": slot + len(found), "n_a": 0, "n_b": 0, "n_groups": 0, "n_links": 0, "groups": ""}
                aligned = aligner.align(text)
                if aligned:
                    row["n_a"], row["n_b"], row["n_groups"], row["groups"], pairs = aligned
                    row["n_links"] = len(pairs)
                    distinct, links = np.unique(pairs, return_counts=True)
                    entries.append((distinct, links, slot + len(found)))
                    size += len(distinct)
                found.append(row)
            yield rows(found, part.column("doc_id"))
            slot += len(found)
            if size >= BLOCK_ENTRIES or slot >= BLOCK_DOCS // 2:
                yield from postings()
                block, slot, size, entries = block + 1, 0, 0, []
        yield from postings()

    return run


def _add_counts(postings: pa.Table) -> pa.Table:
    """What the postings of a block add to each of its documents: counts over links, and links of the highest count."""
    width = postings.column("width")[0].as_py()
    total, best = np.zeros(8 * width, np.int64), np.zeros(8 * width, np.int64)
    columns = (postings.column(name).to_pylist() for name in ("planes", "corpus_documents", "highest"))
    for planes, documents, highest in zip(*columns, strict=True):
        for digit, plane in enumerate(planes):
            slots = np.flatnonzero(_unpack(plane, width)) if len(plane) == width else np.frombuffer(plane, "<u2")
            total[slots] += documents << digit
            if highest:
                best[slots] += 1 << digit
    slots = np.flatnonzero(total)
    block = pa.array(np.full(len(slots), postings.column("block")[0].as_py()))
    return pa.table({"block": block, "slot": pa.array(slots, pa.int32()), "n_best": best[slots], "count_sum": total[slots]})


def align_tokenizers(docs: DataFrame, byte_file: str, piece_file: str, digest: bool = False) -> DataFrame:
    """How the tokens of two tokenizer files share each text of ``docs`` (``doc_id``, ``text``).

    One row per document: ``n_a`` and ``n_b`` tokens; ``n_groups``, the parts between
    ends that both share; ``n_links``, overlapping pairs of tokens; ``n_best``, those
    whose id pair is linked in at least as many documents as any other pair of its A id;
    ``count_sum``, these document counts summed over the links; and ``groups`` as text,
    ``a1,a2|b1;a3|b2,b3``, or with ``digest`` the SHA-256 of that text in hex.

    Null and empty texts, and texts that the tokens of either file don't spell out
    byte for byte, have no tokens: zeros and no groups. Repeated rows count each time.
    Other columns are not read. An empty table gives no rows.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text").mapInArrow(_index(byte_file, piece_file), f"doc_id {id_type}, {_ROW}")
    if digest:
        rows = rows.withColumn("groups", F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise(F.col("groups")))
    index = materialize(rows, f"{run_dir(docs.sparkSession, 'token_alignment')}/index")
    postings = index.where(F.col("slot").isNull()).select("block", "a", "b", "documents", "width", "planes")
    counts = postings.groupBy("a", "b").agg(F.sum("documents").alias("corpus_documents"))
    highest = F.max("corpus_documents").over(Window.partitionBy("a")) == F.col("corpus_documents")
    counted = join_groups(postings, counts.withColumn("highest", highest), ["a", "b"])
    sums = counted.groupBy("block").applyInArrow(_add_counts, "block long, slot int, n_best long, count_sum long")
    texts = index.where(F.col("slot").isNotNull()).drop("a", "b", "documents", "width", "planes")
    joined = texts.join(sums, ["block", "slot"], "left")
    filled = [F.coalesce(name, F.lit(0).cast("long")).alias(name) for name in ("n_best", "count_sum")]
    return joined.select("doc_id", "n_a", "n_b", "n_groups", "n_links", *filled, "groups")

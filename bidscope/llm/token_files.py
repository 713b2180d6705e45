"""Token ids in binary files of patched frame-of-reference blocks.

A file holds the ids of consecutive documents. Ids are cut into blocks of
``BLOCK``. A block stores its smallest id, the rest as differences from it in as
few bits as ``PERCENTILE`` percent of them need, and the few larger ones whole in an
exception list with their places. An index of block starts at the end of the file
lets a reader decode any range of ids without the ids before it.

Layout, little-endian::

    blocks   smallest u32, ids u16, exceptions u16, width u8, packed differences,
             exception places u16 each, exception differences u32 each
    index    start of each block u64 each
    docs     id, number of ids: i64 each, per document in file order
    tail     blocks u64, documents u64, ids u64, magic 8 bytes

Files are numbered in ascending order of doc_id, and so are the documents in each.
A task writes its file under a name of its own and then renames it, so a repeated
task leaves one whole file. Null and empty texts hold just the closing id; a null
doc_id comes first and is stored as the smallest number.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope.llm.tokens import encoder
from bidscope.llm.words import text_parts

BLOCK = 4096
PERCENTILE = 98
FILE_DOCS = 20_000
MAGIC = b"PFORIDS1"
NO_ID = -(1 << 63)
_HEAD, _TAIL = struct.Struct("<IHHB"), struct.Struct("<QQQ8s")


def encode_block(ids: np.ndarray) -> bytes:
    """One block of at most ``BLOCK`` ids."""
    low = int(ids.min())
    rest = ids.astype(np.uint32) - np.uint32(low)
    width = int(np.percentile(rest, PERCENTILE, method="higher")).bit_length()
    odd = np.flatnonzero(rest >> np.uint32(width)) if width < 32 else np.zeros(0, np.int64)
    small = rest.copy()
    small[odd] = 0
    bits = np.unpackbits(small.view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :width]
    packed = np.packbits(bits, bitorder="little").tobytes()
    return _HEAD.pack(low, len(ids), len(odd), width) + packed + odd.astype("<u2").tobytes() + rest[odd].astype("<u4").tobytes()


def decode_block(data, at: int) -> np.ndarray:
    """The ids of the block that starts at byte ``at``."""
    low, n, odd, width = _HEAD.unpack_from(data, at)
    at += _HEAD.size
    size = -(-n * width // 8)
    bits = np.unpackbits(np.frombuffer(data, np.uint8, size, at), count=n * width, bitorder="little").reshape(n, width)
    whole = np.zeros((n, 32), np.uint8)
    whole[:, :width] = bits
    rest = np.packbits(whole, axis=1, bitorder="little").view("<u4").ravel().copy()
    places = np.frombuffer(data, "<u2", odd, at + size)
    rest[places] = np.frombuffer(data, "<u4", odd, at + size + 2 * odd)
    return rest + np.uint32(low)


class FileWriter:
    """Writes documents to one open binary file, block by block."""

    def __init__(self, out):
        self.out, self.at, self.total = out, 0, 0
        self.starts, self.docs, self.left = [], [], np.zeros(0, np.uint32)

    def _write(self, data: bytes) -> None:
        self.out.write(data)
        self.at += len(data)

    def add(self, documents: list[tuple[int, bytes]]) -> None:
        """Appends ``(doc_id, ids)`` pairs."""
        ids = np.concatenate([self.left, *(np.frombuffer(x, "<u4") for _, x in documents)])
        self.docs += [(doc_id, len(x) // 4) for doc_id, x in documents]
        full = len(ids) // BLOCK * BLOCK
        self._blocks(ids[:full])
        self.left = ids[full:]

    def _blocks(self, ids: np.ndarray) -> None:
        for i in range(0, len(ids), BLOCK):
            self.starts.append(self.at)
            self._write(encode_block(ids[i : i + BLOCK]))
        self.total += len(ids)

    def close(self) -> None:
        self._blocks(self.left)
        self._write(np.array(self.starts, "<u8").tobytes() + np.array(self.docs, "<i8").tobytes())
        self._write(_TAIL.pack(len(self.starts), len(self.docs), self.total, MAGIC))


class FileReader:
    """Reads a whole file's bytes; decodes only the blocks that are asked for."""

    def __init__(self, data):
        blocks, docs, self.total, magic = _TAIL.unpack_from(data, len(data) - _TAIL.size)
        if magic != MAGIC:
            raise ValueError("not a token file")
        end = len(data) - _TAIL.size - 16 * docs
        self.data = data
        self.docs = np.frombuffer(data, "<i8", 2 * docs, end).reshape(docs, 2)
        self.starts = np.frombuffer(data, "<u8", blocks, end - 8 * blocks)

    def ids(self, start: int, n: int) -> np.ndarray:
        """``n`` ids from number ``start`` of the file on."""
        first, last = start // BLOCK, -(-(start + n) // BLOCK)
        blocks = [decode_block(self.data, int(at)) for at in self.starts[first:last]]
        return np.concatenate([np.zeros(0, np.uint32), *blocks])[start - first * BLOCK :][:n]


def _write(tokenizer: str, path: str, closing: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = text_parts(batches)
        first = next(parts, None)
        if first is None:
            return
        store, folder = fs.FileSystem.from_uri(path)
        name, own = f"{folder}/part-{TaskContext.get().partitionId():06d}.ids", f"{folder}/_{uuid.uuid4().hex}"
        encode, end = encoder(tokenizer).encode, closing.to_bytes(4, "little")
        with store.open_output_stream(own) as out:
            writer = FileWriter(out)
            while first is not None:
                doc_ids = first.column("doc_id").fill_null(NO_ID).to_pylist()
                writer.add([(i, encode(t or "") + end) for i, t in zip(doc_ids, first.column("text").to_pylist(), strict=True)])
                first = next(parts, None)
            writer.close()
        store.move(own, name)
        yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([writer.total])], names=["file", "n_ids"])

    return run


def write_token_files(docs: DataFrame, tokenizer: str, path: str, closing: int) -> int:
    """Writes the ids of ``docs(doc_id, text)`` under the shared folder ``path``; returns their number.

    Each document ends with the id ``closing``.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    files = max(1, -(-rows.count() // FILE_DOCS))
    store, folder = fs.FileSystem.from_uri(path)
    store.create_dir(folder, recursive=True)
    dealt = rows.repartitionByRange(files, "doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))
    written = dealt.mapInArrow(_write(tokenizer, path, closing), "file string, n_ids bigint")
    return written.agg(F.coalesce(F.sum("n_ids"), F.lit(0))).first()[0]


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, content in zip(batch.column("path"), batch.column("content"), strict=True):
            reader = FileReader(content.as_buffer())
            starts = np.concatenate([[0], np.cumsum(reader.docs[:, 1])])
            for a in range(0, len(reader.docs), 500):
                b = min(a + 500, len(reader.docs))
                ids = reader.ids(int(starts[a]), int(starts[b] - starts[a])).astype("<u4")
                own = starts[a : b + 1] - starts[a]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([name.as_py()] * (b - a)),
                        pa.array(reader.docs[a:b, 0], mask=reader.docs[a:b, 0] == NO_ID),
                        pa.array(starts[a:b]),
                        pa.array(reader.docs[a:b, 1]),
                        pa.array([ids[x:y].tobytes() for x, y in zip(own, own[1:], strict=False)], pa.binary()),
                    ],
                    names=["file", "doc_id", "start", "n_tokens", "ids"],
                )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(file, doc_id, start, n_tokens, ids)`` per document; ``start`` counts within its file."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*.ids").load(path).select("path", "content")
    return files.mapInArrow(_read, "file string, doc_id bigint, start bigint, n_tokens bigint, ids binary")


def file_starts(spark: SparkSession, path: str) -> DataFrame:
    """``(file, before)``: ids in all files before each, from the files' last bytes."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*.ids").load(path)
    digits = F.hex(F.substring("content", -_TAIL.size + 16, 8))
    total = F.conv(F.concat(*(F.substring(digits, at, 2) for at in range(15, 0, -2))), 16, 10).cast("bigint")
    before = F.expr("sum(n) over (order by file rows between unbounded preceding and 1 preceding)")
    return files.select(F.col("path").alias("file"), total.alias("n")).select("file", F.coalesce(before, F.lit(0)).alias("before"))

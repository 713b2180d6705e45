"""Token files, packing, exact search and shards: round trips and brute force on small, made-up rows."""

from __future__ import annotations

import os
import random
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from bidscope.llm import bit_slices, packing, sharding, token_files, tokens
from bidscope.session import run_dir

FOLDER = os.environ["TOKENIZER_DIR"]
# Made-up texts with odd characters, special-token strings and white space of many kinds.
TEXTS = [None, "", " ", "Don't STOP  me\n\n now 123", "İstanbul ΑΣ á b", "<|endoftext|> é\xa0ß\x85x\x1cy", "a" * 5000, "word " * 3000, "word " * 3000, "x\x00y ½", "a b<|endoftext|>c <|ENDOFTEXT|> d"]


def ids_of(name: str, text: str | None, closing: int) -> bytes:
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, name))
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, closing], "<u4").tobytes()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(9 - i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, ids int").repartition(3)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_the_library(name):
    encode = tokens.encoder(os.path.join(FOLDER, name)).encode
    assert all(encode(t or "") == ids_of(name, t, 0)[:-4] for t in TEXTS)


def test_blocks_round_trip():
    rng = np.random.default_rng(1)
    for high in (1, 2, 50_000, 2**32 - 1):
        ids = rng.integers(0, high, 4096, dtype=np.uint64).astype(np.uint32)
        ids[:20] = high
        for n in (1, 7, 4096):
            assert (token_files.decode_block(token_files.encode_block(ids[:n]), 0) == ids[:n]).all()


def test_token_files_hold_every_document_in_order(spark, docs):
    path = run_dir(spark, "token_files_test")
    token_files.write_token_files(docs, os.path.join(FOLDER, "word_bpe_49k.json"), path, closing=2)
    rows = token_files.read_token_files(spark, path).join(token_files.file_starts(spark, path), "file").orderBy("doc_id").collect()
    at = 0
    for r, text in zip(rows, reversed(TEXTS), strict=True):
        assert (bytes(r.ids), r.before + r.start) == (ids_of("word_bpe_49k.json", text, 2), at)
        at += r.n_tokens


def test_starts_go_on_over_files_of_any_size(spark, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_DOCS", 1)
    sizes = [195, 57_874, 200, 5, 1_000]  # 0xC3 and 0xE212 among them, which begin characters in UTF-8
    docs = spark.createDataFrame([(i, "a " * (n - 1)) for i, n in enumerate(sizes)], "doc_id long, text string")
    path = run_dir(spark, "token_files_test")
    token_files.write_token_files(docs, os.path.join(FOLDER, "word_bpe_49k.json"), path, closing=2)
    rows = token_files.read_token_files(spark, path).join(token_files.file_starts(spark, path), "file").orderBy("doc_id").collect()
    assert len({r.file for r in rows}) > 1
    assert [r.before + r.start for r in rows] == [sum(sizes[:i]) for i in range(len(sizes))]


def test_packed_pieces_cover_every_id_once(docs):
    rows = packing.pack_documents(docs, os.path.join(FOLDER, "byte_bpe_50k.json")).collect()
    for i, text in enumerate(TEXTS):
        own = sorted((r for r in rows if r.doc_id == 9 - i), key=lambda r: r.start)
        assert b"".join(bytes(r.ids) for r in own) == ids_of("byte_bpe_50k.json", text, 0)
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= packing.LENGTH
    assert packing.pack_documents(docs.where("false"), os.path.join(FOLDER, "byte_bpe_50k.json")).count() == 0


def test_differencing_leaves_little_room():
    rng = random.Random(1)
    lengths = [rng.randint(1, packing.PIECE) for _ in range(800)]
    packed = packing.pack_lengths(lengths, packing.LENGTH)
    assert sorted(i for w in packed for i in w) == list(range(800))
    assert len(packed) <= sum(lengths) / packing.LENGTH * 1.03 + 1


def test_top_rows_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = [(i, [float(x) for x in rng.normal(0, 0.3, 8)]) for i in range(300)]
    vectors += [(300 + i, vectors[7][1]) for i in range(12)]
    odd = [(None, vectors[0][1]), (1000, None), (1050, [1.0, None]), (1100, [float("nan")] * 8), (1150, [float("inf")]), vectors[0]]
    got = bit_slices.top_inner_products(spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>"), k=5).collect()
    values = np.floor(256 * np.array([v for _, v in vectors], np.float32).astype(float)).astype(int)
    expected = []
    for q in range(0, len(vectors), 50):
        scores = values @ values[q]
        best = [int(i) for i in np.lexsort((np.arange(len(vectors)), -scores)) if i != q][:5]
        expected += [(q, rank, i, int(scores[i])) for rank, i in enumerate(best, 1)]
    assert sorted(map(tuple, got)) == expected


def test_shards_move_only_into_the_new_one(spark):
    rows = [(i, f"text é {i % 9}") for i in range(3000)] + [(7, None), (7, None), (None, "")]
    placed = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), 24).collect()
    assert len(placed) == len(rows)
    assert all(r.shard == r.grown_shard or r.grown_shard == 24 for r in placed)
    assert 0 < sum(r.grown_shard == 24 for r in placed) < 2 * len(rows) / 25
    for shard in range(24):
        slots = sorted(r.slot for r in placed if r.shard == shard)
        assert slots == list(range(len(slots))) and 60 < len(slots) < 200
    sizes = {r.doc_id: (r.size, r.text_crc32) for r in placed}
    assert sizes[3] == (len(rows[3][1].encode()) + 8, crc32(rows[3][1].encode())) and sizes[None] == (8, 0)


def test_shards_hash_ids_and_read_texts_once(spark, tmp_path):
    rows = [(i % 40, f"text {i % 60}") for i in range(120)] + [(None, None)] * 2
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/docs")
    placed = sharding.assign_shards(spark.read.parquet(f"{tmp_path}/docs"), 5)
    plan = placed._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" not in plan and f"{tmp_path}/docs" not in plan
    assert sorted((r.doc_id or -1, r.text_crc32) for r in placed.collect()) == sorted((i or -1, crc32((t or "").encode())) for i, t in rows)


def test_no_documents_fill_no_shards(spark):
    assert sharding.assign_shards(spark.createDataFrame([], "doc_id long, text string"), 3).collect() == []

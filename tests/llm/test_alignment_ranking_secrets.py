"""Token alignment, lexical ranking and secret scans against plain-Python versions, on small rows made up for the tests."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter
from itertools import product

import pytest
import sentencepiece
from tokenizers import Tokenizer

from bidscope.llm import alignment, credentials, ranking

FOLDER = os.environ["TOKENIZER_DIR"]
BYTE_FILE, PIECE_FILE = (os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
# Made-up texts: odd white space, characters beyond ASCII, strings of special tokens, a literal space mark, repeats.
TEXTS = [None, "", " ", "  two  spaces ", "Don't STOP\n\n now", "ß é 中文 naïve", "a▁b", "<|endoftext|> <s> </s>", "x\x00y\t½", "same text", "same text"]
TEXTS += ["one long text of many words " * 400]
SCHEMA = "doc_id long, text string, block string, score string, rank int, spans string"


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "b", None, 1, "s") for i, t in enumerate(texts)], SCHEMA).repartition(3)


def tokens_of(text):
    """Both tokenizers' ids with their byte ranges, straight from the libraries; None where they don't spell the text out."""
    whole = Tokenizer.from_file(BYTE_FILE)
    whole.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=PIECE_FILE)
    raw = b" " + text.encode()
    a = whole.encode(" " + text, add_special_tokens=False)
    byte_of = {c: b for b, c in enumerate(alignment._byte_characters())}
    spelled = [
        [(i, bytes(byte_of[c] for c in t)) for i, t in zip(a.ids, a.tokens, strict=True)],
        [(i, bytes([i - 3]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()) for i in pieces.encode(text)],
    ]
    sides = []
    for side in spelled:
        if b"".join(s for _, s in side) != raw:
            return None
        at, ranges = 0, []
        for i, s in side:
            ranges.append((i, at, at + len(s)))
            at += len(s)
        sides.append(ranges)
    return sides


def expected_alignment(texts):
    sides = [tokens_of(t) if t else None for t in texts]
    links = [[(x[0], y[0]) for x, y in product(*s) if x[1] < y[2] and y[1] < x[2]] if s else [] for s in sides]
    documents = Counter(pair for found in links for pair in set(found))
    highest = {a: max(n for (b, _), n in documents.items() if b == a) for a, _ in documents}
    rows = []
    for number, (side, found) in enumerate(zip(sides, links, strict=True)):
        groups = ""
        if side:
            ends = sorted({x[2] for x in side[0]} & {x[2] for x in side[1]})
            parts = [["|".join(",".join(str(i) for i, a, b in s if lo <= a and b <= hi) for s in side)] for lo, hi in zip([0, *ends], ends)]
            groups = ";".join(p[0] for p in parts)
        best = sum(documents[pair] == highest[pair[0]] for pair in found)
        sizes = [len(s) for s in side] if side else [0, 0]
        rows.append((number, *sizes, groups.count(";") + 1 if groups else 0, len(found), best, sum(documents[p] for p in found), groups))
    return rows


@pytest.mark.parametrize("entries", [alignment.BLOCK_ENTRIES, 5])
def test_alignment_equals_plain_version(spark, monkeypatch, entries):
    monkeypatch.setattr(alignment, "BLOCK_ENTRIES", entries)
    texts = [t if t is None or len(t) < 1000 else t[:600] for t in TEXTS]
    rows = [tuple(r) for r in alignment.align_tokenizers(frame(spark, texts), BYTE_FILE, PIECE_FILE).collect()]
    assert sorted(rows) == expected_alignment(texts)


def test_word_cache_equals_the_piece_library():
    pieces, library = alignment.PieceTokens(PIECE_FILE), sentencepiece.SentencePieceProcessor(model_file=PIECE_FILE)
    assert pieces.by_word
    rng = random.Random(5)
    for _ in range(300):
        text = "".join(rng.choice(["a", "  ", " ", "\n", "the", "é", "中", "."]) for _ in range(rng.randint(1, 12)))
        assert pieces.ids(text).tolist() == library.encode(text), text


def test_packed_slots_round_trip():
    import numpy as np

    for docs in (1, 7, 8, 16, 100, 65_535):
        width = alignment._width(docs)
        for slots in (np.arange(docs), np.arange(0, docs, 17), np.array([docs - 1])):
            assert np.flatnonzero(alignment._unpack(alignment._pack(slots, width), width)).tolist() == slots.tolist()


def expected_ranking(texts, queries, k):
    def words(text):
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)

    docs = {i: Counter(words(t)) for i, t in enumerate(texts) if words(t)}
    n, total = len(docs), sum(sum(c.values()) for c in docs.values())
    out = []
    for item, text in queries:
        scored = []
        for doc, counts in docs.items():
            length, score = 50 + 50 * sum(counts.values()) * n // total, 0
            for word in set(words(text)) & set(counts):
                df = sum(word in c for c in docs.values())
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1)))
                score += weight * (1_000_000_000 * counts[word] // (1000 * counts[word] + 20 * length))
            if score > 0:
                scored.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("small", [False, True])
def test_ranking_equals_plain_version(spark, monkeypatch, small):
    if small:
        for name, size in (("BLOCK_LINKS", 9), ("TILE_WORDS", 3), ("TILE_DOCS", 4), ("TILE_QUERIES", 2)):
            monkeypatch.setattr(ranking, name, size)
    rng = random.Random(11)
    vocabulary = ["Alpha", "beta", "ÉTÉ", "中文", "x1", "gamma", "delta", "the", "the"]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 30))) for _ in range(60)] + TEXTS[:-1] + ["the " * 3000, "beta-beta_beta"]
    queries = [("q1", "alpha BETA, gamma!"), ("q2", "ÉTÉ été the"), ("q3", "nothing known"), ("q4", ""), ("q5", None), ("q6", "x1 中文 the delta")]
    items = spark.createDataFrame([(*q, 1) for q in queries], "item_id string, text string, doc_id int")
    rows = ranking.rank_documents(frame(spark, texts), items, k=7).collect()
    named = [q for q in queries if q[1]]
    assert sorted(tuple(r) for r in rows) == expected_ranking(texts, named, 7)


def test_nothing_to_rank_or_align(spark):
    none, items = frame(spark, []), spark.createDataFrame([("q", "word")], "item_id string, text string")
    assert ranking.rank_documents(none, items).count() == 0
    assert ranking.rank_documents(frame(spark, TEXTS), items.limit(0)).count() == 0
    assert alignment.align_tokenizers(none, BYTE_FILE, PIECE_FILE).count() == 0
    assert credentials.find_secrets(none).count() == 0


# Expressions with the meaning of the three main rules, and made-up text parts that nearly match them.
ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
PARTS = ["password", "Token", "secret", "api_key", "APIKEY", "passwd", " ", "=", ":", "'", '"', "AKIA", "ABCD1234", "0a1b2c3d4e5f6a7b"]
PARTS += ["é", "中", ".", "deadbeef", "\n", "==", "  ", "AK", "IA", "abcdefgh"]


def expected_spans(text):
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_secrets_equal_plain_expressions(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 14))) for _ in range(3000)] + ["", None, "x" * 300_000 + "secret=abcdefgh"]
    main = (credentials.ASSIGNED, credentials.ACCESS_KEY, credentials.HEX_DIGITS)
    rows = {r.doc_id: [tuple(s) for s in r.spans] for r in credentials.find_secrets(frame(spark, texts), main).collect()}
    assert [rows[i] for i in range(len(texts))] == [expected_spans(t or "") for t in texts]


def test_more_rules_leave_the_main_spans():
    # All secrets here are made up.
    text = "-----BEGIN RSA PRIVATE KEY----- ghp_" + "Z1" * 18 + " token: xoxb-1234567890-ab secret=abcdefgh"
    spans = credentials.Scanner(credentials.RULES).spans(text)
    assert {s[0] for s in spans} == {"private_key", "repository_token", "chat_token", "assign"}
    assert [s for s in spans if s[0] == "assign"] == expected_spans(text)


def test_longest_match_of_any_rule():
    rules = (credentials.Rule("odd", "", "abcd|bc(de)*|x{3,}y?"),)
    assert credentials.Scanner(rules).spans("zabcdede bcdede xxxxxy xx") == [("odd", 1, 5), ("odd", 9, 15), ("odd", 16, 22)]

"""Deduplication, scoring, license and benchmark operators against plain-Python versions on small, made-up texts."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from bidscope.llm import jaccard, licenses, passages, string_kernel, suffix_tree, winnowing

NOT_A_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text: str | None) -> str:
    return "".join(c.lower() if c.isascii() else c for c in text or "")


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """Random words with copies, near copies, shared passages, a null, empties, a repeated row and a long text."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdéß") for _ in range(rng.randint(2, 6))) for _ in range(3000)]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(60, 200))) for _ in range(30)]
    for base in texts[:10]:
        edited = base.split()
        edited[rng.randrange(len(edited))] = "changed"
        texts += [base, " ".join(edited), " ".join(rng.choice(words) for _ in range(40)) + " " + " ".join(base.split()[:58])]
    texts += [None, "", " \n\t", "one", "one two", "ONE  Two", "Released under the MIT License.", "!!", " ".join(rng.choice(words) for _ in range(9000))]
    rows = list(enumerate(texts))
    return [*rows, rows[3], (None, texts[5])]


@pytest.fixture(scope="module")
def docs(spark, corpus):
    return spark.createDataFrame([(i, t, i, "x") for i, t in corpus], "doc_id long, text string, start long, words string").repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


def test_jaccard_components_equal_all_pairs(docs, corpus, nothing):
    sets = {}
    for i, text in corpus:
        w = lower(text).split()
        if i is not None:
            sets[i] = {tuple(w[j : j + 3]) for j in range(max(1, len(w) - 2))} if w else set()
    smallest = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                smallest[a] = smallest[b] = min(smallest[a], smallest[b])
        if all(smallest[smallest[i]] == smallest[i] for i in sets):
            break
    got = jaccard.jaccard_components(docs, 3, 90).collect()
    assert len(got) == len(corpus)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == {i: (len(s), smallest[i]) for i, s in sets.items()}
    assert jaccard.jaccard_components(nothing, 3, 90).count() == 0


def test_links_between_two_nodes_find_every_component():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, (12, 400), dtype=np.uint64)
    sets = [np.unique(np.concatenate([b[: 400 - e], rng.integers(0, 2**63, e, dtype=np.uint64)])) for b in base for e in range(0, 60, 3)]

    def groups(pairs) -> set:
        parent = list(range(len(sets)))
        for i, j in pairs:
            a, b = parent[i], parent[j]
            parent = [min(a, b) if p in (a, b) else p for p in parent]
        return {tuple(i for i, p in enumerate(parent) if p == q) for q in set(parent)}

    def linked(i: int, j: int) -> bool:
        both = len(np.intersect1d(sets[i], sets[j]))
        return 100 * both >= 90 * (len(sets[i]) + len(sets[j]) - both)

    every = [(i, j) for i, j in itertools.combinations(range(len(sets)), 2) if linked(i, j)]
    assert groups(jaccard.links(sets, 90)) == groups(every)
    across = [(i, j) for i, j in every if i < 100 <= j]
    assert groups(jaccard.links(sets, 90, known=100)) == groups(across)


def test_passages_find_every_shared_run_of_fifty_words(docs, corpus, nothing):
    texts = {i: lower(t).split() for i, t in corpus if i is not None}
    first, expected = {}, set()
    for i, w in sorted(texts.items()):
        runs = {tuple(w[j : j + 50]) for j in range(len(w) - 49)}
        expected |= {i} if any(r in first for r in runs) else set()
        for r in runs:
            first.setdefault(r, i)
    found = passages.repeated_passages(docs).cache()
    rows = found.collect()
    got = {r.doc_id for r in rows}
    assert expected <= got <= set(range(30, 60))
    for r in rows:
        own, other = texts[r.doc_id][r.start :][: r.n_words], texts[r.source_id][r.source_start :][: r.source_words]
        assert r.n_words >= 50 and own[0] == other[0] and own[-1] == other[-1]
    cut = passages.without_passages(docs, found)
    assert cut.columns == docs.columns
    left = {r.doc_id: r.text for r in cut.collect()}
    assert all(left[i] == t for i, t in corpus if i is not None and i not in got)
    assert passages.repeated_passages(nothing).count() == 0


def test_passages_keep_every_part_that_counts(spark):
    new = (f"w{i}" for i in itertools.count())
    take = lambda n: [next(new) for _ in range(n)]
    a, b, c, d = take(50), take(20), take(60), take(100)
    texts = [a + take(19) + b, a + take(19) + b, c + take(22) + d, c + take(22) + d]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = sorted((r.doc_id, r.start, r.n_words, r.same) for r in passages.repeated_passages(docs).collect())
    assert got == [(1, 0, 50, 50), (3, 0, 60, 60), (3, 82, 100, 100)] or got == [(1, 0, 50, 50), (3, 0, 182, 160)]


def test_passages_are_found_where_earlier_documents_hold_their_parts(spark):
    new = (f"w{i}" for i in itertools.count())
    take = lambda n: [next(new) for _ in range(n)]
    a, b = take(45), take(45)
    texts = [take(30) + a + take(30), take(30) + b + take(30), *(take(30) + a + b + take(30) for _ in range(4))]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = passages.repeated_passages(docs).collect()
    assert {(r.doc_id, r.start, r.n_words) for r in rows} == {(i, 30, 90) for i in (3, 4, 5)}
    assert all(2 <= r.source_id < r.doc_id for r in rows)


def test_suffix_tree_base_is_exact_and_contexts_help(spark, docs, corpus, nothing):
    held_out = F.col("doc_id") % 4 == 1
    rows = suffix_tree.score_texts(docs, held_out).collect()
    tokens = lambda t: [*lower(t).split(), ""]
    seen = Counter(w for i, t in corpus if i is None or i % 4 != 1 for w in tokens(t))
    total, kinds = seen.total(), len(seen)
    expected = sorted((len(tokens(t)), sum(seen[w] > 0 for w in tokens(t)), round(sum(math.log10((seen[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in tokens(t)), 6)) for _, t in corpus)
    assert sorted((r.n_tokens, r.n_known, round(r.base_score, 6)) for r in rows) == expected
    assert {r.train_tokens for r in rows} == {total}
    repeated = spark.createDataFrame([(i, "a b c d " * 50 + str(i)) for i in range(40)], "doc_id long, text string")
    assert all(r.score > r.base_score + 50 for r in suffix_tree.score_texts(repeated, held_out).collect())
    assert suffix_tree.score_texts(nothing, held_out).count() == 0


def test_suffix_tree_uses_long_contexts_and_rare_runs(spark, monkeypatch):
    rng = random.Random(8)
    following = {c: rng.choice("abcd") for c in itertools.product("abcd", repeat=3)}
    texts = []
    for _ in range(40):
        words = [rng.choice("abcd") for _ in range(3)]
        while len(words) < 300:
            words.append(following[tuple(words[-3:])] if rng.random() < 0.8 else rng.choice("abcd"))
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in suffix_tree.score_texts(docs, F.col("doc_id") % 4 == 1).collect()}
    # Three words tell the next one in 85 of 100 places, which is 0.26 a word; two words leave more open.
    assert sum(r.score for r in rows.values()) > -0.35 * 300 * len(rows)
    monkeypatch.setattr(suffix_tree, "SENT", 3)
    for r in suffix_tree.score_texts(docs, F.col("doc_id") % 4 == 1).collect():
        assert (r.n_known, round(r.base_score, 6), round(r.score, 6)) == (rows[r.doc_id].n_known, round(rows[r.doc_id].base_score, 6), round(rows[r.doc_id].score, 6))


def test_toxicity_tells_held_out_texts_apart(spark, nothing):
    rng = random.Random(2)
    syllables = ["an", "the", "er", "on", "re", "ti", "es", "or", "te", "of", "ed", "is"]
    word = lambda: "".join(rng.choice(syllables) for _ in range(rng.randint(1, 4)))
    # Made-up texts; the toxic ones hold mild insults.
    insults = ["numpty", "dunce", "buffoon"]
    rows = [(i, " ".join([word() for _ in range(60)] + [rng.choice(insults) for _ in range(2 * (i % 3 == 0))]), int(i % 3 == 0)) for i in range(900)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(5000, None), (5001, ""), (5002, "the buf.foon is on the buf-foon")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(None, 1), (3, None)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in string_kernel.toxicity_scores(docs, labels).collect()}
    held = [(got[i].predicted, y) for i, _, y in rows if got[i].held_out]
    assert len(held) > 100 and sum(p == y for p, y in held) > 0.95 * len(held)
    assert got[5000].predicted == got[5001].predicted == 0 and got[5002].score > got[5001].score
    assert {r.score for r in string_kernel.toxicity_scores(docs, labels.where("toxic = 1")).collect()} == {0.0}
    assert string_kernel.toxicity_scores(nothing, labels).count() == 0


def test_toxicity_learns_from_the_end_of_long_texts(spark):
    # Made-up texts; the toxic ones end with a mild insult.
    rows = [(i, "the other one is on the table " * 400 + ("numpty" if i % 2 else "person"), i % 2) for i in range(200)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int")
    got = string_kernel.toxicity_scores(docs, labels).where("held_out").collect()
    assert len(got) > 20 and all(r.predicted == r.doc_id % 2 for r in got)


def test_license_places_and_labels(spark, nothing):
    texts = ["Released under the MIT License.", "cc by nc CC BY-NC and apache license, version 2.0", "under the", None, "", "GNU General Public License, version 3; under the mit license" * 2]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    for i, text in enumerate(texts):
        words, places = NOT_A_WORD.findall(lower(text)), []
        for phrase in licenses.BASE_PHRASES:
            p = phrase.split()
            places += [j for j in range(len(words)) if words[j : j + len(p)] == p]
        assert (rows[i].n_words, rows[i].n_base) == (len(words), len(places))
        assert (rows[i].first_word, rows[i].last_word) == ((min(places), max(places)) if places else (None, None))
    assert rows[1].base_labels == "apache-2,cc-by-nc" and rows[5].labels == "gpl-3,mit" and rows[2].labels == ""
    assert licenses.scan_licenses(nothing).count() == 0


@pytest.mark.parametrize("sent", [1 << 20, 0])
def test_contamination_equals_plain_search(spark, docs, corpus, nothing, monkeypatch, sent):
    monkeypatch.setattr(winnowing, "SENT_HASHES", sent)
    items = [(1, " ".join(corpus[0][1].split()[5:30])), (2, " ".join(corpus[1][1].split()[:10])), (3, "one two"), (4, None), (5, "!?"), (1, "mit license")]
    spans = defaultdict(set)
    for i, text in items:
        w = NOT_A_WORD.findall(lower(text))
        n = min(10, len(w))
        for j in range(len(w) - n + 1 if n else 0):
            spans[tuple(w[j : j + n])].add(i)
    expected = []
    for i, text in corpus:
        w, hit, found = NOT_A_WORD.findall(lower(text)), set(), set()
        for n in {len(s) for s in spans}:
            for j in range(len(w) - n + 1):
                if tuple(w[j : j + n]) in spans:
                    hit |= set(range(j, j + n))
                    found |= spans[tuple(w[j : j + n])]
        digest = hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
        expected.append((i, len(w), len(hit), len(found), digest, bool(hit)))
    tests = spark.createDataFrame(items, "item_id long, text string")
    assert sorted(map(tuple, winnowing.contamination(docs, tests).collect()), key=str) == sorted(expected, key=str)
    assert winnowing.contamination(nothing, tests).count() == 0
    assert winnowing.contamination(docs, tests.where("false")).where("contaminated").count() == 0


def test_short_items_reject_no_documents(spark):
    words = "one two three four five six seven eight nine ten eleven".split()
    docs = spark.createDataFrame([(1, "a text with one two in it"), (2, "x " + " ".join(words[1:]) + " y"), (3, " ".join(words[:9]))], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one two"), (2, " ".join(words)), (3, "text")], "item_id long, text string")
    assert sorted(r.doc_id for r in winnowing.without_contaminated(docs, items).collect()) == [1, 3]
    assert winnowing.without_contaminated(docs, items.where("item_id <> 2")).count() == 3


@pytest.mark.parametrize("length, every", [(100, 13), (100, 16), (300, 13)])
def test_passages_with_inserted_words_are_found(spark, length, every):
    # Made-up words; every later document has a word inserted after each few words of the passage.
    rng = random.Random(length + every)
    rows = []
    for n in range(25):
        core = [f"w{n}x{i}" for i in range(length)]
        edited = [w for i, word in enumerate(core) for w in ([f"new{n}x{i}", word] if i and i % every == 0 else [word])]
        around = [[f"{rng.getrandbits(40):x}" for _ in range(60)] for _ in range(4)]
        rows += [(2 * n, " ".join(around[0] + core + around[1])), (2 * n + 1, " ".join(around[2] + edited + around[3]))]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.source_id) for r in found} == {(2 * n + 1, 2 * n) for n in range(25)}


def test_copies_are_one_passage_of_the_first_document(spark):
    long, short = " ".join(f"w{i}" for i in range(70)), "only five words in this"
    rows = [(5, long), (3, long), (9, long), (3, long), (1, short), (2, short), (4, "")]
    got = {tuple(r) for r in passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {(5, 0, 70, 3, 0, 70, 70), (9, 0, 70, 3, 0, 70, 70)}


def test_stages_accept_any_extra_columns(spark):
    text = " ".join(f"w{i}" for i in range(60))
    names = ["hit_id", "hit_hash", "cut_id", "spans", "item", "source_id", "place", "seed", "words", "n_words", "score", "root", "text_hash"]
    rows = [(i, t, *[str(i)] * len(names)) for i, t in enumerate([text, "own " + text, None, "", "something else"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"{n} string" for n in names))
    items = spark.createDataFrame([("q", "w1 w2 w3 w4 w5 w6 w7 w8 w9 w10")], "item_id string, text string")
    assert sorted(r.doc_id for r in winnowing.without_contaminated(docs, items).collect()) == [2, 3, 4]
    left = passages.without_passages(docs, passages.repeated_passages(docs))
    assert left.columns == docs.columns and {r.doc_id: r.text for r in left.collect()} == {0: text, 1: "own", 2: None, 3: "", 4: "something else"}
    assert sorted(r.doc_id for r in jaccard.without_near_copies(docs, shingle_words=5, percent=80).collect()) == [0, 2, 3, 4]


def test_passage_search_keeps_no_table_that_it_has_read(spark, monkeypatch):
    left = set()

    class Watched(passages.RunTables):
        def write(self, df, name):
            left.add(name)
            return super().write(df, name)

        def drop(self, *names):
            left.difference_update(names)
            super().drop(*names)

    monkeypatch.setattr(passages, "RunTables", Watched)
    text = " ".join(f"word{i}" for i in range(80))
    found = passages.repeated_passages(spark.createDataFrame([(1, text), (2, f"other {text}")], "doc_id long, text string"))
    assert [(r.doc_id, r.source_id, r.n_words) for r in found.collect()] == [(2, 1, 80)]
    assert left == {"chained", "words"}

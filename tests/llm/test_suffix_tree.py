"""The suffix tree's scores against a plain tree built with dictionaries."""

import random
from collections import Counter
from math import log, log10

import pytest
from pyspark.sql import functions as F

from bidscope.llm.blocks import BLOCKS, BUCKET_BITS
from bidscope.llm.suffix_tree import DISCOUNT, DIVERGENCE, MIN_COUNT, _count, score_texts

END = "<end>"


def _symbols(text):
    return [*(text or "").lower().split(), END]


def _plain_tree(texts):
    """``(probability of a word after a context, longest context)`` by the rules in the module's description."""
    seen = [_symbols(t) for t in texts]
    longest = max(map(len, seen))
    counts = Counter(tuple(s[i : i + k]) for s in seen for k in range(1, longest + 1) for i in range(len(s) - k + 1))
    words = {run[0]: n for run, n in counts.items() if len(run) == 1}
    norm = sum(words.values()) + 0.5 * (len(words) + 1)
    states, growing = {}, {()}

    def chance(context, word):
        while context and context not in states:
            context = context[1:]
        if not context:
            return (words.get(word, 0) + 0.5) / norm
        shares, rest = states[context]
        return shares[word] if word in shares else rest * chance(context[1:], word)

    while growing:
        tried = {}
        for run, n in counts.items():
            if len(run) > 1 and n >= MIN_COUNT and run[1:-1] in growing and (len(run) == 2 or run[-1] in states[run[1:-1]][0]):
                tried.setdefault(run[:-1], {})[run[-1]] = n
        new, growing = {}, set()
        for context, following in tried.items():
            if context in states:
                continue
            shares = {w: (n - DISCOUNT) / counts[context] for w, n in following.items()}
            below = {w: chance(context[1:], w) for w in following}
            gain = sum(n * log(shares[w] / below[w]) for w, n in following.items())
            if gain >= DIVERGENCE and sum(shares.values()) < 1 and sum(below.values()) < 1:
                new[context] = shares, (1 - sum(shares.values())) / (1 - sum(below.values()))
                if sum(-n * log(shares[w]) for w, n in following.items()) >= DIVERGENCE:
                    growing.add(context)
        states.update(new)
    return chance, max(map(len, states), default=0)


@pytest.mark.parametrize("sent", [1 << 21, 40])
def test_scores_equal_those_of_a_plain_tree(spark, monkeypatch, sent):
    monkeypatch.setattr("bidscope.llm.suffix_tree.SENT", sent)
    draw = random.Random(5)
    follow = {}
    rows = [(0, None), (1, ""), (2, "Never seen before")]
    for i in range(3, 90):
        text = ["a", "b"]
        for _ in range(draw.randrange(60)):
            text.append(draw.choice(follow.setdefault(tuple(text[-2:]), draw.choices("abcdefgh", k=2))))
        rows.append((i, " ".join(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scores = {r.doc_id: r.score for r in score_texts(docs, F.col("doc_id") % 5 == 2).collect()}
    chance, longest = _plain_tree([t for i, t in rows if i % 5 != 2])
    assert longest >= 2
    for i, text in rows:
        symbols = _symbols(text)
        expected = sum(log10(chance(tuple(symbols[:k]), word)) for k, word in enumerate(symbols))
        assert scores[i] == pytest.approx(expected, abs=1e-6), (i, text)


@pytest.mark.parametrize("sent", [1 << 21, 3])
def test_base_scores_count_each_known_word_once(spark, monkeypatch, sent):
    monkeypatch.setattr("bidscope.llm.suffix_tree.SENT", sent)
    rows = [(i, " ".join(["x y x z", "y w"][i % 2 :] * 9) + f" only{i}") for i in range(40)] + [(None, None), (40, "new x"), (40, "new x")]
    scores = score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") >= 38).collect()
    counts = Counter(s for i, text in rows if i is None or i < 38 for s in _symbols(text))
    norm = counts.total() + 0.5 * (len(counts) + 1)
    expected = sorted(
        (-1 if i is None else i, len(_symbols(t)), sum(s in counts for s in _symbols(t)), sum(log10((counts[s] + 0.5) / norm) for s in _symbols(t))) for i, t in rows
    )
    found = sorted((-1 if r.doc_id is None else r.doc_id, r.n_tokens, r.n_known, r.base_score) for r in scores)
    assert found == [(*e[:3], pytest.approx(e[3])) for e in expected]


def test_runs_cross_the_shuffle_in_blocks(spark):
    """Two hundred thousand distinct pairs of words make at most one row for each bucket and task."""
    texts = [(" ".join(f"w{i * 7919 % 99991}v{i}" for i in range(k, k + 5000)),) for k in range(0, 200_000, 5000)]
    dealt = spark.createDataFrame(texts, "text string").coalesce(2).mapInArrow(_count(1), BLOCKS)
    assert dealt.count() <= 2 << BUCKET_BITS
    assert sum(len(b) // 8 for (b,) in dealt.select("key").collect()) == 200_000

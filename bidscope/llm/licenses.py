"""License notices found through a positional index of rare words, in DataFrame functions alone.

Each template is a phrase that its notice must hold, with a label. All words of
the templates are weighed by how few documents hold them (inverse document
frequency over the whole table). A document is looked up by each template's rarest
word: its postings in the document, less its place in the template, are the
possible starts. At each start the template's other words are intersected by
relative position, rarest first, until the whole phrase is verified. Documents
without any of the rarest words are passed over after one look.

The base templates are searched at all places. The other ones add labels. The
score is the rarity-weighted share of the best template that stands in one place:
1 for a whole notice, less for a cut or altered one, 0 without its rarest word.

Words are runs of digits, a-z and characters outside ASCII, with A-Z
lower-cased. Null and empty texts have none.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidscope.llm.winnowing import let, word_list

BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
NOTICE_PHRASES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "redistribution and use in source and binary forms": "bsd",
    "creative commons attribution": "cc-by",
    "boost software license": "bsl",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}


def word_rarity(words: DataFrame, vocabulary: list[str]) -> dict[str, float]:
    """Inverse document frequency of each word of ``vocabulary`` in ``words(words)``; as many rows as it has words."""
    held = words.select(F.explode(F.array_intersect("words", F.array(*map(F.lit, vocabulary)))).alias("word"))
    seen = {r["word"]: r["n"] for r in held.groupBy("word").agg(F.count("word").alias("n")).collect()}
    total = max([1, *seen.values()])
    return {w: log(1 + total / (1 + seen.get(w, 0))) for w in vocabulary}


def _starts(words: Column, places: Column, phrase: list[str], rarity: dict[str, float]) -> Column:
    """Where the whole phrase stands, from the places of its rarest word."""
    order = sorted(range(len(phrase)), key=lambda i: -rarity[phrase[i]])
    anchor = order[0]

    def whole(p: Column) -> Column:
        same = p["place"] >= anchor
        for i in order[1:]:
            same = same & (F.coalesce(F.get(words, p["place"] + (i - anchor)), F.lit("")) == phrase[i])
        return (p["word"] == phrase[anchor]) & same

    return F.transform(F.filter(places, whole), lambda p: p["place"] - anchor)


def _share(words: Column, places: Column, phrase: list[str], rarity: dict[str, float]) -> Column:
    """Largest rarity-weighted share of the phrase that stands around one place of its rarest word."""
    anchor = max(range(len(phrase)), key=lambda i: rarity[phrase[i]])
    total = sum(rarity[w] for w in phrase)

    def weight(p: Column) -> Column:
        held = F.lit(0.0)
        for i, word in enumerate(phrase):
            held = held + F.when(F.get(words, F.greatest(F.lit(-1), p["place"] + (i - anchor))) == word, rarity[word] / total).otherwise(0.0)
        return F.when(p["word"] == phrase[anchor], held).otherwise(0.0)

    return F.coalesce(F.array_max(F.transform(places, weight)), F.lit(0.0))


def scan_licenses(docs: DataFrame, base: dict[str, str] = BASE_PHRASES, notices: dict[str, str] = NOTICE_PHRASES) -> DataFrame:
    """One row per document of ``docs(doc_id, text)``.

    Columns: doc_id, n_words, n_base (places of all base phrases), first_word and
    last_word (smallest and largest of them), base_labels, labels, score.
    """
    words = docs.select("doc_id", word_list(F.col("text")).alias("words"))
    templates = [(phrase.split(), label) for phrase, label in [*base.items(), *notices.items()]]
    rarity = word_rarity(words, sorted({w for phrase, _ in templates for w in phrase}))
    anchors = sorted({max(phrase, key=lambda w: rarity[w]) for phrase, _ in templates})
    looked_up = F.array(*map(F.lit, anchors))

    def postings(ws: Column) -> Column:
        numbered = F.transform(ws, lambda w, i: F.struct(w.alias("word"), i.alias("place")))
        return F.filter(numbered, lambda p: F.array_contains(looked_up, p["word"]))

    none = F.array().cast("array<struct<word:string,place:int>>")
    placed = words.select("doc_id", "words", F.when(F.arrays_overlap("words", looked_up), let(F.col("words"), postings)).otherwise(none).alias("places"))
    starts = [_starts(F.col("words"), F.col("places"), phrase, rarity).alias(f"starts_{i}") for i, (phrase, _) in enumerate(templates)]
    score = F.greatest(*(_share(F.col("words"), F.col("places"), phrase, rarity) for phrase, _ in templates))
    some = F.size("places") > 0
    found = placed.select("doc_id", F.size("words").cast("bigint").alias("n_words"), F.when(some, F.struct(*starts, score.alias("score"))).alias("found"))

    def labels(n: int) -> Column:
        held = [F.when(F.size(f"found.starts_{i}") > 0, F.lit(label)) for i, (_, label) in enumerate(templates[:n])]
        return F.coalesce(F.array_join(F.array_sort(F.array_distinct(F.array_compact(F.array(*held)))), ","), F.lit(""))

    own = F.concat(*(F.coalesce(f"found.starts_{i}", F.array().cast("array<int>")) for i in range(len(base))))
    return found.select(
        "doc_id",
        "n_words",
        F.size(own).cast("bigint").alias("n_base"),
        F.array_min(own).cast("bigint").alias("first_word"),
        F.array_max(own).cast("bigint").alias("last_word"),
        labels(len(base)).alias("base_labels"),
        labels(len(templates)).alias("labels"),
        F.least(F.lit(1.0), F.coalesce("found.score", F.lit(0.0))).alias("score"),
    )

"""Benchmark decontamination by winnowing, in DataFrame functions alone.

Every run of ``GRAM`` words is hashed, and of each ``WINDOW`` neighbouring hashes
the smallest is kept. Two texts that share ``GRAM + WINDOW - 1 = SPAN`` words in a
row are certain to keep a hash in common, while only about two in ``WINDOW + 1``
places are ever joined. A hit is extended to the spans of ``SPAN`` words around it,
and these are compared word by word, so equal hashes of different words do no
harm. Items shorter than ``SPAN`` are one span each; for them each hash of their own
length is kept.

Words are runs of digits, a-z and characters outside ASCII, with A-Z
lower-cased. Null and empty texts have no words. An item without an id still
marks the words that it shares, but isn't among a document's items. Rows that
repeat a document get a row each.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidscope.llm.words import ascii_lower
from bidscope.session import materialize, run_dir

SPAN = 10
GRAM = 4
WINDOW = SPAN - GRAM + 1
SENT_HASHES = 1 << 20
PLACE_BITS = 30
PLACES = (1 << PLACE_BITS) - 1
NOT_A_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def word_list(text: Column) -> Column:
    """The words of a text; none where it is null."""
    return F.filter(F.split(ascii_lower(F.coalesce(text.cast("string"), F.lit(""))), NOT_A_WORD), lambda w: w != "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once per row, also where ``body`` uses it for every element of an array."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _places(n: Column) -> Column:
    """0 to n - 1, and nothing for less."""
    return F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))


def fingerprints(words: Column, gram: int, window: int) -> Column:
    """Kept hashes as numbers whose low ``PLACE_BITS`` bits say at which word they start.

    A tie goes to the first place, because the place makes up the low bits. Texts
    without a whole window have none.
    """

    def hashed(ws: Column) -> Column:
        def run(w: Column, i: Column) -> Column:
            following = [F.get(ws, i + k) for k in range(1, gram)]
            return F.xxhash64(w, *following).bitwiseAND(F.lit(~PLACES)).bitwiseOR(i.cast("bigint"))

        return F.slice(F.transform(ws, run), F.lit(1), F.greatest(F.lit(0), F.size(ws) - gram + 1))

    codes, width = let(words, hashed), 1
    while width < window:
        step = min(width, window - width)
        codes, width = let(codes, _pairwise_least(step)), width + step
    return codes if window == 1 else F.array_distinct(codes)


def _pairwise_least(step: int) -> Callable[[Column], Column]:
    """Each element or the one ``step`` later, whichever is less; doubling steps give the least of whole windows."""

    def least(codes: Column) -> Column:
        n = F.greatest(F.lit(0), F.size(codes) - step)
        return F.zip_with(F.slice(codes, F.lit(1), n), F.slice(codes, F.lit(step + 1), n), lambda a, b: F.least(a, b))

    return least


def _kept(rows: DataFrame, gram: int, window: int, *carry: str) -> DataFrame:
    """One row per kept hash: the carried columns, ``gram_hash`` and ``place``."""
    code = F.explode(fingerprints(F.col("words"), gram, window)).alias("code")
    return rows.select(*carry, code).select(
        *carry, F.col("code").bitwiseAND(F.lit(~PLACES)).alias("gram_hash"), F.col("code").bitwiseAND(F.lit(PLACES)).cast("int").alias("place")
    )


def shared_spans(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``(doc_id, text_hash, start, length, item_ids)``: places where a document holds a span of benchmark items.

    ``docs`` and ``items`` have doc_id or item_id, and text.
    """
    work = run_dir(docs.sparkSession, "winnowing")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select("doc_id", F.xxhash64(text).alias("text_hash"), word_list(F.col("text")).alias("words"))
    tests = items.select("item_id", word_list(F.col("text")).alias("words")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(SPAN))
    spans = materialize(
        tests.select("item_id", length.alias("length"), F.explode(_places(F.size("words") - length + 1)).alias("at"), "words")
        .select("item_id", "length", F.slice("words", F.col("at") + 1, F.col("length")).alias("span"))
        .groupBy("length", "span")
        .agg(F.collect_set("item_id").alias("item_ids")),
        f"{work}/spans",
    )
    found = None
    for n in [r["length"] for r in spans.select("length").distinct().orderBy("length").collect()]:
        gram, window = (GRAM, WINDOW) if n == SPAN else (n, 1)
        known = materialize(_kept(tests.where(length == n), gram, window).select("gram_hash").distinct(), f"{work}/hashes-{n}")
        more = _candidates(rows, known, n, gram, window)
        found = more if found is None else found.union(more)
    if found is None:
        return rows.select("doc_id", "text_hash", F.lit(0).alias("start"), F.lit(0).alias("length"), F.array("doc_id").alias("item_ids")).limit(0)
    return found.distinct().join(spans, ["length", "span"]).select("doc_id", "text_hash", "start", "length", "item_ids")


def _candidates(rows: DataFrame, known: DataFrame, n: int, gram: int, window: int) -> DataFrame:
    """``(doc_id, text_hash, start, length, span)`` of the ``n``-word spans around kept hashes that are in ``known``.

    Up to ``SENT_HASHES`` known hashes go to every task, and spans are cut where the
    words are. More are joined by shuffling hashes and places alone; the words of
    the documents with hits are then fetched again.
    """
    key = ["doc_id", "text_hash"]
    around = F.explode(F.sequence(F.greatest(F.lit(0), F.col("place") - (n - gram)), F.col("place"))).alias("start")
    if known.count() <= SENT_HASHES:
        near = _kept(rows, gram, window, *key, "words").join(F.broadcast(known), "gram_hash", "left_semi").select(*key, "words", around)
    else:
        hits = _kept(rows, gram, window, *key).join(known, "gram_hash", "left_semi").select(*key, around).distinct()
        places = hits.groupBy(*key).agg(F.collect_list("start").alias("starts")).toDF("hit_id", "hit_hash", "starts")
        same = F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_hash") == F.col("hit_hash"))
        near = rows.join(places, same).select(*key, "words", F.explode("starts").alias("start"))
    return near.select(*key, "start", F.lit(n).alias("length"), F.slice("words", F.col("start") + 1, n).alias("span"))


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """What every document of ``docs(doc_id, text)`` shares with ``items(item_id, text)``.

    Columns: doc_id, n_words, n_hit (words inside a shared span), n_items,
    items_sha256 (of the sorted, comma-joined item ids), contaminated.
    """
    key = ["doc_id", "text_hash"]
    spans = materialize(shared_spans(docs, items), f"{run_dir(docs.sparkSession, 'winnowing')}/shared")
    end = F.col("start") + F.col("length")
    reach = F.expr("max(start + length) over (partition by doc_id, text_hash order by start, length rows between unbounded preceding and 1 preceding)")
    words = spans.withColumn("new", F.greatest(F.lit(0), end - F.greatest("start", F.coalesce(reach, F.lit(0)))))
    hit = words.groupBy(*key).agg(F.sum("new").alias("n_hit"))
    ids = spans.select(*key, F.explode("item_ids").alias("item")).distinct()
    ids = ids.groupBy(*key).agg(F.array_sort(F.collect_set(F.col("item").cast("string"))).alias("ids"))
    per_text = hit.join(ids, hit["doc_id"].eqNullSafe(ids["doc_id"]) & (hit["text_hash"] == ids["text_hash"]), "left")
    per_text = per_text.select(hit["doc_id"].alias("hit_id"), hit["text_hash"].alias("hit_hash"), "n_hit", "ids")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    all_docs = docs.select("doc_id", F.xxhash64(text).alias("text_hash"), F.size(word_list(F.col("text"))).cast("bigint").alias("n_words"))
    n_hit, found = F.coalesce("n_hit", F.lit(0)).cast("bigint"), F.coalesce("ids", F.array().cast("array<string>"))
    return all_docs.join(per_text, F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_hash") == F.col("hit_hash")), "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size(found).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(found, ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def without_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that share no ``SPAN`` words in a row with ``items``, with all their columns.

    Shorter items reject nothing: their few words occur in clean documents too.
    """
    whole = items.where(F.size(word_list(F.col("text"))) >= SPAN)
    found = shared_spans(docs, whole).select(F.col("doc_id").alias("hit_id"), F.col("text_hash").alias("hit_hash")).distinct()
    found = materialize(found, f"{run_dir(docs.sparkSession, 'winnowing')}/documents")
    text = F.coalesce(docs["text"].cast("string"), F.lit(""))
    return docs.join(found, docs["doc_id"].eqNullSafe(found["hit_id"]) & (F.xxhash64(text) == found["hit_hash"]), "left_anti")

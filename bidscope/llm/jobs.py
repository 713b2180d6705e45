"""Runnable jobs over a corpus folder: ``job(spark, base_dir) -> DataFrame``.

``base_dir`` holds documents, benchmark, labels and embeddings as Parquet. Token
jobs take the folder of tokenizer files from ``TOKENIZER_DIR`` unless it is given.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope.llm import (
    alignment,
    bit_slices,
    credentials,
    jaccard,
    licenses,
    packing,
    passages,
    ranking,
    sharding,
    string_kernel,
    suffix_tree,
    token_files,
    winnowing,
)
from bidscope.session import run_dir
from bidscope.sources.tables import read_table

SHARDS = 24


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def find_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages of 50 words and more that an earlier document holds too, small edits allowed."""
    return passages.repeated_passages(read_table(spark, base_dir, "documents"))


def score_language_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log10 probability of every text by a suffix tree and by its unigram root; a fifth of the documents is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return suffix_tree.score_texts(read_table(spark, base_dir, "documents"), held_out)


def score_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability that each text is toxic; a fifth of the labels is never read."""
    return string_kernel.toxicity_scores(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))


def search_top_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five rows of the largest inner product with every fiftieth vector."""
    return bit_slices.top_inner_products(read_table(spark, base_dir, "embeddings"), k=5)


def scan_license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """License notices of every document, with their places and labels."""
    return licenses.scan_licenses(read_table(spark, base_dir, "documents"))


def pack_token_sequences(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document's token ids lies in training sequences of 1,024 ids."""
    pieces = packing.pack_documents(read_table(spark, base_dir, "documents"), _tokenizer("byte_bpe_50k.json", tokenizer_dir))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def write_token_ids(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes every document's token ids to binary files in the shared folder and reports what the files hold."""
    path = run_dir(spark, "token_files")
    token_files.write_token_files(read_table(spark, base_dir, "documents"), _tokenizer("word_bpe_49k.json", tokenizer_dir), path, closing=2)
    read = token_files.read_token_files(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return read.join(token_files.file_starts(spark, path), "file").select(
        "doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32"
    )


def link_near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.9 on three-word shingles."""
    return jaccard.jaccard_components(read_table(spark, base_dir, "documents"), shingle_words=3, percent=90)


def shard_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place in 24 shards, and its shard once there are 25."""
    return sharding.assign_shards(read_table(spark, base_dir, "documents"), SHARDS)


def find_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """What every document shares with benchmark items, in spans of ten words."""
    return winnowing.contamination(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def align_tokens(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and of a piece tokenizer share every text, with corpus-wide counts of their links."""
    files = _tokenizer("byte_bpe_50k.json", tokenizer_dir), _tokenizer("piece_bpe_32k.model", tokenizer_dir)
    shared = alignment.align_tokenizers(read_table(spark, base_dir, "documents"), *files, digest=True)
    return shared.withColumnRenamed("groups", "groups_sha256")


def find_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document: counts and a checksum of assigned values, access keys and hex digits, and all spans."""
    main = {rule.kind: f"n_{rule.kind}" for rule in (credentials.ASSIGNED, credentials.ACCESS_KEY, credentials.HEX_DIGITS)}
    found = credentials.find_secrets(read_table(spark, base_dir, "documents"))

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *(F.size(of(kind)).cast("long").alias(name) for kind, name in main.items()),
        F.sha2(credentials.span_text(of(*main)), 256).alias("base_sha256"),
        credentials.span_text(F.col("spans")).alias("spans"),
    )


def rank_for_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fifty documents that match the words of each benchmark item best."""
    return ranking.rank_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"), k=50)

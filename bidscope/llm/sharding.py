"""Shards by jump consistent hashing.

A document's shard depends on its doc_id and on the number of shards alone, and
no table of shards is kept. When a shard is appended, only the documents that go
to it move, which is the least fraction that keeps shards even.

Rows without a doc_id share one key, and so do rows that repeat one. A null text
has no bytes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidscope.llm.words import mix
from bidscope.session import materialize, run_dir

ROW_BYTES = 8
SLOT_ROWS = 20_000


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, from 0 to ``shards - 1``, of each 64-bit key.

    A key jumps from shard to shard, each jump drawn from its own random
    sequence, and stays where the next jump would leave the range.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")
    state = keys.astype(np.uint64)
    at, ahead = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        at[moving] = ahead[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[moving] >> np.uint64(33)).astype(np.float64) + 1
        ahead[moving] = ((at[moving] + 1) * (2.0**31 / draw)).astype(np.int64)
        moving = moving[ahead[moving] < shards]
    return at


def shard_of(doc_id: Column, shards: int) -> Column:
    """Shard number of each doc_id among ``shards``."""

    @F.pandas_udf("int")
    def jumped(ids: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(mix(ids.to_numpy(np.int64).view(np.uint64)), shards).astype(np.int32))

    return jumped(F.coalesce(doc_id.cast("bigint"), F.lit(-1)))


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """One row per document of ``docs(doc_id, text)`` with its place.

    Columns: doc_id, size (bytes of the text and ``ROW_BYTES``), text_crc32, law
    (``key``), shard, slot (from 0 without gaps in each shard, in a fixed order),
    grown_shard (the shard once another one is appended).

    Sizes, checksums and shards are written once, so that counting the rows of a
    shard and numbering them don't read the texts again.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        (F.octet_length(text) + ROW_BYTES).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    placed = rows.withColumns({"shard": shard_of(F.col("doc_id"), shards), "grown_shard": shard_of(F.col("doc_id"), shards + 1)})
    placed = materialize(placed, f"{run_dir(docs.sparkSession, 'shards')}/placed")
    run = (F.pmod(F.xxhash64("doc_id", "text_crc32", "size"), F.lit(1 << 20)) * F.greatest(F.lit(1), F.col("runs")) / (1 << 20)).cast("int")
    counts = placed.groupBy("shard").agg(F.ceil(F.count("shard") / SLOT_ROWS).alias("runs"))
    placed = placed.join(F.broadcast(counts), "shard").withColumn("run", run)
    sizes = placed.groupBy("shard", "run").agg(F.count("run").alias("n"))
    earlier = "sum(n) over (partition by shard order by run rows between unbounded preceding and 1 preceding)"
    starts = sizes.select("shard", "run", F.coalesce(F.expr(earlier), F.lit(0)).alias("start"))
    within = F.expr("row_number() over (partition by shard, run order by doc_id, text_crc32, size)")
    return (
        placed.withColumn("place", within)
        .join(starts, ["shard", "run"])
        .select(
            "doc_id",
            "size",
            "text_crc32",
            F.lit("key").alias("law"),
            "shard",
            (F.col("start") + F.col("place") - 1).cast("bigint").alias("slot"),
            "grown_shard",
        )
    )


def write_shards(docs: DataFrame, path: str, shards: int) -> None:
    """The documents as Parquet under ``path``, one folder per shard."""
    placed = docs.withColumn("shard", shard_of(F.col("doc_id"), shards))
    placed.write.partitionBy("shard").parquet(path)

"""Readers for the log and its side tables stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "ad_log",
    "log_lines",
    "app_catalog_lines",
    "stop_word_lines",
    "geocode_responses",
    "area_cache",
    "profile_store",
)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The typed bid log."""
    return read_table(spark, base_dir, "ad_log")

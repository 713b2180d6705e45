"""Writers for the job outputs: Parquet, partitioned JSON and text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_log_parquet(log: DataFrame, path: str) -> None:
    """The typed log as Snappy Parquet; fails if ``path`` exists."""
    log.write.mode("errorifexists").option("compression", "snappy").parquet(path)


def write_partitioned_json(counts: DataFrame, path: str) -> None:
    """Region counts as JSON in provincename/cityname folders; files hold only ``ct``."""
    counts.write.mode("errorifexists").partitionBy("provincename", "cityname").json(path)


def read_partitioned_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read back partitioned region counts with names as text (an empty name reads as NULL)."""
    schema = "ct bigint, provincename string, cityname string"
    return spark.read.schema(schema).option("basePath", path).json(path)


def write_text_lines(lines: DataFrame, path: str) -> None:
    """A single ``value`` column as text files."""
    lines.write.mode("errorifexists").text(path)

"""Session helpers: shared work folders, written side tables and written intermediates.

Jobs that write results or cut lineage need a folder every executor can
reach. The cluster names one in ``spark.checkpoint.dir``; where it is unset, a
folder in the session's warehouse, which executors share too, takes its place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder: ``spark.checkpoint.dir``, or one in the warehouse."""
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or f"{warehouse}/_checkpoints")
        path = spark.sparkContext.getCheckpointDir()
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/bidscope/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and read it back.

    The written table survives executor loss and cuts lineage, so results that
    feed several consumers are computed once.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


class RunTables:
    """Intermediate tables of one run, in a fresh folder under the shared one.

    A table can be dropped by name once nothing reads it any more; nothing that
    this object didn't write itself can be.
    """

    def __init__(self, spark: SparkSession, job: str):
        self._spark, self._folder, self._names = spark, run_dir(spark, job), set()

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` as a written table, see ``materialize``; Spark removes the shuffle files behind it at once."""
        conf = self._spark.conf
        before = conf.get(SHUFFLE_CLEANUP, "false")
        conf.set(SHUFFLE_CLEANUP, "true")
        try:
            table = materialize(df, f"{self._folder}/{name}")
        finally:
            conf.set(SHUFFLE_CLEANUP, before)
        self._names.add(name)
        return table

    def drop(self, *names: str) -> None:
        """Delete tables written before under these names."""
        for name in names:
            self._names.remove(name)
            path = self._spark._jvm.org.apache.hadoop.fs.Path(f"{self._folder}/{name}")
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)


def side_table(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder, for use as the smaller side of a join.

    Spark knows a written table's size in bytes: it broadcasts a small one and
    shuffles a large one, and it can then split hot keys of the other side.
    """
    return materialize(df, f"{run_dir(df.sparkSession, name)}/table")


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a Parquet table can be read at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return False
        raise

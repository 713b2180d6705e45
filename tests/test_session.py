"""Written tables of one run."""

import pytest

from bidscope.session import RunTables


def test_run_tables_drop_only_what_they_wrote(spark):
    first, second = RunTables(spark, "drop"), RunTables(spark, "drop")
    assert first.write(spark.range(3), "kept").count() == 3
    gone = first.write(spark.range(4), "gone")
    other = second.write(spark.range(5), "gone")
    path = gone.inputFiles()[0]
    first.drop("gone")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(path)
    assert other.count() == 5
    for name in ("gone", "never written", "../gone"):
        with pytest.raises(KeyError):
            first.drop(name)

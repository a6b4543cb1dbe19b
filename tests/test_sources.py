"""Tests for reading and writing files. Edge-case strings are synthetic."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, lit

from tests.support.compare import assert_same_rows
from tests.support.frames import column, get_data_file_mtimes, frame
from trackmill.session import broadcast_limit, settings
from trackmill.sources import parquet, publishing, scratch
from trackmill.sources.versioned import AppendTable, MergedTable, SnapshotTable


def write(path: Path, content: str) -> str:
    path.write_bytes(content.encode())
    return str(path)


def make_failing_df(spark):
    return spark.range(9).filter(assert_true(col("id") < 8).isNull())


def test_overwrite_replaces_rows_and_marks_completion(spark, tmp_path):
    path = str(tmp_path / "table")
    assert parquet.get_completion_time(spark, path) is None
    parquet.overwrite_parquet(spark.range(5), path)
    parquet.overwrite_parquet(spark.range(2), path)
    assert sorted(column(parquet.read_parquet(spark, path), "id")) == [0, 1]
    assert parquet.get_completion_time(spark, path) is not None


def test_partition_overwrite_preserves_other_partitions(spark, tmp_path):
    path = str(tmp_path / "table")
    schema = "v string, k int"
    parquet.overwrite_parquet(
        frame(spark, schema, [("a", 1), ("b", 2), ("c", 3)]), path, "k"
    )
    mtimes_before = get_data_file_mtimes(f"{path}/k=1")
    parquet.overwrite_partitions(
        frame(spark, schema, [("B", 2), ("D", 4)]), path, "k", emptied=[3]
    )
    assert_same_rows(spark.read.parquet(path).collect(), [("a", 1), ("B", 2), ("D", 4)])
    assert get_data_file_mtimes(f"{path}/k=1") == mtimes_before


def test_failed_commit_preserves_latest_snapshot(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    for num_rows in range(1, 6):
        table.commit(spark.range(num_rows))
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        table.commit(make_failing_df(spark))
    assert table.read().count() == 5


def test_append_commit_is_idempotent_per_version(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    table.commit(spark.range(2), 0)
    table.commit(spark.range(2, 3), 1)
    table.commit(spark.range(50), 1)
    assert sorted(column(table.read(), "id")) == [0, 1, 2]


def test_merged_table_compaction_limits_read_and_write_amplification(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path), lambda df: df.distinct(), fan_in=3)
    for version in range(26):
        table.commit(spark.range(version, version + 1, numPartitions=1), version)
    assert sorted(column(table.read(), "id")) == list(range(26))
    assert len(table.read().inputFiles()) == 6
    assert spark.read.parquet(f"{tmp_path}/version-*").count() == 18 + 6 * 3 + 2 * 9


def test_failed_write_or_audit_leaves_published_table_unchanged(spark, tmp_path):
    def fail_audit(df):
        raise ValueError(f"only {df.count()} rows")

    path = str(tmp_path / "table")
    publishing.publish(spark.range(5), path, source="first")
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        publishing.publish(make_failing_df(spark), path)
    with pytest.raises(ValueError, match="only 2 rows"):
        publishing.publish(spark.range(2), path, audit=fail_audit)
    assert spark.read.parquet(path).count() == 5 and publishing.is_built_from(
        spark, path, "first"
    )
    assert (
        publishing.publish(spark.read.parquet(path).filter("id < 3"), path).count() == 3
    )
    assert not publishing.is_built_from(spark, path, "first")


def test_measure_reports_uncompressed_size(spark):
    stats = scratch.measure(
        spark.range(100).withColumn("s", lit("x" * 1000)), top=F.max("id")
    )
    assert (stats.rows, stats.metrics) == (100, {"top": 99})
    assert 100_000 < stats.size_bytes < 110_000
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64KB"}):
        assert broadcast_limit(spark) == 65_536
        assert not stats.fits_broadcast


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    session = Mock()
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(session)
    session.conf.get.return_value = "hdfs:///shared/"
    assert scratch.new_scratch_path(session, "job").startswith("hdfs:///shared/job-")

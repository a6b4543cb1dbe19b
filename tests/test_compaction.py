"""Tests for change log compaction, including recovery from failures during publishing."""

from itertools import count

import pytest
from pyspark.sql.functions import lit

from tests.support.compare import assert_same_rows
from tests.support.frames import get_data_file_mtimes
from trackmill.changes.compaction import PARTITION_COLUMN, UpdateLog
from trackmill.sources import publishing


def test_compaction_recovers_from_failures_between_moves(hostile, lake):
    log = UpdateLog(lake)
    updates = hostile.table("track_updates")
    log.append(updates)
    counts = log.files_per_day()
    open_partition = f"{log.path}/{PARTITION_COLUMN}={max(counts)}"
    open_mtimes = get_data_file_mtimes(open_partition)
    move = publishing.move
    call_counter = count()

    def flaky_move(*args):
        if next(call_counter) in (1, 3):
            raise OSError("stopped")
        move(*args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(publishing, "move", flaky_move)
        for _ in range(2):
            with pytest.raises(OSError, match="stopped"):
                log.compact()
        log.compact()

    assert max(counts.values()) > 20
    assert log.files_per_day() == dict.fromkeys(counts, 1) | {
        max(counts): len(open_mtimes)
    }
    assert get_data_file_mtimes(open_partition) == open_mtimes
    assert_same_rows(log.read().drop(PARTITION_COLUMN).collect(), updates.collect())
    compacted_mtimes = get_data_file_mtimes(log.path)
    assert log.compact() == [] and get_data_file_mtimes(log.path) == compacted_mtimes


def test_compaction_splits_large_partition_and_preserves_extra_columns(hostile, lake):
    log = UpdateLog(lake)
    updates = hostile.table("track_updates").withColumn("via", lit("api"))
    log.append(updates.filter("day(received_at) IN (30, 31)"))
    [day] = log.compact(rows_per_file=25)
    assert 1 < log.files_per_day()[day] < 10
    assert log.compact(rows_per_file=25) == []
    assert (
        lake.spark.read.parquet(f"{log.path}/{PARTITION_COLUMN}={day}").first().via
        == "api"
    )

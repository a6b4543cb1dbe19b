"""Test streaming jobs against their SQL definitions across restarts, crashes and replays."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support.catalogues import SCHEMAS
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.frames import column, get_data_file_mtimes, table
from trackmill.plans.gold import GOLD_TABLES
from trackmill.session import settings
from trackmill.sources import versioned
from trackmill.sources.csv_exports import write_export
from trackmill.sql_definitions import SqlDefinitions
from trackmill.streaming.activity import EditSessionsStream, GenreWindowsStream
from trackmill.streaming.alerts import BucketCrossingsStream
from trackmill.streaming.arrivals import read_file_stream
from trackmill.streaming.job import LateDataError
from trackmill.streaming.medallion import SilverTracksStream
from trackmill.streaming.updates import TrackStateStream, UpdateLogStream

DEFINITIONS = SqlDefinitions()
FEED_JOBS = [
    UpdateLogStream,
    TrackStateStream,
    GenreWindowsStream,
    BucketCrossingsStream,
    EditSessionsStream,
]
NOON = datetime(2026, 1, 5, 12)


class LandingFolder:
    """A landing directory that receives a table's rows one Parquet file at a time."""

    def __init__(self, folder: Path, name: str) -> None:
        self.folder = folder / "landing"
        self.schema = SCHEMAS[name]
        self.folder.mkdir()

    def land(self, rows) -> None:
        file_name = f"{len(list(self.folder.iterdir()))}.parquet"
        pq.write_table(pa.Table.from_pylist(rows, self.schema), self.folder / file_name)

    def deliver(self, job, rows) -> None:
        """Write `rows` to a new file and run `job` until all available input is processed."""
        self.land(rows)
        self.resume(job)

    def resume(self, job) -> None:
        job.drain(read_file_stream(job.lake.spark, str(self.folder), job.input_schema))


def read_rows(catalogue, name):
    return pq.read_table(f"{catalogue.folder}/{name}.parquet").to_pylist()


def make_upsert(update_id, event_minute, arrives=None, **fields):
    """Build an upsert with an event time `event_minute` minutes after noon."""
    return {
        "update_id": update_id,
        "id": "t",
        "op": "upsert",
        "id_artists": "['a']",
        "changed_at": NOON + timedelta(minutes=event_minute),
        "received_at": NOON + timedelta(minutes=arrives or event_minute),
        **fields,
    }


def test_silver_stream_ingests_csv_files_across_restart(hostile, lake, tmp_path):
    landing = tmp_path / "landing"
    for index, split in enumerate(
        hostile.table("raw_tracks").randomSplit([1.0, 1.0], seed=0)
    ):
        write_export(split.repartition(2), str(landing / str(index)))
        job = SilverTracksStream(lake)
        job.drain(
            read_file_stream(lake.spark, str(landing), job.input_schema, "csv", 1)
        )
    assert_matches_sql(
        job.read(), DEFINITIONS.statement("clean_tracks"), hostile.folder
    )


@pytest.mark.parametrize("job_type", FEED_JOBS)
def test_feed_job_recovers_from_crash_at_every_commit(
    hostile, lake, at_scale, tmp_path, job_type
):
    def make_job():
        needs_artists = job_type is GenreWindowsStream
        return (
            job_type(lake, hostile.unique_artists())
            if needs_artists
            else job_type(lake)
        )

    crashed_targets = set()
    original_move = versioned.move

    def crash_before_and_after_each_move(spark, source, target):
        if target in crashed_targets:
            original_move(spark, source, target)
        crashed_targets.add(target)
        raise OSError("crashed")

    landing = LandingFolder(tmp_path, "track_updates")
    rows = sorted(
        read_rows(hostile, "track_updates"), key=lambda row: row["received_at"]
    )
    landing.deliver(make_job(), rows[:200])
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(versioned, "move", crash_before_and_after_each_move)
        with pytest.raises(StreamingQueryException, match="crashed"):
            landing.deliver(make_job(), rows[200:450])
        while True:
            try:
                landing.resume(make_job())
                break
            except StreamingQueryException as error:
                assert "crashed" in str(error)

    job = make_job()
    landing.deliver(job, rows[450:])
    job.flush()
    assert_matches_sql(job.read(), DEFINITIONS.statement(job.name), hostile.folder)


def test_processes_batch_incrementally_and_drops_very_late_duplicate(lake, tmp_path):
    landing = LandingFolder(tmp_path, "track_updates")
    job = TrackStateStream(lake)
    history = [
        make_upsert(n, n, id=f"t{n}", release_date="1999", name="first")
        for n in range(3000)
    ]
    landing.deliver(job, history)
    mtimes_before = get_data_file_mtimes(job.table.path)
    duplicate = make_upsert(7, 900_000, id="t7", release_date="1999", name="altered")
    landing.land([duplicate, make_upsert(5000, 900_000, release_date="1999")])

    stream = read_file_stream(lake.spark, str(landing.folder), job.input_schema)
    [query] = job.start(stream, availableNow=True)
    query.awaitTermination()
    assert [state.numRowsUpdated for state in query.lastProgress.stateOperators] == [2]
    written_files = dict(
        get_data_file_mtimes(job.table.path).items() - mtimes_before.items()
    )
    assert column(lake.spark.read.parquet(*map(str, written_files)), "update_id") == [
        5000
    ]
    assert column(job.read().filter("id = 't7'"), "name") == ["first"]


def test_late_upsert_merges_two_sessions(spark, lake, tmp_path):
    landing = LandingFolder(tmp_path, "track_updates")
    job = EditSessionsStream(lake)
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Chatham"}):
        landing.deliver(job, [make_upsert(1, 0), make_upsert(2, 60)])
        assert job.read().count() == 2
        job.flush()
        landing.deliver(job, [make_upsert(3, 30, arrives=1400, id="other")])
        assert job.read().collect() == [("a", NOON, NOON + timedelta(hours=1), 3, 2)]


def test_input_after_flush_does_not_duplicate_windows(spark, lake, tmp_path):
    artists = table(spark, "raw_artists", {"id": "a", "genres": "['dub']"})
    landing = LandingFolder(tmp_path, "track_updates")
    job = GenreWindowsStream(lake, artists)
    for n in (1, 2):
        landing.deliver(job, [make_upsert(n, n, popularity=str(n))])
        job.flush()
    window_starts = [NOON - timedelta(hours=hours) for hours in (0, 6, 12, 18)]
    assert_same_rows(
        job.read().collect(), [(start, "dub", 2, 1.5) for start in window_starts]
    )


def test_alerts_wait_for_out_of_order_upserts(lake, tmp_path):
    landing = LandingFolder(tmp_path, "track_updates")
    job = BucketCrossingsStream(lake)
    day = 24 * 60
    later_by_id = make_upsert(2, 0, arrives=day, popularity="95")
    landing.deliver(job, [later_by_id, make_upsert(3, day, popularity="96")])
    landing.deliver(job, [later_by_id])
    earlier_by_id = make_upsert(1, 0, arrives=day, popularity="10")
    landing.deliver(job, [earlier_by_id, make_upsert(4, day + 1, popularity="97")])
    assert job.read().collect() == [(2, "t", NOON, "Low", "Top Hits", "up")]


def test_upserts_older_than_finalised_alerts_raise_but_newer_ones_are_processed(
    lake, tmp_path
):
    landing = LandingFolder(tmp_path, "track_updates")
    job = BucketCrossingsStream(lake)
    landing.deliver(
        job, [make_upsert(1, 0, popularity="10"), make_upsert(2, 60, popularity="30")]
    )
    job.flush()
    with pytest.raises(LateDataError, match="out of arrival order"):
        landing.deliver(
            job,
            [
                make_upsert(3, 10, 70, popularity="95"),
                make_upsert(4, 80, popularity="5"),
            ],
        )
    job.flush()
    alerts = job.read().select("update_id", "old_bucket", "new_bucket").collect()
    assert_same_rows(alerts, [(2, "Low", "Medium"), (4, "Medium", "Low")])


def test_tracks_sharing_a_state_row_keep_independent_scores(
    lake, tmp_path, monkeypatch
):
    landing = LandingFolder(tmp_path, "track_updates")
    job = BucketCrossingsStream(lake)
    original_start, queries = job._start, {}

    def start_spy(name, *args):
        queries[name] = original_start(name, *args)
        return queries[name]

    monkeypatch.setattr(job, "_start", start_spy)
    count, days_later = 3000, 3 * 24 * 60
    inserts = [
        make_upsert(n, 0, id=f"t{n}", popularity=str(10 + n % 2 * 85))
        for n in range(count)
    ]
    updates = [
        make_upsert(count + n, days_later, id=f"t{n}", popularity="95")
        for n in range(count)
    ]
    landing.deliver(job, inserts + updates)
    job.flush()
    alerts = job.read().select("id", "old_bucket", "new_bucket").collect()
    assert_same_rows(alerts, [(f"t{n}", "Low", "Top Hits") for n in range(0, count, 2)])
    assert (
        0 < queries["alerts"].lastProgress.stateOperators[0].numRowsTotal < 0.8 * count
    )

"""Tests for stored tables under replayed, incremental and interrupted updates."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.frames import column, get_data_file_mtimes, table
from trackmill.changes import daily_summary
from trackmill.changes.history import track_history
from trackmill.changes.merge import ArtistStore, TrackStore
from trackmill.changes.year_partitions import TracksByYear
from trackmill.operators.joins import JoinSalter
from trackmill.plans.silver import clean_tracks
from trackmill.session import settings
from trackmill.sources import versioned
from trackmill.sql_definitions import SqlDefinitions

DEFINITIONS = SqlDefinitions()


def update(update_id, track_id, day, arrives=None, **fields):
    """Build a change record dated January 2026: an upsert if `fields` are given, else a delete."""
    return {
        "update_id": update_id,
        "id": track_id,
        "op": "upsert" if fields else "delete",
        "changed_at": datetime(2026, 1, day),
        "received_at": datetime(2026, 1, arrives or day),
        **fields,
    }


def make_silver_tracks(spark, **release_dates):
    rows = [
        {"id": track_id, "release_date": value}
        for track_id, value in release_dates.items()
    ]
    return clean_tracks(table(spark, "raw_tracks", *rows))


@pytest.mark.parametrize("backwards", [False, True])
@pytest.mark.parametrize(
    "store_type, export, definition",
    [
        (TrackStore, "silver_tracks", "silver_tracks_upsert"),
        (ArtistStore, "unique_artists", "silver_artists_patch"),
    ],
)
def test_daily_merges_match_single_merge(
    hostile, lake, store_type, export, definition, backwards
):
    store = store_type(lake)
    feed = hostile.table(store_type.feed_name)
    store.load(getattr(hostile, export)())
    received_date = col("received_at").cast("date")
    for (day,) in sorted(
        feed.select(received_date).distinct().collect(), reverse=backwards
    ):
        store.merge(feed.filter(received_date == day))
    for _ in range(2):
        assert_matches_sql(
            store.read(), DEFINITIONS.statement(definition), hostile.folder
        )
        store.merge(feed)


def test_small_merge_writes_only_changed_rows(hostile, lake):
    store = TrackStore(lake)
    store.load(hostile.silver_tracks())
    mtimes_before = get_data_file_mtimes(lake.root)
    assert store.read().count() == hostile.silver_tracks().count()
    store.merge(table(lake.spark, "track_updates", update(1, "t0", 5)))
    written_files = dict(
        get_data_file_mtimes(lake.root).items() - mtimes_before.items()
    )
    assert lake.spark.read.parquet(*map(str, written_files)).count() == 1


def test_late_upsert_does_not_restore_deleted_track(spark, lake):
    store = TrackStore(lake)
    store.load(make_silver_tracks(spark, a="1990", b="1991"))
    store.merge(table(spark, "track_updates", update(2, "a", 6)))
    store.merge(
        table(spark, "track_updates", update(1, "a", 5, 9, release_date="1992"))
    )
    assert column(store.read(), "id") == ["b"]


def test_interrupted_merge_preserves_previous_version(spark, lake):
    def failing_move(*args):
        raise OSError("stopped")

    store = TrackStore(lake)
    delete_df = table(spark, "track_updates", update(1, "a", 5))
    store.load(make_silver_tracks(spark, a="1990"))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(versioned, "move", failing_move)
        store.merge(delete_df)
    assert column(store.read(), "id") == ["a"]
    store.merge(delete_df)
    assert store.read().count() == 0


def test_history_creates_versions_only_for_tracked_changes(spark):
    unchanged_fields = {"release_date": "1990", "popularity": "5"}
    updates = table(
        spark,
        "track_updates",
        update(1, "a", 5, 20, **unchanged_fields),
        update(2, "a", 6, tempo="99", **unchanged_fields),
        update(3, "a", 7),
        update(4, "a", 8),
        update(5, "a", 9, **unchanged_fields),
        update(6, "a", 9, release_date="1990"),
        update(7, "a", 10, release_date="unknown"),
    )
    versions = track_history(updates).orderBy("version_no").collect()
    intervals = [
        (v.update_id, v.valid_from.day, v.valid_to and v.valid_to.day) for v in versions
    ]
    assert intervals == [(1, 5, 7), (5, 9, 9), (6, 9, None)]


def test_daily_summary_updates_incrementally(hostile, lake):
    silver = hostile.silver_tracks()
    updates = hostile.table("track_updates")
    updates_before_noon = updates.filter("received_at < '2026-01-31 12:00'")
    daily_summary.update_daily_summary(silver, updates_before_noon, lake)
    prior_partition = f"{lake.gold(daily_summary.TABLE)}/as_of_date=2026-01-30"
    mtimes_before = get_data_file_mtimes(prior_partition)

    summary = daily_summary.update_daily_summary(
        silver, updates, lake, since=date(2026, 1, 31)
    )
    assert_matches_sql(
        summary, DEFINITIONS.statement("incremental_decade_summary"), hostile.folder
    )
    assert mtimes_before and get_data_file_mtimes(prior_partition) == mtimes_before


def test_daily_summary_resumes_from_day_without_tracks(spark, lake):
    silver = make_silver_tracks(spark, a="1990")
    reinsert = update(2, "a", 6, release_date="2001", popularity="7")
    updates = table(spark, "track_updates", update(1, "a", 5), reinsert)
    daily_summary.update_daily_summary(silver, updates, lake)
    summary = daily_summary.update_daily_summary(
        silver, updates, lake, since=date(2026, 1, 6)
    )
    assert summary.collect() == [(date(2026, 1, 6), 2000, 1, 7.0)]


@pytest.mark.parametrize("since", [None, date(2026, 1, 6)])
def test_corrected_feed_removes_stale_partitions(spark, lake, since):
    silver = make_silver_tracks(spark, a="1990")
    updates = [update(1, "b", 5), update(2, "b", 6)]
    daily_summary.update_daily_summary(
        silver, table(spark, "track_updates", *updates), lake
    )
    corrected_feed = table(spark, "track_updates", updates[0])
    summary = daily_summary.update_daily_summary(silver, corrected_feed, lake, since)
    assert column(summary, "as_of_date") == [date(2026, 1, 5)]


def test_refresh_rewrites_only_changed_year_partitions(spark, lake):
    silver = make_silver_tracks(
        spark, moves="1990", resent="1991", stale="1992", quiet="1993"
    )
    updates = table(
        spark,
        "track_updates",
        update(1, "stale", 8, release_date="1992", name="newer"),
        update(2, "stale", 7, 20, release_date="1992", name="older"),
        update(3, "moves", 20, release_date="1995"),
        update(4, "resent", 20, release_date="1991"),
    )
    tracks = TracksByYear(lake)
    delivery_start = datetime(2026, 1, 20)
    tracks.load(silver, updates, before=delivery_start)
    mtimes_before = get_data_file_mtimes(tracks.path)

    assert_same_rows(
        tracks.refresh(updates, since=delivery_start).collect(),
        [
            (1990, 1, 0, True),
            (1995, 0, 1, True),
            *((y, 1, 1, False) for y in (1991, 1992, 1993)),
        ],
    )
    replaced_files = mtimes_before.items() - get_data_file_mtimes(tracks.path).items()
    assert {file.parent.name for file, _ in replaced_files} == {"release_year=1990"}
    assert not any(column(tracks.refresh(updates, since=delivery_start), "rewritten"))


def test_large_refresh_excludes_most_unchanged_tracks_from_joins(
    spark, lake, monkeypatch
):
    original_spread = JoinSalter.spread
    join_row_counts = []

    def spy_spread(salter, facts, by):
        join_row_counts.append(facts.count())
        return original_spread(salter, facts, by)

    monkeypatch.setattr(JoinSalter, "spread", spy_spread)
    silver = make_silver_tracks(
        spark, **{f"t{n}": "1990" if n < 300 else "1991" for n in range(3000)}
    )
    changes = (
        update(n, f"t{n}", 5 if n < 200 else 25, release_date="1995")
        for n in range(400)
    )
    updates = table(spark, "track_updates", *changes)
    tracks = TracksByYear(lake)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"}):
        tracks.load(silver, updates, before=datetime(2026, 1, 20))
        report = tracks.refresh(updates, since=datetime(2026, 1, 20)).collect()
    expected = [(1990, 100, 0, True), (1991, 2700, 2600, True), (1995, 200, 400, True)]
    assert_same_rows(report, expected)
    assert len(join_row_counts) == 3 and max(join_row_counts) < 300

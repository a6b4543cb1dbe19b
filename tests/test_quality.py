"""Test the data quality checks against hand-computed results. Corrupt rows are synthetic."""

from datetime import date, datetime

from tests.support.compare import assert_same_rows
from tests.support.frames import table
from trackmill.plans.silver import clean_tracks
from trackmill.quality import feeds, rejects
from trackmill.schema import ARTIST_COLUMNS, TRACK_COLUMNS


def test_quarantined_and_valid_row_counts_reconcile_with_exports(hostile, lake):
    raw_tracks = hostile.table("raw_tracks")
    raw_artists = hostile.table("raw_artists")
    rejects.quarantine_rejected_rows(raw_tracks, raw_artists, lake)
    quarantined_tracks = lake.spark.read.parquet(lake.quarantine("raw_tracks"))
    quarantined_artists = lake.spark.read.parquet(lake.quarantine("raw_artists"))
    assert quarantined_tracks.columns == [*TRACK_COLUMNS, "reason"]
    assert quarantined_artists.columns == [*ARTIST_COLUMNS, "reason"]
    assert (
        quarantined_tracks.count() + hostile.base_tracks().count() == raw_tracks.count()
    )
    assert (
        quarantined_artists.count() + hostile.silver_artists().count()
        == raw_artists.count()
    )


def test_repairs_title_split_across_columns(spark):
    fields = [
        "t1",
        '"Suite',
        None,
        ' Set 2"',
        "40",
        "1000",
        "0",
        "['A']",
        "['a']",
        "1999",
        "0.5",
    ]
    raw_df = table(
        spark, "raw_tracks", dict(zip(TRACK_COLUMNS, fields)), {"id": "beyond repair"}
    )
    (repaired,) = rejects.repair_shifted_rows(raw_df).collect()
    assert repaired[:9] == ("t1", '"Suite,, Set 2"', *fields[4:])
    assert repaired.shifted_by == 2


def test_drift_is_zero_for_equal_and_one_for_disjoint_values(spark):
    def make_track(energy, tempo, valence):
        return {
            "release_date": "2000",
            "energy": energy,
            "tempo": tempo,
            "valence": valence,
        }

    baseline = [make_track("0.1", "90", "0.1"), make_track("0.3", "95", "0.2")]
    incoming = [make_track("0.3", "120", "0.2"), make_track("0.1", "NaN", "0.3")]
    timestamp = datetime(2026, 1, 7)
    envelope = {
        "id": "t",
        "op": "upsert",
        "changed_at": timestamp,
        "received_at": timestamp,
    }
    updates = [row | envelope | {"update_id": n} for n, row in enumerate(incoming)]
    drift_df = feeds.feature_drift(
        clean_tracks(table(spark, "raw_tracks", *baseline)),
        table(spark, "track_updates", *updates),
    )
    week_start = date(2026, 1, 5)
    assert_same_rows(
        drift_df.collect(),
        [
            (week_start, "energy", 2, 2, 0.0),
            (week_start, "tempo", 2, 1, 1.0),
            (week_start, "valence", 2, 2, 0.5),
        ],
    )

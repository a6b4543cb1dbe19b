"""Test analyses on small synthetic datasets with hand-computed expected results."""

from datetime import date, datetime

from tests.support.compare import assert_same_rows
from tests.support.frames import table
from trackmill.artists.releases import release_summary
from trackmill.artists.summaries import debut_cohort_retention
from trackmill.changes.movers import weekly_movers
from trackmill.plans.gold import build_gold_base
from trackmill.plans.silver import clean_tracks
from trackmill.quality.gaps import conflicting_fields, impute_features
from trackmill.quality.impact import cleaning_impact
from trackmill.schema import TRACK_COLUMNS


def track(track_id, lead_id="a", year=1990, **fields):
    raw_fields = {name: str(value) for name, value in fields.items()}
    return {
        "id": track_id,
        "id_artists": str([lead_id]),
        "release_date": str(year),
        **raw_fields,
    }


def make_gold_base(spark, *rows):
    return build_gold_base(clean_tracks(table(spark, "raw_tracks", *rows)))


def test_classifies_releases_by_track_list(spark):
    tracks = [track(f"a{n}", duration_ms=180_000, popularity=10 * n) for n in range(7)]
    tracks += [
        track("b0", "b", 2001),
        track("c0", "c"),
        track("long", duration_ms=1_800_000),
    ]
    track_lists = {
        1: ["a0", "a0", "unknown", None],
        2: ["a0", "a1", "a2", "b0"],
        3: [f"a{n}" for n in range(7)],
        4: ["a0", "a1", "b0", "c0"],
        5: ["long"],
        6: ["long", "a0", "a1", "a2"],
    }
    rows = [
        {"release_id": key, "track_id": id_}
        for key in track_lists
        for id_ in track_lists[key]
    ]
    assert_same_rows(
        release_summary(
            table(spark, "release_tracks", *rows), make_gold_base(spark, *tracks)
        ).collect(),
        [
            (1, "a", "single", 1990, 1, 3.0, 0.0, "a0"),
            (2, "a", "ep", 2001, 4, 9.0, 10.0, "a2"),
            (3, "a", "album", 1990, 7, 21.0, 30.0, "a6"),
            (4, None, "compilation", 2001, 4, 6.0, 5.0, "a1"),
            (5, "a", "single", 1990, 1, 30.0, None, "long"),
            (6, "a", "album", 1990, 4, 39.0, 10.0, "a2"),
        ],
    )


def test_weekly_movers_exclude_tracks_deleted_as_of_week_end(spark):
    changes = [("gone", 5, 99), ("gone", 7, None), ("gone", 13, 10), ("gone", 20, 14)]
    changes += [("back", 5, None), ("back", 6, 60), ("falls", 6, 70), ("falls", 8, 45)]
    updates = [
        track(track_id, popularity=score)
        | dict.fromkeys(("changed_at", "received_at"), datetime(2026, 1, day))
        | {"update_id": update_id, "op": "upsert" if score else "delete"}
        for update_id, (track_id, day, score) in enumerate(changes)
    ]
    tracks = make_gold_base(
        spark, *(track(id_, popularity=50) for id_ in ("gone", "back", "falls"))
    )
    assert_same_rows(
        weekly_movers(tracks, table(spark, "track_updates", *updates))
        .drop("name")
        .collect(),
        [
            (date(2026, 1, 5), "up", 1, "back", 60, 10),
            (date(2026, 1, 5), "down", 1, "falls", 45, -5),
            (date(2026, 1, 19), "up", 1, "gone", 14, 4),
        ],
    )


def test_cleaning_removes_duplicates_and_recovers_shifted_rows(spark):
    shifted_row = [
        "s",
        '"Suite',
        ' 2"',
        "80",
        "1000",
        "0",
        "['A']",
        "['a']",
        "2004",
        "0.5",
    ]
    rows = [track("t", popularity=10)] * 2 + [track("u", popularity=40)]
    raw_tracks = table(
        spark, "raw_tracks", *rows, dict(zip(TRACK_COLUMNS, shifted_row))
    )
    expected = [(1990, 3, 20.0, 2, 25.0, 5.0), (2000, 0, None, 1, 80.0, None)]
    assert_same_rows(cleaning_impact(raw_tracks).collect(), expected)


def test_conflicts_are_counted_per_column_and_id(spark):
    rows = [
        track("t", tempo=90),
        track("t", tempo=91, name="x"),
        track("u", tempo=1),
        track("u"),
    ]
    rows += [track("same")] * 2 + [track(None, key=1), track(None, key=2)]
    conflicts = conflicting_fields(clean_tracks(table(spark, "raw_tracks", *rows)))
    assert_same_rows(conflicts.collect(), [("tempo", 2, "t"), ("name", 1, "t")])


def test_imputes_missing_features_by_artist_with_decade_fallback(spark):
    rows = [
        track("1", energy=0.2),
        track("2", year=1970, energy=0.4),
        track("3", "b", energy=0.8),
    ]
    rows += [
        track("by artist", energy=7),
        track("by decade", "c"),
        track("neither", "d", 2010),
    ]
    imputed = impute_features(make_gold_base(spark, *rows))
    assert_same_rows(
        imputed.filter("feature = 'energy'").drop("feature").collect(),
        [
            ("by artist", 0.3, "artist"),
            ("by decade", 0.5, "decade"),
            ("neither", None, None),
        ],
    )


def test_cohort_retention_groups_artists_by_debut_decade(spark):
    releases = [
        ("a", 1971),
        ("a", 1975),
        ("a", 1992),
        ("b", 1979),
        ("b", 1980),
        ("c", 1985),
    ]
    tracks = make_gold_base(
        spark, *(track(str(n), *release) for n, release in enumerate(releases))
    )
    assert_same_rows(
        debut_cohort_retention(tracks).collect(),
        [
            (1970, 1970, 2, 1.0),
            (1970, 1980, 1, 0.5),
            (1970, 1990, 1, 0.5),
            (1980, 1980, 1, 1.0),
        ],
    )

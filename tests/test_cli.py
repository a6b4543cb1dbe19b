"""Tests for the command-line interface, using synthetic input files."""

import json

import pytest

from tests.support.compare import assert_matches_sql
from tests.support.frames import column, get_data_file_mtimes
from trackmill.changes.merge import ArtistStore, TrackStore
from trackmill.cli import main
from trackmill.schema import TRACK_COLUMNS
from trackmill.sources.lake import LAKE_CONFIG_KEY
from trackmill.sql_definitions import SqlDefinitions
from trackmill.streaming.activity import GenreWindowsStream


def with_all_columns(header, *lines, sep=","):
    """Build track export CSV text, adding empty values for columns missing from `header`."""
    missing = [name for name in TRACK_COLUMNS if name not in header.split(sep)]
    return "\n".join(
        [sep.join([header, *missing]), *(line + sep * len(missing) for line in lines)]
    )


@pytest.fixture
def artists_csv(tmp_path):
    path = tmp_path / "artists.csv"
    path.write_text("id,followers,genres,name,popularity\na,91.0,['dub'],Kite,12\n")
    return str(path)


def test_refresh(lake, tmp_path, artists_csv, capsys):
    tracks_csv = tmp_path / "tracks.csv"
    lines = ['"a, ""b""",1987,10', "c,1981-06,21", "d,0.5,1"]
    tracks_csv.write_text(with_all_columns("name,release_date,popularity", *lines))
    main(
        [
            "refresh",
            "--tracks",
            str(tracks_csv),
            "--artists",
            artists_csv,
            "--lake",
            lake.root,
        ]
    )
    assert "instrumentalness_summary" in capsys.readouterr().out
    assert lake.spark.read.parquet(lake.gold("decade_summary")).collect() == [
        (1980, 2, 15.5)
    ]
    assert column(
        lake.spark.read.parquet(lake.silver("artists_clean")), "followers"
    ) == [91]


def test_layers_can_run_as_separate_tasks(lake, tmp_path, capsys):
    tracks_csv = tmp_path / "tracks.csv"
    tracks_csv.write_text(
        with_all_columns("release_date;explicit", "1987;1", "x;1", sep=";")
    )
    main(
        [
            "silver",
            "tracks",
            str(tracks_csv),
            "--lake",
            lake.root,
            "--csv-option",
            "sep=;",
        ]
    )
    main(["gold", "--lake", lake.root, "--tables", "explicit_summary"])
    assert "2 raw, 1 valid, 1 removed" in capsys.readouterr().out
    assert lake.spark.read.parquet(lake.gold("explicit_summary")).collect() == [
        (1980, 1, 1, 100.0)
    ]


def test_deliveries(lake, tmp_path):
    folder = tmp_path / "delivered"
    folder.mkdir()
    (folder / "a.csv").write_text("release_date,popularity\n1987,10\nbroken\n")
    (folder / "b.csv").write_text("popularity,release_date\n20,1988\n")
    main(["deliveries", str(folder), "--lake", lake.root])
    audit = lake.spark.read.parquet(lake.gold("delivery_audit")).orderBy("file_name")
    assert column(audit, "malformed_lines") == [1, 0]
    assert lake.spark.read.parquet(lake.gold("decade_summary")).collect() == [
        (1980, 2, 15.0)
    ]


def test_change_feeds_apply_to_silver_tables_written_by_query(hostile, lake):
    main(["query", "schema_report", hostile.folder, "--lake", lake.root])
    lake.spark.conf.unset(LAKE_CONFIG_KEY)
    track_feed = f"{hostile.folder}/track_updates.parquet"
    for command in (["merge", "tracks"], ["daily-summary"], ["by-year"]):
        main([*command, track_feed, "--lake", lake.root])
    main(
        [
            "merge",
            "artists",
            f"{hostile.folder}/artist_updates.parquet",
            "--lake",
            lake.root,
        ]
    )

    stores = {
        "silver_tracks_upsert": TrackStore(lake),
        "silver_artists_patch": ArtistStore(lake),
    }
    for name, store in stores.items():
        assert_matches_sql(
            store.read(), SqlDefinitions().statement(name), hostile.folder
        )
    assert get_data_file_mtimes(lake.gold("daily_decade_summary"))
    mtimes_before = get_data_file_mtimes(lake.silver("tracks_by_year"))
    main(["by-year", track_feed, "--since", "2026-02-01", "--lake", lake.root])
    assert (
        mtimes_before
        and get_data_file_mtimes(lake.silver("tracks_by_year")) == mtimes_before
    )


def test_update_log(hostile, lake, capsys):
    main(
        [
            "update-log",
            "--append",
            f"{hostile.folder}/track_updates.parquet",
            "--lake",
            lake.root,
        ]
    )
    assert "compacted 0 days" not in capsys.readouterr().out
    main(["update-log", "--lake", lake.root])
    assert "compacted 0 days" in capsys.readouterr().out


def test_stream(lake, tmp_path, artists_csv):
    folder = tmp_path / "feed"
    folder.mkdir()
    timestamps = dict.fromkeys(["changed_at", "received_at"], "2026-01-05T12:00:00")
    update = {
        "update_id": 1,
        "id": "t",
        "op": "upsert",
        "id_artists": "['a']",
        **timestamps,
    }
    (folder / "0.json").write_text(json.dumps(update))
    main(["silver", "artists", artists_csv, "--lake", lake.root])
    main(
        [
            "stream",
            "genre_windows",
            str(folder),
            "--format=json",
            "--flush",
            "--lake",
            lake.root,
        ]
    )
    artists = lake.spark.read.parquet(lake.silver("artists_clean"))
    assert column(GenreWindowsStream(lake, artists).read(), "genre") == ["dub"] * 4


def test_query_and_list(sample, tmp_path, capsys):
    main(["query", "preview", sample.folder, "--output", str(tmp_path / "out")])
    main(["query", "row_count", sample.folder])
    main(["list"])
    stdout = capsys.readouterr().out
    assert sample.spark.read.parquet(str(tmp_path / "out")).count() == 10
    assert "total_rows" in stdout and "similar_tracks" in stdout


def test_malformed_option_raises_usage_error(capsys):
    with pytest.raises(SystemExit):
        main(["silver", "tracks", "x.csv", "--lake", "x", "--csv-option", "sep"])
    assert "expected KEY=VALUE" in capsys.readouterr().err

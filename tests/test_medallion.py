"""Tests for the silver and gold layers and the refresh job. Malformed rows are synthetic."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, raise_error

from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.frames import column, get_data_file_mtimes, physical_plan, table
from trackmill.functions.bands import INSTRUMENTALNESS_ORDER
from trackmill.plans import gold, silver
from trackmill.plans.refresh import TableBuildError, guarded_refresh, refresh
from trackmill.schema import TRACK_COLUMNS
from trackmill.sources.csv_exports import read_csv, write_export
from trackmill.sources.parquet import get_completion_time
from trackmill.sql_definitions import SqlDefinitions


@pytest.fixture(scope="module")
def exports(hostile, tmp_path_factory) -> tuple[str, str]:
    folder = tmp_path_factory.mktemp("exports")
    for name in ("raw_tracks", "raw_artists"):
        write_export(hostile.table(name).repartition(3), str(folder / name))
    return str(folder / "raw_tracks"), str(folder / "raw_artists")


def make_gold_base(spark, *rows):
    return gold.build_gold_base(silver.clean_tracks(table(spark, "raw_tracks", *rows)))


def export_of(path, *rows):
    lines = [
        TRACK_COLUMNS,
        *([row.get(name, "") for name in TRACK_COLUMNS] for row in rows),
    ]
    path.write_text("".join(",".join(line) + "\n" for line in lines))
    return str(path)


def published_files(lake):
    return {
        file: mtime
        for file, mtime in get_data_file_mtimes(lake.root).items()
        if "/_" not in str(file)
    }


def breaks_while_writing(base_df):
    return gold.explicit_summary(base_df).filter(raise_error("disk full").isNull())


def get_actions_by_table(report):
    return {row.table_name: row.action for row in report.collect()}


def assert_gold_matches_sql(lake, folder):
    for name in gold.GOLD_TABLES:
        gold_df = lake.spark.read.parquet(lake.gold(name))
        assert_matches_sql(gold_df, SqlDefinitions().statement(name), folder)


def test_silver_tracks_keep_duplicates_and_report_statistics(spark, lake):
    duplicate_row = {"release_date": "1987-06", "popularity": "12.0", "tempo": " 99.5"}
    other_rows = [
        {"release_date": text} for text in ("1901", "2021-02-30", "0.512", None)
    ]
    raw_df = table(spark, "raw_tracks", duplicate_row, duplicate_row, *other_rows)
    report = silver.build_silver_tracks(raw_df, lake)
    assert (report.raw_rows, report.valid_rows, report.removed_rows) == (6, 4, 2)
    assert (report.first_release_date, report.last_release_date) == (
        "1901",
        "2021-02-30",
    )
    assert "tempo:double" in str(report)
    assert column(report.table.filter("tempo = 99.5"), "popularity") == [None, None]
    cleaned_df = silver.clean_tracks(raw_df, keep_clean_date=True)
    assert cleaned_df.columns == [*TRACK_COLUMNS, "release_date_clean"]
    assert cleaned_df.first().release_date_clean == date(1987, 6, 1)


def test_strict_silver_validates_only_retained_rows(spark):
    invalid_df = table(spark, "raw_tracks", {"release_date": "x", "tempo": "fast"})
    assert silver.clean_tracks(invalid_df, strict=True).collect() == []
    with pytest.raises(Exception, match="unreadable tempo: 'fast'"):
        silver.clean_tracks(
            invalid_df.withColumn("release_date", lit("1999")), True
        ).collect()
    artists_df = table(spark, "raw_artists", {"popularity": "1", "followers": "many"})
    with pytest.raises(Exception, match="unreadable followers: 'many'"):
        silver.clean_artists(artists_df, strict=True).collect()


def test_silver_artists_support_default_and_legacy_followers_mapping(spark, lake):
    scores = ["0", "007", "150", "-3", "4.5", "pop", None]
    raw_df = table(
        spark, "raw_artists", *({"followers": "91.0", "popularity": p} for p in scores)
    )
    report = silver.build_silver_artists(raw_df, lake)
    assert (report.raw_rows, report.valid_rows, report.removed_rows) == (7, 3, 4)
    assert column(report.table, "followers") == [91, 91, 91]
    legacy_df = silver.clean_artists(raw_df, followers_from="popularity")
    assert column(legacy_df, "followers") == [0, 7, 150]


def test_invalid_dates_are_dropped_or_raise_in_strict_mode(spark):
    dates = ["1919-12-31", "1920", "1987-13"]
    df = silver.clean_tracks(
        table(spark, "raw_tracks", *({"release_date": d} for d in dates))
    )
    assert column(gold.build_gold_base(df), "decade") == [1920]
    assert column(gold.build_gold_base(df, min_year=1900), "decade") == [1910, 1920]
    assert column(gold.build_gold_base(df.limit(2), strict=True), "decade") == [1920]
    with pytest.raises(Exception, match="impossible release_date: '1987-13'"):
        gold.decade_summary(gold.build_gold_base(df, strict=True)).collect()


def test_nulls_are_included_in_counts_and_excluded_from_means(spark):
    base_df = make_gold_base(
        spark,
        {"release_date": "1981", "popularity": "10", "explicit": "1"},
        {"release_date": "1985-02", "popularity": "21", "explicit": "0"},
        {"release_date": "1989-12-31"},
        {"release_date": "1990", "explicit": "True"},
    )
    assert gold.decade_summary(base_df).collect() == [(1980, 3, 15.5), (1990, 1, None)]
    assert gold.explicit_summary(base_df).collect() == [
        (1980, 3, 1, 33.33),
        (1990, 1, None, None),
    ]


@pytest.mark.parametrize("release_date", ["1987", "1987-06-05"])
def test_clean_tracks_accepts_inferred_schema(spark, tmp_path, release_date):
    fields = dict.fromkeys(TRACK_COLUMNS, "1") | {
        "release_date": release_date,
        "tempo": "99.5",
    }
    export_path = tmp_path / "tracks.csv"
    export_path.write_text(",".join(fields) + "\n" + ",".join(fields.values()))
    base_df = gold.build_gold_base(
        silver.clean_tracks(read_csv(spark, str(export_path)))
    )
    assert base_df.select("decade", "tempo", "explicit").collect() == [(1980, 99.5, 1)]


def test_gold_uses_column_pruning_and_predicate_pushdown(sample, lake):
    silver_df = silver.build_silver_tracks(sample.table("raw_tracks"), lake).table
    plan = physical_plan(gold.decade_summary(gold.build_gold_base(silver_df)))
    assert "ReadSchema: struct<popularity:int,release_date:string>" in plan
    assert "GreaterThanOrEqual(release_date,1920)" in plan
    assert "partial_avg" in plan
    assert "Python" not in plan


def test_unique_tracks_prunes_columns_not_needed_for_deduplication(hostile):
    columns = ["id", "decade", "id_artists"]
    pruned_df = hostile.unique_tracks(*columns)
    assert "danceability" not in physical_plan(pruned_df)
    assert_same_rows(
        pruned_df.collect(), hostile.unique_tracks().select(*columns).collect()
    )


def test_no_gold_job_starts_if_silver_fails(exports, lake):
    with pytest.raises(Exception, match="unreadable"):
        refresh(lake, exports[0], strict=True)
    assert not Path(lake.root, "gold").exists()


def test_missing_artists_export_does_not_block_gold(exports, lake, tmp_path):
    with pytest.raises(TableBuildError) as exc_info:
        refresh(lake, exports[0], str(tmp_path / "absent.csv"))
    assert list(exc_info.value.failures) == ["artists_clean"]
    assert all(
        get_completion_time(lake.spark, lake.gold(name)) for name in gold.GOLD_TABLES
    )


def test_resume_rebuilds_gold_that_predates_silver(lake, tmp_path):
    def abort_at_gold(name, df):
        if name in gold.GOLD_TABLES:
            aborted_tables.append(name)
            raise SystemExit

    aborted_tables = []
    export_path = export_of(tmp_path / "new.csv", {"release_date": "1999"})
    refresh(lake, export_of(tmp_path / "old.csv"))
    with pytest.raises(SystemExit):
        refresh(lake, export_path, audit=abort_at_gold, max_jobs=1)
    report = refresh(lake, export_path, resume=True)
    assert aborted_tables == ["decade_summary"]
    assert get_actions_by_table(report) == {"tracks_clean": "kept"} | dict.fromkeys(
        gold.GOLD_TABLES, "built"
    )
    assert set(column(report, "tracks_covered")) == {None, 1}


def test_resume_rebuilds_all_tables_when_export_or_settings_change(lake, tmp_path):
    export_path = export_of(tmp_path / "tracks.csv", {"release_date": "1999"})
    refresh(lake, export_path)
    export_of(tmp_path / "tracks.csv", {"release_date": "2001"})
    for strict, expected in [(False, "built"), (False, "kept"), (True, "built")]:
        report = refresh(lake, export_path, resume=True, strict=strict)
        assert set(get_actions_by_table(report).values()) == {expected}
    assert column(lake.spark.read.parquet(lake.gold("decade_summary")), "decade") == [
        2000
    ]


def test_invalid_export_leaves_published_tables_unchanged(lake, tmp_path):
    path = tmp_path / "tracks.csv"
    valid_row = {"release_date": "1999"}
    refresh(lake, export_of(path, valid_row))
    files_before = published_files(lake)
    path.write_text(path.read_text().replace(",", ";"))
    with pytest.raises(TableBuildError) as exc_info:
        refresh(lake, str(path))
    assert len(exc_info.value.missing_columns) == 15
    for fields, expected_error in [
        ({"tempo": "fast"}, "unreadable tempo"),
        ({"release_date": "1901", "explicit": "yes"}, "unreadable explicit"),
        ({"name": '"Cut'}, "1 broken lines"),
    ]:
        with pytest.raises(TableBuildError, match=expected_error):
            refresh(lake, export_of(path, valid_row, valid_row | fields), strict=True)
    with pytest.raises(TableBuildError, match="most of the export's lines are broken"):
        refresh(lake, export_of(path, valid_row | {"name": "one, too many"}))
    assert files_before and published_files(lake) == files_before


def test_guarded_refresh_publishes_all_tables_or_none(lake, tmp_path):
    guarded_refresh(lake, export_of(tmp_path / "old.csv"))
    files_before = published_files(lake)
    export_path = export_of(
        tmp_path / "new.csv", {"name": '"Cut'}, {"release_date": "1999"}
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        TableBuildError, match="disk full"
    ):
        patch.setitem(gold.GOLD_TABLES, "explicit_summary", breaks_while_writing)
        guarded_refresh(lake, export_path)
    assert files_before and published_files(lake) == files_before
    assert column(guarded_refresh(lake, export_path), "row_count") == [1] * 5
    assert column(
        lake.spark.read.parquet(lake.quarantine("track_export_lines")), "line_no"
    ) == [2]


def test_refresh_handles_header_only_export(lake, tmp_path):
    export_path = tmp_path / "tracks.csv"
    export_path.write_text(",".join(TRACK_COLUMNS) + "\n")
    report = refresh(lake, str(export_path)).collect()
    assert [(row.row_count, row.tracks_covered) for row in report] == [(0, None)] + [
        (0, 0)
    ] * 4

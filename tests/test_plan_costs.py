"""Check how much data the reports scan and rank.

Report results are validated separately against their definitions.
"""

import re
from itertools import product

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tests.support.frames import column, evaluate, frame, physical_plan
from trackmill.analytics import features
from trackmill.functions.dates import encode_date, decode_date
from trackmill.matching import tracks
from trackmill.queries import QUERIES


def get_export_scan_columns(df: DataFrame) -> list[set[str]]:
    """Return the columns read by each scan of the track export, narrowest scan first."""
    scans = re.findall(r"FileScan parquet \[(.*?)\]", physical_plan(df))
    columns = [set(re.findall(r"(\w+)#", scan)) for scan in scans]
    return sorted((names for names in columns if "release_date" in names), key=len)


def record_input_row_counts(monkeypatch, module, func_name: str) -> list[int]:
    """Spy on a module function and return a list that records each call's input row count."""
    original_func = getattr(module, func_name)
    row_counts = []

    def spy(df, *args):
        row_counts.append(df.count())
        return original_func(df, *args)

    monkeypatch.setattr(module, func_name, spy)
    return row_counts


def test_column_profile_uses_single_scan_and_hash_aggregation(spark, sample):
    profile_df = QUERIES["silver_column_profile"](spark, sample.folder)
    assert len(get_export_scan_columns(profile_df)) == 1
    assert "SortAggregate" not in physical_plan(profile_df)


def test_date_encoding_preserves_order_and_round_trips(spark):
    years = ["0000", "0042", "1987", "9999"]
    parts = ["", "-00", "-01", "-99"]
    dates = sorted({"".join(date) for date in product(years, parts, parts)})
    codes = evaluate(spark, encode_date(col("x")), "string", dates)
    assert codes == sorted(set(codes))
    assert evaluate(spark, decode_date(col("x")), "bigint", [*codes, None]) == [
        *dates,
        None,
    ]


def test_cleaning_impact_reads_titles_once(spark, sample):
    narrow, wide = get_export_scan_columns(
        QUERIES["cleaning_impact"](spark, sample.folder)
    )
    assert narrow == {"popularity", "release_date"}
    assert "name" in wide and "tempo" not in wide


def test_review_sample_reads_only_materialized_tracks(spark, sample):
    assert not get_export_scan_columns(
        QUERIES["decade_review_sample"](spark, sample.folder)
    )


def test_unique_tracks_shuffles_only_by_id_and_version_hash(spark, sample):
    plan = physical_plan(QUERIES["unique_tracks"](spark, sample.folder))
    secondary_keys = re.findall(r"hashpartitioning\(id#\d+, ([a-z]\w*)", plan)
    assert secondary_keys == ["xxhash64"]


def test_single_track_songs_are_filtered_before_windowing(spark, monkeypatch):
    row_counts = record_input_row_counts(monkeypatch, tracks, "number_runs")
    rows = [(f"t{n}", f"Song {max(n, 1)}", "['a']", 200_000, 1990) for n in range(100)]
    schema = (
        "id string, name string, id_artists string, duration_ms int, release_year int"
    )
    assert sorted(column(tracks.group_reissues(frame(spark, schema, rows)), "id")) == [
        "t0",
        "t1",
    ]
    assert row_counts == [1]


def test_outlier_detection_ranks_only_values_near_medians(spark, monkeypatch):
    row_counts = record_input_row_counts(monkeypatch, features, "exact_quantiles")
    tempos = np.random.default_rng(0).standard_t(3, 20_000)
    rows = [(n, 1990, None, None, tempo) for n, tempo in enumerate(tempos.tolist())]
    schema = (
        "id int, decade bigint, duration_minutes double, loudness double, tempo double"
    )
    actual = (
        features.feature_outliers(frame(spark, schema, rows))
        .select("id", "score")
        .collect()
    )

    deviations = tempos - np.median(tempos)
    scores = features.SCORE_SCALE * deviations / np.median(abs(deviations))
    outlier_ids = np.flatnonzero(abs(scores) > features.OUTLIER_SCORE)
    assert dict(actual) == pytest.approx(
        dict(zip(outlier_ids.tolist(), scores[outlier_ids]))
    )
    assert max(row_counts) < len(tempos) / 50


def test_neighbours_are_exploded_and_sorted_only_after_final_shuffle(spark, sample):
    plan = physical_plan(QUERIES["similar_tracks"](spark, sample.folder))
    post_shuffle, _, pre_shuffle = plan.partition("Exchange hashpartitioning(id")
    assert "Generate inline" in post_shuffle and "Window" in post_shuffle
    assert "FlatMapCoGroupsInArrow" in pre_shuffle
    assert (
        "Generate inline" not in pre_shuffle and "WindowGroupLimit" not in pre_shuffle
    )

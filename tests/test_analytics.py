"""Tests for sketch and sample accuracy against exact results, and for the sorted export layout."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import coalesce, col, format_string, when

from tests.support.compare import assert_same_rows
from tests.support.frames import get_data_file_mtimes, table
from trackmill.analytics import features, rankings, sketches
from trackmill.functions.text import list_entries
from trackmill.plans.gold import build_gold_base
from trackmill.plans.silver import clean_tracks
from trackmill.schema import AUDIO_FEATURES


@pytest.fixture(scope="module")
def base(catalogue):
    return catalogue.base_tracks().repartition(5)


@pytest.fixture(scope="module")
def tracks(base):
    return base.withColumn("credited", list_entries(col("id_artists"))).collect()


def test_distinct_counts_are_within_five_percent(base, tracks):
    tracks_by_period = defaultdict(list)
    for track in tracks:
        for period in [
            ("year", track.release_year),
            ("decade", track.decade),
            ("all", 0),
        ]:
            tracks_by_period[period].append(track)
    estimates = sketches.distinct_counts(base).collect()
    assert len(estimates) == len(tracks_by_period)
    for row in estimates:
        period_tracks = tracks_by_period[row.grain, row.period_start]
        track_ids = {track.id for track in period_tracks} - {None}
        artist_ids = {artist for track in period_tracks for artist in track.credited}
        assert row.total_tracks == len(period_tracks)
        assert row.distinct_tracks == pytest.approx(len(track_ids), rel=0.05, abs=2)
        assert row.distinct_artists == pytest.approx(len(artist_ids), rel=0.05, abs=2)


def test_percentiles_are_observed_values_within_rank_tolerance(base, tracks):
    groups = defaultdict(list)
    for track in tracks:
        for feature in AUDIO_FEATURES:
            if track[feature] is not None and math.isfinite(track[feature]):
                groups[track.release_year, feature].append(track[feature])
    estimates = sketches.approx_feature_percentiles(base).collect()
    assert len(estimates) == len(groups) * len(sketches.PERCENT_POINTS)
    for row in estimates:
        values = sorted(groups[row.release_year, row.feature])
        min_rank = bisect_left(values, row.estimate) + 1
        max_rank = bisect_right(values, row.estimate)
        target_rank = len(values) * row.percent_point / 100
        tolerance = 0.01 * len(values) + 1
        assert row.value_count == len(values)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= target_rank <= max_rank + tolerance
        )


def test_prolific_artist_counts_are_exact_within_sketch_capacity(base, tracks):
    counts = Counter(artist for track in tracks for artist in track.credited)
    total = counts.total()
    for min_share in (0.001, 0.02):
        expected = [
            (artist, n, total) for artist, n in counts.items() if n >= min_share * total
        ]
        assert expected
        assert_same_rows(sketches.prolific_artists(base, min_share).collect(), expected)


def test_detects_prolific_artists_when_long_tail_exceeds_sketch_capacity(spark):
    row_id = col("id")
    total = 200_000
    min_share = 0.01
    bucket_ranges = {
        "third": (0, 330),
        "just over": (330, 341),
        "under half": (341, 345),
    }
    artist_cases = [
        when((row_id % 1000).between(start, stop - 1), name)
        for name, (start, stop) in bucket_ranges.items()
    ]
    artist_ids = format_string("['%s']", coalesce(*artist_cases, row_id.cast("string")))
    tracks_df = spark.range(total, numPartitions=20).select(
        artist_ids.alias("id_artists")
    )
    actual = {
        row.artist_id: row[1:]
        for row in sketches.prolific_artists(tracks_df, min_share).collect()
    }
    assert set(actual) == {"third", "just over"}
    assert actual["third"] == (pytest.approx(66_000, abs=total * min_share / 2), total)
    assert actual["just over"] == (
        pytest.approx(2200, abs=total * min_share / 2),
        total,
    )


def test_listening_sample_is_deterministic_weighted_and_unbiased(catalogue):
    tracks_df = catalogue.unique_tracks("id", "decade", "popularity")
    sample_df = rankings.listening_sample(tracks_df)
    assert_same_rows(
        rankings.listening_sample(tracks_df.repartition(7)).collect(),
        sample_df.collect(),
    )
    samples_by_decade = sample_df.toPandas().groupby("decade")
    for decade, population in tracks_df.toPandas().groupby("decade"):
        decade_sample = samples_by_decade.get_group(decade)
        standard_error = population.popularity.std(ddof=0) / math.sqrt(
            decade_sample.popularity.count()
        )
        assert (
            decade_sample.id.nunique()
            == len(decade_sample)
            == min(100, len(population))
        )
        assert decade_sample.sample_weight.sum() == pytest.approx(len(population))
        assert (
            abs(decade_sample.popularity.mean() - population.popularity.mean())
            <= 5 * standard_error
        )


def test_histogram_bins_are_right_inclusive(spark):
    edges = np.arange(21) / 20
    values = [*edges, *np.nextafter(edges, 2), *np.nextafter(edges, -1)]
    rows = [{"release_date": "2000", "energy": repr(float(value))} for value in values]
    silver = clean_tracks(table(spark, "raw_tracks", *rows))
    histogram = features.feature_histograms(build_gold_base(silver))
    counts = {row.bin_no: row.value_count for row in histogram.collect()}
    assert counts == {0: 1, 1: 4, **dict.fromkeys(range(2, 21), 3), 21: 1}


def test_export_is_globally_sorted_across_files(sample, at_scale, tmp_path):
    exported = rankings.export_sorted_catalogue(sample.unique_tracks(), str(tmp_path))
    files = get_data_file_mtimes(tmp_path)
    positions = [
        n for file in files for n in pq.read_table(file)["sort_position"].to_pylist()
    ]
    assert len(files) > 1
    assert positions == list(range(1, exported.count() + 1))

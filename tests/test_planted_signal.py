"""Test the prediction queries on a small synthetic catalogue with known signals and edge cases."""

import random

import pytest

from tests.support.catalogues import write_catalogue
from trackmill.models import queries
from trackmill.schema import AUDIO_FEATURES, UNIT_FEATURES

GENRES = ("drone", "waltz", "disco", "polka", "dirge")
# Each genre except the last has high values in one feature that no other target depends on.
GENRE_FEATURES = ("instrumentalness", "liveness", "danceability", "valence")

# IDs that end in a digit are held out.
EDGE_CASE_TRACKS = [
    {"id": "blank 1", "release_date": "1990"},
    {"id": "garbled 1", "release_date": "1990", **dict.fromkeys(AUDIO_FEATURES, "NaN")},
    {
        "id": "extreme 1",
        "release_date": "9999",
        **dict.fromkeys(AUDIO_FEATURES, "1e30"),
    },
    {
        "id": "mislabelled",
        "release_date": "1975",
        "acousticness": "0.5",
        "popularity": "150",
        "explicit": "2",
    },
    {"id": None, "release_date": None},
    {"id": "undated", "acousticness": "0.9"},
    {"id": "undated", "acousticness": "0.9"},
]


def artist_id(index: int) -> str:
    return f"a{index}" if index % 4 == 0 else f"a{index}x"


def make_synthetic_track(index: int, rng: random.Random) -> dict:
    artist_index = index % 100
    features = {name: rng.random() for name in UNIT_FEATURES}
    for genre_index, name in enumerate(GENRE_FEATURES):
        features[name] = features[name] / 4 + 0.7 * (
            genre_index == artist_index % len(GENRES)
        )
    fields = {
        "id": f"t{index}" if index % 7 == 0 else f"t{index}x",
        "id_artists": [artist_id(artist_index)],
        "popularity": round(10 + 80 * features["energy"]),
        "explicit": int(features["speechiness"] > 0.6),
        "release_date": round(2020 - 90 * features["acousticness"]),
        **features,
    }
    return {name: str(value) for name, value in fields.items()}


@pytest.fixture(scope="module")
def planted(tmp_path_factory) -> str:
    rng = random.Random(0)
    tracks = [make_synthetic_track(index, rng) for index in range(700)]
    artists = [
        {
            "id": artist_id(index),
            "popularity": "5",
            "genres": (
                str([GENRES[index % len(GENRES)].upper()]) if index < 90 else None
            ),
        }
        for index in range(100)
    ]
    folder = tmp_path_factory.mktemp("planted")
    return write_catalogue(
        folder, raw_tracks=tracks + tracks[:9] + EDGE_CASE_TRACKS, raw_artists=artists
    )


def filter_regular_tracks(pdf):
    return pdf[pdf.id.str.fullmatch(r"t\d+", na=False)]


def test_predicts_popularity_from_energy(spark, planted):
    pdf = queries.popularity_prediction(spark, planted).toPandas()
    held_out = filter_regular_tracks(pdf)
    assert len(pdf) == 704 and pdf.predicted_popularity.between(0, 100).all()
    assert held_out.is_held_out.all() and pdf.is_held_out.sum() == len(held_out) + 3
    assert (held_out.predicted_popularity - held_out.popularity).abs().max() < 2


def test_predicts_explicit_flag_from_speechiness(spark, planted):
    pdf = queries.explicit_prediction(spark, planted).toPandas()
    held_out = filter_regular_tracks(pdf)
    assert len(pdf) == 704 and pdf.explicit_probability.between(0, 1).all()
    assert (held_out.explicit_probability.round() == held_out.explicit).mean() > 0.9


def test_predicts_release_year_from_acousticness(spark, planted):
    pdf = queries.release_year_estimation(spark, planted).toPandas()
    held_out = filter_regular_tracks(pdf)
    assert (
        pdf.estimated_year.between(1930, 2020).all()
        and pdf.release_year.isna().sum() == 3
    )
    assert (held_out.estimated_year - held_out.release_year).abs().max() <= 1
    assert pdf[pdf.id == "undated"].estimated_year.tolist() == pytest.approx(
        [1939] * 2, abs=1
    )


def test_predicts_genre_from_associated_feature(spark, planted):
    rows = (
        queries.artist_genre_prediction(spark, planted)
        .where("suggestion_rank = 1")
        .collect()
    )
    query_indices = [index for index in range(100) if index % 4 == 0 or index >= 90]
    assert {row.artist_id: (row.genre, row.is_held_out) for row in rows} == {
        artist_id(index): (GENRES[index % len(GENRES)], index < 90)
        for index in query_indices
    }

"""Validate the models against exact solutions and held-out data."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, regexp_replace, when

from tests.support.compare import assert_same_rows
from tests.support.frames import column, frame
from trackmill.artists.genres import tagged_artists
from trackmill.models import clusters, genres, learning, linear, predictions
from trackmill.models.learning import TRACK_FEATURES
from trackmill.schema import AUDIO_FEATURES, UNIT_FEATURES
from trackmill.sources.scratch import checkpoint


@pytest.fixture(scope="module")
def tracks(sample):
    return checkpoint(sample.unique_tracks())


@pytest.fixture(scope="module")
def artists(sample):
    return checkpoint(sample.unique_artists())


def overwrite_held_out(df, name, value):
    """Return `df` with column `name` set to `value` in the held-out rows."""
    return df.withColumn(
        name, when(learning.is_held_out(df.id), value).otherwise(df[name])
    )


def assert_same_predictions(left, right, name):
    left, right = (dict(df.select("id", name).collect()) for df in (left, right))
    assert left == pytest.approx(right, abs=1e-6)


def test_coefficients_match_least_squares(catalogue):
    tracks = catalogue.unique_tracks()
    valid = (
        tracks.toPandas()
        .dropna(subset=list(TRACK_FEATURES))
        .query("0 <= popularity <= 100")
    )
    features = valid[list(TRACK_FEATURES)].to_numpy()
    design = np.c_[
        (features - features.mean(axis=0)) / features.std(axis=0), np.ones(len(valid))
    ]
    solution = np.linalg.lstsq(design, valid.popularity)[0].tolist()
    assert_same_rows(
        linear.popularity_coefficients(tracks).collect(),
        [
            (term, c, len(valid))
            for term, c in zip([*TRACK_FEATURES, "intercept"], solution)
        ],
    )


@pytest.mark.parametrize("energy", ["0.1D", "0.3 * valence - tempo / 7"])
def test_coefficients_are_null_for_constant_or_collinear_features(tracks, energy):
    coefficients_df = linear.popularity_coefficients(
        tracks.withColumn("energy", expr(energy))
    )
    assert column(coefficients_df, "coefficient") == [None] * 12


def test_principal_components_match_svd(catalogue):
    constant_tempo_df = catalogue.unique_tracks().withColumn("tempo", lit(0.1))
    features = (
        constant_tempo_df.toPandas().set_index("id")[list(AUDIO_FEATURES)].dropna()
    )
    scaled = (
        ((features - features.mean()) / features.std(ddof=0))
        .assign(tempo=0.0)
        .to_numpy()
    )
    _, singular, vectors = np.linalg.svd(scaled, full_matrices=False)
    axes = np.array([axis * np.sign(max(axis, key=abs)) for axis in vectors[:2]])

    pca = linear.principal_components(constant_tempo_df)
    projections = pca.positions.toPandas().set_index("id")
    components = pca.axes.toPandas()
    assert len(projections) == len(features)
    np.testing.assert_allclose(
        projections.loc[features.index], scaled @ axes.T, atol=1e-8
    )
    np.testing.assert_allclose(components[list(AUDIO_FEATURES)], axes, atol=1e-8)
    np.testing.assert_allclose(
        components.variance_share, (singular**2 / sum(singular**2))[:2]
    )


def test_popularity_model_beats_mean_baseline_without_label_leakage(tracks, artists):
    predicted = predictions.predict_popularity(tracks, artists)
    pdf = predicted.toPandas()
    labelled = pdf[pdf.popularity.between(0, 100)]
    held_out = labelled[labelled.is_held_out]
    training = labelled[~labelled.is_held_out]
    error = np.linalg.norm(held_out.popularity - held_out.predicted_popularity)
    assert len(pdf) == tracks.count() and pdf.predicted_popularity.between(0, 100).all()
    assert error < 0.7 * np.linalg.norm(
        held_out.popularity - training.popularity.mean()
    )
    refitted = predictions.predict_popularity(
        overwrite_held_out(tracks, "popularity", 99), artists
    )
    assert_same_predictions(predicted, refitted, "predicted_popularity")


def test_explicit_probability_has_high_auc_and_is_calibrated(tracks):
    predicted = predictions.predict_explicit(tracks)
    pdf = predicted.toPandas()
    held_out = pdf[pdf.is_held_out & pdf.explicit.isin([0, 1])]
    scores_by_label = held_out.groupby("explicit").explicit_probability
    negative_scores, positive_scores = (
        group.to_numpy() for _, group in scores_by_label
    )
    assert len(pdf) == tracks.count() and pdf.explicit_probability.between(0, 1).all()
    assert (positive_scores[:, None] > negative_scores).mean() > 0.85
    assert held_out.explicit_probability.mean() == pytest.approx(
        held_out.explicit.mean(), abs=0.03
    )
    refitted = predictions.predict_explicit(overwrite_held_out(tracks, "explicit", 1))
    assert_same_predictions(predicted, refitted, "explicit_probability")


def test_release_year_model_beats_median_baseline_without_label_leakage(sample):
    raw = sample.table("raw_tracks")
    estimated = predictions.estimate_release_years(raw)
    pdf = estimated.toPandas()
    years = column(
        sample.base_tracks().where(~learning.is_held_out(col("id"))), "release_year"
    )
    held_out = pdf.dropna(subset="release_year")
    mae = (held_out.estimated_year - held_out.release_year).abs().mean()
    assert len(pdf) - len(held_out) == raw.where("release_date IS NULL").count() > 0
    assert pdf.estimated_year.between(min(years), max(years)).all()
    assert mae < 0.65 * (held_out.release_year - np.median(years)).abs().mean()

    relabelled = overwrite_held_out(
        raw, "release_date", when(raw.release_date.isNotNull(), "1930")
    )
    is_undated = "release_year IS NULL"
    refitted = predictions.estimate_release_years(relabelled)
    assert_same_rows(
        refitted.where(is_undated).collect(), estimated.where(is_undated).collect()
    )


@pytest.mark.parametrize(
    ("labels", "prediction", "probability"),
    [([None, None], None, None), ([1, None], 1, None), ([0, 1, None], 0.5, 0.5)],
)
def test_models_handle_degenerate_training_data(spark, labels, prediction, probability):
    df = frame(
        spark,
        "label int, energy double, tempo double",
        [(n, 0.1, None) for n in labels],
    )
    predicted_values = column(learning.regress(df, ["energy", "tempo"]), "prediction")
    probabilities = column(learning.classify(df, ["energy", "tempo"]), "probability")
    assert predicted_values == pytest.approx([prediction] * len(labels))
    assert probabilities == pytest.approx([probability] * len(labels))


def test_clusters_have_low_inertia_and_centroids_match_means(tracks):
    clustering = clusters.cluster_by_audio_features(tracks)
    pdf = clustering.assignments.join(tracks, "id").toPandas()
    points = pdf[list(UNIT_FEATURES)].to_numpy()
    groups = pdf.groupby("cluster_id")
    means = groups[list(UNIT_FEATURES)].mean().to_numpy()
    distances = np.linalg.norm(points[:, None] - means, axis=2)
    centroids = clustering.centres.toPandas()

    assert centroids.cluster_id.tolist() == list(range(8))
    assert centroids.cluster_size.tolist() == groups.size().tolist()
    np.testing.assert_allclose(centroids[list(UNIT_FEATURES)], means)
    np.testing.assert_allclose(pdf.distance, distances[range(len(pdf)), pdf.cluster_id])
    assert (distances.argmin(axis=1) == pdf.cluster_id).mean() >= 0.99
    assert (pdf.distance**2).sum() < 0.34 * ((points - points.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize("sounds", [1, 3, 8, 9])
def test_cluster_count_matches_distinct_vectors_up_to_k_despite_skew(spark, sounds):
    values = [0.5] * 2000 + [n / 1000 for n in range(sounds - 1)]
    schema = ", ".join(["id int", *(f"{name} double" for name in UNIT_FEATURES)])
    rows = [(n, *[value] * 7) for n, value in enumerate([*values, None, 1.25])]
    assigned = clusters.cluster_by_audio_features(
        frame(spark, schema, rows)
    ).assignments.collect()
    assert len(assigned) == len(values)
    assert {row.cluster_id for row in assigned} == set(range(min(sounds, 8)))
    assert len({row.cluster_id for row in assigned if row.id < 2000}) == 1


def test_genre_suggestions_beat_most_frequent_baseline(tracks, artists):
    suggestions_df = genres.suggest_genres(tracks, artists)
    pdf = suggestions_df.toPandas()
    tags = {artist: set(names) for artist, names in tagged_artists(artists).collect()}
    counts = Counter(
        name for artist in tags if not artist[-1].isdigit() for name in tags[artist]
    )
    top_genres = {name for name, _ in counts.most_common(3)}
    held_out = pdf[pdf.is_held_out].groupby("artist_id").genre.agg(set)

    assert set(pdf.groupby("artist_id").genre.nunique()) == {3}
    assert set(pdf.suggestion_rank) == {1, 2, 3} and set(pdf.genre) <= set(counts)
    assert not set(pdf[~pdf.is_held_out].artist_id) & set(tags)
    hits = sum(bool(tags[artist] & names) for artist, names in held_out.items())
    assert hits > 2 * sum(bool(tags[artist] & top_genres) for artist in held_out.index)

    relabelled = overwrite_held_out(
        artists, "genres", regexp_replace("genres", r"\w+", "other")
    )
    tiled_df = genres.suggest_genres(tracks, relabelled, tile_side=100)
    assert_same_rows(tiled_df.collect(), suggestions_df.collect())

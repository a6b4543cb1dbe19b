"""Tests for track and artist profile matching. All names and misspellings are synthetic."""

import random
from itertools import combinations, permutations

import numpy as np
import pytest

from tests.support.compare import assert_same_rows
from tests.support.frames import frame
from trackmill.matching import names, profiles, tracks
from trackmill.plans.catalogue import Catalogue
from trackmill.schema import UNIT_FEATURES


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def resolve(spark, artists, recordings):
    """Resolve `(id, name, followers, genres)` artists using `(artist_ids, feature)` recordings."""
    artist_rows = [(*artist[:3], str(artist[3]), 1) for artist in artists]
    artist_schema = (
        "id string, name string, followers bigint, genres string, popularity int"
    )
    track_rows = [
        (str(ids), *[feature] * len(UNIT_FEATURES)) for ids, feature in recordings
    ]
    track_schema = ", ".join(
        ["id_artists string", *(f"{name} double" for name in UNIT_FEATURES)]
    )
    resolved = profiles.resolve_profiles(
        frame(spark, artist_schema, artist_rows), frame(spark, track_schema, track_rows)
    ).collect()
    assert sorted(row.artist_id for row in resolved) == sorted(
        artist[0] for artist in artists
    )
    return resolved


def test_name_matches_equal_brute_force_when_skewed_name_spans_tiles(spark):
    rng = random.Random(0)
    spellings = ["".join(rng.choices("aé🎵", k=rng.randint(4, 6))) for _ in range(140)]
    spellings += ["aaaaa"] * 70 + ["éaaaa"] * 9
    artists = [(f"{i:03}", name) for i, name in enumerate(spellings)]
    expected = [
        (a, b, name_a, name_b, edit_distance(name_a, name_b))
        for (a, name_a), (b, name_b) in combinations(artists, 2)
        if min(len(name_a), len(name_b)) >= 5 and edit_distance(name_a, name_b) <= 1
    ]
    matches = names.match_artist_names(
        frame(spark, "id string, name string", artists), tile=8
    )
    assert_same_rows(matches.collect(), expected)


def test_reissues_are_grouped_transitively_by_duration(spark):
    rows = [
        ("remaster", "Dawn - Remastered", "['a']", 200_000, 2011),
        ("original", "dawn", "['a', 'b']", 202_000, 1970),
        ("live", " Dawn  (Live)", "['a']", 204_000, 1975),
        ("too long", "Dawn", "['a']", 206_001, 1960),
        ("cover", "Dawn", "['b', 'a']", 202_000, 1980),
        ("unnamed", None, "['a']", 202_000, 1980),
    ]
    schema = (
        "id string, name string, id_artists string, duration_ms int, release_year int"
    )
    assert_same_rows(
        tracks.group_reissues(frame(spark, schema, rows)).collect(),
        [
            ("original", "original", 3, 0),
            ("live", "original", 3, 5),
            ("remaster", "original", 3, 41),
        ],
    )


def test_similar_tracks_match_exact_nearest_neighbours(catalogue):
    tracks_df = catalogue.unique_tracks("id", *UNIT_FEATURES)
    features = tracks_df.toPandas().dropna().set_index("id").sort_index()
    knn = (
        tracks.similar_tracks(tracks_df, reach=1)
        .toPandas()
        .sort_values(["id", "neighbour_rank"])
    )
    points = features.to_numpy()
    exact_distances = [
        np.sort(np.linalg.norm(points - point, axis=1))[1:6] for point in points
    ]
    offsets = (
        features.loc[knn.id].to_numpy() - features.loc[knn.neighbour_id].to_numpy()
    )
    assert (knn.id != knn.neighbour_id).all()
    assert not knn.duplicated(["id", "neighbour_id"]).any()
    np.testing.assert_allclose(knn.distance, np.linalg.norm(offsets, axis=1))
    np.testing.assert_allclose(knn.distance, np.concatenate(exact_distances))


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_similar_tracks_have_high_recall_at_default_reach(spark, data_root, size):
    tracks_df = Catalogue(spark, str(data_root / size)).unique_tracks(
        "id", *UNIT_FEATURES
    )
    features = tracks_df.toPandas().dropna().set_index("id").sort_index()
    distances = tracks.similar_tracks(tracks_df).toPandas().set_index("id").distance
    points = features.to_numpy()
    queries = features.sample(400, random_state=0)
    kth_distances = [
        np.partition(np.linalg.norm(points - q, axis=1), 5)[5] for q in queries.values
    ]
    assert len(distances) == 5 * len(features)
    assert (
        np.mean(distances.loc[queries.index] <= np.repeat(kth_distances, 5) + 1e-12)
        > 0.95
    )


def test_profiles_are_merged_only_with_sufficient_evidence(spark):
    artists = [
        ("main", "Marigold Lantern Orchestra", 900, ["folk"]),
        ("shouted", "MARÍGOLD LANTERN-ORCHESTRA", 5, []),
        ("typo", "Marigold Lantern Orchestre", None, ["Folk"]),
        ("duet 1", "Harrowgate Brothers Band", 1, ["pop"]),
        ("duet 2", "Harrowgate Brothers Band", 2, ["pop"]),
        ("first", "Willowmere String Quartet 1", 1, []),
        ("second", "Willowmere String Quartet 2", 1, []),
        ("metal", "Nova", 1, ["metal"]),
        ("jazz", "Nova", 2, ["jazz"]),
        ("short", "Kite", 1, []),
        ("short again", "Kite", 2, []),
        ("unnamed 1", None, 1, []),
        ("unnamed 2", None, 1, []),
    ]
    recordings = [
        (["duet 1", "duet 2"], 0.5),
        (["metal"], 0.9),
        (["jazz"], 0.1),
        (["short", "producer"], 0.4),
        (["producer", "short again"], None),
    ]
    resolved = resolve(spark, artists, recordings)
    merged = {
        row.artist_id: row[2:] for row in resolved if row.artist_id != row.canonical_id
    }
    orchestra = ("main", "Marigold Lantern Orchestra", 3)
    assert merged == {
        "shouted": orchestra,
        "typo": orchestra,
        "short": ("short again", "Kite", 2),
    }


def test_profile_clusters_are_independent_of_follower_counts(spark):
    artists, recordings = [], []
    prefixes = ["Silver", "Golden", "Copper", "Velvet", "Marble", "Arctic"]
    for prefix, followers in zip(prefixes, permutations([1, 2, 3])):
        for suffix, count, feature in zip("abc", followers, (0.9, 0.2, 0.2)):
            artists.append((prefix + suffix, f"{prefix} Foxes", count, []))
            recordings.append(([prefix + suffix], feature))
    sizes = {
        row.artist_id: row.profile_count for row in resolve(spark, artists, recordings)
    }
    assert sizes == {artist: 1 if artist.endswith("a") else 2 for artist in sizes}


def test_profiles_sharing_a_track_are_not_merged_transitively(spark):
    artists = [
        (key, "Harrowgate Brothers Band", 1, ["pop"]) for key in ("one", "two", "third")
    ]
    recordings = [(["one", "two"], None), (["two"], 0.5), (["third"], 0.5)]
    canonical_ids = {
        row.artist_id: row.canonical_id for row in resolve(spark, artists, recordings)
    }
    assert canonical_ids == {"one": "one", "two": "two", "third": "two"}


def test_precision_and_recall_on_synthetic_duplicates_with_name_collisions(spark):
    rng = random.Random(0)
    artists = []
    recordings = []
    base_names = [
        "".join(rng.choices("abcdefghij", k=rng.randint(8, 14))) for _ in range(150)
    ]
    for entity in range(300):
        name = rng.choice(base_names)
        genre = f"g{rng.randrange(40)}"
        feature = rng.random()
        for profile in range(rng.choice([1, 2, 2, 3])):
            key = f"{entity}-{profile}"
            variant = rng.choice([name, name, name.upper(), name[:-1]])
            artists.append(
                (key, variant, rng.randrange(999), [genre] * (rng.random() < 0.9))
            )
            collaborators = [f"guest {entity}"] * (rng.random() < 0.9)
            recordings.append(([key, *collaborators], abs(feature - rng.random() / 30)))
    clusters = {
        row.artist_id: row.canonical_id for row in resolve(spark, artists, recordings)
    }
    predicted = {
        (a, b) for a, b in combinations(clusters, 2) if clusters[a] == clusters[b]
    }
    expected = {
        (a, b)
        for a, b in combinations(clusters, 2)
        if a.split("-")[0] == b.split("-")[0]
    }
    assert len(predicted & expected) > 0.9 * max(len(predicted), len(expected))


def test_common_name_alone_does_not_merge_profiles(spark):
    artists = [(f"a{i}", "Unknown Studio Performer", i, []) for i in range(3000)]
    assert {row.profile_count for row in resolve(spark, artists, [])} == {1}


def test_resolution_merges_most_fuzzy_name_matches_in_sample(sample):
    artists = sample.unique_artists()
    resolved = profiles.resolve_profiles(artists, sample.unique_tracks()).collect()
    clusters = {row.artist_id: row.canonical_id for row in resolved}
    pairs = names.match_artist_names(artists).collect()
    assert all(
        clusters[canonical_id] == canonical_id for canonical_id in clusters.values()
    )
    assert (
        np.mean([clusters[pair.artist_a] == clusters[pair.artist_b] for pair in pairs])
        > 0.8
    )
    assert len(clusters) - len(set(clusters.values())) == pytest.approx(
        len(pairs), rel=0.2
    )

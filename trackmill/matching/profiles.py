"""Entity resolution for artist profiles.

Profiles with near-identical names form candidate pairs, which are scored on genres, collaborators
and audio features. Matches are then clustered transitively into entities. Profiles credited on the
same track have a cannot-link constraint: they are never merged, even through other matches.

Every pair that can reach the threshold is compared. A name's score decreases with its frequency, so
names shared by more than a few hundred profiles cannot reach the threshold and generate no pairs.
"""

import unicodedata
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    greatest,
    inline,
    least,
    lit,
    log2,
    lower,
    regexp_replace,
    size,
    sqrt,
    struct,
    translate,
    when,
)

from trackmill.functions.ranges import in_valid_range
from trackmill.functions.text import genre_entries, list_entries, normalise_name
from trackmill.graphs.components import connected_components
from trackmill.matching.names import MIN_NAME_LENGTH, find_one_edit_pairs
from trackmill.operators.aggregates import group_count
from trackmill.operators.joins import lookup_join
from trackmill.schema import UNIT_FEATURES
from trackmill.sources.scratch import checkpoint, measure

# Accented lowercase Latin letters and their unaccented equivalents.
_ACCENTED = "".join(
    letter
    for letter in map(chr, range(0xC0, 0x250))
    if letter.islower() and len(unicodedata.normalize("NFD", letter)) > 1
)
_UNACCENTED = "".join(unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED)


@dataclass(frozen=True)
class MatchRules:
    """Feature weights and the match threshold for scoring candidate pairs.

    A long, rare name matches on its own, even with one negative signal. A short or common name
    needs supporting evidence.
    """

    threshold: float = 2.0
    per_name_character: float = 0.25
    full_name_length: int = 20
    one_edit: float = -1.0
    per_doubling_of_namesakes: float = -1.0
    shared_genre: float = 1.5
    different_genres: float = -1.25
    shared_collaborator: float = 3.0
    similar_sound: float = 1.0
    different_sound: float = -1.25
    similar_within: float = 0.2
    different_beyond: float = 0.6

    def name_score(self, length: Column, frequency: Column) -> Column:
        """Score a name by `length` and `frequency`, the number of other similarly named profiles."""
        length_score = (
            least(length, lit(self.full_name_length)) * self.per_name_character
        )
        return length_score + log2(frequency) * self.per_doubling_of_namesakes

    @property
    def most_support(self) -> float:
        """The maximum combined score from all features other than the name."""
        return self.shared_genre + self.shared_collaborator + self.similar_sound


def resolve_profiles(
    artists: DataFrame, tracks: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Map each deduplicated artist to its `canonical_id`, the most followed profile in its cluster.

    Returns `artist_id`, `name`, `canonical_id`, `canonical_name` and the cluster's `profile_count`.
    """
    profiles = checkpoint(
        artists.select(
            "id",
            "name",
            _match_key(col("name")).alias("key"),
            genre_entries(col("genres")).alias("genres"),
            struct("followers", "popularity", "id").alias("standing"),
        )
    )
    edges, collaborators = _find_matches(profiles, tracks, rules)
    clustered = checkpoint(
        connected_components(profiles.select("id", "name", "standing"), edges)
    )
    resolved = _separate_collaborators(clustered, edges, collaborators)

    entities = resolved.groupBy("component").agg(
        F.max(struct("standing", "name")).alias("leader"), count("*").alias("profiles")
    )
    is_merged = col("profiles") > 1
    return lookup_join(resolved, entities.where(is_merged), ["component"]).select(
        col("id").alias("artist_id"),
        "name",
        coalesce("leader.standing.id", "id").alias("canonical_id"),
        when(is_merged, col("leader.name"))
        .otherwise(col("name"))
        .alias("canonical_name"),
        coalesce("profiles", lit(1)).alias("profile_count"),
    )


def _match_key(name: Column) -> Column:
    """Normalise a name into a match key that ignores case, accents and punctuation."""
    unaccented = translate(lower(name), _ACCENTED, _UNACCENTED)
    stripped = regexp_replace(unaccented, r"\p{InCombiningDiacriticalMarks}", "")
    return normalise_name(regexp_replace(stripped, r"[\p{P}\p{Z}\s]+", " "))


def _find_similar_keys(profiles: DataFrame) -> DataFrame:
    """Pair each `key` with every `other_key` a duplicate profile could have, including itself."""
    name_counts = checkpoint(
        group_count(profiles.where(col("key") != ""), ["key"], "bearers")
    )
    # Don't fuzzy match names with digits: "Quartet 1" and "Quartet 2" differ intentionally.
    eligible = name_counts.where(
        (F.length("key") >= MIN_NAME_LENGTH) & ~col("key").rlike("[0-9]")
    )
    symmetric_pairs = array(
        struct(col("key_a").alias("key"), col("key_b").alias("other_key")),
        struct(col("key_b").alias("key"), col("key_a").alias("other_key")),
    )
    fuzzy_pairs = find_one_edit_pairs(eligible).select(inline(symmetric_pairs))
    exact_pairs = name_counts.where(col("bearers") > 1).select(
        "key", col("key").alias("other_key"), (col("bearers") - 1).alias("namesakes")
    )
    return fuzzy_pairs.join(
        name_counts.toDF("other_key", "namesakes"), "other_key"
    ).unionByName(exact_pairs)


def _find_matches(
    profiles: DataFrame, tracks: DataFrame, rules: MatchRules
) -> tuple[DataFrame, DataFrame]:
    """Return matches (`src`, `dst`, `score`) and candidates' collaborators (`id`, `other_id`)."""
    by_key = _find_similar_keys(profiles).groupBy("key")
    similar_keys = by_key.agg(
        collect_list("other_key").alias("other_keys"),
        F.sum("namesakes").alias("namesakes"),
    )
    max_score = rules.name_score(F.length("key"), col("namesakes")) + rules.most_support
    candidate_keys = similar_keys.where(max_score >= rules.threshold)
    candidates = checkpoint(lookup_join(profiles, candidate_keys, ["key"], "inner"))

    track_artists = tracks.select(
        list_entries(col("id_artists")).alias("lineup"), *UNIT_FEATURES
    )
    artist_credits = track_artists.withColumn("id", explode_outer("lineup"))
    candidate_tracks = checkpoint(
        lookup_join(
            artist_credits,
            candidates.select("id"),
            ["id"],
            "left_semi",
            costly_facts=True,
        )
    )
    credit_pairs = candidate_tracks.select("id", explode("lineup").alias("other_id"))
    collaborators = checkpoint(
        credit_pairs.where(col("id") != col("other_id")).distinct()
    )
    means = [avg(when(in_valid_range(name), col(name))) for name in UNIT_FEATURES]
    centroids = candidate_tracks.groupBy("id").agg(array(*means).alias("sound"))
    features = struct("key", "namesakes", "genres", "sound").alias("own")
    enriched = candidates.join(centroids, "id", "left").select(
        "id", "key", "other_keys", features
    )

    keyed_collabs = lookup_join(
        collaborators, candidates.select("id", "key", "other_keys"), ["id"]
    )
    shared_collab_pairs = (
        _find_similar_name_pairs(checkpoint(keyed_collabs), on=["other_id"])
        .select("src", "dst")
        .distinct()
    )
    candidate_pairs = _find_similar_name_pairs(checkpoint(enriched), on=[]).join(
        shared_collab_pairs.withColumn("shares_collaborator", lit(True)),
        ["src", "dst"],
        "left",
    )
    score = _score_pair(col("a.own"), col("b.own"), col("shares_collaborator"), rules)
    scored = candidate_pairs.select("src", "dst", score.alias("score"))
    return checkpoint(scored.where(col("score") >= rules.threshold)), collaborators


def _find_similar_name_pairs(df: DataFrame, on: list[str]) -> DataFrame:
    """Self-join on similar names and the `on` columns, giving ids `src` < `dst` and rows `a`, `b`."""
    row = struct(*df.drop("other_keys").columns)
    left = df.select(*on, explode("other_keys"), "id", row).toDF(*on, "key", "src", "a")
    right = df.select(*on, "key", "id", row).toDF(*on, "key", "dst", "b")
    return left.join(right, [*on, "key"]).where(col("src") < col("dst"))


def _separate_collaborators(
    clustered: DataFrame, edges: DataFrame, collaborators: DataFrame
) -> DataFrame:
    """Recluster the few components that contain two profiles credited on the same track.

    Matches are applied greedily by descending score, skipping any that would merge two such profiles.
    """

    def split_component(pairs: pd.DataFrame) -> pd.DataFrame:
        clusters = {profile_id: {profile_id} for profile_id in {*pairs.src, *pairs.dst}}
        cannot_link = pairs[pairs.score.isna()]
        cannot_link = list(zip(cannot_link.src, cannot_link.dst))
        matches = pairs.dropna().sort_values(
            ["score", "src", "dst"], ascending=[False, True, True]
        )
        for src, dst in zip(matches.src, matches.dst):
            if clusters[src] is not clusters[dst]:
                merged = clusters[src] | clusters[dst]
                if not any(a in merged and b in merged for a, b in cannot_link):
                    clusters.update(dict.fromkeys(merged, merged))
        return pd.DataFrame(
            {"id": list(clusters), "act": list(map(min, clusters.values()))}
        )

    components = measure(clustered.select("id", "component"))
    src_components, dst_components = (
        components.frame.toDF(side, "component") for side in ("src", "dst")
    )
    collab_edges = lookup_join(
        collaborators.toDF("src", "dst"), components.bounding(src_components), ["src"]
    )
    conflicts = measure(
        lookup_join(
            checkpoint(collab_edges),
            components.bounding(dst_components),
            ["dst", "component"],
            "left_semi",
        )
    )
    if conflicts.rows == 0:
        return clustered
    conflict_components = conflicts.frame.select("component").distinct()
    affected = lookup_join(src_components, conflict_components, ["component"], "inner")
    pairs = edges.join(affected, "src").unionByName(
        conflicts.frame, allowMissingColumns=True
    )
    clusters = pairs.groupBy("component").applyInPandas(
        split_component, "id string, act string"
    )
    reclustered = clustered.join(clusters, "id", "left")
    return checkpoint(
        reclustered.withColumn("component", coalesce("act", "component")).drop("act")
    )


def _score_pair(
    left: Column, right: Column, shares_collaborator: Column, rules: MatchRules
) -> Column:
    name_length = least(F.length(left["key"]), F.length(right["key"]))
    name_frequency = greatest(left["namesakes"], right["namesakes"])
    both_have_genres = least(size(left["genres"]), size(right["genres"])) > 0
    shares_genre = arrays_overlap(left["genres"], right["genres"])
    deltas = [left["sound"][i] - right["sound"][i] for i in range(len(UNIT_FEATURES))]
    distance = sqrt(sum(delta * delta for delta in deltas))
    signals = [
        (left["key"] != right["key"], rules.one_edit),
        (shares_genre, rules.shared_genre),
        (both_have_genres & ~shares_genre, rules.different_genres),
        (shares_collaborator, rules.shared_collaborator),
        (distance <= rules.similar_within, rules.similar_sound),
        (distance > rules.different_beyond, rules.different_sound),
    ]
    signal_score = sum(
        when(condition, weight).otherwise(0.0) for condition, weight in signals
    )
    return rules.name_score(name_length, name_frequency) + signal_score

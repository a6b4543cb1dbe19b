"""Genre suggestions for untagged artists, based on track audio features and release years.

Each genre is scored by a least-squares model. All genres share one correlation matrix, so training
needs only that matrix and one vector of feature sums per genre.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from trackmill.artists.credits import track_credits
from trackmill.functions.text import genre_entries
from trackmill.models.learning import TRACK_FEATURES, is_held_out, null_if_out_of_range
from trackmill.operators.moments import table_moments
from trackmill.operators.ordering import top_per_group
from trackmill.sources.scratch import checkpoint, measure

# Approximate number of artists, and of genres, that a task scores at a time.
TILE_SIZE = 2048

_RIDGE_PENALTY = 0.05


def suggest_genres(
    tracks: DataFrame, artists: DataFrame, top_k: int = 3, tile_side: int = TILE_SIZE
) -> DataFrame:
    """Return the `top_k` most likely genres for each untagged or held-out credited artist."""
    means = [avg(null_if_out_of_range(name)).alias(name) for name in TRACK_FEATURES]
    artist_features = track_credits(tracks).groupBy("artist_id").agg(*means)
    tags = artists.select(
        col("id").alias("artist_id"), genre_entries(col("genres")).alias("genres")
    )
    is_tagged = size("genres") > 0
    profiles = checkpoint(artist_features.join(tags, "artist_id")).withColumn(
        "is_held_out", is_tagged & is_held_out(col("artist_id"))
    )
    in_training = is_tagged & ~col("is_held_out")

    moments = table_moments(profiles.where(in_training), TRACK_FEATURES)
    inverse_corr = np.linalg.pinv(
        moments.correlations + _RIDGE_PENALTY * np.eye(len(TRACK_FEATURES))
    )
    feature_vector = array(
        *(coalesce(value, lit(0.0)) for value in moments.standardised())
    )
    vectorised = profiles.withColumn("sound", feature_vector)
    sums = array(*(F.sum(col("sound")[i]) for i in range(len(TRACK_FEATURES))))
    genre_stats = (
        vectorised.where(in_training)
        .select(explode("genres").alias("genre"), "sound")
        .groupBy("genre")
        .agg(count("*").alias("artists"), sums.alias("sums"))
    )

    artists_to_score = vectorised.where(~in_training).select(
        "artist_id", "is_held_out", "sound"
    )
    candidates = _top_genres_per_tile(
        artists_to_score, genre_stats, inverse_corr, top_k, tile_side
    )
    order_by = [desc("score"), desc("genre")]
    suggestions = top_per_group(
        candidates, ["artist_id"], order_by, top_k, "suggestion_rank"
    )
    return suggestions.select("artist_id", "suggestion_rank", "is_held_out", "genre")


def _top_genres_per_tile(
    artists: DataFrame,
    genre_stats: DataFrame,
    inverse_corr: np.ndarray,
    top_k: int,
    tile_side: int,
) -> DataFrame:
    """Score all artist-genre pairs in tiles, keeping each artist's `top_k` genres per tile."""

    def score_tile(artists_pdf: pd.DataFrame, genres_pdf: pd.DataFrame) -> pd.DataFrame:
        if artists_pdf.empty or genres_pdf.empty:
            return pd.DataFrame()
        genres_pdf = genres_pdf.sort_values("genre", ascending=False)
        weights = inverse_corr @ np.stack(genres_pdf["sums"]).T
        # Round the scores so that genres with the same artists tie and are ordered by name.
        scores = (
            genres_pdf["artists"].to_numpy() + np.stack(artists_pdf["sound"]) @ weights
        ).round(6)
        top_idx = np.argsort(-scores, kind="stable")[:, :top_k]
        row_idx = np.repeat(np.arange(len(artists_pdf)), top_idx.shape[1])
        top_genres = {
            "genre": genres_pdf["genre"].to_numpy()[top_idx.flat],
            "score": scores[row_idx, top_idx.flat],
        }
        return (
            artists_pdf[["artist_id", "is_held_out"]].iloc[row_idx].assign(**top_genres)
        )

    sides = {"artist_id": measure(artists), "genre": measure(genre_stats)}
    num_tiles = {
        key: max(math.ceil(side.rows / tile_side), 1) for key, side in sides.items()
    }

    def group_by_tile(key: str, other_key: str) -> GroupedData:
        tile_id = pmod(xxhash64(key), lit(num_tiles[key])).cast("int")
        other_tile_id = explode(sequence(lit(0), lit(num_tiles[other_key] - 1)))
        replicated = sides[key].frame.select(
            "*", tile_id.alias(f"{key}_tile"), other_tile_id.alias(f"{other_key}_tile")
        )
        return replicated.groupBy("artist_id_tile", "genre_tile")

    cogrouped = group_by_tile("artist_id", "genre").cogroup(
        group_by_tile("genre", "artist_id")
    )
    schema = "artist_id string, is_held_out boolean, genre string, score double"
    return cogrouped.applyInPandas(score_tile, schema)

"""Genre aggregations. Tracks inherit the genres of their credited artists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    collect_list,
    explode,
    flatten,
    monotonically_increasing_id,
    size,
    sort_array,
    when,
)

from trackmill.functions.text import genre_entries, list_entries
from trackmill.operators.aggregates import SUBTOTALS, group_count, compute_subtotals
from trackmill.operators.cooccurrence import member_pairs
from trackmill.operators.joins import lookup_join
from trackmill.operators.rows import derive_once
from trackmill.sources.scratch import checkpoint, measure


def tagged_artists(artists: DataFrame) -> DataFrame:
    """Return `artist_id` and the parsed `genres` array for artists with at least one genre."""
    parsed = derive_once(artists, entries=genre_entries(col("genres")))
    return parsed.filter(size("entries") > 0).select(
        col("id").alias("artist_id"), col("entries").alias("genres")
    )


def genre_decade_summary(tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Compute track counts, share and mean popularity and audio features per genre and decade.

    A track counts once for each of its genres. Tracks with the same credits have the same genres,
    so they are pre-aggregated and genres are looked up once per artist line-up and decade.
    """
    avg_cols = ["popularity", "energy", "instrumentalness"]
    flagged = tracks.withColumn(
        "is_explicit", when(col("explicit") == 1, 1).otherwise(0)
    )
    totals = compute_subtotals(
        flagged, ["decade", "id_artists"], ["is_explicit", *avg_cols]
    )
    lineups = checkpoint(
        totals.select(monotonically_increasing_id().alias("lineup_no"), "*")
    )
    # Years have four digits, so this has under a thousand rows and is safe to broadcast.
    decade_totals = lineups.groupBy("decade").agg(
        SUBTOTALS.count().alias("decade_tracks")
    )

    lineup_cols = [name for name in lineups.columns if name != "id_artists"]
    artist_id = explode(list_entries(col("id_artists"))).alias("artist_id")
    artist_genres = lookup_join(
        lineups.select(*lineup_cols, artist_id),
        tagged_artists(artists),
        ["artist_id"],
        "inner",
    )
    lineup_genres = artist_genres.groupBy(*lineup_cols).agg(
        array_distinct(flatten(collect_list("genres"))).alias("genres")
    )
    return (
        lineup_genres.join(broadcast(decade_totals), "decade")
        .withColumn("genre", explode("genres"))
        .groupBy("decade", "genre")
        .agg(
            SUBTOTALS.count().alias("total_tracks"),
            (SUBTOTALS.count() / F.max("decade_tracks")).alias("decade_share"),
            SUBTOTALS.sum("is_explicit").alias("explicit_tracks"),
            *(SUBTOTALS.mean(name).alias(f"avg_{name}") for name in avg_cols),
        )
    )


def genre_affinity(artists: DataFrame, min_shared: int = 2) -> DataFrame:
    """Find genre pairs shared by at least `min_shared` artists.

    A `lift` above 1 means the genres co-occur more often than expected by chance.
    """
    genre_set = sort_array("genres").alias("genres")
    genre_sets = measure(
        group_count(tagged_artists(artists), [genre_set], "artists"),
        tagged=F.sum("artists"),
    )
    pairs = (
        member_pairs(genre_sets.frame, "genres", "genre_a", "genre_b")
        .groupBy("genre_a", "genre_b")
        .agg(F.sum("artists").alias("shared_artists"))
        .filter(col("shared_artists") >= min_shared)
    )
    for side in "ab":
        genre_col = f"genre_{side}"
        exploded = genre_sets.frame.select(
            explode("genres").alias(genre_col), "artists"
        )
        artist_counts = exploded.groupBy(genre_col).agg(
            F.sum("artists").alias(f"artists_{side}")
        )
        pairs = lookup_join(
            pairs, artist_counts, [genre_col], "inner", costly_facts=True
        )

    numerator = col("shared_artists") * float(genre_sets.metrics["tagged"] or 0)
    lift = numerator / (col("artists_a").cast("double") * col("artists_b"))
    return pairs.select(
        "genre_a",
        "genre_b",
        "shared_artists",
        "artists_a",
        "artists_b",
        lift.alias("lift"),
    )

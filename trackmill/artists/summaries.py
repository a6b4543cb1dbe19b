"""Artist-level aggregates: track counts, popularity and career activity."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lag,
    least,
    length,
    lit,
    struct,
    when,
)

from trackmill.artists.credits import track_credits
from trackmill.functions.bands import HIT_POPULARITY
from trackmill.functions.text import first_entry
from trackmill.operators.aggregates import SUBTOTALS, group_count, compute_subtotals
from trackmill.operators.ordering import top_per_group
from trackmill.operators.runs import number_runs


def artist_summary(tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Return each artist's track counts, career span and top track. Counts default to 0."""
    track_stats = (
        track_credits(tracks)
        .groupBy("artist_id")
        .agg(
            count("*").alias("total_tracks"),
            count_if(col("credit_no") == 1).alias("lead_tracks"),
            count_if(col("explicit") == 1).alias("explicit_tracks"),
            F.min("release_year").alias("first_year"),
            F.max("release_year").alias("last_year"),
            F.size(collect_set("release_year")).cast("bigint").alias("active_years"),
            avg("popularity").alias("avg_popularity"),
            F.min(best_track_sort_key())["id"].alias("top_track_id"),
        )
    )
    profiles = artists.select(col("id").alias("artist_id"), "name", "followers")
    count_columns = ["total_tracks", "lead_tracks", "explicit_tracks", "active_years"]
    return profiles.join(track_stats, "artist_id", "left").fillna(0, count_columns)


def best_track_sort_key() -> Column:
    """Build a struct that sorts tracks by descending popularity (nulls last), then by `id`."""
    popularity = col("popularity")
    return struct(popularity.isNull(), -popularity.cast("bigint"), "id")


def top_artists_per_decade(
    tracks: DataFrame, artists: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top `k` artists per decade by total track popularity, among those in `artists`."""
    totals = (
        track_credits(tracks)
        .groupBy("decade", "artist_id")
        .agg(
            count("*").alias("total_tracks"),
            coalesce(F.sum("popularity"), lit(0)).alias("popularity_points"),
        )
    )
    matched = totals.join(
        artists.select(col("id").alias("artist_id"), "name"), "artist_id"
    )
    order_by = [desc("popularity_points"), "artist_id"]
    return top_per_group(matched, ["decade"], order_by, k, "artist_rank").select(
        "decade",
        "artist_rank",
        "artist_id",
        "name",
        "total_tracks",
        "popularity_points",
    )


def follower_tier_summary(tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Aggregate popularity and audio features by the lead artist's follower tier.

    The tier is the number of digits in the follower count, or 0 if the count is unknown.
    """
    avg_columns = ["popularity", "danceability", "energy"]
    flagged = tracks.withColumn(
        "is_hit", (col("popularity") > HIT_POPULARITY).cast("int")
    )
    lead_id = first_entry(col("id_artists")).alias("lead_id")
    subtotals = compute_subtotals(flagged, [lead_id], ["is_hit", *avg_columns])

    followers = col("followers")
    tier = when(followers >= 0, length(followers.cast("string"))).otherwise(0)
    return (
        subtotals.join(
            artists.select(col("id").alias("lead_id"), followers), "lead_id", "left"
        )
        .groupBy(tier.alias("follower_tier"))
        .agg(
            SUBTOTALS.count().alias("total_tracks"),
            count("lead_id").alias("lead_artists"),
            coalesce(SUBTOTALS.sum("is_hit"), lit(0)).alias("hit_tracks"),
            *(SUBTOTALS.mean(name).alias(f"avg_{name}") for name in avg_columns),
        )
    )


def career_spells(tracks: DataFrame, max_gap_years: int = 5) -> DataFrame:
    """Group each artist's release years into active periods, split at gaps over `max_gap_years`."""
    year_counts = group_count(
        track_credits(tracks), ["artist_id", "release_year"], "tracks"
    )
    numbered = number_runs(
        year_counts,
        ["artist_id"],
        "release_year",
        "release_year",
        lit(max_gap_years),
        "spell_no",
    )
    periods = numbered.groupBy("artist_id", "spell_no").agg(
        F.min("release_year").alias("first_year"),
        F.max("release_year").alias("last_year"),
        F.sum("tracks").alias("total_tracks"),
    )
    previous_end = lag("last_year").over(
        Window.partitionBy("artist_id").orderBy("spell_no")
    )
    return periods.withColumn("silent_years", col("first_year") - previous_end - 1)


def debut_cohort_retention(tracks: DataFrame) -> DataFrame:
    """Return the share of each debut-decade cohort of artists that is credited in each decade."""
    by_artist = track_credits(tracks).groupBy("artist_id")
    active_decades = by_artist.agg(collect_set("decade").alias("active"))
    cohort_activity = active_decades.select(
        array_min("active").alias("debut_decade"), explode("active").alias("decade")
    )
    counts = group_count(cohort_activity, ["debut_decade", "decade"], "active_artists")
    cohort_size = F.max("active_artists").over(Window.partitionBy("debut_decade"))
    return counts.withColumn("retained_share", col("active_artists") / cohort_size)


def catalogue_concentration(tracks: DataFrame) -> DataFrame:
    """Compute the track share of the top 1% of lead artists and the Gini coefficient per decade.

    Lead artists are grouped by track count. N tracks yield fewer than sqrt(2N) distinct counts,
    which keeps each decade's window partition small.
    """
    lead_id = first_entry(col("id_artists")).alias("lead_id")
    per_lead = group_count(tracks, ["decade", lead_id], "size").filter(
        col("lead_id").isNotNull()
    )
    size, leads, leads_above, all_leads = map(
        col, ["size", "leads", "larger", "all_leads"]
    )
    decade_window = Window.partitionBy("decade")
    histogram = group_count(per_lead, ["decade", "size"], "leads").withColumns(
        {
            "larger": F.sum(leads).over(decade_window.orderBy(size.desc())) - leads,
            "all_leads": F.sum(leads).over(decade_window),
        }
    )

    top_leads = greatest(least(ceil(all_leads / 100) - leads_above, leads), lit(0))
    # In the sum of pairwise differences, an artist's track count is added once per artist with
    # fewer tracks and subtracted once per artist with more.
    leads_below = all_leads - leads_above - leads
    diff_sum = F.sum(
        (size * leads).cast("decimal(19,0)") * (leads_below - leads_above)
    ).cast("double")
    total_tracks = F.sum(size * leads)
    return histogram.groupBy("decade").agg(
        total_tracks.alias("total_tracks"),
        F.sum(leads).alias("lead_artists"),
        (F.sum(size * top_leads) / total_tracks).alias("top_percent_share"),
        (diff_sum / F.sum(leads) / total_tracks).alias("gini"),
    )

"""Measure the impact of duplicate and dropped rows on the published metrics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count

from trackmill.plans.gold import build_gold_base
from trackmill.plans.silver import clean_tracks
from trackmill.plans.unique import unique_tracks
from trackmill.quality.rejects import realign_rows


def cleaning_impact(raw_df: DataFrame) -> DataFrame:
    """Compare published and curated track counts and mean popularity per decade.

    The gold tables count every valid row of the export. The curated catalogue also recovers
    shifted rows and deduplicates by id. The published metrics read only two columns.
    """

    def aggregate_by_decade(tracks: DataFrame, prefix: str) -> DataFrame:
        return tracks.groupBy("decade").agg(
            count("*").alias(f"{prefix}_tracks"),
            avg("popularity").alias(f"{prefix}_popularity"),
        )

    repaired_df = build_gold_base(clean_tracks(realign_rows(raw_df)))
    curated_df = aggregate_by_decade(
        unique_tracks(repaired_df, ["decade", "popularity"]), "curated"
    )
    published_df = aggregate_by_decade(
        build_gold_base(clean_tracks(raw_df)), "published"
    )
    return (
        published_df.join(curated_df, "decade", "full")
        .fillna(0, ["published_tracks", "curated_tracks"])
        .withColumn(
            "popularity_shift", col("curated_popularity") - col("published_popularity")
        )
    )

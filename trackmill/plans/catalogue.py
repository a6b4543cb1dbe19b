"""The tables of a catalogue folder, and the cleaned views that most queries start from."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from trackmill.plans.gold import build_gold_base
from trackmill.plans.silver import clean_artists, clean_tracks
from trackmill.plans.unique import unique_artists, unique_tracks
from trackmill.schema import INPUT_SCHEMAS
from trackmill.sources.parquet import read_parquet


@dataclass(frozen=True)
class Catalogue:
    """A folder of Parquet tables containing the raw catalogue data.

    - `raw_tracks`, `raw_artists`: the exports, with every field as a string.
    - `track_updates`, `artist_updates`: the change feeds that follow the exports.
    - `release_tracks`: the track list of each release.
    - `track_csv_lines`, `artist_csv_lines`: source CSV files, one row per line.
    """

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read the named table with its declared schema."""
        return read_parquet(
            self.spark, f"{self.folder}/{name}.parquet", INPUT_SCHEMAS[name]
        )

    def silver_tracks(self) -> DataFrame:
        """Return typed tracks with a well-formed release date, including duplicates."""
        return clean_tracks(self.table("raw_tracks"))

    def base_tracks(self) -> DataFrame:
        """Return the silver tracks that feed the gold layer, including duplicates."""
        return build_gold_base(self.silver_tracks())

    def unique_tracks(self, *columns: str) -> DataFrame:
        """Return base tracks deduplicated by ID, with the given columns (default: all)."""
        return unique_tracks(self.base_tracks(), columns)

    def silver_artists(self) -> DataFrame:
        """Return typed artists with a valid popularity, including duplicates."""
        return clean_artists(self.table("raw_artists"))

    def unique_artists(self) -> DataFrame:
        """Return silver artists deduplicated by ID."""
        return unique_artists(self.silver_artists())

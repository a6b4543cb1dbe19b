"""Directory layout of the data lake."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import SparkSession

from trackmill.sources.scratch import new_scratch_path

LAKE_CONFIG_KEY = "spark.trackmill.lake"


@dataclass(frozen=True)
class Lake:
    """A data lake root with one subdirectory per layer, and the session used to access it."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Return an empty lake in the shared scratch directory, for temporary results."""
        return cls(spark, new_scratch_path(spark, "lake"))

    @classmethod
    def of_session(cls, spark: SparkSession) -> Self:
        """Return the lake configured in `spark.trackmill.lake`, or a scratch lake if unset."""
        root = spark.conf.get(LAKE_CONFIG_KEY, None)
        return cls(spark, root) if root else cls.scratch(spark)

    def bronze(self, table: str) -> str:
        """Return the path of a bronze table (raw ingested rows)."""
        return f"{self.root}/bronze/{table}.parquet"

    def silver(self, table: str) -> str:
        """Return the path of a silver table (validated, typed rows)."""
        return f"{self.root}/silver/{table}.parquet"

    def gold(self, table: str) -> str:
        """Return the path of a gold table (ready for reporting)."""
        return f"{self.root}/gold/{table}.parquet"

    def quarantine(self, table: str) -> str:
        """Return the path of a quarantine table (rejected input)."""
        return f"{self.root}/quarantine/{table}.parquet"

    def stream_state(self, job_name: str) -> str:
        """Return the directory for a streaming job's checkpoints and state."""
        return f"{self.root}/streams/{job_name}"

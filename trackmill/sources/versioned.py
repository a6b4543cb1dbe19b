"""Parquet tables stored as numbered versions, such as one per streaming micro-batch.

Commits are atomic, so an interrupted job leaves the earlier versions active. They are also
idempotent: committing a version again, as in a batch replay, changes nothing. Each table supports
a single writer at a time.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from trackmill.sources.filesystem import (
    list_matching_names,
    get_modification_time,
    move,
)
from trackmill.sources.publishing import new_staging_path

_VERSION_PREFIX = "version-"


@dataclass(frozen=True)
class AppendTable:
    """An append-only table in which each version adds rows."""

    spark: SparkSession
    path: str

    def next_version(self) -> int:
        """Return the last committed version plus one, or 0 for a new table."""
        names = list_matching_names(self.spark, f"{self.path}/{_VERSION_PREFIX}*")
        return (
            max((int(name.removeprefix(_VERSION_PREFIX)) for name in names), default=-1)
            + 1
        )

    def commit(self, df: DataFrame, version: int | None = None) -> None:
        """Commit `df` as `version`, by default the next one. Versions are consecutive from 0."""
        version = self.next_version() if version is None else version
        version_path = self._folder(version)
        if get_modification_time(self.spark, version_path) is not None:
            # A replayed batch must still be computed, or Spark would not update the stream's state.
            df.write.format("noop").mode("append").save()
            return
        staging_path = new_staging_path(version_path)
        self._content(df, version).write.parquet(staging_path)
        move(self.spark, staging_path, version_path)

    def read(self) -> DataFrame:
        """Read the table as of the latest committed version."""
        versions = self._in_force(self.next_version())
        if not versions:
            raise FileNotFoundError(f"nothing has been committed to {self.path}")
        return self.spark.read.parquet(*map(self._folder, versions))

    def _folder(self, version: int) -> str:
        return f"{self.path}/{_VERSION_PREFIX}{version}"

    def _content(self, df: DataFrame, version: int) -> DataFrame:
        return df

    def _in_force(self, num_commits: int) -> list[int]:
        """Return the active versions that make up the table after `num_commits` commits."""
        return list(range(num_commits))


class SnapshotTable(AppendTable):
    """A table in which each version is a full snapshot that replaces the previous one."""

    def _in_force(self, num_commits: int) -> list[int]:
        return [num_commits - 1] if num_commits else []


@dataclass(frozen=True)
class MergedTable(AppendTable):
    """A merge-on-read table whose versions hold incremental changes.

    `merge` reduces rows to one per key, e.g. by summing or taking the latest, and must give the
    same result however the rows are batched. With the default `fan_in`, every 8th version is
    compacted with the previous 7, every 64th with the previous 63, and so on. Most commits
    therefore write only their own rows, and both write amplification and the number of active
    versions grow logarithmically.
    """

    merge: Callable[[DataFrame], DataFrame]
    fan_in: int = 8

    def read(self) -> DataFrame:
        return self.merge(super().read())

    def _content(self, df: DataFrame, version: int) -> DataFrame:
        to_compact = set(self._in_force(version)) - set(self._in_force(version + 1))
        if not to_compact:
            return df
        existing_df = df.sparkSession.read.schema(df.schema).parquet(
            *map(self._folder, to_compact)
        )
        return self.merge(df.unionByName(existing_df))

    def _in_force(self, num_commits: int) -> list[int]:
        versions, commits_per_version = [], 1
        while num_commits:
            while num_commits % (commits_per_version * self.fan_in):
                versions.append(num_commits - 1)
                num_commits -= commits_per_version
            commits_per_version *= self.fan_in
        return versions

"""Write-audit-publish table replacement that preserves the last good version if a write fails.

A new version is written to a sibling `_staging` directory and committed by moving it to `_ready`.
The old version then moves to `_retired` and the new one is promoted. Readers ignore these
directories. Nothing is deleted, so set a retention policy on `_staging` and `_retired`. Requires a
single writer per table and a file system with atomic directory renames.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from trackmill.sources.filesystem import (
    list_matching_names,
    get_modification_time,
    move,
    touch,
)
from trackmill.sources.parquet import read_parquet

Audit = Callable[[DataFrame], None]

_SOURCE_MARKER = "_SOURCE_"


def publish(
    df: DataFrame, path: str, source: str | None = None, audit: Audit | None = None
) -> DataFrame:
    """Replace the table at `path` with `df` and return the published table.

    `audit` runs on the staged data and may raise to abort publishing. `source` identifies the
    table's input and is recorded in a marker file for `is_built_from` to check.
    """
    spark = df.sparkSession
    staging_path = new_staging_path(path)
    df.write.parquet(staging_path)
    if audit is not None:
        audit(read_parquet(spark, staging_path, df.schema))
    if source is not None:
        touch(spark, f"{staging_path}/{_SOURCE_MARKER}{source}")
    promote_staged_table(spark, staging_path, path)
    return read_parquet(spark, path, df.schema)


def is_built_from(spark: SparkSession, path: str, source: str) -> bool:
    """Return whether `path` has a complete table whose source marker matches the glob `source`."""
    markers = list_matching_names(
        spark, f"{path}/{{_SUCCESS,{_SOURCE_MARKER}{source}}}"
    )
    return len(markers) == 2


def new_staging_path(path: str) -> str:
    """Return a unique, hidden staging path for `path`."""
    return f"{_get_sibling_path(path, '_staging')}-{uuid.uuid4().hex}"


def promote_staged_table(spark: SparkSession, staging_path: str, path: str) -> None:
    """Replace the table at `path` with the fully written table at `staging_path`."""
    _complete_promotion(spark, path)
    move(spark, staging_path, _get_sibling_path(path, "_ready"))
    _complete_promotion(spark, path)


def complete_pending_promotions(spark: SparkSession, folder: str) -> None:
    """Promote any tables in `folder` that an interrupted run committed but left in `_ready`."""
    for name in list_matching_names(spark, f"{folder}/_ready/*"):
        _complete_promotion(spark, f"{folder}/{name}")


def _complete_promotion(spark: SparkSession, path: str) -> None:
    ready_path = _get_sibling_path(path, "_ready")
    if get_modification_time(spark, ready_path) is None:
        return
    if get_modification_time(spark, path) is not None:
        move(spark, path, f"{_get_sibling_path(path, '_retired')}-{uuid.uuid4().hex}")
    move(spark, ready_path, path)


def _get_sibling_path(path: str, sibling_dir: str) -> str:
    parent, separator, name = path.rpartition("/")
    return f"{parent}{separator}{sibling_dir}/{name}"

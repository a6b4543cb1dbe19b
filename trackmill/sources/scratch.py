"""Materialize intermediate results in the cluster's shared checkpoint directory.

Partitions lost to an executor failure can be recomputed from this storage.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from trackmill.session import broadcast_limit
from trackmill.sources.parquet import overwrite_parquet, quoted

CHECKPOINT_CONFIG_KEY = "spark.checkpoint.dir"

# Size of a field or array element in Spark's row format, excluding variable-length data.
_SLOT_BYTES = 8


def get_scratch_root(spark: SparkSession) -> str:
    """Return the directory for checkpoints and scratch tables, shared by all executors.

    On a cluster, `spark.checkpoint.dir` must be set. Only a local session falls back to a
    temporary directory, which is deleted on process exit.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONFIG_KEY, None) or sc.getCheckpointDir()
    if not root:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_CONFIG_KEY} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="trackmill-")
        atexit.register(shutil.rmtree, root, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize `df` and truncate its lineage, preserving partitions and their order."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def spool(df: DataFrame) -> DataFrame:
    """Materialize `df` as a scratch Parquet table.

    Unlike a checkpoint, the table supports column pruning, and the planner sees its actual size
    instead of an estimate that compounds with every self-join.
    """
    return overwrite_parquet(df, new_scratch_path(df.sparkSession, "spool"))


@dataclass(frozen=True)
class MaterializedFrame:
    """A materialized DataFrame and the statistics collected while writing it."""

    frame: DataFrame
    rows: int
    size_bytes: int
    metrics: Mapping[str, Any]

    @property
    def fits_broadcast(self) -> bool:
        """Whether the uncompressed size is within the session's broadcast threshold."""
        return self.size_bytes <= broadcast_limit(self.frame.sparkSession)

    def bounding(self, smaller_df: DataFrame) -> Self:
        """Reuse these statistics as upper bounds to avoid measuring a DataFrame no larger."""
        return replace(self, frame=smaller_df, metrics={})


def measure(
    df: DataFrame,
    materialize: Callable[[DataFrame], DataFrame] = checkpoint,
    **metrics: Column,
) -> MaterializedFrame:
    """Materialize `df`, collecting its row count, estimated size and `metrics` in the same pass."""
    row_bytes = F.expr(
        " + ".join([f"{_SLOT_BYTES}L", *map(_field_size_sql, df.schema.fields)])
    )
    aggregates = {"_rows": count("*"), "_bytes": F.sum(row_bytes), **metrics}
    observation = Observation()
    observed_df = df.observe(
        observation, *(expr.alias(name) for name, expr in aggregates.items())
    )
    materialized_df = materialize(observed_df)
    stats = dict(observation.get)
    return MaterializedFrame(
        materialized_df, stats.pop("_rows"), stats.pop("_bytes") or 0, stats
    )


def _field_size_sql(field: StructField) -> str:
    """Return a SQL expression that estimates the in-memory size of a `field` value in bytes."""
    if not isinstance(field.dataType, StringType | ArrayType | MapType | StructType):
        return str(_SLOT_BYTES)
    payload_size = f"octet_length(CAST({quoted(field.name)} AS STRING))"
    if isinstance(field.dataType, ArrayType | MapType):
        payload_size += f" + size({quoted(field.name)}) * {_SLOT_BYTES}"
    return f"{_SLOT_BYTES} + coalesce({payload_size}, 0)"

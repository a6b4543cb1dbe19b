"""Read Parquet tables and overwrite them in full or by partition."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from trackmill.sources.filesystem import get_modification_time


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a Parquet table. Passing `schema` avoids a schema inference job."""
    return spark.read.load(path, format="parquet", schema=schema)


def overwrite_parquet(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Idempotently overwrite the table at `path` with `df` and return the written table.

    With `partition_by`, rows are first rebalanced on that column, so a small partition produces
    one file while a large one is still written in parallel.
    """
    if partition_by is None:
        df.write.parquet(path, mode="overwrite")
    else:
        rebalanced_df = df.hint("rebalance", col(partition_by))
        writer = rebalanced_df.write.option("partitionOverwriteMode", "static")
        writer.parquet(path, mode="overwrite", partitionBy=partition_by)
    return read_parquet(df.sparkSession, path, df.schema).select(
        *map(quoted, df.columns)
    )


def overwrite_partitions(
    df: DataFrame, path: str, column: str, emptied: Iterable = ()
) -> None:
    """Overwrite the partitions present in `df` and truncate those in `emptied`.

    Dynamic partition overwrite leaves partitions with no rows in `df` untouched, so pass the
    values of `column` whose partitions should be cleared in `emptied`.
    """
    writer = df.hint("rebalance", col(column)).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, mode="overwrite", partitionBy=column)
    for value in emptied:
        df.drop(column).limit(0).write.parquet(
            f"{path}/{column}={value}", mode="overwrite"
        )


def get_completion_time(spark: SparkSession, path: str) -> int | None:
    """Return the `_SUCCESS` marker's timestamp, or None if the table is missing or incomplete."""
    return get_modification_time(spark, f"{path}/_SUCCESS")


def quoted(name: str) -> str:
    """Backtick-quote a column name so that Spark resolves it even if it contains dots."""
    return "`" + name.replace("`", "``") + "`"

"""DataFrame helpers and Spark session settings for tests."""

from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support.catalogues import SCHEMAS

# Force the large-scale code paths (salted joins, multiple blocks) on small inputs. The unusual
# time zone exposes results that depend on the session time zone.
LARGE_SCALE_CONF = {
    "spark.trackmill.minHotKeyRows": "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "4",
    "spark.sql.session.timeZone": "Pacific/Chatham",
}


def frame(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from literal rows, using Arrow to avoid starting a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def table(spark: SparkSession, name: str, *rows: dict) -> DataFrame:
    """Create a DataFrame with the named catalogue table's schema. Omitted fields are null."""
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), SCHEMAS[name]))


def evaluate(
    spark: SparkSession, expression: Column, data_type: str, values: Iterable
) -> list:
    """Evaluate `expression` with `values` as column `x` and return the results in input order."""
    input_df = frame(spark, f"x {data_type}", ([value] for value in values))
    return column(input_df.select(expression.alias("result")), "result")


def column(df: DataFrame, name: str) -> list:
    """Collect the values of one column, preserving row order."""
    return [row[name] for row in df.collect()]


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan of `df` as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_data_file_mtimes(directory: str | Path) -> dict[Path, int]:
    """Map each data file under `directory` to its modification time in nanoseconds."""
    return {
        file: file.stat().st_mtime_ns
        for file in sorted(Path(directory).rglob("part-*"))
    }

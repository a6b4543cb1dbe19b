"""Streaming file source for a landing directory. Jobs accept any stream with the same schema."""

from pyspark.sql import DataFrame, SparkSession

from trackmill.sources.csv_exports import EXPORT_READ_OPTIONS


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the files in `path` and its subdirectories, oldest file first.

    CSV files are read with the export dialect, and a header that does not match `schema` fails
    the stream.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if file_format == "csv":
        reader = reader.options(**EXPORT_READ_OPTIONS)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.format(file_format).load(path)

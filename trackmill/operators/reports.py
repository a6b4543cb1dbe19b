"""Generic data quality reports. Each takes at most one pass and returns a DataFrame."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from trackmill.operators.rows import create_small_table


def row_count(df: DataFrame) -> DataFrame:
    """Return one row with the row count as `total_rows`."""
    return df.agg(count("*").alias("total_rows"))


def validation_counts(df: DataFrame, is_valid: Column) -> DataFrame:
    """Return one row of raw, valid and removed row counts. A null `is_valid` counts as removed."""
    counts = df.agg(
        count("*").alias("raw_rows"), count_if(is_valid).alias("valid_rows")
    )
    return counts.withColumn("removed_rows", col("raw_rows") - col("valid_rows"))


def column_range(df: DataFrame, column: str) -> DataFrame:
    """Return one row with the minimum and maximum of `column`."""
    return df.agg(
        F.min(column).alias(f"min_{column}"), F.max(column).alias(f"max_{column}")
    )


def schema_report(df: DataFrame) -> DataFrame:
    """Return one row per column of `df` with its position, name, type and nullability."""
    columns = [
        (position, field.name, field.dataType.simpleString(), field.nullable)
        for position, field in enumerate(df.schema.fields, start=1)
    ]
    schema = "column_no int, column_name string, data_type string, is_nullable boolean"
    return create_small_table(df.sparkSession, columns, schema)

"""Profile the cleaned tracks for nulls, value ranges and out-of-range values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, try_divide

from trackmill.functions.dates import encode_date, decode_date
from trackmill.functions.numbers import finite_or_null
from trackmill.functions.ranges import in_valid_range
from trackmill.operators.aggregates import aggregate_columns
from trackmill.schema import ALL_TRACK_NUMERIC_TYPES, TRACK_NUMERIC_TYPES


def column_profile(silver_df: DataFrame) -> DataFrame:
    """Compute the row count, null count and range of each numeric column and the release date.

    Dates are compared as numbers because a string min/max would disable code generation for the
    aggregate. The table is scanned once.
    """

    def build_metrics(name: str, **overrides: Column) -> dict[str, Column]:
        return {
            "total_rows": count("*"),
            "null_rows": count("*") - count(name),
            "non_finite_rows": lit(0).cast("bigint"),
            **dict.fromkeys(("min_number", "max_number"), lit(None).cast("double")),
            **dict.fromkeys(("min_text", "max_text"), lit(None).cast("string")),
            **overrides,
        }

    def build_numeric_metrics(name: str) -> dict[str, Column]:
        value = finite_or_null(col(name).cast("double"))
        non_finite_count = count(name) - count(value)
        return build_metrics(
            name,
            non_finite_rows=non_finite_count,
            min_number=F.min(value),
            max_number=F.max(value),
        )

    encoded_date = encode_date(col("release_date"))
    min_date = decode_date(F.min(encoded_date))
    max_date = decode_date(F.max(encoded_date))
    profiles = {name: build_numeric_metrics(name) for name in TRACK_NUMERIC_TYPES}
    profiles["release_date"] = build_metrics(
        "release_date", min_text=min_date, max_text=max_date
    )
    return aggregate_columns(silver_df, [], "column_name", profiles)


def value_range_audit(base_df: DataFrame) -> DataFrame:
    """Count the out-of-range values that reach the gold tables, per decade and column."""
    counts = {
        name: {
            "checked_values": count(name),
            "violations": count_if(~in_valid_range(name)),
        }
        for name in ALL_TRACK_NUMERIC_TYPES
    }
    return aggregate_columns(base_df, ["decade"], "column_name", counts).withColumn(
        "violation_percentage", try_divide("violations", "checked_values") * 100
    )

"""Per-file data quality audit and type inference for CSV deliveries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_except,
    array_join,
    bit_and,
    coalesce,
    col,
    count,
    count_if,
    lit,
    posexplode,
    sort_array,
    when,
)

from trackmill.deliveries.records import classify_lines, parse_file_headers
from trackmill.functions.csv_fields import field_value
from trackmill.functions.dates import complete_partial_date, date_precision
from trackmill.functions.numbers import parse_number

# Bit flag for each inferable type, narrowest first. String needs no flag: it accepts any value.
_TYPE_BITS = {"int": 1, "bigint": 2, "double": 4, "boolean": 8, "date": 16}


def audit_deliveries(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each file's line counts by class and its schema drift from the expected `columns`."""
    headers = parse_file_headers(lines)
    line_class = col("line_class")
    lines_by_file = classify_lines(lines, headers).groupBy("file_name")
    counts = lines_by_file.agg(
        count_if(line_class != "header").alias("data_lines"),
        count_if(line_class == "record").alias("records"),
        count_if(line_class == "empty").alias("empty_lines"),
        count_if(line_class == "repeated_header").alias("repeated_headers"),
        count_if(line_class == "malformed").alias("malformed_lines"),
    )
    expected = lit(list(columns))
    actual = array_compact("header_names")
    schema_drift = headers.frame.select(
        "file_name",
        array_join(sort_array(array_except(expected, actual)), ",").alias(
            "missing_columns"
        ),
        array_join(sort_array(array_except(actual, expected)), ",").alias(
            "unknown_columns"
        ),
    )
    return counts.join(schema_drift, "file_name")


def infer_delivery_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type compatible with all values, for each file and column.

    Unlike Spark's CSV schema inference, the result is independent of record order because it
    intersects the sets of types compatible with each value.
    """
    headers = parse_file_headers(lines)
    values = (
        classify_lines(lines, headers)
        .filter(col("line_class") == "record")
        .select("file_name", posexplode("fields").alias("position", "field"))
        .withColumn("value", field_value(col("field")))
    )
    column_stats = values.groupBy("file_name", "position").agg(
        count("value").alias("value_count"),
        bit_and(_compatible_type_mask(col("value"))).alias("fitting"),
    )
    header_columns = headers.frame.select(
        "file_name", posexplode("header_names").alias("position", "column_name")
    )
    candidates = [
        when(col("fitting").bitwiseAND(bit) > 0, t) for t, bit in _TYPE_BITS.items()
    ]
    return header_columns.join(column_stats, ["file_name", "position"], "left").select(
        "file_name",
        (col("position") + 1).alias("column_no"),
        "column_name",
        coalesce("value_count", lit(0)).alias("value_count"),
        coalesce(*candidates, lit("string")).alias("inferred_type"),
    )


def _compatible_type_mask(value: Column) -> Column:
    def build_mask(*types: str) -> int:
        return sum(_TYPE_BITS[name] for name in types)

    bigint_value = parse_number(value, "bigint")
    is_full_date = (date_precision(value) == "day") & complete_partial_date(
        value
    ).isNotNull()
    return (
        when(value.isNull(), None)
        .when(
            bigint_value.try_cast("int").isNotNull(),
            build_mask("int", "bigint", "double"),
        )
        .when(bigint_value.isNotNull(), build_mask("bigint", "double"))
        .when(parse_number(value, "double").isNotNull(), build_mask("double"))
        .when(value.rlike(r"\A(?i:true|false)\z"), build_mask("boolean"))
        .when(is_full_date, build_mask("date"))
        .otherwise(0)
    )

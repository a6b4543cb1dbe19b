"""Parse and classify delivered CSV lines using each file's own header."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    get,
    size,
    transform,
    when,
)

from trackmill.functions.csv_fields import (
    field_value,
    split_fields,
    without_byte_order_mark,
)
from trackmill.operators.joins import lookup_join
from trackmill.operators.rows import derive_once
from trackmill.sources.scratch import MaterializedFrame, measure


def parse_file_headers(
    lines: DataFrame, columns: Sequence[str] = ()
) -> MaterializedFrame:
    """Parse the first line of each file as its header, returning one row per file.

    `header_names` is empty if the header has invalid quoting, so no line can match its width.
    `positions` holds the zero-based index where each of `columns` first occurs, or -1 if missing.
    """
    min_line_nos = lines.groupBy("file_name").agg(F.min("line_no").alias("line_no"))
    header_keys = measure(min_line_nos, highest=F.max("line_no"))
    # This predicate is pushed down to the scan, which avoids reading the text of later lines.
    candidates = lines.filter(col("line_no") <= (header_keys.metrics["highest"] or 0))
    first_lines = lookup_join(
        candidates, header_keys, ["file_name", "line_no"], "left_semi"
    )
    text = without_byte_order_mark(col("line_text"))
    empty_array = array().cast("array<string>")
    headers = first_lines.select(
        "file_name",
        col("line_no").alias("header_line_no"),
        text.alias("header_text"),
        coalesce(transform(split_fields(text), field_value), empty_array).alias(
            "header_names"
        ),
    )
    positions = array(*(array_position("header_names", name) - 1 for name in columns))
    layout = {
        "header_width": size("header_names"),
        "positions": positions.cast("array<int>"),
    }
    return measure(headers.withColumns(layout))


def classify_lines(lines: DataFrame, headers: MaterializedFrame) -> DataFrame:
    """Join each line to its file's header and add the `fields` and `line_class` columns.

    The first matching class applies: `header`, `empty`, `repeated_header`, `record` (valid quoting
    and the same field count as the header), then `malformed`.
    """
    text = col("line_text")
    parsed = derive_once(
        lookup_join(lines, headers, ["file_name"], "inner"), fields=split_fields(text)
    )
    line_class = (
        when(col("line_no") == col("header_line_no"), "header")
        .when(text == "", "empty")
        .when(text == col("header_text"), "repeated_header")
        .when(size("fields") == col("header_width"), "record")
        .otherwise("malformed")
    )
    return parsed.withColumn("line_class", line_class)


def project_fields(columns: Sequence[str]) -> list[Column]:
    """Extract `columns` from `fields`. They must match those passed to `parse_file_headers`."""
    return [
        field_value(get("fields", get("positions", index))).alias(name)
        for index, name in enumerate(columns)
    ]


def records(classified: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return valid records with their file name, line number and `columns` as untrimmed strings."""
    valid = classified.filter(col("line_class") == "record")
    return valid.select("file_name", "line_no", *project_fields(columns))


def malformed_lines(classified: DataFrame) -> DataFrame:
    """Return malformed lines with their file name, line number and rejection reason."""
    reason = (
        when(col("header_width") == 0, "bad_header")
        .when(col("fields").isNull(), "bad_quoting")
        .when(size("fields") < col("header_width"), "too_few_fields")
        .otherwise("too_many_fields")
    )
    malformed = classified.filter(col("line_class") == "malformed")
    return malformed.select("file_name", "line_no", "line_text", reason.alias("reason"))


def scan_deliveries(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse single-line records into `columns`, regardless of each file's column order."""
    return records(classify_lines(lines, parse_file_headers(lines, columns)), columns)

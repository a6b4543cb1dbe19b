"""Parse CSV files with line breaks in quoted fields, without being limited to one task per file.

The number of preceding quotes in a file determines whether a line starts inside a quoted field,
so each line can then be validated independently. Lines are concatenated only after their logical
record (a "unit") passes validation, so an unclosed quote never causes the rest of the file to be
collected into one row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    collect_list,
    concat,
    count,
    every,
    floor,
    lit,
    size,
    some,
    sort_array,
    struct,
    when,
)

from trackmill.deliveries.records import project_fields, parse_file_headers
from trackmill.functions.csv_fields import has_odd_quotes, split_fields
from trackmill.operators.joins import lookup_join
from trackmill.operators.scans import BLOCK, LastBefore, SumBefore, scan
from trackmill.sources.scratch import checkpoint

LINES_PER_BLOCK = 10_000

_UNIT_KEY = ("file_name", "unit_line_no")


def scan_multiline_deliveries(
    lines: DataFrame, columns: Sequence[str], lines_per_block: int = LINES_PER_BLOCK
) -> DataFrame:
    """Return one row per unit: a line plus any continuation lines of its quoted fields.

    Each row has `file_name`, the starting `line_no` and `line_count`. A unit is `well_formed` if
    its quoting is valid and its field count matches the header. `columns` hold the parsed values,
    or null for malformed units. Empty lines and repeated headers between units are skipped.
    """
    assigned = checkpoint(_assign_lines_to_units(lines, columns, lines_per_block))
    is_fragment = col("starts_inside") | col("ends_inside")
    single_lines = assigned.filter(~is_fragment).withColumn(
        "line_count", lit(1).cast("bigint")
    )
    units = single_lines.unionByName(
        _assemble_multiline_units(assigned.filter(is_fragment)),
        allowMissingColumns=True,
    )

    parsed = units.filter(~col("is_filler")).withColumn(
        "fields", split_fields(col("line_text"))
    )
    width_matches = size("fields") == col("header_width")
    return parsed.withColumn("fields", when(width_matches, col("fields"))).select(
        "file_name",
        col("unit_line_no").alias("line_no"),
        "line_count",
        col("fields").isNotNull().alias("well_formed"),
        *project_fields(columns),
    )


def _assign_lines_to_units(
    lines: DataFrame, columns: Sequence[str], lines_per_block: int
) -> DataFrame:
    """Assign each data line to a unit and flag whether it starts or ends inside a quoted field."""
    text = col("line_text")
    line_no = col("line_no")
    toggles_quote = col("toggles")
    with_header = lookup_join(
        lines, parse_file_headers(lines, columns), ["file_name"], "inner"
    )
    data_lines = with_header.filter(line_no > col("header_line_no")).select(
        "file_name",
        "line_no",
        "line_text",
        "header_width",
        "positions",
        ((text == "") | (text == col("header_text"))).alias("is_filler"),
        has_odd_quotes(text).alias("toggles"),
        floor(line_no / lines_per_block).alias(BLOCK),
    )
    scanned = scan(
        data_lines,
        ["file_name"],
        ["line_no"],
        earlier_toggles=SumBefore(toggles_quote.cast("int")),
        last_toggle=LastBefore(when(toggles_quote, line_no)),
    )
    starts_in_quotes = col("earlier_toggles").bitwiseAND(1) == 1
    return scanned.withColumns(
        {
            "starts_inside": starts_in_quotes,
            "ends_inside": starts_in_quotes != toggles_quote,
            "unit_line_no": when(starts_in_quotes, col("last_toggle")).otherwise(
                line_no
            ),
        }
    ).drop(BLOCK, "toggles", "earlier_toggles", "last_toggle")


def _assemble_multiline_units(fragments: DataFrame) -> DataFrame:
    """Aggregate line fragments into one row per unit. `line_text` is null for malformed units."""

    def quote_if(flag_column: str) -> Column:
        return when(col(flag_column), '"').otherwise("")

    balanced_text = concat(
        quote_if("starts_inside"), col("line_text"), quote_if("ends_inside")
    )
    with_counts = fragments.withColumn(
        "separators", array_size(split_fields(balanced_text)) - 1
    )
    well_formed = (
        every(col("separators").isNotNull())
        & some(~col("ends_inside"))
        & (F.sum("separators") + 1 == F.max("header_width"))
    )
    validation_results = with_counts.groupBy(*_UNIT_KEY).agg(
        count("*").alias("line_count"),
        well_formed.alias("well_formed"),
        ((count("*") == 1) & every("is_filler")).alias("is_filler"),
    )

    valid_keys = validation_results.filter("well_formed").select(*_UNIT_KEY)
    sorted_lines = sort_array(collect_list(struct("line_no", "line_text")))
    valid_units = (
        lookup_join(fragments, valid_keys, _UNIT_KEY, "left_semi")
        .groupBy(*_UNIT_KEY, "header_width", "positions")
        .agg(
            count("*").alias("line_count"),
            array_join(sorted_lines["line_text"], "\n").alias("line_text"),
            lit(False).alias("is_filler"),
        )
    )
    malformed_units = validation_results.filter(~col("well_formed")).drop("well_formed")
    return valid_units.unionByName(malformed_units, allowMissingColumns=True)

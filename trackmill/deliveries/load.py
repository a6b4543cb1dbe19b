"""Refresh the silver and gold tables from raw track deliveries."""

from pyspark.sql import DataFrame

from trackmill.deliveries.multiline import scan_multiline_deliveries
from trackmill.deliveries.records import (
    classify_lines,
    parse_file_headers,
    malformed_lines,
    records,
)
from trackmill.plans.refresh import build_gold_tables
from trackmill.plans.silver import build_silver_tracks
from trackmill.schema import TRACK_COLUMNS
from trackmill.sources.lake import Lake
from trackmill.sources.parquet import overwrite_parquet

QUARANTINED_LINES_TABLE = "track_lines"


def refresh_from_deliveries(
    lines: DataFrame, lake: Lake, strict: bool = False, multiline: bool = False
) -> dict[str, DataFrame]:
    """Quarantine malformed records, and rebuild silver tracks and gold from the valid ones.

    By default each line is one record, so an unbalanced quote invalidates only that line. With
    `multiline`, quoted fields may contain line breaks, and the quarantine table lists the line
    ranges of malformed records. Returns the gold tables keyed by name.
    """
    if multiline:
        parsed = scan_multiline_deliveries(lines, TRACK_COLUMNS)
        valid = parsed.filter("well_formed")
        malformed = parsed.filter("NOT well_formed").select(
            "file_name", "line_no", "line_count"
        )
    else:
        classified = classify_lines(lines, parse_file_headers(lines, TRACK_COLUMNS))
        valid = records(classified, TRACK_COLUMNS)
        malformed = malformed_lines(classified)
    overwrite_parquet(malformed, lake.quarantine(QUARANTINED_LINES_TABLE))
    build_silver_tracks(valid.select(*TRACK_COLUMNS), lake, strict)
    return build_gold_tables(lake, strict=strict)

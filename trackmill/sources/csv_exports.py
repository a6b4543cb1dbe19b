"""Read and write CSV exports with a header row."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, from_csv, lit, xxhash64
from pyspark.sql.types import StructType

from trackmill.sources.csv_records import Records, find_records
from trackmill.sources.parquet import quoted

LINE_COUNT = "_line_count"

# Exports follow RFC 4180: embedded quotes are doubled and quoted fields may contain line breaks.
_QUOTE_OPTIONS = {"quote": '"', "escape": '"'}
# Missing fields are already null. A Unicode noncharacter sentinel keeps `""` as an empty string.
_FIELD_OPTIONS = {**_QUOTE_OPTIONS, "nullValue": "\uffff\ufffe"}
_NO_TRIM_OPTIONS = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

# Options for Spark's built-in reader: fail fast on a malformed record or a header mismatch.
EXPORT_READ_OPTIONS = {
    **_FIELD_OPTIONS,
    "header": True,
    "multiLine": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
}


class MissingColumnsError(ValueError):
    """A file's header lacks required columns, so it is probably not the expected export."""

    def __init__(self, columns: Iterable[str]) -> None:
        self.columns = sorted(columns)
        super().__init__(f"the export lacks the columns {', '.join(self.columns)}")


@dataclass(frozen=True)
class Export:
    """An export's parsed `records`, each with its `LINE_COUNT`, and any malformed lines.

    `broken` holds the `file_name`, `line_no` and `line_text` of lines that belong to no record,
    or is None if there are no such lines.
    """

    records: DataFrame
    broken: DataFrame | None = None
    broken_lines: int = 0
    data_lines: int = 0

    @property
    def rows(self) -> DataFrame:
        """The records as string columns, without `LINE_COUNT`."""
        return self.records.drop(LINE_COUNT)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None, **options
) -> DataFrame:
    """Read a CSV with a header for exploration, inferring types unless `schema` is given.

    Schema inference requires an extra scan and its result depends on the data, so the refresh
    jobs use `read_export` instead.
    """
    read_options = {"header": True, "inferSchema": schema is None, **options}
    return spark.read.options(**read_options).csv(path, schema=schema)


def read_export(
    spark: SparkSession,
    locations: str | Sequence[str],
    columns: Sequence[str],
    required: Iterable[str] = (),
    sep: str = ",",
    **options,
) -> Export:
    """Read CSV files or directories as strings, matching `columns` by name to each file's header.

    Declared columns come first and are null if missing from a header; extra columns follow. Raises
    `MissingColumnsError` if a header lacks a `required` column. Even a single file is read in
    parallel, and every non-blank line is either part of a record or reported as malformed.

    Passing `options`, e.g. for another dialect or encoding, selects Spark's built-in CSV reader.
    It uses one task per file unless `multiLine` is false, does not count lines, and fails on a
    malformed record.
    """
    paths = _to_path_list(locations)
    if options or len(sep) != 1:
        read_options = {**EXPORT_READ_OPTIONS, "sep": sep, **options}
        record_sets, dfs = [], [
            spark.read.options(**read_options).csv(path) for path in paths
        ]
        dfs = [df.withColumn(LINE_COUNT, lit(None).cast("bigint")) for df in dfs]
        parts = [(df, [(name, col(quoted(name))) for name in df.columns]) for df in dfs]
    else:
        record_sets = find_records(spark, paths, sep)
        parts = [_parse_fields(records, sep) for records in record_sets]

    headers = [{name.lower() for name, _ in fields} for _, fields in parts]
    if missing := {
        name for name in required for header in headers if name.lower() not in header
    }:
        raise MissingColumnsError(missing)
    malformed_dfs = [
        records.broken for records in record_sets if records.broken is not None
    ]
    return Export(
        _union_by_name(
            [df.select(*_bind_columns(fields, columns)) for df, fields in parts]
        ),
        _union_by_name(malformed_dfs) if malformed_dfs else None,
        sum(records.broken_lines for records in record_sets),
        sum(records.data_lines for records in record_sets),
    )


def export_fingerprint(
    spark: SparkSession, locations: str | Sequence[str]
) -> str | None:
    """Hash an export's file paths, sizes and modification times; None if a path is missing."""
    try:
        files = spark.read.format("binaryFile").load(_to_path_list(locations))
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    digest = F.hex(bit_xor(xxhash64("path", "length", "modificationTime")))
    return files.agg(digest).first()[0] or "0"


def write_export(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write `df` to a new directory of CSV files that round-trip through `read_export`."""
    df.write.options(**_QUOTE_OPTIONS, **_NO_TRIM_OPTIONS).csv(
        path, header=True, sep=sep
    )


def _to_path_list(locations: str | Sequence[str]) -> list[str]:
    return [locations] if isinstance(locations, str) else list(locations)


def _parse_fields(
    records: Records, sep: str
) -> tuple[DataFrame, list[tuple[str, Column]]]:
    """Return the parsed records and a (name, column) pair for each field."""
    schema = ", ".join(f"_c{index} string" for index in range(len(records.header)))
    options = {**_FIELD_OPTIONS, "sep": sep, "lineSep": "\n"}
    parsed_df = records.texts.withColumn("fields", from_csv("text", schema, options))
    named_columns = [
        (name or f"_c{index}", col(f"fields._c{index}"))
        for index, name in enumerate(records.header)
    ]
    return parsed_df, [*named_columns, (LINE_COUNT, col("line_count"))]


def _bind_columns(
    fields: Sequence[tuple[str, Column]], columns: Sequence[str]
) -> list[Column]:
    fields_by_name = {}
    for name, field in fields:
        fields_by_name.setdefault(name.lower(), field.alias(name))
    null_string = lit(None).cast("string")
    declared = [
        fields_by_name.pop(name.lower(), null_string).alias(name) for name in columns
    ]
    return [*declared, *fields_by_name.values()]


def _union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )

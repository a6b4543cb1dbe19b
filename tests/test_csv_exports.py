"""Tests for reading CSV exports. The edge-case and malformed files are synthetic."""

import csv
import random
import re
from itertools import product
from pathlib import Path

import pytest

from tests.support.compare import assert_same_rows
from tests.support.frames import frame, physical_plan
from trackmill.session import settings
from trackmill.sources import parquet
from trackmill.sources.csv_exports import (
    MissingColumnsError,
    read_csv,
    read_export,
    write_export,
)

SMALL_SPLITS = {"spark.sql.files.maxPartitionBytes": "1024"}


def write(path: Path, content: str) -> str:
    path.write_bytes(content.encode())
    return str(path)


def parse_sequentially(lines):
    """Parse a two-column CSV sequentially and return its records and malformed lines."""
    field_pattern = r'(?:"(?:[^"]|"")*"|[^",]*)'
    records, malformed_lines, start = [], [], 1
    while start < len(lines):
        end = start + 1
        while end < len(lines) and "".join(lines[start:end]).count('"') % 2:
            end += 1
        text = "\n".join(lines[start:end])
        if re.fullmatch(f"{field_pattern},{field_pattern}", text):
            records.append((*next(csv.reader([text])), end - start))
            start = end
        else:
            malformed_lines += [(start + 1, lines[start])] * bool(lines[start])
            start += 1
    return records, malformed_lines


def test_read_csv_infers_types_unless_given_a_schema(spark, tmp_path):
    path = write(tmp_path / "a.csv", "n,x,s\n1,0.5,a\n")
    assert read_csv(spark, path).dtypes == [
        ("n", "int"),
        ("x", "double"),
        ("s", "string"),
    ]
    assert read_csv(spark, path, "n string, x string, s string").first() == (
        "1",
        "0.5",
        "a",
    )


def test_export_round_trip_preserves_values(spark, tmp_path):
    texts = [
        None,
        "",
        " a ",
        "a\r\nb",
        "\n",
        '"',
        '",',
        "a\\",
        '\\"',
        "#",
        "\0",
        "\N{BOM}",
        "null",
    ]
    rows = [
        *product([*texts, "\r"], repeat=2),
        ("id", "name"),
        ("x", "looks\nlike,a record\n."),
    ]
    write_export(frame(spark, "id string, name string", rows), str(tmp_path / "export"))
    export = read_export(spark, str(tmp_path / "export"), ["id", "name"])
    assert export.broken is None
    assert_same_rows(export.rows.collect(), rows)


def test_columns_are_mapped_by_per_file_header(spark, tmp_path):
    folder = tmp_path / "export"
    folder.mkdir()
    write(folder / "a 1.csv", '\N{BOM}name,disc.no,id\r\n"say ""hi"", ok",2,t1\r\n')
    write(folder / "b.csv", "id,Tempo\nt2,99\n")
    write(folder / "c.csv", "Tempo,id\n80,t3\n")
    df = read_export(spark, str(folder), ["id", "name", "tempo"], required=["id"]).rows
    assert df.columns == ["id", "name", "tempo", "disc.no"]
    stored_df = parquet.overwrite_parquet(df, str(tmp_path / "out"))
    expected = [("t1", 'say "hi", ok', None, "2"), ("t2", None, "99", None)]
    assert_same_rows(stored_df.collect(), [*expected, ("t3", None, "80", None)])
    with pytest.raises(MissingColumnsError, match="name, tempo"):
        read_export(
            spark, str(folder), ["id", "name", "tempo"], required=["tempo", "name"]
        )


def test_single_file_is_read_in_parallel_and_rejects_only_malformed_lines(
    spark, tmp_path
):
    lines = ["id,name", *(f"t{i},title {i}" for i in range(1000))]
    lines[11], lines[900] = 't10,"unclosed', 't899,a 12"'
    with settings(spark, SMALL_SPLITS):
        export = read_export(
            spark, write(tmp_path / "a.csv", "\n".join(lines)), ["id", "name"]
        )
        assert export.rows.rdd.getNumPartitions() > 10
        assert "Exchange" not in physical_plan(export.rows)
        assert (export.rows.count(), export.broken_lines) == (998, 2)
        malformed_lines = export.broken.drop("file_name").collect()
    assert_same_rows(malformed_lines, [(12, lines[11]), (901, lines[900])])


def test_custom_dialect_fails_fast_on_malformed_record(spark, tmp_path):
    valid = write(tmp_path / "a.csv", 'id,name\n1,"a \\"b\\""\n')
    assert read_export(spark, valid, ["id", "name"], escape="\\").rows.collect() == [
        ("1", 'a "b"')
    ]
    malformed = write(tmp_path / "b.csv", 'id,name\n"1,a\n2,b\n')
    with pytest.raises(Exception, match="FAILFAST"):
        read_export(spark, malformed, ["id", "name"], escape="\\").rows.collect()

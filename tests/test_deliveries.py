"""Tests for ingesting CSV deliveries. The malformed lines are synthetic."""

import pytest

from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.frames import frame, physical_plan
from trackmill.deliveries import records
from trackmill.deliveries.audit import audit_deliveries, infer_delivery_types
from trackmill.deliveries.load import QUARANTINED_LINES_TABLE, refresh_from_deliveries
from trackmill.deliveries.multiline import scan_multiline_deliveries
from trackmill.deliveries.records import scan_deliveries
from trackmill.plans.gold import GOLD_TABLES
from trackmill.schema import ARTIST_COLUMNS
from trackmill.session import settings
from trackmill.sql_definitions import SqlDefinitions


def make_delivery_lines(spark, **files):
    rows = [
        (name, n, text) for name in files for n, text in enumerate(files[name], start=1)
    ]
    return frame(spark, "file_name string, line_no bigint, line_text string", rows)


def test_each_file_is_parsed_with_its_own_header(spark):
    lines = make_delivery_lines(
        spark,
        a=["\ufeffid,name", '1,"say ""hi"", ok"', "", "id,name", "2", '3,""'],
        b=["Name,id,id", "x,4,5"],
        c=["id"],
    )
    assert_same_rows(
        scan_deliveries(lines, ["id", "name"]).collect(),
        [("a", 2, "1", 'say "hi", ok'), ("a", 6, "3", None), ("b", 2, "4", None)],
    )
    assert_same_rows(
        audit_deliveries(lines, ["id", "name"]).collect(),
        [
            ("a", 5, 2, 1, 1, 1, "", ""),
            ("b", 1, 1, 0, 0, 0, "name", "Name"),
            ("c", 0, 0, 0, 0, 0, "name", ""),
        ],
    )


def test_inferred_types_fit_every_value(spark):
    lines = make_delivery_lines(
        spark,
        a=[
            "int,bigint,double,boolean,date,string,string",
            "1987,1,1,TRUE,2000-02-29,1987,",
            " 2,2147483648,NaN,false,,1987-06-05,",
        ],
    )
    inferred = infer_delivery_types(lines).collect()
    assert len(inferred) == 7
    assert [row.inferred_type for row in inferred] == [
        row.column_name for row in inferred
    ]


def test_quoted_records_span_lines_but_not_files(spark):
    lines = make_delivery_lines(
        spark,
        a=["id,name", '1,"two', "", "id,name", 'lines"', "", '2,"never', "3,closed"],
        b=["name,id", '"x', 'y","4', '"', 'bad"quote,5', 'bad"quote,6', "z,7"],
    )
    assert_same_rows(
        scan_multiline_deliveries(lines, ["id", "name"], lines_per_block=2).collect(),
        [
            ("a", 2, 4, True, "1", "two\n\nid,name\nlines"),
            ("a", 7, 2, False, None, None),
            ("b", 2, 3, True, "4\n", "x\ny"),
            ("b", 5, 2, False, None, None),
            ("b", 7, 1, True, "7", "z"),
        ],
    )


@pytest.mark.parametrize("lines_per_block", [1, 7])
def test_multiline_parsing_is_independent_of_block_size(hostile, lines_per_block):
    lines = hostile.table("artist_csv_lines")
    parsed_df = scan_multiline_deliveries(lines, ARTIST_COLUMNS, lines_per_block)
    assert_matches_sql(
        parsed_df, SqlDefinitions().statement("csv_scan_multiline"), hostile.folder
    )


def test_refresh_quarantines_malformed_lines(spark, lake):
    lines = make_delivery_lines(
        spark,
        a=["release_date,popularity", "1999,50", "1999", "1999,1,2", '19"99,3', ""],
        b=['"release_date', "1999"],
    )
    gold = refresh_from_deliveries(lines, lake)
    assert list(gold) == list(GOLD_TABLES)
    assert gold["decade_summary"].collect() == [(1990, 1, 50.0)]
    assert_same_rows(
        spark.read.parquet(lake.quarantine(QUARANTINED_LINES_TABLE)).collect(),
        [
            ("a", 3, "1999", "too_few_fields"),
            ("a", 4, "1999,1,2", "too_many_fields"),
            ("a", 5, '19"99,3', "bad_quoting"),
            ("b", 2, "1999", "bad_header"),
        ],
    )


def test_header_parsing_does_not_sort_non_header_text(sample, monkeypatch):
    plans, original_measure = [], records.measure

    def spy_measure(df, **metrics):
        plans.append(physical_plan(df))
        return original_measure(df, **metrics)

    monkeypatch.setattr(records, "measure", spy_measure)
    records.parse_file_headers(sample.table("track_csv_lines"))
    line_number_plan, header_text_plan = plans
    assert "line_text" not in line_number_plan
    assert "<= 1)" in header_text_plan and "Sort" not in header_text_plan

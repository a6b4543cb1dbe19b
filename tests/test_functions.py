"""Edge-case tests for column expressions. The malformed inputs are synthetic."""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from tests.support.frames import evaluate
from trackmill.functions import bands, dates, numbers, text
from trackmill.session import settings


def assert_maps(spark, build_expr, input_type, expected):
    results = evaluate(spark, build_expr(col("x")), input_type, expected)
    assert dict(zip(expected, results)) == expected


@pytest.mark.parametrize(
    ("kind", "readable", "unreadable"),
    [
        (
            "int",
            {"12": 12, "+7": 7, " -3\t": -3, "007": 7, "-2147483648": -(2**31)},
            ["12.0", "1e2", "2147483648", "", "1 2", "９", "\x011", "true", None],
        ),
        ("bigint", {"2147483648": 2**31}, ["9223372036854775808", "1.0"]),
        (
            "count",
            {"91.0": 91, "91": 91, " -5.000 ": -5},
            ["12.5", "91.", "1,200", ".0", "1e3"],
        ),
        (
            "double",
            {
                "0.5": 0.5,
                ".5": 0.5,
                "5.": 5.0,
                "6.16E-05": 6.16e-5,
                " -INF\n": -math.inf,
            },
            ["1.5f", "1d", "0x1p3", "-nan", "0,5", ".", "e5", "infinit", ""],
        ),
    ],
)
def test_parse_number(spark, kind, readable, unreadable):
    expected = readable | dict.fromkeys(unreadable)
    assert_maps(spark, lambda x: numbers.parse_number(x, kind), "string", expected)


def test_nan_is_parsed_but_not_finite(spark):
    value = numbers.parse_number(col("x"), "double")
    assert math.isnan(evaluate(spark, value, "string", ["nAn"])[0])
    finite = evaluate(
        spark,
        numbers.finite_or_null(value),
        "string",
        ["NaN", "-Infinity", "1e999", "2"],
    )
    assert finite == [None, None, None, 2.0]


def test_parse_number_rejects_unknown_kind(spark):
    with pytest.raises(ValueError, match="unknown number kind"):
        numbers.parse_number(col("x"), "float")


def test_round_half_up_rounds_decimal_ties_away_from_zero(spark):
    expected = {1.005: 1.01, 0.285: 0.29, -0.125: -0.13, 2.004: 2.0, None: None}
    assert_maps(spark, lambda x: numbers.round_half_up(x, 2), "double", expected)


def test_percentage(spark):
    expected = {3: 33.33, 8: 12.5, 0: None, None: None}
    assert_maps(spark, lambda x: numbers.percentage(lit(1), x), "bigint", expected)


def test_duration_minutes(spark):
    assert_maps(
        spark, numbers.duration_minutes, "int", {90_000: 1.5, 1: 1 / 60_000, None: None}
    )


def test_is_date_shaped_checks_format_only(spark):
    well_formed = ["1987", "1987-06", "1987-06-05", "2021-02-30", "0000"]
    malformed = [
        "87",
        "1987-6-5",
        "1987\n",
        " 1987",
        "１９８７",
        "1987-06-05-01",
        "0.512",
        "",
    ]
    expected = dict.fromkeys(well_formed, True) | dict.fromkeys(malformed, False)
    assert_maps(spark, dates.is_date_shaped, "string", expected)


def test_partial_dates_are_completed_if_valid(spark):
    expected = {
        "1987": date(1987, 1, 1),
        "1987-06": date(1987, 6, 1),
        "2000-02-29": date(2000, 2, 29),
        "1582-10-10": date(1582, 10, 10),
        "0001": date(1, 1, 1),
    } | dict.fromkeys(["0000", "1987-13", "1987-00", "1900-02-29", "1987-6-5", None])
    assert_maps(spark, dates.complete_partial_date, "string", expected)


def test_decade(spark):
    assert_maps(
        spark, dates.decade, "int", {1919: 1910, 1920: 1920, 2029: 2020, None: None}
    )
    assert_maps(spark, lambda x: dates.decade(x, width=25), "int", {1999: 1975})


def test_timestamp_ntz_ignores_daylight_saving(spark):
    before = datetime(2026, 3, 8, 1)
    after = datetime(2026, 3, 8, 4, 0, 0, 500_000)
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        elapsed = dates.seconds_between(dates.timestamp_ntz_literal(before), col("x"))
        hour_bucket = dates.time_bucket(col("x"), timedelta(hours=1))
        assert evaluate(spark, elapsed, "timestamp_ntz", [after]) == [
            Decimal("10800.5")
        ]
        first_bucket, last_bucket = evaluate(
            spark, hour_bucket, "timestamp_ntz", [before, after]
        )
    assert last_bucket - first_bucket == 3


def test_weeks_start_on_monday(spark):
    expected = {
        datetime(2026, 1, 5): date(2026, 1, 5),
        datetime(2026, 1, 11, 23, 59): date(2026, 1, 5),
        datetime(2026, 1, 1): date(2025, 12, 29),
    }
    assert_maps(spark, dates.week_start, "timestamp_ntz", expected)


def test_popularity_bands_include_their_upper_bound(spark):
    scores_by_label = {
        "Low": [None, -1, 20],
        "Medium": [21, 40],
        "High": [41, 60],
        "Very High": [61, 80],
        "Hits": [81, 90],
        "Top Hits": [91, 150],
    }
    expected = {
        score: label for label, scores in scores_by_label.items() for score in scores
    }
    assert_maps(spark, bands.popularity_bucket, "int", expected)


def test_instrumentalness_bands_put_null_lowest_and_nan_highest(spark):
    values_by_label = {
        "Mostly Vocal": [None, 0.2],
        "Slightly Instrum.": [0.21, 0.4],
        "Balanced": [0.41, 0.6],
        "Mostly Instrum.": [0.61, 0.8],
        "Instrumental": [0.81, math.nan],
    }
    expected = {
        value: label for label, values in values_by_label.items() for value in values
    }
    assert_maps(spark, bands.instrumentalness_bucket, "double", expected)


def test_bands_require_ascending_thresholds():
    with pytest.raises(ValueError, match="ascending"):
        bands.Bands("low", ((2, "high"), (1, "middle")))


def test_unknown_labels_use_fallback_rank(spark):
    expected = {"Top Hits": 1, "Medium": 5, "Low": 6, "other": 6, None: 6}
    assert_maps(
        spark, lambda x: bands.label_rank(x, bands.POPULARITY_ORDER), "string", expected
    )
    assert_maps(
        spark, lambda x: bands.label_rank(x, ["a", "b"], 1), "string", {"b": 2, "c": 1}
    )


def test_list_entries(spark):
    expected = {
        "['b', 'a', 'b']": ["b", "a"],
        "['', ' a', 'cut": [" a"],
        "['x, y']": ["x, y"],
        "[]": [],
        None: [],
    }
    assert_maps(spark, text.list_entries, "string", expected)
    assert_maps(spark, text.first_entry, "string", {"['', 'a']": "a", "[]": None})
    assert_maps(spark, text.genre_entries, "string", {"['Rock', 'rock']": ["rock"]})


def test_plain_title(spark):
    expected = {
        " Café  Noir (Live) - 2011": "café noir",
        "A-ha - Mono (x)": "a-ha",
        " (intro)": "",
        "Tab\t": "tab\t",
    }
    assert_maps(spark, text.plain_title, "string", expected)

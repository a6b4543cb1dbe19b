"""Expressions for full or partial release dates and the change feeds' timezone-naive timestamps."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    date_sub,
    floor,
    left,
    lit,
    lpad,
    pmod,
    replace,
    rpad,
    weekday,
    when,
)

# YYYY, YYYY-MM or YYYY-MM-DD.
DATE_PATTERN = r"\A[0-9]{4}(?:-[0-9]{2}){0,2}\z"


def is_date_shaped(text: Column) -> Column:
    """Check whether `text` has a full or partial date format, even if invalid (`2021-02-30`)."""
    return text.rlike(DATE_PATTERN)


def date_precision(text: Column) -> Column:
    """Return the precision of a string matching `DATE_PATTERN`: `year`, `month` or `day`."""
    length = F.length(text)
    return (
        when(length == 4, "year").when(length == 7, "month").when(length == 10, "day")
    )


def complete_partial_date(text: Column) -> Column:
    """Parse `text` as the first day of its period; null if invalid or outside years 1 to 9999."""
    return when(is_date_shaped(text) & (text >= "0001"), text.try_cast("date"))


def encode_date(text: Column) -> Column:
    """Encode a `DATE_PATTERN` string as an order-preserving integer: its digits, then length."""
    return rpad(replace(text, lit("-")), 8, "0").cast("bigint") * 100 + F.length(text)


def decode_date(encoded: Column) -> Column:
    """Decode an `encode_date` value back to the original date string."""
    digits = lpad(encoded.cast("string"), 10, "0")
    full_date = concat_ws(
        "-", digits.substr(1, 4), digits.substr(5, 2), digits.substr(7, 2)
    )
    return left(full_date, (encoded % 100).cast("int"))


def release_year(text: Column) -> Column:
    """Extract the year from a full or partial date; null if the date is invalid."""
    return F.year(complete_partial_date(text))


def decade(year: Column, width: int = 10) -> Column:
    """Round `year` down to the start of its `width`-year period."""
    return (year - pmod(year, lit(width))).cast("bigint")


def week_start(timestamp: Column) -> Column:
    """Return the Monday on or before `timestamp`."""
    day = timestamp.cast("date")
    return date_sub(day, weekday(day))


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a `timestamp_ntz` literal comparable with feed timestamps in any session time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds between `timestamp_ntz` values, regardless of session time zone."""
    return (end - start).cast("decimal(20,6)")


def time_bucket(timestamp: Column, width: timedelta) -> Column:
    """Return the index, from the epoch, of the `width`-long bucket containing a `timestamp_ntz`."""
    epoch_seconds = seconds_between(
        timestamp_ntz_literal(datetime(1970, 1, 1)), timestamp
    )
    return floor(epoch_seconds / int(width.total_seconds())).cast("bigint")

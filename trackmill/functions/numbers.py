"""Numeric parsing for exported text, and arithmetic helpers shared by the summaries."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    raise_error,
    substring_index,
    try_divide,
    when,
)

MILLISECONDS_PER_MINUTE = 60000

_INTEGER = r"[+-]?[0-9]++"
_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

# Accepted pattern and target Spark type for each kind of number. A plain cast is too permissive:
# it accepts `1.5f` and `0x1p3` as doubles. A count is an integer that may have been formatted as
# a float, such as `91.0`.
NUMBER_KINDS = {
    "int": (_INTEGER, "int"),
    "bigint": (_INTEGER, "bigint"),
    "count": (rf"{_INTEGER}(?:\.0++)?", "bigint"),
    "double": (rf"{_DECIMAL}|(?i:nan|[+-]?inf(?:inity)?)", "double"),
}


def parse_number(text: Column, kind: str) -> Column:
    """Parse `text` as one of `NUMBER_KINDS`; null if it is malformed or out of range."""
    if kind not in NUMBER_KINDS:
        raise ValueError(
            f"unknown number kind {kind!r}; expected one of {sorted(NUMBER_KINDS)}"
        )
    pattern, spark_type = NUMBER_KINDS[kind]
    digits = substring_index(text, ".", 1) if kind == "count" else text
    return when(text.rlike(rf"\A\s*+(?:{pattern})\s*+\z"), digits.try_cast(spark_type))


def fail_if_unparsed(value: Column, text: Column, message: str) -> Column:
    """Return the parsed `value`, failing the job if it is null but its source `text` is not."""
    error = raise_error(concat(lit(f"{message}: '"), text, lit("'")))
    return coalesce(value, when(text.isNotNull(), error))


def is_digits(text: Column) -> Column:
    """Check whether `text` is non-empty and contains only ASCII digits."""
    return text.rlike(r"\A[0-9]+\z")


def is_finite(value: Column) -> Column:
    """Check whether a double is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def round_half_up(value: Column, scale: int) -> Column:
    """Round to `scale` decimal places with ties away from zero, e.g. 1.005 to 1.01."""
    return F.round(value, scale)


def percentage(part: Column, total: Column, scale: int = 2) -> Column:
    """Return `part` as a rounded percentage of `total`; null if the total is zero."""
    return round_half_up(try_divide(part, total) * 100, scale)


def duration_minutes(milliseconds: Column) -> Column:
    """Convert milliseconds to minutes without rounding."""
    return milliseconds / MILLISECONDS_PER_MINUTE

"""Range checks for typed track columns. The silver and gold layers do not enforce them."""

from pyspark.sql import Column
from pyspark.sql.functions import col

from trackmill.functions.numbers import is_finite
from trackmill.schema import UNIT_FEATURES

# Both bounds are inclusive.
VALID_RANGES = {
    "popularity": (0, 100),
    "key": (0, 11),
    **dict.fromkeys(("explicit", "mode", *UNIT_FEATURES), (0, 1)),
}
POSITIVE_COLUMNS = ("duration_ms", "tempo", "time_signature")


def in_valid_range(column: str) -> Column:
    """Check whether `column` is in its valid range. Columns without a rule need only be finite."""
    value = col(column)
    if column in VALID_RANGES:
        return value.between(*VALID_RANGES[column])
    is_finite_value = is_finite(value.cast("double"))
    return (
        is_finite_value & (value > 0) if column in POSITIVE_COLUMNS else is_finite_value
    )

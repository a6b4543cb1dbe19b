"""Bucket numeric values into labelled bands. One definition provides both labels and ranks."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import array_position, coalesce, lit, when


@dataclass(frozen=True)
class Bands:
    """Labelled numeric ranges with inclusive upper bounds.

    `above` pairs each threshold, in ascending order, with the label for values that exceed it.
    All other values, including null, are labelled `lowest`. NaN exceeds every threshold.
    """

    lowest: str
    above: tuple[tuple[float, str], ...]

    def __post_init__(self) -> None:
        thresholds = [threshold for threshold, _ in self.above]
        if not thresholds or thresholds != sorted(set(thresholds)):
            raise ValueError(
                f"thresholds must be given in ascending order, got {thresholds}"
            )

    @property
    def labels(self) -> tuple[str, ...]:
        """The labels from the lowest band to the highest."""
        return (self.lowest, *(label for _, label in self.above))

    def label(self, value: Column) -> Column:
        """Return the label of the band containing `value`."""
        cases = [
            when(value > threshold, label) for threshold, label in reversed(self.above)
        ]
        return coalesce(*cases, lit(self.lowest))


# A track counts as a hit above this popularity.
HIT_POPULARITY = 80

# Thresholds and labels used in the gold tables.
POPULARITY_BANDS = Bands(
    "Low",
    ((20, "Medium"), (40, "High"), (60, "Very High"), (80, "Hits"), (90, "Top Hits")),
)
INSTRUMENTALNESS_BANDS = Bands(
    "Mostly Vocal",
    (
        (0.2, "Slightly Instrum."),
        (0.4, "Balanced"),
        (0.6, "Mostly Instrum."),
        (0.8, "Instrumental"),
    ),
)

# Report sort orders: most popular first and most vocal first, respectively.
POPULARITY_ORDER = POPULARITY_BANDS.labels[::-1]
INSTRUMENTALNESS_ORDER = INSTRUMENTALNESS_BANDS.labels


def popularity_bucket(popularity: Column) -> Column:
    """Return the popularity band, from `Low` to `Top Hits`."""
    return POPULARITY_BANDS.label(popularity)


def instrumentalness_bucket(instrumentalness: Column) -> Column:
    """Return the instrumentalness band, from `Mostly Vocal` to `Instrumental`."""
    return INSTRUMENTALNESS_BANDS.label(instrumentalness)


def label_rank(
    label: Column, labels: Sequence[str], fallback: int | None = None
) -> Column:
    """Return the 1-based position of `label` in `labels`, else `fallback` (default: last rank)."""
    position = array_position(lit(list(labels)), label).cast("int")
    return when(position > 0, position).otherwise(
        len(labels) if fallback is None else fallback
    )

"""Hot key detection for skewed data."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, xxhash64

from trackmill.session import min_hot_key_rows, shuffle_partitions

# Maximum number of hot keys. Any key beyond this limit has less than 0.1% of the rows.
MAX_HOT_KEYS = 1000

# Expected number of sampled rows for the smallest hot key; determines the sampling fraction.
_SAMPLED_ROWS_PER_HOT_KEY = 50


@dataclass(frozen=True)
class HotKeys:
    """Keys whose row count exceeds half the average shuffle partition size.

    They are estimated from a sample and identified by hash. Operators use them only to partition
    their work, so a misclassified key never changes a result.
    """

    keys: tuple[str, ...]
    hashes: tuple[int, ...]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> Self:
        """Find the hot keys of `df` in one pass over its key columns."""
        min_rows = min_hot_key_rows(df.sparkSession)
        fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_rows)
        sample = df.select(xxhash64(*keys).alias("hash")).sample(fraction, seed=0)
        # The rollup adds a grand total row with a null hash, which gives the sample size.
        frequent_keys = (
            sample.rollup("hash").count().filter(col("count") >= min_rows * fraction)
        )
        counts = dict(frequent_keys.orderBy(desc("count")).take(MAX_HOT_KEYS + 1))
        avg_partition_rows = counts.pop(None, 0) / shuffle_partitions(df.sparkSession)
        return cls(
            tuple(keys),
            tuple(key for key in counts if counts[key] > avg_partition_rows / 2),
        )

    def __bool__(self) -> bool:
        return bool(self.hashes)

    @property
    def key_hash(self) -> Column:
        """The hash of a row's key columns."""
        return xxhash64(*self.keys)

    @property
    def is_hot(self) -> Column:
        """Whether a row has a hot key."""
        return self.key_hash.isin(list(self.hashes))

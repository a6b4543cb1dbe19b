"""Skew-aware joins between a fact table and a lookup table.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. That
is not the case for a table just aggregated by its join key, so skew is handled explicitly here.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)

from trackmill.operators.skew import HotKeys
from trackmill.session import broadcast_limit, shuffle_partitions
from trackmill.sources.scratch import MaterializedFrame, checkpoint, measure, spool

SALT = "_salt"

# The Bloom filter is stored as a table of 64-bit words. Each key sets a few bits in one word.
_BITS_PER_KEY = 3
_KEYS_PER_WORD = 4
_WORD_ROW_BYTES = 24


class JoinSalter:
    """Salts both sides of a join to spread the hot keys of `facts` across all partitions.

    The salt is used directly as the target partition ID. Hash partitioning on the salt could
    send several salt values to the same partition.
    """

    def __init__(self, facts: DataFrame, keys: Sequence[str]) -> None:
        self.join_keys = [*keys, SALT]
        self._hot = HotKeys.of(facts, keys)
        self._tasks = shuffle_partitions(facts.sparkSession)

    def spread(self, facts: DataFrame, by: Column) -> DataFrame:
        """Salt and repartition `facts`: hot keys by the integer `by`, other keys by their hash."""
        salt = self._task(when(self._hot.is_hot, by).otherwise(self._hot.key_hash))
        return facts.withColumn(SALT, salt).repartitionById(self._tasks, SALT)

    def replicate(self, table: DataFrame) -> DataFrame:
        """Repartition the lookup table by key, replicating hot-key rows to every partition."""
        all_partitions = sequence(lit(0), lit(self._tasks - 1))
        hash_partition = array(self._task(self._hot.key_hash))
        salts = when(self._hot.is_hot, all_partitions).otherwise(hash_partition)
        replicated = table.withColumn(SALT, explode(salts))
        return replicated.repartitionById(self._tasks, SALT).hint("merge")

    def _task(self, value: Column) -> Column:
        return pmod(value, lit(self._tasks)).cast("int")


def lookup_join(
    facts: DataFrame,
    table: DataFrame | MaterializedFrame,
    keys: Sequence[str],
    how: str = "left",
    costly_facts: bool = False,
) -> DataFrame:
    """Join `facts` to a lookup `table` that has one row per key.

    The table is materialized once and broadcast if it fits within the session's broadcast limit,
    which avoids shuffling the facts. Otherwise both sides are shuffled, with the hot keys salted.
    `how` must be `left`, `inner`, `left_semi` or `left_anti`.

    Hot key detection needs an extra scan of the key columns of `facts`. If that would recompute
    a shuffle, set `costly_facts` to checkpoint the facts first.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    lookup = table if isinstance(table, MaterializedFrame) else measure(table)
    if any(
        facts.schema[key].dataType != lookup.frame.schema[key].dataType for key in keys
    ):
        raise TypeError(f"the keys {list(keys)} must have the same types on both sides")
    if lookup.fits_broadcast:
        return facts.join(broadcast(lookup.frame), list(keys), how)

    facts = checkpoint(facts) if costly_facts else facts
    salter = JoinSalter(facts, keys)
    # Salting by partition ID spreads even identical rows and is deterministic across task retries.
    salted = salter.spread(facts, by=spark_partition_id())
    return salted.join(salter.replicate(lookup.frame), salter.join_keys, how).drop(SALT)


def filter_by_keys(
    facts: DataFrame,
    table: DataFrame | MaterializedFrame,
    keys: Sequence[str],
    how: str,
) -> DataFrame:
    """Run a `left_semi` or `left_anti` `lookup_join` on wide, materialized facts with few matches.

    If the table is too large to broadcast, a Bloom filter of its keys is broadcast instead. Only
    rows that pass the filter are shuffled for the exact join. An anti join scans the facts a
    second time to get the remaining rows.
    """
    if how not in ("left_semi", "left_anti"):
        raise ValueError(f"a filter cannot be a {how} join")
    lookup = table if isinstance(table, MaterializedFrame) else measure(table)
    max_words = broadcast_limit(facts.sparkSession) // _WORD_ROW_BYTES
    if lookup.fits_broadcast or max_words < 1:
        return lookup_join(facts, lookup, keys, how)

    key_hash = xxhash64(*keys)
    num_words = min(lookup.rows // _KEYS_PER_WORD + 1, max_words)
    word_index = pmod(shiftright(key_hash, 6 * _BITS_PER_KEY), lit(num_words))
    offsets = (
        shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("bigint"), offset) for offset in offsets
    )
    mask = reduce(lambda left, right: left.bitwiseOR(right), bits)
    bloom = spool(
        lookup.frame.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )

    probed = facts.join(broadcast(bloom), word_index == col("_word"), "left")
    might_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    joined = lookup_join(
        probed.filter(might_match).drop(*bloom.columns), lookup, keys, how
    )
    if how == "left_semi":
        return joined
    return joined.unionByName(probed.filter(~might_match).drop(*bloom.columns))

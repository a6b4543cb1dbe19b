"""Fuzzy matching of artist names within an edit distance of 1."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    overlay,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from trackmill.functions.text import normalise_name
from trackmill.operators.aggregates import group_count
from trackmill.operators.joins import lookup_join
from trackmill.session import shuffle_partitions
from trackmill.sources.scratch import checkpoint

# Shorter names produce too many false positives at edit distance 1.
MIN_NAME_LENGTH = 5
TILE_PROFILES = 256


def find_one_edit_pairs(names: DataFrame) -> DataFrame:
    """Find all pairs `key_a` < `key_b` of distinct `key` values with an edit distance of exactly 1.

    Two such strings become equal after deleting the same position from both, or one character from
    the longer. A self-join on these deletion variants finds all pairs, and the alphabet size bounds
    how many strings can share a variant. Common first or last words therefore cause no skew.
    """
    key, delete_pos = col("key"), col("gap")
    variant = when(delete_pos == 0, key).otherwise(overlay(key, lit(""), delete_pos, 1))
    deletions = names.select(key, explode(sequence(lit(0), length(key))).alias("gap"))
    variants = deletions.withColumn("remainder", xxhash64(variant))

    left = variants.toDF("key_a", "gap_a", "remainder")
    right = variants.toDF("key_b", "gap_b", "remainder").hint("merge")
    is_aligned = (col("gap_a") == col("gap_b")) | (least("gap_a", "gap_b") == 0)
    candidates = left.join(right, "remainder").filter(
        (col("key_a") < col("key_b")) & is_aligned
    )
    verified = candidates.filter(levenshtein("key_a", "key_b", threshold=1) == 1)
    return verified.select("key_a", "key_b").distinct()


def match_artist_names(artists: DataFrame, tile: int = TILE_PROFILES) -> DataFrame:
    """Find all pairs of deduplicated artists whose normalised names are within edit distance 1.

    Each distinct name is matched once, regardless of how many profiles share it. Common names are
    salted into buckets of about `tile` profiles to spread pair generation across tasks. The output
    is still quadratic in the profiles per name; `profiles.resolve_profiles` returns clusters instead.
    """
    keyed = artists.select("id", "name", normalise_name(col("name")).alias("key"))
    profiles = checkpoint(keyed.filter(length("key") >= MIN_NAME_LENGTH))
    name_counts = checkpoint(group_count(profiles, ["key"], "bearers"))
    exact_pairs = (
        name_counts.filter(col("bearers") > 1)
        .select("key", "key")
        .toDF("key_a", "key_b")
    )
    name_pairs = find_one_edit_pairs(name_counts).unionByName(exact_pairs)

    bucket_counts = name_counts.filter(col("bearers") > tile).select(
        "key", ceil(col("bearers") / tile).alias("tiles")
    )
    n_buckets = coalesce("tiles", lit(1))
    buckets = (
        lookup_join(profiles, bucket_counts, ["key"])
        .groupBy("key", pmod(xxhash64("id"), n_buckets).alias("tile"))
        .agg(collect_list(struct("id", "name")))
    )
    for side in "ab":
        name_pairs = (
            name_pairs.join(
                bucket_counts.toDF(f"key_{side}", "tiles"), f"key_{side}", "left"
            )
            .withColumn(f"tile_{side}", explode(sequence(lit(0), n_buckets - 1)))
            .drop("tiles")
        )
    n_partitions = shuffle_partitions(artists.sparkSession)
    for side in "ab":
        join_keys = [f"key_{side}", f"tile_{side}"]
        repartitioned = name_pairs.repartition(n_partitions, *join_keys)
        name_pairs = repartitioned.join(
            buckets.toDF(*join_keys, side).hint("merge"), join_keys
        )

    a = col("a")
    b = col("b")
    is_fuzzy_match = col("key_a") != col("key_b")
    pairs = name_pairs.withColumn("a", explode(a)).withColumn("b", explode(b))
    return pairs.filter(is_fuzzy_match | (a["id"] < b["id"])).select(
        *_order_pair_by_id(a, b), is_fuzzy_match.cast("int").alias("edit_distance")
    )


def _order_pair_by_id(a: Column, b: Column) -> list[Column]:
    first, second = least(a, b), greatest(a, b)
    return [
        first["id"].alias("artist_a"),
        second["id"].alias("artist_b"),
        first["name"].alias("name_a"),
        second["name"].alias("name_b"),
    ]

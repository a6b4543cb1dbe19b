"""Co-occurrence pairs from the elements of an array column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, size, sort_array

from trackmill.session import shuffle_partitions

TILE_MEMBERS = 256


def member_pairs(
    df: DataFrame,
    array_col: str,
    left_col: str,
    right_col: str,
    tile: int = TILE_MEMBERS,
) -> DataFrame:
    """Explode `array_col` into all pairs of distinct elements, with the smaller in `left_col`.

    Use this when the output itself consists of pairs. Pre-aggregate identical arrays into one row
    so that a frequent array is exploded only once. Long arrays are split into tiles distributed
    across all tasks, so no row expands into more than `tile` squared pairs.
    """
    other_cols = [name for name in df.columns if name != array_col]
    members = col(array_col)

    def explode_tile_offsets(start: Column) -> Column:
        return explode(sequence(start, size(members), lit(tile)))

    tiles = (
        df.filter(size(members) > 1)
        .withColumn(array_col, sort_array(members))
        .withColumn("_row", explode_tile_offsets(lit(1)))
        .withColumn("_column", explode_tile_offsets(col("_row")))
        .select(
            F.slice(members, col("_row"), tile).alias(left_col),
            F.slice(members, col("_column"), tile).alias(right_col),
            *other_cols,
        )
        .repartition(shuffle_partitions(df.sparkSession), left_col, right_col)
    )
    pairs = tiles.withColumn(left_col, explode(left_col)).withColumn(
        right_col, explode(right_col)
    )
    return pairs.filter(col(left_col) < col(right_col))

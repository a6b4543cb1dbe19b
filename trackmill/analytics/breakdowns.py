"""Aggregations of the base tracks by period, bucket and musical key."""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    flatten,
    get,
    lit,
    sort_array,
    struct,
    transform,
    try_divide,
)

from trackmill.functions.bands import HIT_POPULARITY, POPULARITY_ORDER
from trackmill.functions.numbers import finite_or_null
from trackmill.operators.aggregates import (
    SUBTOTALS,
    aggregate_columns,
    group_count,
    compute_subtotals,
)
from trackmill.plans.gold import DIMENSIONS, with_buckets
from trackmill.schema import MEASURES
from trackmill.sources.scratch import measure

# Labels for the zero-based `key` and `mode` columns.
PITCH_CLASSES = ("C", "C#", "D", "D#", "E", "F", "F#", "G", "G#", "A", "A#", "B")
MODES = ("minor", "major")

ALL = "ALL"


def yearly_trends(base: DataFrame, window_years: int = 5) -> DataFrame:
    """Compute each measure's yearly mean, previous-year mean and `window_years` moving mean.

    Both window frames span calendar years rather than rows. The moving mean weights each year by
    its number of tracks with a value.
    """
    values = {name: finite_or_null(col(name).cast("double")) for name in MEASURES}
    agg_exprs = {
        name: {"value_count": count(v), "total": F.sum(v)} for name, v in values.items()
    }
    yearly_totals = aggregate_columns(base, ["release_year"], "measure", agg_exprs)

    def mean_over(start_offset: int, end_offset: int) -> Column:
        by_year = Window.partitionBy("measure").orderBy("release_year")
        window = by_year.rangeBetween(start_offset, end_offset)
        return F.sum("total").over(window) / F.sum("value_count").over(window)

    return yearly_totals.filter(col("value_count") > 0).select(
        "release_year",
        "measure",
        "value_count",
        (col("total") / col("value_count")).alias("mean_value"),
        mean_over(-1, -1).alias("previous_mean"),
        mean_over(1 - window_years, 0).alias("moving_mean"),
    )


def catalogue_cube(base: DataFrame) -> DataFrame:
    """Compute a cube over decade and both buckets; `ALL` marks a rolled-up dimension.

    A native cube with a distinct count would shuffle every id eight times. Instead, each id is
    shuffled once to collect its cube cells, and ids with the same cells are counted together.
    """
    cell = struct(*(col(name).cast("string").alias(name) for name in DIMENSIONS))
    tracks = with_buckets(base).withColumn("cell", cell)

    totals = (
        compute_subtotals(tracks, DIMENSIONS, ["explicit", "popularity"])
        .withColumn("group", explode(_cube_groups(cell)))
        .groupBy("group")
        .agg(
            SUBTOTALS.count().alias("total_tracks"),
            SUBTOTALS.sum("explicit").alias("total_explicit"),
            SUBTOTALS.mean("popularity").alias("avg_popularity"),
        )
    )

    grouped_by_id = tracks.filter(col("id").isNotNull()).groupBy("id")
    cells_per_id = grouped_by_id.agg(sort_array(collect_set("cell")).alias("cells"))
    groups = array_distinct(flatten(transform("cells", _cube_groups)))
    distinct_counts = (
        group_count(cells_per_id, ["cells"], "ids")
        .select(explode(groups).alias("group"), "ids")
        .groupBy("group")
        .agg(F.sum("ids").alias("ids"))
    )
    return totals.join(distinct_counts, "group", "left").select(
        "group.*",
        "total_tracks",
        coalesce("ids", lit(0)).alias("distinct_tracks"),
        "total_explicit",
        "avg_popularity",
    )


def _cube_groups(cell: Column) -> Column:
    dimension_labels = [
        (cell[name].alias(name), lit(ALL).alias(name)) for name in DIMENSIONS
    ]
    return array(*(struct(*labels) for labels in product(*dimension_labels)))


def popularity_pivot(base: DataFrame) -> DataFrame:
    """Pivot each decade's track counts by popularity bucket and add its share of all hits."""
    bucket_counts = [
        count_if(col("popularity_bucket") == label).alias(
            label.lower().replace(" ", "_")
        )
        for label in POPULARITY_ORDER
    ]
    hit_tracks = count_if(col("popularity") > HIT_POPULARITY).alias("hit_tracks")
    by_decade = with_buckets(base).groupBy("decade")
    counts = measure(
        by_decade.agg(count("*").alias("total_tracks"), *bucket_counts, hit_tracks),
        all_hits=F.sum("hit_tracks"),
    )
    share = try_divide("hit_tracks", lit(counts.metrics["all_hits"] or 0))
    return counts.frame.withColumn("share_of_hits", share).drop("hit_tracks")


def key_mode_summary(base: DataFrame) -> DataFrame:
    """Compute track count, share and mean popularity by decade and key, such as `F# minor`."""
    pitch = get(lit(list(PITCH_CLASSES)), col("key"))
    mode = get(lit(list(MODES)), col("mode"))
    key_name = coalesce(concat(pitch, lit(" "), mode), lit("unknown"))
    decade_tracks = F.sum(count("*")).over(Window.partitionBy("decade"))
    return base.groupBy("decade", key_name.alias("key_name")).agg(
        count("*").alias("total_tracks"),
        (count("*") / decade_tracks).alias("decade_share"),
        avg("popularity").alias("avg_popularity"),
    )

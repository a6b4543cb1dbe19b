"""Weekly rankings of the tracks with the largest popularity changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, when

from trackmill.changes.feed import CHANGE_ORDER, track_changes
from trackmill.functions.dates import week_start
from trackmill.functions.ranges import in_valid_range
from trackmill.operators.aggregates import greatest_per_key
from trackmill.operators.ordering import top_per_group


def weekly_movers(
    tracks: DataFrame, track_updates: DataFrame, k: int = 10
) -> DataFrame:
    """Return each week's top `k` tracks by popularity gain (`up`) and top `k` by loss (`down`).

    A track's end-of-week score is compared with its previous one. `tracks` must be deduplicated and
    supplies the initial scores. Scores outside 0 to 100 are ignored. A track that is deleted as of
    the end of a week is excluded from that week's ranking, and has no baseline if reinserted later.
    """
    changes = track_changes(track_updates, ["name", "popularity", "release_date"])
    weekly = changes.withColumn("week_start", week_start(col("changed_at")))
    # Scores from the export have a null `week_start`, so they sort first.
    scores = weekly.unionByName(
        tracks.select("id", "popularity"), allowMissingColumns=True
    )
    valid = scores.filter(in_valid_range("popularity") | col("is_deleted"))
    weekly_latest = greatest_per_key(valid, ["id", "week_start"], CHANGE_ORDER)

    previous_score = lag("popularity").over(
        Window.partitionBy("id").orderBy("week_start")
    )
    change = col("change")
    deltas = (
        weekly_latest.withColumn("change", col("popularity") - previous_score)
        .filter(change != 0)
        .withColumn("direction", when(change > 0, "up").otherwise("down"))
    )
    group_keys = ["week_start", "direction"]
    top_movers = top_per_group(
        deltas, group_keys, [F.abs(change).desc(), "id"], k, "mover_rank"
    )
    return top_movers.select(
        *group_keys, "mover_rank", "id", "name", "popularity", "change"
    )

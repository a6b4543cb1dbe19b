"""Track version history (SCD Type 2) and catalogue diffs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, struct, when

from trackmill.changes.feed import (
    CHANGE_ORDER,
    HEADLINE_FIELDS,
    latest_changes,
    track_changes,
)
from trackmill.functions.bands import popularity_bucket
from trackmill.operators.joins import lookup_join
from trackmill.operators.rows import cast_columns
from trackmill.operators.scans import (
    FirstAfter,
    LastBefore,
    SumBefore,
    with_balanced_blocks,
    scan,
)
from trackmill.plans.gold import build_gold_base
from trackmill.plans.unique import unique_tracks
from trackmill.schema import TRACK_COLUMNS, TRACK_FIELDS
from trackmill.sources.scratch import checkpoint


def track_history(track_updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per version of a track's `HEADLINE_FIELDS`.

    An upsert that changes none of these fields creates no version. A delete closes the current
    version, and `valid_to` is null while a version is open.
    """
    changes = cast_columns(
        track_changes(track_updates, HEADLINE_FIELDS), {"explicit": "int"}
    )
    state = struct("is_deleted", *HEADLINE_FIELDS)
    with_blocks = with_balanced_blocks(
        changes.drop("received_at"), ["id"], CHANGE_ORDER
    )
    with_previous = scan(with_blocks, ["id"], CHANGE_ORDER, previous=LastBefore(state))
    state_changes = with_previous.filter(~state.eqNullSafe(col("previous"))).drop(
        "previous"
    )

    is_new_version = ~col("is_deleted")
    numbered = scan(
        state_changes,
        ["id"],
        CHANGE_ORDER,
        earlier_versions=SumBefore(is_new_version.cast("int")),
        valid_to=FirstAfter(col("changed_at")),
    )
    return numbered.filter(is_new_version).select(
        "update_id",
        "id",
        (col("earlier_versions") + 1).cast("int").alias("version_no"),
        *HEADLINE_FIELDS,
        col("changed_at").alias("valid_from"),
        "valid_to",
    )


def compare_catalogues(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the ids `added`, `removed` or `changed` between two deduplicated track tables."""
    before, after = col("before"), col("after")
    joined = old.select("id", struct(*TRACK_FIELDS).alias("before")).join(
        new.select("id", struct(*TRACK_FIELDS).alias("after")), "id", "full"
    )
    change_type = when(before.isNull(), "added").when(after.isNull(), "removed")
    changed_columns = [
        when(~before[name].eqNullSafe(after[name]), name) for name in TRACK_FIELDS
    ]
    return joined.filter(~before.eqNullSafe(after)).select(
        "id",
        change_type.otherwise("changed").alias("change_type"),
        when(change_type.isNull(), concat_ws(",", *changed_columns)).alias(
            "changed_columns"
        ),
        when(before.isNotNull(), popularity_bucket(before["popularity"])).alias(
            "old_bucket"
        ),
        when(after.isNotNull(), popularity_bucket(after["popularity"])).alias(
            "new_bucket"
        ),
    )


def diff_after_updates(silver: DataFrame, track_updates: DataFrame) -> DataFrame:
    """Diff the pre- and post-merge tracks with `compare_catalogues`, for updated ids only."""
    latest = checkpoint(latest_changes(track_changes(track_updates)))
    old_rows = lookup_join(silver, latest.select("id"), ["id"], "left_semi")
    new_rows = latest.filter(~col("is_deleted"))
    return compare_catalogues(
        unique_tracks(build_gold_base(old_rows), TRACK_COLUMNS),
        unique_tracks(build_gold_base(new_rows), TRACK_COLUMNS),
    )

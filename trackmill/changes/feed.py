"""Change feed semantics shared by the batch and streaming jobs.

Delivery is at-least-once and unordered. Each update has an `update_id`, an event time
(`changed_at`) and an arrival time (`received_at`). Deduplication keeps the first delivery, and
updates are applied in event-time order.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from trackmill.functions.dates import is_date_shaped, seconds_between
from trackmill.operators.aggregates import greatest_per_key, least_per_key
from trackmill.operators.rows import cast_columns
from trackmill.schema import TRACK_FIELDS, TRACK_NUMERIC_TYPES

ENVELOPE = ("update_id", "id", "changed_at", "received_at")
CHANGE_ORDER = ("changed_at", "update_id")

# Fields recorded in the version history and the streaming track state.
HEADLINE_FIELDS = ("name", "popularity", "explicit", "release_date")

# An update that takes longer than this to arrive is late.
MAX_DELAY = timedelta(hours=24)


def deduplicate_updates(feed: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Deduplicate by `update_id`, keeping the envelope and `fields` of the first delivery."""
    return least_per_key(
        feed.select(*ENVELOPE, *fields), ["update_id"], ["received_at"]
    )


def is_delete() -> Column:
    """Return whether a track update is a delete. Any other operation is a full-row upsert."""
    return col("op") == "delete"


def delay_seconds() -> Column:
    """Return the arrival delay in seconds, which can be negative if the sender's clock is ahead."""
    return seconds_between(col("changed_at"), col("received_at"))


def classify_timeliness() -> Column:
    """Classify an update as `early`, `on_time` or `late` by its arrival delay."""
    delay = delay_seconds()
    max_delay = int(MAX_DELAY.total_seconds())
    return when(delay < 0, "early").when(delay > max_delay, "late").otherwise("on_time")


def accepted_changes(
    updates: DataFrame, fields: Sequence[str] = TRACK_FIELDS
) -> DataFrame:
    """Keep the track updates valid for silver: deletes, and upserts with a well-formed date.

    Returns the envelope, `is_deleted`, and `fields` cast to their silver types (null for deletes).
    """
    accepted = updates.filter(is_delete() | is_date_shaped(col("release_date")))
    payload = [when(~is_delete(), col(name)).alias(name) for name in fields]
    changes = accepted.select(*ENVELOPE, is_delete().alias("is_deleted"), *payload)
    return cast_columns(
        changes, {c: dtype for c, dtype in TRACK_NUMERIC_TYPES.items() if c in fields}
    )


def track_changes(
    track_updates: DataFrame, fields: Sequence[str] = TRACK_FIELDS
) -> DataFrame:
    """Deduplicate a feed and apply `accepted_changes`. `fields` must include `release_date`."""
    return accepted_changes(deduplicate_updates(track_updates, ["op", *fields]), fields)


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per id by event time, regardless of arrival order."""
    return greatest_per_key(changes, ["id"], CHANGE_ORDER)

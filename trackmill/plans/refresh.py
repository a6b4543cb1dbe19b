"""Orchestrate a full refresh in one Spark session: silver tables first, then gold tables."""

import hashlib
import json
import threading
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import CancelledError, ThreadPoolExecutor
from functools import partial, reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from trackmill.plans.gold import GOLD_TABLES, build_gold_table, validate_dates_and_flags
from trackmill.plans.silver import (
    ARTISTS_TABLE,
    BROKEN_LINES_TABLES,
    TRACKS_TABLE,
    build_silver_artists,
    build_silver_tracks,
    read_silver_export,
)
from trackmill.sources.csv_exports import MissingColumnsError, export_fingerprint
from trackmill.sources.lake import Lake
from trackmill.sources.parquet import get_completion_time, read_parquet
from trackmill.sources.publishing import (
    complete_pending_promotions,
    is_built_from,
    promote_staged_table,
    new_staging_path,
)

Locations = str | Sequence[str]


class TableBuildError(RuntimeError):
    """Raised when some tables fail to build. Tables that do not depend on them are still built."""

    def __init__(self, failures: Mapping[str, BaseException]) -> None:
        super().__init__(
            "; ".join(f"{table}: {error}" for table, error in failures.items())
        )
        self.failures = dict(failures)
        self.__cause__ = next(iter(failures.values()))

    @property
    def missing_columns(self) -> list[str]:
        """Required columns missing from the exports; empty if the failures had other causes."""
        schema_errors = (
            error
            for error in self.failures.values()
            if isinstance(error, MissingColumnsError)
        )
        return sorted({name for error in schema_errors for name in error.columns})


def refresh(
    lake: Lake,
    tracks_csv: Locations,
    artists_csv: Locations | None = None,
    *,
    resume: bool = False,
    strict: bool = False,
    followers_from: str = "followers",
    csv_options: Mapping[str, str] | None = None,
    audit: Callable[[str, DataFrame], None] | None = None,
    max_jobs: int | None = None,
) -> DataFrame:
    """Rebuild the silver and gold tables of `lake` from CSV exports.

    A table is replaced only after its new version is fully written and passes the optional `audit`
    callback, which takes the table name and DataFrame and raises to reject the data. An export
    missing a required column is rejected before any of its data is written.

    Gold tables are not modified unless the silver tracks were written. Any other failure affects
    only its own table and is raised as `TableBuildError` at the end. Artists are optional because
    no gold summary reads them. Up to `max_jobs` tables are built concurrently, by default all
    tables in a layer.

    With `resume`, a table is skipped if it was built from the same files with the same settings, or
    from the current silver tracks. An export is read only if its silver table needs to be built.

    Returns the `describe_tables` output with an `action` for each table: `built` or `kept`.
    """
    spark = lake.spark
    options = dict(csv_options or {})
    exports = {TRACKS_TABLE: tracks_csv} | (
        {ARTISTS_TABLE: artists_csv} if artists_csv else {}
    )
    builders = {
        TRACKS_TABLE: build_silver_tracks,
        ARTISTS_TABLE: partial(build_silver_artists, followers_from=followers_from),
    }

    def validate_table(table: str, df: DataFrame) -> None:
        if strict and table == TRACKS_TABLE:
            validate_dates_and_flags(df)
        if audit is not None:
            audit(table, df)

    def get_source_fingerprint(table: str) -> str:
        if table in GOLD_TABLES:
            return _digest(
                get_completion_time(spark, lake.silver(TRACKS_TABLE)), strict
            )
        layout = followers_from if table == ARTISTS_TABLE else None
        # An export archived since the last build can only be identified by its location.
        files_fingerprint = export_fingerprint(spark, exports[table]) or "*"
        return f"{_digest(exports[table], options, strict, layout)}_{files_fingerprint}"

    def refresh_table(table: str) -> DataFrame:
        publish_options = {
            "source": get_source_fingerprint(table),
            "audit": partial(validate_table, table),
        }
        if resume and is_built_from(
            spark, _path(lake, table), publish_options["source"]
        ):
            return _describe_table(
                table, read_parquet(spark, _path(lake, table)), action="kept"
            )
        if table in GOLD_TABLES:
            df = build_gold_table(lake, table, strict, **publish_options)
        else:
            export = read_silver_export(spark, table, exports[table], **options)
            df = builders[table](export, lake, strict, **publish_options).table
        return _describe_table(table, df, action="built")

    reports, failures = {}, {}
    for layer, tables in (("silver", exports), ("gold", GOLD_TABLES)):
        complete_pending_promotions(spark, f"{lake.root}/{layer}")
        try:
            reports |= build_concurrently(spark, tables, refresh_table, max_jobs)
        except TableBuildError as error:
            if TRACKS_TABLE in error.failures:
                raise
            failures |= error.failures
    if failures:
        raise TableBuildError(failures)
    return reduce(DataFrame.unionByName, reports.values())


def guarded_refresh(
    lake: Lake, tracks_csv: Locations, artists_csv: Locations | None = None, **options
) -> DataFrame:
    """Run `refresh`, publishing the tables only if all of them build successfully.

    The tables are built in a staging lake and then promoted. If an export is rejected or any job
    fails, `TableBuildError` is raised and every table in `lake` is left unchanged.
    """
    staging_lake = Lake(lake.spark, new_staging_path(f"{lake.root}/refresh"))
    tables = [TRACKS_TABLE, *([ARTISTS_TABLE] if artists_csv else []), *GOLD_TABLES]
    refresh(staging_lake, tracks_csv, artists_csv, **options)
    for table in tables:
        promote_staged_table(lake.spark, _path(staging_lake, table), _path(lake, table))
    for quarantine_table in BROKEN_LINES_TABLES.values():
        if (
            get_completion_time(lake.spark, staging_lake.quarantine(quarantine_table))
            is not None
        ):
            promote_staged_table(
                lake.spark,
                staging_lake.quarantine(quarantine_table),
                lake.quarantine(quarantine_table),
            )
    return describe_tables(lake, tables)


def describe_tables(lake: Lake, tables: Iterable[str]) -> DataFrame:
    """Return the `table_name` and `row_count` of stored silver and gold tables.

    Gold tables also report `tracks_covered`, which matches across all four if they are consistent.
    """
    summaries = [
        _describe_table(table, read_parquet(lake.spark, _path(lake, table)))
        for table in tables
    ]
    return reduce(DataFrame.unionByName, summaries)


def build_gold_tables(
    lake: Lake, tables: Iterable[str] = tuple(GOLD_TABLES), strict: bool = False
) -> dict[str, DataFrame]:
    """Build gold tables from the stored silver tracks, and return them by name."""
    return build_concurrently(
        lake.spark, tables, partial(build_gold_table, lake, strict=strict)
    )


def build_concurrently(
    spark: SparkSession,
    tables: Iterable[str],
    build_fn: Callable[[str], DataFrame],
    max_jobs: int | None = None,
) -> dict[str, DataFrame]:
    """Run `build_fn` for `tables` concurrently, in the caller's job group and scheduler pool.

    A failed build does not stop the others; `TableBuildError` is raised once all have finished.
    No new builds start after an interruption such as `KeyboardInterrupt`.
    """
    interrupted = threading.Event()

    def run_build(table: str) -> DataFrame:
        if interrupted.is_set():
            raise CancelledError
        try:
            return build_fn(table)
        except (KeyboardInterrupt, SystemExit):
            interrupted.set()
            raise

    with ThreadPoolExecutor(max_jobs) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(run_build), name)
            for name in tables
        }
        try:
            failures = {
                table: future.exception()
                for table, future in futures.items()
                if future.exception()
            }
        finally:
            interrupted.set()
    for error in failures.values():
        if not isinstance(error, Exception):
            raise error
    if failures:
        raise TableBuildError(failures)
    return {table: future.result() for table, future in futures.items()}


def _path(lake: Lake, table: str) -> str:
    return lake.gold(table) if table in GOLD_TABLES else lake.silver(table)


def _digest(*values) -> str:
    return hashlib.sha256(json.dumps(values, sort_keys=True).encode()).hexdigest()[:16]


def _describe_table(name: str, df: DataFrame, **labels: str) -> DataFrame:
    tracks_covered = (
        coalesce(F.sum("total_tracks"), lit(0)) if name in GOLD_TABLES else lit(None)
    )
    return df.agg(
        *(
            lit(value).alias(label)
            for label, value in {"table_name": name, **labels}.items()
        ),
        count("*").alias("row_count"),
        tracks_covered.cast("bigint").alias("tracks_covered"),
    )

"""Clean, aggregate and incrementally update a music catalogue with Apache Spark."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.sql import DataFrame

from trackmill.changes.compaction import ROWS_PER_FILE, UpdateLog
from trackmill.changes.daily_summary import update_daily_summary
from trackmill.changes.merge import ArtistStore, TrackStore
from trackmill.changes.year_partitions import TracksByYear
from trackmill.deliveries.audit import audit_deliveries
from trackmill.deliveries.load import refresh_from_deliveries
from trackmill.plans.gold import GOLD_TABLES
from trackmill.plans.refresh import build_gold_tables, guarded_refresh, refresh
from trackmill.plans.silver import (
    ARTISTS_TABLE,
    TRACKS_TABLE,
    build_silver_artists,
    build_silver_tracks,
    read_silver_export,
)
from trackmill.plans.unique import unique_artists
from trackmill.queries import QUERIES
from trackmill.schema import TRACK_COLUMNS
from trackmill.session import build_session
from trackmill.sources.lake import LAKE_CONFIG_KEY, Lake
from trackmill.sources.parquet import overwrite_parquet, read_parquet
from trackmill.sources.scratch import spool
from trackmill.sources.text_lines import read_lines
from trackmill.streaming.activity import EditSessionsStream, GenreWindowsStream
from trackmill.streaming.alerts import BucketCrossingsStream
from trackmill.streaming.arrivals import read_file_stream
from trackmill.streaming.medallion import GoldSummariesStream, SilverTracksStream
from trackmill.streaming.updates import TrackStateStream, UpdateLogStream

STREAM_JOBS = {
    job.name: job
    for job in (
        SilverTracksStream,
        GoldSummariesStream,
        UpdateLogStream,
        TrackStateStream,
        GenreWindowsStream,
        BucketCrossingsStream,
        EditSessionsStream,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Exceptions propagate, so the process exits with a non-zero status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("trackmill").setLevel(logging.INFO)
    args.run(args)


def _refresh(args: argparse.Namespace) -> None:
    """Rebuild the silver and gold tables from CSV exports."""
    refresh_fn = guarded_refresh if args.guarded else refresh
    report = refresh_fn(
        _open_lake(args),
        args.tracks,
        args.artists,
        resume=args.resume,
        strict=args.strict,
        followers_from=args.followers_from,
        csv_options=dict(args.csv_option),
    )
    report.show(truncate=False)


def _silver(args: argparse.Namespace) -> None:
    """Rebuild one silver table from its CSV export."""
    lake = _open_lake(args)
    table = TRACKS_TABLE if args.table == "tracks" else ARTISTS_TABLE
    export = read_silver_export(lake.spark, table, args.export, **dict(args.csv_option))
    if table == TRACKS_TABLE:
        print(build_silver_tracks(export, lake, args.strict))
    else:
        print(build_silver_artists(export, lake, args.strict, args.followers_from))


def _gold(args: argparse.Namespace) -> None:
    """Rebuild gold tables from the stored silver tracks."""
    build_gold_tables(_open_lake(args), args.tables, args.strict)


def _deliveries(args: argparse.Namespace) -> None:
    """Audit track files with differing headers, and rebuild silver and gold from them."""
    lake = _open_lake(args)
    lines = spool(read_lines(lake.spark, args.folder))
    overwrite_parquet(
        audit_deliveries(lines, TRACK_COLUMNS), lake.gold("delivery_audit")
    )
    refresh_from_deliveries(lines, lake, args.strict, args.multiline)


def _merge(args: argparse.Namespace) -> None:
    """Merge a change feed into the current tracks or artists table, initialised from silver."""
    lake = _open_lake(args)
    if args.table == "tracks":
        store = TrackStore(lake)
        snapshot = _read_silver_table(lake, TRACKS_TABLE)
    else:
        store = ArtistStore(lake)
        snapshot = unique_artists(_read_silver_table(lake, ARTISTS_TABLE))
    if args.reload or not store.is_loaded():
        store.load(snapshot)
    store.merge(read_parquet(lake.spark, args.feed))


def _daily_summary(args: argparse.Namespace) -> None:
    """Update the daily decade summary from the track change feed."""
    lake = _open_lake(args)
    feed = read_parquet(lake.spark, args.feed)
    update_daily_summary(_read_silver_table(lake, TRACKS_TABLE), feed, lake, args.since)


def _by_year(args: argparse.Namespace) -> None:
    """Update the tracks table partitioned by release year from the track change feed."""
    lake = _open_lake(args)
    table = TracksByYear(lake)
    feed = read_parquet(lake.spark, args.feed)
    if args.since is None:
        table.load(_read_silver_table(lake, TRACKS_TABLE), feed)
    else:
        table.refresh(feed, datetime.combine(args.since, time())).filter(
            "rewritten"
        ).show()


def _update_log(args: argparse.Namespace) -> None:
    """Append any new updates to the track change log and compact its closed daily partitions."""
    lake = _open_lake(args)
    log = UpdateLog(lake)
    if args.append:
        log.append(read_parquet(lake.spark, args.append))
    print(f"compacted {len(log.compact(args.rows_per_file))} days")


def _stream(args: argparse.Namespace) -> None:
    """Run a streaming job that updates a table from files in a landing folder."""
    lake = _open_lake(args)
    job_class = STREAM_JOBS[args.job]
    if job_class is GenreWindowsStream:
        job = job_class(lake, unique_artists(_read_silver_table(lake, ARTISTS_TABLE)))
    else:
        job = job_class(lake)
    stream = read_file_stream(
        lake.spark, args.folder, job.input_schema, args.format, args.files_per_batch
    )
    if args.every:
        job.start(stream, processingTime=args.every)
        lake.spark.streams.awaitAnyTermination()
    else:
        job.drain(stream)
    if args.flush:
        job.flush()


def _query(args: argparse.Namespace) -> None:
    """Run a query over a catalogue folder, and show or write its result."""
    spark = build_session(f"trackmill {args.name}")
    if args.lake:
        spark.conf.set(LAKE_CONFIG_KEY, args.lake)
    result = QUERIES[args.name](spark, args.catalogue)
    if args.output:
        overwrite_parquet(result, args.output)
    else:
        result.show(args.rows, truncate=False)


def _list(args: argparse.Namespace) -> None:
    """List the available queries."""
    for name, query in QUERIES.items():
        print(f"{name:28}{inspect.getdoc(query)}")


def _open_lake(args: argparse.Namespace) -> Lake:
    return Lake(build_session(f"trackmill {args.command}"), args.lake)


def _read_silver_table(lake: Lake, table: str) -> DataFrame:
    return read_parquet(lake.spark, lake.silver(table))


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    lake_opts, strict_opts, export_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    lake_opts.add_argument(
        "--lake", required=True, help="the folder that holds the output tables"
    )
    strict_opts.add_argument(
        "--strict", action="store_true", help="stop at an unreadable value"
    )
    export_opts.add_argument(
        "--csv-option",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="sep, or another option of Spark's CSV reader",
    )
    export_opts.add_argument(
        "--followers-from",
        choices=["followers", "popularity"],
        default="followers",
        help="the field that fills the followers column; popularity gives the legacy layout",
    )

    parser = argparse.ArgumentParser(prog="trackmill", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, run, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=run.__doc__, parents=parents)
        command.set_defaults(run=run)
        return command

    command = add_command("refresh", _refresh, lake_opts, strict_opts, export_opts)
    command.add_argument(
        "--tracks", nargs="+", required=True, help="CSV files or folders"
    )
    command.add_argument("--artists", nargs="+", help="CSV files or folders")
    refresh_mode = command.add_mutually_exclusive_group()
    refresh_mode.add_argument(
        "--resume", action="store_true", help="keep tables that are up to date"
    )
    refresh_mode.add_argument(
        "--guarded", action="store_true", help="publish all tables or none"
    )

    command = add_command("silver", _silver, lake_opts, strict_opts, export_opts)
    command.add_argument("table", choices=["tracks", "artists"])
    command.add_argument("export", nargs="+", help="CSV files or folders")

    command = add_command("gold", _gold, lake_opts, strict_opts)
    command.add_argument(
        "--tables", nargs="+", choices=GOLD_TABLES, default=list(GOLD_TABLES)
    )

    command = add_command("deliveries", _deliveries, lake_opts, strict_opts)
    command.add_argument("folder", help="the delivered CSV files")
    command.add_argument(
        "--multiline", action="store_true", help="fields may hold line breaks"
    )

    command = add_command("merge", _merge, lake_opts)
    command.add_argument("table", choices=["tracks", "artists"])
    command.add_argument("feed", help="the updates, as Parquet")
    command.add_argument(
        "--reload", action="store_true", help="start over from the silver table"
    )

    for command in (
        add_command("daily-summary", _daily_summary, lake_opts),
        add_command("by-year", _by_year, lake_opts),
    ):
        command.add_argument(
            "feed", help="all track updates since the export, as Parquet"
        )
        command.add_argument(
            "--since",
            type=date.fromisoformat,
            help="apply only what arrived from this day on",
        )

    command = add_command("update-log", _update_log, lake_opts)
    command.add_argument("--append", metavar="FEED", help="new updates, as Parquet")
    command.add_argument("--rows-per-file", type=int, default=ROWS_PER_FILE)

    command = add_command("stream", _stream, lake_opts)
    command.add_argument("job", choices=STREAM_JOBS)
    command.add_argument("folder", help="where the files land")
    command.add_argument(
        "--format", choices=["parquet", "csv", "json"], default="parquet"
    )
    command.add_argument("--files-per-batch", type=int)
    stream_mode = command.add_mutually_exclusive_group()
    stream_mode.add_argument(
        "--every", metavar="INTERVAL", help="keep running, e.g. '1 minute'"
    )
    stream_mode.add_argument(
        "--flush", action="store_true", help="release the alerts held back"
    )

    command = add_command("query", _query)
    command.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the list command"
    )
    command.add_argument("catalogue", help="the folder of input tables")
    command.add_argument(
        "--lake", help="keep the tables that the query builds in this folder"
    )
    command.add_argument("--output", help="store the result here as Parquet")
    command.add_argument("--rows", type=int, default=20, help="how many rows to show")

    add_command("list", _list)
    return parser

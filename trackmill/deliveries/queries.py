"""Query entry points that run the delivery jobs on a catalogue folder."""

from pyspark.sql import DataFrame, SparkSession

from trackmill.deliveries.audit import audit_deliveries, infer_delivery_types
from trackmill.deliveries.load import refresh_from_deliveries
from trackmill.deliveries.multiline import scan_multiline_deliveries
from trackmill.deliveries.records import scan_deliveries
from trackmill.plans.catalogue import Catalogue
from trackmill.schema import ARTIST_COLUMNS, TRACK_COLUMNS
from trackmill.sources.lake import Lake


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the records of all delivered track files into one raw table."""
    return scan_deliveries(
        Catalogue(spark, data_dir).table("track_csv_lines"), TRACK_COLUMNS
    )


def csv_scan_multiline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all delivered artist files, allowing line breaks in quoted fields."""
    lines = Catalogue(spark, data_dir).table("artist_csv_lines")
    return scan_multiline_deliveries(lines, ARTIST_COLUMNS)


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each delivered track file."""
    return infer_delivery_types(Catalogue(spark, data_dir).table("track_csv_lines"))


def csv_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report malformed line counts and schema drift for each delivered track file."""
    return audit_deliveries(
        Catalogue(spark, data_dir).table("track_csv_lines"), TRACK_COLUMNS
    )


def csv_deliveries_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a lake from the delivered track files, and return its metrics per decade."""
    lines = Catalogue(spark, data_dir).table("track_csv_lines")
    gold = refresh_from_deliveries(lines, Lake.of_session(spark))
    return gold["decade_summary"].join(
        gold["explicit_summary"].drop("total_tracks"), "decade"
    )

"""I/O for CSV exports, raw delivery lines, Parquet tables and scratch storage."""

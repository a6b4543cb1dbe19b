"""Trackmill: clean, aggregate and incrementally update a music catalogue with Apache Spark."""

__version__ = "0.1.0"

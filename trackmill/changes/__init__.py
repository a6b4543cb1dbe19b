"""Batch jobs that incrementally update stored tables from the change feeds."""

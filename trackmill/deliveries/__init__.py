"""Ingest CSV files from multiple providers, with differing headers and possibly malformed lines.

All jobs take a DataFrame of `file_name`, `line_no` and `line_text`, as produced by
`sources.text_lines.read_lines`. No file has to fit in a single task.
"""

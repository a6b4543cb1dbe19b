"""Track analytics that supplement the four gold summaries.

Release years have four digits, so per-year and per-decade aggregates stay small regardless of
catalogue size. The window functions and broadcast joins in this package rely on that bound.
"""

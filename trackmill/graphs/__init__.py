"""Iterative algorithms on undirected graphs, implemented as joins and aggregations.

Every step is materialized in the shared scratch folder, so query plans stay short and executor loss
requires recomputing at most one step. Between steps, the driver collects only a few metrics.
"""

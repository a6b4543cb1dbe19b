"""Operators that prepare a text corpus for training language models.

Each operator selects only the columns it needs, so extra input columns never collide with its
output. Spark handles partitioning and shuffling; within a task, texts are processed as NumPy arrays
in batches of bounded size. Nothing else in the library depends on this package.
"""

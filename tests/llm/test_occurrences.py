"""Tests for repeated key detection when one document's pieces span multiple batches."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from trackmill.llm.occurrences import repeated_keys


@pytest.mark.parametrize("step", [10, 0], ids=["different batches", "equal batches"])
def test_returns_one_row_per_occurrence_of_frequent_key(spark, step):
    def extract_keys(batch):
        starts = (batch["origin"].to_numpy()[:, None] + np.arange(10)).ravel()
        return {
            "key": np.ones_like(starts),
            "doc_id": np.full_like(starts, 7),
            "start": starts,
        }

    origin = (col("id") * step).alias("origin")
    pieces = spark.range(4, numPartitions=4).select(origin, lit("piece").alias("text"))
    result = repeated_keys(pieces, extract_keys, ["start"], 2).select(
        "start", "first_start", "occurrences"
    )
    expected = [
        (piece * step + offset, 0, 40) for piece in range(4) for offset in range(10)
    ]
    assert sorted(result.collect()) == sorted(expected)

import random

import duckdb
import pytest

from tests.llm.corpora import with_conflicting_columns
from tests.support.compare import assert_same_rows
from tests.support.frames import frame
from trackmill.llm import queries
from trackmill.llm.topk import top_k
from trackmill.sql_definitions import SqlDefinitions


def vectors(spark, rows):
    return with_conflicting_columns(
        frame(spark, "vec_id long, vector array<long>", rows)
    )


def brute_force_top_k(query_rows, candidates, k):
    for query_id, query in query_rows:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scores)[:k], start=1):
            yield query_id, rank, vec_id, -negated_score


def assert_query_matches_sql(spark, data_dir, file_pattern):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM '{data_dir}/{file_pattern}'"
        )
        expected = connection.sql(SqlDefinitions().statement("exact_top_k")).fetchall()
    assert expected
    assert_same_rows(queries.exact_top_k(spark, str(data_dir)).collect(), expected)


@pytest.mark.parametrize("magnitude, block_rows", [(1, 8), (1000, 100), (2**28, 100)])
def test_results_match_brute_force_with_many_ties(spark, magnitude, block_rows):
    rng = random.Random(magnitude)
    rows = [
        (n, [rng.randint(-magnitude, magnitude) for _ in range(4)]) for n in range(200)
    ]
    rows += [(n, [magnitude] * 4) for n in range(200, 300)]
    rows += [(300, [0] * 4), (320, []), (340, [1])]
    rng.shuffle(rows)
    query_rows = [row for row in rows if row[0] % 20 == 0]
    result = top_k(
        vectors(spark, query_rows), vectors(spark, rows).repartition(3), 7, block_rows
    )
    assert_same_rows(result.collect(), brute_force_top_k(query_rows, rows, 7))


def test_handles_fewer_than_k_candidates_nulls_and_duplicate_rows(spark):
    valid_rows = [(1, [1, 2]), (2, [3, -4]), (2, [3, -4])]
    df = vectors(spark, [*valid_rows, (None, [9, 9]), (4, None), (5, [9, None])])
    assert_same_rows(
        top_k(df, df, 10).collect(), brute_force_top_k(valid_rows, valid_rows, 10)
    )


def test_handles_empty_input(spark):
    single_row_df = vectors(spark, [(1, [1])])
    empty_df = vectors(spark, [])
    assert (
        top_k(empty_df, single_row_df, 3).collect()
        == top_k(single_row_df, empty_df, 3).collect()
        == []
    )
    assert top_k(single_row_df, single_row_df, 3).collect() == []


def test_raises_when_scores_could_overflow(spark):
    df = vectors(spark, [(1, [2**40]), (2, [2**40])])
    with pytest.raises(OverflowError):
        top_k(df, df, 1)


def test_query_matches_sql_definition(spark, data_root):
    assert_query_matches_sql(spark, data_root / "sf0.01", "embeddings.parquet")


def test_query_skips_non_finite_vectors(spark, tmp_path):
    edge_cases = [
        None,
        [None, 1.0],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
        [-0.0001, 0.5],
        [0.3, -0.7],
    ]
    rows = [(50 * i, vector) for i, vector in enumerate(edge_cases + edge_cases[::-1])]
    df = frame(spark, "vec_id long, embedding array<float>", rows)
    df.write.parquet(str(tmp_path / "embeddings.parquet"))
    assert_query_matches_sql(spark, tmp_path, "embeddings.parquet/*.parquet")

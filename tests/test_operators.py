"""Check the generic operators against brute force, with a hot key on a third of the rows."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    first,
    last,
    lit,
    rand,
    spark_partition_id,
    when,
)

from tests.support.compare import assert_same_rows
from tests.support.frames import column, frame, physical_plan
from trackmill.operators import aggregates, ordering, reports, rows, scans
from trackmill.operators.cooccurrence import member_pairs
from trackmill.operators.distributions import (
    compress_outside_brackets,
    exact_quantiles,
    value_counts,
)
from trackmill.operators.joins import JoinSalter, filter_by_keys, lookup_join
from trackmill.operators.moments import complete_moments, table_moments
from trackmill.operators.neighbours import nearest_neighbours
from trackmill.operators.skew import HotKeys
from trackmill.session import settings


def make_skewed_df(spark, num_rows):
    key = when(col("id") % 3 == 0, 0).when(col("id") % 50 > 0, col("id") % 997)
    return spark.range(num_rows, numPartitions=8).select("id", key.alias("key"))


def largest_partition_share(df):
    sizes = column(
        df.select(spark_partition_id().alias("task")).groupBy("task").count(), "count"
    )
    return max(sizes) / sum(sizes)


def test_strict_cast_error_includes_column_and_value(spark):
    df = frame(spark, "n string", [["1"], [None], ["12.0"]])
    assert column(rows.cast_columns(df, {"n": "int"}), "n") == [1, None, None]
    assert column(rows.cast_columns(df.limit(2), {"n": "int"}, strict=True), "n") == [
        1,
        None,
    ]
    with pytest.raises(Exception, match="unreadable n: '12.0'"):
        rows.cast_columns(df, {"n": "int"}, strict=True).collect()


def test_derive_and_project_columns(spark):
    source_df = frame(spark, "a int, b int", [(1, 2)])
    derived_df = rows.derive_columns(source_df, {"a": "a * 10", "c": col("b") + 1})
    assert derived_df.first().asDict() == {"a": 10, "b": 2, "c": 3}
    assert rows.project_columns(derived_df, keep=["c", "a"]).columns == ["c", "a"]
    assert rows.project_columns(derived_df, drop=["b"]).columns == ["a", "c"]
    with pytest.raises(ValueError, match="typo"):
        rows.project_columns(derived_df, drop=["typo"])


def test_subtotal_rollup_matches_direct_aggregation(spark):
    values = [(1, 1, 10), (1, 2, 21), (1, 2, None), (2, 1, None)]
    fact_df = frame(spark, "g int, h int, x int", values)
    subtotals_df = aggregates.compute_subtotals(fact_df, ["g", "h"], ["x"])
    for df, aggregator in [
        (fact_df, aggregates.ROWS),
        (subtotals_df, aggregates.SUBTOTALS),
    ]:
        agg_df = df.groupBy("g").agg(
            aggregator.count(), aggregator.sum("x"), aggregator.mean("x")
        )
        assert_same_rows(agg_df.collect(), [(1, 3, 31, 15.5), (2, 1, None, None)])


def test_boolean_flags_can_be_summed(spark):
    df = frame(spark, "g int, on boolean", [(1, True), (1, False), (2, None)])
    assert_same_rows(
        aggregates.group_flag_sum(df, ["g"], "on").collect(), [(1, 1), (2, None)]
    )


def test_null_predicate_result_counts_as_removed(spark):
    df = frame(spark, "n int", [[1], [0], [None]])
    assert reports.validation_counts(df, col("n") > 0).first() == (3, 1, 2)


def test_labels_sort_in_custom_order(spark):
    labels_df = frame(
        spark, "k int, size string", [(2, "S"), (1, "L"), (1, "S"), (1, "M")]
    )
    sorted_df = ordering.sort_by_label(
        labels_df, "size", ["S", "M", "L"], leading=["k"]
    )
    assert sorted_df.collect() == [(1, "S"), (1, "M"), (1, "L"), (2, "S")]
    assert column(ordering.sort_by_keys(labels_df, ["size", "k"]), "k") == [1, 1, 1, 2]
    assert ordering.preview(labels_df, ["k"], n=3).count() == 3


def test_top_per_group_applies_limit_before_shuffle(spark):
    top_df = ordering.top_per_group(
        make_skewed_df(spark, 3000), ["key"], [desc("id")], 2, "place"
    )
    assert column(top_df.where("key = 0").orderBy("place"), "id") == [2997, 2994]
    assert "2, Partial" in physical_plan(top_df).split("Exchange")[-1]
    with pytest.raises(ValueError, match="one task"):
        ordering.top_per_group(top_df, ["key"], ["id"], 10**6, "place")


def test_rows_are_numbered_across_partitions(spark, at_scale):
    numbered_df = ordering.number_rows(spark.range(5000), [desc("id")], "position")
    assert numbered_df.collect() == [(5000 - n, n) for n in range(1, 5001)]
    assert largest_partition_share(numbered_df) < 0.4


def test_hot_key_detection_flags_only_large_skewed_keys(spark):
    fact_df = make_skewed_df(spark, 90_000)
    hot_keys = HotKeys.of(fact_df, ["key"])
    assert column(fact_df.where(hot_keys.is_hot).select("key").distinct(), "key") == [0]
    assert not HotKeys.of(fact_df, ["id"])
    assert not HotKeys.of(make_skewed_df(spark, 900), ["key"])


def test_lookup_join_broadcasts_small_table(spark):
    joined_df = lookup_join(
        make_skewed_df(spark, 100), spark.range(10).toDF("key"), ["key"]
    )
    assert "BroadcastHashJoin" in physical_plan(joined_df)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, at_scale, how):
    fact_df = make_skewed_df(spark, 60_000)
    lookup_df = spark.range(0, 997, 2).select(
        col("id").alias("key"), F.hex("id").alias("name")
    )
    joined_df = lookup_join(fact_df, lookup_df, ["key"], how)
    assert "Broadcast" not in physical_plan(joined_df)
    assert_same_rows(joined_df.collect(), fact_df.join(lookup_df, "key", how).collect())


def test_lookup_join_distributes_duplicate_rows_across_partitions(spark, at_scale):
    duplicates_df = spark.range(60_000, numPartitions=8).select(
        (col("id") * 0).alias("key")
    )
    joined_df = lookup_join(duplicates_df, spark.range(3).toDF("key"), ["key"], "inner")
    assert largest_partition_share(joined_df) <= 0.5


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="same types"):
        lookup_join(make_skewed_df(spark, 1), frame(spark, "key int", [[0]]), ["key"])


def test_blocked_scan_matches_window_functions(spark, at_scale):
    value = col("value")
    sparse_value = when((col("id") % 7 == 0) & ~col("id").between(500, 2500), col("id"))
    key = when(col("id") % 10 > 0, 5).otherwise(col("id") % 11)
    df = spark.range(3000).select("id", key.alias("key"), sparse_value.alias("value"))
    blocked_df = scans.with_balanced_blocks(df, ["key"], ["id"])
    scanned_df = scans.scan(
        blocked_df,
        ["key"],
        ["id"],
        before=scans.SumBefore(value),
        total=scans.GroupSum(value),
        last=scans.LastBefore(value),
        next=scans.FirstAfter(value),
    )

    key_window = Window.partitionBy("key")
    preceding_window = key_window.orderBy("id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    following_window = key_window.orderBy("id").rowsBetween(
        1, Window.unboundedFollowing
    )
    expected_df = df.select(
        "*",
        coalesce(F.sum(value).over(preceding_window), lit(0)),
        F.sum(value).over(key_window),
        last(value, True).over(preceding_window),
        first(value, True).over(following_window),
    )
    assert len(set(column(blocked_df.where("key = 5"), scans.BLOCK))) == 4
    assert_same_rows(scanned_df.drop(scans.BLOCK).collect(), expected_df.collect())


def test_scan_without_hot_keys_uses_one_shuffle_and_no_join(spark):
    df = scans.with_balanced_blocks(make_skewed_df(spark, 100), ["key"], ["id"])
    plan = physical_plan(
        scans.scan(df, ["key"], ["id"], last=scans.LastBefore(col("id")))
    )
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_exact_quantiles_match_numpy(spark, at_scale):
    rng = random.Random(0)
    groups = {
        0: [round(rng.gauss(0, 9), 1) for _ in range(2001)],
        1: [4.0],
        2: [1.0, 1.0, 2.0],
    }
    df = frame(
        spark, "g int, value double", [(g, v) for g in groups for v in groups[g]]
    )
    levels = {"low": 0.0, "third": 1 / 3, "middle": 0.5, "tail": 0.95, "high": 1.0}
    assert_same_rows(
        exact_quantiles(value_counts(df, ["g"]), ["g"], levels).collect(),
        [
            (g, len(v), *np.quantile(v, list(levels.values())).tolist())
            for g, v in groups.items()
        ],
    )


def test_member_pairs_emits_each_pair_once_across_tiles(spark):
    lists = [random.Random(0).sample(range(100), 23), [2, 1], [7], []]
    members_df = frame(spark, "n int, m array<int>", enumerate(lists))
    pairs_df = member_pairs(members_df, "m", "a", "b", tile=4)
    expected = [
        (*pair, n) for n, m in enumerate(lists) for pair in combinations(sorted(m), 2)
    ]
    assert_same_rows(pairs_df.collect(), expected)


@pytest.mark.parametrize("moments_of", [table_moments, complete_moments])
def test_moments_are_numerically_stable_and_detect_constant_columns(spark, moments_of):
    data = np.random.default_rng(0).normal(size=(500, 2)) @ [[1, 0.5], [0, 1]] + [
        1e9,
        0,
    ]
    df = frame(
        spark, "a double, b double, c double", [(*row, 0.1) for row in data.tolist()]
    )
    moments = moments_of(df.repartition(7), ["a", "b", "c"])
    assert moments.rows == 500
    assert moments.deviations == pytest.approx([*data.std(axis=0), 0], rel=1e-6, abs=0)
    assert moments.correlations[:2, :2] == pytest.approx(np.corrcoef(data.T), rel=1e-5)
    assert not moments.correlations[2].any()


def assert_exact_neighbours(neighbours, points, k):
    distances = np.linalg.norm(points[:, None] - points, axis=2)
    np.fill_diagonal(distances, np.inf)
    sorted_distances = np.sort(distances, axis=1)
    assert len({(row.id, row.neighbour_id) for row in neighbours}) == len(neighbours)
    assert len(neighbours) == len(points) * min(k, len(points) - 1)
    for row in neighbours:
        assert row.distance == pytest.approx(distances[row.id, row.neighbour_id])
        assert row.distance == pytest.approx(
            sorted_distances[row.id, row.neighbour_rank - 1]
        )


def test_knn_is_exact_with_duplicates_ties_and_outliers(spark):
    points = np.random.default_rng(0).random((1500, 4))
    points[:500] = 0.5
    points[500:900] = points[500:900].round(1)
    points[-3:] = [[1e6, 0, 0, 0], [-40, 3, 3, 3], [0, 0, 0, 900]]
    vectors_df = frame(
        spark, "id int, vector array<double>", enumerate(points.tolist())
    )
    assert_exact_neighbours(
        nearest_neighbours(vectors_df, 5, leaf_points=64).collect(), points, 5
    )


def test_knn_keeps_high_recall_with_reduced_search_radius(spark):
    points = np.random.default_rng(0).random((1000, 7))
    kth_distances = np.sort(np.linalg.norm(points[:, None] - points, axis=2), axis=1)[
        :, 5
    ]
    vectors_df = frame(
        spark, "id int, vector array<double>", enumerate(points.tolist())
    )
    neighbours = nearest_neighbours(vectors_df, 5, reach=0.5, leaf_points=64).collect()
    assert len(neighbours) == 5000
    assert (
        np.mean([row.distance <= kth_distances[row.id] + 1e-12 for row in neighbours])
        > 0.95
    )


@pytest.mark.parametrize("count", [1, 3])
def test_knn_handles_fewer_than_k_points(spark, count):
    points = np.arange(count * 2.0).reshape(count, 2) ** 2
    vectors_df = frame(
        spark, "id int, vector array<double>", enumerate(points.tolist())
    )
    assert_exact_neighbours(nearest_neighbours(vectors_df, 5).collect(), points, 5)


def test_bracketing_preserves_quantiles_and_reduces_cardinality(spark):
    value = when(col("id") % 3 == 0, 0.3).otherwise(rand(1)).alias("value")
    values_df = spark.range(60_000, numPartitions=7).select(
        (col("id") < 500).alias("key"), value
    )
    levels = [0.0, 0.25, 0.5, 0.95, 1.0]
    before, after = (
        df.toPandas()
        for df in (values_df, compress_outside_brackets(values_df, ["key"], levels))
    )
    assert (
        after.groupby("key")
        .quantile(levels)
        .equals(before.groupby("key").quantile(levels))
    )
    assert after.value.nunique() < 0.06 * before.value.nunique()


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
def test_filter_by_large_key_set_shuffles_only_candidate_matches(
    spark, monkeypatch, how
):
    original_spread = JoinSalter.spread
    shuffled_row_counts = []

    def spy_spread(salter, facts, by):
        shuffled_row_counts.append(facts.count())
        return original_spread(salter, facts, by)

    monkeypatch.setattr(JoinSalter, "spread", spy_spread)
    key = when(col("id") % 50 > 0, (col("id") % 10_000).cast("string")).alias("key")
    fact_df = spark.range(20_000).select(key, "id")
    keys_df = spark.range(0, 10_000, 10).select(key).distinct()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        actual = filter_by_keys(fact_df, keys_df, ["key"], how).collect()
    assert_same_rows(actual, fact_df.join(keys_df, "key", how).collect())
    assert 1600 <= sum(shuffled_row_counts) < 2400

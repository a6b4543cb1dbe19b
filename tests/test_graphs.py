"""Tests comparing graph algorithms with exact solutions on difficult topologies."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.support.compare import assert_same_rows
from tests.support.frames import frame
from trackmill.graphs.communities import louvain
from trackmill.graphs.components import connected_components
from trackmill.graphs.graph import Graph
from trackmill.graphs.groups import GroupGraph
from trackmill.graphs.pagerank import pagerank
from trackmill.graphs.traversal import spread
from trackmill.network import collaborations
from trackmill.sources.scratch import measure


def make_links(spark, edges):
    return frame(spark, "src int, dst int, weight bigint", edges)


def exact_pagerank(edges):
    ids = sorted({vertex for edge in edges for vertex in edge[:2]})
    index = {vertex: i for i, vertex in enumerate(ids)}
    weights = np.zeros((len(ids), len(ids)))
    for src, dst, weight in edges:
        weights[index[src], index[dst]] = weights[index[dst], index[src]] = weight
    coefficients = np.eye(len(ids)) - 0.85 * weights / weights.sum(axis=0)
    return dict(zip(ids, np.linalg.solve(coefficients, np.full(len(ids), 0.15))))


@pytest.fixture(scope="module")
def sample_links(sample):
    return [
        row[:3]
        for row in collaborations.collaborations(sample.unique_tracks()).collect()
    ]


def test_connected_components_on_long_chains_with_random_ids(spark):
    ids = random.Random(0).sample(range(10_000), 700)
    chains = [ids[:500], ids[500:697], ids[697:699], ids[699:]]
    edges = [(a, b, 1) for chain in chains for a, b in pairwise(chain)]
    edges += [(ids[1], ids[0], 1), (ids[-1], ids[-1], 1)]
    vertices = frame(spark, "id int", zip(ids))
    components = dict(
        connected_components(vertices, make_links(spark, edges)).collect()
    )
    assert components == {vertex: min(chain) for chain in chains for vertex in chain}


def test_pagerank_on_star_and_chain_with_skewed_weights(spark):
    edges = [(0, leaf, 1) for leaf in range(1, 400)]
    edges += [(n, n + 1, 10 ** (n % 5)) for n in range(399, 420)] + [(500, 501, 10**6)]
    with Graph(make_links(spark, edges)) as graph:
        ranks = {row.id: row["rank"] for row in pagerank(graph).collect()}
    assert ranks == pytest.approx(exact_pagerank(edges), rel=0.01)


def test_artist_influence_matches_exact_pagerank(sample, sample_links):
    rows = collaborations.artist_influence(sample.unique_tracks("id_artists")).collect()
    weights = defaultdict(list)
    for src, dst, weight in sample_links:
        weights[src].append(weight)
        weights[dst].append(weight)
    assert {row.artist_id: row[1:3] for row in rows} == {
        artist: (len(edge_weights), sum(edge_weights))
        for artist, edge_weights in weights.items()
    }
    influence = {row.artist_id: row.influence for row in rows}
    assert influence == pytest.approx(exact_pagerank(sample_links), rel=0.01)


def test_spread_computes_shortest_hop_counts_on_ring(spark):
    def expand_frontier(graph, frontier):
        return graph.send(frontier).select("id").distinct()

    edges = [(n, (n + 1) % 71, 1) for n in range(71)] + [(100, 101, 1)]
    with Graph(make_links(spark, edges)) as graph:
        hops = dict(
            spread(graph, frame(spark, "id int", [[0]]), expand_frontier).collect()
        )
    assert hops == {n: min(n, 71 - n) for n in range(71)}


def test_hub_messages_are_distributed_across_partitions(spark, at_scale):
    star_edges = spark.range(1, 40_000).selectExpr(
        "id * 0 AS src", "id AS dst", "1 AS weight"
    )
    with Graph(star_edges) as graph:
        messages = graph.send(measure(spark.range(1))).withColumn(
            "task", spark_partition_id()
        )
        partition_sizes = dict(messages.groupBy("task").count().collect()).values()
    assert sum(partition_sizes) == 39_999
    assert max(partition_sizes) < 0.55 * sum(partition_sizes)


def test_louvain_recovers_cliques_in_a_ring(spark):
    ids = random.Random(0).sample(range(1000), 72)
    cliques = [ids[start : start + 9] for start in range(0, 72, 9)]
    edges = [(a, b, 1) for clique in cliques for a, b in combinations(clique, 2)]
    edges += [(cliques[n - 1][0], cliques[n][1], 1) for n in range(len(cliques))]
    members = defaultdict(set)
    for vertex, community in louvain(
        make_links(spark, [*edges, (2000, 2001, 1)])
    ).collect():
        members[community].add(vertex)
    assert sorted(map(sorted, members.values())) == sorted(
        map(sorted, [*cliques, [2000, 2001]])
    )


def test_louvain_reaches_the_planted_modularity_of_a_dense_graph(spark):
    def modularity(community):
        volumes = Counter(community[vertex] for edge in edges for vertex in edge[:2])
        coverage = np.mean([community[src] == community[dst] for src, dst, _ in edges])
        return coverage - sum(
            (volume / volumes.total()) ** 2 for volume in volumes.values()
        )

    rng = random.Random(0)
    planted = [rng.randrange(20) for _ in range(2000)]
    edge_probs = {True: 0.12, False: 0.0016}
    pairs = combinations(range(2000), 2)
    edges = [
        (a, b, 1)
        for a, b in pairs
        if rng.random() < edge_probs[planted[a] == planted[b]]
    ]
    assert (
        modularity(dict(louvain(make_links(spark, edges)).collect()))
        > modularity(planted) - 0.02
    )


def test_plan_size_estimates_stay_bounded_across_iterations(spark, monkeypatch):
    original_send, estimates = Graph.send, []

    def spy_send(graph, states):
        plan = states.frame._jdf.queryExecution().optimizedPlan()
        estimates.append(plan.stats().sizeInBytes())
        assert estimates[-1] < 1 << 30
        return original_send(graph, states)

    monkeypatch.setattr(Graph, "send", spy_send)
    edges = [
        (a, b, 1)
        for start in (0, 5)
        for a, b in combinations(range(start, start + 5), 2)
    ]
    community = dict(louvain(make_links(spark, [*edges, (4, 5, 1)])).collect())
    assert len(estimates) > 3
    assert [community[vertex] == community[0] for vertex in range(10)] == [True] * 5 + [
        False
    ] * 5


def test_with_state_joins_receiver_state_at_hub(spark, at_scale):
    with Graph(make_links(spark, [(0, leaf, 1) for leaf in range(1, 30)])) as graph:
        states = measure(graph.vertices().select("id", "degree"))
        messages = graph.send(states).select("id", "sender")
        rows = graph.with_state(messages, states).collect()
    assert_same_rows(
        rows, [row for n in range(1, 30) for row in ((0, n, 29), (n, 0, 1))]
    )


def test_large_groups_match_full_pairwise_expansion(spark):
    rng = random.Random(0)
    ids = [f"v{i:02}" for i in range(60)]
    members = {
        tuple(sorted(rng.sample(ids, rng.choice([2, 2, 3, 9])))) for _ in range(40)
    }
    rows = [(list(group), rng.randint(1, 3)) for group in sorted(members)]
    groups = frame(spark, "members array<string>, weight bigint", rows)
    labels = frame(
        spark, "id string, label string", [(v, rng.choice("abc")) for v in ids]
    )
    seeds = labels.filter("id < 'v15'")

    with GroupGraph(groups, max_paired=3) as hub_graph, GroupGraph(
        groups
    ) as pairwise_graph:
        for operation in (
            GroupGraph.vertices,
            lambda graph: graph.inside_shares(measure(labels)),
            lambda graph: graph.inflows(measure(labels), F.ascii("label"))
            .groupBy("id")
            .sum(),
            lambda graph: spread(graph, seeds, GroupGraph.heaviest_labels),
            lambda graph: spread(
                graph, seeds.toDF("id", "sender"), GroupGraph.least_senders
            ),
        ):
            assert_same_rows(
                operation(hub_graph).collect(), operation(pairwise_graph).collect()
            )


def test_large_group_edge_count_is_linear_in_group_size(spark):
    members = [f"a{i:04}" for i in range(2000)]
    rows = [(members, 1), ([members[0], "b"], 1)]
    with GroupGraph(
        frame(spark, "members array<string>, weight bigint", rows)
    ) as graph:
        assert (graph.edges.count(), graph.links_with_hubs().count()) == (2, 2001)
    tracks = frame(spark, "id_artists string", [[str(members)], [str(["x", "y"])]])
    communities = (
        collaborations.artist_communities(tracks).drop("artist_id").distinct().collect()
    )
    assert_same_rows(communities, [(members[0], 2000, 1.0), ("x", 2, 1.0)])


def test_artist_communities_have_high_modularity(sample, sample_links):
    rows = collaborations.artist_communities(
        sample.unique_tracks("id_artists")
    ).collect()
    community = {row.artist_id: row.community_id for row in rows}
    volume = Counter()
    internal = Counter()
    community_volume = Counter()
    for src, dst, weight in sample_links:
        for artist in (src, dst):
            volume[artist] += weight
            community_volume[community[artist]] += weight
            internal[artist] += weight * (community[src] == community[dst])

    sizes = Counter(community.values())
    assert len(rows) == len(volume)
    for row in rows:
        assert community[row.community_id] == row.community_id <= row.artist_id
        assert row.community_size == sizes[row.community_id]
        assert row.inside_share == pytest.approx(
            internal[row.artist_id] / volume[row.artist_id]
        )
    expected_coverage = sum(
        (vol / volume.total()) ** 2 for vol in community_volume.values()
    )
    assert internal.total() / volume.total() - expected_coverage > 0.8

"""Tests for connected components and feed overlap on graph topologies not covered by the datasets."""

import random
from collections import defaultdict
from itertools import combinations, pairwise

import pytest

from feedloom.operators import overlap
from feedloom.operators.components import connected_components
from feedloom.operators.overlap import find_overlapping_feeds
from feedloom.workspace import scratch
from tests.helpers import collect_row_counts


def compute_components_and_passes(spark, edges):
    writes, components = [], defaultdict(list)
    with scratch(spark) as materialize:

        def materialize_spy(df):
            writes.append(df)
            return materialize(df)

        edges_df = spark.createDataFrame(edges, "node int, neighbour int")
        for node, label in connected_components(edges_df, materialize_spy).collect():
            components[label].append(node)
    return sorted(map(sorted, components.values())), len(writes) // 2 - 1


def test_long_chain_converges_in_few_passes(spark):
    chain = range(2000)
    star = range(5000, 7000)
    pair = (9000, 9001)
    edges = [
        *pairwise(chain),
        *[(star[-1], leaf) for leaf in star],
        pair,
        pair,
        (9999, 9999),
    ]
    components, n_passes = compute_components_and_passes(spark, edges)
    assert components == [list(chain), list(star), list(pair)]
    assert n_passes < 29


def test_star_graph_converges_within_two_passes(spark):
    components, n_passes = compute_components_and_passes(
        spark, [(77, leaf) for leaf in range(5000)]
    )
    assert components == [list(range(5000))] and n_passes <= 2


def compute_overlaps(spark, ids_by_feed, min_shared):
    rows = [
        (feed, entry_id)
        for feed, ids in ids_by_feed.items()
        for entry_id in [*ids, *ids, None]
    ]
    return collect_row_counts(
        find_overlapping_feeds(
            spark.createDataFrame(rows, "feed string, id string"), min_shared
        )
    )


def brute_force_overlaps(ids_by_feed, min_shared):
    return {
        (
            a,
            b,
            len(ids_by_feed[a]),
            len(ids_by_feed[b]),
            len(ids_by_feed[a] & ids_by_feed[b]),
        ): 1
        for a, b in combinations(sorted(ids_by_feed), 2)
        if len(ids_by_feed[a] & ids_by_feed[b]) >= min_shared
    }


@pytest.mark.parametrize("min_shared", [1, 2, 5])
def test_overlap_matches_brute_force(spark, min_shared):
    rng = random.Random(min_shared)
    ids_by_feed = {
        f"feed-{i}": {""}
        | {str(int(rng.paretovariate(0.6))) for _ in range(rng.randrange(25))}
        for i in range(60)
    }
    assert compute_overlaps(spark, ids_by_feed, min_shared) == brute_force_overlaps(
        ids_by_feed, min_shared
    )


@pytest.mark.parametrize("n_pinned", [4, 6])
def test_overlap_includes_ids_shared_by_all_feeds(spark, n_pinned):
    pinned_ids = {f"pinned-{i}" for i in range(n_pinned)}
    ids_by_feed = {f"feed-{i}": pinned_ids | {f"story-{i // 2}"} for i in range(300)}
    assert compute_overlaps(spark, ids_by_feed, 5) == brute_force_overlaps(
        ids_by_feed, 5
    )


def test_shared_story_pool_generates_few_candidate_pairs(spark, monkeypatch):
    rng = random.Random(0)
    story_ids = [f"story-{i}" for i in range(40)]
    ids_by_feed = {
        f"feed-{i}": set(rng.sample(story_ids, 30 if i < 2 else 6)) for i in range(500)
    }
    candidate_counts = []
    original_add_held_back = overlap._add_held_back

    def add_held_back_spy(pairs_df, shared_df):
        candidate_counts.append(pairs_df.count())
        return original_add_held_back(pairs_df, shared_df)

    monkeypatch.setattr(overlap, "_add_held_back", add_held_back_spy)
    assert compute_overlaps(spark, ids_by_feed, 5) == brute_force_overlaps(
        ids_by_feed, 5
    )
    assert candidate_counts[0] < 4000

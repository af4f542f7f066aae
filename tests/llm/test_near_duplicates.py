import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from feedloom.llm import linking, near_duplicates
from feedloom.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from feedloom.llm.odd_sketch import Similarity
from feedloom.llm.queries import near_duplicate_groups
from feedloom.workspace import scratch
from tests.helpers import table, collect_row_counts
from tests.llm.samples import EDGE_CASE_TEXTS, make_corpus, random_words


def brute_force(rows):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        return {
            tuple(words[i : i + 5])
            for i in range(max(len(words) - 4, min(len(words), 1)))
        }

    shingles_by_doc = {
        doc_id: get_shingles(text) for doc_id, text in rows if doc_id is not None
    }
    neighbours = defaultdict(list)
    for (a, shingles_a), (b, shingles_b) in combinations(shingles_by_doc.items(), 2):
        n_shared = len(shingles_a & shingles_b)
        if n_shared and 4 * n_shared >= 3 * (
            len(shingles_a) + len(shingles_b) - n_shared
        ):
            neighbours[a].append(b)
            neighbours[b].append(a)
    component = {None: None}
    for root_id in sorted(shingles_by_doc):
        queue = [root_id]
        for doc_id in queue:
            if doc_id not in component:
                component[doc_id] = root_id
                queue += neighbours[doc_id]
    return [
        (n, len(get_shingles(text)), component[n], component[n] == n)
        for n, text in rows
    ]


def make_edge_case_corpus():
    """Generate rows that exercise near-duplicate detection.

    Includes clusters near the similarity threshold, a transitive chain, a shared passage,
    exact duplicates and edge-case texts.
    """
    rng = random.Random(4)
    texts = []
    for n_copies, n_edits in [(70, 1), (90, 2), (40, 3)]:
        base = random_words(rng, 100)
        for _copy in range(n_copies):
            edit_positions = rng.sample(range(100), n_edits)
            texts.append(
                [
                    f"{rng.random()}" if n in edit_positions else w
                    for n, w in enumerate(base)
                ]
            )
    chain_words = random_words(rng, 500)
    passage = random_words(rng, 60)
    threshold_words = random_words(rng, 8)
    texts += [chain_words[start : start + 100] for start in range(0, 400, 12)]
    texts += [passage + random_words(rng, rng.randint(5, 30)) for _ in range(40)]
    texts += [
        threshold_words,
        threshold_words[:7],
        threshold_words[:6],
        *[texts[0]] * 60,
    ]
    texts = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS * 2,
        "A b\tC",
        "a B c",
        "a b c d",
        "É",
        "é",
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts, -50))
    return [*rows, *rows[:5], (None, "a b c")]


def test_matches_brute_force_with_small_blocks_and_no_broadcast(
    spark, large_lookups, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "BLOCK_NODES", 16)
    rows = make_edge_case_corpus()
    assert collect_row_counts(
        group_near_duplicates(make_corpus(spark, rows))
    ) == Counter(brute_force(rows))


@pytest.mark.parametrize(
    "rows", [[], [(3, "a b"), (1, "A  b"), (2, None), (4, ""), (None, "a b")]]
)
def test_keeps_lowest_doc_id_per_group(spark, rows):
    docs_df = make_corpus(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_row_counts(deduped_df.select("doc_id", "text")) == Counter(rows[1:])


def test_finds_connected_components_when_graph_exceeds_task_limit(spark, monkeypatch):
    monkeypatch.setattr(linking, "LINKS_PER_TASK", 0)
    edges = [(n, n + 2) for n in range(10)]
    with scratch(spark) as materialize:
        edges_df = materialize(
            spark.createDataFrame(edges, "node long, neighbour long")
        )
        components = dict(
            linking.find_connected_components(edges_df, materialize).collect()
        )
    assert components == {n: n % 2 for n in range(12)}


def test_small_graph_is_not_coalesced_to_one_partition(spark, monkeypatch):
    edges = [(n, n + 2) for n in range(10)] + [(0, 4), (4, 0)]
    with scratch(spark) as materialize:
        edges_df = materialize(
            spark.createDataFrame(edges, "node long, neighbour long")
        ).repartition(3)
        partition_counts = []
        map_in_arrow = type(edges_df).mapInArrow

        def map_in_arrow_spy(df, *args):
            partition_counts.append(df.rdd.getNumPartitions())
            return map_in_arrow(df, *args)

        monkeypatch.setattr(type(edges_df), "mapInArrow", map_in_arrow_spy)
        components = dict(
            linking.find_connected_components(edges_df, materialize).collect()
        )
    assert partition_counts == [3]
    assert components == {n: n % 2 for n in range(12)}


@pytest.mark.parametrize(("n_shared", "error"), [(750, 0.035), (950, 0.02)])
def test_odd_sketch_estimates_high_jaccard_similarity_within_tolerance(n_shared, error):
    similarity = Similarity()
    rng = np.random.default_rng(0)
    hamming_distances = []
    for _pair in range(300):
        union = rng.integers(0, 2**63, 1000).astype(np.uint64)
        samples = [similarity.samples(union), similarity.samples(union[:n_shared])]
        bands, sketches = similarity.fold(np.stack(samples))
        assert (bands[0] == bands[1]).any()
        hamming_distances.append(
            int(np.bitwise_count((sketches[0] ^ sketches[1]).view(np.uint64)).sum())
        )
    estimates = similarity.estimate(np.array(hamming_distances))
    assert estimates.mean() == pytest.approx(n_shared / 1000, abs=0.006)
    assert (
        estimates.std() < error
        and similarity.may_be_similar(np.array(hamming_distances)).all()
    )


def test_query_matches_brute_force(spark, data_root):
    rows = [
        (row["doc_id"], row["text"])
        for row in table(data_root / "sf0.001", "documents")
    ]
    assert collect_row_counts(
        near_duplicate_groups(spark, data_root / "sf0.001")
    ) == Counter(brute_force(rows))

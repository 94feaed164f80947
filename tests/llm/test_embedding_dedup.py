from collections import Counter

import numpy as np
import pytest

from tests.llm.helpers import reference_components, with_conflicting_columns
from txrisk.llm.embedding_dedup import (
    GraphSettings,
    search_with_recall_audit,
    embedding_groups,
)
from txrisk.llm.small_world import NO_NODE, SmallWorld

SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.fixture(scope="module")
def graph():
    vectors = l2_normalize(np.random.default_rng(1).normal(size=(2_500, 48))).astype(
        np.float32
    )
    return SmallWorld.build(vectors, links=8, beam=24)


def make_near_duplicates(vectors: np.ndarray) -> np.ndarray:
    noise = np.random.default_rng(2).normal(scale=0.04, size=vectors.shape)
    return l2_normalize(vectors + noise).astype(np.float32)


def test_graph_layers_have_expected_sizes_and_distinct_neighbours(graph):
    assert [len(layer) for layer in graph.layers] == [2_500, 312, 39, 4]
    for layer in graph.layers:
        for node, row in enumerate(layer.tolist()):
            neighbours = [neighbour for neighbour in row if neighbour != NO_NODE]
            assert 0 < len(neighbours) == len(set(neighbours) - {node})
            assert max(neighbours) < len(layer)


def test_beam_width_increases_until_recall_target_is_met(graph):
    queries = make_near_duplicates(graph.vectors)
    query_ids = np.arange(len(graph.vectors))
    baseline_rows, _ = graph.search(queries, beam=1, lowest=0.9)
    rows, nodes, recall = search_with_recall_audit(
        graph, query_ids, queries, 0.9, GraphSettings(first_beam=1)
    )
    assert len(baseline_rows) < 0.8 * len(query_ids) and len(rows) > 0.93 * len(
        query_ids
    )
    assert recall >= 0.95 and (rows == nodes).all()


def test_disconnected_graph_falls_back_to_full_scan(graph):
    vectors = graph.vectors[:40]
    query_ids = np.arange(40)
    disconnected = SmallWorld(vectors, [np.full((40, 4), NO_NODE, np.int32)])
    rows, nodes, recall = search_with_recall_audit(
        disconnected, query_ids, make_near_duplicates(vectors), 0.9, GraphSettings()
    )
    assert rows.tolist() == nodes.tolist() == query_ids.tolist() and recall == 1


def test_groups_across_shards_match_brute_force(spark):
    rng = np.random.default_rng(3)
    originals = rng.normal(size=(700, 32))
    near_duplicates = originals[:150] + rng.normal(scale=0.45, size=(150, 32))
    dense_cluster = originals[200] + rng.normal(scale=0.25, size=(350, 32))
    angles = np.arange(6)[:, None] * 0.4
    chain = np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1]
    vectors = rng.permutation(
        np.vstack(
            [originals, near_duplicates, dense_cluster, chain, [originals[0]] * 60]
        )
    )

    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9
    groups = reference_components(range(len(vectors)), np.argwhere(adjacency).tolist())
    expected = [
        (i, adjacency[i].sum() - 1, root, i == root) for i, root in groups.items()
    ]
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    rows = embedding_groups(
        df, settings=GraphSettings(shard_rows=400, recall=1)
    ).collect()
    assert sorted(row[:4] for row in rows) == expected
    assert max(row.n_links for row in rows) > 300


def test_handles_edge_case_rows(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [
        None,
        None,
        [],
        [0.0, -0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, nan],
        [inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (10, [3.0, 4.0]),
        (11, [3e200, 4e200]),
        (12, [3e-200, 4e-200]),
    ]
    rows += [
        (13, [-3.0, -4.0]),
        (14, [3.0, 4.0, 0.0]),
        (15, [7.0]),
        (15, [7.0]),
        (None, [2.0]),
    ]
    actual = embedding_groups(
        with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    ).collect()
    expected = [(i, 0, i, True) for i in (*range(8), 13, 14)] + [(15, 2, 15, True)] * 2
    expected += [
        (10, 2, 10, True),
        (11, 2, 10, False),
        (12, 2, 10, False),
        (None, 2, 15, False),
    ]
    assert Counter(row[:4] for row in actual) == Counter(expected)


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    assert embedding_groups(empty_df).collect() == []
    with pytest.raises(ValueError, match="threshold"):
        embedding_groups(empty_df, threshold=1.5)

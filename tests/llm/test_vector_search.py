"""Tests for exact and approximate vector search against a brute-force reference."""

import math
from pathlib import Path

import numpy as np
import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpora import query_definition, make_embeddings_df
from tests.tables import read_rows
from tillroll.llm import exact_search, graph_search
from tillroll.llm.exact_search import (
    PivotTable,
    choose_pivots,
    pivot_distances,
    search_exactly,
    top_inner_products,
)
from tillroll.llm.graph_search import (
    find_neighbours_at_recall,
    find_nearest_neighbours,
    search_approximately,
)
from tillroll.llm.neighbour_graph import NNDescentConfig, build_neighbour_graph
from tillroll.storage.scratch import IterationCheckpointer

INVALID_VECTORS = [
    (-1, None),
    (-2, [1.0, None, 0.0]),
    (-3, [math.nan, 1.0]),
    (-4, [math.inf, 1.0]),
    (None, [1.0] * 3),
]
ZERO_VECTORS = [(-5, [0.0, -0.0, 0.0]), (-6, [])]


def brute_force_top_k(
    queries: list[tuple], candidates: list[tuple], k: int, score_fn
) -> list[tuple]:
    expected = []
    for query_id, query in queries:
        ranked = sorted(
            (-score_fn(query, vector), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], start=1)
        ]
    return expected


def dot(one, other) -> float:
    return sum(x * y for x, y in zip(one, other, strict=False))


def cosine(one, other) -> float:
    return dot(one, other) / math.sqrt(dot(one, one) * dot(other, other))


def recall(actual: list, expected: list[tuple]) -> float:
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def make_clustered_vectors(
    count: int, dim: int, num_clusters: int, cluster_std: float
) -> np.ndarray:
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(num_clusters, dim))[
        rng.integers(num_clusters, size=count)
    ]
    return (centres + rng.normal(0, cluster_std, (count, dim))).astype(np.float32)


def test_exact_search_matches_definition(spark, corpus_dir):
    assert_same_rows(
        search_exactly(spark, corpus_dir),
        query_definition(corpus_dir, "search_exactly"),
    )


@pytest.mark.parametrize("count", [0, 1, 150])
def test_exact_search_ranks_ties_and_edge_case_vectors_across_blocks(
    spark, draw, monkeypatch, count
):
    def quantized_dot(one, other) -> int:
        return dot(*([math.floor(4 * x) for x in vector] for vector in (one, other)))

    monkeypatch.setattr(exact_search, "BLOCK_COMPONENTS", 180)
    rows = [
        (vec_id, draw.choices([-3.0, -0.125, 0.0, 0.5, 1e6], k=draw.choice([2, 3, 3])))
        for vec_id in range(count)
    ]
    rows += ZERO_VECTORS * bool(count)
    embeddings_df = make_embeddings_df(spark, rows + INVALID_VECTORS)
    assert_same_rows(
        top_inner_products(embeddings_df, embeddings_df, k=5, scale=4, pivots=4),
        brute_force_top_k(rows, rows, 5, quantized_dot),
    )


def test_pivot_bounds_prune_most_candidates_on_clustered_data():
    vectors = np.floor(256 * make_clustered_vectors(4_000, 16, 40, 0.05)).astype(
        np.int64
    )
    distances = pivot_distances(vectors, choose_pivots(vectors[:500], 32))
    table = PivotTable(np.arange(len(vectors)), vectors, distances)
    for query, query_distances in zip(vectors[:20], distances, strict=False):
        assert (table.upper_bounds(query, query_distances) >= vectors @ query).all()
        ids, _, num_evaluated = table.search(-1, query, query_distances, 5)
        assert ids.tolist() == np.argsort(-vectors @ query, kind="stable")[:5].tolist()
        assert num_evaluated < len(vectors) / 4


def test_pivot_distances_raises_on_potential_overflow():
    with pytest.raises(OverflowError):
        pivot_distances(np.array([[2**32, 0]]), np.zeros((1, 2), np.int64))


def test_graph_search_has_high_recall_and_exact_cosine_scores(spark, corpus_dir):
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_rows(corpus_dir, "embeddings")
    }
    neighbours = search_approximately(spark, corpus_dir).collect()
    rows = list(vectors.items())
    assert (
        recall(
            neighbours,
            brute_force_top_k(
                [row for row in rows if row[0] % 50 == 0], rows, 5, cosine
            ),
        )
        >= 0.95
    )
    expected_scores = [
        cosine(vectors[row.query_id], vectors[row.vec_id]) for row in neighbours
    ]
    assert [row.score for row in neighbours] == pytest.approx(
        expected_scores, abs=1e-12
    )


def test_unindexed_queries_have_high_recall_across_shards(spark):
    vectors = list(enumerate(make_clustered_vectors(3_040, 12, 10, 0.6).tolist()))
    queries = vectors[:40]
    rows = vectors[40:] + [(10_000 + i, vectors[50][1]) for i in range(1_500)]
    graph = build_neighbour_graph(
        make_embeddings_df(spark, rows), NNDescentConfig(degree=12)
    )
    assert graph.shards > 1 and graph.nodes.count() == 3_000
    assert graph.nodes.filter("size(links) > 24").isEmpty()
    neighbours = find_nearest_neighbours(
        make_embeddings_df(spark, queries), graph, k=5, beam=24
    ).collect()
    measured_recall = graph_search.recall(
        make_embeddings_df(spark, queries), graph, k=5, beam=24
    )
    assert (
        recall(neighbours, brute_force_top_k(queries, rows, 5, cosine))
        == pytest.approx(measured_recall)
        and measured_recall >= 0.9
    )


def test_low_recall_widens_beam_and_warns_at_max_width(spark, monkeypatch):
    vectors = list(enumerate(make_clustered_vectors(830, 24, 1, 30.0).tolist()))
    queries_df = make_embeddings_df(spark, vectors[:30])
    rows = vectors[30:]
    expected = brute_force_top_k(vectors[:30], rows, 5, cosine)
    graph = build_neighbour_graph(
        make_embeddings_df(spark, rows), NNDescentConfig(degree=8)
    )
    with monkeypatch.context() as patch, pytest.warns(UserWarning, match="recall of 0"):
        patch.setattr(graph_search, "WIDEST_BEAM", 6)
        assert (
            recall(
                find_neighbours_at_recall(queries_df, graph, k=5, beam=6).collect(),
                expected,
            )
            < graph_search.LEAST_RECALL
        )
    assert (
        recall(
            find_neighbours_at_recall(queries_df, graph, k=5, beam=6).collect(),
            expected,
        )
        >= graph_search.LEAST_RECALL
    )


@pytest.mark.parametrize("count", [0, 1, 12])
def test_graph_search_matches_brute_force_on_small_input_with_duplicates(spark, count):
    rows = [(0, [1.0, 2.0]), (1, [-1.0, 0.5, 3.0]), (2, [1e30, 1e29, 0.0])]
    rows += [(vec_id, [0.0, 1.0, 1.0]) for vec_id in range(9, 18)]
    embeddings_df = make_embeddings_df(
        spark, rows[:count] * 2 + INVALID_VECTORS + ZERO_VECTORS
    )
    neighbours_df = find_neighbours_at_recall(
        embeddings_df, build_neighbour_graph(embeddings_df), k=5
    )
    assert_same_rows(
        neighbours_df, brute_force_top_k(rows[:count], rows[:count], 5, cosine)
    )


def test_checkpointer_cleans_up_shuffle_files(spark):
    local_dirs = [
        Path(local_dir.getPath())
        for local_dir in spark._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirs()
    ]
    existing_files = {
        file for local_dir in local_dirs for file in local_dir.glob("*/shuffle_*")
    }
    with IterationCheckpointer() as checkpointer:
        checkpointed_df = checkpointer.store(
            spark.range(100).repartition(3).selectExpr("id % 7").distinct()
        )
        assert {
            file for local_dir in local_dirs for file in local_dir.glob("*/shuffle_*")
        } <= existing_files
        assert checkpointed_df.count() == 7


def test_batched_search_matches_unbatched_and_stale_checkpoints_are_removed(
    spark, checkpoint_dir, monkeypatch
):
    vectors = list(enumerate(make_clustered_vectors(210, 8, 1, 30.0).tolist()))
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    queries_df = make_embeddings_df(spark, vectors[:10])
    embeddings_df = make_embeddings_df(spark, vectors[10:])
    graph = build_neighbour_graph(embeddings_df, NNDescentConfig(degree=12))
    unbatched_rows = find_nearest_neighbours(queries_df, graph, k=5, beam=12).collect()
    assert len(set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints) <= 5
    monkeypatch.setattr(graph_search, "WAVE_PLACES", 60)
    monkeypatch.setattr(graph_search, "PLACES_PER_NODE", 0)
    assert sorted(
        find_nearest_neighbours(queries_df, graph, k=5, beam=12).collect()
    ) == sorted(unbatched_rows)

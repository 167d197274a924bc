"""Test sketch guarantees, and check near-duplicate groups against a brute-force pairwise comparison."""

from itertools import combinations

import numpy as np
import pytest

from tests.brute_force import compute_hop_distances, build_adjacency
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    query_definition,
    make_documents_df,
    split_lowercase_words,
)
from tillroll.llm import near_duplicates
from tillroll.llm.arrays import mix64
from tillroll.llm.near_duplicates import find_near_duplicates, group_near_duplicates
from tillroll.llm.sketches import (
    SimilarityConfig,
    fast_sketches,
    min_symmetric_differences,
    parity_bitmaps,
)


def hash_sets(sets: list) -> tuple[np.ndarray, np.ndarray]:
    return mix64(
        np.array([element for elements in sets for element in elements], np.uint64)
    ), np.array(list(map(len, sets)))


def brute_force_near_duplicates(rows: list[tuple], shingle_size: int) -> list[tuple]:
    def build_shingles(words: list[bytes]) -> set:
        return {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    doc_shingles = [
        (doc_id, build_shingles(split_lowercase_words(text))) for doc_id, text in rows
    ]
    pairs = combinations(
        [row for row in doc_shingles if row[0] is not None and row[1]], 2
    )
    adjacency = build_adjacency(
        [id_a, id_b]
        for (id_a, a), (id_b, b) in pairs
        if 100 * len(a & b) >= 80 * len(a | b)
    )
    canonical_ids = {
        doc_id: min(compute_hop_distances(doc_id, adjacency))
        for doc_id, _ in doc_shingles
    }
    return [
        (doc_id, len(shingles), canonical_ids[doc_id], canonical_ids[doc_id] == doc_id)
        for doc_id, shingles in doc_shingles
    ]


def make_passage(prefix: str, start: int, stop: int) -> str:
    return " ".join(f"{prefix}{index}" for index in range(start, stop)) + " "


@pytest.mark.parametrize("size", [1, 20, 600])
def test_sketches_fill_all_bins_and_estimate_jaccard_similarity(size):
    sets = [
        range(5 * size * pair + shift, 5 * size * (pair + 1))
        for pair in range(200)
        for shift in (0, size)
    ]
    sketches = fast_sketches(*hash_sets([*sets, [7]]), bins=128)
    match_rates = (sketches[:-1:2] == sketches[1::2]).mean(axis=1)
    assert (sketches >> 48).max() < 2 * 128
    assert match_rates.mean() == pytest.approx(0.8, abs=0.01)
    assert match_rates.std() < 1.15 * (0.8 * 0.2 / 128) ** 0.5
    assert (fast_sketches(*hash_sets(sets[3:4]), bins=128) == sketches[3]).all()


def test_bitmap_lower_bound_holds_and_is_tight_for_small_symmetric_differences(draw):
    sets = [
        set(draw.sample(range(size + size // 8), size))
        for size in [1, 15, 16, 17, 250, 260] * 6
    ]
    left_indices, right_indices = np.array(list(combinations(range(len(sets)), 2))).T
    lower_bounds = min_symmetric_differences(
        *parity_bitmaps(*hash_sets(sets)), left_indices, right_indices
    )
    exact = np.array(
        [
            len(sets[left] ^ sets[right])
            for left, right in zip(left_indices, right_indices, strict=True)
        ]
    )
    assert (lower_bounds <= exact).all() and lower_bounds[
        exact < 80
    ].sum() > 0.9 * exact[exact < 80].sum()


def test_groups_match_sql_definition(spark, larger_data_dir):
    assert_same_rows(
        group_near_duplicates(spark, larger_data_dir),
        query_definition(larger_data_dir, "group_near_duplicates"),
    )


def test_matches_brute_force_on_edge_cases_transitive_chains_and_threshold_boundary(
    spark,
):
    texts = [make_passage("c", 4 * step, 4 * step + 44) for step in range(15)] + [
        "a b c",
        "A  b\nC",
        "a b c d",
    ]
    for pair in range(40):
        texts += [
            make_passage(f"p{pair}-", 0, 54),
            make_passage(f"p{pair}-", 0, 44 - pair % 2),
        ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS, (None, "one")]
    assert_same_rows(
        find_near_duplicates(make_documents_df(spark, rows)),
        brute_force_near_duplicates(rows, 5),
    )
    assert find_near_duplicates(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    "telling_buckets",
    [near_duplicates._TELLING_BUCKETS, 1_000],
    ids=["stars", "tiles alone"],
)
def test_skewed_buckets_yield_all_matches_with_few_candidate_pairs(
    spark, draw, monkeypatch, telling_buckets
):
    def count_and_verify(pairs, *args):
        candidate_counts.append(pairs.count())
        return original_verify(pairs, *args)

    candidate_counts = []
    original_verify = near_duplicates._confirmed
    for name, value in {
        "BLOCK": 16,
        "_TELLING_BUCKETS": telling_buckets,
        "_confirmed": count_and_verify,
    }.items():
        monkeypatch.setattr(near_duplicates, name, value)
    texts = [make_passage("x", 0, 30)] * 150
    texts += [make_passage("n", 0, 60) + f"end{index}" for index in range(120)]
    texts += [make_passage("n", 10, 70) + f"end{index}" for index in range(60)]
    texts += [
        make_passage("s", 0, 50) + make_passage(f"own{index}-", 0, draw.randint(4, 30))
        for index in range(120)
    ]
    draw.shuffle(texts)
    rows = list(enumerate(texts))
    assert_same_rows(
        find_near_duplicates(make_documents_df(spark, rows), SimilarityConfig(words=2)),
        brute_force_near_duplicates(rows, 2),
    )
    assert sum(candidate_counts) < 5 * len(rows)

"""Test the search jobs for item names and receipt scans against brute-force implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tests.brute_force import (
    compute_hop_distances,
    jaccard,
    build_adjacency,
    find_one_edit_pairs,
)
from tests.comparison import assert_same_rows, query_definition
from tests.tables import make_input_df, make_receipt_line, read_rows
from tillroll.plans.categories.suggestions import suggest_keywords
from tillroll.plans.names.misreadings import name_variant_clusters, spread_categories
from tillroll.plans.quality.rescans import near_duplicate_scans, find_rescanned_receipts


@pytest.fixture(scope="module")
def spellings(data_dir):
    names = {
        (row["file_id"], row["line_no"]): row["item_name"]
        for row in read_rows(data_dir, "receipt_lines_b")
    }
    return Counter(
        name.lower() for name in names.values() if name and len(name.lower()) >= 8
    )


@pytest.fixture(scope="module")
def neighbours(spellings):
    return build_adjacency(find_one_edit_pairs(spellings))


def test_name_variants_map_to_most_frequent_spelling_in_cluster(
    spark, data_dir, spellings, neighbours
):
    expected = []
    for name, line_count in spellings.items():
        cluster = compute_hop_distances(name, neighbours)
        expected.append(
            (
                name,
                line_count,
                min(cluster, key=lambda variant: (-spellings[variant], variant)),
                len(cluster),
            )
        )
    assert_same_rows(name_variant_clusters(spark, data_dir), expected)


def test_labels_propagate_from_nearest_classified_spelling(
    spark, data_dir, spellings, neighbours
):
    matched = query_definition(
        data_dir,
        "classify_longest",
        "SELECT item_name, category, type FROM {} WHERE matches > 0",
    )
    labels_by_name = {name.lower(): labels for name, *labels in matched}
    expected = []
    for name in spellings.keys() - labels_by_name.keys():
        distances = compute_hop_distances(name, neighbours)
        sources = [
            (hops, variant, *labels_by_name[variant])
            for variant, hops in distances.items()
            if variant in labels_by_name
        ]
        expected.append((name, *min(sources, default=(None, None, "Other", "Other"))))
    assert any(hops for _, hops, *_ in expected)
    assert_same_rows(spread_categories(spark, data_dir), expected)


def test_keyword_suggestions_greedily_maximize_line_coverage(spark, data_dir):
    unmatched = {
        name
        for name, *_ in query_definition(
            data_dir, "classify_longest", "FROM {} WHERE matches = 0"
        )
    }
    purchases = query_definition(
        data_dir, "purchases", "SELECT item_name, cents FROM {}"
    )
    uncovered = [
        (name.lower(), cents) for name, cents in purchases if name in unmatched
    ]
    candidates = sorted(
        {name[:6] for name, _ in uncovered if len(name) >= 6 and name[:6].isalpha()}
    )
    expected = []
    for rank in range(1, 21):
        keyword = max(
            candidates,
            key=lambda candidate: sum(candidate in name for name, _ in uncovered),
        )
        covered_cents = [cents for name, cents in uncovered if keyword in name]
        uncovered = [(name, cents) for name, cents in uncovered if keyword not in name]
        expected.append(
            (rank, keyword, len(covered_cents), sum(covered_cents), len(uncovered))
        )
    assert_same_rows(
        suggest_keywords(spark, data_dir),
        [suggestion for suggestion in expected if suggestion[2]],
    )


def assert_high_recall(result_df, expected_pairs: set[tuple]) -> None:
    actual_pairs = [tuple(row) for row in result_df.collect()]
    assert (
        len(actual_pairs)
        == len(set(actual_pairs))
        >= len(expected_pairs) * 95 // 100
        > 0
    )
    assert (
        {pair for pair in expected_pairs if pair[-1] == 1}
        <= set(actual_pairs)
        <= expected_pairs
    )


def test_detects_rescans_in_sample_data_with_exact_similarity(spark, larger_data_dir):
    expected_pairs = set(query_definition(larger_data_dir, "similar_scans"))
    assert_high_recall(near_duplicate_scans(spark, larger_data_dir), expected_pairs)


def test_detects_rescans_at_threshold_and_among_many_duplicates(spark):
    rng, scans = random.Random(3), defaultdict(set)
    for receipt_no in range(150):
        shared_items = {
            (f"item {rng.randrange(500)}", float(price)) for price in range(7)
        }
        scans[1, 2 * receipt_no] = shared_items | {("misread", 1.0)}
        scans[1, 2 * receipt_no + 1] = shared_items | {
            ("misread", 2.0),
            ("smudge", 1.0),
        }
    scans |= {(1, 1000 + i): scans[1, 0] for i in range(12)}
    scans |= {
        (2, 2000): scans[1, 0],
        (2, 2001): {("short", 1.0)},
        (2, 2002): {("short", 1.0)},
    }
    rows = [
        make_receipt_line(
            file_id,
            line_no,
            name and name.upper() if file_id % 2 else name,
            price,
            household_id=household_id,
        )
        for (household_id, file_id), items in scans.items()
        for line_no, (name, price) in enumerate(
            [*items, *items, (None, 1.0), ("no price", None)]
        )
    ]
    pairs = [
        (left, right)
        for left, right in combinations(sorted(scans), 2)
        if left[0] == right[0]
    ]
    scored_pairs = {
        (*left, right[1], jaccard(scans[left], scans[right]))
        for left, right in pairs
        if len(scans[left]) >= 5
    }
    result_df = find_rescanned_receipts(make_input_df(spark, "receipt_lines_b", rows))
    assert_high_recall(result_df, {pair for pair in scored_pairs if pair[-1] >= 0.7})

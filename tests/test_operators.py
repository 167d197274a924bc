"""Test the distributed operators against plain Python on skewed data, where a third or more of the rows share a key."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from fractions import Fraction
from itertools import accumulate, combinations, groupby, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.brute_force import (
    compute_hop_distances,
    jaccard,
    build_adjacency,
    find_one_edit_pairs,
)
from tests.comparison import assert_same_rows
from tillroll.operators import copies, itemsets, joins, ordering
from tillroll.operators.graph import connected_components, find_nearest_sources
from tillroll.operators.quantiles import exact_quantiles
from tillroll.operators.similarity import jaccard_similarity_join, find_one_edit_cliques


@pytest.fixture
def draw():
    return random.Random(7)


@pytest.fixture
def skewed(draw):
    """Return (key, id, value) rows in which about half of the keys are 'hot' and some are null."""
    keys = draw.choices(["hot", None, "", *"abcdefg"], [9] + [1] * 9, k=600)
    return [
        (key, row_id, draw.choice([None, *range(-5, 30)]))
        for row_id, key in enumerate(keys)
    ]


@pytest.fixture
def table(spark, skewed):
    return spark.createDataFrame(skewed, "key string, id bigint, value bigint")


@pytest.fixture
def small_tiles(monkeypatch):
    monkeypatch.setattr(joins, "TILE_PAIRS", 20)
    monkeypatch.setattr(joins, "TILE_WIDTH", 4)


def max_partition_fraction(df) -> float:
    partition_sizes = Counter(
        row[0] for row in df.select(F.spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


pytestmark = pytest.mark.usefixtures("large_table_plans")


@pytest.mark.parametrize("broadcast_bytes", [0, joins.BROADCAST_BYTES])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_distributes_hot_key(
    table, skewed, small_tiles, monkeypatch, broadcast_bytes, how
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    counts = Counter(key for key, _, _ in skewed if key != "a")
    lookup_df = table.filter("NOT key <=> 'a'").groupBy("key").count()
    joined_df = joins.lookup_join(table, lookup_df, ["key"], "count", how)
    expected = {
        "inner": [(*row, counts[row[0]]) for row in skewed if row[0] in counts],
        "left": [(*row, counts.get(row[0])) for row in skewed],
        "left_semi": [row for row in skewed if row[0] in counts],
        "left_anti": [row for row in skewed if row[0] not in counts],
    }
    assert_same_rows(joined_df, expected[how])
    assert max_partition_fraction(joined_df) * len(expected[how]) < 0.6 * counts["hot"]


def test_tiled_join_emits_each_pair_once_and_balances_partitions(
    table, skewed, small_tiles
):
    joined_df = joins.tiled_join(
        table.drop("value"),
        table.filter("id < 40").selectExpr("key", "id AS other"),
        ["key"],
    )
    assert_same_rows(
        joined_df,
        [
            (*left[:2], right[1])
            for left in skewed
            for right in skewed[:40]
            if left[0] == right[0]
        ],
    )
    assert max_partition_fraction(joined_df) < 0.25


def test_precedence_join_matches_only_strictly_later_dates(spark, draw):
    days = [
        date.min,
        date.max,
        *(date(2024, 1, 1) + timedelta(draw.randrange(70)) for _ in range(60)),
    ]
    rows = [(i % 2, day) for i, day in enumerate(days)]
    left_df = spark.createDataFrame([*rows, (0, None)], "key int, earlier date")
    assert_same_rows(
        joins.precedence_join(
            left_df, left_df.toDF("key", "later"), ["key"], "earlier", "later"
        ),
        [
            (key, day, later)
            for key, day in rows
            for right_key, later in rows
            if key == right_key and day < later
        ],
    )


def test_bitmaps_filter_out_exactly_the_seen_lines(spark, draw):
    lines = [
        (place, file_id, line_no)
        for place in "AB"
        for file_id in range(-20, 20)
        for line_no in (-1, 0, 63, 64, 2**31 - 1)
    ]
    seen = draw.sample(lines, 150)
    schema = "place string, file_id long, line_no int"
    bitmaps_df = copies.build_line_bitmaps(
        spark.createDataFrame(seen + seen[:1] * 500, schema)
    )
    assert_same_rows(
        copies.filter_unseen_lines(spark.createDataFrame(lines, schema), bitmaps_df),
        set(lines) - set(seen),
    )


@pytest.mark.parametrize("group_by", [[], ["key"]])
def test_number_stored_rows_balances_partitions_without_materializing(
    table, skewed, monkeypatch, group_by
):
    monkeypatch.delattr(ordering, "materialize")
    sorted_rows = sorted(
        skewed, key=lambda row: [(row[i] is not None, row[i]) for i in (0, 2, 1)]
    )
    groups = groupby(sorted_rows, key=lambda row: row[: len(group_by)])
    numbered_df = ordering.number_stored_rows(
        table, ["key", "value", "id"][len(group_by) :], group_by
    )
    assert numbered_df.collect() == [
        (*row, row_no) for _, rows in groups for row_no, row in enumerate(rows, start=1)
    ]
    assert max_partition_fraction(numbered_df) < 0.2


def test_row_numbers_and_running_totals_span_partitions(table, skewed):
    sorted_rows = sorted(
        skewed, key=lambda row: (row[0] is not None, row[0] or "", row[1])
    )
    totals = accumulate(value or 0 for _, _, value in sorted_rows)
    numbered_df = ordering.number_rows(table, ["key", "id"], {"total": "value"})
    assert_same_rows(
        numbered_df,
        [
            (*row, row_no, next(totals))
            for row_no, row in enumerate(sorted_rows, start=1)
        ],
    )
    assert max_partition_fraction(numbered_df) < 0.2


def test_grouped_row_numbers_and_running_min_span_partitions(table, skewed):
    expected_numbered = []
    expected_min = []
    values_by_key = defaultdict(list)
    for row in reversed(skewed):
        values_by_key[row[0]].append(row[2])
        expected_numbered.append((*row, len(values_by_key[row[0]])))
        expected_min.append(
            (
                *row,
                min(
                    (value for value in values_by_key[row[0]] if value is not None),
                    default=None,
                ),
            )
        )
    assert_same_rows(
        ordering.number_in_groups(table, ["key"], [F.desc("id")]), expected_numbered
    )
    assert_same_rows(
        ordering.with_running_min(
            table, ["key"], [F.desc("id")], "least", F.col("value")
        ),
        expected_min,
    )


def test_run_positions_span_partitions(spark):
    rows = list(
        enumerate(
            [None] * 3
            + ["a"]
            + [""] * 2
            + ["long"] * 150
            + list("abba") * 20
            + [None] * 60
        )
    )
    expected = []
    for _, group in groupby(rows, key=lambda row: row[1]):
        run = list(group)
        expected += [(*row, run[0][0], offset) for offset, row in enumerate(run)]
    assert_same_rows(
        ordering.with_run_positions(
            spark.createDataFrame(rows, "id int, key string"), ["id"], ["key"]
        ),
        expected,
    )


def test_quantiles_are_exact_for_clustered_and_negative_values(spark, draw):
    groups = {
        "single": [4.0],
        "equal": [2.5] * 40,
        "crowded": [1 + draw.random() * 1e-6 for _ in range(300)],
        "wide": [
            0.0,
            *(draw.choice([-1, 1]) * 10 ** draw.uniform(-4, 9) for _ in range(201)),
        ],
    }
    probabilities = {"least": 0.0, "p25": 0.25, "median": 0.5, "p99": 0.99, "most": 1.0}
    df = spark.createDataFrame(
        [(key, value) for key in groups for value in groups[key]],
        "key string, value double",
    )
    counts_df = df.groupBy("key", "value").count()
    actual = {
        key: values
        for key, *values in exact_quantiles(
            counts_df, ["key"], "value", probabilities
        ).collect()
    }
    for key, values in groups.items():
        assert actual[key] == pytest.approx(
            [len(values), *np.quantile(values, list(probabilities.values()))], rel=1e-12
        )


def test_connected_components_handles_long_chains(spark, draw):
    cliques = [
        *map(list, pairwise(range(120))),
        *([500, leaf] for leaf in range(400, 480)),
        [700, 701, 702],
    ]
    cliques += [draw.sample(range(1000, 1100), 2) for _ in range(50)]
    members = defaultdict(set)
    for node, component in connected_components(
        spark.createDataFrame(zip(cliques), "members array<bigint>")
    ).collect():
        members[component].add(node)
    adjacency = build_adjacency(cliques)
    assert set(map(frozenset, members.values())) == {
        frozenset(compute_hop_distances(node, adjacency)) for node in adjacency
    }


def test_find_nearest_sources_breaks_ties_by_smallest_source(spark):
    cliques = [*map(list, pairwise(range(11))), [5, 20, 21], [30, 31]]
    sources = {0: "z", 10: "y"}
    hops = {
        source: compute_hop_distances(node, build_adjacency(cliques))
        for node, source in sources.items()
    }
    result_df = find_nearest_sources(
        spark.createDataFrame(zip(cliques), "members array<bigint>"),
        spark.createDataFrame(sources.items(), "id bigint, source string"),
    )
    reachable = hops["z"].keys() - sources.keys()
    assert_same_rows(
        result_df,
        [
            (node, *min((hops[source][node], source) for source in hops))
            for node in reachable
        ],
    )


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5)])
def test_similarity_join_filters_have_no_false_negatives(spark, draw, threshold):
    sets = [
        (set_id, set_id % 2 == 0, draw.sample("abcdefghijklmn", draw.randrange(12)))
        for set_id in range(160)
    ]
    for set_id in range(160, 400):
        size = draw.randrange(4, 70)
        sets.append(
            (
                set_id,
                set_id % 2 == 0,
                list(map(str, draw.sample(range(size + draw.randrange(size)), size))),
            )
        )
    pairs = [
        (left[0], right[0], jaccard(set(left[2]), set(right[2])))
        for left in sets[::2]
        for right in sets[1::2]
    ]
    assert_same_rows(
        jaccard_similarity_join(
            spark.createDataFrame(
                sets, "id bigint, is_left boolean, tokens array<string>"
            ),
            threshold,
        ),
        [pair for pair in pairs if pair[2] >= float(threshold)],
    )


def test_cliques_link_exactly_the_names_one_edit_apart(spark, draw):
    names = sorted(
        {
            "".join(draw.choices("aż\N{GRAPES}", k=draw.randint(2, 6)))
            for _ in range(200)
        }
    )
    cliques = find_one_edit_cliques(
        spark.createDataFrame(enumerate(names), "id bigint, name string")
    ).collect()
    linked_pairs = {
        (names[i], names[j])
        for (members,) in cliques
        for i, j in combinations(sorted(members), 2)
    }
    assert linked_pairs == set(find_one_edit_pairs(names))


def test_very_long_names_are_linked_and_compared_in_linear_time(spark, draw):
    name = "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=100_000))
    names = [name, name[:70_000] + name[70_001:], name[::-1]]
    cliques_df = find_one_edit_cliques(
        spark.createDataFrame(enumerate(names), "id bigint, name string")
    )
    assert {frozenset(members) for (members,) in cliques_df.collect()} == {
        frozenset({0, 1})
    }
    sets_df = spark.range(2).selectExpr(
        "id", "id = 0 AS is_left", "sequence(3000 * id, 3000 * id + 8999) AS tokens"
    )
    assert jaccard_similarity_join(sets_df, Fraction(1, 2)).collect() == [(0, 1, 0.5)]


def test_frequent_itemset_counts_are_exact_across_chunks(spark, draw, monkeypatch):
    monkeypatch.setattr(itemsets, "PREFIXES_PER_CHUNK", 4)
    baskets = [
        sorted(draw.sample(["", "a", "B", "ż", "ｚ", "\N{GRAPES}"], draw.randrange(6)))
        for _ in range(300)
    ]
    counts = Counter(
        itemset
        for basket in baskets
        for size in range(1, 6)
        for itemset in combinations(basket, size)
    )
    assert_same_rows(
        itemsets.find_frequent_itemsets(
            spark.createDataFrame(zip(baskets), "members array<string>"), "members", 22
        ),
        [(list(itemset), count) for itemset, count in counts.items() if count >= 22],
    )

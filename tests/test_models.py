"""Tests for model performance against naive baselines on holdout data, data leakage and reproducibility."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from statistics import mean, median

import numpy as np
import pytest

from tests.comparison import assert_same_rows, query_definition, collect_rows
from tests.tables import make_category_entry, make_input_df, read_rows
from tillroll.operators.keywords import KeywordDictionary
from tillroll.plans.categories.classify import classify_longest
from tillroll.plans.models import (
    categories,
    forecast,
    pack_mass,
    segments,
    shopping_lists,
)
from tillroll.sinks.tables import StoredTable
from tillroll.sources.tables import read_table

LINES_SCHEMA = (
    "household_id bigint, category string, type string, day date, cents bigint"
)


def accuracy(rows) -> float:
    return mean(
        row.predicted == row.labelled for row in rows if row.labelled is not None
    )


def test_classifier_predicts_manual_labels_on_holdout_set(spark, larger_data_dir):
    result = categories.learn_item_categories(spark, larger_data_dir).collect()
    assert accuracy(result) >= 0.75
    assert all(0 <= row.confidence <= 1 for row in result)


def test_holdout_labels_do_not_leak_into_training(spark, data_dir, output):
    labels = [
        row for row in read_rows(data_dir, "name_labels") if None not in row.values()
    ]
    result_df = categories.learn_item_categories(spark, data_dir).drop("labelled")
    assert_same_rows(
        result_df.dropna().select("label_id"),
        [(r["label_id"],) for r in labels if r["label_id"] % 5 == 0],
    )

    corrupted_labels = [
        row | {"category": "Wrong"} if row["label_id"] % 5 == 0 else row
        for row in reversed(labels)
    ]
    rerun_df = categories.train_and_predict_holdout(
        make_input_df(spark, "name_labels", corrupted_labels),
        StoredTable(spark, output),
    )
    assert_same_rows(rerun_df.drop("labelled"), collect_rows(result_df))


def test_predictions_are_null_without_training_rows(spark, output):
    labels_df = make_input_df(
        spark,
        "name_labels",
        [{"label_id": 5, "item_name": "Milk", "category": "Dairy"}],
    )
    assert collect_rows(
        categories.train_and_predict_holdout(labels_df, StoredTable(spark, output))
    ) == [(5, "Dairy", None, None)]


def test_predictions_for_unmatched_products_mostly_agree_with_manual_labels(
    spark, larger_data_dir, output
):
    result = categories.classify_new_products(spark, larger_data_dir, output).collect()
    unmatched = query_definition(
        larger_data_dir,
        "classify_longest",
        "SELECT item_name FROM {} WHERE matches = 0",
    )
    assert_same_rows(StoredTable(spark, output).read().select("item_name"), unmatched)
    assert accuracy(result) >= 0.5
    assert not {row.predicted for row in result} & {None, "Other"}
    assert len({(row.item_name.lower(), row.predicted) for row in result}) == len(
        {n.lower() for (n,) in unmatched}
    )


def test_category_suggestions_do_not_depend_on_manual_labels(spark, data_dir):
    names_df = classify_longest(spark, data_dir)
    labels_df = read_table(spark, data_dir, "name_labels")
    with_labels_df, without_labels_df = (
        categories.suggest_categories(names_df, df).drop("labelled")
        for df in (labels_df, labels_df.limit(0))
    )
    assert_same_rows(with_labels_df, collect_rows(without_labels_df))


def test_segments_are_compact_and_deterministic(spark, larger_data_dir):
    query = "SELECT household_id, category, count(*) FROM {} WHERE cents > 0 AND category <> 'Other' GROUP BY ALL"
    counts = defaultdict(Counter)
    for household_id, category, line_count in query_definition(
        larger_data_dir, "spending_lines", query
    ):
        counts[household_id][category] = line_count
    result = sorted(collect_rows(segments.household_segments(spark, larger_data_dir)))
    assert [row[:2] for row in result] == sorted(
        (household_id, category_counts.total())
        for household_id, category_counts in counts.items()
        if category_counts.total() >= 20
    )

    category_names = sorted(set().union(*counts.values()))
    profiles = np.array(
        [
            [counts[household_id][name] / line_count for name in category_names]
            for household_id, line_count, *_ in result
        ]
    )
    segment_ids = np.array([row[2] for row in result])
    assert set(segment_ids) == set(range(6))
    distances = np.array(
        [
            np.linalg.norm(profiles - profiles[segment_ids == i].mean(axis=0), axis=1)
            for i in range(6)
        ]
    )
    assigned_distances = np.choose(segment_ids, distances)
    assert [row[3] for row in result] == pytest.approx(assigned_distances)
    assert np.mean(distances.argmin(axis=0) == segment_ids) >= 0.95
    assert np.sum(assigned_distances**2) <= 0.7 * np.sum(
        (profiles - profiles.mean(axis=0)) ** 2
    )
    assert_same_rows(segments.household_segments(spark, larger_data_dir), result)


def test_identical_profiles_share_a_segment(spark):
    line_counts = {1: 20, 2: 45, 3: 19}
    lines = [
        (household_id, "Dairy", "Milk", None, 100)
        for household_id, count in line_counts.items()
        for _ in range(count)
    ]
    assert_same_rows(
        segments.segments(spark.createDataFrame(lines, LINES_SCHEMA)),
        [(1, 20, 0, 0.0), (2, 45, 0, 0.0)],
    )


def test_personalized_shopping_lists_beat_popularity_baseline(spark, larger_data_dir):
    query = "SELECT household_id, type, day < '2025-10-01' FROM {} WHERE day NOTNULL AND cents > 0 AND type <> 'Other'"
    purchases = query_definition(larger_data_dir, "spending_lines", query)
    holdout_purchases = {
        (household_id, item_type)
        for household_id, item_type, is_training in purchases
        if not is_training
    }
    households = {
        household_id for household_id, _, is_training in purchases if is_training
    }
    type_counts = Counter(
        item_type for _, item_type, is_training in purchases if is_training
    )

    recommendations = defaultdict(list)
    for row in sorted(
        shopping_lists.predict_next_purchases(spark, larger_data_dir).collect()
    ):
        assert row.type in type_counts and row.bought_later == (
            (row.household_id, row.type) in holdout_purchases
        )
        recommendations[row.household_id].append(row)
    assert recommendations.keys() == households
    for rows in recommendations.values():
        assert [row.rank_no for row in rows] == list(range(1, 11)) and len(
            {row.type for row in rows}
        ) == 10
        assert rows == sorted(rows, key=lambda row: -row.score)
    baseline_hits = sum(
        (household_id, item_type) in holdout_purchases
        for household_id in households
        for item_type, _ in type_counts.most_common(10)
    )
    assert (
        sum(row.bought_later for rows in recommendations.values() for row in rows)
        > baseline_hits
    )


def test_holdout_purchases_do_not_leak_into_shopping_lists(spark):
    training_rows = [
        (1, "Dairy", "Milk", date(2025, 9, 30), 100),
        (2, "Drinks", "Tea", date(1990, 1, 1), 100),
    ]
    holdout_rows = [
        (household_id, "Drinks", item_type, date(2025, 10, 1), 100)
        for household_id, item_type in ((1, "Tea"), (1, "Soda"), (3, "Tea"))
    ]
    before_df, after_df = (
        shopping_lists.build_shopping_lists(spark.createDataFrame(rows, LINES_SCHEMA))
        for rows in (training_rows, training_rows + holdout_rows)
    )
    assert_same_rows(
        after_df.drop("bought_later"), collect_rows(before_df.drop("bought_later"))
    )
    assert_same_rows(
        after_df.drop("score"),
        [
            (1, 1, "Milk", False),
            (1, 2, "Tea", True),
            (2, 1, "Milk", False),
            (2, 2, "Tea", False),
        ],
    )


def test_forecast_error_is_within_tolerance_of_recent_mean_baseline(
    spark, larger_data_dir
):
    query = "SELECT category, date_trunc('week', day)::DATE, sum(cents) FROM {} WHERE day NOTNULL GROUP BY ALL"
    weekly_spend = Counter(
        {
            row[:2]: row[2]
            for row in query_definition(larger_data_dir, "spending_lines", query)
        }
    )
    forecast_start = date(2025, 11, 3)
    training_categories = {
        category for category, week in weekly_spend if week < forecast_start
    }
    recent_means = {
        name: mean(
            weekly_spend[name, forecast_start - timedelta(weeks=lag)]
            for lag in range(1, 9)
        )
        for name in training_categories
    }

    result = forecast.forecast_weekly_spend(spark, larger_data_dir).collect()
    expected_keys = [
        (category, forecast_start + timedelta(weeks=offset))
        for category in training_categories
        for offset in range(8)
    ]
    assert_same_rows(
        [row[:3] for row in result],
        [(*key, weekly_spend[key]) for key in expected_keys],
    )
    error = sum(abs(row.forecast_cents - row.actual_cents) for row in result)
    assert error <= 1.1 * sum(
        abs(recent_means[row.category] - row.actual_cents) for row in result
    )


def test_forecast_ignores_holdout_period_and_is_non_negative(spark):
    sundays = [date(2025, 11, 2) - timedelta(weeks=lag) for lag in range(60)]
    lines = [
        (1, category, "", day, cents)
        for day in sundays
        for category, cents in (("Steady", 500), ("Returns", -9))
    ]
    lines += [
        (1, category, "", date(2025, 11, 3), 10**9) for category in ("Steady", "New")
    ]
    result_df = forecast.forecast_weekly_spending(
        spark.createDataFrame(lines, LINES_SCHEMA)
    )
    assert_same_rows(
        result_df.select("category", "forecast_cents"),
        [("Steady", 500.0), ("Returns", 0.0)] * 8,
    )


def test_estimated_pack_sizes_beat_median_baseline(spark, larger_data_dir):
    sizes = dict(
        query_definition(
            larger_data_dir,
            "pack_sizes",
            "SELECT item_name, strict_kg FROM {} WHERE strict_kg > 0",
        )
    )
    sold_names = {
        name
        for _, name, *_ in query_definition(
            larger_data_dir, "daily_prices", "FROM {} WHERE place = 'A'"
        )
    }
    training_names = {name for name in sold_names & sizes.keys() if len(name) % 5}

    result = pack_mass.estimate_missing_mass(spark, larger_data_dir).collect()
    assert_same_rows(
        [row[:2] for row in result],
        [(name, sizes.get(name)) for name in sold_names - training_names],
    )
    assert all(0 < row.estimated_kg < math.inf for row in result)
    median_kg = median(sizes[name] for name in training_names)
    holdout_rows = [row for row in result if row.known_kg]
    error = mean(abs(math.log(row.estimated_kg / row.known_kg)) for row in holdout_rows)
    assert error <= 0.8 * mean(
        abs(math.log(median_kg / row.known_kg)) for row in holdout_rows
    )


def test_holdout_pack_size_does_not_leak_into_estimate(spark):
    prices = {
        "Rice 100g": 200,
        "Rice 400g": 700,
        "Rice 1000g": 450,
        "Rice 9999g": 450,
        "Rice ": 450,
        "": 0,
    }
    daily_prices_df = spark.createDataFrame(
        prices.items(), "item_name string, unit_cents bigint"
    )
    result_df = pack_mass.impute_missing_sizes(
        daily_prices_df,
        KeywordDictionary(
            make_input_df(
                spark, "category_map", [make_category_entry(1, "Grains", "rice")]
            )
        ),
    )
    estimates = {row.item_name: row.estimated_kg for row in result_df.collect()}
    assert (
        0.1
        < estimates["Rice 1000g"]
        == estimates["Rice 9999g"]
        == estimates["Rice "]
        < 0.4
    )
    assert estimates[""] > 0

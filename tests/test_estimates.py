"""Tests that sketch-based estimates stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, query_definition
from tillroll.plans.reports import estimates
from tillroll.sinks.tables import StoredTable

DISTINCT_BY_PERIOD = """
    SELECT category, period, count(*), count(DISTINCT household_id), count(DISTINCT item_name)
    FROM (SELECT *, unnest([strftime(day, '%Y-%m'), strftime(day, '%Y'), 'all']) AS period FROM {} WHERE day NOTNULL)
    GROUP BY ALL
"""
SORTED_RECEIPT_COSTS = """
    SELECT place, strftime(day, '%Y-%m'), list(cents ORDER BY cents)
    FROM (SELECT place, min(day) AS day, sum(cents) AS cents FROM {} GROUP BY place, file_id)
    WHERE day NOTNULL
    GROUP BY ALL
"""


def test_distinct_counts_are_estimated_from_stored_monthly_sketches(
    spark, data_dir, output
):
    exact_counts = {
        row[:2]: row[2:]
        for row in query_definition(data_dir, "spending_lines", DISTINCT_BY_PERIOD)
    }
    result = estimates.approx_distinct_buyers(spark, data_dir, output).collect()
    assert sorted(row[:2] for row in result) == sorted(exact_counts)
    for row in result:
        line_count, household_count, name_count = exact_counts[row.category, row.period]
        assert row.lines == line_count
        assert abs(row.households - household_count) <= max(2, 0.05 * household_count)
        assert abs(row.names - name_count) <= max(2, 0.05 * name_count)
    assert_same_rows(
        estimates.estimate_distinct_by_period(StoredTable(spark, output).read()),
        map(tuple, result),
    )


def test_merged_sketches_deduplicate_households_across_months(spark):
    lines_df = spark.range(360_000).selectExpr(
        "'Dairy' AS category",
        "make_date(2025, 1 + id % 12, 1) AS day",
        "id div 4 AS household_id",
        "string(id) AS item_name",
    )
    year_row = (
        estimates.estimate_distinct_by_period(
            estimates.build_monthly_sketches(lines_df)
        )
        .filter("period = '2025'")
        .first()
    )
    assert abs(year_row.households / 90_000 - 1) <= 0.05
    assert abs(year_row.names / 360_000 - 1) <= 0.05


def test_basket_quantiles_are_receipt_costs_within_rank_error(spark, data_dir):
    exact_costs = {
        (place, month): costs
        for place, month, costs in query_definition(
            data_dir, "purchases", SORTED_RECEIPT_COSTS
        )
    }
    result = estimates.approx_basket_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in result) == sorted(exact_costs)
    for place, month, receipt_count, *quantiles in result:
        costs = exact_costs[place, month]
        assert receipt_count == len(costs)
        assert quantiles == sorted(quantiles)
        for probability, cost in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = range(bisect_left(costs, cost) + 1, bisect_right(costs, cost) + 1)
            assert (
                min(abs(rank - probability * receipt_count) for rank in ranks)
                <= 0.005 * receipt_count + 1
            )


def assert_frequent_names(result_df, exact_counts: list[tuple]) -> None:
    totals = Counter()
    estimated_counts = {row[:2]: row[2:] for row in result_df.collect()}
    for place, _, line_count in exact_counts:
        totals[place] += line_count
    for place, name, line_count in exact_counts:
        if (place, name) in estimated_counts:
            estimate, total = estimated_counts.pop((place, name))
            assert total == totals[place]
            assert line_count >= 0.001 * total
            assert abs(estimate - line_count) <= 0.0005 * total
        else:
            assert line_count < 0.002 * totals[place]
    assert not estimated_counts


def test_frequent_names_are_within_error_bounds_on_sample_data(spark, data_dir):
    query = (
        "SELECT place, item_name, count(*) FROM {} WHERE item_name NOTNULL GROUP BY ALL"
    )
    assert_frequent_names(
        estimates.approx_frequent_names(spark, data_dir),
        query_definition(data_dir, "purchases", query),
    )


def test_frequent_names_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    name_col = F.expr("if(id % 2 = 0, 'rare ' || id, 'common ' || int(60 * log(id)))")
    lines_df = spark.range(300_000).select(
        F.lit("B").alias("place"), name_col.alias("item_name")
    )
    assert_frequent_names(
        estimates.frequent_names(lines_df),
        lines_df.groupBy("place", "item_name").count().collect(),
    )

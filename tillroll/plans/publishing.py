"""Batch publishing of reports from a materialized table of spending lines.

A standalone job reads the source tables and repeats deduplication, parsing and classification on every run, which
accounts for most of its cost. For scheduled runs, materialize the lines once with ``spending_lines`` and publish the
reports from that table, so that each report reads only the columns it needs.
"""

import logging
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.baskets.contents import (
    find_frequent_type_sets,
    compute_pair_lift,
    summaries,
    build_type_baskets,
)
from tillroll.plans.models.segments import segments
from tillroll.plans.prices.comparison import kilogram_prices
from tillroll.plans.prices.shelf import (
    prices_by_day,
    compute_promotion_uplift,
    build_price_history,
)
from tillroll.plans.quality.delays import delay_statistics
from tillroll.plans.reports import estimates, habits, households, stores
from tillroll.plans.spending.exports import ledger
from tillroll.plans.spending.purchases import monthly_table
from tillroll.sinks.tables import StoredTable

log = logging.getLogger(__name__)

# Each report produces the same output as the standalone job of the same name.
REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "approx_basket_quantiles": estimates.receipt_cost_quantiles,
    "approx_frequent_names": estimates.frequent_names,
    "basket_summary": summaries,
    "daily_prices": prices_by_day,
    "discount_savings": stores.savings,
    "frequent_type_sets": lambda lines: find_frequent_type_sets(
        build_type_baskets(lines)
    ),
    "household_segments": segments,
    "monthly_category_spend": households.category_months,
    "price_per_kg": kilogram_prices,
    "price_periods": lambda lines: build_price_history(prices_by_day(lines)),
    "promotion_uplift": lambda lines: compute_promotion_uplift(prices_by_day(lines)),
    "repurchase_intervals": habits.purchase_rhythms,
    "rolling_spend": households.daily_series,
    "shopping_hours": habits.weekly_hours,
    "shopping_trips": habits.trips,
    "sort_chronological": ledger,
    "spend_rollup": stores.rollup,
    "top_items_per_household": households.top_items,
    "type_pair_lift": lambda lines: compute_pair_lift(build_type_baskets(lines)),
    "upload_delays": delay_statistics,
}


def publish_reports(
    spark: SparkSession,
    lines_path: str,
    output_dir: str,
    names: Iterable[str] = REPORTS,
) -> None:
    """Overwrite the table ``<output_dir>/<name>`` for each named report. All reports read the same input snapshot."""
    reports = {name: REPORTS[name] for name in names}
    lines = monthly_table(spark, lines_path).read().drop("month")
    for name, build_report in reports.items():
        log.info("publishing %s", name)
        StoredTable(spark, f"{output_dir}/{name}").replace(build_report(lines))

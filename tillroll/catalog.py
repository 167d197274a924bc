"""Registry of jobs by name. Each job takes a SparkSession and the input table directory, and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillroll.plans.baskets import contents
from tillroll.plans.categories import (
    agreement,
    classify,
    maintenance,
    review,
    suggestions,
)
from tillroll.plans.intake import files, ingest, monitoring
from tillroll.plans.models import (
    categories,
    forecast,
    pack_mass,
    segments,
    shopping_lists,
)
from tillroll.plans.names import across_stores, misreadings, sizes
from tillroll.plans.prices import comparison, inflation, shelf
from tillroll.plans.quality import dates, delays, rescans, store_a, store_b
from tillroll.plans.reports import estimates, habits, households, stores
from tillroll.plans.sheet import appends, export, rows
from tillroll.plans.spending import (
    compaction,
    exports,
    normalize,
    purchases,
    tracing,
    updates,
)
from tillroll.streaming import products, spending, uploads

Job = Callable[..., DataFrame]

JOBS_BY_SUBJECT: dict[str, list[Job]] = {
    "Uploaded files": [
        ingest.receipts_to_spending,
        files.route_files,
        files.scan_json_receipts,
        files.scan_csv_receipts,
        files.quarantine_bad_files,
        files.recover_csv_files,
        monitoring.gate_scheduled_runs,
        monitoring.upload_error_report,
        monitoring.file_lineage,
    ],
    "Spending tables": [
        normalize.normalize_store_a,
        normalize.normalize_store_b,
        exports.unified_spending,
        exports.corrected_spending,
        exports.sort_chronological,
        exports.export_household_files,
        purchases.spending_lines,
        updates.upsert_replaced_files,
        updates.backfill_late_months,
        compaction.compact_spending_table,
        tracing.attach_discounts,
        tracing.header_dates,
        tracing.line_measures,
        tracing.reconcile_spending_rows,
    ],
    "The sheet": [
        appends.append_to_sheet,
        export.export_whole_sheet,
        appends.sheet_repeated_blocks,
        rows.clean_sheet_rows,
        rows.convert_sheet_amounts,
    ],
    "The keyword dictionary": [
        classify.classify_all,
        classify.classify_longest,
        classify.classify_with_custom_entries,
        classify.classify_as_of_upload,
        maintenance.scan_category_map,
        maintenance.merge_category_edits,
        maintenance.reclassify_spending,
        review.keyword_conflicts,
        review.keyword_usage,
        review.double_counted_spend,
        review.top_unmatched_names,
        suggestions.suggest_keywords,
        agreement.score_dictionary,
    ],
    "Data quality": [
        store_a.audit_discount_lines,
        store_a.reconcile_receipt_totals,
        store_a.duplicate_receipts,
        store_b.profile_store_b,
        store_b.price_outliers,
        dates.repair_scan_dates,
        rescans.near_duplicate_scans,
        delays.upload_delays,
    ],
    "Reports": [
        households.monthly_category_spend,
        households.rolling_spend,
        households.top_items_per_household,
        households.yearly_statement,
        stores.spend_rollup,
        stores.discount_savings,
        habits.receipt_local_times,
        habits.shopping_hours,
        habits.shopping_trips,
        habits.repurchase_intervals,
        contents.basket_summary,
        contents.type_pair_lift,
        contents.frequent_type_sets,
        estimates.approx_distinct_buyers,
        estimates.approx_basket_quantiles,
        estimates.approx_frequent_names,
    ],
    "Prices": [
        shelf.daily_prices,
        shelf.price_periods,
        shelf.promotion_uplift,
        inflation.price_index,
        inflation.pack_shrinkage,
        inflation.spend_change_split,
        comparison.price_per_kg,
        comparison.store_price_gap,
    ],
    "Item names": [
        sizes.pack_sizes,
        across_stores.match_names_across_stores,
        misreadings.name_variant_clusters,
        misreadings.spread_categories,
    ],
    "Models": [
        categories.learn_item_categories,
        categories.classify_new_products,
        segments.household_segments,
        shopping_lists.predict_next_purchases,
        forecast.forecast_weekly_spend,
        pack_mass.estimate_missing_mass,
    ],
    "Streams": [
        uploads.stream_ingest_receipts,
        uploads.stream_receipts_to_sheet,
        uploads.stream_run_summary,
        uploads.stream_upload_sessions,
        spending.stream_daily_spend,
        spending.stream_budget_alerts,
        spending.stream_dedup_receipts,
        products.stream_latest_prices,
        products.stream_unmatched_names,
    ],
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOBS_BY_SUBJECT.values() for job in jobs
}

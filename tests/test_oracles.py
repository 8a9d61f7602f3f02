"""Each query against a DuckDB statement of what it returns, on two data folders.

``sf0.01`` is a regular slice; ``odd`` carries nulls, repeated rows and
repeated keys.
"""

import pytest

from panelcast.plans import backtest, catalog, orders, preparation, promotion, quality
from panelcast.streaming import orders as streaming_orders
from tests.conftest import duck
from tests.frames import assert_same_rows, duck_rows

CASES = {
    "prepare_dataset": (preparation.prepare_dataset, preparation.PREPARED_DATASET_SQL),
    "prepare_dataset_with_prices": (preparation.prepare_dataset_with_prices, preparation.PREPARED_WITH_PRICES_SQL),
    "interpolate_sales": (preparation.interpolate_sales, preparation.INTERPOLATED_SALES_SQL),
    "scan_promotions": (preparation.scan_promotions, preparation.SCAN_PROMOTIONS_SQL),
    "scan_sales": (preparation.scan_sales, preparation.SCAN_SALES_SQL),
    "scan_prices": (preparation.scan_prices, preparation.SCAN_PRICES_SQL),
    "join_promotions_sales": (preparation.join_promotions_sales, preparation.JOIN_PROMOTIONS_SALES_SQL),
    "calendar_features": (preparation.calendar_features, preparation.CALENDAR_FEATURES_SQL),
    "zero_sales_days": (preparation.zero_sales_days, preparation.ZERO_SALES_DAYS_SQL),
    "incomplete_rows": (preparation.incomplete_rows, preparation.INCOMPLETE_ROWS_SQL),
    "null_profile": (preparation.null_profile, preparation.NULL_PROFILE_SQL),
    "dataset_csv_roundtrip": (preparation.dataset_csv_roundtrip, preparation.PREPARED_DATASET_SQL),
    "dataset_snapshot_read": (preparation.dataset_snapshot_read, preparation.PREPARED_DATASET_SQL),
    "duplicate_key_audit": (quality.duplicate_key_audit, quality.DUPLICATE_KEY_AUDIT_SQL),
    "unmatched_sales_rows": (quality.unmatched_sales_rows, quality.UNMATCHED_SALES_ROWS_SQL),
    "spine_date_gaps": (quality.spine_date_gaps, quality.SPINE_DATE_GAPS_SQL),
    "store_sku_overlap": (quality.store_sku_overlap, quality.STORE_SKU_OVERLAP_SQL),
    "series_quality_summary": (quality.series_quality_summary, quality.SERIES_QUALITY_SUMMARY_SQL),
    "price_consistency_check": (quality.price_consistency_check, quality.PRICE_CONSISTENCY_CHECK_SQL),
    "promotion_lift": (quality.promotion_lift, quality.PROMOTION_LIFT_SQL),
    "stockout_runs": (quality.stockout_runs, quality.STOCKOUT_RUNS_SQL),
    "discount_rate_anomalies": (quality.discount_rate_anomalies, quality.DISCOUNT_RATE_ANOMALIES_SQL),
    "promotion_day_type_units": (quality.promotion_day_type_units, quality.PROMOTION_DAY_TYPE_UNITS_SQL),
    "scan_order_lines": (orders.scan_order_lines, orders.SCAN_ORDER_LINES_SQL),
    "daily_order_counts": (orders.daily_order_counts, orders.DAILY_ORDER_COUNTS_SQL),
    "stream_daily_order_counts": (streaming_orders.stream_daily_order_counts, orders.DAILY_ORDER_COUNTS_SQL),
    "order_month_partition_audit": (orders.order_month_partition_audit, orders.ORDER_MONTH_PARTITION_AUDIT_SQL),
    "orders_vs_sales_reconciliation": (orders.orders_vs_sales_reconciliation, orders.ORDERS_VS_SALES_RECONCILIATION_SQL),
    "distinct_store_items": (catalog.distinct_store_items, catalog.DISTINCT_STORE_ITEMS_SQL),
    "build_catalog": (catalog.build_catalog, catalog.BUILD_CATALOG_SQL),
    "catalog_json_roundtrip": (catalog.catalog_json_roundtrip, catalog.CATALOG_ROUNDTRIP_SQL),
    "catalog_coverage": (catalog.catalog_coverage, catalog.CATALOG_COVERAGE_SQL),
    "selection_validation": (catalog.selection_validation, catalog.SELECTION_VALIDATION_SQL),
    "select_series": (backtest.select_series, catalog.SELECT_SERIES_SQL),
    "expand_tasks": (backtest.expand_tasks, backtest.EXPAND_TASKS_SQL),
    "dispatch_task_counts": (backtest.dispatch_task_counts, backtest.DISPATCH_TASK_COUNTS_SQL),
    "backtest_split": (backtest.backtest_split, backtest.BACKTEST_SPLIT_SQL),
    "split_bounds": (backtest.split_bounds, backtest.SPLIT_BOUNDS_SQL),
    "task_readiness": (backtest.task_readiness, backtest.TASK_READINESS_SQL),
    "backtest_mean_baseline": (backtest.backtest_mean_baseline, backtest.BACKTEST_MEAN_BASELINE_SQL),
    "baseline_predictions": (backtest.baseline_predictions, backtest.BASELINE_PREDICTIONS_SQL),
    "experiment_runs": (promotion.experiment_runs, promotion.EXPERIMENT_RUNS_SQL),
    "best_run_per_window": (promotion.best_run_per_window, promotion.BEST_RUN_PER_WINDOW_SQL),
    "latest_run_per_series": (promotion.latest_run_per_series, promotion.LATEST_RUN_PER_SERIES_SQL),
    "mean_window_score": (promotion.mean_window_score, promotion.MEAN_WINDOW_SCORE_SQL),
    "series_candidates": (promotion.series_candidates, promotion.SERIES_CANDIDATES_SQL),
    "model_identity": (promotion.model_identity, promotion.MODEL_IDENTITY_SQL),
    "current_champions": (promotion.current_champions, promotion.CURRENT_CHAMPIONS_SQL),
    "incumbent_lookup": (promotion.incumbent_lookup, promotion.INCUMBENT_LOOKUP_SQL),
    "promotion_decisions": (promotion.promotion_decisions, promotion.PROMOTION_DECISIONS_SQL),
    "select_and_promote": (promotion.select_and_promote, promotion.PROMOTION_DECISIONS_SQL),
    "registry_orphans": (promotion.registry_orphans, promotion.REGISTRY_ORPHANS_SQL),
    "champion_lineage": (promotion.champion_lineage, promotion.CHAMPION_LINEAGE_SQL),
    "stale_runs": (promotion.stale_runs, promotion.STALE_RUNS_SQL),
    "experiment_leaderboard": (promotion.experiment_leaderboard, promotion.EXPERIMENT_LEADERBOARD_SQL),
}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_statement(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    job, sql = CASES[name]
    df = job(spark, data_dir)
    assert_same_rows(df, duck_rows(duck(data_dir), sql, df.schema))

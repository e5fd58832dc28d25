"""Check that every plan with a SQL equivalent returns exactly what DuckDB computes from the same tables."""

from unittest.mock import patch

import pytest

from depotlake.plans import (
    audits,
    audits_sql,
    dashboard,
    dashboard_sql,
    learning,
    learning_sql,
    live,
    live_sql,
    loading,
    loading_sql,
    maintenance,
    maintenance_sql,
    steps,
    steps_sql,
)
from depotlake.sources import storage
from tests.compare import assert_matches_sql

PLANS_WITH_SQL = {
    loading.load_sales: loading_sql.LOAD_SALES,
    loading.ingest_on_arrival: loading_sql.INGEST_ON_ARRIVAL,
    loading.ingest_on_notification: loading_sql.INGEST_ON_NOTIFICATION,
    loading.quarantine_notifications: loading_sql.QUARANTINE_NOTIFICATIONS,
    maintenance.export_sales_csv: maintenance_sql.EXPORT_SALES_CSV,
    loading.load_notified_uploads: loading_sql.LOAD_NOTIFIED_UPLOADS,
    loading.resume_unloaded_uploads: loading_sql.RESUME_UNLOADED_UPLOADS,
    loading.append_sales: loading_sql.APPEND_SALES,
    loading.scan_month: loading_sql.SCAN_MONTH,
    loading.query_sales: loading_sql.QUERY_SALES,
    loading.csv_scan: loading_sql.CSV_SCAN,
    loading.resolve_headers: loading_sql.RESOLVE_HEADERS,
    loading.clean_sales: loading_sql.CLEAN_SALES,
    loading.clean_semicolon_files: loading_sql.CLEAN_SEMICOLON_FILES,
    loading.detect_file_dialects: loading_sql.DETECT_FILE_DIALECTS,
    loading.load_mixed_dialects: loading_sql.LOAD_MIXED_DIALECTS,
    loading.screen_deliveries: loading_sql.SCREEN_DELIVERIES,
    loading.quarantine_undated: loading_sql.QUARANTINE_UNDATED,
    loading.partition_manifest: loading_sql.PARTITION_MANIFEST,
    loading.classify_notifications: loading_sql.CLASSIFY_NOTIFICATIONS,
    loading.dispatch_notifications: loading_sql.NOTIFICATION_REPLIES,
    loading.settled_objects: loading_sql.SETTLED_OBJECTS,
    maintenance.register_partitions: maintenance_sql.REGISTER_PARTITIONS,
    maintenance.repair_catalog: maintenance_sql.REPAIR_CATALOG,
    maintenance.replace_reuploaded_files: maintenance_sql.REPLACE_REUPLOADED_FILES,
    maintenance.upsert_resent_orders: maintenance_sql.UPSERT_RESENT_ORDERS,
    maintenance.reload_misread_deliveries: maintenance_sql.RELOAD_MISREAD_DELIVERIES,
    maintenance.withdraw_deliveries: maintenance_sql.WITHDRAW_DELIVERIES,
    maintenance.remove_doubled_loads: maintenance_sql.REMOVE_DOUBLED_LOADS,
    maintenance.recover_undated_rows: maintenance_sql.RECOVER_UNDATED_ROWS,
    maintenance.date_rows_by_order: maintenance_sql.DATE_ROWS_BY_ORDER,
    maintenance.correct_hundredfold_prices: maintenance_sql.CORRECT_HUNDREDFOLD_PRICES,
    maintenance.unify_labels: maintenance_sql.UNIFY_LABELS,
    maintenance.refresh_monthly_summary: maintenance_sql.REFRESH_MONTHLY_SUMMARY,
    audits.malformed_csv_records: audits_sql.MALFORMED_CSV_RECORDS,
    audits.header_drift: audits_sql.HEADER_DRIFT,
    audits.duplicate_uploads: audits_sql.DUPLICATE_UPLOADS,
    audits.partly_repeated_uploads: audits_sql.PARTLY_REPEATED_UPLOADS,
    audits.diff_reuploaded_files: audits_sql.DIFF_REUPLOADED_FILES,
    audits.sender_silences: audits_sql.SENDER_SILENCES,
    audits.reconcile_uploads: audits_sql.RECONCILE_UPLOADS,
    audits.detect_date_order: audits_sql.DETECT_DATE_ORDER,
    audits.detect_decimal_commas: audits_sql.DETECT_DECIMAL_COMMAS,
    audits.cleaning_loss_profile: audits_sql.CLEANING_LOSS_PROFILE,
    audits.overlapping_delivery_groups: audits_sql.OVERLAPPING_DELIVERY_GROUPS,
    audits.resent_order_changes: audits_sql.RESENT_ORDER_CHANGES,
    audits.total_mismatches: audits_sql.TOTAL_MISMATCHES,
    audits.conflicting_orders: audits_sql.CONFLICTING_ORDERS,
    audits.late_arrivals: audits_sql.LATE_ARRIVALS,
    audits.revenue_restatements: audits_sql.REVENUE_RESTATEMENTS,
    audits.partition_column_stats: audits_sql.PARTITION_COLUMN_STATS,
    audits.price_outliers: audits_sql.PRICE_OUTLIERS,
    audits.customer_attribute_history: audits_sql.CUSTOMER_ATTRIBUTE_HISTORY,
    audits.fill_missing_attributes: audits_sql.FILL_MISSING_ATTRIBUTES,
    audits.load_run_health: audits_sql.LOAD_RUN_HEALTH,
    audits.trace_uploads: audits_sql.TRACE_UPLOADS,
    audits.premature_loads: audits_sql.PREMATURE_LOADS,
    audits.needless_load_requests: audits_sql.NEEDLESS_LOAD_REQUESTS,
    dashboard.monthly_revenue_trend: dashboard_sql.MONTHLY_REVENUE_TREND,
    dashboard.sales_cube: dashboard_sql.SALES_CUBE,
    dashboard.top_products_by_region: dashboard_sql.TOP_PRODUCTS_BY_REGION,
    dashboard.daily_moving_revenue: dashboard_sql.DAILY_MOVING_REVENUE,
    dashboard.order_value_distribution: dashboard_sql.ORDER_VALUE_DISTRIBUTION,
    dashboard.discount_cost: dashboard_sql.DISCOUNT_COST,
    dashboard.price_volume_bridge: dashboard_sql.PRICE_VOLUME_BRIDGE,
    dashboard.customer_rfm: dashboard_sql.CUSTOMER_RFM,
    dashboard.customer_revenue_concentration: dashboard_sql.CUSTOMER_REVENUE_CONCENTRATION,
    dashboard.cohort_retention: dashboard_sql.COHORT_RETENTION,
    dashboard.reorder_intervals: dashboard_sql.REORDER_INTERVALS,
    dashboard.match_returns: dashboard_sql.MATCH_RETURNS,
    dashboard.approx_heavy_customer_products: dashboard_sql.HEAVY_CUSTOMER_PRODUCTS,
    dashboard.basket_pairs: dashboard_sql.BASKET_PAIRS,
    dashboard.frequent_baskets: dashboard_sql.FREQUENT_BASKETS,
    live.stream_daily_revenue: live_sql.DAILY_REVENUE,
    live.stream_current_orders: live_sql.CURRENT_ORDERS,
    live.stream_dispatch_once: live_sql.LOAD_REQUESTS,
    live.stream_status_per_hour: live_sql.STATUS_PER_HOUR,
    live.stream_settled_objects: live_sql.WAIT_STATES,
    live.stream_upload_run_match: live_sql.UPLOAD_RUN_MATCHES,
    learning.price_elasticity: learning_sql.PRICE_ELASTICITY,
    steps.normalize_headers: steps_sql.NORMALIZE_HEADERS,
    steps.resolve_aliases: steps_sql.RESOLVE_ALIASES,
    steps.default_partition_keys: steps_sql.DEFAULT_PARTITION_KEYS,
    steps.conform_schema: steps_sql.CONFORM_SCHEMA,
    steps.parse_amount: steps_sql.PARSE_AMOUNT,
    steps.parse_quantity: steps_sql.PARSE_QUANTITY,
    steps.parse_discount: steps_sql.PARSE_DISCOUNT,
    steps.normalize_discount: steps_sql.NORMALIZE_DISCOUNT,
    steps.parse_date: steps_sql.PARSE_DATE,
    steps.derive_year_month: steps_sql.DERIVE_YEAR_MONTH,
    steps.impute_total: steps_sql.IMPUTE_TOTAL,
    steps.round_total: steps_sql.ROUND_TOTAL,
    steps.filter_dated: steps_sql.DATED_LINES,
    steps.filter_undated: steps_sql.UNDATED_LINES,
    steps.route_counts: steps_sql.ROUTE_COUNTS,
    steps.has_undated: steps_sql.HAS_UNDATED,
    steps.distinct_partitions: steps_sql.DISTINCT_PARTITIONS,
    steps.cluster_by_partition: steps_sql.DATED_LINES,
    steps.append_partitioned: steps_sql.DATED_LINES,
    steps.append_undated: steps_sql.UNDATED_LINES,
    steps.ingest_files: steps_sql.INGEST_FILES,
    steps.explode_notifications: steps_sql.EXPLODE_NOTIFICATIONS,
    steps.decode_object_uri: steps_sql.DECODE_OBJECT_URI,
    steps.summarize_notifications: loading_sql.NOTIFICATION_REPLIES,
}

# These plans return no rows at the smallest scale factor, so the comparison would pass trivially.
NEED_LARGER_TABLES = {loading.clean_semicolon_files, audits.sender_silences}


@pytest.mark.parametrize("plan", PLANS_WITH_SQL, ids=lambda plan: plan.__name__)
def test_plan_matches_reference_sql(spark, data_root, data_dir, plan):
    input_dir = str(data_root / "sf0.1") if plan in NEED_LARGER_TABLES else data_dir
    assert_matches_sql(plan(spark, input_dir), PLANS_WITH_SQL[plan], input_dir)


def test_compaction_preserves_totals_and_writes_one_file_per_month(spark, data_dir):
    monthly_df = maintenance.compact_partitions(spark, data_dir)
    assert_matches_sql(
        monthly_df.drop("files_before", "files_after"),
        maintenance_sql.MONTH_TOTALS,
        data_dir,
    )
    files_before, files_after = zip(
        *monthly_df.select("files_before", "files_after").collect()
    )
    assert max(files_before) >= 3 and set(files_after) == {1}


def test_reuploads_purge_superseded_files(spark, data_dir):
    with patch.object(
        storage, "remove_own_files", wraps=storage.remove_own_files
    ) as purge_spy:
        maintenance.replace_reuploaded_files(spark, data_dir)
    assert purge_spy.called

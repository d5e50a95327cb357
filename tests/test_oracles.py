"""Every job whose result SQL can state is compared with a DuckDB statement over the same tables."""

import pytest

from tests.compare import diff
from tidewater.plans import events, messages, metrics, orders, sensors, staff, vehicles

CASES = [
    (events.event_window_sum, events.ON_TIME_WINDOW_TOTALS_SQL),
    (events.event_window_continuous, events.CONTINUOUS_TRIGGER_PANES_SQL),
    (events.event_window_continuous_purging, events.PURGING_CONTINUOUS_PANES_SQL),
    (events.event_allowed_lateness, events.ALLOWED_LATENESS_PANES_SQL),
    (events.event_trigger_composite, events.COMPOSITE_TRIGGER_PANES_SQL),
    (events.event_late_side_output, events.TOO_LATE_ROWS_SQL),
    (events.event_watermark_lag, events.WATERMARK_LAG_SQL),
    (events.event_panes_discarding, events.DISCARDING_PANES_SQL),
    (events.event_panes_accumulating, events.ACCUMULATING_PANES_SQL),
    (events.event_trigger_percentile, events.PERCENTILE_FIRING_SQL),
    (events.event_trigger_periodic, events.PERIODIC_PANES_SQL),
    (events.event_trigger_processing_time, events.PROCESSING_TIME_PANES_SQL),
    (events.event_trigger_count, events.COUNT_TRIGGER_SQL),
    (events.event_count_window, events.COUNT_WINDOWS_SQL),
    (events.event_count_window_all, events.GLOBAL_COUNT_WINDOWS_SQL),
    (events.event_count_window_sliding, events.SLIDING_COUNT_WINDOWS_SQL),
    (events.event_evict_count, events.NEWEST_TEN_TOTALS_SQL),
    (events.event_evict_time, events.LAST_TEN_MINUTES_TOTALS_SQL),
    (events.event_values_per_key, events.DAILY_COUNT_LISTS_SQL),
    (events.event_sum_per_key, events.USER_TOTALS_SQL),
    (events.event_sliding_window_sum, events.SLIDING_HOUR_TOTALS_SQL),
    (events.event_arrival_window_sum, events.ARRIVAL_WINDOW_TOTALS_SQL),
    (events.event_arrival_sliding_sum, events.ARRIVAL_SLIDING_TOTALS_SQL),
    (events.event_window_all, events.HOURLY_ALL_USERS_SQL),
    (events.event_staggered_window, events.STAGGERED_HOUR_TOTALS_SQL),
    (events.event_window_chain, events.CHAINED_WINDOW_SUMMARY_SQL),
    (events.event_session_sum, events.SESSION_TOTALS_SQL),
    (events.event_session_retracting, events.RETRACTING_SESSIONS_SQL),
    (events.event_session_net_totals, events.NET_SESSIONS_SQL),
    (events.event_spike_detection, events.SPIKES_SQL),
    (events.event_checks, events.CHECK_COUNTS_SQL),
    (events.user_sample_by_key, events.USER_SAMPLE_SQL),
    (events.event_duplicate_deliveries, events.DELIVERY_REPEATS_SQL),
    (events.event_bundles, events.EVENT_BUNDLES_SQL),
    (events.user_retention, events.RETENTION_SQL),
    (sensors.sensor_rise_alert, sensors.RISES_SQL),
    (staff.staff_file_export, staff.EXPORTED_ROWS_SQL),
    (events.user_growth_report, events.USER_GROWTH_SQL),
    (events.event_late_corrections, events.LATE_CORRECTIONS_SQL),
    (sensors.sensor_minute_series, sensors.MINUTE_SERIES_SQL),
    (orders.item_hot_list, orders.HOT_LIST_SQL),
    (orders.order_amount_overdue, orders.OVERDUE_AMOUNTS_SQL),
    (orders.item_recommendations, orders.RECOMMENDATIONS_SQL),
    (staff.staff_history, staff.VALIDITY_SPANS_SQL),
    (sensors.sensor_window_min, sensors.FIFTEEN_SECOND_MINIMA_SQL),
    (sensors.sensor_window_avg, sensors.FIFTEEN_SECOND_MEANS_SQL),
    (sensors.sensor_window_min_max, sensors.FIVE_SECOND_EXTREMES_SQL),
    (sensors.sensor_window_median, sensors.MINUTE_MEDIANS_SQL),
    (sensors.sensor_window_mode, sensors.HOURLY_MODES_SQL),
    (sensors.sensor_evict_delta, sensors.NEAR_NEWEST_MEANS_SQL),
    (sensors.sensor_quality_report, sensors.HOURLY_SENSOR_QUALITY_SQL),
    (orders.order_window_join, orders.WINDOW_PAIRS_SQL),
    (orders.order_window_join_left, orders.WINDOW_PAIRS_KEEPING_AMOUNTS_SQL),
    (orders.order_window_join_right, orders.WINDOW_PAIRS_KEEPING_ITEMS_SQL),
    (orders.order_sliding_window_join, orders.SLIDING_WINDOW_PAIRS_SQL),
    (orders.order_interval_join, orders.INTERVAL_PAIRS_SQL),
    (orders.order_interval_join_left, orders.INTERVAL_PAIRS_KEEPING_AMOUNTS_SQL),
    (orders.order_session_join, orders.SESSION_PAIRS_SQL),
    (orders.order_session_left_join, orders.SESSION_PAIRS_KEEPING_AMOUNTS_SQL),
    (orders.order_window_cogroup, orders.WINDOW_COGROUPS_SQL),
    (orders.items_with_orders, orders.ITEMS_OF_LOGGED_ORDERS_SQL),
    (orders.order_latest_amount, orders.LATEST_ORDER_AMOUNTS_SQL),
    (orders.order_join_coverage, orders.JOIN_COVERAGE_SQL),
    (staff.staff_replace_by_version, staff.HIGHEST_VERSION_ROWS_SQL),
    (staff.staff_summing_merge, staff.SUMMED_SALARY_ROWS_SQL),
    (staff.staff_collapse, staff.COLLAPSED_ROWS_SQL),
    (vehicles.vehicle_delta_trigger, vehicles.DELTA_FIRINGS_SQL),
    (staff.staff_current_headcount, staff.LIVE_HEADCOUNT_SQL),
    (staff.staff_signed_sum, staff.SIGNED_SALARY_TOTALS_SQL),
    (staff.staff_salary_states, staff.DAILY_SALARY_STATES_SQL),
    (staff.staff_aggregating_merge, staff.FOLDED_SALARY_STATES_SQL),
    (staff.staff_salary_merge, staff.FINISHED_SALARY_STATES_SQL),
    (staff.staff_place_lookup, staff.STAFF_REGIONS_SQL),
    (staff.staff_ttl_column, staff.EXPIRED_SALARIES_CLEARED_SQL),
    (staff.staff_table_merge, staff.LAST_INSERT_PER_KEY_SQL),
    (staff.staff_compact_partition, staff.ONE_PARTITION_COMPACTED_SQL),
    (staff.staff_delete_where, staff.ROWS_AFTER_DELETE_SQL),
    (staff.staff_update_where, staff.ROWS_AFTER_RAISE_SQL),
    (staff.staff_ttl_rows, staff.FRESH_ROWS_SQL),
    (staff.staff_month_partition, staff.ROWS_WITH_MONTH_SQL),
    (staff.staff_sharded_write, staff.ROWS_WITH_SHARD_SQL),
    (messages.topic_rows, messages.DECODED_TOPIC_ROWS_SQL),
    (messages.message_reject_counts, messages.HOURLY_REJECTS_SQL),
    (messages.topic_latest_names, messages.LATEST_NAMES_SQL),
    (metrics.metric_rollup, metrics.AGE_BUCKET_ROLLUP_SQL),
    (metrics.metric_path_tree, metrics.PREFIX_COUNTS_SQL),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, job, sql, scale):
    folder = f"{data_root}/{scale}"
    assert diff(job(spark, folder), sql, folder) == ""

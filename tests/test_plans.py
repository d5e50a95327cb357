"""Plan shape: built-in jobs stay in the JVM, never pair all rows, and push work to the scan."""

import pytest

from tidewater.plans import events, orders, sensors, staff


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JVM_ONLY = [events.event_window_sum, events.event_sliding_window_sum, events.event_count_window,
            events.event_window_continuous, events.event_allowed_lateness, events.event_session_sum,
            orders.order_window_join, orders.order_interval_join, orders.order_session_join,
            sensors.sensor_window_mode, staff.staff_collapse, staff.staff_current_headcount]


@pytest.mark.parametrize("job", JVM_ONLY, ids=[j.__name__ for j in JVM_ONLY])
def test_no_python_and_no_pairs_of_all_rows(spark, data_root, job):
    text = plan_text(job(spark, f"{data_root}/sf0.001"))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in text


def test_scan_reads_only_needed_columns(spark, data_root):
    df = sensors.sensor_window_min(spark, f"{data_root}/sf0.001")
    text = plan_text(df)
    assert "ReadSchema: struct<sensor_id:string,ts:timestamp,temperature:double>" in text


KEYED_ORDER = [events.event_count_window, events.event_count_window_sliding, events.event_trigger_count,
               events.event_window_sum, events.event_session_sum]


@pytest.mark.parametrize("job", KEYED_ORDER, ids=[j.__name__ for j in KEYED_ORDER])
def test_keyed_ordered_jobs_never_gather_rows_in_one_partition(spark, data_root, job):
    assert "SinglePartition" not in plan_text(job(spark, f"{data_root}/sf0.001"))


def test_global_numbering_gathers_only_bucket_counts(spark, data_root):
    text = plan_text(events.event_count_window_all(spark, f"{data_root}/sf0.001"))
    assert text.count("SinglePartition") <= 1

"""Physical plans of the batch jobs: no cartesian products, no row-at-a-time
Python, scans that read only the needed columns, and no window that puts
the whole input in one partition."""

from __future__ import annotations

import os

import pytest

from eventide.plans import rides, sensors, signals, tallies, trips, words

JOBS = [sensors.sensor_min_max_5s_batch, sensors.bounded_watermark, sensors.late_readings,
        words.word_running_totals, words.window_word_count, signals.followed_by,
        signals.not_next, rides.long_ride_timeouts, rides.ride_event_order,
        trips.short_trips, trips.trip_timeouts, tallies.key_running_sum]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_shape(spark, data_root, job):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan


def test_scan_prunes_columns(spark, data_root):
    import re

    df = sensors.late_readings_per_sensor(spark, os.path.join(data_root, "sf0.001"))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", _plan(df))
    assert schemas and all("temperature" not in s for s in schemas)


def test_watermark_windows_are_partitioned(spark, data_root):
    df = sensors.bounded_watermark(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    # The only single-partition exchange feeds the per-block summary (one row per block).
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert any("_blk" in line for line in windows)

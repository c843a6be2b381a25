"""Caller-supplied window functions and row expansion against plain Python."""

from __future__ import annotations

from datetime import datetime, timezone

from eventide.plans import expansion, sensors
from tests.conftest import write_tables

READINGS_DDL = "seq bigint, sensor_id string, ts_ms bigint, temperature double, arrival_ts timestamp"


def test_window_fold_largest_step(spark, tmp_path):
    pts = [(0, 10.0), (1000, 13.0), (2000, 12.0), (14999, 20.0), (15000, 5.0), (16000, None)]
    t0 = datetime(2026, 3, 2, tzinfo=timezone.utc)
    rows = [(i, "s", ms, v, t0) for i, (ms, v) in enumerate(pts)]
    folder = write_tables(spark, tmp_path, {"readings": (rows, READINGS_DDL)})
    got = sorted((r.window_start.timestamp() if r.window_start.tzinfo else
                  r.window_start.replace(tzinfo=timezone.utc).timestamp(), r.max_step)
                 for r in sensors.custom_window_function(spark, folder).collect())
    assert got == [(0.0, 8.0), (15.0, 0.0)]


TEXT_DDL = "line_id bigint, source string, arrival_ts timestamp, line string"
MSG_DDL = ("topic string, msg_partition int, msg_offset bigint, msg_key string, value string, "
           "msg_ts timestamp")


def test_row_expansion(spark, tmp_path):
    t0 = datetime(2026, 3, 2, tzinfo=timezone.utc)
    lines = [(1, "f", t0, "One. Two!  Three?"), (2, "f", t0, ""), (3, "f", t0, "no end")]
    msgs = [("beans", 0, 1, None, '{"type":"SampleBean3","first":1}', t0),
            ("beans", 0, 2, None, "not json", t0)]
    folder = write_tables(spark, tmp_path, {"text_lines": (lines, TEXT_DDL),
                                            "messages": (msgs, MSG_DDL)})
    got = sorted((r.source, r.record_id, r.part_no, r.part)
                 for r in expansion.custom_row_expansion(spark, folder).collect())
    assert got == [("messages", "beans/0/1", 0, "first"), ("messages", "beans/0/1", 1, "type"),
                   ("text_lines", "1", 0, "One."), ("text_lines", "1", 1, "Two!"),
                   ("text_lines", "1", 2, "Three?"), ("text_lines", "3", 0, "no end")]

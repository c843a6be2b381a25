"""Tables by URI, damaged history, and texts at the edge of what parsers accept."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventide.functions.times import format_wall_time, parse_wall_time
from eventide.sources.messages import decode_messages
from eventide.sources.rides import parse_ride_lines
from eventide.tables import read_if_written, read_table_stream
from tests.conftest import write_tables


@pytest.mark.parametrize("scheme", ["", "file:"])
def test_folder_table_streams_whole(spark, tmp_path, scheme):
    folder = write_tables(spark, tmp_path, {"signal_csv": ([("a.csv", i, "1, A, x") for i in range(7)],
                                                           "file_name string, line_no bigint, line string")})
    query = (read_table_stream(spark, scheme + folder, "signal_csv").writeStream.format("memory")
             .queryName("whole" + scheme.strip(":")).trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.table("whole" + scheme.strip(":")).count() == 7


def test_damaged_history_is_an_error(spark, tmp_path):
    assert read_if_written(spark, str(tmp_path / "none")) is None
    (tmp_path / "bad").mkdir()
    (tmp_path / "bad" / "part-0.parquet").write_bytes(b"no parquet file; made up for this test")
    with pytest.raises(Exception):
        read_if_written(spark, str(tmp_path / "bad")).collect()


def test_line_ends_are_not_part_of_values(spark):
    line = "41,START,2026-03-04 06:10:00,2026-03-04 06:55:00,0,0,0,0,1,8,72"
    rows = spark.createDataFrame([("a", 1, line), ("a", 2, line + "\r"), ("a", 3, line + "\n")],
                                 "file_name string, line_no bigint, line string")
    assert [r.line_no for r in parse_ride_lines(spark, rows).where("reason is null").collect()] == [1]


def test_zero_offsets_are_written_as_z(spark):
    value = '{"type": "SampleBean", "first": "x", "second": 1, "third": "2026-03-04T06:10:00%s"}'
    rows = spark.createDataFrame([(value % end,) for end in ("Z", "+00:00", "+01:00", "Z\\n")], "value string")
    assert [r.third_offset for r in decode_messages(rows).collect()] == ["Z", "Z", "+01:00", None]


def test_wall_times_do_not_pass_through_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:  # 02:30 does not exist in New York on that day
        row = spark.range(1).select(parse_wall_time(spark, F.lit("2026-03-08 02:30:00"), "Europe/Berlin").alias("t"))
        row = row.select(F.unix_seconds("t").alias("s"), format_wall_time(spark, F.col("t"), "Europe/Berlin").alias("w"))
        assert tuple(row.first()) == (1772933400, "2026-03-08 02:30:00")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)

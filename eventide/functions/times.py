"""Time conversions that do not depend on the session time zone.

Spark keeps instants as microseconds since the epoch; wall-clock text is
rendered and parsed in the session zone. The helpers below convert between
an instant and its wall time in an explicit zone, so results are the same
whatever zone the session uses.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Exact wall-clock text: four-digit year, two-digit fields, one blank.
WALL_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"

MICROS_PER_MS = 1000
MS_PER_MINUTE = 60_000


def parse_wall_time(spark: SparkSession, text: Column, zone: str) -> Column:
    """Instant of strict ``yyyy-MM-dd HH:mm:ss`` text read as wall time in ``zone``.

    NULL for anything else: other layouts, unpadded fields, impossible dates.
    """
    wall = F.when(text.rlike(WALL_PATTERN), text.try_cast("timestamp_ntz"))
    return F.when(wall.isNotNull(), F.make_timestamp_ltz(
        F.year(wall), F.month(wall), F.day(wall), F.hour(wall), F.minute(wall), F.second(wall), F.lit(zone)))


def format_wall_time(spark: SparkSession, ts: Column, zone: str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` wall time of instant ``ts`` in ``zone``."""
    seconds = F.floor(F.unix_micros(ts) / F.lit(1_000_000)).cast("decimal(18,6)")
    utc = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
    return F.substring(F.convert_timezone(F.lit("UTC"), F.lit(zone), utc).cast("string"), 1, 19)


def epoch_ms(ts: Column) -> Column:
    return F.unix_millis(ts)


def whole_minutes_between(start: Column, end: Column) -> Column:
    """Whole minutes from ``start`` to ``end``, truncated toward zero."""
    diff_us = F.unix_micros(end) - F.unix_micros(start)
    return F.when(diff_us >= 0, F.floor(diff_us / 60_000_000)).otherwise(
        -F.floor(-diff_us / 60_000_000)).cast("bigint")


def floor_instant(ts: Column, unit_us: int) -> Column:
    """Start of the epoch-aligned ``unit_us`` bucket holding instant ``ts``."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(unit_us)) * F.lit(unit_us))


def utc_date(ts: Column) -> Column:
    """Calendar date of instant ``ts`` in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))

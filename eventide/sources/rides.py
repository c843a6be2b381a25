"""Ride log ingestion: validate and type 11-field ride event lines.

A line is split at commas with trailing empty fields dropped (JVM ``split``
semantics, so a trailing comma after field 11 is accepted). A valid line
has exactly 11 fields: ride id, ``START`` or ``END``, start and end time
(``yyyy-MM-dd HH:mm:ss``, UTC, on both kinds), start lon/lat, end lon/lat
(decimal text or empty for 0; kept at single precision and widened),
passenger count (16-bit), taxi id and driver id. Every other line is a
reject whose reason is ``fields`` or the name of the first failing field.
Files whose base name starts with ``.`` or ``_`` are in-progress copies and
never read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.staging import computed_once
from eventide.functions.times import parse_wall_time

FIELDS = ["ride_id", "kind", "start_time", "end_time", "start_lon", "start_lat", "end_lon",
          "end_lat", "passenger_cnt", "taxi_id", "driver_id"]
COORDS = ["start_lon", "start_lat", "end_lon", "end_lat"]
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

RIDE_COLUMNS = ["file_name", "line_no", "ride_id", "is_start", "start_time", "end_time",
                "start_lon", "start_lat", "end_lon", "end_lat", "passenger_cnt", "taxi_id",
                "driver_id"]


def visible(file_col: Column) -> Column:
    """False for hidden files: base name starting with ``.`` or ``_``."""
    base = F.regexp_extract(file_col, r"[^/]*$", 0)
    return ~(base.startswith(".") | base.startswith("_"))


def _integer(text: Column, kind: str) -> Column:
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(kind))


def _coordinate(text: Column) -> Column:
    single = F.when(text == "", F.lit(0.0).cast("float")).when(
        text.rlike(DECIMAL_TEXT), text.try_cast("float"))
    return single.cast("double")


def parse_ride_lines(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Typed ride columns plus ``reason`` (NULL for a valid line).

    ``lines`` has ``file_name``, ``line_no`` and ``line``; hidden files are
    dropped here. The line is split once; fields past the end are NULL.
    """
    shown = lines.where(visible(F.col("file_name")))
    split = shown.withColumn("_parts", F.split(F.regexp_replace("line", r",+\z", ""), ",", -1))
    texts = split.select("file_name", "line_no", "line", F.size("_parts").alias("_n"),
                         *[F.get(F.col("_parts"), i).alias(f"_f{i}") for i in range(len(FIELDS))])
    f = [F.col(f"_f{i}") for i in range(len(FIELDS))]
    typed = texts.select(
        "file_name", "line_no", "line", "_n",
        _integer(f[0], "bigint").alias("ride_id"),
        F.when(f[1] == "START", True).when(f[1] == "END", False).alias("is_start"),
        parse_wall_time(spark, f[2], "UTC").alias("start_time"),
        parse_wall_time(spark, f[3], "UTC").alias("end_time"),
        *[_coordinate(f[4 + i]).alias(c) for i, c in enumerate(COORDS)],
        _integer(f[8], "smallint").cast("int").alias("passenger_cnt"),
        _integer(f[9], "bigint").alias("taxi_id"),
        _integer(f[10], "bigint").alias("driver_id"),
    )
    reason = F.when(F.col("_n") != len(FIELDS), F.lit("fields"))
    for name in FIELDS:
        col = "is_start" if name == "kind" else name
        reason = reason.when(F.col(col).isNull(), F.lit(name))
    return computed_once(typed.withColumn("reason", reason).drop("_n"))


def valid_rides(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*RIDE_COLUMNS)


def ride_rejects(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line",
                                                            "reason")


def event_time(is_start: Column, start_time: Column, end_time: Column) -> Column:
    """A ride event's time: start time for START rows, end time for END rows."""
    return F.when(is_start, start_time).otherwise(end_time)


def render_ride(spark: SparkSession, rides: DataFrame) -> Column:
    """Canonical 11-field text of a typed ride row.

    Doubles print as the JVM does (shortest round-trip digits, ``0.0`` for
    zero, scientific notation below 1e-3 and from 1e7); times as UTC wall
    time.
    """
    from eventide.functions.times import format_wall_time

    return F.concat_ws(
        ",", F.col("ride_id").cast("string"),
        F.when(F.col("is_start"), F.lit("START")).otherwise(F.lit("END")),
        format_wall_time(spark, F.col("start_time"), "UTC"),
        format_wall_time(spark, F.col("end_time"), "UTC"),
        *[F.col(c).cast("string") for c in COORDS],
        F.col("passenger_cnt").cast("string"), F.col("taxi_id").cast("string"),
        F.col("driver_id").cast("string"))

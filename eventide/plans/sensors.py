"""Sensor jobs: windowed temperature statistics, watermarks and late rows.

Readings arrive out of event-time order. The windowed jobs follow a stream
that tolerates 5 seconds of disorder: in arrival order (``arrival_ts``, then
``seq``) each row's watermark is the largest earlier event time minus 5 s,
and a row whose window has already closed under it is dropped as late.
Temperatures follow Spark's rules: aggregates skip NULL, and NaN ranks
above every number.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.aggregates import aggregate_by
from eventide.operators.pairs import first_later_match
from eventide.operators.watermarks import behind, tumbling_end_ms, with_late_flag, with_watermark_ms
from eventide.operators.windows import time_window_aggregate, window_fold, window_process
from eventide.tables import read_table


def arrival_order():
    """Arrival order of readings: ``arrival_ts``, then ``seq``."""
    return [F.col("arrival_ts"), F.col("seq")]


LATE_BOUND_MS = 5_000
PERIODIC_BOUND_MS = 60_000
MARKER_SENSOR = "sensor_1"


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "readings")


def kept_readings(df: DataFrame, window_ms: int, bound_ms: int = LATE_BOUND_MS) -> DataFrame:
    """Rows the windowed job keeps: not late for their ``window_ms`` window."""
    flagged = with_late_flag(df, F.col("ts_ms"), arrival_order(), bound_ms, window_ms)
    return flagged.where(~F.col("late"))


def min_max_by_window_end(kept: DataFrame, window_ms: int) -> DataFrame:
    return (kept.withColumn("end_ms", tumbling_end_ms(F.col("ts_ms"), window_ms))
            .groupBy("sensor_id", "end_ms")
            .agg(F.min("temperature").alias("min_temp"), F.max("temperature").alias("max_temp"))
            .select("sensor_id", "min_temp", "max_temp", "end_ms"))


def sensor_min_max_5s_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch form: min and max per sensor and 5 s window, late rows dropped."""
    return min_max_by_window_end(kept_readings(readings(spark, data_dir), 5_000), 5_000)


def sensor_min_max_5s(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live sensor job: readings read as a stream, each 5 s window
    appended once when it closes, open windows flushed at end of input."""
    from eventide.session import run_folder
    from eventide.streaming.runner import drain
    from eventide.streaming.sensors import SensorWindowJob
    from eventide.tables import read_table_stream

    folder = run_folder(spark, "sensor-min-max")
    job = SensorWindowJob(f"{folder}/job")
    drain(read_table_stream(spark, data_dir, "readings"), job, f"{folder}/checkpoint")
    job.flush(spark)
    return job.read(spark)


def _event_windows(kept: DataFrame, size: str, aggs) -> DataFrame:
    return time_window_aggregate(kept, ["sensor_id"], F.timestamp_millis("ts_ms"), size, aggs)


def sensor_min_15s(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = kept_readings(readings(spark, data_dir), 15_000)
    return _event_windows(kept, "15 seconds", [F.min("temperature").alias("min_temp")]).select(
        "sensor_id", "window_start", "window_end", "min_temp")


def sensor_mean_15s(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = kept_readings(readings(spark, data_dir), 15_000)
    return _event_windows(kept, "15 seconds", [F.avg("temperature").alias("mean_temp"),
                                               F.count(F.lit(1)).alias("n_readings")]).select(
        "sensor_id", "window_start", "window_end", "mean_temp", "n_readings")


def sensor_window_stats_15s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, mean, max and count per 15 s window in one pass over one source."""
    kept = kept_readings(readings(spark, data_dir), 15_000)
    return _event_windows(kept, "15 seconds", [
        F.min("temperature").alias("min_temp"), F.avg("temperature").alias("mean_temp"),
        F.max("temperature").alias("max_temp"), F.count(F.lit(1)).alias("n_readings")]).select(
        "sensor_id", "window_start", "window_end", "min_temp", "mean_temp", "max_temp",
        "n_readings")


def sensor_processing_time_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min/max per sensor in 5 s windows of arrival (processing) time."""
    df = readings(spark, data_dir)
    return (time_window_aggregate(df, ["sensor_id"], F.col("arrival_ts"), "5 seconds",
                                  [F.min("temperature").alias("min_temp"),
                                   F.max("temperature").alias("max_temp")])
            .select("sensor_id", "min_temp", "max_temp",
                    F.unix_millis("window_end").alias("end_ms")))


def bounded_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with the periodic watermark (largest earlier time minus 60 s)."""
    df = with_watermark_ms(readings(spark, data_dir), F.col("ts_ms"), arrival_order(), PERIODIC_BOUND_MS)
    return df.select("seq", "sensor_id", "ts_ms", "temperature", "watermark_ms",
                     behind(F.col("ts_ms"), F.col("watermark_ms")).alias("behind"))


def marker_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with a watermark that only ``sensor_1`` rows advance."""
    df = with_watermark_ms(readings(spark, data_dir), F.col("ts_ms"), arrival_order(), PERIODIC_BOUND_MS,
                           marker=is_marker())
    return df.select("seq", "sensor_id", "ts_ms", "watermark_ms",
                     behind(F.col("ts_ms"), F.col("watermark_ms")).alias("behind"))


def late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings the 5 s window job drops, with the watermark and window end."""
    flagged = with_late_flag(readings(spark, data_dir), F.col("ts_ms"), arrival_order(),
                             LATE_BOUND_MS, 5_000)
    return flagged.where("late").select("seq", "sensor_id", "ts_ms", "watermark_ms",
                                        "window_end_ms")


def late_readings_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    flagged = with_late_flag(readings(spark, data_dir), F.col("ts_ms"), arrival_order(),
                             LATE_BOUND_MS, 5_000)
    return (flagged.groupBy("sensor_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count(F.when(F.col("late"), 1)).alias("n_late"))
            .withColumn("late_share", F.col("n_late") / F.col("n_rows")))


def late_readings_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per minute of arrival: readings received, dropped as late by the 5 s
    window job, and the late share; a view of how disorder varies in time."""
    from eventide.functions.times import floor_instant

    flagged = with_late_flag(readings(spark, data_dir), F.col("ts_ms"), arrival_order(),
                             LATE_BOUND_MS, 5_000)
    return (flagged.groupBy(floor_instant(F.col("arrival_ts"), 60_000_000).alias("minute"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count(F.when(F.col("late"), 1)).alias("n_late"))
            .withColumn("late_share", F.col("n_late") / F.col("n_rows")))


WINDOW_ROWS_SCHEMA = ("sensor_id string, min_temp double, max_temp double, min_nan boolean, "
                      "max_nan boolean, end_ms bigint, n_rows bigint")


def min_max_of_windows(rows: pd.DataFrame) -> pd.DataFrame:
    """Whole-window function: min, max and row count of each sensor window.

    NULL temperatures are skipped and NaN ranks above every number, as in
    Spark. pandas holds NULL and NaN alike, so the input carries ``is_nan``
    and the output flags a NaN result in ``min_nan`` / ``max_nan``.
    """
    nan = rows["is_nan"].fillna(False).astype(bool)
    frame = rows.assign(num=rows["temperature"].where(~nan), nan=nan)
    per = frame.groupby(["sensor_id", "window_end_ms"], sort=False).agg(
        lo=("num", "min"), hi=("num", "max"), any_nan=("nan", "any"), n_rows=("nan", "size"))
    per = per.reset_index()
    return pd.DataFrame({
        "sensor_id": per["sensor_id"],
        "min_temp": per["lo"],
        "max_temp": per["hi"].where(~per["any_nan"]),
        "min_nan": per["lo"].isna() & per["any_nan"],
        "max_nan": per["any_nan"],
        "end_ms": per["window_end_ms"].astype("int64"),
        "n_rows": per["n_rows"].astype("int64"),
    })


def sensor_window_process(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min/max per sensor and 5 s window from all kept rows of the window."""
    return process_5s_windows(kept_readings(readings(spark, data_dir), 5_000))


def process_5s_windows(kept: DataFrame) -> DataFrame:
    """Apply the whole-window function to complete 5 s windows of kept rows."""
    rows = kept.select("sensor_id", "ts_ms", "temperature", F.isnan("temperature").alias("is_nan"))
    out = window_process(rows, ["sensor_id"], "ts_ms", 5_000, min_max_of_windows,
                         WINDOW_ROWS_SCHEMA)
    nan = F.lit(float("nan"))
    return out.select("sensor_id",
                      F.when(F.col("min_nan"), nan).otherwise(F.col("min_temp")).alias("min_temp"),
                      F.when(F.col("max_nan"), nan).otherwise(F.col("max_temp")).alias("max_temp"),
                      "end_ms", "n_rows")


def is_marker():
    """Rows whose event time may advance a marker-driven watermark."""
    return F.coalesce(F.col("sensor_id") == MARKER_SENSOR, F.lit(False))


def count_5s_windows(kept: DataFrame) -> DataFrame:
    """Min, max and number of kept rows per sensor and 5 s window."""
    return _event_windows(kept, "5 seconds", [
        F.min("temperature").alias("min_temp"), F.max("temperature").alias("max_temp"),
        F.count(F.lit(1)).alias("n_rows")]).select(
        "sensor_id", "min_temp", "max_temp", F.unix_millis("window_end").alias("end_ms"), "n_rows")


def custom_window_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """A caller's fold over each sensor's 15 s event-time window.

    The fold here tracks the largest change between consecutive readings in
    event-time order: a function of the ordered rows, not a plain aggregate.
    Kept rows only, as in the windowed jobs.
    """
    kept = kept_readings(readings(spark, data_dir), 15_000).where(
        F.col("temperature").isNotNull() & ~F.isnan("temperature"))
    steps = kept.withColumn("pair", F.struct(F.col("temperature").alias("last"),
                                             F.lit(0.0).alias("jump")))

    def fold(acc, x):
        return F.struct(x["last"].alias("last"),
                        F.greatest(acc["jump"], F.abs(x["last"] - acc["last"])).alias("jump"))

    folded = window_fold(steps, ["sensor_id"], F.timestamp_millis("ts_ms"), "15 seconds",
                         fold, "pair", "acc")
    return folded.select("sensor_id", "window_start", "window_end",
                         F.col("acc.jump").alias("max_step"))


WATERMARK_SQL = """
SELECT seq, sensor_id, ts_ms, temperature,
       max(ts_ms) OVER (ORDER BY arrival_ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
         - 60000 AS watermark_ms
FROM readings
"""

BOUNDED_WATERMARK_SQL = f"""
SELECT seq, sensor_id, ts_ms, temperature, watermark_ms,
       coalesce(ts_ms <= watermark_ms, false) AS behind
FROM ({WATERMARK_SQL})
"""

MARKER_WATERMARK_SQL = """
SELECT seq, sensor_id, ts_ms, watermark_ms, coalesce(ts_ms <= watermark_ms, false) AS behind
FROM (SELECT seq, sensor_id, ts_ms,
             max(CASE WHEN sensor_id = 'sensor_1' THEN ts_ms END) OVER (
               ORDER BY arrival_ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - 60000 AS watermark_ms
      FROM readings)
"""


SENSOR_MARKER_WINDOWS_SQL = f"""
SELECT sensor_id, min(temperature) AS min_temp, max(temperature) AS max_temp, end_ms, count(*) AS n_rows
FROM (SELECT sensor_id, temperature, watermark_ms, (ts_ms // 5000 + 1) * 5000 AS end_ms
      FROM readings JOIN (SELECT seq, watermark_ms FROM ({MARKER_WATERMARK_SQL})) USING (seq))
WHERE watermark_ms IS NULL OR end_ms - 1 > watermark_ms
GROUP BY sensor_id, end_ms
"""


def _late_sql(window_ms: int) -> str:
    return f"""
SELECT *, coalesce(window_end_ms - 1 <= watermark_ms, false) AS late
FROM (SELECT seq, sensor_id, ts_ms, temperature, arrival_ts,
             max(ts_ms) OVER (ORDER BY arrival_ts, seq
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000 AS watermark_ms,
             (ts_ms // {window_ms} + 1) * {window_ms} AS window_end_ms
      FROM readings)
"""


SENSOR_MIN_MAX_5S_SQL = f"""
SELECT sensor_id, min(temperature) AS min_temp, max(temperature) AS max_temp,
       window_end_ms AS end_ms
FROM ({_late_sql(5000)}) WHERE NOT late
GROUP BY sensor_id, window_end_ms
"""

SENSOR_WINDOW_PROCESS_SQL = f"""
SELECT sensor_id, min(temperature) AS min_temp, max(temperature) AS max_temp,
       window_end_ms AS end_ms, count(*) AS n_rows
FROM ({_late_sql(5000)}) WHERE NOT late
GROUP BY sensor_id, window_end_ms
"""

SENSOR_WINDOW_STATS_15S_SQL = f"""
SELECT sensor_id, make_timestamp((window_end_ms - 15000) * 1000) AS window_start,
       make_timestamp(window_end_ms * 1000) AS window_end,
       min(temperature) AS min_temp, avg(temperature) AS mean_temp,
       max(temperature) AS max_temp, count(*) AS n_readings
FROM ({_late_sql(15000)}) WHERE NOT late
GROUP BY sensor_id, window_end_ms
"""

SENSOR_MIN_15S_SQL = f"""
SELECT sensor_id, window_start, window_end, min_temp FROM ({SENSOR_WINDOW_STATS_15S_SQL})
"""

SENSOR_MEAN_15S_SQL = f"""
SELECT sensor_id, window_start, window_end, mean_temp, n_readings
FROM ({SENSOR_WINDOW_STATS_15S_SQL})
"""

LATE_READINGS_SQL = f"""
SELECT seq, sensor_id, ts_ms, watermark_ms, window_end_ms FROM ({_late_sql(5000)}) WHERE late
"""

LATE_READINGS_PER_SENSOR_SQL = f"""
SELECT sensor_id, count(*) AS n_rows, count(*) FILTER (WHERE late) AS n_late,
       count(*) FILTER (WHERE late) / count(*) AS late_share
FROM ({_late_sql(5000)}) GROUP BY sensor_id
"""

LATE_READINGS_PER_MINUTE_SQL = f"""
SELECT make_timestamp(epoch_us(arrival_ts) // 60000000 * 60000000) AS minute, count(*) AS n_rows,
       count(*) FILTER (WHERE late) AS n_late, count(*) FILTER (WHERE late) / count(*) AS late_share
FROM ({_late_sql(5000)}) GROUP BY 1
"""

SENSOR_PROCESSING_TIME_MIN_MAX_SQL = """
SELECT sensor_id, min(temperature) AS min_temp, max(temperature) AS max_temp,
       (epoch_us(arrival_ts) // 5000000 + 1) * 5000 AS end_ms
FROM readings GROUP BY sensor_id, end_ms
"""


HOUR_MS = 3_600_000


class LineFit:
    """Least-squares line of temperature over time, from means and centred sums that can be merged."""

    state = "n long, t double, y double, tt double, ty double"
    result = "n_readings long, mean_temp double, trend double"

    def create(self) -> tuple:
        return 0, 0.0, 0.0, 0.0, 0.0

    def add(self, acc: tuple, rows) -> tuple:
        t, y = rows["in_hour"].to_numpy(float), rows["temperature"].to_numpy(float)
        dt = t - t.mean()
        return self.merge(acc, (len(t), t.mean(), y.mean(), float(dt @ dt), float(dt @ (y - y.mean()))))

    def merge(self, a: tuple, b: tuple) -> tuple:
        n = a[0] + b[0]
        share, dt, dy = b[0] / n, b[1] - a[1], b[2] - a[2]
        both = a[0] * share
        return n, a[1] + dt * share, a[2] + dy * share, a[3] + b[3] + dt * dt * both, a[4] + b[4] + dt * dy * both

    def finish(self, acc: tuple) -> tuple:
        n, _, mean, tt, ty = acc
        trend = ty / tt * HOUR_MS if tt else None
        return n, mean, 0.0 if trend is not None and abs(trend) < 1e-6 else trend


def _finite(df: DataFrame) -> DataFrame:
    return df.where("temperature is not null and not isnan(temperature) and abs(temperature) < double('infinity')")


def sensor_hourly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and hour, the mean temperature and how fast it rises or falls, in degrees per hour."""
    hour = F.floor(F.col("ts_ms") / HOUR_MS)
    rows = _finite(read_table(spark, data_dir, "readings")).select(
        "sensor_id", F.timestamp_millis(hour * HOUR_MS).alias("hour_start"), (F.col("ts_ms") - hour * HOUR_MS).alias("in_hour"), "temperature")
    return aggregate_by(rows, ["sensor_id", "hour_start"], LineFit())


HOURLY_TREND_SQL = """
SELECT sensor_id, make_timestamp(h * 3600000000) AS hour_start, count(*) AS n_readings, avg(temperature) AS mean_temp,
       CASE WHEN min(ts_ms) = max(ts_ms) THEN NULL
            WHEN abs(regr_slope(temperature, (ts_ms - h * 3600000) / 3600000)) < 0.000001 THEN 0
            ELSE regr_slope(temperature, (ts_ms - h * 3600000) / 3600000) END AS trend
FROM (SELECT *, CAST(floor(ts_ms / 3600000) AS BIGINT) AS h FROM readings WHERE isfinite(temperature))
GROUP BY sensor_id, h
"""


def sensor_sudden_rises(spark: SparkSession, data_dir: str, degrees: float = 5.0, within_ms: int = 60_000) -> DataFrame:
    """Readings that the same sensor tops by ``degrees`` within a minute, each with the first reading to do so."""
    rows = _finite(read_table(spark, data_dir, "readings")).select("seq", "sensor_id", "ts_ms", "temperature")
    found = first_later_match(rows, ["sensor_id"], "ts_ms", "seq", within_ms,
                              lambda first, then: then["temperature"] - first["temperature"] >= degrees, rising="temperature")
    return found.select(F.col("first.seq").alias("start_seq"), "first.sensor_id", F.col("then.seq").alias("end_seq"),
                        (F.col("then.temperature") - F.col("first.temperature")).alias("rise"))


SENSOR_SUDDEN_RISES_SQL = """
SELECT a.seq AS start_seq, a.sensor_id, arg_min(b.seq, (b.ts_ms, b.seq)) AS end_seq,
       arg_min(b.temperature - a.temperature, (b.ts_ms, b.seq)) AS rise
FROM readings a JOIN readings b ON a.sensor_id = b.sensor_id AND b.ts_ms >= a.ts_ms AND b.ts_ms < a.ts_ms + 60000
WHERE (b.ts_ms > a.ts_ms OR b.seq > a.seq) AND isfinite(a.temperature) AND isfinite(b.temperature)
      AND b.temperature - a.temperature >= 5
GROUP BY a.seq, a.sensor_id
"""

"""Ride jobs: ingestion, rejects, starts, long rides, completions, order.

A START is matched by an END of the same ride whose event time is at least
the START's and less than 120 minutes after it; several STARTs may share
one END. The earliest such END completes the ride; a START without one has
timed out. Lookups run per ride over event-time order (START before END on
a tie), using the blocked ``next_match`` operator, so no ride and no stretch
of time has to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.times import floor_instant, utc_date, whole_minutes_between
from eventide.operators.expand import explode_range
from eventide.operators.scans import running_aggregate
from eventide.operators.sequences import next_match
from eventide.sources.rides import (RIDE_COLUMNS, event_time, parse_ride_lines, render_ride,
                                    ride_rejects, valid_rides)
from eventide.session import run_folder
from eventide.tables import read_table

LONG_RIDE_US = 120 * 60 * 1_000_000
HOUR_US = 3_600_000_000
BREAK_SECONDS = 4 * 3600


def parsed_ride_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_ride_lines(spark, read_table(spark, data_dir, "ride_log"))


def ride_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ride events of the visible ride log files, typed."""
    return valid_rides(parsed_ride_log(spark, data_dir))


def ingest_ride_log_stream(spark: SparkSession, data_dir: str):
    """Read the ride log once as a stream; write the rides and rejects tables.

    Returns the sink, whose ``rides`` and ``rejects`` folders hold the result.
    """
    from eventide.streaming.ingest import RideIngestSink
    from eventide.streaming.runner import drain
    from eventide.tables import read_table_stream

    folder = run_folder(spark, "ride-ingest")
    sink = RideIngestSink(f"{folder}/out")
    drain(read_table_stream(spark, data_dir, "ride_log"), sink, f"{folder}/checkpoint")
    return sink


def ride_log_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ingestion job as a stream: the rides table it writes."""
    return ingest_ride_log_stream(spark, data_dir).rides.read(spark)


def ride_starts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live long-rides job: START events of the streamed ride log."""
    return ride_log_ingest_stream(spark, data_dir).where(F.col("is_start"))


def ride_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid lines of visible files with the first failing field."""
    return ride_rejects(parsed_ride_log(spark, data_dir))


def ride_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid START event: a single-stage match."""
    return ride_log_ingest(spark, data_dir).where(F.col("is_start"))


def starts_with_end(rides: DataFrame) -> DataFrame:
    """START rows with ``m``: the earliest END of the ride at or after the
    START's event time and under 120 minutes after it, else NULL."""
    timed = rides.withColumn("event_time", event_time(F.col("is_start"), F.col("start_time"),
                                                      F.col("end_time")))
    order = [F.col("event_time"), F.when(F.col("is_start"), 0).otherwise(1),
             F.col("file_name"), F.col("line_no")]
    found = next_match(timed, ["ride_id"], order, ["event_time"], when=~F.col("is_start"),
                       into="m")
    in_time = (F.unix_micros(F.col("m.event_time"))
               < F.unix_micros(F.col("event_time")) + F.lit(LONG_RIDE_US))
    return found.where(F.col("is_start")).withColumn("m", F.when(in_time, F.col("m")))


def long_ride_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """START rows with no END of the ride within 120 minutes of event time."""
    return (starts_with_end(ride_log_ingest(spark, data_dir)).where(F.col("m").isNull())
            .select("file_name", "line_no", "ride_id", "start_time", "taxi_id", "driver_id"))


def ride_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """START rows completed by an END within 120 minutes, with whole minutes."""
    done = starts_with_end(ride_log_ingest(spark, data_dir)).where(F.col("m").isNotNull())
    return done.select("file_name", "line_no", "ride_id",
                       F.col("event_time").alias("start_time"),
                       F.col("m.event_time").alias("end_time"),
                       whole_minutes_between(F.col("event_time"), F.col("m.event_time"))
                       .alias("minutes"))


def ride_export(spark: SparkSession, data_dir: str) -> DataFrame:
    rides = ride_log_ingest(spark, data_dir)
    return rides.select("file_name", "line_no", render_ride(spark, rides).alias("line"))


def ride_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per ride: first START, last END, what is missing or backwards.

    Taxi, driver and passengers come together from the ride's first event.
    """
    at = event_time(F.col("is_start"), F.col("start_time"), F.col("end_time"))
    first = F.min(F.struct(at.alias("at"), (~F.col("is_start")).alias("is_end"), "file_name", "line_no",
                           "taxi_id", "driver_id", "passenger_cnt"))
    rides = ride_log_ingest(spark, data_dir).groupBy("ride_id").agg(
        F.min(F.when(F.col("is_start"), at)).alias("started_at"),
        F.max(F.when(~F.col("is_start"), at)).alias("ended_at"),
        first.alias("first"), F.count(F.lit(1)).alias("n_lines"))
    status = (F.when(F.col("ended_at").isNull(), "no_end").when(F.col("started_at").isNull(), "no_start")
              .when(F.col("ended_at") < F.col("started_at"), "backwards").otherwise("complete"))
    return rides.select("ride_id", "started_at", "ended_at", status.alias("status"), "first.taxi_id",
                        "first.driver_id", "first.passenger_cnt", "n_lines")


def taxi_busy_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per taxi and UTC hour: seconds with a ride under way, and rides under way.

    Rides that begin in the same second of an hour are joined before overlaps
    are resolved, so a taxi's hour never has more than 3,600 rows to order.
    """
    rides = ride_ledger(spark, data_dir).where("status = 'complete' AND ended_at > started_at").select(
        "taxi_id", F.unix_seconds("started_at").alias("s"), F.unix_seconds("ended_at").alias("e"))
    hours = explode_range(rides, F.floor(F.col("s") / 3600), F.floor((F.col("e") - 1) / 3600), "hour")
    opens = F.col("hour") * 3600
    parts = hours.groupBy("taxi_id", "hour", F.greatest("s", opens).alias("s")).agg(
        F.max(F.least("e", opens + 3600)).alias("e"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("taxi_id", "hour").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    new = F.greatest(F.lit(0), F.col("e") - F.greatest("s", F.max("e").over(earlier)))
    return (parts.withColumn("new", new).groupBy("taxi_id", "hour")
            .agg(F.sum("new").alias("busy_seconds"), F.sum("n").alias("rides"))
            .select("taxi_id", F.timestamp_seconds(opens).alias("hour_start"), "busy_seconds", "rides"))


def area_taxi_surplus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city area and UTC hour: pickups, drop-offs, and how many more taxis have come than left so far.

    A ride's pickup is its earliest START, its drop-off its earliest END. An
    area is a hundredth of a degree wide and high. Places that are unknown (0)
    or impossible are left out.
    """
    def earliest(is_start: bool, kind: str) -> Column:
        row = F.struct(f"{kind}_time", "file_name", "line_no", F.col(f"{kind}_lon").alias("lon"), F.col(f"{kind}_lat").alias("lat"))
        return F.min(F.when(F.col("is_start") == is_start, row))

    rides = ride_log_ingest(spark, data_dir).groupBy("ride_id").agg(
        earliest(True, "start").alias("pickup"), earliest(False, "end").alias("dropoff"))
    stop = lambda c, t, sign: F.struct(F.col(f"{c}.{t}").alias("at"), F.col(f"{c}.lon").alias("lon"),
                                       F.col(f"{c}.lat").alias("lat"), F.lit(sign).alias("sign"))
    stops = rides.select(F.inline(F.array(stop("pickup", "start_time", -1), stop("dropoff", "end_time", 1)))).where(
        "lon <> 0 AND lat <> 0 AND abs(lon) <= 180 AND abs(lat) <= 90")
    hours = stops.groupBy(F.floor(F.col("lon") * 100).alias("x"), F.floor(F.col("lat") * 100).alias("y"),
                          floor_instant(F.col("at"), HOUR_US).alias("hour_start")).agg(
        F.count_if(F.col("sign") < 0).alias("pickups"), F.count_if(F.col("sign") > 0).alias("dropoffs"))
    so_far = Window.partitionBy("x", "y").orderBy("hour_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return hours.withColumn("surplus", F.sum(F.col("dropoffs") - F.col("pickups")).over(so_far))


def driver_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each driver's shifts, parted by ``BREAK_SECONDS`` or more without a ride under way.

    Shows the rides and taxis of a shift and the seconds spent driving, with
    overlapping rides counted once. Only complete rides count.
    """
    folder = run_folder(spark, "driver-shifts")
    (ride_ledger(spark, data_dir).where("status = 'complete'")
     .select("driver_id", "taxi_id", "ride_id", F.unix_seconds("started_at").alias("s"), F.unix_seconds("ended_at").alias("e"))
     .write.parquet(folder))
    order = [F.col("s"), F.col("ride_id")]
    rides = running_aggregate(spark.read.parquet(folder), ["driver_id"], order, {"until": ("max", F.col("e"))}, inclusive=False)
    opens = F.coalesce(F.col("s") - F.col("until") >= BREAK_SECONDS, F.lit(True))
    rides = running_aggregate(rides.withColumn("opens", opens.cast("long")), ["driver_id"], order, {"shift": ("sum", F.col("opens"))})
    alone = F.greatest(F.lit(0), F.col("e") - F.greatest("s", "until"))
    return (rides.groupBy("driver_id", "shift")
            .agg(F.timestamp_seconds(F.min("s")).alias("shift_start"), F.timestamp_seconds(F.max("e")).alias("shift_end"),
                 F.count("*").alias("rides"), F.countDistinct("taxi_id").alias("taxis"), F.sum(alone).alias("driving_seconds"))
            .drop("shift"))


def ride_event_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of each valid event in ride order: event time, START before END.

    A global rank without a global sort: count events per (time, kind), take
    a running total over those distinct keys (blocked scan), and join back.
    """
    rides = ride_log_ingest(spark, data_dir).withColumn(
        "event_ms", F.unix_millis(event_time(F.col("is_start"), F.col("start_time"),
                                             F.col("end_time"))))
    rides = rides.withColumn("_kind_rank", F.when(F.col("is_start"), 0).otherwise(1))
    counts = rides.groupBy("event_ms", "_kind_rank").agg(F.count(F.lit(1)).alias("_n"))
    before = running_aggregate(counts, keys=[], order=[F.col("event_ms"), F.col("_kind_rank")],
                               aggs={"_before": ("sum", F.col("_n"))}, inclusive=False)
    ranks = before.select("event_ms", "_kind_rank",
                          (F.coalesce(F.col("_before"), F.lit(0)) + 1).cast("bigint").alias("rank"))
    return rides.join(ranks, ["event_ms", "_kind_rank"]).select(
        "file_name", "line_no", "ride_id", "is_start", "event_ms", "rank")


def ride_starts_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    starts = ride_starts(spark, data_dir)
    return (starts.groupBy(floor_instant(F.col("start_time"), HOUR_US).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("starts"),
                 F.sum("passenger_cnt").cast("bigint").alias("passengers")))


def ride_timeouts_per_taxi_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Starts and timed-out starts per taxi and UTC day of start."""
    starts = starts_with_end(ride_log_ingest(spark, data_dir))
    return (starts.groupBy("taxi_id", utc_date(F.col("start_time")).alias("day"))
            .agg(F.count(F.lit(1)).alias("starts"),
                 F.count(F.when(F.col("m").isNull(), 1)).alias("timeouts"))
            .withColumn("timeout_share", F.col("timeouts") / F.col("starts")))


def ride_timeouts_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour of start time: valid starts and those that timed out."""
    starts = starts_with_end(ride_log_ingest(spark, data_dir))
    return (starts.groupBy(floor_instant(F.col("start_time"), HOUR_US).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("starts"),
                 F.count(F.when(F.col("m").isNull(), 1)).alias("timeouts"))
            .withColumn("timeout_share", F.col("timeouts") / F.col("starts")))


_RIDE_FIELDS_SQL = r"""
SELECT file_name, line_no, line, p, len(p) AS n,
       CASE WHEN regexp_matches(p[1], '^[+-]?[0-9]+$') THEN TRY_CAST(p[1] AS BIGINT) END AS ride_id,
       CASE p[2] WHEN 'START' THEN true WHEN 'END' THEN false END AS is_start,
       CASE WHEN regexp_matches(p[3], '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$')
            THEN try_strptime(p[3], '%Y-%m-%d %H:%M:%S') END AS start_time,
       CASE WHEN regexp_matches(p[4], '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$')
            THEN try_strptime(p[4], '%Y-%m-%d %H:%M:%S') END AS end_time,
       CASE WHEN p[5] = '' THEN 0.0 WHEN regexp_matches(p[5], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
            THEN CAST(TRY_CAST(p[5] AS FLOAT) AS DOUBLE) END AS start_lon,
       CASE WHEN p[6] = '' THEN 0.0 WHEN regexp_matches(p[6], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
            THEN CAST(TRY_CAST(p[6] AS FLOAT) AS DOUBLE) END AS start_lat,
       CASE WHEN p[7] = '' THEN 0.0 WHEN regexp_matches(p[7], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
            THEN CAST(TRY_CAST(p[7] AS FLOAT) AS DOUBLE) END AS end_lon,
       CASE WHEN p[8] = '' THEN 0.0 WHEN regexp_matches(p[8], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
            THEN CAST(TRY_CAST(p[8] AS FLOAT) AS DOUBLE) END AS end_lat,
       CASE WHEN regexp_matches(p[9], '^[+-]?[0-9]+$') THEN CAST(TRY_CAST(p[9] AS SMALLINT) AS INTEGER) END AS passenger_cnt,
       CASE WHEN regexp_matches(p[10], '^[+-]?[0-9]+$') THEN TRY_CAST(p[10] AS BIGINT) END AS taxi_id,
       CASE WHEN regexp_matches(p[11], '^[+-]?[0-9]+$') THEN TRY_CAST(p[11] AS BIGINT) END AS driver_id
FROM (SELECT *, string_split(regexp_replace(line, ',+$', ''), ',') AS p FROM ride_log
      WHERE NOT (regexp_extract(file_name, '[^/]*$') LIKE '.%'
                 OR regexp_extract(file_name, '[^/]*$') LIKE '\_%' ESCAPE '\'))
"""

_RIDE_CHECKED_SQL = f"""
SELECT *, CASE WHEN n <> 11 THEN 'fields' WHEN ride_id IS NULL THEN 'ride_id'
  WHEN is_start IS NULL THEN 'kind' WHEN start_time IS NULL THEN 'start_time'
  WHEN end_time IS NULL THEN 'end_time' WHEN start_lon IS NULL THEN 'start_lon'
  WHEN start_lat IS NULL THEN 'start_lat' WHEN end_lon IS NULL THEN 'end_lon'
  WHEN end_lat IS NULL THEN 'end_lat' WHEN passenger_cnt IS NULL THEN 'passenger_cnt'
  WHEN taxi_id IS NULL THEN 'taxi_id' WHEN driver_id IS NULL THEN 'driver_id' END AS reason
FROM ({_RIDE_FIELDS_SQL})
"""

RIDE_LOG_INGEST_SQL = f"""
SELECT {', '.join(RIDE_COLUMNS)} FROM ({_RIDE_CHECKED_SQL}) WHERE reason IS NULL
"""

RIDE_LOG_REJECTS_SQL = f"""
SELECT file_name, line_no, line, reason FROM ({_RIDE_CHECKED_SQL}) WHERE reason IS NOT NULL
"""

RIDE_STARTS_SQL = f"SELECT * FROM ({RIDE_LOG_INGEST_SQL}) WHERE is_start"

# Completion stated as an interval join: the earliest END in [t, t + 120 min).
_START_END_SQL = f"""
SELECT s.file_name, s.line_no, s.ride_id, s.start_time, s.taxi_id, s.driver_id,
       min(CASE WHEN NOT e.is_start THEN e.end_time END) AS end_time
FROM ({RIDE_STARTS_SQL}) s
LEFT JOIN ({RIDE_LOG_INGEST_SQL}) e
  ON e.ride_id = s.ride_id AND NOT e.is_start AND e.end_time >= s.start_time
 AND e.end_time < s.start_time + INTERVAL 120 MINUTE
GROUP BY ALL
"""

LONG_RIDE_TIMEOUTS_SQL = f"""
SELECT file_name, line_no, ride_id, start_time, taxi_id, driver_id FROM ({_START_END_SQL})
WHERE end_time IS NULL
"""

RIDE_COMPLETIONS_SQL = f"""
SELECT file_name, line_no, ride_id, start_time, end_time,
       CAST(date_sub('minute', start_time, end_time) AS BIGINT) AS minutes
FROM ({_START_END_SQL}) WHERE end_time IS NOT NULL
"""

RIDE_OUTCOMES_SQL = f"""
SELECT file_name, line_no, ride_id, taxi_id, driver_id, start_time,
       CASE WHEN end_time IS NULL THEN 'timeout' ELSE 'completed' END AS outcome, end_time,
       CAST(date_sub('minute', start_time, end_time) AS BIGINT) AS minutes
FROM ({_START_END_SQL})
"""

RIDE_EVENT_ORDER_SQL = f"""
SELECT file_name, line_no, ride_id, is_start, event_ms,
       rank() OVER (ORDER BY event_ms, CASE WHEN is_start THEN 0 ELSE 1 END) AS rank
FROM (SELECT *, epoch_ms(CASE WHEN is_start THEN start_time ELSE end_time END) AS event_ms
      FROM ({RIDE_LOG_INGEST_SQL}))
"""

RIDE_STARTS_PER_HOUR_SQL = f"""
SELECT date_trunc('hour', start_time) AS hour_start, count(*) AS starts,
       CAST(sum(passenger_cnt) AS BIGINT) AS passengers
FROM ({RIDE_STARTS_SQL}) GROUP BY 1
"""

RIDE_TIMEOUTS_PER_TAXI_DAY_SQL = f"""
SELECT taxi_id, CAST(start_time AS DATE) AS day, count(*) AS starts,
       count(*) FILTER (WHERE end_time IS NULL) AS timeouts,
       count(*) FILTER (WHERE end_time IS NULL) / count(*) AS timeout_share
FROM ({_START_END_SQL}) GROUP BY 1, 2
"""

RIDE_TIMEOUTS_PER_HOUR_SQL = f"""
SELECT date_trunc('hour', start_time) AS hour_start, count(*) AS starts,
       count(*) FILTER (WHERE end_time IS NULL) AS timeouts,
       count(*) FILTER (WHERE end_time IS NULL) / count(*) AS timeout_share
FROM ({_START_END_SQL}) GROUP BY 1
"""

RIDE_LEDGER_SQL = f"""
SELECT ride_id, started_at, ended_at,
       CASE WHEN ended_at IS NULL THEN 'no_end' WHEN started_at IS NULL THEN 'no_start'
            WHEN ended_at < started_at THEN 'backwards' ELSE 'complete' END AS status,
       f.taxi_id AS taxi_id, f.driver_id AS driver_id, f.passenger_cnt AS passenger_cnt, n_lines
FROM (SELECT ride_id, min(start_time) FILTER (is_start) AS started_at, max(end_time) FILTER (NOT is_start) AS ended_at,
             first({{'taxi_id': taxi_id, 'driver_id': driver_id, 'passenger_cnt': passenger_cnt}}
                   ORDER BY CASE WHEN is_start THEN start_time ELSE end_time END, is_start DESC, file_name, line_no) AS f,
             count(*) AS n_lines
      FROM ({RIDE_LOG_INGEST_SQL}) GROUP BY ride_id)
"""

# Counts each second in which a taxi carries a ride: plain, and independent of how overlaps are resolved.
TAXI_BUSY_HOURS_SQL = f"""
SELECT taxi_id, make_timestamp(sec // 3600 * 3600000000) AS hour_start,
       count(DISTINCT sec) AS busy_seconds, count(DISTINCT ride_id) AS rides
FROM (SELECT taxi_id, ride_id, unnest(range(epoch_ms(started_at) // 1000, epoch_ms(ended_at) // 1000)) AS sec
      FROM ({RIDE_LEDGER_SQL}) WHERE status = 'complete')
GROUP BY taxi_id, sec // 3600
"""

AREA_TAXI_SURPLUS_SQL = f"""
WITH stops AS (
  SELECT is_start, CASE WHEN is_start THEN start_time ELSE end_time END AS stop_at,
         CASE WHEN is_start THEN start_lon ELSE end_lon END AS lon, CASE WHEN is_start THEN start_lat ELSE end_lat END AS lat
  FROM ({RIDE_LOG_INGEST_SQL})
  QUALIFY row_number() OVER (PARTITION BY ride_id, is_start
                             ORDER BY CASE WHEN is_start THEN start_time ELSE end_time END, file_name, line_no) = 1),
hours AS (
  SELECT CAST(floor(lon * 100) AS BIGINT) AS x, CAST(floor(lat * 100) AS BIGINT) AS y, date_trunc('hour', stop_at) AS hour_start,
         count(*) FILTER (is_start) AS pickups, count(*) FILTER (NOT is_start) AS dropoffs
  FROM stops WHERE lon <> 0 AND lat <> 0 AND lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90 GROUP BY ALL)
SELECT h.*, (SELECT CAST(sum(e.dropoffs) - sum(e.pickups) AS BIGINT) FROM hours e
             WHERE e.x = h.x AND e.y = h.y AND e.hour_start <= h.hour_start) AS surplus
FROM hours h
"""

# Counts each second in which a driver has a ride, as for taxis above.
DRIVER_SHIFTS_SQL = f"""
WITH rides AS (SELECT * FROM ({RIDE_LEDGER_SQL}) WHERE status = 'complete'),
starts AS (
  SELECT DISTINCT driver_id, started_at AS shift_start FROM rides r
  WHERE NOT EXISTS (SELECT 1 FROM rides b WHERE b.driver_id = r.driver_id AND b.started_at < r.started_at
                    AND b.ended_at > r.started_at - INTERVAL 4 HOUR)),
placed AS (SELECT r.*, s.shift_start FROM rides r ASOF JOIN starts s
           ON r.driver_id = s.driver_id AND r.started_at >= s.shift_start),
driven AS (SELECT driver_id, shift_start, count(DISTINCT sec) AS driving_seconds
           FROM (SELECT driver_id, shift_start, unnest(range(epoch_ms(started_at) // 1000, epoch_ms(ended_at) // 1000)) AS sec
                 FROM placed) GROUP BY ALL)
SELECT p.driver_id, p.shift_start, max(ended_at) AS shift_end, count(*) AS rides, count(DISTINCT taxi_id) AS taxis,
       coalesce(any_value(driving_seconds), 0) AS driving_seconds
FROM placed p LEFT JOIN driven d ON d.driver_id = p.driver_id AND d.shift_start = p.shift_start
GROUP BY p.driver_id, p.shift_start
"""

RIDE_EVENT_TABLE_SQL = f"""
SELECT DISTINCT CAST(CASE WHEN is_start THEN start_time ELSE end_time END AS DATE) AS event_day, {', '.join(RIDE_COLUMNS[2:])}
FROM ({RIDE_LOG_INGEST_SQL})
"""

"""Trip-mark jobs: local-time parsing, rejects, export and short trips.

Marks carry wall-clock text in the fleet's zone; it becomes a UTC instant
only when it has the exact ``yyyy-MM-dd HH:mm:ss`` form of a real time.
Kinds are used exactly as stored: only ``S`` starts and only ``E`` ends,
but every mark, whatever its kind, takes its place in a ride's order
(``arrival_ts``, then ``seq``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.times import format_wall_time, parse_wall_time, whole_minutes_between
from eventide.operators.sequences import next_match
from eventide.tables import read_table

FLEET_ZONE = "Europe/Berlin"
SHORT_MINUTES = 120
ARRIVAL_BOUND_US = 5_000_000
TIMEOUT_US = 120 * 60 * 1_000_000


def is_kind(col: str, kind: str):
    return F.coalesce(F.col(col) == F.lit(kind), F.lit(False))


def timed_marks(spark: SparkSession, data_dir: str, zone: str = FLEET_ZONE) -> DataFrame:
    marks = read_table(spark, data_dir, "trip_marks")
    return marks.withColumn("event_time", parse_wall_time(spark, F.col("local_time"), zone))


def trip_mark_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return timed_marks(spark, data_dir).select("seq", "ride_id", "kind", "event_time")


def trip_mark_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    marks = timed_marks(spark, data_dir)
    reason = (F.when(~(is_kind("kind", "S") | is_kind("kind", "E")), F.lit("kind"))
              .when(F.col("event_time").isNull(), F.lit("time")))
    return (marks.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("seq", "ride_id", "kind", "local_time", "reason"))


def trip_mark_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """``[ride_id kind local-time]`` for marks with a kind and a usable time."""
    marks = timed_marks(spark, data_dir).where(
        F.col("event_time").isNotNull() & F.col("kind").isNotNull())
    line = F.concat(F.lit("["), F.col("ride_id").cast("string"), F.lit(" "), F.col("kind"),
                    F.lit(" "), format_wall_time(spark, F.col("event_time"), FLEET_ZONE),
                    F.lit("]"))
    return marks.select("seq", line.alias("line"))


def with_next_mark(marks: DataFrame) -> DataFrame:
    """Start marks (kind exactly S) with ``m``, the ride's very next mark."""
    found = next_match(marks, ["ride_id"], [F.col("arrival_ts"), F.col("seq")],
                       ["seq", "kind", "event_time", "arrival_ts"], when=None, into="m")
    return found.where(is_kind("kind", "S"))


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    starts = with_next_mark(timed_marks(spark, data_dir))
    pairs = starts.where(F.coalesce(F.col("m.kind") == "E", F.lit(False))
                         & F.col("event_time").isNotNull() & F.col("m.event_time").isNotNull())
    return pairs.withColumn("minutes", whole_minutes_between(F.col("event_time"),
                                                             F.col("m.event_time")))


def duration_label(minutes):
    return F.when(minutes < SHORT_MINUTES, F.concat(F.lit("short "), minutes.cast("string"))) \
        .otherwise(F.concat(F.lit("long "), minutes.cast("string")))


def short_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """S immediately followed by the ride's E, arriving under 5 s later, and
    under 120 whole minutes of event time."""
    pairs = _labelled(spark, data_dir)
    quick = (F.unix_micros(F.col("m.arrival_ts"))
             < F.unix_micros(F.col("arrival_ts")) + F.lit(ARRIVAL_BOUND_US))
    return (pairs.where(quick & (F.col("minutes") < SHORT_MINUTES))
            .select("ride_id", F.col("seq").alias("start_seq"), F.col("m.seq").alias("end_seq"),
                    duration_label(F.col("minutes")).alias("label")))


def trip_duration_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = _labelled(spark, data_dir)
    return pairs.select("ride_id", F.col("seq").alias("start_seq"),
                        F.col("m.seq").alias("end_seq"), "minutes",
                        duration_label(F.col("minutes")).alias("label"))


def trip_not_next(spark: SparkSession, data_dir: str) -> DataFrame:
    starts = with_next_mark(timed_marks(spark, data_dir))
    return (starts.where(F.col("m").isNotNull() & ~F.coalesce(F.col("m.kind") == "E", F.lit(False)))
            .select("ride_id", F.col("seq").alias("start_seq"), F.col("m.seq").alias("next_seq"),
                    F.col("m.kind").alias("next_kind")))


def trip_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """S marks with no E of the ride in [start, start + 120 min) of event time."""
    marks = timed_marks(spark, data_dir).where(
        F.col("event_time").isNotNull() & (is_kind("kind", "S") | is_kind("kind", "E")))
    order = [F.col("event_time"), F.when(is_kind("kind", "S"), 0).otherwise(1), F.col("seq")]
    found = next_match(marks, ["ride_id"], order, ["event_time"], when=is_kind("kind", "E"),
                       into="m")
    in_time = (F.unix_micros(F.col("m.event_time"))
               < F.unix_micros(F.col("event_time")) + F.lit(TIMEOUT_US))
    return (found.where(is_kind("kind", "S") & ~F.coalesce(in_time, F.lit(False)))
            .select("ride_id", F.col("seq").alias("start_seq"),
                    F.col("event_time").alias("start_time")))


TRIP_MARK_TIMES_SQL = r"""
SELECT seq, ride_id, kind,
       CASE WHEN regexp_matches(local_time, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$')
            THEN timezone('UTC', timezone('Europe/Berlin', try_strptime(local_time, '%Y-%m-%d %H:%M:%S')))
       END AS event_time
FROM trip_marks
"""

TRIP_MARK_REJECTS_SQL = f"""
SELECT m.seq, m.ride_id, m.kind, m.local_time,
       CASE WHEN m.kind IS NULL OR m.kind NOT IN ('S', 'E') THEN 'kind' ELSE 'time' END AS reason
FROM trip_marks m JOIN ({TRIP_MARK_TIMES_SQL}) t USING (seq)
WHERE m.kind IS NULL OR m.kind NOT IN ('S', 'E') OR t.event_time IS NULL
"""

TRIP_MARK_EXPORT_SQL = f"""
SELECT seq, '[' || ride_id || ' ' || kind || ' '
       || strftime(timezone('Europe/Berlin', timezone('UTC', event_time)), '%Y-%m-%d %H:%M:%S') || ']' AS line
FROM ({TRIP_MARK_TIMES_SQL}) WHERE event_time IS NOT NULL AND kind IS NOT NULL
"""

_NEXT_MARK_SQL = f"""
SELECT t.seq, t.ride_id, t.kind, t.event_time, m.arrival_ts,
       lead(t.seq) OVER w AS n_seq, lead(t.kind) OVER w AS n_kind,
       lead(t.event_time) OVER w AS n_time, lead(m.arrival_ts) OVER w AS n_arrival
FROM ({TRIP_MARK_TIMES_SQL}) t JOIN trip_marks m USING (seq)
WINDOW w AS (PARTITION BY t.ride_id ORDER BY m.arrival_ts, t.seq)
"""

_PAIRS_SQL = f"""
SELECT *, CAST(trunc(date_diff('second', event_time, n_time) / 60) AS BIGINT) AS minutes
FROM ({_NEXT_MARK_SQL})
WHERE kind = 'S' AND n_kind = 'E' AND event_time IS NOT NULL AND n_time IS NOT NULL
"""

TRIP_DURATION_LABELS_SQL = f"""
SELECT ride_id, seq AS start_seq, n_seq AS end_seq, minutes,
       CASE WHEN minutes < 120 THEN 'short ' ELSE 'long ' END || minutes AS label
FROM ({_PAIRS_SQL})
"""

SHORT_TRIPS_SQL = f"""
SELECT ride_id, seq AS start_seq, n_seq AS end_seq, 'short ' || minutes AS label
FROM ({_PAIRS_SQL}) WHERE minutes < 120 AND n_arrival < arrival_ts + INTERVAL 5 SECOND
"""

TRIP_NOT_NEXT_SQL = f"""
SELECT ride_id, seq AS start_seq, n_seq AS next_seq, n_kind AS next_kind
FROM ({_NEXT_MARK_SQL}) WHERE kind = 'S' AND n_seq IS NOT NULL AND n_kind IS DISTINCT FROM 'E'
"""

TRIP_TIMEOUTS_SQL = f"""
SELECT s.ride_id, s.seq AS start_seq, s.event_time AS start_time
FROM ({TRIP_MARK_TIMES_SQL}) s
WHERE s.kind = 'S' AND s.event_time IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM ({TRIP_MARK_TIMES_SQL}) e
  WHERE e.ride_id = s.ride_id AND e.kind = 'E' AND e.event_time >= s.event_time
    AND e.event_time < s.event_time + INTERVAL 120 MINUTE)
"""

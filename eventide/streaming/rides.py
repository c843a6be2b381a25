"""The long-rides job on a stream: every START ends as a completion or a timeout.

STARTs are joined with the ENDs of their ride within the time limit. A pair
comes out as soon as both events are in; a START without an END comes out
once event time, less the allowed lateness, has passed its limit. The join's
state lives in Spark's state store and is dropped as event time moves on.

Where lines may be late by any time, ``RideEventSink`` keeps all events of the
stream by day and decides a ride's STARTs again when events of it come in.
``RideEventTable`` keeps the events themselves, free of repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.times import utc_date, whole_minutes_between
from eventide.plans.rides import starts_with_end
from eventide.sources.rides import RIDE_COLUMNS, event_time, parse_ride_lines, ride_rejects, valid_rides
from eventide.streaming.sinks import BatchFolderSink, KeyedUpsertSink

LINE = ["file_name", "line_no"]
START_COLUMNS = ["file_name", "line_no", "ride_id", "taxi_id", "driver_id", "start_time"]


def rides_with_ends(rides: DataFrame, limit_minutes: int = 120, lateness: str = "6 hours") -> DataFrame:
    """Each START with every END of its ride in time, or once with a NULL ``end_time``.

    ``rides`` is a stream of typed ride events. Lines may arrive up to
    ``lateness`` behind the newest event time.
    """
    starts = rides.where("is_start").select(START_COLUMNS).withWatermark("start_time", lateness)
    ends = (rides.where("NOT is_start").select(F.col("ride_id").alias("_ended"), "end_time")
            .withWatermark("end_time", lateness))
    in_time = F.expr(f"ride_id = _ended AND end_time >= start_time "
                     f"AND end_time < start_time + INTERVAL {limit_minutes} MINUTES")
    return starts.join(ends, in_time, "left_outer").drop("_ended")


class RideOutcomeSink:
    """Completions to ``<folder>/completed``, the main output; timeouts to ``<folder>/timeouts``."""

    def __init__(self, folder: str):
        self.completed = BatchFolderSink(f"{folder}/completed")
        self.timeouts = BatchFolderSink(f"{folder}/timeouts")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # the join's state must be read once per batch
        try:
            self.completed(batch.where("end_time IS NOT NULL"), batch_id)
            self.timeouts(batch.where("end_time IS NULL").select(START_COLUMNS), batch_id)
        finally:
            batch.unpersist()

    def completions(self, spark: SparkSession) -> DataFrame:
        """Completed STARTs with their earliest END and whole minutes."""
        return (self.completed.read(spark).groupBy(START_COLUMNS).agg(F.min("end_time").alias("end_time"))
                .withColumn("minutes", whole_minutes_between(F.col("start_time"), F.col("end_time"))))

    def outcomes(self, spark: SparkSession) -> DataFrame:
        """Every decided START with its ``outcome``."""
        done = self.completions(spark).withColumn("outcome", F.lit("completed"))
        return done.unionByName(self.timeouts.read(spark).withColumn("outcome", F.lit("timeout")),
                                allowMissingColumns=True).select(*START_COLUMNS, "outcome", "end_time", "minutes")


class RideEventSink:
    """Decide every START of a stream of ride events, however late its lines come.

    Events are kept by day. A batch reads the days around its own events and
    decides the STARTs of its own rides there again; a new decision takes the
    place of the old one. What a batch costs follows the days that it touches,
    not the age of the log. A START's time limit must not be over a day.
    """

    def __init__(self, folder: str):
        self.events = KeyedUpsertSink(f"{folder}/events", LINE, split_by="day")
        self.starts = KeyedUpsertSink(f"{folder}/starts", LINE, split_by="day")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        at = event_time(F.col("is_start"), F.col("start_time"), F.col("end_time"))
        self.events(batch.withColumn("day", F.unix_date(utc_date(at))), batch_id)
        new, parts = self.events.added(spark, batch_id)
        days = {int(part) for part in parts}
        # An event decides on STARTs of its own day and the day before, whose ENDs may come a day later.
        near = {str(day + shift) for day in days for shift in (-1, 0, 1)}
        own = self.events.read(spark, batch_id + 1, near).join(new.select("ride_id").distinct(), "ride_id", "left_semi")
        decided = starts_with_end(own).where(F.col("day").isin([*days, *(day - 1 for day in days)]))
        self.starts(decided.select(*START_COLUMNS, "day", F.col("m.event_time").alias("end_time")), batch_id)

    def outcomes(self, spark: SparkSession) -> DataFrame:
        """Every START with its ``outcome`` by all events so far: ``completed``, or ``timeout`` without an END in time."""
        return self.starts.read(spark).select(
            *START_COLUMNS, F.when(F.col("end_time").isNull(), "timeout").otherwise("completed").alias("outcome"),
            "end_time", whole_minutes_between(F.col("start_time"), F.col("end_time")).alias("minutes"))

    def completions(self, spark: SparkSession) -> DataFrame:
        """The main output: STARTs with their earliest END in time."""
        return self.outcomes(spark).where("outcome = 'completed'").drop("outcome")

    def timeouts(self, spark: SparkSession) -> DataFrame:
        """Beside it: STARTs without an END in time."""
        return self.outcomes(spark).where("outcome = 'timeout'").select(START_COLUMNS)


class RideEventTable:
    """Ride events in a table split by day, each event once.

    ``load`` takes the lines of any set of whole log files. Lines with equal
    values are one event, so files may be loaded in any order and again. Only
    events that the table lacks are written; other days stay untouched.
    Invalid lines go to ``rejects``, by load.
    """

    COLUMNS = ["event_day", *RIDE_COLUMNS[2:]]

    def __init__(self, folder: str):
        self.events = KeyedUpsertSink(f"{folder}/events", self.COLUMNS, split_by="event_day")
        self.rejects = BatchFolderSink(f"{folder}/rejects")

    def load(self, lines: DataFrame, load_id: int) -> None:
        """Add the events of ``lines`` (file_name, line_no, line); loads are numbered upwards."""
        spark = lines.sparkSession
        parsed = parse_ride_lines(spark, lines).persist()
        try:
            at = event_time(F.col("is_start"), F.col("start_time"), F.col("end_time"))
            events = valid_rides(parsed).withColumn("event_day", utc_date(at)).select(self.COLUMNS).distinct()
            days = [r.day for r in events.select(F.col("event_day").cast("string").alias("day")).distinct().collect()]
            known = self.events.read(spark, load_id, days)
            self.events(events if known is None else events.join(known, self.COLUMNS, "left_anti"), load_id)
            self.rejects(ride_rejects(parsed), load_id)
        finally:
            parsed.unpersist()

    def read(self, spark: SparkSession, days: list[str] | None = None) -> DataFrame:
        """All events, or those of some days (``yyyy-MM-dd``); other days' files are not read."""
        return self.events.read(spark, parts=days)

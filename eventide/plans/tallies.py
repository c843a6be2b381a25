"""Keyed-pair jobs: sliding processing-time sums and running totals.

The clock is ``arrival_ts``, the time a pair reached the job. Keys 1 to 100
carry most rows; sums are aggregated before the shuffle and running totals
use the blocked scan, so hot keys do not pile into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.scans import running_aggregate
from eventide.operators.windows import count_window_sums, time_window_aggregate
from eventide.session import run_folder
from eventide.streaming.sinks import BatchFolderSink, Sink, deliver
from eventide.tables import read_table

WINDOW = "2500 milliseconds"
SLIDE = "500 milliseconds"
COUNT_WINDOW = 12


def tallies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tallies")


def sliding_sums(pairs: DataFrame) -> DataFrame:
    """Sum of values per key over 2.5 s windows sliding every 0.5 s."""
    return time_window_aggregate(pairs, ["key"], F.col("arrival_ts"), WINDOW,
                                 [F.sum("value").alias("total")], slide=SLIDE).select(
        "key", "window_start", "window_end", "total")


def sliding_key_sum_to(spark: SparkSession, data_dir: str, sink: Sink) -> None:
    """Compute the sliding sums and hand every row to ``sink``."""
    deliver(sliding_sums(tallies(spark, data_dir)), sink)


def sliding_key_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sliding sums, delivered to a folder sink and read back from it."""
    sink = BatchFolderSink(run_folder(spark, "sliding-key-sum"))
    sliding_key_sum_to(spark, data_dir, sink)
    return sink.read(spark)


def sliding_sums_stream(pairs: DataFrame, lateness: str = "10 seconds") -> DataFrame:
    """Streaming sliding sums in update mode; state older than ``lateness``
    behind the latest arrival is dropped."""
    return sliding_sums(pairs.withWatermark("arrival_ts", lateness))


def key_running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key and distinct arrival instant: running sum and row count.

    Rows of one key at one instant cannot be ordered, so they form one step:
    they are summed first, then totals run over the distinct instants.
    """
    steps = tallies(spark, data_dir).groupBy("key", "arrival_ts").agg(
        F.sum("value").alias("_s"), F.count(F.lit(1)).alias("_n"))
    run = running_aggregate(steps, keys=["key"], order=[F.col("arrival_ts")],
                            aggs={"_total": ("sum", F.col("_s")), "n_rows": ("sum", F.col("_n"))})
    return run.select("key", "arrival_ts", F.coalesce(F.col("_total"), F.lit(0)).alias("total"),
                      F.col("n_rows").cast("bigint").alias("n_rows"))


def tally_count_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key, the sum of every 12 consecutive rows in arrival order.

    A row with a NULL value takes its place in the window and adds nothing;
    a partial last window is never emitted.
    """
    windows = count_window_sums(tallies(spark, data_dir), ["key"],
                                [F.col("arrival_ts"), F.col("task"), F.col("value").asc_nulls_first()],
                                "value", COUNT_WINDOW, aggs=[F.max("arrival_ts").alias("last_arrival")])
    return windows.select("key", "window_no", "last_arrival", F.col("sum").alias("total"))


TALLY_COUNT_WINDOWS_SQL = """
SELECT key, window_no, max(arrival_ts) AS last_arrival, CAST(sum(value) AS BIGINT) AS total
FROM (SELECT *, (row_number() OVER (PARTITION BY key ORDER BY arrival_ts, task, value NULLS FIRST) + 11) // 12
             AS window_no FROM tallies)
GROUP BY key, window_no HAVING count(*) = 12
"""

TALLY_SLIDING_COUNT_SQL = """
SELECT key, ordinal, CAST(total AS BIGINT) AS total
FROM (SELECT key, row_number() OVER w AS ordinal, sum(value) OVER (w ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS total
      FROM tallies WINDOW w AS (PARTITION BY key ORDER BY arrival_ts, task, value NULLS FIRST))
WHERE ordinal % 4 = 0
"""

SLIDING_KEY_SUM_SQL = """
SELECT key, make_timestamp(s * 1000) AS window_start, make_timestamp((s + 2500) * 1000) AS window_end,
       CAST(sum(value) AS BIGINT) AS total
FROM (SELECT key, value, epoch_ms(arrival_ts) // 500 * 500 - k * 500 AS s
      FROM tallies, range(0, 5) r(k))
GROUP BY key, s
"""

KEY_RUNNING_SUM_SQL = """
SELECT key, arrival_ts,
       CAST(coalesce(sum(s) OVER w, 0) AS BIGINT) AS total, CAST(sum(n) OVER w AS BIGINT) AS n_rows
FROM (SELECT key, arrival_ts, sum(value) AS s, count(*) AS n FROM tallies GROUP BY ALL)
WINDOW w AS (PARTITION BY key ORDER BY arrival_ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

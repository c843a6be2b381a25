"""Sequence jobs over keyed typed events.

Per id, events are ordered by event time ``ts``, then ``seq``; kinds compare
exactly (blanks, case, empty and NULL kinds match nothing). An ``A`` starts
a pattern and a ``C`` ends it; the bound is 5 seconds of event time,
exclusive. Repeated rows are separate events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.sequences import followed_by as followed_by_op
from eventide.operators.sequences import next_follows as next_follows_op
from eventide.operators.sequences import stages_reached
from eventide.sources.csv_lines import register, scan_csv_lines
from eventide.tables import read_table

WITHIN_US = 5_000_000
START, END = "A", "C"


def signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "signals")


def event_order():
    return [F.col("ts"), F.col("seq")]


def arrow(a, b):
    """``a => b``; NULL when either side is NULL."""
    return F.concat(a, F.lit(" => "), b)


def followed_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each A with the first later C of its id, within 5 s of event time."""
    found = followed_by_op(signals(spark, data_dir), ["id"], event_order(), "kind", START, END,
                           ["seq", "value"], time_col="ts", within_us=WITHIN_US)
    return found.where(F.col("m").isNotNull()).select(
        "id", F.col("seq").alias("start_seq"), F.col("m.seq").alias("end_seq"),
        arrow(F.col("value"), F.col("m.value")).alias("matched"))


def timed_out_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """A events with no C of their id within 5 s after them."""
    found = followed_by_op(signals(spark, data_dir), ["id"], event_order(), "kind", START, END,
                           ["seq"], time_col="ts", within_us=WITHIN_US)
    return found.where(F.col("m").isNull()).select("id", F.col("seq").alias("start_seq"), "ts")


def next_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    """A events whose very next event of the id is a C within 5 s."""
    found = next_follows_op(signals(spark, data_dir), ["id"], event_order(), "kind", START,
                            ["seq", "ts"])
    hit = (F.coalesce(F.col("m.kind") == END, F.lit(False))
           & (F.unix_micros(F.col("m.ts")) < F.unix_micros("ts") + F.lit(WITHIN_US)))
    return found.where(hit).select("id", F.col("seq").alias("start_seq"),
                                   F.col("m.seq").alias("end_seq"))


def not_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """A events whose very next event of the id exists and is not a C."""
    found = next_follows_op(signals(spark, data_dir), ["id"], event_order(), "kind", START,
                            ["seq"])
    miss = F.col("m").isNotNull() & ~F.coalesce(F.col("m.kind") == END, F.lit(False))
    return found.where(miss).select("id", F.col("seq").alias("start_seq"),
                                    F.col("m.seq").alias("next_seq"),
                                    F.col("m.kind").alias("next_kind"))


SIGNAL_TABLE = "signal_events"
STREAM_TABLE = f"{SIGNAL_TABLE}_stream"


def scan_signal_csv(lines: DataFrame) -> DataFrame:
    """Typed (file_name, line_no, id, kind, value) rows of signal CSV lines."""
    return scan_csv_lines(lines, "line", ["id", "kind", "value"], {"id"},
                          keep=["file_name", "line_no"])


def signal_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the signal CSV lines and register them as view ``signal_events``."""
    return register(scan_signal_csv(read_table(spark, data_dir, "signal_csv")), SIGNAL_TABLE)


def file_order_key(df: DataFrame) -> DataFrame:
    """Add ``_fkey``, a number increasing with (file_name, line_no).

    The key is the line's number within all files laid end to end by name, from
    a running total over one row per file. It is exact in a double for up to
    nine quadrillion lines, whatever their spread over files.
    """
    from pyspark.sql import Window

    earlier = Window.orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    files = df.groupBy("file_name").agg(F.max("line_no").alias("_lines")).select(
        "file_name", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_before"))
    return (df.join(files, "file_name")
            .withColumn("_fkey", (F.col("_before") + F.col("line_no")).cast("double")).drop("_before"))


def csv_pairs(scanned: DataFrame) -> DataFrame:
    """A rows paired with the first later C row of their id, in file order."""
    trimmed = (scanned.withColumn("kind", F.trim("kind")).withColumn("value", F.trim("value")))
    keyed = file_order_key(trimmed)
    found = followed_by_op(keyed, ["id"], [F.col("file_name"), F.col("line_no")], "kind", START,
                           END, ["value"], block_key=F.col("_fkey"))
    return found.where(F.col("m").isNotNull()).select(
        "id", F.col("file_name").alias("start_file"), F.col("line_no").alias("start_line"),
        arrow(F.col("value"), F.col("m.value")).alias("matched"))


def csv_followed_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch form of the sequence experiment over the registered CSV table."""
    signal_csv_scan(spark, data_dir)
    return csv_pairs(spark.table(SIGNAL_TABLE))


def csv_followed_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sequence experiment: the CSV lines are scanned as a stream, the
    typed rows registered as a (streaming) view, and A-then-C pairs found
    per id with keyed state that carries open A rows across batches."""
    from eventide.session import run_folder
    from eventide.streaming.runner import drain
    from eventide.streaming.sequences import followed_by_in_arrival
    from eventide.streaming.sinks import BatchFolderSink
    from eventide.tables import read_table_stream

    register(scan_signal_csv(read_table_stream(spark, data_dir, "signal_csv")), STREAM_TABLE)
    typed = (spark.table(STREAM_TABLE).withColumn("kind", F.trim("kind"))
             .withColumn("value", F.trim("value")))
    folder = run_folder(spark, "csv-followed-by")
    sink = BatchFolderSink(f"{folder}/out")
    drain(followed_by_in_arrival(typed), sink, f"{folder}/checkpoint")
    return sink.read(spark)


_NEXT_C = """
SELECT id, seq, ts, kind, value,
       first_value(CASE WHEN kind = 'C' THEN {'seq': seq, 'ts': ts, 'value': value} END IGNORE NULLS)
         OVER (PARTITION BY id ORDER BY ts, seq
               ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS m
FROM signals
"""

FOLLOWED_BY_SQL = f"""
SELECT id, seq AS start_seq, m.seq AS end_seq, value || ' => ' || m.value AS matched
FROM ({_NEXT_C}) WHERE kind = 'A' AND m IS NOT NULL AND m.ts < ts + INTERVAL 5 SECOND
"""

TIMED_OUT_STARTS_SQL = f"""
SELECT id, seq AS start_seq, ts
FROM ({_NEXT_C}) WHERE kind = 'A' AND (m IS NULL OR m.ts >= ts + INTERVAL 5 SECOND)
"""

_NEXT_ROW = """
SELECT id, seq, ts, kind,
       lead(seq) OVER w AS n_seq, lead(ts) OVER w AS n_ts, lead(kind) OVER w AS n_kind,
       lead(seq) OVER w IS NOT NULL AS has_next
FROM signals WINDOW w AS (PARTITION BY id ORDER BY ts, seq)
"""

NEXT_FOLLOWS_SQL = f"""
SELECT id, seq AS start_seq, n_seq AS end_seq FROM ({_NEXT_ROW})
WHERE kind = 'A' AND n_kind = 'C' AND n_ts < ts + INTERVAL 5 SECOND
"""

NOT_NEXT_SQL = f"""
SELECT id, seq AS start_seq, n_seq AS next_seq, n_kind AS next_kind FROM ({_NEXT_ROW})
WHERE kind = 'A' AND has_next AND n_kind IS DISTINCT FROM 'C'
"""

SIGNAL_CSV_SCAN_SQL = r"""
SELECT file_name, line_no, CAST(trim(p[1], ' 	') AS INTEGER) AS id, p[2] AS kind, p[3] AS value
FROM (SELECT file_name, line_no, string_split(line, ',') AS p FROM signal_csv
      WHERE line <> '' AND NOT starts_with(line, '%'))
WHERE len(p) = 3 AND regexp_matches(p[1], '^[ \t]*[+-]?[0-9]+[ \t]*$')
  AND TRY_CAST(trim(p[1], ' 	') AS INTEGER) IS NOT NULL
"""

CSV_FOLLOWED_BY_SQL = f"""
SELECT id, file_name AS start_file, line_no AS start_line, value || ' => ' || m.value AS matched
FROM (SELECT id, file_name, line_no, trim(kind) AS kind, trim(value) AS value,
             first_value(CASE WHEN trim(kind) = 'C' THEN {{'value': trim(value)}} END IGNORE NULLS)
               OVER (PARTITION BY id ORDER BY file_name, line_no
                     ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS m
      FROM ({SIGNAL_CSV_SCAN_SQL}))
WHERE kind = 'A' AND m IS NOT NULL
"""

SIGNAL_ALARMS_SQL = """
WITH s AS (SELECT *, CASE WHEN kind = 'C' THEN struct_pack(at := arrival_ts, seq := seq) END AS c FROM signals),
     f AS (SELECT *, first_value(c IGNORE NULLS) OVER (PARTITION BY id ORDER BY arrival_ts, seq
                                                       ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS n FROM s)
SELECT seq AS start_seq, id, CASE WHEN ok THEN 'matched' ELSE 'alarm' END AS outcome, CASE WHEN ok THEN n.seq END AS end_seq,
       CASE WHEN ok THEN n.at ELSE arrival_ts + INTERVAL 5 SECONDS END AS decided_at
FROM (SELECT *, coalesce(n.at < arrival_ts + INTERVAL 5 SECONDS, false) AS ok FROM f WHERE kind = 'A')
"""


def signal_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, how many A signals went on to B, then C, then D within 5 seconds."""
    signals = read_table(spark, data_dir, "signals").select("id", "seq", "kind", "ts")
    starts = stages_reached(signals, ["id"], [F.col("ts"), F.col("seq")], [F.col("kind") == k for k in "ABCD"], "ts", 5_000_000)
    return starts.groupBy(F.to_date("ts").alias("day")).agg(
        F.count("*").alias("starts"), *[F.count_if(F.col("reached") >= n).alias(f"reached_{k}") for n, k in enumerate("bcd", 1)])


SIGNAL_FUNNEL_SQL = """
WITH d AS (SELECT id, seq, kind, ts, first_value(CASE WHEN kind = 'D' THEN ts END IGNORE NULLS) OVER w AS d FROM signals
           WINDOW w AS (PARTITION BY id ORDER BY ts, seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)),
     c AS (SELECT *, first_value(CASE WHEN kind = 'C' THEN struct_pack(ts := ts, d := d) END IGNORE NULLS) OVER w AS c FROM d
           WINDOW w AS (PARTITION BY id ORDER BY ts, seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)),
     b AS (SELECT *, first_value(CASE WHEN kind = 'B' THEN struct_pack(ts := ts, c := c) END IGNORE NULLS) OVER w AS b FROM c
           WINDOW w AS (PARTITION BY id ORDER BY ts, seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING))
SELECT CAST(ts AS DATE) AS day, count(*) AS starts, count(*) FILTER (b.b.ts < ts + INTERVAL 5 SECONDS) AS reached_b,
       count(*) FILTER (b.b.c.ts < ts + INTERVAL 5 SECONDS) AS reached_c, count(*) FILTER (b.b.c.d < ts + INTERVAL 5 SECONDS) AS reached_d
FROM b WHERE kind = 'A' GROUP BY 1
"""

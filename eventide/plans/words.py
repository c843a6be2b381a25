"""Word jobs over lines of text: tokens, running counts and count windows.

Two tokenisers (see ``eventide.functions.text``): whitespace tokens keep
case and punctuation and cut at every single whitespace character;
normalised tokens are lower-cased words cut at runs of non-word characters.
Count windows need no per-word ordering because every occurrence counts
one: per-word totals (aggregated before the shuffle) determine them, so a
very frequent word costs no more than a rare one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import normalised_tokens as normalised_split
from eventide.functions.text import whitespace_tokens as whitespace_split
from eventide.operators.scans import running_aggregate
from eventide.operators.windows import count_windows, sliding_count_windows, time_window_aggregate
from eventide.session import run_folder
from eventide.tables import read_table

COUNT_WINDOW = 12
SLIDE = 4
INDEX_PARTS = 32


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def explode_tokens(lines: DataFrame, tokens, keep=("line_id",)) -> DataFrame:
    """One row per token: ``keep`` columns, ``pos`` (0-based) and ``token``."""
    return lines.select(*keep, F.posexplode(tokens).alias("pos", "token"))


def whitespace_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return explode_tokens(text_lines(spark, data_dir), whitespace_split(F.col("line")))


def normalised_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return explode_tokens(text_lines(spark, data_dir), normalised_split(F.col("line")))


def word_totals(words: DataFrame, word_col: str = "token") -> DataFrame:
    return words.groupBy(F.col(word_col).alias("word")).agg(F.count(F.lit(1)).alias("count"))


def write_text_index(lines: DataFrame, folder: str) -> None:
    """Write, for every word, the sources and lines that hold it and how often.

    Lines are numbered per source by arrival. The index is split by a hash of
    the word and sorted by word, so that ``look_up`` reads little of it.
    """
    numbered = running_aggregate(lines, ["source"], [F.col("arrival_ts"), F.col("line_id")], {"line_no": ("count", F.lit(1))})
    hits = (explode_tokens(numbered, normalised_split(F.col("line")), ("source", "line_no")).where("token <> ''")
            .groupBy(F.col("token").alias("word"), "source", "line_no").agg(F.count("*").alias("hits")))
    (hits.withColumn("part", _index_part(F.col("word"))).hint("rebalance", "part").sortWithinPartitions("part", "word")
     .write.partitionBy("part").parquet(folder))


def _index_part(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(INDEX_PARTS)).cast("int")


def look_up(spark: SparkSession, folder: str, word: str) -> DataFrame:
    """The index rows of one word in any case; only its part of the index is read."""
    word = F.lit(word.lower())
    return spark.read.parquet(folder).where((F.col("part") == _index_part(word)) & (F.col("word") == word)).drop("part")


def text_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The search index over all text lines: word, source, line number and hits."""
    folder = run_folder(spark, "text-index")
    write_text_index(text_lines(spark, data_dir), folder)
    return spark.read.parquet(folder).drop("part")


def socket_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final count per whitespace token, from lines read as a stream.

    The stream's totals are emitted per batch in update mode into a keyed
    table; the table after the last batch holds the final counts.
    """
    from eventide.streaming.runner import drain
    from eventide.streaming.sinks import KeyedUpsertSink
    from eventide.streaming.words import whitespace_word_totals
    from eventide.tables import read_table_stream

    folder = run_folder(spark, "socket-word-count")
    sink = KeyedUpsertSink(f"{folder}/table", ["word"])
    drain(whitespace_word_totals(read_table_stream(spark, data_dir, "text_lines")), sink,
          f"{folder}/checkpoint", mode="update")
    return sink.read(spark)


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total occurrences of each normalised word, empty tokens dropped."""
    return word_totals(normalised_tokens(spark, data_dir).where(F.col("token") != ""))


def arriving_words(lines: DataFrame) -> DataFrame:
    """One row per whitespace token of each line, with its arrival time."""
    return explode_tokens(lines, whitespace_split(F.col("line")), keep=("line_id", "arrival_ts")).withColumnRenamed("token", "word")


def word_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each token occurrence with its word's running count in arrival order."""
    toks = explode_tokens(text_lines(spark, data_dir), whitespace_split(F.col("line")),
                          keep=("line_id", "arrival_ts"))
    ranked = running_aggregate(toks, keys=["token"],
                               order=[F.col("arrival_ts"), F.col("line_id"), F.col("pos")],
                               aggs={"count": ("count", F.lit(1))})
    return ranked.select("line_id", "pos", F.col("token").alias("word"), "count")


def window_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per full window of 12 occurrences of a normalised word."""
    totals = word_totals(normalised_tokens(spark, data_dir))
    return count_windows(totals, "word", "count", COUNT_WINDOW)


def sliding_word_count_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 4 occurrences of a word, how many of its last 12 there were."""
    totals = word_totals(normalised_tokens(spark, data_dir))
    return sliding_count_windows(totals, "word", "count", COUNT_WINDOW, SLIDE)


def word_tumbling_time_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitespace-token counts per 5 s window of arrival time."""
    toks = explode_tokens(text_lines(spark, data_dir), whitespace_split(F.col("line")),
                          keep=("arrival_ts",))
    return time_window_aggregate(toks, [F.col("token").alias("word")], F.col("arrival_ts"),
                                 "5 seconds", [F.count(F.lit(1)).alias("count")]).select(
        "word", "window_start", "window_end", "count")


def count_window_lines(windows: DataFrame) -> DataFrame:
    """Text form of count windows: ``(word,count)``."""
    return windows.select(F.format_string("(%s,%d)", F.col("word"), F.col("count")).alias("line"))


def write_text(df: DataFrame, folder: str) -> None:
    """Write a single string column as plain text files into a new folder."""
    df.write.mode("errorifexists").text(folder)


def word_count_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the count windows as text lines to a fresh folder and read it back."""

    folder = run_folder(spark, "word-count-text")
    write_text(count_window_lines(window_word_count(spark, data_dir)), folder)
    return spark.read.text(folder).select(F.col("value").alias("line"))


_WS = "[ \\t\\n\\x0B\\f\\r]"

WHITESPACE_TOKEN_LIST_SQL = f"""
SELECT line_id, arrival_ts,
       CASE WHEN line = '' THEN ['']
            WHEN regexp_replace(line, '{_WS}+$', '') = '' THEN []::VARCHAR[]
            ELSE string_split_regex(regexp_replace(line, '{_WS}+$', ''), '{_WS}') END AS toks
FROM text_lines
"""

NORMALISED_TOKEN_LIST_SQL = """
SELECT line_id, arrival_ts,
       CASE WHEN line = '' THEN ['']
            WHEN regexp_replace(lower(line), '\\W+$', '') = '' THEN []::VARCHAR[]
            ELSE string_split_regex(regexp_replace(lower(line), '\\W+$', ''), '\\W+') END AS toks
FROM text_lines
"""


def _exploded(token_lists: str) -> str:
    return f"""
SELECT line_id, arrival_ts, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos,
       unnest(toks) AS token
FROM ({token_lists})
"""


WHITESPACE_TOKENS_SQL = f"SELECT line_id, pos, token FROM ({_exploded(WHITESPACE_TOKEN_LIST_SQL)})"
NORMALISED_TOKENS_SQL = f"SELECT line_id, pos, token FROM ({_exploded(NORMALISED_TOKEN_LIST_SQL)})"

SOCKET_WORD_COUNT_SQL = f"""
SELECT token AS word, count(*) AS count FROM ({WHITESPACE_TOKENS_SQL}) GROUP BY token
"""

WORD_COUNT_SQL = f"""
SELECT token AS word, count(*) AS count FROM ({NORMALISED_TOKENS_SQL}) WHERE token <> ''
GROUP BY token
"""

WORD_RUNNING_TOTALS_SQL = f"""
SELECT line_id, pos, token AS word,
       count(*) OVER (PARTITION BY token ORDER BY arrival_ts, line_id, pos
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS count
FROM ({_exploded(WHITESPACE_TOKEN_LIST_SQL)})
"""

# Count windows stated as a join of per-word totals against window numbers.
WINDOW_WORD_COUNT_SQL = f"""
SELECT t.word, w.window_no, 12 AS count
FROM (SELECT token AS word, count(*) AS n FROM ({NORMALISED_TOKENS_SQL}) GROUP BY token) t,
     range(1, 100000000) w(window_no)
WHERE w.window_no * 12 <= t.n
"""

SLIDING_WORD_COUNT_WINDOWS_SQL = f"""
SELECT word, ordinal, least(ordinal, 12) AS count
FROM (SELECT t.word, k.k * 4 AS ordinal
      FROM (SELECT token AS word, count(*) AS n FROM ({NORMALISED_TOKENS_SQL}) GROUP BY token) t,
           range(1, 100000000) k(k)
      WHERE k.k * 4 <= t.n)
"""

WORD_TUMBLING_TIME_COUNT_SQL = f"""
SELECT token AS word, make_timestamp(epoch_us(arrival_ts) // 5000000 * 5000000) AS window_start,
       make_timestamp((epoch_us(arrival_ts) // 5000000 + 1) * 5000000) AS window_end,
       count(*) AS count
FROM ({_exploded(WHITESPACE_TOKEN_LIST_SQL)})
GROUP BY ALL
"""

WORD_COUNT_TEXT_EXPORT_SQL = f"""
SELECT '(' || word || ',' || count || ')' AS line FROM ({WINDOW_WORD_COUNT_SQL})
"""

TEXT_INDEX_SQL = f"""
SELECT t.token AS word, l.source, l.line_no, count(*) AS hits
FROM ({NORMALISED_TOKENS_SQL}) t
JOIN (SELECT line_id, source, row_number() OVER (PARTITION BY source ORDER BY arrival_ts, line_id) AS line_no FROM text_lines) l
  ON l.line_id = t.line_id
WHERE t.token <> '' GROUP BY ALL
"""

"""Streaming word counts: running totals and count windows over text lines.

Totals are a streaming aggregation in update mode: Spark keeps one count
per word in its state store and aggregates each batch before the shuffle,
so a very frequent word costs little. Each batch's changed totals go to a
keyed upsert sink. Count windows follow from the totals: a word whose total
moved from ``old`` to ``new`` completed windows ``old // n + 1`` to
``new // n``; they are written per batch, so a replayed batch rewrites the
same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.text import normalised_tokens, whitespace_tokens
from eventide.operators.expand import explode_range
from eventide.streaming.sinks import KeyedUpsertSink
from eventide.tables import read_if_written


def whitespace_word_totals(lines: DataFrame) -> DataFrame:
    """Streaming (word, count) over whitespace tokens, empty tokens included."""
    return (lines.select(F.explode(whitespace_tokens(F.col("line"))).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def normalised_word_totals(lines: DataFrame) -> DataFrame:
    return (lines.select(F.explode(normalised_tokens(F.col("line"))).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


class CountWindowSink:
    """Turn each batch of updated word totals into completed count windows.

    Totals as of the previous batch come from ``totals`` (an upsert sink
    read up to, not including, this batch), so a replay of a batch gives the
    same windows.
    """

    def __init__(self, folder: str, size: int):
        self.size = size
        self.totals = KeyedUpsertSink(f"{folder}/totals", ["word"])
        self.windows = f"{folder}/windows"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = self.totals.read(spark, before_batch=batch_id)
        prior = (before.select("word", F.col("count").alias("_old")) if before is not None
                 else spark.createDataFrame([], "word string, _old bigint"))
        n = F.lit(self.size)
        moved = batch.join(prior, "word", "left").withColumn("_old", F.coalesce("_old", F.lit(0)))
        first = (F.floor(F.col("_old") / n) + 1).cast("bigint")
        last = F.floor(F.col("count") / n).cast("bigint")
        done = (explode_range(moved, first, last, "window_no")
                .select("word", "window_no", n.cast("bigint").alias("count")))
        done.write.mode("overwrite").parquet(f"{self.windows}/batch={batch_id}")
        self.totals(batch, batch_id)

    def read(self, spark):
        rows = read_if_written(spark, self.windows)
        if rows is None:
            return spark.createDataFrame([], "word string, window_no bigint, count bigint")
        return rows.drop("batch")

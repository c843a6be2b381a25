"""Rows numbered per key over the whole life of a stream.

``RunningCountSink`` gives every row its number within its key, in arrival order, and
``SlidingCountSink`` sums the last ``size`` values of a key at every ``slide``-th row.
A batch is handled with ordinary joins and windows, spread over blocks of time, so a
hot key uses many tasks. Between batches only each key's number of rows and
its last few values are kept, in a keyed table.

Rows of one instant may come in several batches. Their order is known only when
a later instant arrives, so the newest instant's rows wait until then, or until ``close``.
Everything is written under the batch's id and read from earlier batches only:
a batch that is delivered again gives the same rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.scans import running_aggregate
from eventide.streaming.sinks import BatchFolderSink, KeyedUpsertSink
from eventide.tables import read_if_written, written_batches


class RunningCountSink:
    """Emit every row once with ``number``, its place among its key's rows.

    ``time`` names the arrival time, which never goes back from one batch to the next;
    ``order`` settles rows of one instant. ``prepare`` turns a batch into the rows to number.
    """

    def __init__(self, folder: str, keys: Sequence[str], time: str, order: Sequence[Column],
                 prepare: Callable[[DataFrame], DataFrame] = lambda batch: batch):
        self.key_columns, self.time, self.order, self.prepare = list(keys), time, [F.col(time), *order], prepare
        self.waiting = f"{folder}/waiting"
        self.known = KeyedUpsertSink(f"{folder}/keys", keys)
        self.out = BatchFolderSink(f"{folder}/out")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self._take(self.prepare(batch), batch_id)

    def close(self, spark: SparkSession) -> None:
        """Emit the rows still waiting. A stream that goes on afterwards writes them again in their place."""
        done = written_batches(spark, self.waiting)
        if done:
            rows = spark.read.parquet(f"{self.waiting}/batch={done[-1]}")
            self._take(rows.limit(0), done[-1] + 1, last=True)

    def _take(self, rows: DataFrame, batch_id: int, last: bool = False) -> None:
        spark = rows.sparkSession
        before = [b for b in written_batches(spark, self.waiting) if b < batch_id]
        if before:
            rows = rows.unionByName(spark.read.parquet(f"{self.waiting}/batch={before[-1]}"))
        rows = rows.persist()
        newest = F.lit(rows.agg(F.max(self.time)).first()[0])
        open_rows = F.lit(False) if last else F.col(self.time) >= newest
        rows.where(open_rows).write.mode("overwrite").parquet(f"{self.waiting}/batch={batch_id}")
        numbered = running_aggregate(rows.where(~open_rows), self.key_columns, self.order, {"number": ("count", F.lit(1))})
        known = self.known.read(spark, before_batch=batch_id)
        self._emit(numbered, known, batch_id)
        rows.unpersist()

    def _with_totals(self, numbered: DataFrame, known: DataFrame | None) -> DataFrame:
        """Numbers that go on from the key's rows so far (``so_far``)."""
        if known is None:
            return numbered.withColumn("so_far", F.lit(0).cast("long"))
        earlier = known.select(*self.key_columns, F.col("rows").alias("so_far"))
        joined = numbered.join(earlier, self.key_columns, "left").withColumn("so_far", F.coalesce("so_far", F.lit(0)))
        return joined.withColumn("number", F.col("number") + F.col("so_far"))

    def _emit(self, numbered: DataFrame, known: DataFrame | None, batch_id: int) -> None:
        self.out(self._with_totals(numbered, known).drop("so_far"), batch_id)
        written = numbered.sparkSession.read.parquet(f"{self.out.folder}/batch={batch_id}")
        self.known(written.groupBy(*self.key_columns).agg(F.max("number").alias("rows")), batch_id)

    def read(self, spark: SparkSession) -> DataFrame | None:
        """All rows emitted so far; None before the first batch."""
        rows = read_if_written(spark, self.out.folder)
        return None if rows is None else rows.drop("batch")


class SlidingCountSink(RunningCountSink):
    """At every ``slide``-th row of a key (``ordinal``), the sum of its last ``size`` values (``total``).

    A NULL value takes its place and adds nothing; ``total`` is NULL when all values are.
    """

    def __init__(self, folder: str, keys: Sequence[str], time: str, order: Sequence[Column], value: str, size: int, slide: int):
        super().__init__(folder, keys, time, order)
        self.value, self.size, self.slide = value, size, slide

    def _emit(self, numbered: DataFrame, known: DataFrame | None, batch_id: int) -> None:
        keys, number = self.key_columns, F.col("number")
        rows = self._with_totals(numbered, known).select(*keys, "number", "so_far", F.col(self.value).alias("v")).persist()
        totals = rows.groupBy(*keys).agg(F.max("number").alias("rows"), F.first("so_far").alias("so_far"))
        seen = rows.drop("so_far")
        if known is not None:  # the last values of the keys that go on
            tails = known.join(totals.select(*keys), keys, "left_semi").select(*keys, F.explode("tail").alias("t"))
            seen = seen.unionByName(tails.select(*keys, "t.number", "t.v"))
        seen = seen.join(totals, keys)
        first = (F.ceil(number / self.slide) * self.slide).cast("long")
        last = (F.floor((number + self.size - 1) / self.slide) * self.slide).cast("long")
        ends = seen.select(*keys, "v", "rows", "so_far", F.explode(F.sequence(first, last, F.lit(self.slide).cast("long"))).alias("ordinal"))
        self.out(ends.where("ordinal > so_far and ordinal <= rows").groupBy(*keys, "ordinal").agg(F.sum("v").alias("total")), batch_id)
        tail = F.array_sort(F.collect_list(F.struct("number", "v")))
        self.known(seen.where(number > F.col("rows") - self.size + 1).groupBy(*keys).agg(
            F.max("rows").alias("rows"), tail.alias("tail")), batch_id)
        rows.unpersist()

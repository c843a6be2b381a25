"""The live sensor job as a stream: 5 s windows of each sensor, late rows dropped.

Spark's built-in watermark moves once per micro-batch, so which rows count
as late would depend on how input is cut into batches. This job keeps the
per-row rule instead: in arrival order, a row's watermark is the largest
earlier event time minus the bound, and a row whose window has closed
under it is dropped. Each micro-batch is processed with the batch
operators, with three tables kept under the job's folder, each written
under the batch id so a replayed batch overwrites itself:

* ``progress``: the largest event time seen through each batch;
* ``held``: what is known of the windows open before or during the batch;
* ``windows``: windows emitted by each batch, once they have closed.

A batch reads only what the batch before it left, so its cost does not grow
with the stream's age. A window is closed when its last instant is at or
behind the watermark after the batch: no later row can be kept in it, so it
is final and is appended once. ``flush`` emits the windows still open at end
of input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.operators.watermarks import late_for_window, tumbling_end_ms, with_watermark_ms
from eventide.streaming.runner import start
from eventide.tables import read_if_written

CHECKPOINT_EVERY = "10 seconds"


class SensorWindowJob:
    """Min and max per sensor and window or, given ``process``, a whole-window function.

    ``process`` gets the kept rows (sensor_id, ts_ms, temperature) of closed
    windows, each window complete, and returns the rows to emit. Without it
    only a running min and max of each open window are held. With ``marker``,
    only the rows it is true for advance the watermark.
    """

    def __init__(self, folder: str, window_ms: int = 5_000, bound_ms: int = 5_000,
                 process: Callable[[DataFrame], DataFrame] | None = None,
                 marker: Column | None = None):
        self.folder = folder.rstrip("/")
        self.window_ms = window_ms
        self.bound_ms = bound_ms
        self.process = process
        self.marker = marker

    def start(self, readings: DataFrame, checkpoint: str) -> StreamingQuery:
        """Run live over a stream of readings, with a checkpoint every 10 seconds."""
        return start(readings, self, checkpoint, processing_time=CHECKPOINT_EVERY)

    def _latest(self, spark: SparkSession, batch_id: int) -> int | None:
        """The largest event time through ``batch_id``; None before any."""
        if batch_id < 0:
            return None
        return spark.read.parquet(f"{self.folder}/progress/batch={batch_id}").first()["max_ts"]

    def _held(self, spark: SparkSession, batch_id: int) -> DataFrame:
        return spark.read.parquet(f"{self.folder}/held/batch={batch_id}")

    def _merge(self, rows: DataFrame) -> DataFrame:
        if self.process:
            return rows
        return rows.groupBy("sensor_id", "end_ms").agg(F.min("min_temp").alias("min_temp"),
                                                       F.max("max_temp").alias("max_temp"))

    def _emit(self, held: DataFrame, name: str) -> None:
        out = (self.process(held.select("sensor_id", "ts_ms", "temperature")) if self.process
               else held.select("sensor_id", "min_temp", "max_temp", "end_ms"))
        out.write.mode("overwrite").parquet(f"{self.folder}/windows/batch={name}")

    def _closed(self, latest: int | None):
        return F.lit(False) if latest is None else F.col("end_ms") - 1 <= F.lit(latest - self.bound_ms)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prior = self._latest(spark, batch_id - 1)
        rows = batch.select("seq", "sensor_id", "ts_ms", "temperature", "arrival_ts")
        marked = with_watermark_ms(rows, F.col("ts_ms"), [F.col("arrival_ts"), F.col("seq")],
                                   self.bound_ms, marker=self.marker, out="_wm_in")
        carried = F.lit(None if prior is None else prior - self.bound_ms).cast("bigint")
        marked = (marked.withColumn("watermark_ms", F.greatest("_wm_in", carried))
                  .withColumn("end_ms", tumbling_end_ms(F.col("ts_ms"), self.window_ms)))
        kept = marked.where(~late_for_window(F.col("end_ms"), F.col("watermark_ms")))
        held = (kept.select("sensor_id", "end_ms", "ts_ms", "temperature") if self.process
                else kept.select("sensor_id", "end_ms", F.col("temperature").alias("min_temp"),
                                 F.col("temperature").alias("max_temp")))
        if batch_id > 0:
            held = held.unionByName(self._held(spark, batch_id - 1).where(~self._closed(prior)))
        self._merge(held).write.mode("overwrite").parquet(f"{self.folder}/held/batch={batch_id}")
        top = (rows if self.marker is None else rows.where(self.marker)).agg(F.max("ts_ms")).first()[0]
        latest = max((v for v in (prior, top) if v is not None), default=None)
        self._emit(self._held(spark, batch_id).where(self._closed(latest)), str(batch_id))
        (spark.createDataFrame([(latest,)], "max_ts bigint")
         .write.mode("overwrite").parquet(f"{self.folder}/progress/batch={batch_id}"))

    def flush(self, spark: SparkSession) -> None:
        """Emit every window still open at end of input."""
        progress = read_if_written(spark, f"{self.folder}/progress")
        if progress is not None:
            last = progress.agg(F.max("batch")).first()[0]
            self._emit(self._held(spark, last).where(~self._closed(self._latest(spark, last))), "final")

    def read(self, spark: SparkSession) -> DataFrame:
        """All windows emitted so far; the job must have run a batch."""
        return spark.read.parquet(f"{self.folder}/windows").drop("batch")

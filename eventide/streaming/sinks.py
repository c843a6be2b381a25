"""Sinks that take each result batch: custom callbacks and keyed upserts.

A sink is a callable ``sink(batch_df, batch_id)``, the shape Structured
Streaming's ``foreachBatch`` uses; ``deliver`` hands a batch DataFrame to the
same sink as batch 0, so one sink serves batch and streaming jobs.

Replays are safe: after a failure Spark may deliver a batch again with the
same id. ``BatchFolderSink`` overwrites the batch's own folder, and
``KeyedUpsertSink`` keeps, per key, the row of the latest batch, so a
replayed batch replaces rather than adds.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventide.tables import subfolder_values, written_batches

Sink = Callable[[DataFrame, int], None]
MERGE_EVERY = 10
PARTS = 8


def deliver(df: DataFrame, sink: Sink) -> None:
    """Hand a batch result to ``sink`` as batch 0."""
    sink(df, 0)


class BatchFolderSink:
    """Write each batch to ``<folder>/batch=<id>`` as Parquet, replacing any
    earlier delivery of the same batch."""

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.folder}/batch={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.folder).drop("batch")


class KeyedUpsertSink:
    """Merge each batch into a table keyed by ``keys``, stored in parts.

    A key belongs to one of ``n_parts`` parts by its hash or, with
    ``split_by``, to the part of that column's value (a number or a date that
    the key determines). A batch adds a folder to the parts that it touches,
    and merges those that lie in the most folders, one in ``merge_every`` of
    them. So no batch rewrites the whole table, untouched parts stay as they
    are, and a read covers few folders however long the stream has run.

    Reading keeps, per key, the row that is last by the ``order`` columns and
    then by batch. Which folders make up the table is written down last, per
    batch; a batch that is delivered again starts from the table before it.
    """

    def __init__(self, folder: str, keys: Sequence[str], order: Sequence[str] = (),
                 merge_every: int = MERGE_EVERY, n_parts: int = PARTS, split_by: str | None = None):
        self.folder = folder.rstrip("/")
        self.keys = list(keys)
        self.order = list(order)
        self.merge_every = merge_every
        self.part = (F.col(split_by) if split_by else F.pmod(F.xxhash64(*self.keys), F.lit(n_parts))).cast("string")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.withColumn("_batch", F.lit(batch_id).cast("bigint"))
        before = self._contents(spark, batch_id)
        parts = {} if before is None else before["parts"]
        added = self._write(rows, f"batch={batch_id}/new")
        for part in added:
            parts[part] = [*parts.get(part, []), f"batch={batch_id}/new"]
        split = sorted((p for p in added if len(parts[p]) > 1), key=lambda p: (-len(parts[p]), p))
        due = split[:ceil(len(added) / self.merge_every)]
        if due:
            self._write(self._latest(self._rows(spark, rows.schema, {p: parts[p] for p in due})), f"batch={batch_id}/merged")
            parts |= {p: [f"batch={batch_id}/merged"] for p in due}
        contents = json.dumps({"schema": rows.schema.jsonValue(), "parts": parts, "added": added})
        (spark.createDataFrame([(contents,)], "value string").coalesce(1)
         .write.mode("overwrite").text(f"{self.folder}/contents/batch={batch_id}"))

    def _write(self, rows: DataFrame, name: str) -> list[str]:
        """Write rows by part; returns the parts that have any."""
        (rows.withColumn("_part", self.part).hint("rebalance", "_part")
         .write.mode("overwrite").partitionBy("_part").parquet(f"{self.folder}/{name}"))
        return subfolder_values(rows.sparkSession, f"{self.folder}/{name}", "_part")

    def _contents(self, spark: SparkSession, before_batch: int | None) -> dict | None:
        """Schema and folders of the table as the last batch (before ``before_batch``) left it."""
        for batch in reversed(written_batches(spark, f"{self.folder}/contents")):
            if before_batch is None or batch < before_batch:
                written = spark.read.text(f"{self.folder}/contents/batch={batch}").first()
                if written is not None:  # else the batch failed before its end
                    return json.loads(written.value)
        return None

    def _rows(self, spark: SparkSession, schema: StructType, parts: dict[str, list[str]]) -> DataFrame:
        paths = [f"{self.folder}/{name}/_part={part}" for part, names in parts.items() for name in names]
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)

    def _latest(self, rows: DataFrame) -> DataFrame:
        others = [c for c in rows.columns if c not in self.keys]
        last = F.max_by(F.struct(*others), F.struct(*self.order, "_batch"))
        return rows.groupBy(*self.keys).agg(last.alias("_last")).select(*self.keys, "_last.*").select(rows.columns)

    def added(self, spark: SparkSession, batch_id: int) -> tuple[DataFrame, list[str]]:
        """The rows that a finished batch brought, and the parts they went to."""
        contents = self._contents(spark, batch_id + 1)
        new = {part: [f"batch={batch_id}/new"] for part in contents["added"]}
        return self._rows(spark, StructType.fromJson(contents["schema"]), new).drop("_batch"), contents["added"]

    def read(self, spark: SparkSession, before_batch: int | None = None,
             parts: Collection[str] | None = None) -> DataFrame | None:
        """The table (as it was before ``before_batch``, when given); None before the first batch.

        With ``parts``, only those are read.
        """
        contents = self._contents(spark, before_batch)
        if contents is None:
            return None
        chosen = {p: names for p, names in contents["parts"].items() if parts is None or p in parts}
        return self._latest(self._rows(spark, StructType.fromJson(contents["schema"]), chosen)).drop("_batch")

"""Streaming ingestion: ride log files and tagged JSON messages.

Ride log files are read in pieces, and every line gets its 1-based number in
its file; Spark's file listing skips names starting with ``.`` or ``_``. Each micro-batch is parsed with the batch parser and written to a
rides table and a rejects table under the batch's id, so a replayed batch
overwrites its own output and every line lands exactly once.

Messages come from a Kafka topic (or any stream with the same columns);
each batch is decoded and the accepted messages are upserted by topic,
partition and offset, so a message delivered twice is stored once.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources.csv_lines import number_lines
from eventide.sources.messages import decode_messages, first_as_text
from eventide.sources.rides import parse_ride_lines, ride_rejects, valid_rides
from eventide.streaming.sinks import BatchFolderSink, KeyedUpsertSink, Sink

MESSAGE_KEY = ["topic", "msg_partition", "msg_offset"]


def ride_file_lines(spark: SparkSession, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the lines of the text files under ``root``, for a ``numbered`` sink.

    ``file_name`` is the path relative to ``root``. Large files are read in
    pieces; ``split_start`` says where a line's piece begins.
    """
    reader = spark.readStream.format("text").option("lineSep", "\n").option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    prefix = re.sub(r"^[a-z0-9]+:(//[^/]*)?", "", root.rstrip("/")) + "/"
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    name = F.substring(path, F.instr(path, prefix) + len(prefix), F.length(path))
    return reader.load(root).select(name.alias("file_name"), F.col("_metadata.file_block_start").alias("split_start"),
                                    F.col("value").alias("line"))


def numbered(sink: Sink) -> Sink:
    """``sink`` for batches of ``ride_file_lines``: it gets them with line numbers."""
    return lambda batch, batch_id: sink(number_lines(batch), batch_id)


class RideIngestSink:
    """Per batch: valid rides to ``<folder>/rides``, rejects to ``<folder>/rejects``."""

    def __init__(self, folder: str):
        self.rides = BatchFolderSink(f"{folder}/rides")
        self.rejects = BatchFolderSink(f"{folder}/rejects")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        parsed = parse_ride_lines(batch.sparkSession, batch).persist()
        try:
            self.rides(valid_rides(parsed), batch_id)
            self.rejects(ride_rejects(parsed), batch_id)
        finally:
            parsed.unpersist()


def kafka_messages(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """The topic from its earliest offset, as message columns (needs the
    Kafka connector on the classpath)."""
    return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic).option("startingOffsets", "earliest").load()
            .select("topic", F.col("partition").alias("msg_partition"),
                    F.col("offset").alias("msg_offset"), F.col("key").cast("string").alias("msg_key"),
                    F.col("value").cast("string").alias("value"), F.col("timestamp").alias("msg_ts")))


def accepted_firsts(messages: DataFrame, topic: str = "beans") -> DataFrame:
    """Streaming-safe message job: accepted messages' first field as text."""
    live = messages.where((F.col("topic") == topic) & F.col("value").isNotNull()
                          & (F.col("value") != ""))
    decoded = decode_messages(live)
    return decoded.where(F.col("reason").isNull()).select(*MESSAGE_KEY,
                                                          first_as_text().alias("first"))


class MessageStateSink:
    """The current message of each message key: ``<folder>/state``, rejects beside it.

    Takes batches of raw messages. An accepted message replaces its key's
    row and a NULL value deletes it; empty and rejected values change
    nothing, nor do messages without a key. Which message is the latest
    follows from its time, partition and offset, so deletions are kept as
    rows and a message that is read late undoes nothing.
    """

    def __init__(self, folder: str, topic: str = "beans"):
        self.topic = topic
        self.state = KeyedUpsertSink(f"{folder}/state", ["msg_key"], order=["msg_ts", "msg_partition", "msg_offset"])
        self.rejects = BatchFolderSink(f"{folder}/rejects")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        deleted = F.col("value").isNull()
        decoded = decode_messages(batch.where(
            (F.col("topic") == self.topic) & F.col("msg_key").isNotNull() & (deleted | (F.col("value") != ""))))
        self.state(decoded.where(deleted | F.col("reason").isNull()).select(
            "msg_key", "msg_ts", "msg_partition", "msg_offset", "type", first_as_text().alias("first"),
            "second", "third", "fourth", deleted.alias("deleted")), batch_id)
        self.rejects(decoded.where(~deleted & F.col("reason").isNotNull()).select(
            *MESSAGE_KEY, "value", "reason"), batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """One row per key that has a current message; the sink must have had a batch."""
        return self.state.read(spark).where("NOT deleted").drop("msg_ts", "deleted").select(
            "msg_key", "msg_partition", "msg_offset", "type", "first", "second", "third", "fourth")


def message_sink(folder: str) -> KeyedUpsertSink:
    return KeyedUpsertSink(folder, MESSAGE_KEY)

"""Message jobs: decode tagged JSON from the ``beans`` topic.

The topic is read from its earliest offset; NULL and empty values are
skipped; a message delivered twice at the same topic, partition and offset
is one message. Accepted messages are decoded into one flat row; the rest
are set aside with a reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources.messages import DECODED_COLUMNS, decode_messages, first_as_text
from eventide.tables import read_table

TOPIC = "beans"
MESSAGE_KEY = ["topic", "msg_partition", "msg_offset"]


def subscribed(messages: DataFrame, topic: str = TOPIC) -> DataFrame:
    """Non-empty messages of ``topic``, one per (topic, partition, offset)."""
    return (messages.where((F.col("topic") == topic) & F.col("value").isNotNull()
                           & (F.col("value") != ""))
            .dropDuplicates(MESSAGE_KEY))


def decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_messages(subscribed(read_table(spark, data_dir, "messages")))


def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    return decoded(spark, data_dir).where(F.col("reason").isNull()).select(
        *MESSAGE_KEY, *DECODED_COLUMNS)


def message_first(spark: SparkSession, data_dir: str) -> DataFrame:
    return decoded(spark, data_dir).where(F.col("reason").isNull()).select(
        *MESSAGE_KEY, first_as_text().alias("first"))


def message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return decoded(spark, data_dir).where(F.col("reason").isNotNull()).select(
        *MESSAGE_KEY, "value", "reason")

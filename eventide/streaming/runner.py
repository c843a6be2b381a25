"""Starting, draining and reading back Structured Streaming jobs.

Jobs here are ordinary streaming queries: a streaming DataFrame, a sink
called per micro-batch (``foreachBatch``), and a checkpoint folder that
records source offsets and operator state. ``drain`` runs a query over all
input available now and returns when it is done; stopping and starting
again with the same checkpoint resumes after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from eventide.streaming.sinks import Sink


def file_stream(spark: SparkSession, folder: str, schema: StructType, fmt: str = "parquet",
                files_per_batch: int | None = None, pattern: str | None = None) -> DataFrame:
    """Stream the files of ``folder`` (or of the paths matching ``pattern``).

    Names starting with ``.`` or ``_`` are never read.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(pattern or folder)


def start(df: DataFrame, sink: Sink, checkpoint: str, mode: str = "append",
          processing_time: str | None = None, name: str | None = None) -> StreamingQuery:
    """Start ``df`` into ``sink`` with offsets and state kept in ``checkpoint``.

    Without ``processing_time`` the query reads what is available and stops.
    """
    writer = (df.writeStream.foreachBatch(sink).outputMode(mode)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    else:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def drain(df: DataFrame, sink: Sink, checkpoint: str, mode: str = "append") -> None:
    """Run ``df`` over all available input, then return."""
    query = start(df, sink, checkpoint, mode)
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Newline-delimited text from a socket as a stream of ``line``.

    Not replayable: a restart loses what the socket sent before.
    """
    from pyspark.sql import functions as F

    return (spark.readStream.format("socket").option("host", host).option("port", port).load()
            .select(F.col("value").alias("line")))


def start_console(df: DataFrame, mode: str = "update", rows: int = 20) -> StreamingQuery:
    """Print each micro-batch's rows to the console (for interactive use)."""
    return (df.writeStream.format("console").outputMode(mode)
            .option("numRows", rows).option("truncate", "false").start())

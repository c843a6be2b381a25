"""Row expansion jobs over messages and text lines.

Two callers' expansions, one per form of the operator:

* each decodable message becomes one row per top-level JSON field, with the
  field's JSON type (built-in variant expressions, JVM side);
* each text line becomes one row per sentence (caller's pandas code).

Both are unioned into (source, record_id, part_no, part, detail).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.expand import expand_with_column, expand_with_pandas
from eventide.plans.messages import subscribed
from eventide.tables import read_table

EXPANDED_SCHEMA = "source string, record_id string, part_no int, part string, detail string"
SENTENCE_END = r"(?<=[.!?])\s+"


def message_fields(messages: DataFrame) -> DataFrame:
    """One row per top-level field of each JSON-object message."""
    doc = F.try_parse_json("value")
    fields = F.try_variant_get(doc, "$", "map<string,variant>")
    items = F.transform(F.map_entries(fields), lambda e: F.struct(
        e["key"].alias("part"), F.schema_of_variant(e["value"]).alias("detail")))
    keyed = messages.withColumn("record_id", F.concat_ws(
        "/", "topic", F.col("msg_partition").cast("string"), F.col("msg_offset").cast("string")))
    out = expand_with_column(keyed.where(fields.isNotNull()), ["record_id"],
                             F.transform(items, lambda s, i: F.struct(
                                 i.alias("part_no"), s["part"].alias("part"),
                                 s["detail"].alias("detail"))))
    return out.select(F.lit("messages").alias("source"), "record_id",
                      F.col("part_no").cast("int"), "part", "detail")


def sentences(batch: pd.DataFrame) -> pd.DataFrame:
    """Caller code: split each line into sentences (ending in . ! or ?)."""
    pieces = batch["line"].str.strip().str.split(SENTENCE_END, regex=True)
    frame = pd.DataFrame({"record_id": batch["line_id"].astype(str), "part": pieces})
    frame = frame.explode("part", ignore_index=True)
    frame = frame[frame["part"].notna() & (frame["part"] != "")]
    frame["part_no"] = frame.groupby("record_id").cumcount().astype("int32")
    frame["source"] = "text_lines"
    frame["detail"] = frame["part"].str.len().astype(str) + " chars"
    return frame[["source", "record_id", "part_no", "part", "detail"]]


def custom_row_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    msgs = message_fields(subscribed(read_table(spark, data_dir, "messages")))
    lines = expand_with_pandas(read_table(spark, data_dir, "text_lines").select("line_id", "line"),
                               sentences, EXPANDED_SCHEMA)
    return msgs.unionByName(lines)

"""Turn raw documents into packed training sequences.

``run(spark, data_dir)`` takes the ``documents`` table through ``STAGES``:
toxic documents go, one document of each group of near duplicates stays,
personal data is masked, sources are mixed to their target weights, and the
mix is packed into windows of tokens. Each stage's result is written as
Parquet and read back as the next one's input, so a stage can be run again
by itself after a failure.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.identifiers import find_identifiers
from eventide.llm.mixing import mix_sources
from eventide.llm.packing import pack_documents
from eventide.llm.similar import link_similar
from eventide.llm.toxicity import THRESHOLD, is_held_out, score_toxicity, train_toxicity
from eventide.session import run_folder
from eventide.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity stays below the threshold."""
    labels = read_table(spark, data_dir, "labels").where(~is_held_out()).select("doc_id", "toxic")
    model = train_toxicity(docs, labels=labels)
    rejected = score_toxicity(docs, model).where(F.col("score") >= THRESHOLD).select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group of near duplicates, and all others."""
    copies = link_similar(docs).where("component_id <> doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def mask_identifiers(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts with each piece of personal data replaced by its kind, as in ``[email]``."""
    found = find_identifiers(docs).where("spans <> ''").select("doc_id", F.array_sort(F.transform(
        F.split("spans", ","), lambda s: F.struct(
            F.split(s, ":")[1].cast("int").alias("start"), F.split(s, ":")[2].cast("int").alias("end"),
            F.split(s, ":")[0].alias("kind")))).alias("_found")).dropDuplicates(["doc_id"])
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))

    def mask(done, span):
        kept = F.substring("text", done["at"] + 1, span["start"] - done["at"])
        return F.when(span["start"] < done["at"], F.struct(  # spans overlap: the mask covers both
            done["text"].alias("text"), F.greatest(done["at"], span["end"]).alias("at"))).otherwise(F.struct(
                F.concat(done["text"], kept, F.lit("["), span["kind"], F.lit("]")).alias("text"), span["end"].alias("at")))

    masked = F.aggregate("_found", start, mask, lambda done: F.concat(
        done["text"], F.substring("text", done["at"] + 1, F.length("text"))))
    joined = docs.join(found, "doc_id", "left").withColumn(
        "text", F.when(F.col("_found").isNull(), F.col("text")).otherwise(masked))
    return joined.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The mix in reading order: documents as often as it takes them, the last of a source cut to fit."""
    taken = mix_sources(docs).where("taken > 0").select("doc_id", *[F.col(c).alias(f"_{c}") for c in ("taken", "size", "finish")])
    words = F.split(F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " ")), " ")
    cut = F.array_join(F.slice(words, F.lit(1), F.col("_taken").cast("int")), " ")
    return (docs.join(taken, "doc_id").withColumn("text", F.when(F.col("_taken") < F.col("_size"), cut).otherwise(F.col("text")))
            .withColumn("n_chars", F.length("text").cast("long"))
            .repartitionByRange("_finish", "doc_id").sortWithinPartitions("_finish", "doc_id").select(docs.columns))


def pack_windows(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents with their token ids, and their places in packed sequences."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_documents(docs, ranks, with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_identifiers),
    ("mix", mix_to_weights),
    ("packing", pack_windows),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``data_dir``."""
    folder = run_folder(spark, "pipeline")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

"""Mix sources to target weights by weighted fair queueing, in DataFrame operations only.

Each source's documents are shuffled by a hash of their id and laid end to
end, again and again if the target asks for more than the source has. A
document's virtual finish time is its source's words so far divided by the
source's target. Sorted by that time, every prefix of the mix holds the
sources in their target shares, and the total budget is used up at time 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
BUDGET = 1.5
MAX_REPEATS = 2
ROWS_PER_BUCKET = 1_000


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, budget: float = BUDGET,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Target words per source: ``source``, ``source_size``, ``target``.

    Sources by code point, NULL last, take ``weights`` in turn and share
    ``budget`` times all words by weight. A target stops at ``max_repeats``
    times its source; the excess goes to the others by weight, until none is
    above. Filling to one common level does that at once: sources are capped
    in order of capacity per weight, so running sums find the level.
    ``sizes`` has a row per source.
    """
    n = len(weights)
    turn = Window.orderBy(F.col("source").asc_nulls_last())
    table = F.array(*[F.lit(float(w)) for w in weights])
    weighed = (sizes.withColumn("_w", F.element_at(table, ((F.row_number().over(turn) - 1) % n + 1).cast("int")))
               .withColumn("_cap", F.lit(float(max_repeats)) * F.col("source_size"))
               .withColumn("_ratio", F.col("_cap") / F.col("_w")))
    by_ratio = Window.orderBy("_ratio", F.col("source").asc_nulls_last())
    before, all_rows = by_ratio.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(F.lit(0))
    left = (F.lit(float(budget)) * F.sum("source_size").over(all_rows)
            - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
    weight_left = F.sum("_w").over(all_rows) - F.coalesce(F.sum("_w").over(before), F.lit(0.0))
    levels = weighed.withColumn("_level", left / weight_left)
    # The first source that its level does not fill sets the level of all after it.
    first = F.first(F.when(F.col("_level") < F.col("_ratio"), F.col("_level")), ignorenulls=True).over(
        by_ratio.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (levels.withColumn("_at", first)
            .select("source", "source_size", F.coalesce(F.col("_at") * F.col("_w"), F.col("_cap")).alias("target")))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[float, ...] = WEIGHTS, budget: float = BUDGET,
                max_repeats: int = MAX_REPEATS, seed: int = 17) -> DataFrame:
    """Every document's part in the mix: one row per document and pass over its source.

    Returns ``id_col``, ``pass`` (from 0), ``size`` (words), ``source_size``,
    ``target``, ``taken`` (words of this pass that the mix takes; a document
    on the border gives its first words) and ``finish``, its virtual finish
    time: sort the rows with ``taken > 0`` by it to read the mix. NULL texts
    have size 0; a NULL source is a source of its own. Rows with equal ids
    are each counted.
    """
    sized = docs.select(F.col(id_col).alias("_id"), F.col(source_col).alias("source"),
                        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    order = F.xxhash64(F.col("_id"), F.lit(seed))
    # Buckets of the shuffled order: a source's running total is the total of
    # its earlier buckets plus a window inside the bucket, so no source, however
    # large, is sorted in one task.
    rows = sized.select("*", order.alias("_h"))
    per_source = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_n"))
    targets = source_targets(per_source.select("source", "source_size"), weights, budget, max_repeats)
    widest = per_source.agg(F.max("_n")).first()[0] or 1
    bits = max(0, (widest // ROWS_PER_BUCKET).bit_length())
    rows = rows.withColumn("_b", F.shiftrightunsigned("_h", 64 - bits).cast("long") if bits else F.lit(0).cast("long"))
    buckets = rows.groupBy("source", "_b").agg(F.sum("size").alias("_sum"))
    earlier = Window.partitionBy("source").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (buckets.withColumn("_before", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)))
               .join(targets.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")))
               .select(F.col("source").alias("_s"), F.col("_b").alias("_t"), "_before", "source_size", "target"))
    inside = (Window.partitionBy("source", "_b").orderBy("_h", "_id", "size")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    laid = (rows.withColumn("_in", F.sum("size").over(inside))
            .join(buckets, F.col("source").eqNullSafe(F.col("_s")) & (F.col("_b") == F.col("_t")))
            .withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1)))))
    end = F.col("_before") + F.col("_in") + F.col("pass") * F.col("source_size")
    taken = F.greatest(F.lit(0), F.least(F.col("size"), F.round("target").cast("long") - end + F.col("size")))
    return laid.select(F.col("_id").alias(id_col), "pass", "size", "source_size", "target", taken.alias("taken"),
                       F.when(F.col("target") > 0, end / F.col("target")).alias("finish"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of every document, all passes together."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.groupBy("doc_id").agg(F.first("size").alias("size"), F.first("source_size").alias("source_size"),
                                       F.first("target").alias("target"), F.sum("taken").alias("taken"))

"""I-Match fingerprints, in DataFrame operations only.

A text's distinct terms that are not too common are sorted and hashed: all of
them together, and those in each of several random subsets of the lexicon. A
changed term only changes the hashes of the subsets that hold it. The subsets
are the same for every text. They come in sizes, from a 32nd of the lexicon
down, because the small ones tell long texts apart and the large ones short
texts; two texts are compared by one size, the smallest that says enough about
them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators.blocks import BLOCK, add_blocks
from eventide.tables import read_table

#: Random subsets of each size; a subset of size b holds one in 2 ** b terms of the lexicon.
SUBSETS = 24
SIZES = (5, 7, 9, 11, 13)
#: Subsets with terms of either text that make a size say enough.
ENOUGH = 16
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
COMMON_SHARE = 0.05


def _terms(text: Column) -> Column:
    return F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS))


def common_terms(docs: DataFrame, text_col: str = "text", share: float = COMMON_SHARE) -> list[str]:
    """Terms in more than ``share`` of all documents, which lie below the band.

    There are at most (terms per document / ``share``) of them, however many
    documents there are.
    """
    counts = docs.select(F.explode(_terms(F.col(text_col))).alias("term")).groupBy("term").agg(F.count("*").alias("n"))
    return sorted(r.term for r in counts.where(F.col("n") > share * docs.count()).select("term").collect())


def fingerprint(text: Column, common: list[str]) -> Column:
    """A text's hashes joined by ``-``: of all its terms, then by subset, ``0`` for one without terms.

    Equal texts have equal fingerprints; NULL counts as empty. A text that has
    only common terms is hashed whole.
    """
    text = F.coalesce(text, F.lit(""))
    rare = F.array_except(_terms(text), F.array(*[F.lit(t) for t in ["", *common]]))

    def digest(hashes: Column) -> Column:
        return F.aggregate(hashes, F.lit(0).cast("long"), lambda a, h: F.xxhash64(a, h),
                           lambda a: F.lower(F.hex(a.bitwiseAND(0xFFFFFFFF))))

    def subsets(hashes: Column, bits: int) -> Column:
        # Other bits of the hash for each size, so that the sizes are independent.
        place = lambda h: F.shiftrightunsigned(h, 4 * bits - 20).bitwiseAND(2 ** bits - 1)
        kept = F.array(F.filter(hashes, lambda h: place(h) < SUBSETS))
        return F.flatten(F.transform(kept, lambda k: F.transform(
            F.sequence(F.lit(0), F.lit(SUBSETS - 1)), lambda i: digest(F.filter(k, lambda h: place(h) == i)))))

    # Arrays of one element hold a step's result, so that it is computed once.
    sorted_terms = F.array(F.array_sort(F.transform(rare, lambda t: F.xxhash64(t))))
    parts = F.transform(sorted_terms, lambda h: F.struct(F.size(h).alias("n"), F.concat_ws(
        "-", digest(h), *[subsets(h, bits) for bits in SIZES]).alias("fp")))[0]
    alone = F.concat_ws("-", F.lower(F.hex(F.xxhash64(text))), F.array_repeat(F.lit("0"), SUBSETS * len(SIZES)))
    return F.when(F.size(rare) == 0, alone).otherwise(parts["fp"])


def likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes among subsets that hold a term of either text, 0 to 1.

    The subsets are those of the smallest size with ``ENOUGH`` such subsets,
    else the largest. Equal fingerprints give 1.
    """
    pairs = F.arrays_zip(F.split(a, "-").alias("a"), F.split(b, "-").alias("b"))

    def compared(pairs: Column, at: int) -> Column:
        used = F.filter(F.slice(pairs, 2 + at * SUBSETS, SUBSETS), lambda p: ~((p["a"] == "0") & (p["b"] == "0")))
        return F.transform(F.array(used), lambda u: F.struct(
            F.size(u).alias("used"), F.size(F.filter(u, lambda p: p["a"] == p["b"])).alias("same")))[0]

    sizes = F.flatten(F.transform(F.array(pairs), lambda p: F.array(*[compared(p, at) for at in range(len(SIZES))])))
    best = F.transform(F.array(sizes), lambda s: F.coalesce(
        F.get(F.reverse(F.filter(s, lambda x: x["used"] >= ENOUGH)), F.lit(0)), s[0]))[0]
    return F.when(a == b, 1.0).otherwise(F.transform(F.array(best), lambda x: F.when(
        x["used"] == 0, 0.0).otherwise(x["same"] / x["used"]))[0])


def with_next(docs: DataFrame, id_col: str, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` of the next row by descending id; the last row's next is the first.

    Rows are cut into blocks of ids. The first row of the block that follows
    goes along with each block, so no task sorts more than a block.
    """
    blocked = add_blocks(docs, F.col(id_col))
    heads = blocked.groupBy(BLOCK).agg(F.max(id_col).alias("_head"))  # a row per block
    order = Window.orderBy(F.desc(BLOCK))
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    guests = (heads.withColumn("_next", F.coalesce(F.lead("_head").over(order), F.first("_head").over(whole)))
              .groupBy("_next").agg(F.collect_list(BLOCK).alias("_to")))
    rows = (blocked.join(F.broadcast(guests), F.col(id_col) == F.col("_next"), "left")
            .withColumn("_at", F.explode(F.concat(
                F.array(F.struct(F.col(BLOCK).alias("blk"), F.lit(0).alias("guest"))),
                F.coalesce(F.transform("_to", lambda b: F.struct(b.alias("blk"), F.lit(1).alias("guest"))),
                           F.array().cast(f"array<struct<blk:int,guest:int>>"))))))
    down = Window.partitionBy("_at.blk").orderBy("_at.guest", F.col(id_col).desc_nulls_last())
    return (rows.select("*", *[F.lead(c).over(down).alias(f"next_{c}") for c in columns])
            .where("_at.guest = 0").drop(BLOCK, "_at", "_next", "_to"))


def compare_edited(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of each text, and of the text with its last third replaced.

    The last third of the code points gives way to as many from the start of
    the next document by descending id. Returns ``id_col``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next``: likeness to the edited text and to the
    next document. NULL texts are empty. Ids are numbers.
    """
    common = common_terms(docs, text_col)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = with_next(rows.withColumn("fp", fingerprint(F.col("text"), common)), "id", ["text", "fp"])
    third = F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.substring("text", 1, F.length("text") - third), F.substring("next_text", 1, third))
    rows = rows.select("id", F.length("text").cast("long").alias("n_chars"), "fp", "next_fp", edited.alias("edited"))
    rows = rows.withColumn("edited_fp", fingerprint(F.col("edited"), common))
    return rows.select(F.col("id").alias(id_col), "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                       F.col("fp").alias("fingerprint"), F.col("edited_fp").alias("edited_fingerprint"),
                       likeness(F.col("fp"), F.col("edited_fp")).alias("near_edited"),
                       likeness(F.col("fp"), F.col("next_fp")).alias("near_next"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and how they stand up to edits."""
    return compare_edited(read_table(spark, data_dir, "documents"))

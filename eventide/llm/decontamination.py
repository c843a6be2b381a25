"""Benchmark decontamination: documents that hold passages of test items.

Training texts go into a positional index: one posting (term, document, position) for
every word that occurs in an item. A passage is any window of ``WINDOW`` consecutive words
of an item. Each window is looked up by its two rarest words: their posting lists, moved back
by the words' offsets in the item, meet where both stand in the right places. What is left is
compared word for word with the document's text.

All steps are joins, groupings and built-in functions. The index grows with the documents;
the tables of terms and lookups grow with the items alone. They are read back
from storage, so Spark knows their size and broadcasts them only when small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import run_folder
from eventide.tables import read_table

WINDOW = 10
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"  # A-Z are lowered afterwards
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def _lower(word: Column) -> Column:
    """A-Z to a-z, and nothing else."""
    return F.when(F.octet_length(word) == F.length(word), F.lower(word)).otherwise(F.translate(word, UPPER, LOWER))


def _written(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def index_terms(docs: DataFrame, terms: DataFrame, folder: str) -> DataFrame:
    """Postings (``term``, ``doc``, ``id``, ``at``) of the given terms in ``docs`` (``doc``, ``id``, ``text``), written to ``folder``.

    An empty term, if asked for, stands behind the last word of every document: its place is the number of words.
    """
    found = docs.select("doc", "id", F.posexplode(F.array_append(_words(F.coalesce("text", F.lit(""))), "")).alias("at", "word"))
    return _written(found.select(_lower(F.col("word")).alias("term"), "doc", "id", "at").join(terms, "term", "left_semi"), folder)


def _lookups(items: DataFrame, counts: DataFrame, window: int) -> DataFrame:
    """The two rarest words of each window: ``item``, ``pair``, ``rank``, ``term`` and ``offset``.

    A window with a word that no document holds can't occur and is left out.
    """
    spread = items.select("item", F.posexplode("words").alias("offset", "term")).join(counts, "term", "left")
    rarity = F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "term")
    lists = spread.groupBy("item").agg(F.array_sort(F.collect_list(F.struct("offset", rarity.alias("r")))).alias("words"))
    size = F.size("words")
    starts = F.sequence(F.lit(1), F.greatest(size - window + 1, F.lit(1)))
    rare = lists.select("item", F.explode(starts).alias("start"), "words").select(
        "item", F.slice(F.array_sort(F.transform(F.slice("words", F.col("start"), window), lambda w: w["r"])), 1, 2).alias("r"))
    pairs = rare.where(F.col("r")[0]["n"] > 0).select(
        "item", F.when(F.size("r") == 1, F.concat("r", "r")).otherwise(F.col("r")).alias("r")).distinct()
    pair = F.concat_ws(":", F.col("r")[0]["offset"], F.col("r")[1]["offset"])
    return pairs.select("item", pair.alias("pair"), F.posexplode("r").alias("rank", "w")).select(
        "item", "pair", "rank", "w.term", "w.offset")


def _compare(words: Column, tried: Column, window: int) -> Column:
    """For each alignment of an item with a document, the starts of the item's windows that stand there."""
    def starts(t: Column) -> Column:
        size = F.least(F.size(t["words"]), F.lit(window))
        first, last = F.greatest(-t["shift"], F.lit(0)), F.least(F.size(t["words"]), F.size(words) - t["shift"]) - size
        here = F.filter(F.sequence(first, F.greatest(first, last)), lambda s: (s <= last) & (
            F.slice(words, s + t["shift"] + 1, size) == F.slice(t["words"], s + 1, size)))
        return F.struct(t["item_id"].alias("item_id"), size.alias("size"), F.transform(here, lambda s: s + t["shift"]).alias("starts"))

    return F.transform(tried, starts)


def find_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                  item_text_col: str = "text", window: int = WINDOW, slack: int = 0) -> DataFrame:
    """The passages of test items in each document.

    Returns ``id_col``, ``n_words``, ``n_hit`` (words inside a passage), ``passages`` (``item_id`` as text,
    ``size`` in words and the ``starts`` of its windows, counted from 0) and ``near``: ids of items that only
    come near, the two rarest words of a window standing up to ``slack`` words from their places. Letter case and
    punctuation don't count. An item of fewer words than ``window`` is one window; NULL and empty items have
    none, nor have items without an id. Repeated documents each give a row; NULL and empty texts have no words.
    """
    folder = run_folder(docs.sparkSession, "passages")
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn("doc", F.xxhash64("id", "text"))
    tests = items.select(F.col(item_col).cast("string").alias("item_id"), F.transform(_words(F.col(item_text_col)), _lower).alias("words"))
    tests = _written(tests.where("item_id is not null and size(words) > 0").distinct()
                     .withColumn("item", F.xxhash64("item_id", "words")), f"{folder}/items")
    size_mark = docs.sparkSession.range(1).select(F.lit("").alias("term"))
    terms = _written(tests.select(F.explode("words").alias("term")).union(size_mark).distinct(), f"{folder}/terms")

    postings = index_terms(docs, terms, f"{folder}/postings")
    counts = _written(postings.where("term <> ''").groupBy("term").agg(F.count("*").alias("n")), f"{folder}/counts")
    lookups = _written(_lookups(tests, counts, window), f"{folder}/lookups")
    places = postings.join(lookups, "term").select("doc", "item", "pair", "rank", (F.col("at") - F.col("offset")).alias("shift"))
    bucket = F.floor(F.col("shift") / (slack + 1))
    rarest = places.where("rank = 0").withColumn("bucket", bucket)
    second = places.where("rank = 1").select(
        "doc", "item", "pair", F.col("shift").alias("other"),
        F.explode(F.array(*[bucket + i for i in ((-1, 0, 1) if slack else (0,))])).alias("bucket"))
    met = rarest.join(second, ["doc", "item", "pair", "bucket"]).where(F.abs(F.col("shift") - F.col("other")) <= slack)
    tried = met.select("doc", "item", "shift").distinct().join(tests, "item").groupBy("doc").agg(
        F.collect_list(F.struct("item_id", "shift", "words")).alias("tried"))

    # Only these documents' texts are read again; each moves once, to its candidates.
    words = docs.join(tried.hint("merge"), "doc").select("doc", F.transform(_words(F.col("text")), _lower).alias("words"), "tried")
    compared = words.select("doc", _compare(F.col("words"), F.col("tried"), window).alias("found"))
    passages = F.filter("found", lambda p: F.size(p["starts"]) > 0)
    inside = F.flatten(F.transform("passages", lambda p: F.flatten(
        F.transform(p["starts"], lambda s: F.sequence(s, s + p["size"] - 1)))))
    found = compared.select("doc", passages.alias("passages"), F.transform("found", lambda p: p["item_id"]).alias("all")).select(
        "doc", F.size(F.array_distinct(inside)).cast("long").alias("n_hit"), "passages",
        F.array_sort(F.array_except("all", F.transform("passages", lambda p: p["item_id"]))).alias("near")).dropDuplicates(["doc"])
    return (postings.where("term = ''").select(F.col("id").alias(id_col), "doc", F.col("at").cast("long").alias("n_words"))
            .join(found, "doc", "left").select(
                id_col, "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("passages", F.array()).alias("passages"),
                F.coalesce("near", F.array()).alias("near")))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in which."""
    found = find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("passages", lambda p: p["item_id"])))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))

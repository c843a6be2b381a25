"""Phrase collocations: word sequences that occur together more often than their parts suggest.

The occurrences of words are a relation, kept as Parquet in order of piece and
position. Phrases of two words come from a merge join of the relation with
itself, piece by piece at neighbouring positions; they are grouped and counted, and only
occurrences of frequent phrases take part in the next join, which gives
phrases of three words, and so on.

A row of the relation is a block of up to ``BLOCK_WORDS`` occurrences in one
language: its distinct phrases, how often each occurs, and the places and phrase
numbers of the occurrences. Places count words through the block, with
a gap between pieces, so neighbours in a piece differ by one. The semi-join with
frequent phrases tests a bitmap of ``FILTER_BITS`` bits, whatever the number of
phrases: a rare phrase that shares a bit with a frequent one is carried on, counted in
full, and dropped by its count.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.batches import texts_of
from eventide.session import run_folder
from eventide.tables import read_table

BREAKS = b".,;:!?\n\x0b\x0c\r"
LEAST, LONGEST, TOP, ABSORBED = 10, 3, 2000, 50
BLOCK_WORDS = 100_000
FILTER_BITS = 1 << 27
BITMAP = 1 << 15  # bits in one row of Spark's bitmap functions
SCHEMA = "lang string, phrases array<string>, counts array<int>, gaps binary, codes binary"
TO_BREAK = bytes.maketrans(BREAKS, b"\xff" * len(BREAKS))  # 0xFF occurs in no UTF-8 text


class _Numbers(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _block(lang: str, phrases: list[str], places: np.ndarray, codes: np.ndarray) -> pa.RecordBatch:
    counts = np.bincount(codes, minlength=len(phrases)).astype(np.int32)
    return pa.RecordBatch.from_arrays([
        pa.array([lang]), pa.array([phrases], pa.list_(pa.string())), pa.array([counts], pa.list_(pa.int32())),
        pa.array([np.diff(places, prepend=0).astype("<i4").tobytes()], pa.binary()),
        pa.array([codes.astype("<i4").tobytes()], pa.binary())], names=["lang", "phrases", "counts", "gaps", "codes"])


def _word_blocks(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Texts to blocks of word occurrences."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers: dict[str, _Numbers] = {}
        parts: dict[str, list[np.ndarray]] = {}
        held: dict[str, int] = {}

        def block(lang: str) -> pa.RecordBatch:
            words, codes = numbers.pop(lang), np.concatenate(parts.pop(lang))
            del held[lang]
            places = np.flatnonzero(codes)  # number 0 is the break between pieces
            return _block(lang, [w.decode() for w in [*words][1:]], places, codes[places] - 1)

        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                few = batch.slice(start, 64)
                for lang, text in zip(few.column(0).to_pylist(), texts_of(few.column(1))):
                    words = text.lower().translate(TO_BREAK).replace(b"\xff", b" \xff ").split()
                    if not words:
                        continue
                    known = numbers.setdefault(lang, _Numbers({b"\xff": 0}))
                    parts.setdefault(lang, []).append(np.fromiter(map(known.__getitem__, words), np.int32, len(words)))
                    parts[lang].append(np.zeros(1, np.int32))
                    held[lang] = held.get(lang, 0) + len(words)
                    if held[lang] > size:
                        yield block(lang)
        for lang in [*parts]:
            yield block(lang)

    return split


def _longer(bits: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Blocks of occurrences of k words to blocks of k + 1, where both parts are frequent."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = np.frombuffer(bits.value, np.uint8)
        for batch in batches:
            for i in range(batch.num_rows):
                lang, phrases = batch.column(0)[i].as_py(), batch.column(1)[i].as_py()
                start = zlib.crc32(f"{lang} ".encode())
                slots = np.fromiter((zlib.crc32(p.encode(), start) for p in phrases), np.int64, len(phrases)) % FILTER_BITS
                keep = (frequent[slots >> 3] >> (slots & 7)) & 1 > 0
                gaps, codes = (np.frombuffer(batch.column(c)[i].as_py(), "<i4") for c in (3, 4))
                kept = keep[codes]
                places, codes = np.cumsum(gaps, dtype=np.int64)[kept], codes[kept]
                first = np.flatnonzero(places[1:] == places[:-1] + 1)
                if not len(first):
                    continue
                pairs, new = np.unique(codes[first].astype(np.int64) * len(phrases) + codes[first + 1], return_inverse=True)
                ends = [p[p.rfind(" ") + 1:] for p in phrases]
                left, right = np.divmod(pairs, len(phrases))
                yield _block(lang, [f"{phrases[a]} {ends[b]}" for a, b in zip(left.tolist(), right.tolist())], places[first], new)

    return join


@contextmanager
def _blocks_a_batch(spark: SparkSession, rows: int = 8):
    """Read blocks a few at a time: each is as large as thousands of ordinary rows."""
    names = ["spark.sql.execution.arrow.maxRecordsPerBatch", "spark.sql.parquet.columnarReaderBatchSize"]
    before = [spark.conf.get(name) for name in names]
    for name in names:
        spark.conf.set(name, rows)
    try:
        yield
    finally:
        for name, value in zip(names, before):
            spark.conf.set(name, value)


def _frequent_bits(spark: SparkSession, frequent: DataFrame) -> Broadcast:
    """A bit for each frequent phrase, in ``FILTER_BITS`` bits."""
    slot = F.crc32(F.concat("lang", F.lit(" "), "phrase")) % FILTER_BITS
    rows = (frequent.select(slot.alias("slot")).groupBy(F.floor(F.col("slot") / BITMAP).cast("int").alias("part"))
            .agg(F.bitmap_construct_agg(F.col("slot") % BITMAP).alias("bits")))
    bits = bytearray(FILTER_BITS // 8)
    for part, found in rows.toLocalIterator():
        bits[part * BITMAP // 8:(part + 1) * BITMAP // 8] = found
    return spark.sparkContext.broadcast(bytes(bits))


def _cut(a: str, left: str, right: str) -> Column:
    """``floor(1000000 * a * a / (left * right))`` in 38-digit decimals, exact for counts up to 10 ** 15."""
    a, left, right = (f"cast({c} as decimal(16,0))" for c in (a, left, right))
    return F.expr(f"({a} * {a} * 1000000) div ({left} * {right})")


def count_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = LONGEST,
                  least: int = LEAST, block_words: int = BLOCK_WORDS) -> tuple[DataFrame, dict[int, DataFrame]]:
    """Number of words per language, and the frequent phrases of each length.

    The first table has ``lang`` and ``n``, all word occurrences. The others, by number of words,
    have ``lang``, ``phrase`` (lower case, joined by a space) and ``f``, its occurrences,
    at least ``least``. Phrases don't cross the marks and line ends in ``BREAKS``.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "phrases")
    blocks = docs.select(F.coalesce(lang_col, F.lit("und")), F.col(text_col)).mapInArrow(_word_blocks(block_words), SCHEMA)
    blocks.write.option("compression", "zstd").parquet(f"{folder}/occurrences-1")
    totals = spark.read.parquet(f"{folder}/occurrences-1").groupBy("lang").agg(
        F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda n, c: n + c)).alias("n"))
    found = {}
    with _blocks_a_batch(spark):
        for length in range(1, longest + 1):
            blocks = spark.read.parquet(f"{folder}/occurrences-{length}")
            (blocks.select("lang", F.explode(F.arrays_zip("phrases", "counts")).alias("p"))
             .groupBy("lang", F.col("p.phrases").alias("phrase")).agg(F.sum("p.counts").alias("f"))
             .where(F.col("f") >= least).write.parquet(f"{folder}/frequent-{length}"))
            found[length] = spark.read.parquet(f"{folder}/frequent-{length}")
            if length < longest:
                blocks.mapInArrow(_longer(_frequent_bits(spark, found[length])), SCHEMA) \
                    .write.option("compression", "zstd").parquet(f"{folder}/occurrences-{length + 1}")
    return totals, found


def find_collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = LONGEST,
                      least: int = LEAST, top: int = TOP, absorbed: int = ABSORBED, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Each language's ``top`` phrases of two to ``longest`` words by how tightly they hold together.

    A phrase that occurs ``a`` times is cut in two where ``a * a / (l * r)`` is least, ``l`` and ``r`` being the
    occurrences of its parts; that value in millionths is its ``score``. A phrase is left out if a longer
    one that holds it has at least ``absorbed`` per cent of its occurrences. Returns ``lang``, ``rank``, ``phrase``,
    ``a``, ``l``, ``r``, ``n`` (words of the language) and ``score``. Ties go to the phrase that occurs more
    often, then to the first in byte order. A NULL language is ``und``; NULL and empty texts have no words;
    repeated rows count again; an empty table gives no rows.
    """
    totals, found = count_phrases(docs, text_col, lang_col, longest, least, block_words)
    scored = []
    for length in range(2, longest + 1):
        phrases = found[length].withColumnRenamed("f", "a")
        words = F.split("phrase", " ")
        for k in range(1, length):
            for side, part, size in (("l", F.slice(words, 1, k), k), ("r", F.slice(words, k + 1, length - k), length - k)):
                counts = found[size].select("lang", F.col("phrase").alias("_part"), F.col("f").alias(f"{side}{k}"))
                phrases = phrases.withColumn("_part", F.array_join(part, " ")).join(counts, ["lang", "_part"]).drop("_part")
        cuts = [F.struct(_cut("a", f"l{k}", f"r{k}").alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"),
                         F.col(f"r{k}").alias("r")) for k in range(1, length)]
        best = F.least(*cuts) if len(cuts) > 1 else cuts[0]
        rows = phrases.select("lang", "phrase", "a", best.alias("cut"))
        for longer in range(length + 1, longest + 1):
            inner = F.transform(F.sequence(F.lit(1), F.lit(longer - length + 1)), lambda i: F.array_join(F.slice(words, i, length), " "))
            holders = (found[longer].select("lang", "f", F.explode(inner).alias("phrase"))
                       .groupBy("lang", "phrase").agg(F.max("f").alias("most")))
            rows = rows.join(holders, ["lang", "phrase"], "left").where(
                F.col("most").isNull() | (100 * F.col("most") < absorbed * F.col("a"))).drop("most")
        scored.append(rows)
    rows = scored[0]
    for more in scored[1:]:
        rows = rows.union(more)
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 tightest phrases of each language of the documents."""
    return find_collocations(read_table(spark, data_dir, "documents"))

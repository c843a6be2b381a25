"""Toxicity by compression distance: one zstandard dictionary per class.

Each word of a text, followed by a fixed carrier, is a window. It is
compressed with a dictionary trained on toxic text and with one trained on
ordinary text; a window that the toxic dictionary shortens by more than a
calibrated number of bytes is a hit. What counts is the stretch of a text with
the most hits. The score is the share of toxic texts among all labelled texts
with as many, estimated from a sample of each class that counts for all rows of
its class.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.batches import texts_of
from eventide.session import run_folder
from eventide.tables import read_table

#: Text that ends every window and is in both dictionaries: it pays the fixed
#: costs of a frame, so that a few saved bytes show.
CARRIER = b"0123456789abcdefghijklmnopqrstuvwxyz"
FRAGMENT = 5
SAMPLE_PER_CLASS = 2_000
MAX_HITS = 4
#: Hits count together within so many words in a row.
WINDOW_WORDS = 500
#: Bytes saved that may make a hit; training chooses one.
SAVINGS = (1, 2, 3, 4)
THRESHOLD = 0.3
#: A-Z to a-z; every other ASCII byte but letters to a blank.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def _fragments(text: bytes) -> set[bytes]:
    """Beginnings of the text's words, with the blank before them."""
    return {(b" " + w + b" ")[:FRAGMENT] for w in text.translate(FOLD).split()}


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(
        window_log=12, hash_log=9, chain_log=9, search_log=5, min_match=5, target_length=0,
        strategy=zstandard.STRATEGY_GREEDY, write_content_size=0, write_checksum=0, write_dict_id=0)
    words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    words.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=words, compression_params=params)


class _Savings(dict):
    """Word -> bytes that the toxic dictionary saves over the ordinary one."""

    LIMIT = 400_000

    def __init__(self, toxic: bytes, ordinary: bytes):
        self.toxic, self.ordinary = _compressor(toxic), _compressor(ordinary)

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        window = b" " + word + b" " + CARRIER
        value = self[word] = len(self.ordinary.compress(window)) - len(self.toxic.compress(window))
        return value


@dataclass(frozen=True)
class ToxicityModel:
    """Two dictionaries, the saving that makes a hit, and a score per number of hits."""

    toxic: bytes
    ordinary: bytes
    saving: int
    scores: tuple[float, ...]


def _train_dictionaries(seen: tuple[Counter, Counter], texts: list[int]) -> tuple[bytes, bytes]:
    """Per class, the word beginnings that are much more common in it than in the other.

    ``seen`` has the number of toxic and of ordinary texts with each beginning,
    ``texts`` the number of all texts of each class.
    """
    sizes = [max(1, n) for n in texts]

    def typical(own: int, other: int) -> list[bytes]:
        least = max(3, 0.02 * sizes[own])
        return sorted((f for f, n in seen[own].items()
                       if n >= least and n / sizes[own] > 8 * (seen[other][f] + 1) / sizes[other]),
                      key=lambda f: (seen[own][f], f))[-200:]

    bad = b"".join(typical(0, 1))
    common = [f for f, _ in sorted(seen[1].items(), key=lambda x: (-x[1], x[0]))[:400] if f not in bad]
    good = b"".join([*common, *typical(1, 0)])[-max(len(bad), 64):]
    return bad + CARRIER, good + CARRIER


def _densest(saved: list[int], least: int) -> int:
    """Most hits among any ``WINDOW_WORDS`` words in a row, ``MAX_HITS`` at most."""
    at = [i for i, s in enumerate(saved) if s >= least]
    return next((n for n in range(min(MAX_HITS, len(at)), 1, -1)
                 if any(b - a < WINDOW_WORDS for a, b in zip(at, at[n - 1:]))), min(1, len(at)))


def _count_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = Counter()
    for batch in batches:
        for toxic, text in zip(batch.column(0).to_pylist(), texts_of(batch.column(1))):
            seen.update((toxic, f) for f in _fragments(text))
    yield pa.RecordBatch.from_arrays([pa.array([y for y, _ in seen], pa.int32()), pa.array([f for _, f in seen], pa.binary()),
                                      pa.array(seen.values(), pa.int64())], names=["y", "fragment", "n"])


def _sample(docs: DataFrame, labels: DataFrame | None, id_col: str, text_col: str, label_col: str,
            per_class: int) -> tuple[DataFrame, dict[int, int], dict[tuple[int, str], int]]:
    """Whole texts drawn from each class, the rows of each class, and the texts drawn by class and use.

    Only ids and hashes move until the texts are drawn. Texts serve by turns
    to ``fit`` the dictionaries and to ``check`` them.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "toxicity")
    text = F.col(text_col)
    present = docs.where(text.isNotNull())
    if labels is None:
        marks = present.select(F.col(label_col), F.xxhash64(text).alias("h"))
    else:
        marks = present.select(id_col, F.xxhash64(text).alias("h")).join(labels.select(id_col, label_col), id_col)
    marks.where(F.col(label_col).isNotNull()).select(F.col(label_col).cast("int").alias("y"), "h").write.parquet(f"{folder}/labelled")
    marks = spark.read.parquet(f"{folder}/labelled")
    rows_of = {r.y: r["count"] for r in marks.groupBy("y").count().collect()}
    drawn, sizes = [], {}
    for y in (1, 0):
        hashes = [r.h for r in marks.where(F.col("y") == y).select("h").distinct().orderBy("h").limit(per_class).collect()]
        for use, own in (("fit", hashes[::2]), ("check", hashes[1::2] or hashes)):
            drawn += [(h, y, use) for h in own]
            sizes[y, use] = len(own)
    chosen = F.broadcast(spark.createDataFrame(drawn, "h long, y int, use string"))
    (present.select(F.xxhash64(text).alias("h"), text.alias("t")).join(chosen.select("h").distinct(), "h")
     .groupBy("h").agg(F.first("t").alias("t")).write.parquet(f"{folder}/texts"))  # copies count once
    return spark.read.parquet(f"{folder}/texts").join(chosen, "h"), rows_of, sizes


def train_toxicity(docs: DataFrame, text_col: str = "text", label_col: str = "toxic",
                   sample_per_class: int = SAMPLE_PER_CLASS, labels: DataFrame | None = None,
                   id_col: str = "doc_id") -> ToxicityModel:
    """Fit the model on at most ``sample_per_class`` distinct texts of each class.

    The label is a column of ``docs``, or of ``labels``, which has it by
    ``id_col``. Texts are drawn by hash, so reruns draw the same ones, and
    serve whole. Rows with a NULL text or label take no part. Scores allow for
    how many rows each class has in the whole table. Without toxic texts every
    score is 0.
    """
    sample, rows_of, sizes = _sample(docs, labels, id_col, text_col, label_col, sample_per_class)
    if not rows_of.get(1):
        return ToxicityModel(CARRIER, CARRIER, 99, (0.0,) * (MAX_HITS + 1))
    seen = {1: Counter(), 0: Counter()}
    for r in (sample.where("use = 'fit'").select("y", "t").mapInArrow(_count_fragments, "y int, fragment binary, n long")
              .groupBy("y", "fragment").agg(F.sum("n").alias("n")).collect()):  # a row per word beginning
        seen[r.y][bytes(r.fragment)] = r.n
    bad, good = _train_dictionaries((seen[1], seen[0]), [sizes[1, "fit"], sizes[0, "fit"]])

    def count_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        savings = _Savings(bad, good)
        for batch in batches:
            saved = [list(map(savings.__getitem__, t.translate(FOLD).split())) for t in texts_of(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([_densest(s, least) for s in saved], pa.int32()) for least in SAVINGS)],
                names=["y", *(f"hits{least}" for least in SAVINGS)])

    found = sample.where("use = 'check'").select("y", "t").mapInArrow(
        count_hits, ", ".join(["y int", *(f"hits{least} int" for least in SAVINGS)])).collect()  # a row per drawn text
    prior = rows_of[1] / (rows_of[1] + rows_of.get(0, 0))
    # Texts of the whole table's mix that one checked text of each class stands for.
    weights = [share * len(found) / max(1, sizes[y, "check"]) for y, share in ((1, prior), (0, 1 - prior))]
    best = None
    for least in SAVINGS:
        counts = [Counter(r[f"hits{least}"] for r in found if r.y == y) for y in (1, 0)]
        scores, last = [], 0.0
        for k in range(MAX_HITS + 1):
            bad_texts, good_texts = (w * c[k] for w, c in zip(weights, counts))
            last = max(last, (bad_texts + 0.1 * prior) / (bad_texts + good_texts + 0.1))
            scores.append(last)
        wrong = weights[0] * sum(n for k, n in counts[0].items() if scores[k] < THRESHOLD) + \
            weights[1] * sum(n for k, n in counts[1].items() if scores[k] >= THRESHOLD)
        if best is None or wrong <= best[0]:
            best = (wrong, ToxicityModel(bad, good, least, tuple(scores)))
    return best[1]


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``score`` (0 to 1) and ``hits``.

    Every word of the whole text is looked at. ``hits`` counts them all; the
    score is that of the text's worst ``WINDOW_WORDS`` words in a row, so that
    chance hits don't add up over a long text. NULL and empty texts have no
    hits. Repeated rows each give a row.
    """
    schema = docs.select(id_col).schema.simpleString()[7:-1].replace(":", " ", 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        savings, least = _Savings(model.toxic, model.ordinary), model.saving
        for batch in batches:
            hits, scores = [], []
            for text in texts_of(batch.column(1)):
                saved = list(map(savings.__getitem__, text.translate(FOLD).split()))
                some = bool(saved) and max(saved) >= least
                hits.append(sum(s >= least for s in saved) if some else 0)
                scores.append(model.scores[_densest(saved, least) if some else 0])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64()), pa.array(hits, pa.int64())],
                                             names=[id_col, "score", "hits"])

    return docs.select(id_col, text_col).mapInArrow(score, f"{schema}, score double, hits long")


def is_held_out(doc_id: str = "doc_id"):
    """Rows kept out of training: a fixed quarter by checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def model_of(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """The model trained on the labelled documents that are not held out."""
    labels = read_table(spark, data_dir, "labels").where(~is_held_out()).select("doc_id", "toxic")
    return train_toxicity(read_table(spark, data_dir, "documents"), labels=labels)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, and whether its label was held out of training."""
    scored = score_toxicity(read_table(spark, data_dir, "documents"), model_of(spark, data_dir))
    return scored.select("doc_id", is_held_out().alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "hits")

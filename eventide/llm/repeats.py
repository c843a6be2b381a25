"""Remove passages that occur earlier in the corpus, word by word.

Every window of ``size`` words is hashed, and the hashes are sorted in runs.
A run settles its own repeats and sends one window per hash to the part that
owns the hash, so a passage that most documents share stays small there.
Places of windows with an earlier occurrence go to the bucket of their
document, where the words they cover are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.batches import WordHashes, sorted_groups, texts_of, window_hashes
from eventide.tables import read_table

WINDOW = 20
WINDOWS_PER_RUN = 1_000_000
CHARS_PER_PART = 8_000_000
CHARS_PER_BUCKET = 8_000_000


def packed(values: np.ndarray) -> bytes:
    """Unsigned integers in as few bytes each as the largest one needs."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    return bytes([width]) + np.ascontiguousarray(values, "<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def unpacked(data: bytes) -> np.ndarray:
    width = data[0]
    out = np.zeros(((len(data) - 1) // width, 8), np.uint8)
    out[:, :width] = np.frombuffer(data, np.uint8, offset=1).reshape(-1, width)
    return out.view("<u8").ravel()


#: Places of windows: the smallest document id, each id's distance from it, and the starts.
PLACES = [("bucket", pa.int64()), ("least", pa.int64()), ("docs", pa.binary()), ("starts", pa.binary())]
RUNS = pa.schema([("part", pa.int32()), ("first", pa.binary()), ("steps", pa.binary()), *PLACES])
FOUND = pa.schema(PLACES)


def _pack_places(docs: np.ndarray, starts: np.ndarray) -> dict:
    least = docs.min()
    return {"least": int(least), "docs": packed((docs - least).view(np.uint64)), "starts": packed(starts)}


def _places_of(row: dict) -> tuple[np.ndarray, np.ndarray]:
    return unpacked(row["docs"]).view(np.int64) + row["least"], unpacked(row["starts"])


def _repeats(hashes: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of windows in order of hash and place: which are the first, and which start later than it."""
    new = np.concatenate([[True], hashes[1:] != hashes[:-1]])
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    return new, (docs != docs[first]) | (starts != starts[first])  # a row given twice is one document


def _by_bucket(docs: np.ndarray, starts: np.ndarray, buckets: int) -> list[dict]:
    """Places, packed per bucket of documents; ``pmod`` gives the same bucket in Spark."""
    bucket = np.mod(docs, buckets)
    order = np.argsort(bucket, kind="stable")
    docs, starts, bucket = docs[order], starts[order], bucket[order]
    cuts = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1)).tolist()
    return [{"bucket": int(bucket[a]), **_pack_places(docs[a:b], starts[a:b])} for a, b in zip(cuts, cuts[1:])]


def _send_windows(size: int, parts: int, buckets: int):
    """Documents to runs: per part, sorted window hashes with their places; and repeats within a run."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = WordHashes()
        held: list[tuple[int, np.ndarray]] = []
        count = 0

        def sent() -> pa.RecordBatch:
            held.sort(key=lambda x: x[0])
            hashes = np.concatenate([h for _, h in held])
            docs = np.repeat(np.array([d for d, _ in held], np.int64), [len(h) for _, h in held])
            starts = np.concatenate([np.arange(len(h), dtype=np.uint64) for _, h in held])
            order = np.argsort(hashes, kind="stable")  # within a hash, places stay in order
            hashes, docs, starts = hashes[order], docs[order], starts[order]
            new, later = _repeats(hashes, docs, starts)
            rows = [{"part": r["bucket"] % parts, **r} for r in _by_bucket(docs[later], starts[later], buckets)]
            hashes, docs, starts = hashes[new], docs[new], starts[new]
            owner = ((hashes >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
            cuts = np.searchsorted(owner, np.arange(parts + 1, dtype=np.uint64)).tolist()
            steps = np.diff(hashes, prepend=hashes[:1])
            rows += [{"part": part, "first": hashes[a].tobytes(), "steps": packed(steps[a + 1:b]),
                      **_pack_places(docs[a:b], starts[a:b])}
                     for part, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
            return pa.RecordBatch.from_pylist(rows, schema=RUNS)

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), texts_of(batch.column(1))):
                words = text.split()
                if len(words) >= size:
                    held.append((doc, window_hashes(cache.of(words, len(words)), size)))
                    count += len(words)
                if count >= WINDOWS_PER_RUN:
                    yield sent()
                    held, count = [], 0
        if held:
            yield sent()

    return run


def _later_windows(buckets: int):
    """Runs of one part to the places of windows that also start earlier."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, "part"):
            rows = group.to_pylist()
            found = [{k: r[k] for k in FOUND.names} for r in rows if r["bucket"] is not None]
            runs = [r for r in rows if r["bucket"] is None]
            if runs:
                h = np.concatenate([np.cumsum(np.concatenate([np.frombuffer(r["first"], "<u8"), unpacked(r["steps"])]),
                                              dtype=np.uint64) for r in runs])
                d, s = map(np.concatenate, zip(*map(_places_of, runs)))
                order = np.lexsort((s, d, h))
                h, d, s = h[order], d[order], s[order]
                _, later = _repeats(h, d, s)
                found += _by_bucket(d[later], s[later], buckets)
            yield pa.RecordBatch.from_pylist(found, schema=FOUND)

    return find


def _cut(size: int):
    """The documents of a bucket without the words that its found windows cover."""
    def cut(docs: pa.Table, found: pa.Table) -> pa.Table:
        nothing = np.empty(0, np.int64), np.empty(0, np.uint64)
        d, s = map(np.concatenate, zip(nothing, *map(_places_of, found.to_pylist())))
        order = np.argsort(d, kind="stable")
        d, s = d[order], s[order].astype(np.int64)
        rows = []
        for doc, text in zip(docs["id"].to_pylist(), texts_of(docs["text"].combine_chunks())):
            words = text.split()
            starts = s[np.searchsorted(d, doc):np.searchsorted(d, doc, "right")]
            starts = starts[starts + size <= len(words)]  # others belong to a longer text with the same id
            kept = words
            if len(starts):
                edge = np.zeros(len(words) + 1, np.int64)
                np.add.at(edge, starts, 1)
                np.add.at(edge, starts + size, -1)
                kept = [words[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0)]
            rows.append((doc, len(words), len(words) - len(kept), b" ".join(kept)))
        ids, n, removed, texts = zip(*rows) if rows else ((), (), (), ())
        return pa.table({"id": pa.array(ids, pa.int64()), "n_words": pa.array(n, pa.int64()),
                         "n_removed": pa.array(removed, pa.int64()),
                         "kept": pa.array(texts, pa.binary())})

    return cut


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   size: int = WINDOW) -> DataFrame:
    """Each document without the words of any ``size``-word window that also starts earlier.

    Earlier means in a document with a smaller id, or before it in the same
    one; windows are judged on the input. Returns ``id_col``, ``n_words``,
    ``n_removed`` and ``kept`` (the other words, joined by one blank, UTF-8).
    NULL and short texts keep all their words. Ids are integers; rows that
    share an id are taken as copies of one document, and a NULL id comes last.
    If such rows differ in text, each loses the places found in any of them.
    """
    last = F.lit(2**63 - 1)
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), last).alias("id"), F.col(text_col).alias("text"))
    chars = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    parts, buckets = 1 + chars // CHARS_PER_PART, 1 + chars // CHARS_PER_BUCKET
    places = "bucket long, least long, docs binary, starts binary"
    found = (rows.mapInArrow(_send_windows(size, parts, buckets), f"part int, first binary, steps binary, {places}")
             .repartition(parts, "part").sortWithinPartitions("part").mapInArrow(_later_windows(buckets), places))
    kept = (rows.groupBy(F.pmod("id", F.lit(buckets)).alias("bucket"))
            .cogroup(found.groupBy("bucket"))
            .applyInArrow(_cut(size), "id long, n_words long, n_removed long, kept binary"))
    return kept.select(F.when(F.col("id") < last, F.col("id")).alias(id_col), "n_words", "n_removed", "kept")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document once earlier passages are taken out."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))

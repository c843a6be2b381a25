"""Pack tokenised documents into fixed windows, guided by the length histogram.

Documents are packed block by block, in the tasks that tokenise them. A
block's documents first give up whole windows. For what is left, shallow
combinations of lengths that fill a window are enumerated, non-negative
least squares finds how often to use each so that the histogram is used up,
and the rounded plan is carried out. Remaining documents fill the gaps
greedily; since documents may be cut, only a block's last tokens can leave
padding, and those go into sequences whose length is a power of two.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from eventide.tables import read_table

WINDOW = 2048
END_OF_TEXT = 1
BUCKETS = 16
MAX_PARTS = 4
BLOCK_TOKENS = 4_000_000
#: A blank with white space, or the end, around it: there the split of a text
#: into words depends on more than one word.
UNEVEN_BLANKS = re.compile(r"\s (?:\s|\Z)")
#: How a byte-level BPE of this kind splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class TokenCache(dict):
    """Word with the blank before it -> its token ids as little-endian 32-bit integers.

    A byte-level BPE never merges across a single blank between two words, so
    a text's ids are those of its words in a row. Texts with other runs of
    white space around a blank are encoded whole.
    """

    LIMIT = 400_000

    def __init__(self, ranks_path: str):
        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.LIMIT:
            self.clear()
        ids = self[word] = self.encode(" " + word)
        return ids

    def ids(self, text: str) -> bytes:
        if UNEVEN_BLANKS.search(text):
            return self.encode(text)
        first, *rest = text.split(" ")
        return self.encode(first) + b"".join(map(self.__getitem__, rest))


def fill_patterns(buckets: int = BUCKETS, parts: int = MAX_PARTS) -> np.ndarray:
    """Combinations of at most ``parts`` buckets that fill a window, one per column."""
    found: list[list[int]] = []

    def extend(chosen: list[int], left: int) -> None:
        if left == 0:
            found.append(chosen)
        elif len(chosen) < parts:
            for size in range(min(left, chosen[-1] if chosen else left), 0, -1):
                extend([*chosen, size], left - size)

    extend([], buckets)
    return np.array([np.bincount(f, minlength=buckets + 1)[1:] for f in found], float).T


def non_negative_least_squares(a: np.ndarray, b: np.ndarray, sweeps: int = 200) -> np.ndarray:
    """x >= 0 that minimises |a x - b|, by coordinate descent."""
    gram, target = a.T @ a, a.T @ b
    x = np.zeros(a.shape[1])
    gradient = -target
    for _ in range(sweeps):
        moved = 0.0
        for j in range(len(x)):
            step = max(-x[j], -gradient[j] / gram[j, j])
            if step:
                x[j] += step
                gradient += step * gram[:, j]
                moved = max(moved, abs(step))
        if moved < 0.01:
            break
    return x


@lru_cache(maxsize=4)
def _patterns(buckets: int, parts: int) -> np.ndarray:
    return fill_patterns(buckets, parts)


def pack_lengths(lengths: list[int], window: int = WINDOW) -> list[list[tuple[int, int, int]]]:
    """Sequences of pieces (document number, start, length) that hold every token once.

    Every sequence is ``window`` long, but for the last ones, whose lengths
    are powers of two.
    """
    sequences, rest = [], [[] for _ in range(BUCKETS + 1)]
    for doc, n in enumerate(lengths):
        whole = n // window
        sequences += [[(doc, i * window, window)] for i in range(whole)]
        if n % window:
            rest[-(-(n % window) * BUCKETS // window)].append((doc, whole * window, n % window))
    histogram = np.array([len(r) for r in rest[1:]], float)
    patterns = _patterns(BUCKETS, MAX_PARTS)
    planned = []
    for repeats, pattern in zip(np.floor(non_negative_least_squares(patterns, histogram) + 0.5), patterns.T):
        sizes = [s + 1 for s in range(BUCKETS) for _ in range(int(pattern[s]))]
        for _ in range(int(repeats)):
            if any(len(rest[s]) < sizes.count(s) for s in set(sizes)):
                break
            planned.append([rest[s].pop() for s in sizes])
    # Longest first: what is left over opens sequences, the shortest pieces fill gaps.
    left = deque(piece for r in reversed(rest) for piece in r)
    held: tuple[int, int, int] | None = None
    open_sequences = deque(planned)
    while open_sequences or held or left:
        sequence = open_sequences.popleft() if open_sequences else []
        room = window - sum(p[2] for p in sequence)
        while room:
            if held is None:
                if left:
                    held = left.pop()
                elif open_sequences:  # no loose piece left: take a planned sequence apart
                    left.extend(open_sequences.pop())
                    continue
                else:
                    break
            doc, start, n = held
            taken = min(n, room)
            sequence.append((doc, start, taken))
            room -= taken
            held = (doc, start + taken, n - taken) if n > taken else None
        if room == 0:
            sequences.append(sequence)
        else:
            sequences += _powers_of_two(sequence)
    return sequences


def _powers_of_two(pieces: list[tuple[int, int, int]]) -> list[list[tuple[int, int, int]]]:
    """The pieces, cut into sequences whose lengths are the binary digits of their sum."""
    total, out, waiting = sum(p[2] for p in pieces), [], deque(pieces)
    for bit in reversed(range(total.bit_length())):
        room, sequence = total & (1 << bit), []
        while room:
            doc, start, n = waiting.popleft()
            taken = min(n, room)
            sequence.append((doc, start, taken))
            room -= taken
            if n > taken:
                waiting.appendleft((doc, start + taken, n - taken))
        if sequence:
            out.append(sequence)
    return out


def pack_documents(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text",
                   window: int = WINDOW, with_ids: bool = False) -> DataFrame:
    """One row per piece of a document in a packed sequence.

    Returns ``id_col``, ``start`` and ``length`` (in the document's ids, the
    end-of-text id included), ``ids_crc32``, ``doc_tokens``, ``sequence_id``
    and ``offset`` (place in the sequence); with ``with_ids`` also ``ids``.
    A NULL or empty text is the end-of-text id alone. Repeated rows are
    packed once each.
    """
    schema = docs.select(id_col).schema.simpleString()[7:-1].replace(":", " ", 1)
    extra = ", ids array<int>" if with_ids else ""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = TokenCache(ranks_path)
        end = np.array([END_OF_TEXT], "<u4").tobytes()
        number = TaskContext.get().partitionId() << 40
        doc_ids: list[pa.Array] = []
        ids: list[bytes] = []
        size = 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal number, size
            lengths = [len(i) // 4 for i in ids]
            sequences = pack_lengths(lengths, window)
            rows = []
            for sequence in sequences:
                offset = 0
                for doc, start, n in sequence:
                    rows.append((doc, start, n, number, offset))
                    offset += n
                number += 1
            keys = pa.concat_arrays(doc_ids)
            for k in range(0, len(rows), 50_000):
                doc, start, n, sequence, offset = map(list, zip(*rows[k:k + 50_000]))
                pieces = [ids[d][4 * s:4 * (s + m)] for d, s, m in zip(doc, start, n)]
                columns = [keys.take(pa.array(doc)), pa.array(start, pa.int64()), pa.array(n, pa.int64()),
                           pa.array([zlib.crc32(p) for p in pieces], pa.int64()),
                           pa.array([lengths[d] for d in doc], pa.int64()),
                           pa.array(sequence, pa.int64()), pa.array(offset, pa.int64())]
                if with_ids:
                    columns.append(pa.array([np.frombuffer(p, "<i4") for p in pieces], pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, names=names)
            doc_ids.clear()
            ids.clear()
            size = 0

        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                doc_ids.append(part.column(0))
                for text in part.column(1).to_pylist():
                    ids.append((cache.ids(text) if text else b"") + end)
                    size += len(ids[-1]) // 4
                if size >= BLOCK_TOKENS:
                    yield from packed()
        if ids:
            yield from packed()

    names = [id_col, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", *["ids"] * with_ids]
    return docs.select(id_col, text_col).mapInArrow(
        pack, f"{schema}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
              f"offset long{extra}")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document packed into sequences of at most 2048 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_documents(read_table(spark, data_dir, "documents"), path)

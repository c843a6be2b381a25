"""Arrow batches as byte strings, and 64-bit hashes of words and word windows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def texts_of(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a string column; NULL gives an empty text."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return [t or b"" for t in column.cast(kind).to_pylist()]


class WordHashes(dict):
    """Word -> 64-bit hash, computed once per word while the cache has room."""

    LIMIT = 400_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: Iterable[bytes], n: int) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, n)


def mixed(h: np.ndarray, seed: int = 0) -> np.ndarray:
    """A second hash of each 64-bit value (the splitmix64 finaliser)."""
    with np.errstate(over="ignore"):
        h = h + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) & 0xFFFFFFFFFFFFFFFF)
        h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return h ^ (h >> np.uint64(31))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive word hashes; empty if too few."""
    if len(words) < size:
        return np.empty(0, np.uint64)
    with np.errstate(over="ignore"):
        out, width = words, 1
        done, result = 0, None
        power = MULTIPLIER  # MULTIPLIER ** width
        while True:
            if size & width:
                if result is None:
                    result = out
                else:  # append a run of `width` words behind the `done` words so far
                    result = result[: len(words) - done - width + 1] * power + out[done:]
                done += width
            if done == size:
                return mixed(result)
            out = out[:-width] * power + out[width:]
            power, width = power * power, 2 * width


def sorted_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Runs of rows with one value of ``key``, from batches sorted by it."""
    held: list[pa.RecordBatch] = []
    held_key = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for a, b in zip(cuts, cuts[1:]):
            if held and keys[a] != held_key:
                yield pa.Table.from_batches(held)
                held = []
            held_key = keys[a]
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)

"""Licence scan: a positional index of each licence text's rarest words.

Templates are whole licence texts, their standard headers and short notices. A
file is looked up by the licence words that are rarest in the corpus. Where a
template's key phrase stands word for word, the template's rare words must
stand around it, about as far away as in the template.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.batches import texts_of
from eventide.tables import read_table

#: Phrase that must stand word for word -> label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: (label, template, key phrase) of wordings that name a licence more closely.
TEMPLATES = [
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    ("mit", "released under the mit license", "mit license"),
    ("gpl-3.0", "licensed under the gnu general public license version 3",
     "general public license version 3"),
    ("gpl-2.0", "licensed under the gnu general public license version 2",
     "general public license version 2"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("bsd", "redistributed under the terms of the bsd license", "bsd license"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
]

#: (label, file in ``licence_texts``, key phrase) of whole licence texts and standard headers.
WHOLE_TEXTS = [
    ("apache-2.0", "apache-2.0", "perpetual worldwide non exclusive no charge royalty free irrevocable"),
    ("apache-2.0", "apache-2.0-header", "you may not use this file except in compliance with the license"),
    ("artistic", "artistic", "state the conditions under which a package may be copied"),
    ("bsd", "bsd-2-clause", "redistributions in binary form must reproduce the above copyright notice"),
    ("bsd", "bsd-3-clause", "redistributions in binary form must reproduce the above copyright notice"),
    ("cc0-1.0", "cc0-1.0", "affirmer hereby overtly fully permanently irrevocably and unconditionally waives"),
    ("gpl-2.0", "gpl-2", "license is intended to guarantee your freedom to share and change free software"),
    ("gpl-2.0", "gpl-2-header", "gnu general public license as published by the free software foundation either version 2"),
    ("gpl-3.0", "gpl-3", "the gnu general public license is a free copyleft license for"),
    ("gpl-3.0", "gpl-3-header", "gnu general public license as published by the free software foundation either version 3"),
    ("isc", "isc", "distribute this software for any purpose with or without fee is hereby granted"),
    ("lgpl-2.1", "lgpl-2.1", "lesser general public license applies to some specially designated software packages"),
    ("lgpl-2.1", "lgpl-2.1-header",
     "lesser general public license as published by the free software foundation either version 2 1"),
    ("lgpl-3.0", "lgpl-3", "incorporates the terms and conditions of version 3 of the gnu general public license"),
    ("lgpl-3.0", "lgpl-3-header", "lesser general public license as published by the free software foundation either version 3"),
    ("mit", "mit", "to deal in the software without restriction"),
    ("mpl-2.0", "mpl-2.0", "covered software is provided under this license on an as is basis"),
    ("mpl-2.0", "mpl-2.0-header", "if a copy of the mpl was not distributed with this file"),
]

#: A-Z to a-z; ASCII other than letters and digits to a blank; the rest as it is.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
RARE_WORDS = 3
#: A whole text gives its rarest word in each of so many equal parts.
PARTS = 10


@dataclass(frozen=True)
class Template:
    """Words of a wording, and the phrase in it that must stand word for word."""

    label: str
    words: list[bytes]
    key: list[bytes]
    base: bool = False
    #: Words by which places may differ, as names and line numbers do in whole texts.
    slack: int = 0

    @property
    def key_at(self) -> int:
        return next(k for k in range(len(self.words)) if self.words[k:k + len(self.key)] == self.key)


def templates() -> list[Template]:
    """All wordings that are looked for."""
    split = lambda text: text.encode().translate(FOLD).split()
    folder = files("eventide.llm") / "licence_texts"
    whole = [(label, split((folder / f"{name}.txt").read_text("utf-8")), split(key)) for label, name, key in WHOLE_TEXTS]
    return ([Template(label, split(p), split(p), base=True) for p, label in PHRASES.items()]
            + [Template(label, split(t), split(k)) for label, t, k in TEMPLATES]
            + [Template(label, words, key, slack=max(5, len(words) // 10)) for label, words, key in whole])


def word_rarity(docs: DataFrame, text_col: str = "text") -> dict[bytes, float]:
    """Inverse document frequency, over all documents, of each licence word."""
    words = frozenset(w for t in templates() for w in t.words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()
        for batch in batches:
            for text in texts_of(batch.column(0)):
                found.update(words.intersection(text.translate(FOLD).split()))
                found[b""] += 1
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())],
                                         names=["word", "n"])

    counts = {bytes(r.word): r.n for r in docs.select(text_col).mapInArrow(count, "word binary, n long")
              .groupBy("word").agg(F.sum("n").alias("n")).collect()}  # one row per licence word
    total = counts.get(b"", 0)
    return {w: math.log((total + 1) / (counts.get(w, 0) + 1)) + 0.01 for w in words}


class LicenceIndex:
    """Rare words of each template with their offsets and weights, and the rarest word of its key phrase."""

    def __init__(self, rarity: dict[bytes, float]):
        self.templates = templates()
        self.rare: list[list[tuple[bytes, int, float]]] = []
        self.keys: dict[bytes, list[tuple[int, int, int]]] = defaultdict(list)
        for i, t in enumerate(self.templates):
            order = sorted(range(len(t.words)), key=lambda j: (-rarity[t.words[j]], j))
            best = order[:RARE_WORDS]
            if t.slack:
                best = list({j * PARTS // len(t.words): j for j in reversed(order)}.values())
            total = sum(rarity[t.words[j]] for j in best)
            self.rare.append([(t.words[j], j, rarity[t.words[j]] / total) for j in best])
            anchor = max(t.key, key=lambda w: (rarity[w], w))
            self.keys[anchor].append((i, t.key.index(anchor), t.key_at))
        self.wanted = frozenset(self.keys) | {w for rare in self.rare for w, _, _ in rare}

    def scan(self, text: bytes) -> tuple[int, list[int], set[str], set[str], float]:
        """Word count, starts of whole phrases, their labels, all labels, best score."""
        folded = text.translate(FOLD)
        words = folded.split()
        if not any(a in folded for a in self.keys):
            return len(words), [], set(), set(), 0.0
        at: dict[bytes, list[int]] = defaultdict(list)
        for i, word in enumerate(words):
            if word in self.wanted:
                at[word].append(i)

        def near(word: bytes, place: int, slack: int) -> bool:
            found = at.get(word, [])
            k = bisect_left(found, place - slack)
            return k < len(found) and found[k] <= place + slack

        places, base, labels, score = [], set(), set(), 0.0
        for anchor, users in self.keys.items():
            for place in at.get(anchor, ()):
                for i, in_key, key_at in users:
                    t, start = self.templates[i], place - in_key
                    if start < 0 or words[start:start + len(t.key)] != t.key:
                        continue
                    weight = sum(w for word, j, w in self.rare[i] if near(word, start - key_at + j, t.slack))
                    if t.base:
                        places.append(start)
                        base.add(t.label)
                        score = 1.0
                    elif weight > 0.5:
                        labels.add(t.label)
                        score = max(score, min(1.0, weight))
        return len(words), places, base, labels | base, score


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the licences its whole text names, and where.

    Returns ``id_col``, ``n_words``, ``n_base`` (places of whole phrases),
    ``first_word`` and ``last_word`` (their smallest and largest start, NULL
    if none), ``base_labels``, ``labels`` (sorted, comma-joined) and
    ``score`` (0 to 1). A NULL text counts as empty: no words, no labels.
    Repeated rows each give a row; an empty table gives an empty result.
    """
    index = LicenceIndex(word_rarity(docs, text_col))
    schema = docs.select(id_col).schema.simpleString()[7:-1].replace(":", " ", 1)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [index.scan(t) for t in texts_of(batch.column(1))]
            yield pa.RecordBatch.from_arrays([
                batch.column(0),
                pa.array([f[0] for f in found], pa.int64()),
                pa.array([len(f[1]) for f in found], pa.int64()),
                pa.array([min(f[1], default=None) for f in found], pa.int64()),
                pa.array([max(f[1], default=None) for f in found], pa.int64()),
                pa.array([",".join(sorted(f[2])) for f in found], pa.string()),
                pa.array([",".join(sorted(f[3])) for f in found], pa.string()),
                pa.array([f[4] for f in found], pa.float64()),
            ], names=[id_col, "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    return docs.select(id_col, text_col).mapInArrow(
        scan, f"{schema}, n_words long, n_base long, first_word long, last_word long, "
              "base_labels string, labels string, score double")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in every document."""
    return scan_licences(read_table(spark, data_dir, "documents"))

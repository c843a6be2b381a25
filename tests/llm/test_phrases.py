"""Phrase collocations against plain counting, on texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from eventide.llm import phrases
from eventide.llm.phrases import find_collocations

DDL = "doc_id long, lang string, text string, phrase string, f int"
COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def made_up_texts() -> list[tuple[str | None, str | None]]:
    rng = random.Random(11)
    words = "new york city of the New old Straße é 中 x-1 \U0001f600 ox| a b".split()
    texts = [(rng.choice(["en", "en", "de", None]), "".join(
        rng.choice(words) + rng.choice([" "] * 12 + ["  ", "\t", ", ", ".", "\n", "\r\n", "\x0b"]) for _ in range(rng.randrange(120))))
        for _ in range(150)]
    texts += [("en", "tick tock tick tock tick"), ("en", None), ("fr", ""), (None, " \t\n"), ("en", "a b a\x1fb " * 30)]
    return texts + [("en", "many words in one text " * 30_000)] + [("de", "exact copy of a line")] * 12


def by_counting(texts, least=10, top=2000) -> list[tuple]:
    f, n = defaultdict(Counter), Counter()
    for lang, text in texts:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for k in (1, 2, 3):
                f[lang].update(zip(*(words[i:] for i in range(k))))
    out = []
    for lang, counts in f.items():
        longer, rows = defaultdict(int), []
        for p, c in counts.items():
            if len(p) == 3 and c >= least:
                for inner in (p[:2], p[1:]):
                    longer[inner] = max(longer[inner], c)
        for p, a in counts.items():
            if len(p) > 1 and a >= least and not (p in longer and 100 * longer[p] >= 50 * a):
                score, k = min((1_000_000 * a * a // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, n[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(rows)[:top])]
    return sorted(out)


@pytest.mark.parametrize("block_words", [phrases.BLOCK_WORDS, 300])
def test_collocations_match_counting(spark, block_words):
    texts = made_up_texts()
    docs = spark.createDataFrame([(1, *t, "clash", 7) for t in texts], DDL).repartition(3)
    found = find_collocations(docs, block_words=block_words).select(COLUMNS).collect()
    assert sorted(map(tuple, found)) == by_counting(texts)
    few = find_collocations(docs, top=5).select(COLUMNS).collect()
    assert sorted(map(tuple, few)) == by_counting(texts, top=5)


def test_scores_are_exact_beyond_64_bits(spark):
    rng = random.Random(2)
    rows = [(a, a + rng.randrange(1 + a // 10 ** 6), a * rng.randrange(1, 9)) for a in (rng.randrange(10, 10 ** 14) for _ in range(300))]
    rows.append((10 ** 15, 10 ** 15 + 1, 10 ** 15))
    got = spark.createDataFrame(rows, "a long, l long, r long").select("*", phrases._cut("a", "l", "r")).collect()
    assert all(score == 10 ** 6 * a * a // (left * right) for a, left, right, score in got)


def test_no_texts_give_no_phrases(spark):
    assert find_collocations(spark.createDataFrame([], DDL)).collect() == []

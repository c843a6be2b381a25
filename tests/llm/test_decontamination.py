"""Benchmark passages in documents against a scan of every window, on texts made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

from eventide.llm.decontamination import contaminated_documents, find_passages
from tests.conftest import write_tables

DOCS, ITEMS = "doc_id long, text string, item string, term string", "item_id long, text string, doc string"


def made_up_tables() -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(60)] + ["the", "É", "中文", "Straße", "x y"]
    some = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [some(rng.randrange(11, 40)) for _ in range(12)] + [some(10), some(4), ["the"] * 14, ["once"], some(9) + ["unseen"]]
    docs = [some(rng.randrange(150)) for _ in range(60)]
    for i in range(60):
        item = items[i % 16]
        cut = rng.randrange(len(item))
        docs.append(some(rng.randrange(5)) + (item[:cut] if i % 3 else item[cut:] if i % 2 else item) + some(rng.randrange(30)))
    docs += [items[0] * 50, ["the"] * 3000, items[1][:9] + ["or"] + items[1][9:]]
    text = lambda words: "".join(rng.choice([w, w.upper() if w.isascii() else w]) + rng.choice([" ", ", ", " - ", "\n"]) for w in words)
    rows = [(i, text(words), "clash", None) for i, words in enumerate(docs)]
    rows += [(900, None, "", ""), (901, "", "", ""), (902, " .\t", "", ""), rows[70], (None, rows[61][1], "", "")]
    tests = [(i, text(words), "clash") for i, words in enumerate(items)]
    return rows, tests + [(50, None, ""), (51, "...", ""), (None, rows[0][1], ""), tests[2], (3, tests[4][1], "")]


def by_scanning(docs, items, size=10) -> list[tuple]:
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows: dict[tuple, set] = {}
    for item, text, _ in items:
        words = split(text)
        for s in range(max(1, len(words) - size + 1)):
            if words and item is not None:
                windows.setdefault(tuple(words[s:s + size]), set()).add(str(item))
    out, sizes = [], {len(w) for w in windows}
    for doc, text, *_ in docs:
        words, hit, found = split(text), set(), set()
        for n in sizes:
            for s in range(len(words) - n + 1):
                if tuple(words[s:s + n]) in windows:
                    hit.update(range(s, s + n))
                    found |= windows[tuple(words[s:s + n])]
        out.append((doc, len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)))
    return sorted(out, key=repr)


def test_passages_match_a_scan(spark, tmp_path):
    docs, items = made_up_tables()
    folder = write_tables(spark, tmp_path, {"documents": (docs, DOCS), "benchmark": (items, ITEMS)})
    assert sorted(map(tuple, contaminated_documents(spark, folder).collect()), key=repr) == by_scanning(docs, items)


def test_near_matches_allow_words_in_between(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa"
    docs = [(1, item), (2, item.replace("epsilon", "and epsilon")), (3, "kappa " + item[:20]), (4, "none of these")]
    tables = spark.createDataFrame(docs, "doc_id int, text string"), spark.createDataFrame([("q", item)], "item_id string, text string")
    near = lambda slack: {r.doc_id: ([p.item_id for p in r.passages], r.near) for r in find_passages(*tables, slack=slack).collect()}
    assert near(0)[1] == near(12)[1] == (["q"], [])
    assert near(12)[2] == ([], ["q"]) and near(12)[4] == ([], [])


def test_empty_tables(spark):
    docs, items = made_up_tables()
    none = spark.createDataFrame([], ITEMS)
    assert find_passages(spark.createDataFrame([], DOCS), none).collect() == []
    assert {r.n_hit for r in find_passages(spark.createDataFrame(docs, DOCS), none).collect()} == {0}

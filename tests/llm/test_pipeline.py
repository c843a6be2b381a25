"""Each stage of the corpus pipeline on small made-up documents with clashing extra columns."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline as pipeline
from eventide.llm import archives, repeats
from tests.conftest import write_tables

DDL = "doc_id long, text string, lang string, source string, n_chars long, size long, taken long, score double, id string"


def made_up(spark, texts: dict[int, str | None]):
    rows = [(i, t, "en", "ab"[i % 2], len(t or ""), -1, -2, 0.5, "clash") for i, t in texts.items()]
    return spark.createDataFrame(rows, DDL)


def words(seed: int, n: int, start: str = "w") -> str:
    rng = random.Random(seed)
    return " ".join(f"{start}{rng.randrange(900)}" for _ in range(n))


def test_near_duplicates_leave_one_document(spark):
    base = words(1, 80)
    docs = made_up(spark, {3: base, 5: base + " more", 7: base.upper(), 8: words(2, 80), 9: None, 10: "", 11: ""})
    kept = pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {3, 8, 9, 10, 11}


def test_personal_data_is_masked(spark):
    docs = made_up(spark, {1: "Write to jo.doe1@mail.example now", 2: "nothing here", 3: None, 4: "call +1 (555) 010-0199!"})
    masked = pipeline.mask_identifiers(spark, docs, "")
    got = {r.doc_id: (r.text, r.n_chars) for r in masked.collect()}
    assert masked.columns == docs.columns and got[2][0] == "nothing here" and got[3][0] is None
    assert got[1] == ("Write to [email] now", 20) and got[4][0] == "call [phone]!"


def test_the_mix_takes_whole_documents_but_for_the_last(spark):
    texts = {i: words(i, 20 + i) for i in range(40)}
    docs = made_up(spark, texts | {50: None, 51: " "})
    mix = pipeline.mix_to_weights(spark, docs, "")
    rows = mix.collect()
    assert mix.columns == docs.columns and {r.size for r in rows} == {-1}
    assert all(texts[r.doc_id].startswith(r.text) for r in rows)
    cut = Counter(r.source for r in rows if r.text != texts[r.doc_id])
    assert all(n <= 1 for n in cut.values())


def test_toxic_documents_go(spark, tmp_path):
    # Invented insults mark the toxic texts.
    texts = {i: words(i, 60) + (" " + words(i, 25, "vilefool") if i % 4 == 0 else "") for i in range(240)}
    docs = made_up(spark, texts | {900: None, 901: ""})
    folder = write_tables(spark, tmp_path, {"labels": ([(i, 1, int(i % 4 == 0)) for i in range(200)], "doc_id long, quality int, toxic int")})
    kept = {r.doc_id for r in pipeline.drop_toxic(spark, docs, folder).collect()}
    clean = {i for i in texts if i % 4} | {900, 901}
    assert len(clean - kept) <= 4 and len(kept - clean) <= 6


def test_pages_that_share_an_id_keep_their_bodies(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "first"), (2, "u", "first"), (2, "v", "second"), (None, "w", "first")],
                                  "page_id long, url string, html string")
    archives.write_archives(pages, f"{tmp_path}/warc")
    bodies = [bytes(r.payload) for r in archives.read_archives(spark, f"{tmp_path}/warc").collect() if r.record_type == "response"]
    assert b"second" in bodies and b"first" in bodies


@pytest.mark.parametrize("doc", [5, None])
def test_rows_that_share_an_id_may_differ_in_length(spark, doc):
    passage = words(4, 30)
    rows = [(1, passage), (doc, words(5, 60) + " " + passage), (doc, words(6, 25))]
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.n_words for r in got) == [25, 30, 90] and max(r.n_removed for r in got) == 30

"""Training-data operators on small made-up rows, against plain Python versions."""

from __future__ import annotations

import gzip
import os
import random
import re
import zlib
from collections import defaultdict
from importlib.resources import files

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.llm import archives, fingerprints, identifiers, licences, mixing, nearest, packing, repeats, similar, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DDL = "doc_id bigint, text string, source string, score double, id string, n string"


def texts() -> dict[int, str | None]:
    """Copies, near copies, shared passages, and odd texts."""
    rng = random.Random(5)
    words = lambda n: [f"w{rng.randrange(4000)}" for _ in range(n)]
    base, passage = words(200), words(40)
    docs = {i: " ".join(words(rng.randrange(30, 150))) for i in range(1, 30)}
    docs |= {40 + i: " ".join(base[:i * 9] + ["changed"] + base[i * 9:]) for i in range(12)}
    docs |= {60 + i: " ".join(words(60) + passage + words(30)) for i in range(8)}
    docs |= {80: docs[40], 81: docs[40].upper(), 82: None, 83: "", 84: " \t\n ", 85: "one two", 86: "One  two",
             87: "a b c d e", 88: "word " * 5000, 89: "éß \U0001f600 中文 x", 90: "one two"}
    return docs


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, (None, "a", "b", "c")[i % 4], 0.5, "clash", None) for i, t in texts().items()]
    return spark.createDataFrame(rows, DDL).repartition(3)


def test_similar_documents_match_all_pairs(docs):
    sets = {}
    for i, t in texts().items():
        w = WORD.findall((t or "").lower())
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    got = {tuple(r) for r in similar.link_similar(docs).collect()}
    assert got == {(i, len(sets[i]), label[i]) for i in sets}


def test_repeated_passages_match_a_scan_in_order(docs):
    seen, want = set(), {}
    for i, t in sorted(texts().items()):
        w, covered = WORD.findall(t or ""), set()
        for k in range(len(w) - 19):
            if tuple(w[k:k + 20]) in seen:
                covered.update(range(k, k + 20))
            seen.add(tuple(w[k:k + 20]))
        want[i] = (len(w), len(covered), " ".join(x for k, x in enumerate(w) if k not in covered).encode())
    got = {r.doc_id: (r.n_words, r.n_removed, bytes(r.kept)) for r in repeats.remove_repeats(docs).collect()}
    assert got == want


def test_packing_keeps_every_token_once(docs):
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in texts().items()}
    pieces, filled = defaultdict(dict), defaultdict(dict)
    for r in packing.pack_documents(docs, f"{folder}/byte_bpe_50k.tiktoken", with_ids=True).collect():
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        pieces[r.doc_id][r.start] = r.ids
        filled[r.sequence_id][r.offset] = r.length
    assert {i: [x for _, p in sorted(d.items()) for x in p] for i, d in pieces.items()} == ids
    for sequence in filled.values():
        at = 0
        for offset, length in sorted(sequence.items()):
            assert offset == at
            at += length
        assert at == 2048 or at & (at - 1) == 0 and at < 2048


def test_mix_meets_targets_and_repeats_at_most_twice(docs):
    rows = mixing.mix_sources(docs).collect()
    taken, target = defaultdict(int), {}
    source = {i: (None, "a", "b", "c")[i % 4] for i in texts()}
    for r in rows:
        assert 0 <= r.taken <= r.size
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    total = sum(len(WORD.findall(t or "")) for t in texts().values())
    assert sum(target.values()) == pytest.approx(1.5 * total)


def test_nearest_matches_all_products(spark):
    rng = np.random.default_rng(3)
    vectors = {i: rng.normal(size=6).round(2).tolist() for i in range(900)}
    vectors |= {900 + i: vectors[0] for i in range(40)}  # ties
    odd = [(2000, None), (2001, []), (2002, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (2003, [float("nan")] * 6), (2004, [1.0])]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id bigint, embedding array<float>")
    got = defaultdict(list)
    for r in nearest.nearest_by_product(table, table.where("vec_id % 20 = 0"), k=7).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    whole = {i: np.floor(np.array(v, np.float32).astype(float) * 64).astype(int) for i, v in vectors.items()}
    for q in (i for i in whole if i % 20 == 0):
        want = sorted(((-int(whole[q] @ v), i) for i, v in whole.items() if i != q))[:7]
        assert got[q] == [(i, -s) for s, i in want]


def test_archives_round_trip_and_salvage(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://a/ b", "<p>x</p>"), (2, None, "<p>x</p>"), (3, "http://c", None),
                                   (4, "http://d", "")], "page_id bigint, url string, html string")
    archives.write_archives(pages, str(tmp_path / "warc"))
    rows = {r.record_id: r for r in archives.read_archives(spark, str(tmp_path / "warc")).collect()}
    assert [rows[f"<urn:page:{i}>"].record_type for i in (1, 2, 3, 4)] == ["response", "revisit", "response", "revisit"]
    assert rows["<urn:page:2>"].refers_to == "<urn:page:1>" and rows["<urn:page:2>"].payload_bytes == 8
    assert bytes(rows["<urn:page:1>"].payload) == b"<p>x</p>"
    good = [archives.warc_record(i, "u", b"body %d" % i, None) for i in range(4)]
    # Deliberately damaged archives, made up for this test.
    torn = gzip.compress(good[1])[:-30]
    packed = gzip.compress(good[0]) + torn + b"junk" + gzip.compress(good[2])
    plain = good[0] + good[1].replace(b"body", b"bodx") + good[2] + good[3][:-9]
    for data, kept in ((packed, [0, 2]), (plain, [0, 2])):
        found = list(archives.salvage(data))
        assert [h["warc-record-id"] for h, *_ in found if h] == [f"<urn:page:{i}>" for i in kept]
        assert any(h is None for h, *_ in found)


def test_identifiers_find_fixed_formats_and_contexts(spark):
    # Invented identifiers.
    rows = [(i, f"x\U0001f600 badge 10.0.{i}.7 end badge K{i}77Q end") for i in range(9)]
    rows += [(20, "a.b@c.d_e@f.g, 4111 1111 1111 1111 or +1 (555) 010-0199; 1.2.3.999"), (21, None), (22, "")]
    found = {r.doc_id: r for r in identifiers.find_identifiers(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert found[20].base_spans == "email:0:7,email:7:13,card:15:34,phone:38:55"
    assert found[3].spans == "ip:9:17,id:28:33"
    assert found[21].spans == found[22].spans == ""


def test_licences_and_fingerprints(spark, docs):
    rows = [(1, "Under the GNU  General-Public License, version 3. MIT license"), (2, None), (3, "a mit-licensed gnu")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.doc_id: r for r in licences.scan_licences(table).collect()}
    assert (got[1].n_words, got[1].n_base, got[1].first_word, got[1].last_word) == (10, 2, 2, 8)
    assert got[1].base_labels == "gpl,mit" and got[3].labels == "" and got[2].n_words == 0
    prints = {r.doc_id: r for r in fingerprints.compare_edited(docs).collect()}
    assert prints[40].fingerprint == prints[80].fingerprint and prints[85].fingerprint == prints[90].fingerprint
    assert set(prints) == set(texts())


def test_licences_are_known_by_their_whole_texts_and_headers(spark):
    texts = {name: (files("eventide.llm") / "licence_texts" / f"{name}.txt").read_text("utf-8")
             for _, name, _ in licences.WHOLE_TEXTS}
    want = {name: label for label, name, _ in licences.WHOLE_TEXTS}
    # A made-up holder's name in place of the usual words.
    texts["named"] = "Copyright 2020 X\n" + texts["bsd-3-clause"].replace("the copyright holder nor", "Some Odd Company Ltd nor")
    want["named"] = "bsd"
    rows = [(k, f"Some words before.\n{t}\nand after") for k, t in texts.items()] + [("none", "to deal in the software without restriction")]
    got = {r.doc_id: r.labels.split(",") for r in
           licences.scan_licences(spark.createDataFrame(rows, "doc_id string, text string")).collect()}
    assert got.pop("none") == [""]
    also = {"lgpl-2.1": {"gpl-2.0"}, "mpl-2.0": {"gpl-2.0"}}  # these texts name the other licence too
    assert {k: set(v) - {"gpl", "apache"} for k, v in got.items()} == {k: {v} | also.get(k, set()) for k, v in want.items()}


def test_toxicity_separates_held_out_texts(spark):
    rng = random.Random(1)
    plain = [f"word{rng.randrange(500)}" for _ in range(900)]
    make = lambda bad: " ".join(rng.sample(plain, 40) + rng.sample(["grumblefoo", "snarlbar", "hissbaz"], 2) * bad)
    rows = [(i, make(i % 3 == 0), int(i % 3 == 0)) for i in range(300)] + [(900, None, 1), (901, "", None)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.train_toxicity(table.where("doc_id < 200"))
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(table, model).collect()}
    assert all((scores[i] >= 0.3) == (i % 3 == 0) for i in range(200, 300))
    assert scores[900] < 0.3 and scores[901] < 0.3


def test_toxicity_scores_follow_the_class_ratio_of_the_whole_table(spark):
    # Made-up texts: one odd word is half as common in the rare toxic class as in the ordinary one.
    rng = random.Random(2)
    plain = [f"word{rng.randrange(500)}" for _ in range(900)]
    odd = lambda n: " ".join(rng.sample(plain, 20) + ["grumblefoo"] * n)
    rows = [(odd(1 if i % 20 == 0 else 5), 1) for i in range(400)] + [(odd(i % 10 == 0), 0) for i in range(8000)]
    model = toxicity.train_toxicity(spark.createDataFrame(rows, "text string, toxic int"), sample_per_class=400)
    assert model.scores[1] < 0.1 and model.scores[4] > 0.9


def test_toxicity_reads_whole_texts_and_judges_their_worst_stretch(spark):
    # Made-up texts whose odd words stand far behind the beginning.
    rng = random.Random(3)
    plain = [f"word{rng.randrange(500)}" for _ in range(900)]
    long = lambda bad: " ".join(rng.choices(plain, k=3000) + ["grumblefoo"] * 4 * bad)
    rows = [(i, long(i % 5 == 0), int(i % 5 == 0)) for i in range(100)]
    model = toxicity.train_toxicity(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    spread = " ".join(" ".join([*rng.choices(plain, k=3000), "grumblefoo"]) for _ in range(5))
    table = spark.createDataFrame([(1, long(True)), (2, spread)], "doc_id long, text string")
    got = {r.doc_id: r for r in toxicity.score_toxicity(table, model).collect()}
    assert got[1].score >= 0.3 > got[2].score and got[2].hits == 5


def test_empty_tables_give_empty_results(spark):
    empty = spark.createDataFrame([], DDL)
    for result in (similar.link_similar(empty), repeats.remove_repeats(empty), mixing.mix_sources(empty),
                   licences.scan_licences(empty), identifiers.find_identifiers(empty), fingerprints.compare_edited(empty)):
        assert result.count() == 0


def test_a_large_group_of_near_copies_that_dont_all_link(spark):
    rng = random.Random(8)
    rows, intact = [], np.ones((1600, 146), np.float32)  # only shingles without a changed word are shared
    for i in range(len(intact)):
        words = [f"b{k}" for k in range(150)]
        for k in rng.sample(range(150), rng.choice([1, 2, 3, 5, 6, 7])):
            words[k] = f"changed{i}"
            intact[i, max(0, k - 4):k + 1] = 0
        rows.append((i, " ".join(words)))
    sizes = np.array([len({tuple(w[k:k + 5]) for k in range(146)}) for w in (t.split() for _, t in rows)])
    shared = intact @ intact.T
    linked, label = 100 * shared >= 75 * (sizes[:, None] + sizes - shared), np.arange(len(rows))
    while (new := np.where(linked, label, len(rows)).min(1).clip(max=label)).tolist() != label.tolist():
        label = new
    got = {r.doc_id: r.component_id for r in similar.link_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert 50 < len({*label.tolist()}) and got == dict(enumerate(label.tolist()))


def test_near_copies_with_too_many_changes_dont_meet_all_others(spark, monkeypatch):
    rng = random.Random(9)
    rows = []
    for i in range(600):  # even ones all link; odd ones share most of their text with them, but link with nothing
        words = [f"b{k}" for k in range(150)]
        for k in rng.sample(range(5, 145, 5), rng.choice([1, 2]) if i % 2 == 0 else 8):
            words[k] = f"changed{i}"
        rows.append((i, " ".join(words)))
    compared, by_tile = [], similar._by_tile

    def counted(tiles):
        compared.append(tiles.count())
        return by_tile(tiles)

    monkeypatch.setattr(similar, "TILE_ROWS", 20)
    monkeypatch.setattr(similar, "_by_tile", counted)
    got = {r.doc_id: r.component_id for r in similar.link_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: i if i % 2 else 0 for i in range(600)}
    assert max(compared) <= 2 * similar.KEYS * len(rows)


def test_crowded_copies_of_all_lengths_keep_their_links(spark, monkeypatch):
    rng = random.Random(10)
    texts = []
    for _ in range(400):  # cut and shortened copies, many with the same changes
        start, end = rng.choice([0, 0, 10, 30]), rng.randint(90, 160)
        gone = {*rng.sample(range(160), rng.choice([0, 2, 4, 6, 9]))}
        texts.append(" ".join(f"b{k}" for k in range(start, end) if k not in gone))
    sets = [{tuple(w[k:k + 5]) for k in range(len(w) - 4)} for w in map(str.split, texts)]
    linked = np.array([[100 * len(a & b) >= 75 * len(a | b) for b in sets] for a in sets])
    label = np.arange(len(sets))
    while (new := np.where(linked, label, len(sets)).min(1)).tolist() != label.tolist():
        label = new
    monkeypatch.setattr(similar, "TILE_ROWS", 20)
    got = {r.doc_id: r.component_id for r in similar.link_similar(
        spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()}
    assert 20 < len({*label.tolist()}) and got == dict(enumerate(label.tolist()))


def test_fingerprints_hardly_change_with_a_few_words_at_any_length(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randrange(5, 13))) for _ in range(2400)]
    rows = [(n, " ".join(words)[:n], " ".join(words)[:n] + " three words more") for n in [*range(600, 2001, 40), 9000, 20000]]
    table = spark.createDataFrame(rows, "n long, a string, b string").select(
        "n", *[fingerprints.fingerprint(F.col(c), ["the"]).alias(c) for c in "ab"])
    got = {r.n: r.like for r in table.select("n", fingerprints.likeness(F.col("a"), F.col("b")).alias("like")).collect()}
    assert min(got.values()) > 0.8
    first, last = table.where("n = 600").collect()[0].a, spark.createDataFrame([(" ".join(words[1500:1700]),)], "a string")
    other = last.select(fingerprints.likeness(fingerprints.fingerprint(F.col("a"), ["the"]), F.lit(first)).alias("x"))
    assert other.first().x == 0


def test_addresses_without_digits_lead_to_other_identifiers(spark):
    # Invented addresses and names.
    rows = [(i, f"please write to {n}@mail.example today") for i, n in enumerate("ann bob cat dan eve fay gus hal ida".split())]
    found = identifiers.find_identifiers(spark.createDataFrame([*rows, (50, "or write to jane77doe now")], "doc_id long, text string"))
    assert {r.doc_id: r.spans for r in found.collect()}[50] == "id:12:21"


def test_places_in_a_text_of_many_matches(spark):
    text = " ".join(f"\U0001f600{'x' * (i % 7)} n{i}" for i in range(16_000))
    found = spark.createDataFrame([(text,), ("",), (None,)], "t string").select(
        identifiers.places(F.coalesce("t", F.lit("")), identifiers.TOKEN).alias("p")).collect()
    assert [(x.match, x.start) for x in found[0].p] == [(m[0], m.start()) for m in re.finditer(r"n\d+", text)]
    assert found[1].p == found[2].p == []

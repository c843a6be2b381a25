"""Similarity join on word n-gram sets: documents that share most of their shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches
``threshold``. Documents meet in tiles: of a set's shingles, the
``KEYS`` with the smallest hashes name its tiles, and a size band keeps sets
apart whose sizes alone rule out a link. Two sets at the threshold share
about three quarters of those keys, and fewer than four with a probability
below 1e-9; so each set leaves out the three that most other sets have, such as
those of a line that many texts repeat. In a tile, hashed
bitmaps bound the overlap from above, and pairs that pass are intersected
exactly.

Documents with equal sets are joined first, then each document is compared in
one tile with its whole text, then one document per part of a group, and only documents of groups that are still in
several parts are compared in all their tiles. Only links of a spanning
forest leave a tile, so large groups of copies give no pairs.

Near copies of one text share most keys, whether they link or not. Where many of
them stay in several parts, they meet by their rarest shingles instead: two linked
sets have one in common before either has gone through more shingles than it may
have alone. A copy with too many changes to link has only its changes there, and
no longer meets all the others. Groups that are large even so are split into
chunks, and each pair of chunks is a tile.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.batches import WordHashes, mixed, sorted_groups, texts_of, window_hashes
from eventide.session import run_folder
from eventide.tables import read_table

SHINGLE = 5
THRESHOLD = 0.75
KEYS = 24
TILE_ROWS = 500
ID_SLOTS = 1 << 20
MOST_COMMON = 1 << 18


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles, given its words' hashes."""
    if 0 < len(words) < size:
        return mixed(window_hashes(words, len(words)), len(words))
    hashes = np.sort(window_hashes(words, size))
    return hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])] if len(hashes) else hashes


def bitmap(hashes: np.ndarray) -> np.ndarray:
    """A bit per hash, in a power of two of bits, about four to eight per element."""
    width = 1 << max(6, (4 * len(hashes) - 1).bit_length())
    bits = np.zeros(width, np.uint8)
    bits[(hashes & np.uint64(width - 1)).astype(np.int64)] = 1
    return np.packbits(bits, bitorder="little").view("<u8")


def bitmap_matrix(maps: list[np.ndarray]) -> np.ndarray:
    """Bitmaps as rows of one width: wider ones are folded onto themselves."""
    width = min(map(len, maps))
    return np.array([np.bitwise_or.reduce(m.reshape(-1, width), 0) for m in maps])


def _possible(i: int, sizes: np.ndarray, bits: np.ndarray, t: float) -> np.ndarray:
    """Rows whose overlap with row ``i`` may reach the threshold, by size and bit counts."""
    rows = np.flatnonzero(np.minimum(sizes, sizes[i]) >= t * np.maximum(sizes, sizes[i]))
    only_i = np.bitwise_count(bits[i] & ~bits[rows]).sum(1, dtype=np.int64)
    only_j = np.bitwise_count(bits[rows] & ~bits[i]).sum(1, dtype=np.int64)
    most = np.minimum(sizes[i] - only_i, sizes[rows] - only_j)
    return rows[(1 + t) * most >= t * (sizes[i] + sizes[rows]) - 1e-6]


def _shingler(size: int):
    cache = WordHashes()

    def shingles(text: bytes) -> np.ndarray:
        words = text.lower().split()  # bytes: only A-Z change, only ASCII white space splits
        return shingle_set(cache.of(words, len(words)), size)

    return shingles


def _signatures(size: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = _shingler(size)
        for batch in batches:
            sets = [shingles(t) for t in texts_of(batch.column(1))]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([int(s.sum(dtype=np.uint64).astype(np.int64)) for s in sets], pa.int64()),
                pa.array([int(mixed(s, 2).sum(dtype=np.uint64).astype(np.int64)) for s in sets], pa.int64()),
                pa.array([s[:KEYS].view(np.int64) for s in sets], pa.list_(pa.int64())),
                pa.array([bitmap(s).tobytes() if len(s) else b"" for s in sets], pa.binary()),
            ], names=["id", "n", "h1", "h2", "keys", "bits"])

    return sign


def _link(size: int, t: float):
    """Tiles with texts to links: each label to the smallest one it is connected with."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = _shingler(size)
        for tile in sorted_groups(batches, "tile"):
            if tile.num_rows < 2:
                continue
            ids, labels = tile["id"].to_numpy(), tile["label"].to_numpy()
            sets = [shingles(x) for x in texts_of(tile["text"].combine_chunks())]
            sizes, bits = np.array([len(s) for s in sets]), bitmap_matrix([bitmap(s) for s in sets])
            waiting, links = np.ones(len(ids), bool), []
            while waiting.any():
                found = np.flatnonzero(labels == labels[waiting.argmax()]).tolist()
                waiting[found] = False
                for i in found:  # grows while it is read
                    if not waiting.any():
                        break
                    for j in _possible(i, sizes, bits, t):
                        if waiting[j]:
                            both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                            if both >= t * (sizes[i] + sizes[j] - both) - 1e-9:
                                more = np.flatnonzero(waiting & (labels == labels[j]))
                                waiting[more] = False
                                found += more.tolist()
                least = labels[found].min()
                links += [(x, least) for x in {*labels[found].tolist()} if x != least]
            if links:
                a, b = zip(*links)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["u", "v"])

    return link


def _promising(t: float):
    """Tiles with bitmaps to the rows that may link to a row with another label."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in sorted_groups(batches, "tile"):
            labels = tile["label"].to_numpy()
            if (labels == labels[0]).all():
                continue
            sizes, low, part = (tile[c].to_numpy() for c in ("n", "low", "part"))
            bits = bitmap_matrix([np.frombuffer(b, "<u8") for b in tile["bits"].to_pylist()])
            hit = np.zeros(len(labels), bool)
            for i in range(len(labels)):
                rows = _possible(i, sizes, bits, t)
                rows = rows[labels[rows] != labels[i]]
                # Two rows of the lower band, or of one chunk, meet in another tile.
                rows = rows[~(low[i] & low[rows]) & ((part[i] < 0) | (part[rows] != part[i]))]
                hit[rows] = True
                hit[i] |= len(rows) > 0
            if hit.any():
                yield from tile.select(["tile", "id", "label"]).filter(pa.array(hit)).combine_chunks().to_batches()

    return find


def least_keys(t: float) -> int:
    """How many keys two sets at the threshold share at least, but for a probability below 1e-9."""
    fewer = 0.0
    for n in range(KEYS):
        fewer += math.comb(KEYS, n) * t ** n * (1 - t) ** (KEYS - n)
        if fewer > 1e-9:
            return max(n, 1)
    return KEYS


def _repeated(size: int):
    """Texts to the shingles that several of a few hundred neighbours have."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = _shingler(size)
        for batch in batches:
            for start in range(0, batch.num_rows, TILE_ROWS):
                sets = [shingles(t) for t in texts_of(batch.column(0).slice(start, TILE_ROWS))]
                found, rows = np.unique(np.concatenate(sets), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found[rows > 1].view(np.int64)), pa.array(rows[rows > 1])],
                                                 names=["shingle", "rows"])

    return count


def _rarest(size: int, t: float, common: np.ndarray, rows: np.ndarray):
    """Texts to their rarest shingles, as many as a set may have alone and one more, with their places in that order.

    ``common`` has the sorted hashes of common shingles and ``rows`` their
    counts. Any counts give the same links: they only keep groups small.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = _shingler(size)
        for batch in batches:
            for row, text in enumerate(texts_of(batch.column(2))):
                s = shingles(text)
                if not len(s):
                    continue
                count = np.zeros(len(s), np.int64)
                if len(common):
                    at = np.searchsorted(common, s).clip(max=len(common) - 1)
                    count = np.where(common[at] == s, rows[at], 0)
                keys = s[np.lexsort((s, count))][:len(s) - math.ceil(t * len(s) - 1e-6) + 1]
                yield pa.RecordBatch.from_arrays([
                    *(pa.repeat(batch.column(c)[row], len(keys)) for c in (0, 1)), pa.repeat(pa.scalar(len(s), pa.int64()), len(keys)),
                    pa.array(keys.view(np.int64)), pa.array(np.arange(len(keys)))], names=["id", "label", "n", "key", "at"])

    return find


def _by_rarest(crowd: DataFrame, size: int, t: float, folder: str) -> DataFrame:
    """Groups (``key``, ``band``) in which all linked texts of ``crowd`` meet, by their rarest shingles.

    A band holds the sets of about one size, and larger ones that may link to
    them, marked ``low``. A row stays out where what follows its shingle is too
    little for a link.
    """
    common = (crowd.select("text").mapInArrow(_repeated(size), "shingle long, rows long").groupBy("shingle")
              .agg(F.sum("rows").alias("rows")).where(F.col("rows") > TILE_ROWS).limit(MOST_COMMON).toPandas())
    hashes, rows = common["shingle"].to_numpy(np.int64).view(np.uint64), common["rows"].to_numpy(np.int64)
    order = np.argsort(hashes)
    crowd.select("id", "label", "text").mapInArrow(
        _rarest(size, t, hashes[order], rows[order]), "id long, label long, n long, key long, at long") \
        .write.parquet(f"{folder}/rarest")
    rarest = crowd.sparkSession.read.parquet(f"{folder}/rarest").withColumn("own", F.floor(F.log("n") * 20))
    share = t / (1 + t)  # of both sizes together, the least overlap of a link
    left = F.col("n") - F.col("at") + 1e-6
    smaller = left >= 2 * share * F.col("n")  # may be the smaller set of a link that begins here
    bands = rarest.where(smaller).groupBy("key", F.col("own").alias("band")).agg(F.min("n").alias("least"), F.max("n").alias("most"))
    return (rarest.join(bands, "key")
            .where((F.col("own") >= F.col("band")) & (F.col("most") + 1e-6 >= t * F.col("n")) & (left >= share * (F.col("n") + F.col("least"))))
            .select("id", "label", "key", "band", ((F.col("own") > F.col("band")) | ~smaller).alias("low")))


def _in_parts(rows: DataFrame) -> DataFrame:
    """Rows of groups (``key``, ``band``) with several labels, the group's size and its most common label.

    Two rows marked ``low`` need no comparison.
    """
    sizes = rows.groupBy("key", "band", "label").agg(F.count("*").alias("rows"), F.min("low").alias("low"))
    groups = sizes.groupBy("key", "band").agg(
        F.sum("rows").alias("rows"), F.max(F.struct("rows", "label")).alias("main"), F.count("*").alias("labels"),
        F.min("low").alias("only_low")).where("labels > 1 and not only_low").drop("labels", "only_low")
    return rows.join(groups, ["key", "band"])


def _chunk_pairs(rows: DataFrame) -> DataFrame:
    """Tiles for groups of any size; rows with a group's most common label aren't compared with each other."""
    is_main = (F.col("rows") > TILE_ROWS) & (F.col("label") == F.col("main.label"))
    main_rows = F.when(F.col("rows") > TILE_ROWS, F.col("main.rows")).otherwise(0)
    tiled = rows.withColumns({
        "is_main": is_main, "mains": F.ceil(main_rows / TILE_ROWS).cast("int"),
        "others": F.ceil((F.col("rows") - main_rows) / TILE_ROWS).cast("int")}).withColumns({
            "here": F.when(F.col("is_main"), F.pmod("id", "mains")).otherwise(F.col("mains") + F.pmod("id", "others")),
            "other": F.explode(F.sequence(F.when(F.col("is_main"), F.col("mains")).otherwise(0), F.col("mains") + F.col("others") - 1))})
    here, other = F.col("here"), F.col("other")
    return tiled.select("id", "label", "low", F.when(here == other, -1).otherwise(here).alias("part"),
                        _tile(F.col("key"), F.col("band"), F.least(here, other), F.greatest(here, other)))


def _by_tile(rows: DataFrame) -> DataFrame:
    return rows.repartition("tile").sortWithinPartitions("tile")


def connected_components(edges: DataFrame) -> DataFrame:
    """Each node ``u`` of the edges (``u``, ``v``) with the smallest node ``v`` it reaches.

    Alternates two steps that link a node's neighbours to the smallest of
    them, until nothing changes; the number of steps grows with the logarithm
    of the graph's size. The smallest nodes themselves have no row.
    """
    edges = edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    edges = edges.checkpoint()
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % 1_000_000_007)).first()
        if state == before or not state[0]:
            return edges
        before = state
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        edges = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        edges = (edges.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(least)).distinct().checkpoint()


def link_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE,
                 threshold: float = THRESHOLD) -> DataFrame:
    """The set size and connected component of every document.

    Returns ``id_col``, ``n_shingles`` and ``component_id``, the smallest id
    that links reach from the document. Texts shorter than a shingle are one
    shingle; empty and NULL texts have none and link with nothing. Ids are
    integers; repeated rows each give a row, and rows with a NULL id take no
    part in links.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "similar")
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    docs.mapInArrow(_signatures(shingle), "id long, n long, h1 long, h2 long, keys array<long>, bits binary") \
        .write.parquet(f"{folder}/signatures")
    signed = spark.read.parquet(f"{folder}/signatures")
    usable = signed.where("n > 0 and id is not null")
    sets = usable.groupBy("h1", "h2", "n").agg(F.min("id").alias("id"))
    kept = usable.join(sets.select("id"), "id", "left_semi").dropDuplicates(["id"])

    postings = kept.select("id", "n", F.explode("keys").alias("key"))
    shared = postings.groupBy("key").agg(F.count("*").alias("m"), F.min("id").alias("pivot")).where("m > 1")
    least = F.least(F.lit(least_keys(threshold)), F.ceil(F.col("n") * threshold - 1e-6))
    (postings.join(shared, "key").withColumn("place", F.row_number().over(Window.partitionBy("id").orderBy(F.desc("m"), "key")))
     .where(F.col("place") >= least).drop("place").write.parquet(f"{folder}/postings"))
    postings = spark.read.parquet(f"{folder}/postings")

    # One tile per document, that of its smallest shared key. The group's first
    # document is in every chunk, so that the chunks of a group of copies join up.
    chunks = F.ceil(F.col("m") / TILE_ROWS).cast("int")
    own = postings.groupBy("id").agg(F.min(F.struct("key", "m", "pivot")).alias("g")).select("id", "g.*")
    placed = own.select("id", _tile(F.col("key"), F.pmod("id", chunks)))
    pivots = own.select(F.col("pivot").alias("id"), "key", "m").distinct().select(
        "id", "key", F.explode(F.sequence(F.lit(0), chunks - 1)).alias("c")).select("id", _tile(F.col("key"), F.col("c")))
    first = placed.union(pivots).distinct().withColumn("label", F.col("id"))
    links = _by_tile(first.join(docs, "id")).mapInArrow(_link(shingle, threshold), "u long, v long")
    links.write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")

    labels = links.groupBy(F.col("u").alias("id")).agg(F.min("v").alias("label"))
    labelled = postings.join(labels, "id", "left").withColumn("label", F.coalesce("label", "id"))

    # Groups of copies may have come apart into a few large labels: one document
    # of each is compared with those of the others.
    large = labelled.groupBy("key", "label").agg(F.count("*").alias("rows"), F.min("id").alias("id")).where("rows > 1")
    meeting = large.groupBy("key").agg(F.count("*").alias("labels")).where("labels > 1")
    heads = (large.join(meeting, "key").groupBy("label").agg(F.min(F.struct("key", "id", "labels")).alias("g"))
             .select("label", "g.id", _tile(F.col("g.key"), F.pmod("label", F.ceil(F.col("g.labels") / TILE_ROWS)))))
    _by_tile(heads.join(docs, "id")).mapInArrow(_link(shingle, threshold), "u long, v long") \
        .write.parquet(f"{folder}/joined")
    joined = spark.read.parquet(f"{folder}/joined")
    merged = joined.groupBy(F.col("u").alias("label")).agg(F.min("v").alias("to"))
    labelled = labelled.join(merged, "label", "left").withColumn("label", F.coalesce("to", "label")).drop("to")

    # Groups still in several parts: all their tiles, by bitmaps first.
    band = F.floor(F.log("n") / F.lit(math.log(1 / threshold) + 1e-9))
    banded = labelled.withColumn("low", F.explode(F.array(F.lit(False), F.lit(True)))).withColumn(
        "band", band + F.col("low").cast("int"))
    parted = _in_parts(banded)
    few = parted.where(F.col("rows") <= TILE_ROWS).select("id", "label", "low", F.lit(-1).alias("part"), _tile(F.col("key"), F.col("band")))

    # Only texts with an id in one of the slots are shuffled.
    parted.where(F.col("rows") > TILE_ROWS).select("id", "label").distinct().write.parquet(f"{folder}/crowded")
    crowded = spark.read.parquet(f"{folder}/crowded")
    slot = F.pmod(F.xxhash64("id"), F.lit(ID_SLOTS))
    slots = crowded.select(slot.alias("slot")).distinct()
    docs.join(F.broadcast(slots), slot == F.col("slot"), "left_semi").join(crowded, "id").write.parquet(f"{folder}/crowd")
    many = _chunk_pairs(_in_parts(_by_rarest(spark.read.parquet(f"{folder}/crowd"), shingle, threshold, folder)))

    tiled = few.union(many)
    hits = _by_tile(tiled.join(kept.select("id", "n", "bits"), "id").select("tile", "id", "label", "low", "part", "n", "bits")) \
        .mapInArrow(_promising(threshold), "tile long, id long, label long")
    more = _by_tile(hits.join(docs, "id")).mapInArrow(_link(shingle, threshold), "u long, v long")

    components = connected_components(links.union(joined).union(more))
    reached = (sets.join(components.select(F.col("u").alias("id"), "v"), "id", "left")
               .select("h1", "h2", F.col("n").alias("n"), F.coalesce("v", "id").alias("component_id")))
    return (signed.join(reached, ["h1", "h2", "n"], "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.coalesce("component_id", "id").alias("component_id")))


def _tile(*parts: Column) -> Column:
    return F.xxhash64(*parts).alias("tile")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return link_similar(read_table(spark, data_dir, "documents"))

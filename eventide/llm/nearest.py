"""Exact top-k search by inner product over sharded KD-trees.

Vectors are split into shards of bounded size; each shard is a KD-tree of
median splits with a tight bounding box per node. A box bounds the score of
every vector in it, so a query visits a shard's leaves best bound first and
stops at the first bound below its k-th best score. Each query first
searches one shard; its k-th score from there goes with it to all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.tables import read_table

SHARD_ROWS = 16_384
QUERY_ROWS = 4_096
LEAF_ROWS = 256
TOP_K = 20
SCALE = 64.0


class KdTree:
    """Median splits down to ``LEAF_ROWS`` rows; boxes of all nodes, level by level."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        groups, self.levels = [np.arange(len(ids))], []
        while True:
            low = np.array([vectors[g].min(0) for g in groups])
            high = np.array([vectors[g].max(0) for g in groups])
            self.levels.append((low, high))
            if max(map(len, groups)) <= LEAF_ROWS:
                break
            halves = []
            for g, width in zip(groups, high - low):
                middle = len(g) // 2
                split = np.argpartition(vectors[g, int(width.argmax())], middle)
                halves += [g[split[:middle]], g[split[middle:]]]
            groups = halves  # sizes differ by one at most, so all leaves lie on one level
        self.leaves = [(ids[g], vectors[g]) for g in groups]

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int, floor: np.ndarray):
        """Per query the best k (score, id), ties to smaller ids, that reach ``floor``."""
        above, below = np.maximum(queries, 0), np.minimum(queries, 0)
        alive = np.ones((len(queries), 1), bool)
        for low, high in self.levels:  # drop subtrees whose bound is too low
            if alive.shape[1] < len(low):
                alive = np.repeat(alive, 2, 1)
            bound = above @ high.T + below @ low.T
            alive &= bound >= floor[:, None]
        bound = np.where(alive, bound, -np.inf)
        order = np.argsort(-bound, axis=1, kind="stable")
        best_score = np.full((len(queries), k), -np.inf)
        best_id = np.full((len(queries), k), np.iinfo(np.int64).max)
        kth = floor.astype(float)
        for step in range(order.shape[1]):
            leaf_of = order[:, step]
            reach = bound[np.arange(len(queries)), leaf_of]
            active = np.flatnonzero((reach >= kth) & (reach > -np.inf))
            if not len(active):
                break
            for leaf in np.unique(leaf_of[active]):
                rows = active[leaf_of[active] == leaf]
                leaf_ids, leaf_vectors = self.leaves[leaf]
                score = queries[rows] @ leaf_vectors.T
                score[(leaf_ids[None, :] == ids[rows, None]) | (score < kth[rows, None])] = -np.inf
                scores = np.hstack([best_score[rows], score])
                found = np.hstack([best_id[rows], np.broadcast_to(leaf_ids, score.shape)])
                found[scores == -np.inf] = np.iinfo(np.int64).max
                top = np.lexsort((found, -scores), axis=1)[:, :k]
                best_score[rows] = np.take_along_axis(scores, top, 1)
                best_id[rows] = np.take_along_axis(found, top, 1)
                kth[rows] = np.maximum(kth[rows], best_score[rows, -1])
        return best_score, best_id


def _blocks(vectors: DataFrame, rows_per_block: int, out: str) -> DataFrame:
    """Blocks of bounded size and one dimension, each packed into a row of two binaries."""
    sizes = {r.dim: r.n for r in vectors.groupBy("dim").agg(F.count("*").alias("n")).collect()}
    counts = F.create_map(*[F.lit(x) for d, n in sizes.items() for x in (d, -(-n // rows_per_block))]) \
        if sizes else F.create_map(F.lit(0), F.lit(1))
    block = F.pmod(F.xxhash64("id"), counts[F.col("dim")]).cast("int")

    def pack(key, table):
        ids = table.column("id").to_numpy()
        order = np.argsort(ids, kind="stable")
        values = table.column("v").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        matrix = values.reshape(len(ids), -1)[order].astype("<i8")
        small = len(matrix) == 0 or np.abs(matrix).max() < 32_768
        return pa.table({"dim": pa.array([key[0].as_py()], pa.int32()), out: pa.array([key[1].as_py()], pa.int32()),
                         f"{out}_ids": [ids[order].tobytes()],
                         f"{out}_rows": [matrix.astype("<i2").tobytes() if small else matrix.tobytes()],
                         f"{out}_small": [bool(small)]})

    return (vectors.withColumn("b", block).groupBy("dim", "b").applyInArrow(
        pack, f"dim int, {out} int, {out}_ids binary, {out}_rows binary, {out}_small boolean"))


def nearest_by_product(vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id",
                       vector_col: str = "embedding", k: int = TOP_K, scale: float = SCALE) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product, per query.

    Components become ``floor(scale * x)``, so scores are exact integers.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go
    to the smaller id, and a row is never its own answer. Vectors that are
    NULL, empty, or hold a NULL or non-finite component take no part, nor do
    rows with a NULL id; a query meets vectors of its own length only.
    """
    def whole(df: DataFrame) -> DataFrame:
        v = F.col(vector_col)
        finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
        return df.where(F.col(id_col).isNotNull() & (F.size(v) > 0) & finite).select(
            F.col(id_col).cast("long").alias("id"), F.size(v).alias("dim"),
            F.transform(v, lambda x: F.floor(x.cast("double") * F.lit(scale))).alias("v"))

    shards = _blocks(whole(vectors), SHARD_ROWS, "shard")
    asked = _blocks(whole(queries), QUERY_ROWS, "part")
    n_shards = shards.groupBy("dim").agg(F.max("shard").alias("last"))
    asked = (asked.join(n_shards, "dim").withColumn("home", F.col("part") % (F.col("last") + 1))
             .withColumn("shard", F.explode(F.sequence(F.lit(0), "last"))))

    def matrix(data: bytes, small: bool, rows: int) -> np.ndarray:
        return np.frombuffer(data, "<i2" if small else "<i8").reshape(rows, -1).astype(float)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                ids, query_ids = np.frombuffer(row["shard_ids"], "<i8"), np.frombuffer(row["part_ids"], "<i8")
                tree = KdTree(ids, matrix(row["shard_rows"], row["shard_small"], len(ids)))
                asked_rows = matrix(row["part_rows"], row["part_small"], len(query_ids))
                floor = np.frombuffer(row["floor"], "<f8") if row["floor"] else np.full(len(query_ids), -np.inf)
                kth, found = [], []
                for q in range(0, len(query_ids), 256):
                    part = slice(q, q + 256)
                    score, best = tree.search(query_ids[part], asked_rows[part], k, floor[part])
                    kth.append(np.maximum(floor[part], score[:, -1]))
                    r, c = np.nonzero(score > -np.inf)
                    found.append((query_ids[part][r], best[r, c], score[r, c].astype(np.int64)))
                q, v, s = (np.concatenate(x) for x in zip(*found))
                yield pa.RecordBatch.from_pydict({
                    "dim": [row["dim"]], "part": pa.array([row["part"]], pa.int32()),
                    "floor": pa.array([np.concatenate(kth).astype("<f8").tobytes()], pa.binary()),
                    "query_id": [q], "vec_id": [v], "score": [s]}, schema=answer)

    answer = pa.schema([("dim", pa.int32()), ("part", pa.int32()), ("floor", pa.binary()),
                        ("query_id", pa.list_(pa.int64())), ("vec_id", pa.list_(pa.int64())),
                        ("score", pa.list_(pa.int64()))])
    ddl = "dim int, part int, floor binary, query_id array<long>, vec_id array<long>, score array<long>"
    here = asked.join(shards, ["dim", "shard"])  # every block of the query set against every shard, in blocks
    first = here.where("shard = home").withColumn("floor", F.lit(None).cast("binary")).mapInArrow(search, ddl)
    first = first.checkpoint()
    rest = (here.where("shard <> home").join(first.select("dim", "part", "floor"), ["dim", "part"])
            .repartition("dim", "part", "shard").mapInArrow(search, ddl))
    rows = first.unionByName(rest).select(F.inline(F.arrays_zip("query_id", "vec_id", "score")))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (rows.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every 20th embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_by_product(vectors, vectors.where(F.col("vec_id") % 20 == 0))

"""Contiguous, balanced blocks of an ordering.

Running totals, watermarks and "next row" lookups depend on the order of
rows. A window ordered over a whole table, or over one hot key, runs in a
single task. Instead, rows are cut into blocks that are contiguous in the
ordering and hold roughly equal numbers of rows: the cut points are
approximate quantiles of the leading order column, found in one distributed
pass, and each row's block comes from a binary search over the cut points
(``Bucketizer``, JVM side). Work is then done per (key, block), and only a
small per-block summary crosses block boundaries.

The number of blocks follows the cluster's parallelism and is capped by
``MAX_BLOCKS``; that cap bounds every per-block summary that is broadcast.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.session import shuffle_width

MAX_BLOCKS = 65_536
BLOCKS_PER_PARTITION = 4
BLOCK = "_blk"


def block_count(df: DataFrame, n_blocks: int | None = None) -> int:
    if n_blocks is None:
        n_blocks = BLOCKS_PER_PARTITION * shuffle_width(df.sparkSession)
    return max(1, min(int(n_blocks), MAX_BLOCKS))


def cut_points(df: DataFrame, key: Column, n_blocks: int) -> list[float]:
    """Sorted distinct approximate ``i / n_blocks`` quantiles of ``key``."""
    if n_blocks <= 1:
        return []
    probs = [i / n_blocks for i in range(1, n_blocks)]
    rel_err = min(0.01, 0.25 / n_blocks)
    cuts = df.select(key.cast("double").alias("_bkey")).approxQuantile("_bkey", probs, rel_err)
    return sorted({c for c in cuts if c is not None and not math.isnan(c)})


def add_blocks(df: DataFrame, key: Column, n_blocks: int | None = None,
               out: str = BLOCK) -> DataFrame:
    """Add integer column ``out``: the block of each row by ``key`` (numeric).

    Blocks are numbered in ascending key order; NULL keys fall in block 0,
    where an ascending sort also puts them.
    """
    from pyspark.ml.feature import Bucketizer

    cuts = cut_points(df, key, block_count(df, n_blocks))
    if not cuts:
        return df.withColumn(out, F.lit(0))
    keyed = df.withColumn("_bkey", F.coalesce(key.cast("double"), F.lit(float("-inf"))))
    bucketizer = Bucketizer(splits=[float("-inf"), *cuts, float("inf")],
                            inputCol="_bkey", outputCol="_bidx")
    return (bucketizer.transform(keyed)
            .withColumn(out, F.col("_bidx").cast("int"))
            .drop("_bkey", "_bidx"))

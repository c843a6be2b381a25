"""Keyed window aggregates: time windows, count windows and window functions.

Time windows are epoch-aligned and half-open; empty windows emit nothing.
Aggregates are built-in, so Spark aggregates partially before the shuffle
and a hot key costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventide.operators.expand import explode_range


def time_window_aggregate(df: DataFrame, keys: Sequence[str], time_col: Column, size: str,
                          aggs: Sequence[Column], slide: str | None = None) -> DataFrame:
    """Group by ``keys`` and a tumbling (or sliding) window of ``time_col``.

    Adds ``window_start`` and ``window_end`` (timestamps) to the aggregates.
    """
    win = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    return (df.groupBy(*keys, win.alias("w")).agg(*aggs)
            .withColumn("window_start", F.col("w.start"))
            .withColumn("window_end", F.col("w.end"))
            .drop("w"))


def count_windows(counts: DataFrame, key: str, count_col: str, size: int) -> DataFrame:
    """Full tumbling count windows from per-key counts of unit values.

    A key with ``n`` occurrences has ``floor(n / size)`` full windows, numbered
    from 1; the partial last window is never emitted. When every value is one
    the order of rows does not matter, so no per-key ordering is needed.
    """
    full = F.floor(F.col(count_col) / F.lit(size))
    return (explode_range(counts, F.lit(1), full, "window_no", spread=True)
            .select(key, "window_no", F.lit(size).cast("bigint").alias("count")))


def sliding_count_windows(counts: DataFrame, key: str, count_col: str, size: int,
                          slide: int) -> DataFrame:
    """Sliding count windows of unit values: every ``slide`` occurrences of a
    key, the number among its last ``size``; early windows are short."""
    ends = explode_range(counts, F.lit(slide), F.col(count_col), "ordinal", step=slide, spread=True)
    return ends.select(key, "ordinal", F.least(F.col("ordinal"), F.lit(size).cast("bigint")).alias("count"))


def window_fold(df: DataFrame, keys: Sequence[str], time_col: Column, size: str,
                fold: Callable[[Column], Column], value: str, out: str,
                slide: str | None = None) -> DataFrame:
    """Fold each keyed window's values, in window order, with a caller's
    binary function ``fold(acc, x)`` expressed on Columns (JVM side)."""
    win = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    folded = F.aggregate(
        F.slice(F.col("_vals"), 2, F.greatest(F.size("_vals") - 1, F.lit(0))),
        F.element_at("_vals", 1), lambda acc, x: fold(acc, x))
    return (df.groupBy(*keys, win.alias("w"))
            .agg(F.array_sort(F.collect_list(F.struct(time_col.alias("t"), F.col(value).alias("v"))))
                 .alias("_sorted"))
            .withColumn("_vals", F.transform("_sorted", lambda s: s["v"]))
            .select(*keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    folded.alias(out)))


def window_process(df: DataFrame, keys: Sequence[str], time_col: str, size_ms: int,
                   fn: Callable, schema: StructType | str) -> DataFrame:
    """Run a caller's whole-window function over keyed tumbling windows.

    Rows are hash-partitioned by (keys, window) and sorted, so each window's
    rows are contiguous in one task. ``fn(pandas_rows)`` is called with one
    or more *complete* windows at a time (columns: the input's, plus
    ``window_start_ms`` and ``window_end_ms``) and returns a pandas DataFrame
    of any number of rows, usually one per window via ``groupby``. Calls are
    batched, so small windows cost no per-window task or Arrow round trip.
    A window carried from one Arrow batch into the next is never split.
    """
    import pandas as pd

    start = (F.floor(F.col(time_col) / F.lit(size_ms)) * F.lit(size_ms)).cast("bigint")
    group = [*keys, "window_start_ms"]
    framed = (df.withColumn("window_start_ms", start)
              .withColumn("window_end_ms", start + F.lit(size_ms)))
    parted = framed.repartition(*group).sortWithinPartitions(*group)

    def run(batches):
        carry = None
        for pdf in batches:
            if carry is not None and len(carry):
                pdf = pd.concat([carry, pdf], ignore_index=True)
            if not len(pdf):
                continue
            last = pdf[group].iloc[-1]
            tail = (pdf[group] == last).all(axis=1)
            carry = pdf[tail]
            done = pdf[~tail]
            if len(done):
                yield fn(done)
        if carry is not None and len(carry):
            yield fn(carry)

    return parted.mapInPandas(run, schema)


def count_window_sums(df: DataFrame, keys: Sequence[str], order: Sequence[Column], value: str,
                      size: int, slide: int | None = None, aggs: Sequence[Column] = ()) -> DataFrame:
    """Count windows over any values, per key in ``order``.

    ``aggs`` are further aggregates of each tumbling window's rows.

    Tumbling (``slide`` None): one row per full window of ``size`` rows,
    numbered from 1, with the sum of ``value``; a partial last window is
    never emitted. Sliding: every ``slide`` rows (ordinal k = slide, 2 slide,
    ... up to the key's row count), the sum over the last ``size`` rows up to
    k; early windows are short. Each row's ordinal comes from the blocked
    running count, so a hot key is not ordered in one task; each row feeds
    at most ``ceil(size / slide)`` windows.
    """
    from eventide.operators.scans import running_aggregate

    keys = list(keys)
    ranked = running_aggregate(df, keys, order, {"_ord": ("count", F.lit(1))})
    if slide is None:
        numbered = ranked.withColumn("window_no", F.floor((F.col("_ord") - 1) / size) + 1)
        return (numbered.groupBy(*keys, "window_no")
                .agg(F.sum(value).alias("sum"), *aggs, F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") == size).drop("_n")
                .withColumn("window_no", F.col("window_no").cast("bigint")))
    first = (F.ceil(F.col("_ord") / F.lit(slide)) * F.lit(slide)).cast("bigint")
    last = (F.floor((F.col("_ord") + F.lit(size - 1)) / F.lit(slide)) * F.lit(slide)).cast("bigint")
    spread = ranked.select(*keys, value, F.explode(F.sequence(first, last, F.lit(slide).cast("bigint")))
                           .alias("ordinal"))
    totals = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    sums = spread.groupBy(*keys, "ordinal").agg(F.sum(value).alias("sum"))
    return sums.join(totals, keys).where(F.col("ordinal") <= F.col("_rows")).drop("_rows")

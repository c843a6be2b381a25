"""Row expansion: turn each input row into any number of output rows.

``explode_range`` makes a row per number of a range, however long. For
other expansions there are two forms of the same operator:

* ``expand_with_column``: the caller gives an array-of-struct Column built
  from built-in expressions; rows are produced by ``inline`` on the JVM.
* ``expand_with_pandas``: the caller gives Python code working on a pandas
  batch of rows (vectorised); Spark runs it per Arrow batch in each task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventide.session import shuffle_width

RANGE_CHUNK = 65_536


def explode_range(df: DataFrame, first: Column, last: Column, out: str, step: int = 1,
                  spread: bool = False, chunk: int = RANGE_CHUNK) -> DataFrame:
    """One row per number ``first``, ``first + step``, ... up to ``last``, in column ``out``.

    An empty range gives no row. A range is cut into chunks, and those into
    smaller ones, so no array holds more than ``chunk`` numbers for ranges of
    up to ``chunk ** 3``. With ``spread`` the chunks are dealt over all tasks
    first: use it where a few rows have very long ranges.
    """
    def numbers(low: Column, width: int, by: int) -> Column:
        high = F.least(F.col("_range_n"), low + F.lit(width - 1))
        return F.explode(F.sequence(low, high, F.lit(by).cast("bigint")))

    zero = F.lit(0).cast("bigint")
    chunks = (df.withColumn("_range_n", F.floor((last - first) / F.lit(step)).cast("bigint"))
              .withColumn("_range_0", first.cast("bigint")).where("_range_n >= 0")
              .withColumn("_range_i", numbers(zero, chunk ** 3, chunk ** 2))
              .withColumn("_range_i", numbers(F.col("_range_i"), chunk ** 2, chunk)))
    if spread:
        chunks = chunks.repartition(shuffle_width(df.sparkSession), *chunks.columns)
    return (chunks.withColumn("_range_i", numbers(F.col("_range_i"), chunk, 1))
            .withColumn(out, F.col("_range_0") + F.col("_range_i") * F.lit(step))
            .drop("_range_n", "_range_0", "_range_i"))


def expand_with_column(df: DataFrame, keep: Sequence[str], items: Column) -> DataFrame:
    """One output row per element of ``items`` (array of structs), with the
    ``keep`` columns repeated and the struct's fields as columns."""
    return df.select(*keep, F.inline(items))


def expand_with_pandas(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame],
                       schema: StructType | str) -> DataFrame:
    """Apply ``fn`` to every Arrow batch of rows; it may return any number of
    rows per input row, matching ``schema``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = fn(pdf)
            if len(out):
                yield out

    return df.mapInPandas(run, schema)

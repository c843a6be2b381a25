"""A caller's own aggregate, computed in parts that are merged.

An aggregate is made of four functions on an accumulator, which is a tuple of plain values:
``create`` an empty one, ``add`` rows to it, ``merge`` two of them, and ``finish`` it. Rows are added
where they are read, so only accumulators are shuffled: at most one per group and
``FLUSH_ROWS`` rows of input. No group is ever collected.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

FLUSH_ROWS = 500_000


class Aggregate(Protocol):
    state: str  #: DDL of the accumulator's fields, in order
    result: str  #: DDL of what ``finish`` returns

    def create(self) -> tuple: ...

    def add(self, acc: tuple, rows: pd.DataFrame) -> tuple: ...

    def merge(self, a: tuple, b: tuple) -> tuple: ...

    def finish(self, acc: tuple) -> tuple: ...


def aggregate_by(df: DataFrame, keys: Sequence[str], aggregate: Aggregate) -> DataFrame:
    """One row per group of ``keys`` with the fields that ``aggregate.finish`` returns.

    ``merge`` must give the same result however the rows were divided. NULL keys are groups of their own.
    """
    keys = list(keys)
    key_fields = [df.schema[k] for k in keys]
    state = StructType([*key_fields, *StructType.fromDDL(aggregate.state)])
    result = StructType([*key_fields, *StructType.fromDDL(aggregate.result)])

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []

        def accumulators() -> pd.DataFrame:
            rows = pd.concat(held, ignore_index=True)
            return pd.DataFrame([(*key, *aggregate.add(aggregate.create(), group))
                                 for key, group in rows.groupby(keys, sort=False, dropna=False)], columns=state.names)

        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= FLUSH_ROWS:
                yield accumulators()
                held.clear()
        if sum(map(len, held)):
            yield accumulators()

    def merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, acc = None, None
        for batch in batches:
            done = []
            for row in batch.astype(object).where(batch.notna(), None).itertuples(index=False, name=None):
                if acc is not None and row[:len(keys)] == key:
                    acc = aggregate.merge(acc, row[len(keys):])
                    continue
                if acc is not None:
                    done.append((*key, *aggregate.finish(acc)))
                key, acc = row[:len(keys)], row[len(keys):]
            if done:
                yield pd.DataFrame(done, columns=result.names)
        if acc is not None:
            yield pd.DataFrame([(*key, *aggregate.finish(acc))], columns=result.names)

    return (df.mapInPandas(partial, state).repartition(*keys).sortWithinPartitions(*keys).mapInPandas(merged, result))

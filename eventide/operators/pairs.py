"""Pairs of rows of one key that a condition on both of them picks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

SPAN = 8  #: length of a span, in bounds
CHUNK_ROWS = 200_000

#: Column types that keep NULL apart from NaN and know all of pandas' operators.
NULLABLE = {pa.int8(): pd.Int8Dtype(), pa.int16(): pd.Int16Dtype(), pa.int32(): pd.Int32Dtype(), pa.int64(): pd.Int64Dtype(),
            pa.float32(): pd.Float32Dtype(), pa.float64(): pd.Float64Dtype(), pa.bool_(): pd.BooleanDtype(), pa.string(): pd.StringDtype()}


class Rows:
    """Some rows of a table: ``rows[name]`` is a column as a pandas Series, with NULLs as SQL treats them."""

    def __init__(self, columns: dict[str, pd.api.extensions.ExtensionArray], at: np.ndarray):
        self.columns, self.at = columns, at

    def __getitem__(self, name: str) -> pd.Series:
        return pd.Series(self.columns[name].take(self.at))


Condition = Callable[[Rows, Rows], pd.Series]


def _changes(table: pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Whether each row but the first differs from the row before it."""
    changed = np.zeros(max(table.num_rows - 1, 0), bool)
    for name in columns:
        codes = table[name].combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy()
        changed |= codes[1:] != codes[:-1]
    return changed


def _whole_groups(batches: Iterator[pa.RecordBatch], columns: Sequence[str]) -> Iterator[pa.Table]:
    """Sorted batches as larger tables that never cut through rows equal in ``columns``."""
    held, size, limit = [], 0, CHUNK_ROWS
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size < limit:
            continue
        table = pa.Table.from_batches(held)
        cuts = np.flatnonzero(_changes(table, columns))
        cut = int(cuts[-1]) + 1 if len(cuts) else 0
        if cut:
            yield table.slice(0, cut).combine_chunks()
        held = table.slice(cut).combine_chunks().to_batches()
        size -= cut
        limit = max(CHUNK_ROWS, 2 * size)
    if size:
        yield pa.Table.from_batches(held).combine_chunks()


def _greatest(values: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """The row with the greatest value in each run of 1, 2, 4, ... rows, and where the runs of each length begin."""
    values = np.where(np.isnan(values), -np.inf, values)
    levels = [np.arange(len(values))]
    while len(levels[-1]) > 1:
        even, odd = levels[-1][::2], levels[-1][1::2]
        top = even.copy()
        top[:len(odd)] = np.where(values[odd] > values[even[:len(odd)]], odd, even[:len(odd)])
        levels.append(top)
    return np.concatenate(levels), [0, *np.cumsum([len(x) for x in levels])[:-1].tolist()]


def _first_fits(first: np.ndarray, start: np.ndarray, near: Callable, fits: Callable, greatest) -> np.ndarray:
    """For each row of ``first``, the first row from ``start`` on that fits it while rows are ``near``; else -1.

    All rows search side by side. A row that fails is passed by; with ``greatest``, the run of rows
    that it is the greatest of is passed at once, so a search takes a logarithmic number of steps.
    """
    tops, begins = greatest or (np.arange(near.rows), [0])
    begins = np.array(begins)
    found, at, level, open_ = np.full(len(first), -1), start.copy(), np.zeros(len(first), np.int64), np.arange(len(first))
    while True:
        open_ = open_[near(first[open_], at[open_])]
        if not len(open_):
            return found
        here, size = at[open_], level[open_]
        fit = fits(first[open_], tops[begins[size] + (here >> size)])
        done = fit & (size == 0)
        found[open_[done]] = here[done]
        beyond = here + np.where(fit, 0, 1 << size)
        longer = ~fit & (size + 1 < len(begins)) & (beyond & ((2 << size) - 1) == 0)
        at[open_], level[open_] = beyond, size + longer - (fit & ~done)
        open_ = open_[~done]


class _Near:
    """Whether rows are of one group and less than the bound apart."""

    def __init__(self, group: np.ndarray, time: np.ndarray, within):
        self.group, self.time, self.within, self.rows = group, time, within, len(group)

    def __call__(self, first: np.ndarray, then: np.ndarray) -> np.ndarray:
        inside = then < self.rows
        then = np.where(inside, then, 0)
        return inside & (self.group[then] == self.group[first]) & (self.time[then] - self.time[first] < self.within)


def first_later_match(df: DataFrame, keys: Sequence[str], time: str, tie: str, within: int,
                      condition: Condition, rising: str | None = None) -> DataFrame:
    """Each row (``first``) with the first later row of its key that fits it (``then``).

    ``condition(first, then)`` may be any condition on two rows. It gets many pairs at once, each side as columns
    (``first["v"]``, a pandas Series), and rows in between that don't fit are skipped.
    ``then`` comes after ``first`` by (``time``, ``tie``) and less than ``within`` units of ``time`` later.
    Rows without a match are left out, and so are rows with a NULL key or time. Equal rows give one.

    Without ``rising``, a row is compared with each later one up to its match. ``rising`` names a numeric column of
    ``then`` for which the condition, where it holds, also holds for every greater value whatever the other
    columns are. Runs of rows are then skipped by their greatest value, so dense keys cost little more than others.

    Rows are shuffled once, by key and span of time; those of a span's start also go to the span before.
    A key is thus spread over as many tasks as it has spans.
    """
    keys, length = list(keys), SPAN * within
    groups = [*keys, "_span"]
    into = F.pmod(F.col(time), F.lit(length))
    span = F.col(time) - into
    spread = df.where(" and ".join(f"`{c}` is not null" for c in [*keys, time])).withColumn(
        "_span", F.explode(F.when(into < within, F.array(span, span - length)).otherwise(F.array(span))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, groups):
            rows = table.drop_columns("_span")
            columns = {c: rows[c].to_pandas(types_mapper=lambda t: NULLABLE.get(t, pd.ArrowDtype(t))).array for c in rows.column_names}
            group = np.concatenate([[0], np.cumsum(_changes(table, groups))])
            times = table[time].to_numpy()
            ends = np.flatnonzero(np.append(_changes(table, [*groups, time, tie]), True)) + 1
            level = np.diff(ends, prepend=0)  # rows level with each other: none is later
            later, level = np.repeat(ends, level), np.repeat(level, level)
            own = times - table["_span"].to_numpy() < length
            again = np.flatnonzero(own & (level > 1))
            own[again[pd.Series(map(repr, rows.take(again).to_pylist()), dtype=object).duplicated()]] = False
            first = np.flatnonzero(own)

            def fits(a: np.ndarray, b: np.ndarray) -> np.ndarray:
                return pd.array(condition(Rows(columns, a), Rows(columns, b)), "boolean").to_numpy(bool, na_value=False)

            greatest = _greatest(rows[rising].to_numpy().astype(float)) if rising else None
            then = _first_fits(first, later[first], _Near(group, times, within), fits, greatest)
            first, then = first[then >= 0], then[then >= 0]
            for a in range(0, len(first), 10_000):
                sides = [rows.take(x[a:a + 10_000]).combine_chunks().to_batches()[0].to_struct_array() for x in (first, then)]
                yield pa.RecordBatch.from_arrays(sides, names=["first", "then"])

    return (spread.repartition(*groups).sortWithinPartitions(*groups, time, tie)
            .mapInArrow(search, StructType([StructField("first", df.schema), StructField("then", df.schema)])))

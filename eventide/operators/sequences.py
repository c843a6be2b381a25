"""Per-key sequence detection over ordered rows.

The core is ``next_match``: for every row, the first later row of the same
key that satisfies a condition (or simply the next row). Patterns are built
on it:

* ``followed_by``: a start eventually followed by an end, other rows skipped;
  several starts may share one end; an optional time bound.
* ``next_follows``: a start whose very next row is an end.
* ``not_next``: a start whose very next row exists and is not an end.
* ``timed_out``: starts that found no end within the bound.
* ``stages_reached``: how far a start gets through a list of further stages.

Inside a block the lookup is a window: ``last(..., ignorenulls)`` over the
following rows in descending order, which is linear where a forward-looking
frame would be quadratic. Across blocks it reads the first candidate of the
nearest later block from a per-(key, block) summary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.blocks import BLOCK, add_blocks


def next_match(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
               payload: Sequence[str], when: Column | None = None, into: str = "nxt",
               block_key: Column | None = None, n_blocks: int | None = None) -> DataFrame:
    """Add struct column ``into`` holding ``payload`` of the matched later row.

    The match is the first row after this one, in ``order`` within the same
    ``keys``, for which ``when`` holds; with ``when=None`` it is the very next
    row. NULL when there is none. ``order`` should be total within a key.
    """
    keys = list(keys)
    order_names = [f"_o{i}" for i in range(len(order))]
    base = df
    for name, col in zip(order_names, order):
        base = base.withColumn(name, col)
    blocked = add_blocks(base, block_key if block_key is not None else F.col(order_names[0]),
                         n_blocks)
    part = keys + [BLOCK]
    record = F.struct(*[F.col(c).alias(c) for c in payload])
    candidate = record if when is None else F.when(when, record)

    asc = [F.col(n).asc() for n in order_names]
    desc = [F.col(n).desc() for n in order_names]
    if when is None:
        inside = F.lead(record).over(Window.partitionBy(*part).orderBy(*asc))
    else:
        following = Window.partitionBy(*part).orderBy(*desc).rowsBetween(
            Window.unboundedPreceding, -1)
        inside = F.last(candidate, ignorenulls=True).over(following)
    blocked = blocked.withColumn("_inside", inside)

    ranked = F.struct(*[F.col(n).alias(n) for n in order_names], record.alias("r"))
    firsts = blocked.groupBy(*part).agg(
        F.min(ranked if when is None else F.when(when, ranked)).alias("_first"))
    later_blocks = Window.partitionBy(*keys).orderBy(F.col(BLOCK).desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    later = firsts.select(*part, F.last(F.col("_first.r"), ignorenulls=True)
                          .over(later_blocks).alias("_later"))
    if not keys:
        later = F.broadcast(later)
    out = blocked.join(later, on=part, how="left").withColumn(
        into, F.coalesce(F.col("_inside"), F.col("_later")))
    return out.drop(BLOCK, "_inside", "_later", *order_names)


def _exact(kind_col: str, value: str) -> Column:
    return F.coalesce(F.col(kind_col) == F.lit(value), F.lit(False))


def followed_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column], kind_col: str,
                start: str, end: str, payload: Sequence[str], time_col: str | None = None,
                within_us: int | None = None, block_key: Column | None = None) -> DataFrame:
    """Start rows with ``m``: the first later end row of the key (NULL if none or
    not strictly within ``within_us`` of the start's ``time_col``)."""
    fields = list(dict.fromkeys([*payload, *([time_col] if time_col else [])]))
    found = next_match(df, keys, order, fields, when=_exact(kind_col, end), into="m",
                       block_key=block_key)
    starts = found.where(_exact(kind_col, start))
    if within_us is not None and time_col is not None:
        in_time = (F.unix_micros(F.col(f"m.{time_col}"))
                   < F.unix_micros(F.col(time_col)) + F.lit(within_us))
        starts = starts.withColumn("m", F.when(in_time, F.col("m")))
    return starts


def next_follows(df: DataFrame, keys: Sequence[str], order: Sequence[Column], kind_col: str,
                 start: str, payload: Sequence[str],
                 block_key: Column | None = None) -> DataFrame:
    """Start rows with ``m``: the key's very next row (NULL at the key's end)."""
    fields = list(dict.fromkeys([*payload, kind_col]))
    found = next_match(df, keys, order, fields, when=None, into="m", block_key=block_key)
    return found.where(_exact(kind_col, start))


def stages_reached(df: DataFrame, keys: Sequence[str], order: Sequence[Column], stages: Sequence[Column],
                   time_col: str, within_us: int) -> DataFrame:
    """Rows that satisfy the first of ``stages``, with ``reached``: how many further stages followed in turn.

    Each stage is met by a later row of the key than the one before it, less than ``within_us``
    after the start; rows in between are skipped. Taking the first row for each stage
    never loses a longer sequence, so the stages are looked up from the last to the second:
    a row that meets one stage already knows the first row for the next.
    """
    times, found = [], df
    for number in range(len(stages) - 1, 0, -1):
        found = next_match(found, keys, order, [time_col, *times[-1:]], when=F.coalesce(stages[number], F.lit(False)), into=f"_s{number}")
        found = found.drop(*times)
        times = [f"_s{number}"]
    starts = found.where(stages[0])
    limit, reached, at = F.unix_micros(time_col) + within_us, F.lit(0), ""
    for number in range(1, len(stages)):
        at = f"{at}.{f'_s{number}'}".lstrip(".")
        reached = reached + F.coalesce(F.unix_micros(F.col(f"{at}.{time_col}")) < limit, F.lit(False)).cast("int")
    return starts.withColumn("reached", reached).drop(*times)

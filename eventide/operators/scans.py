"""Running aggregates in a given order, per key or over a whole table.

``running_aggregate`` gives each row the sum, count or maximum of a value
over the rows of its key that come before it (and, if inclusive, itself).
It works per (key, block): a window inside the block, plus the total of all
earlier blocks of the key, read from a per-(key, block) summary. A hot key
is spread over all blocks, so no task holds more than about one block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.blocks import BLOCK, add_blocks

_AGGS = {"sum": F.sum, "max": F.max, "count": F.count}


def running_aggregate(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                      aggs: dict[str, tuple[str, Column]], inclusive: bool = True,
                      block_key: Column | None = None,
                      n_blocks: int | None = None) -> DataFrame:
    """Add one column per entry of ``aggs``: ``name -> (kind, value)``.

    ``kind`` is ``sum``, ``count`` (non-NULL values) or ``max``. ``order``
    must be a total order within a key for the result to be deterministic;
    ``block_key`` (default: the first order column) must not decrease along
    it. With ``inclusive=False`` the row itself is excluded.
    """
    keys = list(keys)
    blocked = add_blocks(df, block_key if block_key is not None else order[0], n_blocks)
    part = keys + [BLOCK]
    end = 0 if inclusive else -1
    inside = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)

    tmp = {name: f"_in_{i}" for i, name in enumerate(aggs)}
    for name, (kind, value) in aggs.items():
        blocked = blocked.withColumn(tmp[name], _AGGS[kind](value).over(inside))

    totals = blocked.groupBy(*part).agg(
        *[_AGGS[kind](value).alias(f"_tot_{i}") for i, (kind, value) in enumerate(aggs.values())])
    earlier = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    prior_cols = []
    for i, (kind, _) in enumerate(aggs.values()):
        roll = F.max if kind == "max" else F.sum
        prior_cols.append(roll(f"_tot_{i}").over(earlier).alias(f"_pri_{i}"))
    prior = totals.select(*part, *prior_cols)
    if not keys:
        # One row per block, at most MAX_BLOCKS rows: safe to broadcast.
        prior = F.broadcast(prior)
    joined = blocked.join(prior, on=part, how="left")

    out = joined
    for i, (name, (kind, _)) in enumerate(aggs.items()):
        here, before = F.col(tmp[name]), F.col(f"_pri_{i}")
        if kind == "max":
            combined = F.greatest(here, before)
        elif kind == "count":
            combined = here + F.coalesce(before, F.lit(0))
        else:
            combined = F.when(here.isNull() & before.isNull(), F.lit(None)).otherwise(
                F.coalesce(here, F.lit(0)) + F.coalesce(before, F.lit(0)))
        out = out.withColumn(name, combined)
    drop = [BLOCK, *tmp.values(), *[f"_pri_{i}" for i in range(len(aggs))]]
    return out.drop(*drop)

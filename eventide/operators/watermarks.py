"""Event-time watermarks and the late-row rule, in batch form.

A streaming job advances its watermark as rows arrive. The batch form makes
that exact and deterministic: in arrival order, a row's watermark is the
largest event time among strictly earlier rows minus the out-of-order bound
(NULL before the first row). With a marker condition only marker rows
advance it. One watermark serves all keys.

A row is late for a windowed aggregate when its window has closed: the
window's last instant (end minus one) is at or behind the row's watermark.
Being behind the watermark alone is not enough.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.scans import running_aggregate


def with_watermark_ms(df: DataFrame, event_ms: Column, arrival: Sequence[Column],
                      bound_ms: int, marker: Column | None = None,
                      out: str = "watermark_ms") -> DataFrame:
    """Add ``out``: max event time of strictly earlier rows (markers only, if
    given) minus ``bound_ms``; NULL when no such row came before."""
    value = event_ms if marker is None else F.when(marker, event_ms)
    scanned = running_aggregate(df, keys=[], order=arrival, aggs={"_seen": ("max", value)},
                                inclusive=False)
    return scanned.withColumn(out, (F.col("_seen") - F.lit(bound_ms)).cast("bigint")).drop("_seen")


def behind(event_ms: Column, watermark_ms: Column) -> Column:
    """True when the watermark exists and the event time is at or behind it."""
    return F.coalesce(event_ms <= watermark_ms, F.lit(False))


def tumbling_end_ms(event_ms: Column, size_ms: int) -> Column:
    """Exclusive end of the epoch-aligned ``size_ms`` window holding ``event_ms``."""
    return ((F.floor(event_ms / F.lit(size_ms)) + 1) * F.lit(size_ms)).cast("bigint")


def late_for_window(window_end_ms: Column, watermark_ms: Column) -> Column:
    return F.coalesce(window_end_ms - 1 <= watermark_ms, F.lit(False))


def with_late_flag(df: DataFrame, event_ms: Column, arrival: Sequence[Column], bound_ms: int,
                   window_ms: int) -> DataFrame:
    """Add ``watermark_ms``, ``window_end_ms`` and ``late`` for tumbling windows."""
    marked = with_watermark_ms(df, event_ms, arrival, bound_ms)
    return (marked.withColumn("window_end_ms", tumbling_end_ms(event_ms, window_ms))
            .withColumn("late", late_for_window(F.col("window_end_ms"), F.col("watermark_ms"))))

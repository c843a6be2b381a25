"""Streaming sequence detection with keyed state (``applyInPandasWithState``).

Each job keeps, per key, only what later rows can still use, in Spark's
state store (checkpointed with the query), and sets an event-time timeout
so that state is decided and dropped once the watermark passes it:

* ``followed_by_stream``: open A events and the C events that may still end
  them. An A is decided when the watermark (largest time seen minus the
  wait) reaches its time plus the bound, so events arriving out of order
  within the wait are placed in (time, seq) order first.
* ``short_trip_stream``: the ride's previous mark, kept while it is a start
  younger than the arrival bound.

A key is split by time into parts as long as the bound, and each row that may end a
match also goes to the part before its own. So a match lies within one part. The parts of
all keys are dealt out over ``SLOTS`` groups for every ``SPAN`` parts of time, and a group
keeps the open rows of its parts in one state. A key with a large share of all rows is
spread over many groups, and many keys with few rows each need few calls.

End of input: a row far in the future moves the watermark past everything,
so every pending key times out and is decided. The pandas functions work
on epoch integers; the timestamp columns stay only to carry the watermark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventide.streaming.sinks import BatchFolderSink


SLOTS = 32
SPAN = 720
STATE = "rows binary"  #: the open rows of a group as an Arrow stream


def _dealt_out(rows: DataFrame, key: str) -> GroupedData:
    """Rows of one ``key`` and ``part`` in one group, together with other keys and parts."""
    return (rows.withColumn("slot", F.pmod(F.xxhash64(key, "part"), F.lit(SLOTS))).withColumn("span", F.floor(F.col("part") / SPAN))
            .groupBy("slot", "span"))


def _with_open_rows(state: GroupState, new: pd.DataFrame) -> pd.DataFrame:
    """The group's open rows, then its new ones."""
    if not state.exists:
        return new
    held = pa.ipc.open_stream(bytes(state.get[0])).read_pandas()
    return pd.concat([held, new[held.columns]], ignore_index=True) if len(new) else held


def _keep_open(state: GroupState, rows: pd.DataFrame, time: str, bound_us: int, now: int) -> None:
    """Keep the rows less than the bound behind the watermark ``now``, and wake the group when the first of them is due.

    A row that old can neither start nor end a match that is still undecided.
    """
    rows = rows[rows[time] + bound_us > now]
    if len(rows):
        table, out = pa.Table.from_pandas(rows, preserve_index=False), pa.BufferOutputStream()
        with pa.ipc.new_stream(out, table.schema) as stream:
            stream.write_table(table)
        state.update((out.getvalue().to_pybytes(),))
        state.setTimeoutTimestamp(int(rows[time].min() + bound_us) // 1000 + 1)
    elif state.exists:
        state.remove()


def _same_part(rows: pd.DataFrame, key: str, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    keys, parts = rows[key].to_numpy(), rows["part"].to_numpy()
    return (keys[a] == keys[b]) & (parts[a] == parts[b])


def _frames(rows: Iterator[pd.DataFrame]) -> pd.DataFrame:
    """The group's new rows as one frame; no copy when they came in one batch."""
    parts = [p for p in rows if len(p)]
    if len(parts) == 1:
        return parts[0]
    return pd.concat(parts, ignore_index=True) if parts else pd.DataFrame()


def _placed(rows: Iterator[pd.DataFrame], state: GroupState, time: str) -> pd.DataFrame:
    """The group's open and new events, each id and part in order; rows without a kind only move the clock."""
    new = pd.DataFrame() if state.hasTimedOut else _frames(rows)
    if len(new):
        new = new[new["kind"].notna()].drop(columns=["slot", "span", "ts", "arrival_ts"], errors="ignore")
    held = _with_open_rows(state, new)
    if not len(held):
        return pd.DataFrame({c: np.empty(0, "int64") for c in ("id", "part", "seq", "kind", "value", time)})
    return held.astype({"id": "int64", "seq": "int64", time: "int64"}).sort_values(["id", "part", time, "seq"], ignore_index=True)


def _next_of(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The positions that have a later end, with the first such end of each."""
    place = np.searchsorted(ends, starts, side="right")
    found = place < len(ends)
    return starts[found], ends[place[found]]


def _arrows(first: pd.Series, last: pd.Series) -> np.ndarray:
    """``first => last``, None where either is missing."""
    first, last = first.to_numpy(object), last.to_numpy(object)
    known = ~(pd.isna(first) | pd.isna(last))
    return np.where(known, np.where(known, first, "") + np.full(len(first), " => ", object) + np.where(known, last, ""), None)


# ---------------------------------------------------------------- followed_by

FOLLOWED_OUT = "id long, start_seq long, end_seq long, matched string"


def followed_by_stream(events: DataFrame, bound_ms: int = 5_000, wait: str = "2 minutes",
                       start: str = "A", end: str = "C") -> DataFrame:
    """Streaming form of ``followed_by`` on (id, seq, kind, value, ts)."""
    bound_us = bound_ms * 1000
    part = F.floor(F.unix_micros("ts") / F.lit(bound_us))
    prepared = (events.where(F.col("kind").isin(start, end) | F.col("kind").isNull())
                .select("id", "seq", "kind", "value", "ts", F.unix_micros("ts").alias("ts_us"),
                        F.explode(F.when(F.col("kind") == end, F.array(part, part - 1)).otherwise(F.array(part))).alias("part"))
                .withWatermark("ts", wait))

    def step(key, rows: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        held, now = _placed(rows, state, "ts_us"), state.getCurrentWatermarkMs() * 1000
        ts, is_start = held["ts_us"].to_numpy(), (held["kind"] == start).to_numpy()
        first, last = _next_of(np.flatnonzero(is_start & (ts + bound_us <= now)), np.flatnonzero(~is_start))
        in_time = _same_part(held, "id", first, last) & (ts[last] < ts[first] + bound_us)
        first, last = held.iloc[first[in_time]], held.iloc[last[in_time]]
        _keep_open(state, held, "ts_us", bound_us, now)
        if len(first):
            yield pd.DataFrame({"id": first["id"].to_numpy(), "start_seq": first["seq"].to_numpy(), "end_seq": last["seq"].to_numpy(),
                                "matched": _arrows(first["value"], last["value"])})

    return _dealt_out(prepared, "id").applyInPandasWithState(
        step, FOLLOWED_OUT, STATE, "append", GroupStateTimeout.EventTimeTimeout)


# --------------------------------------------------------------------- alarms

ALARM_OUT = "start_seq long, id long, outcome string, end_seq long, decided_at timestamp"


def alarm_stream(signals: DataFrame, bound_ms: int = 5_000, start: str = "A", end: str = "C") -> DataFrame:
    """Each start with its outcome: ``matched`` by the first end of its id to arrive in time, or ``alarm``.

    The clock is ``arrival_ts``. A row without a kind only moves the clock, so a live job adds
    such rows from a timer (Spark's ``rate`` source), and an alarm never waits for the next signal.
    """
    bound_us = bound_ms * 1000
    part = F.floor(F.unix_micros("arrival_ts") / F.lit(bound_us))
    prepared = (signals.where(F.col("kind").isin(start, end) | F.col("kind").isNull())
                .select("id", "seq", "kind", "arrival_ts", F.unix_micros("arrival_ts").alias("us"),
                        F.explode(F.when(F.col("kind") == end, F.array(part, part - 1)).otherwise(F.array(part))).alias("part"))
                .withWatermark("arrival_ts", "1 millisecond"))  # rows at the watermark itself count as late

    def step(key, rows: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        held, now = _placed(rows, state, "us"), state.getCurrentWatermarkMs() * 1000
        us, is_start = held["us"].to_numpy(), (held["kind"] == start).to_numpy()
        due = np.flatnonzero(is_start & (us + bound_us <= now))
        first, last = _next_of(due, np.flatnonzero(~is_start))
        end_of = pd.Series(last, first, dtype="int64")[_same_part(held, "id", first, last) & (us[last] < us[first] + bound_us)]
        _keep_open(state, held, "us", bound_us, now)
        if len(due):
            ends = end_of.reindex(due)
            found = ends.notna().to_numpy()
            at = np.where(found, us[ends.fillna(0).astype("int64")], us[due] + bound_us)
            yield pd.DataFrame({
                "start_seq": held["seq"].to_numpy()[due], "id": held["id"].to_numpy()[due], "outcome": np.where(found, "matched", "alarm"),
                "end_seq": pd.array(np.where(found, held["seq"].to_numpy()[ends.fillna(0).astype("int64")], 0), "Int64").copy(),
                "decided_at": pd.to_datetime(at, unit="us")}).assign(end_seq=lambda d: d["end_seq"].where(found))

    return _dealt_out(prepared, "id").applyInPandasWithState(
        step, ALARM_OUT, STATE, "append", GroupStateTimeout.EventTimeTimeout)


class AlarmSink:
    """Matches as the main output (``matches``), alarms beside them (``alarms``)."""

    def __init__(self, folder: str):
        self.matches, self.alarms = BatchFolderSink(f"{folder}/matches"), BatchFolderSink(f"{folder}/alarms")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        self.matches(batch.where("outcome = 'matched'"), batch_id)
        self.alarms(batch.where("outcome = 'alarm'"), batch_id)
        batch.unpersist()


# ---------------------------------------------------------------- short trips

TRIP_OUT = "ride_id long, start_seq long, end_seq long, label string"


def short_trip_stream(marks: DataFrame, arrival_bound_ms: int = 5_000,
                      short_minutes: int = 120, wait: str = "1 minute") -> DataFrame:
    """Streaming form of ``short_trips`` on timed marks (``event_time`` set).

    ``arrival_ts`` is the processing-time clock; a pending start expires
    ``arrival_bound_ms`` after its arrival. Rows of one instant may come in
    several batches, up to ``wait`` behind the newest row.
    """
    bound_us = arrival_bound_ms * 1000
    part = F.floor(F.unix_micros("arrival_ts") / F.lit(bound_us))
    prepared = (marks.select("ride_id", "seq", "kind", "arrival_ts",
                             F.unix_micros("event_time").alias("event_us"),
                             F.unix_micros("arrival_ts").alias("arrival_us"),
                             F.posexplode(F.array(part, part - 1)).alias("copy", "part"))
                .withWatermark("arrival_ts", wait))

    def step(key, rows: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        new = pd.DataFrame() if state.hasTimedOut else _frames(rows)
        if len(new):
            # Only a part's own starts count; rows of the next part can end them.
            new = new.assign(open=(new["kind"] == "S") & (new["copy"] == 0), new=True, event_us=new["event_us"].astype("float"))
            new = new[["ride_id", "part", "new", "arrival_us", "seq", "kind", "event_us", "open"]]
        marks = _with_open_rows(state, new)
        if not len(marks):
            return
        marks = marks.sort_values(["ride_id", "part", "new", "arrival_us", "seq"], ignore_index=True)
        at = np.arange(len(marks) - 1)
        at = at[_same_part(marks, "ride_id", at, at + 1)]
        first, then = marks.iloc[at].reset_index(drop=True), marks.iloc[at + 1].reset_index(drop=True)
        latest = marks.drop(index=at)
        minutes = np.trunc((then["event_us"] - first["event_us"]) / 60_000_000)
        found = (first["open"] & (then["kind"] == "E") & (then["arrival_us"] < first["arrival_us"] + bound_us)
                 & (minutes < short_minutes))  # false where a time is missing
        _keep_open(state, latest[latest["open"]].assign(new=False), "arrival_us", bound_us, state.getCurrentWatermarkMs() * 1000)
        if found.any():
            yield pd.DataFrame({"ride_id": first["ride_id"][found], "start_seq": first["seq"][found], "end_seq": then["seq"][found],
                                "label": "short " + minutes[found].astype("int64").astype(str)})

    return _dealt_out(prepared, "ride_id").applyInPandasWithState(
        step, TRIP_OUT, STATE, "append", GroupStateTimeout.EventTimeTimeout)


# ------------------------------------------------------- arrival-order pairs

PAIR_OUT = "id int, start_file string, start_line long, matched string"
PAIR_STATE = "files array<string>, lines array<long>, vals array<string>"


def followed_by_in_arrival(rows: DataFrame, start: str = "A", end: str = "C") -> DataFrame:
    """Streaming A-then-C per id with no time bound, rows ordered by
    (file_name, line_no): files arrive whole and in name order.

    State per id: the open A rows. A C closes all of them; an A that never
    meets a C stays open and emits nothing.
    """
    prepared = rows.where(F.col("kind").isin(start, end)).select(
        "id", "file_name", "line_no", "kind", "value")

    def step(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        new = _frames(batches)
        if not len(new):
            return
        rows = new.sort_values(["file_name", "line_no"])[["file_name", "line_no", "kind", "value"]]
        if state.exists:
            files, lines, vals = (list(x) for x in state.get)
            rows = pd.concat([pd.DataFrame({"file_name": files, "line_no": lines, "kind": start, "value": vals}), rows])
        is_start = (rows["kind"] == start).to_numpy()
        first, last = _next_of(np.flatnonzero(is_start), np.flatnonzero(~is_start))
        ends = np.flatnonzero(~is_start)
        still_open = rows.iloc[ends[-1] + 1 if len(ends) else 0:]
        if len(still_open):
            state.update(tuple(still_open[c].tolist() for c in ("file_name", "line_no", "value")))
        elif state.exists:
            state.remove()
        if len(first):
            first, last = rows.iloc[first], rows.iloc[last]
            yield pd.DataFrame({"id": key[0], "start_file": first["file_name"].to_numpy(), "start_line": first["line_no"].to_numpy(),
                                "matched": _arrows(first["value"], last["value"])})

    return prepared.groupBy("id").applyInPandasWithState(
        step, PAIR_OUT, PAIR_STATE, "append", GroupStateTimeout.NoTimeout)

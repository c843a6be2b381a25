"""Sinks are safe when Spark delivers a batch again after a failure."""

from __future__ import annotations

from eventide.streaming.sinks import BatchFolderSink, KeyedUpsertSink


def test_batch_folder_sink_replay_overwrites(spark, tmp_path):
    sink = BatchFolderSink(str(tmp_path / "out"))
    sink(spark.createDataFrame([(1, "a")], "k int, v string"), 0)
    sink(spark.createDataFrame([(2, "b")], "k int, v string"), 1)
    sink(spark.createDataFrame([(2, "b")], "k int, v string"), 1)
    assert sorted(map(tuple, sink.read(spark).collect())) == [(1, "a"), (2, "b")]


def test_keyed_upsert_latest_batch_wins(spark, tmp_path):
    sink = KeyedUpsertSink(str(tmp_path / "table"), ["word"])
    sink(spark.createDataFrame([("a", 1), ("b", 1)], "word string, count long"), 0)
    sink(spark.createDataFrame([("a", 3)], "word string, count long"), 1)
    sink(spark.createDataFrame([("a", 3)], "word string, count long"), 1)
    assert sorted(map(tuple, sink.read(spark).collect())) == [("a", 3), ("b", 1)]
    before = sink.read(spark, before_batch=1)
    assert sorted(map(tuple, before.collect())) == [("a", 1), ("b", 1)]


def test_a_batch_rewrites_only_some_parts_that_it_touches(spark, tmp_path):
    sink, want = KeyedUpsertSink(str(tmp_path / "table"), ["id"], merge_every=2, split_by="day"), {}
    for i, days in enumerate([(0, 1, 2, 3), (0, 1, 2), (0, 1), (0, 1), (1,), (1,)]):
        rows = [(10 * day + k, day, i) for day in days for k in range(i, i + 3)]
        want |= {r[0]: r for r in rows}
        for _ in range(2):  # each batch comes twice
            sink(spark.createDataFrame(rows, "id long, day int, n long"), i)
        merged = {f.name for f in (tmp_path / "table" / f"batch={i}" / "merged").glob("_part=*")}
        assert len(merged) <= (len(days) + 1) // 2 and merged <= {f"_part={day}" for day in days}
        assert {r.id: tuple(r) for r in sink.read(spark).collect()} == want
        if i == 2:
            then = dict(want)
    assert {r.id: tuple(r) for r in sink.read(spark, before_batch=3).collect()} == then
    assert {r.day for r in sink.read(spark, parts=["2", "3"]).collect()} == {2, 3}


def test_a_table_without_rows_can_be_read(spark, tmp_path):
    sink = KeyedUpsertSink(str(tmp_path / "table"), ["word"])
    assert sink.read(spark) is None
    sink(spark.createDataFrame([], "word string, count long"), 0)
    assert sink.read(spark).columns == ["word", "count"] and sink.read(spark).count() == 0


def test_late_messages_never_undo_newer_ones(spark, tmp_path):
    from datetime import datetime, timedelta

    from eventide.streaming.ingest import MessageStateSink

    ddl = "topic string, msg_partition int, msg_offset bigint, msg_key string, value string, msg_ts timestamp"

    def message(second, key, value, topic="beans"):  # made-up messages
        return topic, 0, second, key, value, datetime(2026, 3, 2) + timedelta(seconds=second)

    def number(n):
        return f'{{"type": "SampleBean3", "first": {n}}}'

    sink = MessageStateSink(str(tmp_path / "out"))
    sink(spark.createDataFrame([message(5, "a", number(5)), message(6, "b", None), message(1, "c", number(1)),
                                message(2, "c", None), message(3, None, number(3))], ddl), 0)
    sink(spark.createDataFrame([message(4, "a", number(4)), message(5, "b", number(5)), message(7, "a", "{}"),
                                message(8, "a", ""), message(3, "c", number(9)), message(9, "a", number(1), "other")],
                               ddl), 1)
    assert sorted((r.msg_key, r.first) for r in sink.read(spark).collect()) == [("a", "5"), ("c", "9")]
    assert [r.reason for r in sink.rejects.read(spark).collect()] == ["tag"]

"""Ride events kept by day, and the word index's lookup."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventide.plans.rides import RIDE_EVENT_TABLE_SQL
from eventide.plans.words import look_up, write_text_index
from eventide.streaming.rides import RideEventTable
from eventide.tables import read_table
from tests.conftest import assert_matches_sql


def test_ride_events_dont_depend_on_how_files_are_loaded(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    lines, part = read_table(spark, folder, "ride_log"), F.pmod(F.xxhash64("file_name"), F.lit(3))
    for order in ([(2,), (0, 1), (0,)], [(0, 1, 2)]):
        table = RideEventTable(str(tmp_path / f"rides{len(order)}"))
        for load, parts in enumerate(order):
            table.load(lines.where(part.isin(*parts)), load)
        assert assert_matches_sql(table.read(spark), RIDE_EVENT_TABLE_SQL, folder) > 0
    again = tmp_path / "rides3" / "events" / "batch=2" / "new"
    assert not list(again.glob("_part=*"))  # a file's second load touches no day


def test_a_word_is_looked_up_in_its_part_of_the_index(spark, tmp_path):
    lines = spark.sql("""SELECT * FROM VALUES (4, 'a', TIMESTAMP'2026-03-02 08:00:05', 'Tide, tide and TIME'),
        (9, 'a', TIMESTAMP'2026-03-02 08:00:01', ''), (2, 'b', TIMESTAMP'2026-03-02 08:00:09', 'no tide')
        AS t(line_id, source, arrival_ts, line)""")
    write_text_index(lines, str(tmp_path / "index"))
    found = look_up(spark, str(tmp_path / "index"), "Tide")
    assert {tuple(r) for r in found.collect()} == {("tide", "a", 2, 2), ("tide", "b", 1, 1)}
    assert len(found.inputFiles()) <= 2 or "PartitionFilters: [isnotnull(part" in found._jdf.queryExecution().toString()

"""CSV text files scanned into typed rows, whatever columns are selected."""

from __future__ import annotations

from eventide.plans.signals import csv_pairs, scan_signal_csv
from eventide.sources.csv_lines import read_csv_lines


def test_csv_files_scan_and_pairs(spark, tmp_path):
    text = "\n".join([
        "7, A, x1", "8, A, y1", "7, B, x1", "% note, for, readers", "7, C, x2", "k8, A, 9", "8, D, y1",
        "8, C, y2", "7, A", "7, A, x3", "", "7, C, x4", "8, B, y3",
    ]) + "\n"
    (tmp_path / "events.csv").write_text(text, encoding="utf-8")
    lines = read_csv_lines(spark, str(tmp_path))
    rows = scan_signal_csv(lines)
    assert rows.count() == 9
    assert rows.select("id").count() == 9
    assert rows.select("value").count() == 9
    assert sorted(r.line_no for r in rows.collect()) == [1, 2, 3, 5, 7, 8, 10, 12, 13]
    assert {r.kind for r in rows.collect()} == {" A", " B", " C", " D"}
    pairs = {(r.id, r.matched) for r in csv_pairs(rows).collect()}
    assert pairs == {(7, "x1 => x2"), (8, "y1 => y2"), (7, "x3 => x4")}


def test_large_files_are_numbered_piece_by_piece(spark, tmp_path):
    want = {}
    for name, n in (("a.txt", 3000), ("b.txt", 1), ("c.txt", 700)):
        lines = [f"{name} {i} " + "x" * (i % 50) for i in range(n)]
        lines[n // 2] = ""
        (tmp_path / name).write_text("\n".join(lines) + "\n" * (name != "c.txt"), encoding="utf-8")
        want |= {(name, i + 1): line for i, line in enumerate(lines)}
    (tmp_path / "empty.txt").write_text("")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        got = read_csv_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(got) == len(want) and {(r.file_name.rsplit("/", 1)[1], r.line_no): r.line for r in got} == want

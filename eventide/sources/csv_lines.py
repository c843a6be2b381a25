"""Typed scan of headerless CSV lines with comment lines and bad rows skipped.

Spark's CSV reader in ``DROPMALFORMED`` mode returns different rows
depending on which columns a query selects, so the scan works on the lines
themselves: comment and empty lines are dropped, the line is split at every
comma (no quoting), and a row is kept only when it has the declared number
of fields and its integer fields parse. The kept rows are the same whatever
is selected later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# A 32-bit integer with optional sign; blanks (spaces, tabs) around it allowed.
INT_TEXT = r"^[ \t]*[+-]?[0-9]+[ \t]*\z"


def scan_csv_lines(lines: DataFrame, line_col: str, names: list[str], int_fields: set[str],
                   keep: list[str], comment: str = "%", sep: str = ",") -> DataFrame:
    """Rows of ``lines`` parsed as CSV records with columns ``names``.

    Lines starting with ``comment`` and empty lines are skipped; a line must
    split into exactly ``len(names)`` fields and every field in
    ``int_fields`` must be a 32-bit integer, or it is skipped. Text fields
    are kept exactly, blanks included.
    """
    body = lines.where((F.col(line_col) != "") & ~F.col(line_col).startswith(comment))
    parts = F.split(F.col(line_col), sep, -1)
    typed_cols = []
    for i, name in enumerate(names):
        field = parts.getItem(i)
        if name in int_fields:
            typed_cols.append(
                F.when(field.rlike(INT_TEXT), F.trim(field, F.lit(" \t")).try_cast("int")).alias(name))
        else:
            typed_cols.append(field.alias(name))
    staged = body.select(*keep, F.size(parts).alias("_n"), *typed_cols)
    ok = F.col("_n") == len(names)
    for name in names:
        if name in int_fields:
            ok = ok & F.col(name).isNotNull()
    return staged.where(ok).drop("_n")


def register(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a temporary view; a view of a stream stays a stream."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def number_lines(rows: DataFrame) -> DataFrame:
    """(file_name, line_no, line) of text rows as read, with 1-based line numbers.

    ``rows`` has ``file_name``, ``split_start`` (where the piece of the file
    that holds the row begins) and ``line``, fresh from the reader: a piece's
    rows are then in order within one task. Counts per piece give the number
    of lines before it, so a file of any size is read by many tasks.
    """
    placed = rows.withColumn("_at", F.monotonically_increasing_id())
    pieces = placed.groupBy("file_name", "split_start").agg(F.count("*").alias("n"), F.min("_at").alias("first"))
    earlier = Window.partitionBy("file_name").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1
    return (placed.join(pieces.withColumn("_shift", shift), ["file_name", "split_start"])
            .select("file_name", (F.col("_at") + F.col("_shift")).alias("line_no"), "line"))


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files as (file_name, line_no, line); ``line_no`` is 1-based."""
    return number_lines(spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line")))

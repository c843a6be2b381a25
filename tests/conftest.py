"""Shared fixtures: a local Spark session, data folders and table builders.

``TEST_DATA_DIR`` names the folder that holds the ``sf0.001``, ``sf0.01``
and ``sf0.1`` table sets (and the ``odd`` set beside them).
"""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd
import pytest

from eventide.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[4]", app_name="eventide-tests", conf={
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
    })
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def write_tables(spark, folder, tables: dict[str, tuple[list[tuple], str]]) -> str:
    """Write small tables as ``<folder>/<name>.parquet`` and return the folder."""
    for name, (rows, ddl) in tables.items():
        spark.createDataFrame(rows, ddl).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet")
    return str(folder)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with one view per Parquet table in ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            path = os.path.join(folder, f)
            pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{pattern}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def rows_of(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_matches_sql(df, sql: str, folder: str) -> int:
    got = rows_of(df.collect())
    want = rows_of(duck(folder).execute(f"SELECT {', '.join(df.columns)} FROM ({sql})").fetchall())
    assert got == want
    return len(got)

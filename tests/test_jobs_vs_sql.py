"""Every job whose result is also stated in SQL gives the same rows as DuckDB running that SQL.

Runs over the smallest shared table set and over the odd set (NULLs,
repeated rows, repeated keys).
"""

from __future__ import annotations

import os

import pytest

from eventide.plans import rides, sensors, signals, tallies, trips, words
from tests.conftest import assert_matches_sql

MODULES = [sensors, words, signals, rides, trips, tallies]
JOBS = [(m, name) for m in MODULES for name in dir(m)
        if not name.startswith("_") and callable(getattr(m, name))
        and hasattr(m, name.upper() + "_SQL")]


def test_every_module_has_jobs_with_sql():
    assert len(JOBS) >= 40


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_job_matches_sql(spark, data_root, table_set, module, name):
    folder = os.path.join(data_root, table_set)
    df = getattr(module, name)(spark, folder)
    assert_matches_sql(df, getattr(module, name.upper() + "_SQL"), folder)

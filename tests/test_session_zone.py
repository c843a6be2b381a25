"""Results do not depend on the session time zone."""

from __future__ import annotations

import os

import pytest

from eventide.plans import rides, trips, words
from tests.conftest import assert_matches_sql

JOBS = [(trips, "trip_mark_times"), (trips, "trip_mark_export"), (rides, "ride_log_ingest"),
        (rides, "ride_timeouts_per_taxi_day"), (words, "word_tumbling_time_count")]


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_same_rows_in_another_session_zone(new_york, data_root, module, name):
    folder = os.path.join(data_root, "sf0.001")
    df = getattr(module, name)(new_york, folder)
    assert_matches_sql(df, getattr(module, name.upper() + "_SQL"), folder)

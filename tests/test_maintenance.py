"""Corrections and compaction of the stored table, also when they stop midway.

All stations, readings and responses are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from mesoframe.operators import replace
from mesoframe.plans import ingest, maintenance
from mesoframe.schemas import OBSERVATION_COLUMNS, OBSERVATION_SCHEMA
from mesoframe.session import delete_folder, fresh_path, list_names
from mesoframe.sources.tables import read_observations
from tests.payloads import UTC, body, feature, response, responses_df


def _row(station, day, hour, t=0.0, w=0.0, h=0.0, name="Ünder the Hill  "):
    at = dt.datetime(2025, 5, day, hour, 0, 0, 123456, tzinfo=UTC)
    return (f"{station}_2025-05-{day:02}T{hour:02}:00:00Z", station, name, None, 1.5, None, at, t, w, h, at.date())


def _stored(spark, path):
    return {r["unique_key"]: tuple(r) for r in read_observations(spark, path).select(*OBSERVATION_COLUMNS).collect()}


def _files(spark, path):
    """Names of the Parquet files of every date."""
    days = [n for n in list_names(spark, path) if n.startswith("obs_date=")]
    return {d: [n for n in list_names(spark, f"{path}/{d}") if n.endswith(".parquet")] for d in days}


@pytest.fixture
def table(spark):
    """Three days, each written by four loads."""
    path = fresh_path(spark, "maintenance")
    for load in range(4):
        rows = [_row(s, day, load, t=1.0 + load) for day in (1, 2, 3) for s in ("A1", "B2")]
        spark.createDataFrame(rows, OBSERVATION_SCHEMA).coalesce(1).write.mode("append").partitionBy("obs_date").parquet(path)
    return path


def test_compaction_keeps_rows_and_leaves_one_file_a_date(spark, table):
    before = _stored(spark, table)
    assert len(before) == 24 and {len(f) for f in _files(spark, table).values()} == {4}
    assert maintenance.compact_observations(spark, table) == 3
    files = _files(spark, table)
    assert {len(f) for f in files.values()} == {1} and len(files) == 3
    assert _stored(spark, table) == before
    # Nothing is left to do, so not a single file changes.
    assert maintenance.compact_observations(spark, table) == 0 and _files(spark, table) == files


def test_compaction_respects_the_largest_file_size(spark, table):
    before = _stored(spark, table)
    size = maintenance.stored_files(read_observations(spark, table)).agg({"bytes": "max"}).first()[0]
    assert maintenance.compact_observations(spark, table, size) == 0
    maintenance.compact_observations(spark, table, int(size * 2.2))
    files = _files(spark, table)
    assert {len(f) for f in files.values()} <= {1, 2} and _stored(spark, table) == before
    assert maintenance.compact_observations(spark, table, int(size * 2.2)) == 0 and _files(spark, table) == files


def test_a_missing_table_stays_missing(spark):
    path = fresh_path(spark, "nothing")
    assert maintenance.compact_observations(spark, path) == 0
    assert maintenance.correct_readings(spark, responses_df(spark, []), path) == 0
    assert _stored(spark, path) == {}


@pytest.mark.parametrize("stop", ["write_marker", "_overwrite", "while overwriting"])
def test_a_stop_at_any_point_loses_no_row(spark, table, monkeypatch, stop):
    before = _stored(spark, table)

    def stopped(*args):
        if stop == "while overwriting":
            # Dates are removed before their new files arrive.
            delete_folder(spark, f"{table}/obs_date=2025-05-01")
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(replace, "write_marker" if stop == "write_marker" else "_overwrite", stopped)
        with pytest.raises(KeyboardInterrupt):
            maintenance.compact_observations(spark, table)
    # The next job on the table, here a load without responses, completes it.
    ingest.load_observations(spark, responses_df(spark, []), None, table, fresh_path(spark, "quarantine"))
    assert _stored(spark, table) == before
    assert maintenance.compact_observations(spark, table) == (3 if stop == "write_marker" else 0)
    assert _stored(spark, table) == before


def test_newest_delivery_corrects_the_stored_row(spark, table):
    def delivery(seq, hour, features, station="A1", **more):
        return response(seq, station, body(features), dt.datetime(2025, 5, 20, hour, tzinfo=UTC), **more)

    first, second, third = (f"2025-05-01T0{i}:00:00Z" for i in range(3))
    rows = [
        delivery(1, 5, [feature(first, t=9.5, w=3.0)]),           # newest for the first reading
        delivery(2, 4, [feature(first, t=1, w=1, h=1)]),          # arrived later, fetched earlier
        delivery(3, 6, [feature(second, t=5), feature(second, t=6.125, h=50)]),  # the later place counts
        delivery(3, 6, [feature(second, t=5), feature(second, t=6.125, h=50)]),  # a copy
        delivery(4, 7, [feature(third, t=7)], status=500),        # failed: not a delivery
        delivery(5, 7, [feature("2025-05-09T00:00:00Z", t=7)]),   # not stored: adds no row
        delivery(6, 7, [feature("2025-05-02T00:00:00Z", t=1.0, w=0, h=0)]),  # equal to the stored row
    ]
    before, files = _stored(spark, table), _files(spark, table)
    assert maintenance.correct_readings(spark, responses_df(spark, rows), table) == 1
    expected = dict(before)
    for key, measures in {f"A1_{first}": (9.5, 3.0, None), f"A1_{second}": (6.12, None, 50.0)}.items():
        expected[key] = before[key][:7] + measures + before[key][10:]
    assert _stored(spark, table) == expected
    after = _files(spark, table)
    assert [d for d in files if after[d] != files[d]] == ["obs_date=2025-05-01"]
    assert maintenance.correct_readings(spark, responses_df(spark, rows[::-1]), table) == 0
    assert _files(spark, table) == after


def test_correction_moves_whole_rows_only_to_their_file(spark, table, monkeypatch):
    plans, replace_dates = [], maintenance.replace_dates

    def noted(rows, *others):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        replace_dates(rows, *others)

    monkeypatch.setattr(maintenance, "replace_dates", noted)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        newer = response(
            1, "A1", body([feature("2025-05-01T00:00:00Z", t=9.5)]), dt.datetime(2025, 5, 20, tzinfo=UTC))
        assert maintenance.correct_readings(spark, responses_df(spark, [newer]), table) == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # No second shuffle by key: the join finds both sides dealt out by file.
    assert len(plans) == 1 and "hashpartitioning(unique_key" not in plans[0]
    assert _stored(spark, table)["A1_2025-05-01T00:00:00Z"][7] == 9.5

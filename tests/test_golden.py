"""A small made-up load covering window edges, a repeated key, gaps and
missing values, checked end to end in both missing-value modes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mesoframe import session
from mesoframe.plans import analytics, ingest, validation
from mesoframe.schemas import STATION_SCHEMA
from mesoframe.sources.tables import read_observations
from tests.payloads import UTC, body, feature, response, responses_df

AS_OF = dt.datetime(2025, 11, 14, 12, 0, tzinfo=UTC)  # a Friday


def _golden_responses(spark):
    a = [
        feature("2025-11-02T23:59:59+00:00", 10, 1, 50),
        feature("2025-11-03T00:00:00+00:00", 12, 2, 60),
        feature("2025-11-07T11:00:00+00:00", 14, 30, 70),
        feature("2025-11-07T13:00:00+00:00", 16, 5, 80),
        feature("2025-11-07T13:00:00+00:00", 99, 99, 99),
        feature("2025-11-09T23:59:59+00:00", None, None, None),
        feature("2025-11-10T00:00:00+00:00", 20, 8, 40),
        feature(None, 1, 1, 1),
    ]
    b = [feature("2025-11-13T06:00:00+00:00", 2.675, 3, 55)]
    rows = [
        response(1, "A", body(a), AS_OF),
        response(2, "B", body(b), AS_OF),
        response(3, "C", body([]), AS_OF),
    ]
    return responses_df(spark, rows)


@pytest.fixture(scope="module", params=["zero", "null"])
def loaded(request, spark):
    roster = spark.createDataFrame(
        [(s, s, None, None, None, None) for s in ("A", "B", "C")], STATION_SCHEMA
    )
    table = session.fresh_path(spark, "golden")
    result = ingest.load_observations(
        spark,
        _golden_responses(spark),
        roster,
        table,
        session.fresh_path(spark, "golden-rejects"),
        missing=request.param,
    )
    return request.param, read_observations(spark, table), result


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_weekly_mean(loaded):
    mode, obs, _ = loaded
    got = _rows(analytics.weekly_mean_temperature(obs, AS_OF), "station_name", "mean_temperature")
    assert got == [("A", 10.5 if mode == "zero" else 14.0)]


def test_max_wind_change(loaded):
    mode, obs, _ = loaded
    got = dict(_rows(analytics.max_wind_change(obs, AS_OF), "station_name", "max_wind_change"))
    assert got == {"A": 8.0 if mode == "zero" else 3.0, "B": None}


def test_daily_humidity_range(loaded):
    mode, obs, _ = loaded
    got = _rows(
        analytics.daily_humidity_range(obs), "obs_date", "station_name", "min_humidity", "max_humidity"
    )
    d = dt.date
    want = [
        (d(2025, 11, 2), "A", 50.0, 50.0),
        (d(2025, 11, 3), "A", 60.0, 60.0),
        (d(2025, 11, 7), "A", 70.0, 80.0),
        (d(2025, 11, 9), "A", 0.0, 0.0),
        (d(2025, 11, 10), "A", 40.0, 40.0),
        (d(2025, 11, 13), "B", 55.0, 55.0),
    ]
    if mode == "null":
        want = [w for w in want if w[0] != d(2025, 11, 9)]
    assert got == want


def test_daily_change(loaded):
    mode, obs, _ = loaded
    got = _rows(
        analytics.daily_change(obs), "station_id", "obs_date", "temperature_change", "humidity_change"
    )
    d = dt.date
    if mode == "zero":
        a = [(None, None), (2.0, 10.0), (3.0, 15.0), (-15.0, -75.0), (20.0, 40.0)]
    else:
        a = [(None, None), (2.0, 10.0), (3.0, 15.0), (None, None), (None, None)]
    dates = [d(2025, 11, 2), d(2025, 11, 3), d(2025, 11, 7), d(2025, 11, 9), d(2025, 11, 10)]
    want = [("A", day, *c) for day, c in zip(dates, a)] + [("B", d(2025, 11, 13), None, None)]
    assert got == want


def test_validations(loaded):
    mode, obs, _ = loaded
    recent = _rows(validation.recent_mean_temperature(obs, AS_OF), "station_id", "mean_temperature")
    assert recent == [("A", 12.5 if mode == "zero" else 16.67), ("B", 2.67)]
    assert validation.total_records(obs).first()[0] == 7
    latest = validation.latest_observation(obs).first()[0]
    assert latest.astimezone(UTC) == dt.datetime(2025, 11, 13, 6, 0, tzinfo=UTC)
    assert _rows(validation.station_counts(obs), "station_id", "n_observations") == [
        ("A", 6),
        ("B", 1),
    ]


def test_load_counts(loaded):
    _, _, result = loaded
    assert result.counts == {
        "n_responses": 3,
        "n_rejected_responses": 0,
        "n_rows": 8,
        "n_batch_duplicates": 1,
        "n_already_stored": 0,
        "n_inserted": 7,
    }


def test_ingest_rounding_is_on_the_binary_value(loaded):
    _, obs, _ = loaded
    b = obs.filter(F.col("station_id") == "B").first()
    assert b["temperature"] == 2.67

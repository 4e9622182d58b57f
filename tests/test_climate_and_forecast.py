"""Monthly climate and temperature forecast on small made-up readings and on the stored table."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

import duckdb

from mesoframe import jobs
from mesoframe.plans import climate, forecast
from mesoframe.schemas import OBSERVATION_SCHEMA, STATION_SCHEMA
from tests.compare import assert_same

UTC = dt.timezone.utc


def _obs(spark, readings):
    """Readings of (station, UTC instant, temperature, wind, humidity)."""
    rows = [(f"{s}_{i:05}", s, None, None, None, None, at, t, w, h, at.date())
            for i, (s, at, t, w, h) in enumerate(readings)]
    return spark.createDataFrame(rows, OBSERVATION_SCHEMA)


def _lines(spark, zones):
    return spark.createDataFrame([(i, None, None, None, zone, None) for i, zone in zones], STATION_SCHEMA)


def test_months_follow_the_station_s_own_calendar(spark):
    def at(month, day, hour):
        return dt.datetime(2025, month, day, hour, tzinfo=UTC)

    obs = _obs(spark, [
        ("a", at(3, 1, 4), 1.0, 3.0, 50.0),      # 28 February, 23:00 in New York
        ("a", at(3, 1, 5), 2.0, None, 60.0),     # midnight of 1 March
        ("a", at(3, 1, 20), 9.0, 7.0, 60.01),
        ("a", at(3, 3, 20), 9.0, 1.0, None),
        ("a", at(3, 4, 20), -4.01, None, None),
        ("a", at(3, 5, 20), None, 30.5, None),   # no temperature on this day
        ("b", at(3, 1, 4), None, None, None),    # zone from the roster: 13:00 in Tokyo
        ("b", at(3, 31, 15), 5.0, None, None),   # 1 April there
        ("c", at(3, 31, 23), 5.0, None, None),   # no valid zone: UTC
    ])
    stations = _lines(spark, [("a", "America/New_York"), ("a", "America/New_York"), ("a", None), ("a", "+01:00"),
                              ("b", "Nowhere/At_All"), ("c", "PST"), ("c", ""), ("a", "Asia/Tokyo")])
    roster = _lines(spark, [("a", "Africa/Cairo"), ("b", "Asia/Tokyo"), ("b", "Asia/Tokyo"), ("c", "utc")])
    found = {(r[0], r[1].isoformat()): tuple(r)[2:] for r in climate.monthly_climate_report(obs, stations, roster).collect()}

    def day(month, number):
        return dt.date(2025, month, number)

    assert found == {
        ("a", "2025-02-01"): (1, 1.0, 1.0, 1.0, day(2, 28), 1.0, day(2, 28), 3.0, 50.0),
        # Highs 9, 9 and -4.01: 4.6633; lows 2, 9 and -4.01: 2.33. Humidity 60.005.
        ("a", "2025-03-01"): (3, 4.66, 2.33, 9.0, day(3, 1), -4.01, day(3, 4), 30.5, 60.01),
        ("b", "2025-03-01"): (0, None, None, None, None, None, None, None, None),
        ("b", "2025-04-01"): (1, 5.0, 5.0, 5.0, day(4, 1), 5.0, day(4, 1), None, None),
        ("c", "2025-03-01"): (1, 5.0, 5.0, 5.0, day(3, 31), 5.0, day(3, 31), None, None),
    }
    assert climate.monthly_climate_report(obs.limit(0), stations, roster).count() == 0


def test_climate_of_the_stored_table(spark, sf001):
    assert_same(jobs.monthly_climate_report(spark, sf001), sf001, climate.MONTHLY_CLIMATE_REPORT_SQL)


def test_forecast_follows_trend_and_daily_wave(spark):
    start = dt.datetime(2025, 6, 1, tzinfo=UTC)
    rng = random.Random(5)

    def truth(hour):
        return 10 + hour / 100 + 6 * math.sin(2 * math.pi * (hour % 24) / 24)

    readings = [("a", start + dt.timedelta(hours=h, minutes=5), round(truth(h) + rng.gauss(0, 1), 2), None, None)
                for h in range(-24 * 60, 0)]
    later = [("a", start + dt.timedelta(hours=h), 99.0, None, None) for h in range(3)]
    few = [("one", start - dt.timedelta(days=200), 7.25, None, None), ("none", start - dt.timedelta(days=1), None, 5.0, None),
           ("new", start, 3.0, None, None)]
    found = forecast.forecast_temperature(_obs(spark, readings + later + few), start).collect()
    assert len(found) == 2 * 168 and {r["station_id"] for r in found} == {"a", "one"}
    hours = {r["hour_start"].astimezone(UTC): r["temperature"] for r in found if r["station_id"] == "a"}
    assert sorted(hours) == [start + dt.timedelta(hours=h) for h in range(168)]
    assert max(abs(hours[start + dt.timedelta(hours=h)] - truth(h)) for h in range(168)) < 1
    assert {r["temperature"] for r in found if r["station_id"] == "one"} == {7.25}
    unaware = forecast.forecast_temperature(_obs(spark, readings), start).collect()
    assert {r["hour_start"].astimezone(UTC): r["temperature"] for r in unaware} == hours
    assert forecast.forecast_temperature(_obs(spark, later), start).collect() == []


def test_forecast_beats_the_last_value_of_the_same_hour(spark, sf001):
    path = os.path.join(sf001, "observations.parquet")
    hours = duckdb.sql(f"""SELECT station_id, epoch_us(observed_at) // 3600000000, avg(temperature) FROM '{path}'
                           WHERE temperature IS NOT NULL GROUP BY 1, 2 ORDER BY 2""").fetchall()
    for day in ("2025-06-01", "2025-03-10", "2024-11-01"):
        first = int(dt.datetime.fromisoformat(day + "T00:00:00+00:00").timestamp()) // 3600
        naive = {(s, h % 24): t for s, h, t in hours if h < first}
        found = {(r[0], int(r[1].timestamp()) // 3600): r[2] for r in jobs.forecast_temperature(spark, sf001, day).collect()}
        actual = [(s, h, t) for s, h, t in hours if first <= h < first + 168 and (s, h % 24) in naive]
        assert len(found) == 168 * len({s for s, _ in naive})
        error = sum(abs(found[s, h] - t) for s, h, t in actual)
        assert error < 0.8 * sum(abs(naive[s, h % 24] - t) for s, h, t in actual)

"""Hourly series and nearby stations on small made-up readings."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
from decimal import ROUND_HALF_UP, Decimal

import duckdb
import pytest

from mesoframe import jobs
from mesoframe.plans import hourly, neighbours
from mesoframe.schemas import OBSERVATION_SCHEMA

UTC = dt.timezone.utc


def _obs(spark, readings):
    """Readings of (station, hours since the start, temperature, wind, humidity, latitude, longitude)."""
    rows = []
    for i, (station, hour, t, w, h, *place) in enumerate(readings):
        at = dt.datetime(2025, 3, 1, tzinfo=UTC) + dt.timedelta(hours=hour)
        rows.append((f"{station}_{i:05}", station, None, None, *(place or (None, None)), at, t, w, h, at.date()))
    return spark.createDataFrame(rows, OBSERVATION_SCHEMA)


def _rounded(value: Decimal) -> float:
    return float(value.quantize(Decimal("0.01"), ROUND_HALF_UP))


def test_gaps_are_filled_by_lines_between_means(spark):
    obs = _obs(spark, [
        ("a", 0, 1.0, None, 50.0), ("a", 0.5, 2.01, None, None), ("a", 0.999, None, 4.0, None),
        ("a", 2, None, None, 60.0),          # temperature is filled here too
        ("a", 4, -1.0, None, 61.0),
        ("a", 10, 5.0, 1.0, None), ("a", 17, 6.0, None, 0.0),
        ("b", 3, None, None, None),
    ])
    found = {}
    for r in hourly.hourly_series(obs).collect():
        hour = (r["hour_start"].astimezone(UTC) - dt.datetime(2025, 3, 1, tzinfo=UTC)) // dt.timedelta(hours=1)
        found[r["station_id"], hour] = tuple(r)[2:]
    assert sorted(found) == [("a", h) for h in range(18)] + [("b", 3)]
    expected = {
        0: (3, 1.51, 4.0, 50.0, 0),          # the mean of 1.00 and 2.01 is 1.505
        1: (0, 0.88, None, 55.0, 2),         # 1.51 - 2.51 / 4 = 0.8825
        2: (1, 0.26, None, 60.0, 1),         # 0.255, away from zero
        3: (0, -0.37, None, 60.5, 2),        # -0.3725
        4: (1, -1.0, None, 61.0, 0),
        7: (0, 2.0, None, None, 1),          # six hours apart: filled
        10: (1, 5.0, 1.0, None, 0),
        13: (0, None, None, None, 0),        # seven hours apart: not
        17: (1, 6.0, None, 0.0, 0),
    }
    assert {h: found["a", h] for h in expected} == expected
    assert found["b", 3] == (1, None, None, None, 0)
    wide = hourly.hourly_series(obs, max_gap_hours=7).filter("station_id = 'a' AND n_readings = 0").collect()
    assert all(r["temperature"] is not None for r in wide)
    assert hourly.hourly_series(obs.limit(0)).count() == 0


def test_series_of_the_stored_table(spark, sf0001):
    rows = duckdb.sql(f"""SELECT station_id, epoch_us(observed_at) // 3600000000, temperature, wind_speed, humidity
                          FROM '{os.path.join(sf0001, "observations.parquet")}'""").fetchall()
    hours: dict = {}
    for station, hour, *values in rows:
        hours.setdefault(station, {}).setdefault(hour, []).append(values)
    expected = {}
    for station, by_hour in hours.items():
        means = []
        for measure in range(3):
            values = {h: [Decimal(f"{v[measure]:.2f}") for v in vs if v[measure] is not None] for h, vs in by_hour.items()}
            means.append({h: Decimal(str(_rounded(sum(v) / len(v)))) for h, v in values.items() if v})
        for hour in range(min(by_hour), max(by_hour) + 1):
            row, n_filled = [], 0
            for known in means:
                value = known.get(hour)
                if value is None:
                    before = next((h for h in range(hour - 1, hour - 7, -1) if h in known), None)
                    after = next((h for h in range(hour + 1, hour + 7) if h in known), None)
                    if before is not None and after is not None and after - before <= 6:
                        value = (known[before] * (after - hour) + known[after] * (hour - before)) / (after - before)
                        n_filled += 1
                row.append(None if value is None else _rounded(value))
            expected[station, hour] = (len(by_hour.get(hour, [])), *row, n_filled)
    found = {(r[0], int(r[1].timestamp()) // 3600): tuple(r)[2:] for r in jobs.hourly_series(spark, sf0001).collect()}
    assert found == expected


def _metres(a, b):
    """Distance by the angle between the places' directions."""
    points = []
    for lat, lon in (a, b):
        lat, lon = math.radians(lat), math.radians(lon)
        points.append((math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)))
    p, q = points
    cross = (p[1] * q[2] - p[2] * q[1], p[2] * q[0] - p[0] * q[2], p[0] * q[1] - p[1] * q[0])
    return round(6371000 * math.atan2(math.hypot(*cross), sum(x * y for x, y in zip(p, q))))


@pytest.mark.parametrize("radius", [30.0, 400.0, 30000.0])
def test_nearest_stations_equal_a_search_of_all_pairs(spark, radius):
    rng = random.Random(4)
    places = {}
    centres = [(89.9, 10.0), (-90.0, 0.0), (10.0, 179.9), (10.0, -179.9), (47.0, 8.0), (47.2, 8.1)]
    for i in range(90):
        lat, lon = rng.choice(centres)
        places[f"s{i:02}"] = (max(-90.0, min(90.0, lat + rng.gauss(0, 0.3))), lon + rng.gauss(0, 0.3))
    places |= {f"t{i:02}": (47.0, 8.0) for i in range(12)}  # twelve at one place
    frame = spark.createDataFrame([(i, *p) for i, p in places.items()], "station_id string, latitude double, longitude double")
    found: dict = {}
    for r in neighbours.nearest_stations(frame, 3, radius).collect():
        found.setdefault(r["station_id"], set()).add(r["neighbour_id"])
    for i, place in places.items():
        near = sorted((_metres(place, other), j) for j, other in places.items() if j != i)
        assert found.get(i, set()) == {j for d, j in near if d <= radius * 1000} & {j for _, j in near[:3]}


def test_bias_compares_the_same_hours(spark):
    near, far = (47.0, 8.0), (47.5, 8.0)  # 56 km apart
    found = neighbours.neighbour_temperature_bias(_obs(spark, [
        ("a", 0, 10.0, None, None, *far), ("a", 1, 20.0, None, None, *near), ("a", 1.5, 21.01, None, None),
        ("b", 1, 18.0, None, None, *far), ("b", 2, 5.0, None, None, None, None), ("b", 3, None, None, None, 0.0, None),
        ("c", 1, 0.0, None, None, *near), ("c", 0, 9.0, None, None, *near),
        ("d", 1, 0.0, None, None, -47.0, 8.0), ("e", 1, 0.0, None, None),
    ]), k=2)
    # a: 20.51 at hour 1 against b and c, 10.00 at hour 0 against c: 2.51, 20.51 and 1.00.
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == {
        "a": (2, 3, 8.01), "b": (2, 2, 7.75), "c": (2, 3, -13.17), "d": (0, 0, None)}


def test_bias_of_the_stored_table_covers_every_position(spark, sf0001):
    found = jobs.neighbour_temperature_bias(spark, sf0001).collect()
    path = os.path.join(sf0001, "observations.parquet")
    ids = duckdb.sql(f"SELECT DISTINCT station_id FROM '{path}' WHERE latitude + longitude IS NOT NULL").fetchall()
    assert sorted(r["station_id"] for r in found) == sorted(i for i, in ids)

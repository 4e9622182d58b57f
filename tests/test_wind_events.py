"""Wind events on small made-up readings, and against a search of all pairs of windy hours."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from mesoframe import jobs
from mesoframe.plans import wind_events
from mesoframe.schemas import OBSERVATION_SCHEMA

START = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def _obs(spark, readings):
    """Readings of (station, hours since the start, wind, latitude, longitude)."""
    rows = []
    for i, (station, hour, wind, *place) in enumerate(readings):
        at = START + dt.timedelta(hours=hour)
        rows.append((f"{station}_{i:05}", station, None, None, *(place or (None, None)), at, None, wind, None, at.date()))
    return spark.createDataFrame(rows, OBSERVATION_SCHEMA)


def _found(events):
    def hour(at):
        return (at.astimezone(dt.timezone.utc) - START) // dt.timedelta(hours=1)

    return {(hour(r[0]), r[1]): (hour(r[2]), r[3], r[4]) for r in events.collect()}


def test_wind_passes_from_station_to_station(spark):
    west, middle, east = (47.0, 8.0), (47.0, 9.0), (47.0, 10.0)  # 76 km from one to the next
    obs = _obs(spark, [
        ("w", 0, 20.0, *west), ("w", 1.5, 25.0, *west), ("m", 2.9, 31.5, *middle), ("e", 3, 22.0, *east),
        ("w", 5, 40.0, *west),                       # two hours later: another event
        ("e", 9, 20.0, *east), ("w", 9, 20.0, *west),  # too far apart, nobody between them
        ("m", 9, 19.99, *middle), ("m", 8, None, *middle),
        ("x", 0, 50.0), ("y", 0, 50.0),              # without a position
        ("b", 20, 21.0, *west), ("a", 20, 22.0, *west), ("c", 19, 20.0, *middle),
    ])
    assert _found(wind_events.wind_events(obs)) == {
        (0, "w"): (4, ["e", "m", "w"], 31.5), (5, "w"): (6, ["w"], 40.0),
        (9, "e"): (10, ["e"], 20.0), (9, "w"): (10, ["w"], 20.0),
        (0, "x"): (1, ["x"], 50.0), (0, "y"): (1, ["y"], 50.0),
        (19, "c"): (21, ["a", "b", "c"], 22.0),
    }
    assert _found(wind_events.wind_events(obs.limit(0))) == {}


def _metres(a, b):
    (p, q), (r, s) = (map(math.radians, a), map(math.radians, b))
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return round(2 * 6371000 * math.asin(math.sqrt(min(h, 1))))


def _by_all_pairs(places, hours, radius_km):
    """``hours`` maps (hour, station) to its wind."""
    nodes = sorted(hours)
    root = {n: n for n in nodes}

    def top(n):
        while root[n] != n:
            n = root[n]
        return n

    near = {(a, b) for a in places for b in places
            if a == b or (places[a] and places[b] and _metres(places[a], places[b]) <= radius_km * 1000)}
    for i, a in enumerate(nodes):
        for b in nodes[i + 1:]:
            if b[0] > a[0] + 1:
                break
            if (a[1], b[1]) in near:
                low, high = sorted((top(a), top(b)))
                root[high] = low
    events = {}
    for n in nodes:
        events.setdefault(top(n), []).append(n)
    return {first: (max(h for h, _ in ns) + 1, sorted({s for _, s in ns}), max(hours[n] for n in ns))
            for first, ns in events.items()}


@pytest.mark.parametrize("radius", [0.0, 60.0, 300.0])
def test_events_equal_a_search_of_all_pairs(spark, radius):
    rng = random.Random(6)
    places = {f"s{i:02}": (rng.choice([47.0, 47.4, 48.0, 50.0]), rng.choice([-179.9, 179.9, 179.0])) for i in range(20)}
    places |= {"t0": None, "t1": None}
    hours = {(rng.randrange(120), rng.choice(sorted(places))): float(rng.randint(20, 60)) for _ in range(450)}
    obs = _obs(spark, [(s, h, w, *(places[s] or ())) for (h, s), w in hours.items()])
    assert _found(wind_events.wind_events(obs, radius_km=radius)) == _by_all_pairs(places, hours, radius)


def test_every_windy_hour_of_the_stored_table_is_in_one_event(spark, sf001):
    observations = spark.read.parquet(f"{sf001}/observations.parquet")
    places, latest, hours = {}, {}, {}
    for r in observations.select("station_id", "observed_at", "unique_key", "latitude", "longitude", "wind_speed").collect():
        station, stamp = r[0], (r[1], r[2])
        places.setdefault(station, None)
        if r[3] is not None and r[4] is not None and (station not in latest or stamp > latest[station]):
            latest[station], places[station] = stamp, (r[3], r[4])
        if r[5] is not None and r[5] >= 20:
            key = ((r[1].astimezone(dt.timezone.utc) - START) // dt.timedelta(hours=1), station)
            hours[key] = max(hours.get(key, 0.0), r[5])
    assert _found(jobs.wind_events(spark, sf001)) == _by_all_pairs(places, hours, 100.0)

"""Which bodies and instants are accepted, and reports worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from mesoframe.functions.time import iso_instant
from mesoframe.operators.decode import strict_json
from mesoframe.plans import analytics, monitoring
from mesoframe.schemas import OBS_BODY_DDL, OBSERVATION_SCHEMA

GOOD = '{"features": []}'


@pytest.mark.parametrize(
    "body, valid",
    [
        (GOOD, True),
        (GOOD + " trailing", False),
        (GOOD + GOOD, False),
        ("{'features': []}", False),
        ('{"features": [], "x": NaN}', False),
        ('{"features": [{"properties": {"temperature": {"value": 1, "value": 2}}}]}', True),
    ],
)
def test_bodies_are_exactly_one_json_document(spark, body, valid):
    parsed = spark.createDataFrame([(body,)], "body string").select(strict_json("body", OBS_BODY_DDL).alias("p"))
    assert (parsed.first()["p"]["_corrupt_record"] is None) == valid


@pytest.mark.parametrize(
    "text, utc",
    [
        ("2025-01-02T10:00:00+00", "10:00:00"),
        ("2025-01-02T10:00:00+0100", "09:00:00"),
        ("2025-01-02T10:00Z", "10:00:00"),
        ("2025-01-02T10:00:00", "10:00:00"),
        ("2025-01-02T10:00:00-02:30", "12:30:00"),
        ("2025-01-02", None),
        ("2025-02-30T10:00:00Z", None),
        ("junk", None),
    ],
)
def test_iso_instants(spark, text, utc):
    row = spark.createDataFrame([(text,)], "t string").select(
        F.date_format(iso_instant(F.col("t")), "HH:mm:ss").alias("at")).first()
    assert row["at"] == utc


def test_change_of_very_large_days_is_exact(spark):
    """700 million readings a day, given as sums and counts."""
    n = 700_000_000
    days = spark.createDataFrame([(1, 1000 * n, n), (2, 1234 * n, n)], "day int, s long, n long")
    change = analytics.mean_change("s", "n", Window.orderBy("day"))
    assert [r[0] for r in days.select(change).collect()] == [None, 2.34]


def _observations(spark, rows):
    """Made-up readings: (station, hour, temperature)."""
    start = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    full = [
        (f"{s}_{i}", s, s, "UTC", 1.0, 2.0, start + dt.timedelta(hours=h), t, None, None, start.date())
        for i, (s, h, t) in enumerate(rows)
    ]
    return spark.createDataFrame(full, OBSERVATION_SCHEMA)


def test_gaps_by_hand(spark):
    obs = _observations(spark, [("a", 0, 1.0), ("a", 6, 1.0), ("a", 12.5, 1.0), ("a", 12.5, 2.0), ("b", 3, 1.0)])
    found = monitoring.reporting_gaps(obs, 6).collect()
    assert [(r["station_id"], r["gap_seconds"]) for r in found] == [("a", 23400)]


def test_stuck_sensors_by_hand(spark):
    obs = _observations(spark, [
        ("a", 0, 5.0), ("a", 1, 5.0), ("a", 2, None), ("a", 3, 5.0), ("a", 4, 6.0),
        ("b", 0, 5.0), ("b", 1, 4.0), ("b", 2, 5.0), ("b", 3, 5.0), ("b", 4, 5.0),
    ])
    found = monitoring.stuck_sensor_periods(obs).collect()
    assert [(r["station_id"], r["measure"], r["value"], r["n_readings"]) for r in found] == [("a", "temperature", 5.0, 3)]

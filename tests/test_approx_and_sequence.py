"""Approximate reports within their error bounds, and the skew-safe
previous-row operator against a plain window lag."""

from __future__ import annotations

import math
import os
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from mesoframe.operators.sequence import hour_bucket, with_previous
from mesoframe.plans import monitoring
from mesoframe.sources.tables import read_observations
from tests.conftest import data_root


@pytest.fixture(scope="module")
def obs(spark):
    return read_observations(spark, os.path.join(data_root(), "sf0.1", "observations.parquet"))


def test_distinct_stations_per_day(obs):
    exact = {
        r[0]: r[1]
        for r in obs.groupBy("obs_date").agg(F.count_distinct("station_id")).collect()
    }
    got = {r[0]: r[1] for r in monitoring.approx_distinct_stations_per_day(obs).collect()}
    assert got.keys() == exact.keys()
    for day, n in exact.items():
        if n <= 100:
            assert got[day] == n
        else:
            assert abs(got[day] - n) <= 0.05 * n


def test_temperature_quantiles_ranks(obs):
    got = {r["station_id"]: r for r in monitoring.approx_temperature_quantiles(obs).collect()}
    values = {}
    for r in obs.filter(F.col("temperature").isNotNull()).select("station_id", "temperature").collect():
        values.setdefault(r[0], []).append(r[1])
    assert got.keys() == values.keys()
    for sid, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[sid]["n_readings"] == n
        slack = max(1, math.floor(0.01 * n))
        for p, col in ((0.5, "p50_temperature"), (0.9, "p90_temperature")):
            target = math.ceil(p * n)
            v = got[sid][col]
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            assert lo - slack <= target <= hi + slack, (sid, p, target, lo, hi)


def test_busiest_stations(obs):
    exact = sorted(
        ((r[1], r[0]) for r in obs.groupBy("station_id").count().collect()), reverse=True
    )
    kth = sorted((c for c, _ in exact), reverse=True)[9]
    got = monitoring.busiest_stations(obs, 10).collect()
    truth = {sid: c for c, sid in exact}
    assert len(got) == 10
    for r in got:
        assert abs(r["n_observations"] - truth[r["station_id"]]) <= 0.01 * truth[r["station_id"]]
        assert truth[r["station_id"]] >= 0.99 * kth


def test_with_previous_equals_plain_lag(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        # A hot key holds most rows; made-up values.
        key = "hot" if rng.random() < 0.6 else f"k{rng.randint(0, 20)}"
        day = rng.randint(0, 30)
        rows.append((key, day, day * 100000 + rng.randint(0, 99999), i, rng.randint(-50, 50)))
    df = spark.createDataFrame(rows, "key string, day int, t long, tie long, v int")
    got = with_previous(df, "key", ["t", "tie"], "day", ["v", "t"])
    w = Window.partitionBy("key").orderBy("t", "tie")
    want = df.withColumn("prev_v", F.lag("v").over(w)).withColumn("prev_t", F.lag("t").over(w))
    cols = ["key", "t", "tie", "v", "prev_v", "prev_t"]
    assert sorted(map(tuple, got.select(cols).collect()), key=str) == sorted(
        map(tuple, want.select(cols).collect()), key=str
    )


def test_hour_buckets_spread_a_busy_station_and_keep_results(spark):
    rng = random.Random(11)
    rows = []
    for i in range(4000):
        # Made-up readings: one station-day holds most rows.
        if rng.random() < 0.7:
            key, day = "hot", 3
        else:
            key, day = f"k{rng.randint(0, 9)}", rng.randint(0, 9)
        t = day * 86400 + rng.randint(0, 86399)
        rows.append((key, day, t, i, rng.randint(-50, 50)))
    df = spark.createDataFrame(rows, "key string, day int, t long, tie long, v int").withColumn(
        "ts", F.timestamp_seconds("t")
    )
    hourly = df.withColumn("hour", hour_bucket("ts"))
    assert hourly.filter(F.col("key") == "hot").select("hour").distinct().count() > 1
    got = with_previous(hourly, "key", ["ts", "tie"], "hour", ["v"])
    w = Window.partitionBy("key").orderBy("ts", "tie")
    want = df.withColumn("prev_v", F.lag("v").over(w))
    cols = ["key", "t", "tie", "v", "prev_v"]
    assert sorted(map(tuple, got.select(cols).collect()), key=str) == sorted(
        map(tuple, want.select(cols).collect()), key=str
    )

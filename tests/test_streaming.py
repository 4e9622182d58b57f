"""Running aggregates over the observation table read as a stream: the final
result equals the batch report, including after a stop and restart."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from mesoframe import jobs, session
from mesoframe.plans import analytics, validation
from mesoframe.schemas import OBSERVATION_COLUMNS, OBSERVATION_SCHEMA
from mesoframe.sources.tables import read_observations
from mesoframe.streaming import aggregates, runner
from tests.conftest import data_root


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def chunks(spark, tmp_path_factory):
    """The sf0.01 observations split into three files in stored order, so
    late rows arrive after newer ones across micro-batches."""
    obs = read_observations(spark, os.path.join(data_root(), "sf0.01", "observations.parquet"))
    ordered = obs.withColumn("_i", F.monotonically_increasing_id())
    n = ordered.count()
    parts = []
    for k in range(3):
        lo, hi = k * n // 3, (k + 1) * n // 3
        path = str(tmp_path_factory.mktemp(f"chunk{k}"))
        ordered.orderBy("_i").limit(hi).subtract(ordered.orderBy("_i").limit(lo)).drop("_i").coalesce(
            1
        ).write.mode("overwrite").parquet(path)
        parts.append(path)
    return obs, parts


@pytest.mark.parametrize(
    "name,batch",
    [
        ("station_counts", lambda obs: validation.station_counts(obs)),
        ("daily_humidity_range", lambda obs: analytics.daily_humidity_range(obs)),
    ],
)
def test_restart_does_not_double_count(spark, tmp_path, chunks, name, batch):
    obs, parts = chunks
    source = str(tmp_path / "source")
    base = session.fresh_path(spark, f"stream-{name}")
    runner.prepare(spark)
    result = None
    for part in parts:
        # New files land in the watched folder; each run is a restart from
        # the same checkpoint and must read only the new files.
        for f in os.listdir(part):
            if f.endswith(".parquet"):
                os.makedirs(source, exist_ok=True)
                os.link(os.path.join(part, f), os.path.join(source, f"{os.path.basename(part)}-{f}"))
        stream = runner.file_stream(spark, source, OBSERVATION_SCHEMA, max_files_per_trigger=1)
        result = aggregates.run_aggregate(name, stream, base + "/checkpoint", base + "/log")
    assert _rows(result) == _rows(batch(obs.select(*OBSERVATION_COLUMNS)))


def test_hourly_counts_keep_late_rows(spark, tmp_path, chunks):
    obs, parts = chunks
    source = str(tmp_path / "source")
    os.makedirs(source)
    for part in parts:
        for f in os.listdir(part):
            if f.endswith(".parquet"):
                os.link(os.path.join(part, f), os.path.join(source, f"{os.path.basename(part)}-{f}"))
    base = session.fresh_path(spark, "stream-hourly")
    stream = runner.file_stream(spark, source, OBSERVATION_SCHEMA, max_files_per_trigger=1)
    got = aggregates.run_aggregate(
        "hourly_counts", stream, base + "/checkpoint", base + "/log"
    )
    want = (
        obs.groupBy("station_id", F.window("observed_at", "1 hour"))
        .agg(F.count("*").alias("n_observations"), F.count("temperature").alias("n_temperature"))
        .select("station_id", F.col("window.start").alias("window_start"), "n_observations", "n_temperature")
    )
    assert _rows(got) == _rows(want)


def test_job_resumes_with_its_state(spark, tmp_path):
    """A job called again reads only new files and counts no row twice."""
    table = str(tmp_path / "tables" / "observations.parquet")
    state = str(tmp_path / "state")
    obs = read_observations(spark, os.path.join(data_root(), "sf0.001", "observations.parquet"))
    even = F.pmod(F.xxhash64("unique_key"), F.lit(2)) == 0
    for part in (obs.filter(even), obs.filter(~even)):
        part.coalesce(1).write.mode("append").parquet(table)
        counts = jobs.streaming_station_counts(spark, str(tmp_path / "tables"), state_path=state)
        assert _rows(counts) == _rows(validation.station_counts(spark.read.parquet(table)))
    log = spark.read.parquet(state + "/log")
    assert log.select("batch_id").distinct().count() == 2

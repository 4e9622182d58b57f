"""Reports from the daily rollup equal the same reports from raw rows, and a
refresh after a load equals a rollup built from scratch."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from mesoframe import session
from mesoframe.plans import analytics, monitoring, rollup, validation
from mesoframe.schemas import OBSERVATION_COLUMNS
from mesoframe.sources.tables import read_observations
from tests.conftest import data_root

AS_OF = dt.datetime(2025, 6, 28, 6, 51, 11, tzinfo=dt.timezone.utc)

PAIRS = {
    "weekly_mean_temperature": (
        lambda o: analytics.weekly_mean_temperature(o, AS_OF),
        lambda r: rollup.weekly_mean_temperature(r, AS_OF),
    ),
    "weekly_mean_temperature_by_id": (
        lambda o: analytics.weekly_mean_temperature_by_id(o, AS_OF),
        lambda r: rollup.weekly_mean_temperature_by_id(r, AS_OF),
    ),
    "recent_mean_temperature": (
        lambda o: validation.recent_mean_temperature(o, AS_OF),
        lambda r: rollup.recent_mean_temperature(r, AS_OF),
    ),
    "daily_humidity_range": (analytics.daily_humidity_range, rollup.daily_humidity_range),
    "daily_range_by_measure": (analytics.daily_range_by_measure, rollup.daily_range_by_measure),
    "daily_means": (analytics.daily_means, rollup.daily_means),
    "daily_change": (analytics.daily_change, rollup.daily_change),
    "total_records": (validation.total_records, rollup.total_records),
    "latest_observation": (validation.latest_observation, rollup.latest_observation),
    "station_counts": (validation.station_counts, rollup.station_counts),
    "station_freshness": (
        lambda o: monitoring.station_freshness(o, AS_OF),
        lambda r: rollup.station_freshness(r, AS_OF),
    ),
}


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark):
    folder = os.path.join(data_root(), request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} not present")
    obs = read_observations(spark, os.path.join(folder, "observations.parquet"))
    path = session.fresh_path(spark, "rollup")
    rollup.write_rollup(rollup.daily_rollup(obs), path)
    return obs, rollup.read_rollup(spark, path)


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_rollup_report_equals_raw_report(tables, name):
    obs, rolled = tables
    raw, from_rollup = PAIRS[name]
    assert _rows(from_rollup(rolled)) == _rows(raw(obs))


def test_refresh_after_load_equals_full_rebuild(spark):
    obs = read_observations(spark, os.path.join(data_root(), "sf0.01", "observations.parquet"))
    cut = dt.date(2025, 3, 1)
    early = F.col("obs_date") < cut
    kept_first = early & (F.abs(F.hash("unique_key")) % 3 != 0)
    table = session.fresh_path(spark, "obs")
    obs.filter(kept_first).select(*OBSERVATION_COLUMNS).write.partitionBy("obs_date").parquet(table)
    path = session.fresh_path(spark, "rollup")
    rollup.write_rollup(rollup.daily_rollup(read_observations(spark, table)), path)

    # A later load appends rows of later dates and late rows of earlier
    # dates; only the dates it touched are recomputed.
    added = obs.filter(~kept_first)
    added.select(*OBSERVATION_COLUMNS).write.mode("append").partitionBy("obs_date").parquet(table)
    first, last = added.agg(F.min("obs_date"), F.max("obs_date")).first()
    assert first < cut
    rollup.refresh_rollup(read_observations(spark, table), path, first, last)

    full = rollup.daily_rollup(obs)
    assert _rows(rollup.read_rollup(spark, path).select(*full.columns)) == _rows(full)


def test_load_refreshes_the_rollup(spark):
    from mesoframe.plans import ingest
    from tests.test_load import _responses, _roster

    table = session.fresh_path(spark, "t")
    path = session.fresh_path(spark, "rollup")
    for _ in range(2):
        ingest.load_observations(
            spark, _responses(spark), _roster(spark), table, session.fresh_path(spark, "q"),
            rollup_path=path,
        )
    full = rollup.daily_rollup(read_observations(spark, table))
    assert _rows(rollup.read_rollup(spark, path).select(*full.columns)) == _rows(full)


def test_streaming_load_keeps_the_rollup_exact(spark, tmp_path):
    from mesoframe.schemas import OBS_RESPONSE_SCHEMA
    from mesoframe.streaming import ingest as stream_ingest
    from mesoframe.streaming import runner
    from tests.test_load import _responses, _roster

    responses = _responses(spark)
    source = str(tmp_path / "responses")
    for seq in [r[0] for r in responses.select("response_seq").orderBy("response_seq").collect()]:
        responses.filter(F.col("response_seq") == seq).coalesce(1).write.mode("append").parquet(source)
    table = session.fresh_path(spark, "t")
    path = session.fresh_path(spark, "rollup")
    stream = runner.file_stream(spark, source, OBS_RESPONSE_SCHEMA, max_files_per_trigger=3)
    stream_ingest.ingest_stream(
        stream, _roster(spark), table, session.fresh_path(spark, "q"),
        session.fresh_path(spark, "cp"), rollup_path=path,
    )
    full = rollup.daily_rollup(read_observations(spark, table))
    assert _rows(rollup.read_rollup(spark, path).select(*full.columns)) == _rows(full)

"""Library functions give UTC results whatever the session time zone."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from mesoframe.operators import decode
from mesoframe.plans import analytics, monitoring, stations
from mesoframe.sources.tables import read_obs_responses, read_observations, read_roster
from tests.conftest import data_root

AS_OF = dt.datetime(2025, 6, 20, 12, 0, tzinfo=dt.timezone.utc)


def _reports(spark, folder):
    obs = read_observations(spark, os.path.join(folder, "observations.parquet"))
    responses = read_obs_responses(spark, os.path.join(folder, "obs_responses.parquet"))
    roster = read_roster(spark, os.path.join(folder, "roster.parquet"))
    return {
        "flatten": decode.flatten_responses(responses),
        "weekly": analytics.weekly_mean_temperature(obs, AS_OF),
        "wind": analytics.wind_changes(obs, AS_OF),
        "completeness": monitoring.daily_completeness(obs),
        "freshness": monitoring.station_freshness(obs, AS_OF),
        "requests": stations.station_requests(roster, AS_OF, "https://svc.example"),
    }


def _collect(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("name", ["flatten", "weekly", "wind", "completeness", "freshness", "requests"])
def test_results_do_not_depend_on_session_zone(spark, name):
    folder = os.path.join(data_root(), "sf0.01")
    utc = _collect(_reports(spark, folder)[name])
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = _collect(_reports(spark, folder)[name])
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other

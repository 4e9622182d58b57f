"""Results do not depend on how the input is partitioned, and per-station
counts add up to the total."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from mesoframe.plans import analytics, monitoring, validation
from mesoframe.sources.tables import read_observations
from tests.conftest import data_root

AS_OF = dt.datetime(2025, 6, 28, 6, 51, 11, tzinfo=dt.timezone.utc)

REPORTS = {
    "weekly_mean_temperature": lambda o: analytics.weekly_mean_temperature(o, AS_OF),
    "max_wind_change": lambda o: analytics.max_wind_change(o, AS_OF),
    "wind_changes": lambda o: analytics.wind_changes(o, AS_OF),
    "daily_change": analytics.daily_change,
    "daily_means": analytics.daily_means,
    "reporting_gaps": monitoring.reporting_gaps,
    "daily_completeness": monitoring.daily_completeness,
    "instant_spelling_duplicates": monitoring.instant_spelling_duplicates,
    "recent_mean_temperature": lambda o: validation.recent_mean_temperature(o, AS_OF),
}


@pytest.fixture(scope="module")
def obs(spark):
    return read_observations(spark, os.path.join(data_root(), "sf0.01", "observations.parquet"))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_partitioning_changes_nothing(obs, name):
    report = REPORTS[name]
    one = _rows(report(obs.coalesce(1)))
    many = _rows(report(obs.repartition(13, "unique_key")))
    by_station = _rows(report(obs.repartition(3, "station_id")))
    assert one == many == by_station


def test_station_counts_sum_to_total(obs):
    total = validation.total_records(obs).first()[0]
    summed = validation.station_counts(obs).agg(F.sum("n_observations")).first()[0]
    assert summed == total == obs.count()

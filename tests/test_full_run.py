"""The full run against the same reports computed separately."""

from __future__ import annotations

import os

from mesoframe import jobs
from mesoframe.plans import analytics, validation
from tests.conftest import data_root


def test_full_run_matches_separate_reports(spark):
    folder = os.path.join(data_root(), "sf0.01")
    as_of = jobs.run_instant(spark, folder)
    summary = {r["report"]: r["n_rows"] for r in jobs.full_run(spark, folder, as_of=as_of).collect()}
    loaded = jobs.ingest_observations(spark, folder)
    expected = {
        "recent_mean_temperature": validation.recent_mean_temperature(loaded, as_of).count(),
        "total_records": 1,
        "latest_observation": 1,
        "station_counts": loaded.select("station_id").distinct().count(),
        "weekly_mean_temperature": analytics.weekly_mean_temperature(loaded, as_of).count(),
        "max_wind_change": analytics.max_wind_change(loaded, as_of).count(),
        "daily_humidity_top10": analytics.daily_humidity_top10(loaded).count(),
        "daily_change_top10": analytics.daily_change_top10(loaded).count(),
        "load_counts": 1,
    }
    assert summary == expected
    assert validation.total_records(loaded).first()[0] == loaded.count()

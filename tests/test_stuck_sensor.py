"""Periods of one value that cross hours, on made-up readings."""

import datetime as dt
import re

from mesoframe.plans import monitoring
from mesoframe.schemas import OBSERVATION_SCHEMA

START = dt.datetime(2025, 3, 1)


def test_only_first_and_last_sequences_of_an_hour_go_on(spark):
    minutes = [(0, 5.0), (50, 5.0), (61, 5.0), (70, 6.0), (75, None), (80, 7.0), (90, 5.0), (130, 5.0), (300, 5.0)]
    rows = [
        (f"a_{i}", "a", None, None, None, None, START + dt.timedelta(minutes=at), value, None, 1.0, START.date())
        for i, (at, value) in enumerate(minutes)]
    found = monitoring.stuck_sensor_periods(spark.createDataFrame(rows, OBSERVATION_SCHEMA), 1, 0.0)
    periods = sorted((r["measure"], (r["period_start"] - START).seconds // 60 if r["period_start"] else None, r["value"], r["n_readings"])
                     for r in found.collect())
    offset = periods[0][1]  # the zone of this process
    assert [(m, at - offset, v, n) for m, at, v, n in periods] == [
        ("humidity", 0, 1.0, 9), ("temperature", 0, 5.0, 3), ("temperature", 70, 6.0, 1), ("temperature", 80, 7.0, 1),
        ("temperature", 90, 5.0, 3)]
    # All sequences of a station are never put in order together.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert not re.search(r"windowspecdefinition\(station_id#\d+, measure#\d+, _hour#\d+L? ASC", plan)

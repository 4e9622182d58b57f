"""CSV round trips of awkward station lines, and plan properties."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from mesoframe import session
from mesoframe.plans import analytics, stations
from mesoframe.schemas import STATION_SCHEMA
from mesoframe.sources.tables import read_observations
from tests.conftest import data_root


def plan_text(df) -> str:
    jvm = df.sparkSession._jvm
    mode = jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_csv_round_trip_keeps_values(spark):
    # Made-up station lines with awkward text.
    lines = [
        ("00123", 'Ridge "North", 2', None, None, "America/Denver", 0.9144),
        ("12345", "  Mt. O'Hare  ", 1.5, -2.25, None, 2987.04),
        ("0001K", "Ōlelo Spur", None, None, "", None),
        ("0001K", "Ōlelo Spur", None, None, "", None),
        ("9ZZZZ", None, None, None, "Pacific/Honolulu", -0.0),
        ("X", "line\nbreak", None, None, None, 1e-7),
    ]
    df = spark.createDataFrame(lines, STATION_SCHEMA)
    back = stations.export_catalog_csv(spark, df, session.fresh_path(spark, "csv"))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(lines, key=str)


def test_choose_roster_ignores_partitioning(spark):
    st = spark.read.parquet(os.path.join(data_root(), "sf0.1", "stations.parquet"))
    a = [tuple(r) for r in stations.choose_roster(st.repartition(7), 5, 42).collect()]
    b = [tuple(r) for r in stations.choose_roster(st.coalesce(1), 5, 42).collect()]
    assert a == b and len(a) == 5


def test_partitioned_table_prunes_dates(spark):
    obs = read_observations(spark, os.path.join(data_root(), "sf0.01", "observations.parquet"))
    path = session.fresh_path(spark, "part")
    obs.write.partitionBy("obs_date").parquet(path)
    table = read_observations(spark, path)
    as_of = dt.datetime(2025, 6, 28, 6, 0, tzinfo=dt.timezone.utc)
    plan = plan_text(analytics.weekly_mean_temperature(table, as_of))
    assert "PartitionFilters: [isnotnull(obs_date" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_reports_push_filters_to_the_scan(spark):
    obs = read_observations(spark, os.path.join(data_root(), "sf0.01", "observations.parquet"))
    as_of = dt.datetime(2025, 6, 28, 6, 0, tzinfo=dt.timezone.utc)
    report = analytics.wind_changes(obs, as_of)
    report.collect()
    plan = plan_text(report)
    assert "GreaterThanOrEqual(observed_at" in plan
    assert "GreaterThanOrEqual(obs_date" in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    # The previous-row lookup needs no join back to the raw rows.
    final = plan.split("== Initial Plan ==")[0]
    assert "Join" not in final


def _no_python_reports():
    from mesoframe import jobs

    names = [
        "weekly_mean_temperature", "weekly_mean_temperature_by_id", "wind_changes",
        "max_wind_change", "max_change_by_measure", "daily_humidity_range",
        "daily_humidity_top10", "daily_range_by_measure", "daily_means", "daily_change",
        "daily_change_top10", "recent_mean_temperature", "total_records", "latest_observation",
        "station_counts", "flatten_observations", "flatten_keep_nulls", "reject_summary",
        "response_outcomes", "lookback_filter", "late_features", "dedupe_first_wins",
        "roster_filter", "load_roster", "unknown_station_requests", "catalog_head",
        "station_requests", "catalog_duplicates", "catalog_changes", "station_freshness",
        "stale_roster_stations", "roster_coverage", "daily_completeness", "reporting_gaps",
        "station_name_history", "shared_station_names", "instant_spelling_duplicates",
        "observations_with_zone", "approx_distinct_stations_per_day",
        "approx_temperature_quantiles", "approx_busiest_stations", "out_of_range_readings",
        "catalog_stations_without_data", "delivery_delay", "station_daily_summary",
    ]
    return [(n, getattr(jobs, n)) for n in names]



@pytest.mark.parametrize("name,job", _no_python_reports(), ids=[n for n, _ in _no_python_reports()])
def test_reports_run_without_python(spark, name, job):
    """Every report stays in the JVM: no Python UDF or pandas stage."""
    plan = plan_text(job(spark, os.path.join(data_root(), "sf0.001")))
    for node in ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_each_body_is_parsed_once(spark):
    """Filters on decoded rows must not drag the JSON parse into a pushed-down
    predicate (which would parse every body several times)."""
    from mesoframe.operators import decode
    from mesoframe.plans import ingest
    from mesoframe.sources.tables import read_obs_responses

    responses = read_obs_responses(
        spark, os.path.join(data_root(), "sf0.01", "obs_responses.parquet")
    )
    from mesoframe.operators import catalog
    from mesoframe.sources.tables import read_catalog_pages

    pages = read_catalog_pages(spark, os.path.join(data_root(), "sf0.01", "catalog_pages.parquet"))
    for df in (
        decode.flatten_responses(responses),
        ingest.first_arrivals(responses),
        decode.rejected_payloads(responses),
        catalog.catalog_lines(pages),
        catalog.catalog_head(pages),
    ):
        optimized = df._jdf.queryExecution().optimizedPlan().toString()
        assert optimized.count("from_json(") == 1

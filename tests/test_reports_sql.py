"""Every report compared with its DuckDB formulation, on the sf0.01 tables
and on the small tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from mesoframe import jobs
from mesoframe.plans import analytics, ingest, monitoring, rollup, stations, validation
from mesoframe.streaming import aggregates as streaming_aggregates
from mesoframe.streaming import ingest as streaming_ingest
from tests.compare import assert_same
from tests.conftest import data_root

# (job, equivalent SQL, ordered result)
CASES = [
    (jobs.weekly_mean_temperature, analytics.WEEKLY_MEAN_TEMPERATURE_SQL, False),
    (jobs.weekly_mean_temperature_by_id, analytics.WEEKLY_MEAN_TEMPERATURE_BY_ID_SQL, False),
    (jobs.wind_changes, analytics.WIND_CHANGES_SQL, False),
    (jobs.max_change_by_measure, analytics.MAX_CHANGE_BY_MEASURE_SQL, False),
    (jobs.daily_humidity_range, analytics.DAILY_HUMIDITY_RANGE_SQL, False),
    (jobs.daily_humidity_top10, analytics.DAILY_HUMIDITY_TOP10_SQL, True),
    (jobs.daily_range_by_measure, analytics.DAILY_RANGE_BY_MEASURE_SQL, False),
    (jobs.daily_means, analytics.DAILY_MEANS_SQL, False),
    (jobs.daily_change, analytics.DAILY_CHANGE_SQL, False),
    (jobs.daily_change_top10, analytics.DAILY_CHANGE_TOP10_SQL, True),
    (jobs.recent_mean_temperature, validation.RECENT_MEAN_TEMPERATURE_SQL, True),
    (jobs.total_records, validation.TOTAL_RECORDS_SQL, False),
    (jobs.latest_observation, validation.LATEST_OBSERVATION_SQL, False),
    (jobs.station_counts, validation.STATION_COUNTS_SQL, False),
    (jobs.flatten_observations, ingest.FLATTEN_OBSERVATIONS_SQL, False),
    (jobs.flatten_keep_nulls, ingest.FLATTEN_KEEP_NULLS_SQL, False),
    (jobs.rejected_payloads, ingest.REJECTED_PAYLOADS_SQL, False),
    (jobs.reject_summary, ingest.REJECT_SUMMARY_SQL, False),
    (jobs.response_outcomes, ingest.RESPONSE_OUTCOMES_SQL, False),
    (jobs.lookback_filter, ingest.LOOKBACK_FILTER_SQL, False),
    (jobs.late_features, ingest.LATE_FEATURES_SQL, False),
    (jobs.dedupe_first_wins, ingest.DEDUPE_FIRST_WINS_SQL, False),
    (jobs.new_observations, ingest.NEW_OBSERVATIONS_SQL, False),
    (jobs.ignored_corrections, ingest.IGNORED_CORRECTIONS_SQL, False),
    (jobs.roster_filter, ingest.ROSTER_FILTER_SQL, False),
    (jobs.load_counts, ingest.LOAD_COUNTS_SQL, False),
    (jobs.unknown_station_requests, ingest.UNKNOWN_STATION_REQUESTS_SQL, False),
    (jobs.ingest_observations, ingest.INGEST_OBSERVATIONS_SQL, False),
    (jobs.rebuild_from_responses, ingest.REBUILD_FROM_RESPONSES_SQL, False),
    (jobs.backfill_in_batches, ingest.BACKFILL_IN_BATCHES_SQL, False),
    (jobs.build_station_catalog, stations.BUILD_STATION_CATALOG_SQL, False),
    (jobs.catalog_head, stations.CATALOG_HEAD_SQL, True),
    (jobs.choose_roster, stations.CHOOSE_ROSTER_SQL, False),
    (jobs.export_catalog_csv, stations.EXPORT_CATALOG_CSV_SQL, False),
    (jobs.station_requests, stations.STATION_REQUESTS_SQL, False),
    (jobs.catalog_duplicates, stations.CATALOG_DUPLICATES_SQL, False),
    (jobs.catalog_changes, stations.CATALOG_CHANGES_SQL, False),
    (jobs.station_freshness, monitoring.STATION_FRESHNESS_SQL, False),
    (jobs.stale_roster_stations, monitoring.STALE_ROSTER_STATIONS_SQL, False),
    (jobs.roster_coverage, monitoring.ROSTER_COVERAGE_SQL, False),
    (jobs.daily_completeness, monitoring.DAILY_COMPLETENESS_SQL, False),
    (jobs.reporting_gaps, monitoring.REPORTING_GAPS_SQL, False),
    (jobs.station_name_history, monitoring.STATION_NAME_HISTORY_SQL, False),
    (jobs.shared_station_names, monitoring.SHARED_STATION_NAMES_SQL, False),
    (jobs.instant_spelling_duplicates, monitoring.INSTANT_SPELLING_DUPLICATES_SQL, False),
    (jobs.observations_with_zone, monitoring.OBSERVATIONS_WITH_ZONE_SQL, False),
    (jobs.streaming_station_counts, streaming_aggregates.STREAMING_STATION_COUNTS_SQL, False),
    (jobs.streaming_latest_observation, streaming_aggregates.STREAMING_LATEST_OBSERVATION_SQL, False),
    (jobs.streaming_daily_humidity_range, streaming_aggregates.STREAMING_DAILY_HUMIDITY_RANGE_SQL, False),
    (jobs.streaming_hourly_counts, streaming_aggregates.STREAMING_HOURLY_COUNTS_SQL, False),
    (jobs.streaming_reject_counts, streaming_ingest.STREAMING_REJECT_COUNTS_SQL, False),
    (jobs.streaming_ingest, streaming_ingest.STREAMING_INGEST_SQL, False),
    (jobs.out_of_range_readings, monitoring.OUT_OF_RANGE_READINGS_SQL, False),
    (jobs.catalog_stations_without_data, monitoring.CATALOG_STATIONS_WITHOUT_DATA_SQL, False),
    (jobs.delivery_delay, ingest.DELIVERY_DELAY_SQL, False),
    (jobs.station_daily_summary, analytics.STATION_DAILY_SUMMARY_SQL, False),
    (jobs.daily_rollup, rollup.DAILY_ROLLUP_SQL, False),
]


def _folders():
    root = data_root()
    out = [os.path.join(root, "sf0.01")]
    odd = os.path.join(root, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, folder_name, job, sql, ordered):
    folder = os.path.join(data_root(), folder_name)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} not present")
    assert_same(job(spark, folder), folder, sql, ordered)


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_sql_does_not_depend_on_the_session_zone(spark, job, sql, ordered):
    """The SQL states results in UTC whatever the DuckDB session zone is."""
    folder = os.path.join(data_root(), "sf0.01")
    from tests.compare import duckdb_rows, normalize

    _, utc = duckdb_rows(folder, sql, "UTC")
    _, other = duckdb_rows(folder, sql, "America/New_York")
    assert normalize(utc, ordered) == normalize(other, ordered)

"""Runnable jobs over a folder of tables: ``job(spark, tables_dir, ...)``.

Each job reads the tables it needs from ``tables_dir`` (``<name>.parquet``),
applies one report or load, and returns the resulting DataFrame.  Reports
that depend on the run instant take ``as_of``; when it is not given, the run
instant is the latest ``fetched_at`` of the saved observation responses, i.e.
the moment of the most recent ingestion run, read once at the job boundary.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mesoframe import session
from mesoframe.operators import catalog, decode
from mesoframe.plans import (
    analytics,
    climate,
    forecast,
    hourly,
    ingest,
    maintenance,
    monitoring,
    neighbours,
    stations,
    validation,
)
from mesoframe.plans import wind_events as events
from mesoframe.schemas import FEATURE_COLUMNS, OBSERVATION_COLUMNS, REJECT_SCHEMA
from mesoframe.sources.tables import Tables, read_observations


def _tables(spark: SparkSession, tables_dir: str) -> Tables:
    session.configure(spark)
    return Tables(tables_dir)


def run_instant(spark: SparkSession, tables_dir: str) -> dt.datetime:
    """The run instant of a folder of tables: latest response fetch time,
    else latest stored observation, else the current time."""
    t = _tables(spark, tables_dir)
    latest = t.obs_responses(spark, for_parsing=False).agg(F.max("fetched_at")).first()[0]
    if latest is None:
        latest = t.observations(spark).agg(F.max("observed_at")).first()[0]
    if latest is None:
        return dt.datetime.now(dt.timezone.utc)
    # Collected timestamps are naive datetimes in the local zone of this
    # process; astimezone reads them as such.
    return latest.astimezone(dt.timezone.utc)


def _as_of(spark: SparkSession, tables_dir: str, as_of):
    return as_of if as_of is not None else run_instant(spark, tables_dir)


# --- analytics -------------------------------------------------------------


def weekly_mean_temperature(spark, tables_dir, as_of=None) -> DataFrame:
    """Mean temperature per station name over the previous week."""
    obs = _tables(spark, tables_dir).observations(spark)
    return analytics.weekly_mean_temperature(obs, _as_of(spark, tables_dir, as_of))


def weekly_mean_temperature_by_id(spark, tables_dir, as_of=None) -> DataFrame:
    """Mean temperature per station id over the previous week."""
    obs = _tables(spark, tables_dir).observations(spark)
    return analytics.weekly_mean_temperature_by_id(
        obs, _as_of(spark, tables_dir, as_of)
    )


def wind_changes(spark, tables_dir, as_of=None, days=7) -> DataFrame:
    """Per-reading wind change over the trailing window."""
    obs = _tables(spark, tables_dir).observations(spark)
    return analytics.wind_changes(obs, _as_of(spark, tables_dir, as_of), days)


def max_wind_change(spark, tables_dir, as_of=None, days=7) -> DataFrame:
    """Largest consecutive wind change per station name."""
    obs = _tables(spark, tables_dir).observations(spark)
    return analytics.max_wind_change(obs, _as_of(spark, tables_dir, as_of), days)


def max_change_by_measure(
    spark, tables_dir, as_of=None, measure="temperature", days=7
) -> DataFrame:
    """Largest consecutive change of a measure per station id."""
    obs = _tables(spark, tables_dir).observations(spark)
    return analytics.max_change_by_measure(
        obs, _as_of(spark, tables_dir, as_of), measure, days
    )


def daily_humidity_range(spark, tables_dir) -> DataFrame:
    """Daily humidity range per station name."""
    return analytics.daily_humidity_range(_tables(spark, tables_dir).observations(spark))


def daily_humidity_top10(spark, tables_dir) -> DataFrame:
    """Newest ten rows of the daily humidity range report."""
    return analytics.daily_humidity_top10(_tables(spark, tables_dir).observations(spark))


def daily_range_by_measure(spark, tables_dir, measure="temperature") -> DataFrame:
    """Daily range of a measure per station id."""
    obs = _tables(spark, tables_dir).observations(spark)
    return analytics.daily_range_by_measure(obs, measure)


def daily_means(spark, tables_dir) -> DataFrame:
    """Daily means per station id."""
    return analytics.daily_means(_tables(spark, tables_dir).observations(spark))


def daily_change(spark, tables_dir) -> DataFrame:
    """Day-over-day change of daily means per station id."""
    return analytics.daily_change(_tables(spark, tables_dir).observations(spark))


def daily_change_top10(spark, tables_dir) -> DataFrame:
    """First rows of the day-over-day change report."""
    return analytics.daily_change_top10(_tables(spark, tables_dir).observations(spark))


# --- validation ------------------------------------------------------------


def recent_mean_temperature(spark, tables_dir, as_of=None, days=7) -> DataFrame:
    """Recent mean temperature per station id, warmest first."""
    obs = _tables(spark, tables_dir).observations(spark)
    return validation.recent_mean_temperature(
        obs, _as_of(spark, tables_dir, as_of), days
    )


def total_records(spark, tables_dir) -> DataFrame:
    """Stored row count."""
    return validation.total_records(_tables(spark, tables_dir).observations(spark))


def latest_observation(spark, tables_dir) -> DataFrame:
    """Latest stored observation instant."""
    return validation.latest_observation(_tables(spark, tables_dir).observations(spark))


def station_counts(spark, tables_dir) -> DataFrame:
    """Stored rows per station id."""
    return validation.station_counts(_tables(spark, tables_dir).observations(spark))


# --- decoding and loading --------------------------------------------------


def flatten_observations(spark, tables_dir) -> DataFrame:
    """Decoded feature rows with missing measures stored as 0."""
    responses = _tables(spark, tables_dir).obs_responses(spark)
    return decode.flatten_responses(responses, "zero").select(*FEATURE_COLUMNS)


def flatten_keep_nulls(spark, tables_dir) -> DataFrame:
    """Decoded feature rows with missing measures kept null."""
    responses = _tables(spark, tables_dir).obs_responses(spark)
    return decode.flatten_responses(responses, "null").select(*FEATURE_COLUMNS)


def rejected_payloads(spark, tables_dir, quarantine_path=None) -> DataFrame:
    """Rejected responses and features, written to a quarantine folder and
    returned as read back from it."""
    responses = _tables(spark, tables_dir).obs_responses(spark)
    path = quarantine_path or session.fresh_path(spark, "quarantine")
    ingest.add_rejects(decode.rejected_payloads(responses), path)
    return spark.read.schema(REJECT_SCHEMA).parquet(path)


def reject_summary(spark, tables_dir) -> DataFrame:
    """Reject counts per station and reason."""
    responses = _tables(spark, tables_dir).obs_responses(spark)
    rejects = decode.rejected_payloads(responses)
    return rejects.groupBy("station_id", "reason").agg(F.count("*").alias("n_rejects"))


def response_outcomes(spark, tables_dir) -> DataFrame:
    """How each station's requests ended."""
    return decode.response_outcomes(_tables(spark, tables_dir).obs_responses(spark))


def lookback_filter(spark, tables_dir) -> DataFrame:
    """Decoded features inside their request's window."""
    return ingest.lookback_filter(_tables(spark, tables_dir).obs_responses(spark))


def late_features(spark, tables_dir) -> DataFrame:
    """Features observed before their request's window."""
    return ingest.late_features(_tables(spark, tables_dir).obs_responses(spark))


def dedupe_first_wins(spark, tables_dir) -> DataFrame:
    """First arrival of every natural key among decoded in-window features."""
    return ingest.first_arrivals(_tables(spark, tables_dir).obs_responses(spark))


def new_observations(spark, tables_dir) -> DataFrame:
    """First arrivals whose key is not stored yet."""
    t = _tables(spark, tables_dir)
    return ingest.new_rows_for(t.obs_responses(spark), t.observations(spark), prune=True)


def ignored_corrections(spark, tables_dir) -> DataFrame:
    """Resent readings that differ from the stored row of their key."""
    t = _tables(spark, tables_dir)
    return ingest.ignored_corrections(
        t.obs_responses(spark), t.observations(spark), prune=True
    )


def roster_filter(spark, tables_dir) -> DataFrame:
    """Raw responses of roster stations."""
    t = _tables(spark, tables_dir)
    return ingest.roster_filter(t.obs_responses(spark, for_parsing=False), t.roster(spark))


def load_roster(spark, tables_dir) -> DataFrame:
    """One roster line per station id (a missing roster reads as empty)."""
    return ingest.load_roster(_tables(spark, tables_dir).roster(spark))


def load_counts(spark, tables_dir) -> DataFrame:
    """Counts of loading roster stations' responses into the stored table."""
    t = _tables(spark, tables_dir)
    return ingest.load_counts(
        t.obs_responses(spark), t.roster(spark), t.observations(spark), prune=True
    )


def unknown_station_requests(spark, tables_dir) -> DataFrame:
    """Requested ids that appear on no saved catalog line."""
    t = _tables(spark, tables_dir)
    responses = t.obs_responses(spark, for_parsing=False).select(
        "response_seq", "station_id", "status"
    )
    unknown = responses.join(t.stations(spark).select("station_id"), "station_id", "left_anti")
    # Repeated deliveries collapse per (id, response_seq) first; both counts
    # are then plain aggregates.
    per_request = unknown.groupBy("station_id", "response_seq").agg(
        F.max((F.col("status") == 200).cast("int")).alias("ok")
    )
    return per_request.groupBy("station_id").agg(
        F.count("*").alias("n_requests"),
        F.count_if(F.col("ok") == 1).alias("n_ok"),
    )


def _target(spark, t: Tables, table_path: str | None) -> tuple[str, DataFrame | None]:
    """Where a load job appends, and the read-only history it extends.

    By default new rows go to a fresh table that extends the folder's stored
    observations (left untouched).  When ``table_path`` is the folder's own
    observation table, the job appends to it and there is no separate
    history.
    """
    own = t.path("observations")
    if table_path is not None and table_path.rstrip("/") == own.rstrip("/"):
        return own, None
    return table_path or session.fresh_path(spark, "observations"), t.observations(spark)


def _overlay(spark, history: DataFrame | None, table_path: str) -> DataFrame:
    """Read-only history plus the rows a job appended to ``table_path``."""
    added = read_observations(spark, table_path).select(*OBSERVATION_COLUMNS)
    if history is None:
        return added
    return history.select(*OBSERVATION_COLUMNS).unionByName(added)


def ingest_observations(spark, tables_dir, missing="zero", table_path=None) -> DataFrame:
    """Load roster stations' responses idempotently and return the table.

    The stored history in ``tables_dir`` is read-only here, so new rows are
    appended to a fresh table (partitioned by obs_date) that extends it; the
    result is history plus appended rows.
    """
    t = _tables(spark, tables_dir)
    target, history = _target(spark, t, table_path)
    ingest.load_observations(
        spark,
        t.obs_responses(spark),
        t.roster(spark),
        target,
        session.fresh_path(spark, "quarantine"),
        missing,
        history,
    )
    return _overlay(spark, history, target)


def rebuild_from_responses(spark, tables_dir, table_path=None) -> DataFrame:
    """Rebuild an observation table from every saved response."""
    t = _tables(spark, tables_dir)
    target = table_path or session.fresh_path(spark, "observations")
    ingest.rebuild_observations(
        spark, t.obs_responses(spark), target, session.fresh_path(spark, "quarantine")
    )
    return read_observations(spark, target).select(*OBSERVATION_COLUMNS)


def backfill_in_batches(spark, tables_dir, runs=3, table_path=None) -> DataFrame:
    """Replay saved responses in ``runs`` consecutive response_seq ranges."""
    t = _tables(spark, tables_dir)
    target, history = _target(spark, t, table_path)
    ingest.backfill_in_batches(
        spark,
        t.obs_responses(spark),
        t.roster(spark),
        target,
        session.fresh_path(spark, "quarantine"),
        runs,
        target + "-progress",
        "zero",
        history,
    )
    return _overlay(spark, history, target)


# --- catalog and roster ----------------------------------------------------


def build_station_catalog(spark, tables_dir, path=None) -> DataFrame:
    """Decode catalog pages and save the catalog as CSV; returns it read back."""
    t = _tables(spark, tables_dir)
    target = path or session.fresh_path(spark, "stations.csv")
    return stations.build_station_catalog(spark, t.catalog_pages(spark), target)


def catalog_head(spark, tables_dir, n=100) -> DataFrame:
    """First catalog lines in response order."""
    return catalog.catalog_head(_tables(spark, tables_dir).catalog_pages(spark), n)


def choose_roster(spark, tables_dir, n=5, seed=42, path=None) -> DataFrame:
    """Seeded sample of catalog lines, saved as the roster CSV."""
    t = _tables(spark, tables_dir)
    target = path or session.fresh_path(spark, "roster.csv")
    sample = stations.choose_roster(t.stations(spark), n, seed)
    return stations.save_roster(spark, sample, target)


def export_catalog_csv(spark, tables_dir, path=None) -> DataFrame:
    """Saved catalog written as CSV and read back."""
    t = _tables(spark, tables_dir)
    target = path or session.fresh_path(spark, "stations.csv")
    return stations.export_catalog_csv(spark, t.stations(spark), target)


def station_requests(
    spark, tables_dir, as_of=None, base_url=stations.DEFAULT_BASE_URL
) -> DataFrame:
    """One observation request per roster station."""
    roster = _tables(spark, tables_dir).roster(spark)
    return stations.station_requests(roster, _as_of(spark, tables_dir, as_of), base_url)


def catalog_duplicates(spark, tables_dir) -> DataFrame:
    """Ids listed more than once in the saved catalog."""
    return stations.catalog_duplicates(_tables(spark, tables_dir).stations(spark))


def catalog_changes(spark, tables_dir) -> DataFrame:
    """Stations added, removed or renamed between saved and fresh catalog."""
    t = _tables(spark, tables_dir)
    return stations.catalog_changes(t.stations(spark), t.catalog_pages(spark))


def merged_station_records(spark, tables_dir) -> DataFrame:
    """One complete record per station, merged from all tables that name it."""
    t = _tables(spark, tables_dir)
    return stations.merged_station_records(
        t.catalog_pages(spark), t.stations(spark), t.roster(spark), t.observations(spark)
    )


# --- monitoring ------------------------------------------------------------


def station_freshness(spark, tables_dir, as_of=None) -> DataFrame:
    """Latest observation per station and its age."""
    obs = _tables(spark, tables_dir).observations(spark)
    return monitoring.station_freshness(obs, _as_of(spark, tables_dir, as_of))


def stale_roster_stations(spark, tables_dir, as_of=None, max_age_hours=24.0) -> DataFrame:
    """Roster stations without a recent enough reading."""
    t = _tables(spark, tables_dir)
    return monitoring.stale_roster_stations(
        t.roster(spark), t.observations(spark), _as_of(spark, tables_dir, as_of), max_age_hours
    )


def roster_coverage(spark, tables_dir) -> DataFrame:
    """Stored rows and time range of every roster station."""
    t = _tables(spark, tables_dir)
    return monitoring.roster_coverage(t.roster(spark), t.observations(spark))


def daily_completeness(spark, tables_dir) -> DataFrame:
    """Per station and UTC day: rows, hours, instants, readings per measure."""
    return monitoring.daily_completeness(_tables(spark, tables_dir).observations(spark))


def reporting_gaps(spark, tables_dir, min_gap_hours=6.0) -> DataFrame:
    """Silences longer than ``min_gap_hours`` per station."""
    obs = _tables(spark, tables_dir).observations(spark)
    return monitoring.reporting_gaps(obs, min_gap_hours)


def station_name_history(spark, tables_dir) -> DataFrame:
    """Ids stored under more than one name."""
    return monitoring.station_name_history(_tables(spark, tables_dir).observations(spark))


def shared_station_names(spark, tables_dir) -> DataFrame:
    """Names stored for more than one id."""
    return monitoring.shared_station_names(_tables(spark, tables_dir).observations(spark))


def instant_spelling_duplicates(spark, tables_dir) -> DataFrame:
    """Readings stored twice under two spellings of one instant."""
    obs = _tables(spark, tables_dir).observations(spark)
    return monitoring.instant_spelling_duplicates(obs)


def observations_with_zone(spark, tables_dir) -> DataFrame:
    """Observations with the zone taken from the roster."""
    t = _tables(spark, tables_dir)
    return monitoring.observations_with_zone(t.observations(spark), t.roster(spark))


def approx_distinct_stations_per_day(spark, tables_dir) -> DataFrame:
    """Estimated distinct reporting stations per UTC date."""
    obs = _tables(spark, tables_dir).observations(spark)
    return monitoring.approx_distinct_stations_per_day(obs)


def approx_temperature_quantiles(spark, tables_dir) -> DataFrame:
    """Approximate temperature median and 90th percentile per station."""
    obs = _tables(spark, tables_dir).observations(spark)
    return monitoring.approx_temperature_quantiles(obs)


def approx_busiest_stations(spark, tables_dir, k=10) -> DataFrame:
    """The stations with the most stored rows."""
    return monitoring.busiest_stations(_tables(spark, tables_dir).observations(spark), k)


# --- streaming -------------------------------------------------------------


# ``state_path`` names the folder of a stream's checkpoint and output. A job that
# is called again with the same one goes on where it stopped and reads only new
# files; without it, a job starts afresh.


def _stream_observations(spark, tables_dir, aggregate: str, state_path: str | None) -> DataFrame:
    from mesoframe.schemas import OBSERVATION_SCHEMA
    from mesoframe.streaming import aggregates, runner

    t = _tables(spark, tables_dir)
    runner.prepare(spark)
    stream = runner.file_stream(spark, t.path("observations"), OBSERVATION_SCHEMA)
    base = state_path or session.fresh_path(spark, f"stream-{aggregate}")
    return aggregates.run_aggregate(aggregate, stream, base + "/checkpoint", base + "/log")


def streaming_station_counts(spark, tables_dir, state_path=None) -> DataFrame:
    """Running row count per station over the table read as a stream."""
    return _stream_observations(spark, tables_dir, "station_counts", state_path)


def streaming_latest_observation(spark, tables_dir, state_path=None) -> DataFrame:
    """Running latest instant per station over the table read as a stream."""
    return _stream_observations(spark, tables_dir, "latest_observation", state_path)


def streaming_daily_humidity_range(spark, tables_dir, state_path=None) -> DataFrame:
    """Running daily humidity range per name over the table read as a stream."""
    return _stream_observations(spark, tables_dir, "daily_humidity_range", state_path)


def streaming_hourly_counts(spark, tables_dir, state_path=None) -> DataFrame:
    """Hourly event-time counts per station over the table read as a stream."""
    return _stream_observations(spark, tables_dir, "hourly_counts", state_path)


def streaming_wind_changes(spark, tables_dir, state_path=None) -> DataFrame:
    """Change of every wind reading over the table read as a stream; late
    readings correct earlier changes."""
    from mesoframe.schemas import OBSERVATION_SCHEMA
    from mesoframe.streaming import runner, wind

    t = _tables(spark, tables_dir)
    runner.prepare(spark)
    stream = runner.file_stream(spark, t.path("observations"), OBSERVATION_SCHEMA)
    base = state_path or session.fresh_path(spark, "stream-wind")
    return wind.wind_changes_stream(stream, base + "/checkpoint", base + "/log")


def streaming_reject_counts(spark, tables_dir, state_path=None) -> DataFrame:
    """Running reject count per reason over responses read as a stream."""
    from mesoframe.schemas import OBS_RESPONSE_SCHEMA
    from mesoframe.streaming import ingest as stream_ingest
    from mesoframe.streaming import runner

    t = _tables(spark, tables_dir)
    runner.prepare(spark)
    stream = runner.file_stream(spark, t.path("obs_responses"), OBS_RESPONSE_SCHEMA)
    base = state_path or session.fresh_path(spark, "stream-rejects")
    return stream_ingest.reject_counts_stream(
        stream, base + "/quarantine", base + "/counts", base + "/checkpoint"
    )


def streaming_ingest(spark, tables_dir, missing="zero", table_path=None, state_path=None) -> DataFrame:
    """Load responses as a stream into a table extending the stored history."""
    from mesoframe.schemas import OBS_RESPONSE_SCHEMA
    from mesoframe.streaming import ingest as stream_ingest
    from mesoframe.streaming import runner

    t = _tables(spark, tables_dir)
    runner.prepare(spark)
    base = state_path or session.fresh_path(spark, "stream-ingest")
    target, history = _target(spark, t, table_path or base + "/observations")
    stream = runner.file_stream(spark, t.path("obs_responses"), OBS_RESPONSE_SCHEMA)
    stream_ingest.ingest_stream(
        stream,
        t.roster(spark),
        target,
        base + "/quarantine",
        base + "/checkpoint",
        missing,
        history,
    )
    return _overlay(spark, history, target)


# --- full run --------------------------------------------------------------


def full_run(spark, tables_dir, as_of=None, table_path=None) -> DataFrame:
    """Ingest roster stations' responses, then validate and analyse the
    loaded table; returns one row per report with its row count."""
    from mesoframe.plans import run

    t = _tables(spark, tables_dir)
    instant = _as_of(spark, tables_dir, as_of)
    target, history = _target(spark, t, table_path)
    reports = run.full_run(
        spark,
        t.obs_responses(spark),
        t.roster(spark),
        target,
        session.fresh_path(spark, "quarantine"),
        instant,
        history=history,
    )
    return run.run_summary(reports)


def full_run_results(spark, tables_dir, as_of=None, table_path=None) -> DataFrame:
    """Ingest roster stations' responses, then deliver the values of the eight
    validation and analysis reports over the loaded table, in whole."""
    from mesoframe.plans import run

    t = _tables(spark, tables_dir)
    instant = _as_of(spark, tables_dir, as_of)
    target, history = _target(spark, t, table_path)
    quarantine = session.fresh_path(spark, "quarantine")
    ingest.load_observations(
        spark, t.obs_responses(spark), t.roster(spark), target, quarantine, history=history
    )
    obs = _overlay(spark, history, target)
    return run.report_values({
        "recent_mean_temperature": validation.recent_mean_temperature(obs, instant),
        "total_records": validation.total_records(obs),
        "latest_observation": validation.latest_observation(obs),
        "station_counts": validation.station_counts(obs),
        "weekly_mean_temperature": analytics.weekly_mean_temperature(obs, instant),
        "max_wind_change": analytics.max_wind_change(obs, instant),
        "daily_humidity_range": analytics.daily_humidity_range(obs),
        "daily_change": analytics.daily_change(obs),
    })


# --- further reports -------------------------------------------------------


def out_of_range_readings(spark, tables_dir) -> DataFrame:
    """Stored readings outside the plausible range of their measure."""
    return monitoring.out_of_range_readings(_tables(spark, tables_dir).observations(spark))


def catalog_stations_without_data(spark, tables_dir) -> DataFrame:
    """Catalog stations that never reported a stored observation."""
    t = _tables(spark, tables_dir)
    return monitoring.catalog_stations_without_data(t.stations(spark), t.observations(spark))


def delivery_delay(spark, tables_dir) -> DataFrame:
    """Delay from observation to first delivery, per station."""
    return ingest.delivery_delay(_tables(spark, tables_dir).obs_responses(spark))


def station_daily_summary(spark, tables_dir) -> DataFrame:
    """Daily mean, minimum and maximum of every measure per station."""
    return analytics.station_daily_summary(_tables(spark, tables_dir).observations(spark))


def daily_rollup(spark, tables_dir, path=None) -> DataFrame:
    """Build the daily rollup of the stored table, write it partitioned by
    obs_date and return it as read back."""
    from mesoframe.plans import rollup

    target = path or session.fresh_path(spark, "rollup")
    obs = _tables(spark, tables_dir).observations(spark)
    rollup.write_rollup(rollup.daily_rollup(obs), target)
    rolled = rollup.read_rollup(spark, target)
    return rolled.select(*rollup.daily_rollup(obs).columns)


def stuck_sensor_periods(spark, tables_dir, min_readings=3, min_hours=3.0) -> DataFrame:
    """Periods in which a station keeps sending one value of a measure."""
    obs = _tables(spark, tables_dir).observations(spark)
    return monitoring.stuck_sensor_periods(obs, min_readings, min_hours)


def hourly_series(spark, tables_dir, max_gap_hours=6) -> DataFrame:
    """A regular hourly series per station, with short gaps filled."""
    return hourly.hourly_series(_tables(spark, tables_dir).observations(spark), max_gap_hours)


def neighbour_temperature_bias(spark, tables_dir, k=5, radius_km=100.0) -> DataFrame:
    """How far each station's temperature lies from that of nearby stations."""
    obs = _tables(spark, tables_dir).observations(spark)
    return neighbours.neighbour_temperature_bias(obs, k, radius_km)


def monthly_climate_report(spark, tables_dir) -> DataFrame:
    """Highs, lows, wind and humidity per station and month of its own time zone."""
    t = _tables(spark, tables_dir)
    return climate.monthly_climate_report(t.observations(spark), t.stations(spark), t.roster(spark))


def forecast_temperature(spark, tables_dir, as_of="2025-06-01T00:00:00Z", days=7) -> DataFrame:
    """Hourly temperature of every station for the days from ``as_of``."""
    return forecast.forecast_temperature(_tables(spark, tables_dir).observations(spark), as_of, days)


def wind_events(spark, tables_dir, min_wind=20.0, radius_km=100.0) -> DataFrame:
    """Winds that rose at neighbouring stations together or in turn."""
    return events.wind_events(_tables(spark, tables_dir).observations(spark), min_wind, radius_km)


# --- upkeep of the stored table --------------------------------------------


def correct_stored_readings(spark, tables_dir, table_path=None) -> DataFrame:
    """Stored observations with the measures of their newest delivery.

    Corrects the table at ``table_path``, partitioned by obs_date. Without it, a
    partitioned copy of the folder's own table is corrected, which stays as it is.
    """
    t = _tables(spark, tables_dir)
    if table_path is None:
        table_path = session.fresh_path(spark, "observations")
        ingest.write_observations(t.observations(spark), table_path, "overwrite")
    maintenance.correct_readings(spark, t.obs_responses(spark), table_path)
    return read_observations(spark, table_path).select(*OBSERVATION_COLUMNS)

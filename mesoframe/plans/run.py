"""One complete run: load, validate and analyse at one instant."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mesoframe.plans import analytics, ingest, validation
from mesoframe.schemas import OBSERVATION_COLUMNS
from mesoframe.sources.tables import read_observations

log = logging.getLogger(__name__)


def full_run(
    spark: SparkSession,
    responses: DataFrame,
    roster: DataFrame,
    table_path: str,
    quarantine_path: str,
    as_of,
    missing: str = "zero",
    history: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Load the responses, then return every validation and analysis report
    over the loaded table, by name.  The clock is read once: ``as_of``."""
    load = ingest.load_observations(
        spark, responses, roster, table_path, quarantine_path, missing, history
    )
    obs = read_observations(spark, table_path).select(*OBSERVATION_COLUMNS)
    if history is not None:
        obs = history.select(*OBSERVATION_COLUMNS).unionByName(obs)
    counts = spark.createDataFrame([load.counts]) if load.counts else None
    reports = {
        "recent_mean_temperature": validation.recent_mean_temperature(obs, as_of),
        "total_records": validation.total_records(obs),
        "latest_observation": validation.latest_observation(obs),
        "station_counts": validation.station_counts(obs),
        "weekly_mean_temperature": analytics.weekly_mean_temperature(obs, as_of),
        "max_wind_change": analytics.max_wind_change(obs, as_of),
        "daily_humidity_top10": analytics.daily_humidity_top10(obs),
        "daily_change_top10": analytics.daily_change_top10(obs),
    }
    if counts is not None:
        reports["load_counts"] = counts
    return reports


def run_summary(reports: dict[str, DataFrame]) -> DataFrame:
    """One row per report: its name and number of rows."""
    parts = [
        df.agg(F.count("*").alias("n_rows")).select(
            F.lit(name).alias("report"), "n_rows"
        )
        for name, df in reports.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


#: Columns of a report row that say what it is about; the others are values.
SUBJECT_COLUMNS = ("station_id", "station_name", "obs_date")


def report_values(reports: dict[str, DataFrame]) -> DataFrame:
    """One row per report row and value column: ``report``, the subject columns
    (null where a report lacks one), ``measure``, and the number in ``value`` or
    the instant in ``value_time``."""
    parts = []
    for name, report in reports.items():
        kinds = dict(report.dtypes)
        empty = {"station_id": "string", "station_name": "string", "obs_date": "date"}
        subject = [F.col(c) if c in kinds else F.lit(None).cast(empty[c]).alias(c) for c in SUBJECT_COLUMNS]
        values = []
        for column, kind in kinds.items():
            if column in SUBJECT_COLUMNS:
                continue
            instant = kind == "timestamp"
            values.append(F.struct(
                F.lit(column).alias("measure"),
                (F.lit(None) if instant else F.col(column)).cast("double").alias("value"),
                (F.col(column) if instant else F.lit(None)).cast("timestamp").alias("value_time"),
            ))
        part = report.select(F.lit(name).alias("report"), *subject, F.inline(F.array(*values)))
        parts.append(part)
    return reduce(DataFrame.unionByName, parts)


def fetch_and_ingest(
    spark: SparkSession,
    roster: DataFrame,
    as_of,
    base_url: str,
    transport,
    responses_path: str,
    table_path: str,
    quarantine_path: str,
    missing: str = "zero",
    history: DataFrame | None = None,
    concurrency: int = 8,
) -> ingest.LoadResult:
    """Request every roster station's observations, save the raw responses,
    then load this run's responses idempotently.

    Responses are appended to ``responses_path`` with sequence numbers after
    the ones already saved; the load reads them back from there, so a failed
    load is retried from the saved responses without fetching again.
    """
    from mesoframe.plans.stations import station_requests
    from mesoframe.sources import http
    from mesoframe.sources.tables import read_obs_responses

    saved_before = read_obs_responses(spark, responses_path, for_parsing=False)
    last_seq = saved_before.agg(F.max("response_seq")).first()[0]
    first_seq = (last_seq or 0) + 1
    requests = station_requests(roster, as_of, base_url)
    fetched = http.fetch(requests, transport, concurrency)
    saved = http.save_responses(spark, fetched, responses_path, first_seq)
    this_run = saved.filter(F.col("response_seq") >= first_seq)
    return ingest.load_observations(
        spark, this_run, roster, table_path, quarantine_path, missing, history
    )


def fetch_catalog(
    spark: SparkSession, base_url: str, transport, pages_path: str, catalog_path: str, max_pages: int = 1000
) -> DataFrame | None:
    """Request the station catalog page by page, save the raw pages, and build the catalog.

    Every page names the next one, so they are requested one after another, until a page
    has no stations or names none. Pages are appended to ``pages_path``. The catalog at
    ``catalog_path`` is written from this run's pages only if all of them arrived;
    otherwise it stays as it was and the result is None.
    """
    from mesoframe.plans.stations import build_station_catalog
    from mesoframe.schemas import CATALOG_PAGE_SCHEMA
    from mesoframe.session import path_exists
    from mesoframe.sources import http

    last_seq = None
    if path_exists(spark, pages_path):
        saved = spark.read.schema(CATALOG_PAGE_SCHEMA).parquet(pages_path)
        last_seq = saved.agg(F.max("response_seq")).first()[0]
    first_seq = seq = (last_seq or 0) + 1
    url = f"{base_url}/stations"
    following = F.when(
        F.get_json_object("body", "$.features[0]").isNotNull(), F.get_json_object("body", "$.pagination.next"))
    while url and seq < first_seq + max_pages:
        request = spark.createDataFrame([(None, None, url)], "station_id string, start timestamp, request_url string")
        saved = http.save_catalog_pages(spark, http.fetch(request, transport, 1), pages_path, seq)
        status, url = saved.filter(F.col("response_seq") == seq).select("status", following).first()
        if status != 200:
            log.warning("catalog page %d failed with status %s; the catalog stays as it was", seq, status)
            return None
        seq += 1
    return build_station_catalog(spark, saved.filter(F.col("response_seq") >= first_seq), catalog_path)

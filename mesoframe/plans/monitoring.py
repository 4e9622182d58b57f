"""Data-quality and operations reports over stored observations, the roster,
the catalog and the saved responses."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mesoframe.functions.time import as_of_instant, instant_literal, utc_hour
from mesoframe.operators.sequence import hour_bucket



def _micros_between(start, end):
    return F.unix_micros(end) - F.unix_micros(start)


def _roster_ids(roster: DataFrame) -> DataFrame:
    return roster.select("station_id").distinct()


def _per_station(obs: DataFrame) -> DataFrame:
    return obs.groupBy("station_id").agg(
        F.count("*").alias("n_observations"),
        F.min("observed_at").alias("first_observed_at"),
        F.max("observed_at").alias("last_observed_at"),
    )


def station_freshness(obs: DataFrame, as_of) -> DataFrame:
    """Latest observation per station id and its age in hours at ``as_of``."""
    per = _per_station(obs)
    age = _micros_between(F.col("last_observed_at"), instant_literal(as_of)) / F.lit(
        3_600_000_000.0
    )
    return per.select(
        "station_id",
        F.col("last_observed_at").alias("latest_observed_at"),
        "n_observations",
        age.alias("age_hours"),
    )


def stale_roster_stations(
    roster: DataFrame, obs: DataFrame, as_of, max_age_hours: float = 24.0
) -> DataFrame:
    """Roster stations with no stored row or none newer than the allowed age."""
    cutoff = as_of_instant(as_of) - dt.timedelta(hours=max_age_hours)
    latest = obs.join(_roster_ids(roster), "station_id", "left_semi").groupBy(
        "station_id"
    ).agg(F.max("observed_at").alias("latest_observed_at"))
    joined = _roster_ids(roster).join(latest, "station_id", "left")
    stale = F.col("latest_observed_at").isNull() | (
        F.col("latest_observed_at") < instant_literal(cutoff)
    )
    return joined.filter(stale).select("station_id", "latest_observed_at")


def roster_coverage(roster: DataFrame, obs: DataFrame) -> DataFrame:
    """Row count and time range for every roster station, with or without data."""
    ids = _roster_ids(roster)
    per = _per_station(obs.join(ids, "station_id", "left_semi"))
    joined = ids.join(per, "station_id", "left")
    return joined.select(
        "station_id",
        F.coalesce(F.col("n_observations"), F.lit(0)).cast("bigint").alias("n_observations"),
        "first_observed_at",
        "last_observed_at",
    )


def daily_completeness(obs: DataFrame) -> DataFrame:
    """Rows, hours covered, distinct instants and readings per measure for
    every station and UTC day with data.

    Repeated instants are collapsed first (distinct instants = groups), and
    the hours of a UTC day are counted as set bits of a 24-bit mask, so both
    levels are plain hash aggregations with map-side combining.
    """
    instants = obs.groupBy("station_id", "obs_date", "observed_at").agg(
        F.count("*").alias("n"),
        F.count("temperature").alias("nt"),
        F.count("wind_speed").alias("nw"),
        F.count("humidity").alias("nh"),
    )
    hour_bit = F.call_function("shiftleft", F.lit(1), utc_hour(F.col("observed_at")))
    return instants.groupBy("station_id", "obs_date").agg(
        F.sum("n").alias("n_rows"),
        F.bit_count(F.bit_or(hour_bit)).cast("bigint").alias("n_hours"),
        F.count("*").alias("n_instants"),
        F.sum("nt").alias("n_temperature"),
        F.sum("nw").alias("n_wind_speed"),
        F.sum("nh").alias("n_humidity"),
    )


def reporting_gaps(obs: DataFrame, min_gap_hours: float = 6.0) -> DataFrame:
    """Periods longer than ``min_gap_hours`` between consecutive distinct
    observation instants of a station.

    Instants are grouped into buckets as wide as the threshold, so a gap always
    lies between the last instant of one bucket and the first of the next that
    has any. Only those two instants per bucket are shuffled.
    """
    limit = int(round(min_gap_hours * 3_600_000_000))
    width = F.lit(max(limit, 1))
    micros = F.unix_micros(F.col("observed_at"))
    buckets = obs.groupBy("station_id", (micros - F.pmod(micros, width)).alias("_bucket")).agg(
        F.min("observed_at").alias("gap_end"), F.max("observed_at").alias("_last")
    )
    before = F.lag("_last").over(Window.partitionBy("station_id").orderBy("_bucket"))
    gap = _micros_between(F.col("gap_start"), F.col("gap_end"))
    return buckets.filter(F.col("_bucket").isNotNull()).withColumn("gap_start", before).filter(gap > F.lit(limit)).select(
        "station_id",
        "gap_start",
        "gap_end",
        F.floor(gap / F.lit(1_000_000)).cast("bigint").alias("gap_seconds"),
    )


def stuck_sensor_periods(
    obs: DataFrame, min_readings: int = 3, min_hours: float = 3.0
) -> DataFrame:
    """Longest unbroken sequences of one value per station and measure, with at
    least ``min_readings`` readings that span at least ``min_hours``.

    A sequence starts where the value differs from the one before.  Sequences
    are first summed per UTC hour, so a busy station is spread over many tasks.
    Only the first and the last of an hour can go on in another hour, so only
    these are put in order per station.
    """
    measures = ("temperature", "wind_speed", "humidity")
    rows = obs.select("station_id", "observed_at", "unique_key", *measures, hour_bucket("observed_at").alias("_hour"))
    inside = Window.partitionBy("station_id", "_hour").orderBy("observed_at", "unique_key")
    earlier = inside.rowsBetween(Window.unboundedPreceding, -1)
    # Within an hour, number the sequences by counting their starts. The readings are put
    # in order once for all measures.
    starts = {m: F.coalesce(F.last(m, ignorenulls=True).over(earlier) != F.col(m), F.col(m).isNotNull()) for m in measures}
    counted = rows.withColumns({f"_starts_{m}": starts[m].cast("int") for m in measures}).withColumns(
        {f"_run_{m}": F.sum(f"_starts_{m}").over(inside) for m in measures})
    values = F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).alias("value"), F.col(f"_run_{m}").alias("_run")) for m in measures]))
    runs = (
        counted.select("station_id", "observed_at", "_hour", values)
        .filter("value IS NOT NULL")
        .groupBy("station_id", "measure", "_hour", "_run")
        .agg(F.first("value").alias("value"), F.min("observed_at").alias("period_start"),
             F.max("observed_at").alias("period_end"), F.count("*").alias("n_readings"))
    )
    last_run = F.max("_run").over(Window.partitionBy("station_id", "measure", "_hour"))
    # The hour of a sequence that has others before and after it there; null for the rest.
    within = F.when((F.col("_run") > 1) & (F.col("_run") < last_run), F.col("_hour"))
    across = Window.partitionBy("station_id", "measure", "_within").orderBy("_hour", "_run")
    goes_on = (F.col("_run") == 1) & (F.lag("value").over(across) == F.col("value"))
    begins = (~F.coalesce(goes_on, F.lit(False))).cast("int")
    whole = (
        runs.withColumn("_within", within)
        .withColumn("_begins", begins)
        .withColumn("_period", F.sum("_begins").over(across))
        .groupBy("station_id", "measure", "_within", "_period")
        .agg(F.min("period_start").alias("period_start"), F.max("period_end").alias("period_end"),
             F.first("value").alias("value"), F.sum("n_readings").alias("n_readings"))
    )
    span = _micros_between(F.col("period_start"), F.col("period_end"))
    long_enough = (F.col("n_readings") >= min_readings) & (span >= F.lit(int(round(min_hours * 3_600_000_000))))
    return whole.filter(long_enough).select(
        "station_id", "measure", "period_start", "period_end", "value", "n_readings"
    )


def station_name_history(obs: DataFrame) -> DataFrame:
    """Ids stored under two or more names, with when each name was used."""
    per_name = (
        obs.filter(F.col("station_name").isNotNull())
        .groupBy("station_id", "station_name")
        .agg(
            F.min("observed_at").alias("first_seen"),
            F.max("observed_at").alias("last_seen"),
            F.count("*").alias("n_observations"),
        )
    )
    n_names = F.count("*").over(Window.partitionBy("station_id"))
    return (
        per_name.withColumn("_n_names", n_names)
        .filter(F.col("_n_names") >= 2)
        .drop("_n_names")
    )


def shared_station_names(obs: DataFrame) -> DataFrame:
    """Names stored for two or more ids, which name-based reports merge."""
    pairs = (
        obs.filter(F.col("station_name").isNotNull())
        .select("station_name", "station_id")
        .distinct()
    )
    per_name = pairs.groupBy("station_name").agg(
        F.count("*").alias("n_ids"),
        F.array_sort(F.collect_list("station_id")).alias("station_ids"),
    )
    return per_name.filter(F.col("n_ids") >= 2)


def instant_spelling_duplicates(obs: DataFrame) -> DataFrame:
    """Readings stored more than once because one instant had two spellings.

    A window count over (station, instant) finds repeated instants; the
    aggregate that follows reuses the window's partitioning, and only the
    repeated groups (a few rows each) are collected.
    """
    same = Window.partitionBy("station_id", "observed_at")
    repeated = (
        obs.select("station_id", "observed_at", "unique_key", "temperature", "wind_speed", "humidity")
        .withColumn("_n", F.count("*").over(same))
        .filter(F.col("_n") >= 2)
    )
    values = F.struct("temperature", "wind_speed", "humidity")
    return repeated.groupBy("station_id", "observed_at").agg(
        F.count("*").alias("n_rows"),
        F.array_sort(F.collect_list("unique_key")).alias("unique_keys"),
        (F.count_distinct(values) > 1).alias("values_differ"),
    )


def observations_with_zone(obs: DataFrame, roster: DataFrame) -> DataFrame:
    """Stored observations with the zone taken from the roster (smallest
    non-null zone of the id's roster lines; null when not listed)."""
    zones = roster.groupBy("station_id").agg(F.min("time_zone").alias("_zone"))
    joined = obs.select(
        "unique_key", "station_id", "observed_at", "obs_date"
    ).join(zones, "station_id", "left")
    return joined.select(
        "unique_key",
        "station_id",
        F.col("_zone").alias("time_zone"),
        "observed_at",
        "obs_date",
    )


def approx_distinct_stations_per_day(obs: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct reporting stations per UTC date.

    Mergeable HLL sketches are built per partition and merged per date, so
    the shuffle carries sketches, not station ids.  Small cardinalities are
    held in the sketch's exact list/set modes, so small counts are exact.
    """
    sketches = obs.groupBy("obs_date").agg(
        F.hll_sketch_agg("station_id", lg_config_k).alias("_sketch")
    )
    return sketches.select(
        "obs_date", F.hll_sketch_estimate("_sketch").cast("bigint").alias("n_stations")
    )


def approx_temperature_quantiles(obs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of temperature per station id.

    Quantile summaries are mergeable, so a busy station's rows are summarised
    per partition before the shuffle; the rank error is at most n/accuracy.
    """
    kept = obs.filter(F.col("temperature").isNotNull())
    q = kept.groupBy("station_id").agg(
        F.count("*").alias("n_readings"),
        F.percentile_approx("temperature", [0.5, 0.9], accuracy).alias("_q"),
    )
    return q.select(
        "station_id",
        "n_readings",
        F.col("_q")[0].alias("p50_temperature"),
        F.col("_q")[1].alias("p90_temperature"),
    )


def busiest_stations(obs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` stations with the most stored rows.

    Counting per id combines map-side, so only one partial count per id and
    partition is shuffled; the top ``k`` is then taken per partition and
    merged.  The counts are exact, well inside any approximation budget.
    """
    counts = obs.groupBy("station_id").agg(F.count("*").alias("n_observations"))
    return counts.orderBy(F.col("n_observations").desc(), F.col("station_id")).limit(k)




# Plausible ranges of stored measures (degC, km/h, percent); readings
# outside them are reported, not changed.
MEASURE_RANGES = {
    "temperature": (-90.0, 60.0),
    "wind_speed": (0.0, 410.0),
    "humidity": (0.0, 100.0),
}


def out_of_range_readings(obs: DataFrame, ranges: dict | None = None) -> DataFrame:
    """Stored readings outside the plausible range of their measure, one row
    per (unique_key, measure)."""
    ranges = ranges or MEASURE_RANGES
    long = obs.unpivot(
        ["unique_key", "station_id", "observed_at"],
        list(ranges),
        "measure",
        "value",
    )
    bad = F.lit(False)
    for measure, (low, high) in ranges.items():
        bad = bad | (
            (F.col("measure") == measure)
            & ((F.col("value") < F.lit(low)) | (F.col("value") > F.lit(high)))
        )
    return long.filter(F.col("value").isNotNull() & bad).select(
        "unique_key", "station_id", "observed_at", "measure", "value"
    )


def catalog_stations_without_data(stations: DataFrame, obs: DataFrame) -> DataFrame:
    """Catalog stations with no stored observation (smallest catalog name).

    The stored side is reduced to its distinct ids (combined map-side)
    before the anti-join.
    """
    stored_ids = obs.select("station_id").distinct()
    catalog = stations.groupBy("station_id").agg(F.min("station_name").alias("station_name"))
    return catalog.join(stored_ids, "station_id", "left_anti")


# --- equivalent SQL --------------------------------------------------------
# DuckDB formulations over views named like the tables; tests compare them.

_RUN = """run AS (
    SELECT coalesce((SELECT max(fetched_at) FROM obs_responses),
                    (SELECT max(observed_at) FROM observations)) AS as_of
)"""

STATION_FRESHNESS_SQL = f"""
WITH {_RUN}
SELECT station_id, max(observed_at) AS latest_observed_at, count(*) AS n_observations,
       (epoch_us(any_value(run.as_of)) - epoch_us(max(observed_at))) / 3600000000.0 AS age_hours
FROM observations, run GROUP BY station_id"""

STALE_ROSTER_STATIONS_SQL = f"""
WITH {_RUN},
ids AS (SELECT DISTINCT station_id FROM roster),
latest AS (SELECT station_id, max(observed_at) AS latest_observed_at FROM observations GROUP BY station_id)
SELECT ids.station_id, latest.latest_observed_at
FROM ids LEFT JOIN latest USING (station_id), run
WHERE latest.latest_observed_at IS NULL
   OR latest.latest_observed_at < run.as_of - INTERVAL 24 HOUR"""

ROSTER_COVERAGE_SQL = """
WITH ids AS (SELECT DISTINCT station_id FROM roster)
SELECT ids.station_id, count(o.station_id) AS n_observations,
       min(o.observed_at) AS first_observed_at, max(o.observed_at) AS last_observed_at
FROM ids LEFT JOIN observations o USING (station_id)
GROUP BY ids.station_id"""

DAILY_COMPLETENESS_SQL = """
SELECT station_id, obs_date, count(*) AS n_rows,
       count(DISTINCT floor(epoch(observed_at) / 3600)) AS n_hours,
       count(DISTINCT observed_at) AS n_instants,
       count(temperature) AS n_temperature, count(wind_speed) AS n_wind_speed,
       count(humidity) AS n_humidity
FROM observations GROUP BY station_id, obs_date"""

REPORTING_GAPS_SQL = """
WITH i AS (SELECT DISTINCT station_id, observed_at FROM observations),
p AS (
    SELECT station_id, lag(observed_at) OVER (PARTITION BY station_id ORDER BY observed_at) AS gap_start,
           observed_at AS gap_end
    FROM i
)
SELECT station_id, gap_start, gap_end,
       CAST(floor((epoch_us(gap_end) - epoch_us(gap_start)) / 1000000) AS BIGINT) AS gap_seconds
FROM p
WHERE gap_start IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 6 * 3600000000"""

STATION_NAME_HISTORY_SQL = """
WITH n AS (
    SELECT station_id, station_name, min(observed_at) AS first_seen,
           max(observed_at) AS last_seen, count(*) AS n_observations
    FROM observations WHERE station_name IS NOT NULL GROUP BY station_id, station_name
)
SELECT * FROM n WHERE station_id IN (
    SELECT station_id FROM n GROUP BY station_id HAVING count(*) >= 2)"""

SHARED_STATION_NAMES_SQL = """
WITH p AS (SELECT DISTINCT station_name, station_id FROM observations WHERE station_name IS NOT NULL)
SELECT station_name, count(*) AS n_ids, list_sort(list(station_id)) AS station_ids
FROM p GROUP BY station_name HAVING count(*) >= 2"""

INSTANT_SPELLING_DUPLICATES_SQL = """
SELECT station_id, observed_at, count(*) AS n_rows, list_sort(list(unique_key)) AS unique_keys,
       count(DISTINCT (coalesce(CAST(temperature AS VARCHAR), '<null>'),
                       coalesce(CAST(wind_speed AS VARCHAR), '<null>'),
                       coalesce(CAST(humidity AS VARCHAR), '<null>'))) > 1 AS values_differ
FROM observations GROUP BY station_id, observed_at HAVING count(*) >= 2"""

OBSERVATIONS_WITH_ZONE_SQL = """
WITH z AS (SELECT station_id, min(time_zone) AS time_zone FROM roster GROUP BY station_id)
SELECT o.unique_key, o.station_id, z.time_zone, o.observed_at, o.obs_date
FROM observations o LEFT JOIN z ON o.station_id = z.station_id"""

OUT_OF_RANGE_READINGS_SQL = """
WITH long AS (
    SELECT unique_key, station_id, observed_at, 'temperature' AS measure, temperature AS value FROM observations
    UNION ALL
    SELECT unique_key, station_id, observed_at, 'wind_speed', wind_speed FROM observations
    UNION ALL
    SELECT unique_key, station_id, observed_at, 'humidity', humidity FROM observations
)
SELECT * FROM long
WHERE value IS NOT NULL AND (
    (measure = 'temperature' AND (value < -90 OR value > 60)) OR
    (measure = 'wind_speed' AND (value < 0 OR value > 410)) OR
    (measure = 'humidity' AND (value < 0 OR value > 100)))"""

CATALOG_STATIONS_WITHOUT_DATA_SQL = """
SELECT station_id, min(station_name) AS station_name FROM stations
WHERE station_id NOT IN (SELECT station_id FROM observations)
GROUP BY station_id"""

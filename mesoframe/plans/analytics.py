"""Time-series reports over the stored observation table.

Each report is a pure function of the observation DataFrame (and the run
instant ``as_of`` where a window depends on it).  Window bounds are computed on
the driver as literals, so Parquet predicate pushdown and obs_date partition
pruning apply.  Means use exact integer hundredths (see
:mod:`mesoframe.functions.numeric`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mesoframe.functions.numeric import cents, exact_mean, ratio_half_away
from mesoframe.functions.time import as_of_instant, instant_literal, previous_week
from mesoframe.operators.sequence import hour_bucket, with_previous
from mesoframe.schemas import MEASURES


def _check_measure(measure: str) -> str:
    if measure not in MEASURES:
        raise ValueError(f"measure must be one of {MEASURES}, got {measure!r}")
    return measure


def _since(obs: DataFrame, as_of, days: int) -> DataFrame:
    """Rows observed at or after ``as_of - days`` (no upper bound).

    The redundant date predicate lets a table partitioned by obs_date skip
    older partitions; the instant predicate decides.
    """
    cutoff = as_of_instant(as_of) - dt.timedelta(days=days)
    return obs.filter(
        (F.col("obs_date") >= F.lit(cutoff.date()))
        & (F.col("observed_at") >= instant_literal(cutoff))
    )


def weekly_mean_temperature(obs: DataFrame, as_of) -> DataFrame:
    """Mean temperature per station name over the previous Monday-Sunday week.

    Ids sharing a name merge; a null name is one group.
    """
    first, last = previous_week(as_of)
    kept = obs.filter(
        F.col("obs_date").between(F.lit(first), F.lit(last))
        & F.col("temperature").isNotNull()
    )
    return kept.groupBy("station_name").agg(
        exact_mean(F.col("temperature")).alias("mean_temperature")
    )


def weekly_mean_temperature_by_id(obs: DataFrame, as_of) -> DataFrame:
    """Mean temperature per station id over the previous Monday-Sunday week."""
    first, last = previous_week(as_of)
    kept = obs.filter(
        F.col("obs_date").between(F.lit(first), F.lit(last))
        & F.col("temperature").isNotNull()
    )
    return kept.groupBy("station_id").agg(
        exact_mean(F.col("temperature")).alias("mean_temperature"),
        F.count("*").alias("n_readings"),
    )


def measure_changes(
    obs: DataFrame, as_of, measure: str = "wind_speed", days: int = 7
) -> DataFrame:
    """Absolute change of a measure from each station's previous kept reading.

    Kept rows: observed in the trailing window and with the measure not null.
    Readings are ordered by (observed_at, unique_key); the first kept reading
    of a station has a null change.  Changes are exact to 2 decimals.
    """
    _check_measure(measure)
    kept = _since(obs, as_of, days).filter(F.col(measure).isNotNull())
    kept = kept.select(
        "unique_key",
        "station_id",
        "observed_at",
        "obs_date",
        F.col(measure).alias("value"),
        cents(F.col(measure)).alias("value_cents"),
    )
    seq = with_previous(
        kept.withColumn("_hour", hour_bucket("observed_at")),
        key="station_id",
        order=["observed_at", "unique_key"],
        bucket="_hour",
        values=["value_cents"],
    )
    change = F.abs(F.col("value_cents") - F.col("prev_value_cents"))
    return seq.select(
        "unique_key",
        "station_id",
        "observed_at",
        "value",
        (change.cast("double") / F.lit(100.0)).alias("change"),
    )


def wind_changes(obs: DataFrame, as_of, days: int = 7) -> DataFrame:
    """One row per kept wind reading with its change from the previous one."""
    changes = measure_changes(obs, as_of, "wind_speed", days)
    return changes.select(
        "unique_key",
        "station_id",
        "observed_at",
        F.col("value").alias("wind_speed"),
        F.col("change").alias("wind_change"),
    )


def max_change_by_measure(
    obs: DataFrame, as_of, measure: str = "temperature", days: int = 7
) -> DataFrame:
    """Largest change between consecutive readings per station id."""
    changes = measure_changes(obs, as_of, measure, days)
    return changes.groupBy("station_id").agg(
        F.max("change").alias("max_change"), F.count("*").alias("n_readings")
    )


def max_wind_change(obs: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Largest change between consecutive wind readings, reported per name.

    The maximum is taken per id first; each id is then paired with every
    distinct name it has anywhere in the table (so a renamed station appears
    under each of its names) and the maxima are combined per name.  Joining
    per-id maxima to distinct (id, name) pairs gives the same result as
    joining every change to every stored row, without the row explosion.
    """
    per_id = max_change_by_measure(obs, as_of, "wind_speed", days).select(
        "station_id", "max_change"
    )
    names = obs.select("station_id", "station_name").distinct()
    paired = per_id.join(names, "station_id")
    return paired.groupBy("station_name").agg(
        F.max("max_change").alias("max_wind_change")
    )


def daily_humidity_range(obs: DataFrame) -> DataFrame:
    """Minimum and maximum humidity per UTC date and station name."""
    kept = obs.filter(F.col("humidity").isNotNull())
    return kept.groupBy("obs_date", "station_name").agg(
        F.min("humidity").alias("min_humidity"),
        F.max("humidity").alias("max_humidity"),
    )


def daily_humidity_top10(obs: DataFrame, limit: int = 10) -> DataFrame:
    """The newest rows of the daily humidity range report."""
    return (
        daily_humidity_range(obs)
        .orderBy(F.col("obs_date").desc(), F.col("station_name").asc_nulls_last())
        .limit(limit)
    )


def daily_range_by_measure(obs: DataFrame, measure: str = "temperature") -> DataFrame:
    """Minimum and maximum of a measure per station id and UTC date."""
    _check_measure(measure)
    kept = obs.filter(F.col(measure).isNotNull())
    return kept.groupBy("station_id", "obs_date").agg(
        F.min(measure).alias("min_value"),
        F.max(measure).alias("max_value"),
        F.count("*").alias("n_readings"),
    )


def _daily_sums(obs: DataFrame) -> DataFrame:
    """Per (station_id, obs_date): name, row count and exact sums/counts.

    The name is part of the first grouping key, so raw rows are combined by
    hash aggregation (fixed-width buffers); the smallest name is then taken
    over the small per-(id, date, name) result.
    """
    per_name = obs.groupBy("station_id", "obs_date", "station_name").agg(
        F.count("*").alias("n_rows"),
        F.sum(cents(F.col("temperature"))).alias("t_sum"),
        F.count("temperature").alias("t_n"),
        F.sum(cents(F.col("humidity"))).alias("h_sum"),
        F.count("humidity").alias("h_n"),
    )
    return per_name.groupBy("station_id", "obs_date").agg(
        F.min("station_name").alias("station_name"),
        F.sum("n_rows").alias("n_rows"),
        F.sum("t_sum").alias("t_sum"),
        F.sum("t_n").alias("t_n"),
        F.sum("h_sum").alias("h_sum"),
        F.sum("h_n").alias("h_n"),
    )


def daily_means(obs: DataFrame) -> DataFrame:
    """Daily mean temperature and humidity per station id and UTC date."""
    sums = _daily_sums(obs)
    return sums.select(
        "station_id",
        "obs_date",
        "station_name",
        ratio_half_away(F.col("t_sum"), F.col("t_n")).alias("mean_temperature"),
        ratio_half_away(F.col("h_sum"), F.col("h_n")).alias("mean_humidity"),
        "n_rows",
    )


def station_daily_summary(obs: DataFrame) -> DataFrame:
    """Per station id and UTC date: the smallest name, row count, and the
    exact mean, minimum and maximum of every measure (null when a measure has
    no value that day).

    Raw rows are combined by hash aggregation keyed by (id, date, name); the
    second level, over that small result, merges names.
    """
    parts = [F.count("*").alias("n_rows")]
    for m in MEASURES:
        parts += [
            F.sum(cents(F.col(m))).alias(f"{m}_sum"),
            F.count(m).alias(f"{m}_n"),
            F.min(m).alias(f"{m}_min"),
            F.max(m).alias(f"{m}_max"),
        ]
    per_name = obs.groupBy("station_id", "obs_date", "station_name").agg(*parts)
    merged = [F.min("station_name").alias("station_name"), F.sum("n_rows").alias("n_rows")]
    for m in MEASURES:
        merged += [
            F.sum(f"{m}_sum").alias(f"{m}_sum"),
            F.sum(f"{m}_n").alias(f"{m}_n"),
            F.min(f"{m}_min").alias(f"min_{m}"),
            F.max(f"{m}_max").alias(f"max_{m}"),
        ]
    daily = per_name.groupBy("station_id", "obs_date").agg(*merged)
    out = ["station_id", "obs_date", "station_name", "n_rows"]
    cols = [F.col(c) for c in out]
    for m in MEASURES:
        cols += [
            ratio_half_away(F.col(f"{m}_sum"), F.col(f"{m}_n")).alias(f"mean_{m}"),
            F.col(f"min_{m}"),
            F.col(f"max_{m}"),
        ]
    return daily.select(*cols)


def mean_change(total: str, count: str, w: Window) -> Column:
    """Exact difference of consecutive means, rounded half away from zero.

    Sums and counts are multiplied as 18-digit decimals: the product of two
    busy days does not fit a 64-bit integer.
    """
    s, n = F.col(total).cast("decimal(18,0)"), F.col(count).cast("decimal(18,0)")
    prev_s, prev_n = F.lag(s).over(w), F.lag(n).over(w)
    return F.when((n > 0) & (prev_n > 0), ratio_half_away(s * prev_n - prev_s * n, n * prev_n))


def daily_change(obs: DataFrame) -> DataFrame:
    """Day-over-day change of daily mean temperature and humidity per id.

    The previous group is the station's previous date with any row, not the
    previous calendar day.  The window runs over the daily aggregate (one row
    per station and date), so raw rows are shuffled only in partial-aggregate
    form.
    """
    sums = _daily_sums(obs)
    w = Window.partitionBy("station_id").orderBy("obs_date")
    return sums.select(
        "station_id",
        "station_name",
        "obs_date",
        mean_change("t_sum", "t_n", w).alias("temperature_change"),
        mean_change("h_sum", "h_n", w).alias("humidity_change"),
    )


def daily_change_top10(obs: DataFrame, limit: int = 10) -> DataFrame:
    """First rows of the day-over-day report by name and newest date, with
    rows without a temperature change hidden after the limit is applied."""
    ordered = daily_change(obs).orderBy(
        F.col("station_name").asc_nulls_last(),
        F.col("obs_date").desc(),
        F.col("station_id").asc(),
    )
    return ordered.limit(limit).filter(F.col("temperature_change").isNotNull())


# --- equivalent SQL --------------------------------------------------------
# Independent DuckDB formulations of the reports above, over views named like
# the tables, with the run instant taken as the latest response fetch time.
# Tests compare each report with its SQL.

RUN_INSTANT_CTE = """run AS (
    SELECT coalesce(
        (SELECT max(fetched_at) FROM obs_responses),
        (SELECT max(observed_at) FROM observations)) AS as_of
), run_day AS (
    SELECT CAST(timezone('UTC', as_of) AS DATE) AS d, as_of FROM run
)"""

EXACT_MEAN_SQL = (
    "CASE WHEN count({x}) = 0 THEN NULL ELSE "
    "CAST((CASE WHEN sum(CAST(round({x} * 100) AS BIGINT)) < 0 THEN -1 ELSE 1 END) * "
    "((2 * abs(sum(CAST(round({x} * 100) AS BIGINT))) + count({x})) // (2 * count({x}))) "
    "AS DOUBLE) / 100 END"
)

WEEKLY_MEAN_TEMPERATURE_SQL = f"""
WITH {RUN_INSTANT_CTE},
week AS (
    SELECT CAST(date_trunc('week', d) AS DATE) - 7 AS first_day,
           CAST(date_trunc('week', d) AS DATE) - 1 AS last_day
    FROM run_day
)
SELECT station_name, {EXACT_MEAN_SQL.format(x="temperature")} AS mean_temperature
FROM observations, week
WHERE obs_date BETWEEN first_day AND last_day AND temperature IS NOT NULL
GROUP BY station_name
"""

WEEKLY_MEAN_TEMPERATURE_BY_ID_SQL = f"""
WITH {RUN_INSTANT_CTE},
week AS (
    SELECT CAST(date_trunc('week', d) AS DATE) - 7 AS first_day,
           CAST(date_trunc('week', d) AS DATE) - 1 AS last_day
    FROM run_day
)
SELECT station_id, {EXACT_MEAN_SQL.format(x="temperature")} AS mean_temperature,
       count(*) AS n_readings
FROM observations, week
WHERE obs_date BETWEEN first_day AND last_day AND temperature IS NOT NULL
GROUP BY station_id
"""

WIND_CHANGES_SQL = f"""
WITH {RUN_INSTANT_CTE},
kept AS (
    SELECT o.* FROM observations o, run
    WHERE o.observed_at >= run.as_of - INTERVAL 168 HOUR AND o.wind_speed IS NOT NULL
)
SELECT unique_key, station_id, observed_at, wind_speed,
       abs(CAST(round(wind_speed * 100) AS BIGINT) - lag(CAST(round(wind_speed * 100) AS BIGINT))
           OVER (PARTITION BY station_id ORDER BY observed_at, unique_key)) / 100.0
       AS wind_change
FROM kept
"""

MAX_CHANGE_BY_MEASURE_SQL = f"""
WITH {RUN_INSTANT_CTE},
kept AS (
    SELECT o.* FROM observations o, run
    WHERE o.observed_at >= run.as_of - INTERVAL 168 HOUR AND o.temperature IS NOT NULL
),
changes AS (
    SELECT station_id,
           abs(CAST(round(temperature * 100) AS BIGINT) - lag(CAST(round(temperature * 100) AS BIGINT))
               OVER (PARTITION BY station_id ORDER BY observed_at, unique_key)) AS delta
    FROM kept
)
SELECT station_id, max(delta) / 100.0 AS max_change, count(*) AS n_readings
FROM changes GROUP BY station_id
"""

DAILY_HUMIDITY_RANGE_SQL = """
SELECT obs_date, station_name, min(humidity) AS min_humidity, max(humidity) AS max_humidity
FROM observations WHERE humidity IS NOT NULL
GROUP BY obs_date, station_name
"""

DAILY_HUMIDITY_TOP10_SQL = DAILY_HUMIDITY_RANGE_SQL + """
ORDER BY obs_date DESC, station_name ASC NULLS LAST
LIMIT 10
"""

DAILY_RANGE_BY_MEASURE_SQL = """
SELECT station_id, obs_date, min(temperature) AS min_value, max(temperature) AS max_value,
       count(*) AS n_readings
FROM observations WHERE temperature IS NOT NULL
GROUP BY station_id, obs_date
"""

DAILY_MEANS_SQL = f"""
SELECT station_id, obs_date, min(station_name) AS station_name,
       {EXACT_MEAN_SQL.format(x="temperature")} AS mean_temperature,
       {EXACT_MEAN_SQL.format(x="humidity")} AS mean_humidity,
       count(*) AS n_rows
FROM observations GROUP BY station_id, obs_date
"""

_DAILY_CHANGE_BODY = """
WITH d AS (
    SELECT station_id, obs_date, min(station_name) AS station_name,
           sum(CAST(round(temperature * 100) AS BIGINT)) AS ts, count(temperature) AS tn,
           sum(CAST(round(humidity * 100) AS BIGINT)) AS hs, count(humidity) AS hn
    FROM observations GROUP BY station_id, obs_date
), l AS (
    SELECT *,
        lag(ts) OVER w AS pts, lag(tn) OVER w AS ptn,
        lag(hs) OVER w AS phs, lag(hn) OVER w AS phn
    FROM d WINDOW w AS (PARTITION BY station_id ORDER BY obs_date)
), r AS (
    SELECT station_id, station_name, obs_date,
        CASE WHEN tn > 0 AND ptn > 0 THEN
            CAST((CASE WHEN ts * ptn - pts * tn < 0 THEN -1 ELSE 1 END) *
                 ((2 * abs(ts * ptn - pts * tn) + tn * ptn) // (2 * tn * ptn)) AS DOUBLE) / 100
        END AS temperature_change,
        CASE WHEN hn > 0 AND phn > 0 THEN
            CAST((CASE WHEN hs * phn - phs * hn < 0 THEN -1 ELSE 1 END) *
                 ((2 * abs(hs * phn - phs * hn) + hn * phn) // (2 * hn * phn)) AS DOUBLE) / 100
        END AS humidity_change
    FROM l
)
"""

DAILY_CHANGE_SQL = _DAILY_CHANGE_BODY + "SELECT * FROM r"

DAILY_CHANGE_TOP10_SQL = _DAILY_CHANGE_BODY + """
, top AS (
    SELECT * FROM r
    ORDER BY station_name ASC NULLS LAST, obs_date DESC, station_id ASC
    LIMIT 10
)
SELECT * FROM top WHERE temperature_change IS NOT NULL
"""

STATION_DAILY_SUMMARY_SQL = f"""
SELECT station_id, obs_date, min(station_name) AS station_name, count(*) AS n_rows,
       {EXACT_MEAN_SQL.format(x="temperature")} AS mean_temperature,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       {EXACT_MEAN_SQL.format(x="wind_speed")} AS mean_wind_speed,
       min(wind_speed) AS min_wind_speed, max(wind_speed) AS max_wind_speed,
       {EXACT_MEAN_SQL.format(x="humidity")} AS mean_humidity,
       min(humidity) AS min_humidity, max(humidity) AS max_humidity
FROM observations GROUP BY station_id, obs_date
"""

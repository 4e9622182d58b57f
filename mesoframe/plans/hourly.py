"""Hourly means per station, and a regular hourly series without short gaps.

Readings are first reduced to one row per station and hour. That aggregate spreads a
busy station over many tasks, and what is left of a station grows with the hours it
existed, not with its readings: under 9,000 rows a year. Only these rows are put in
order per station.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mesoframe.functions.numeric import cents, exact_mean, ratio_half_away
from mesoframe.operators.sequence import hour_bucket
from mesoframe.schemas import MEASURES


def hourly_means(observations: DataFrame, measures=MEASURES) -> DataFrame:
    """``station_id``, ``hour`` (UTC hours since 1970), ``n_readings`` and the mean of each
    measure in whole hundredths; null if the hour has no value. Stored zeros count."""
    return observations.groupBy("station_id", hour_bucket("observed_at").alias("hour")).agg(
        F.count("*").alias("n_readings"), *(cents(exact_mean(F.col(m))).alias(m) for m in measures))


def hourly_series(observations: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """One row per station and UTC hour, from its first to its last row.

    ``n_readings`` counts the hour's rows, 0 if there are none. The measures are exact
    means of the hour's values. An hour without a value takes it from the straight line
    between the nearest hours before and after it that have one, if these are at most
    ``max_gap_hours`` apart; else it is null. ``n_filled`` counts the measures filled this
    way. Filled values never serve to fill others.
    """
    hours = hourly_means(observations)
    forwards = Window.partitionBy("station_id").orderBy("hour")
    # Read backwards, so that both directions only look at rows already passed.
    backwards = Window.partitionBy("station_id").orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)

    def known(measure: str) -> Column:
        return F.when(F.col(measure).isNotNull(), F.struct("hour", F.col(measure).alias("value")))

    so_far = forwards.rowsBetween(Window.unboundedPreceding, 0)
    placed = hours.select(
        "station_id", "hour", "n_readings", *MEASURES, F.lead("hour").over(forwards).alias("next_hour"),
        *(F.last(known(m), ignorenulls=True).over(so_far).alias(f"{m}_before") for m in MEASURES),
        *(F.last(known(m), ignorenulls=True).over(backwards).alias(f"{m}_after") for m in MEASURES),
    )
    # Each row also stands for the silent hours that follow it.
    until = F.coalesce(F.col("next_hour") - 1, F.col("hour"))
    series = placed.withColumn("at", F.explode(F.sequence("hour", until)))
    own = F.col("at") == F.col("hour")

    def filled(measure: str) -> Column:
        before, after = F.col(f"{measure}_before"), F.col(f"{measure}_after")
        gap = after["hour"] - before["hour"]
        line = before["value"] * (after["hour"] - F.col("at")) + after["value"] * (F.col("at") - before["hour"])
        return F.when(gap <= max_gap_hours, ratio_half_away(line, gap))

    def is_own(measure: str) -> Column:
        return own & F.col(measure).isNotNull()

    n_filled = sum(((~is_own(m) & filled(m).isNotNull()).cast("int") for m in MEASURES), F.lit(0))
    return series.select(
        "station_id",
        F.timestamp_seconds(F.col("at") * 3600).alias("hour_start"),
        F.when(own, F.col("n_readings")).otherwise(0).cast("bigint").alias("n_readings"),
        *(F.when(is_own(m), F.col(m) / 100.0).otherwise(filled(m)).alias(m) for m in MEASURES),
        n_filled.cast("int").alias("n_filled"),
    )

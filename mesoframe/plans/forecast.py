"""Hourly temperature forecast from each station's own history.

A station's temperature is described by a level, a trend and a daily wave, fitted by
least squares in which older hours count less. Sums over the hours are all that the fit
needs, so the history is read once and reduced by plain aggregates. Only the sums of a
station, fourteen numbers, reach the solver.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from mesoframe.functions.time import instant_literal
from mesoframe.plans.hourly import hourly_means

#: After so many days, an hour counts about a third (1/e) as much.
MEMORY_DAYS = 14.0
#: The trend is followed for at most so many days beyond a station's last reading.
TREND_DAYS = 10.0
#: Draws trend and wave towards zero where few hours speak for them.
RIDGE = 1.0


def _terms(hour: Column, last: Column) -> list[Column]:
    """Level, trend (in units of ten days since the last reading) and daily wave."""
    angle = F.pmod(hour, F.lit(24)) * (2 * math.pi / 24)
    days = F.least((hour - last) / 24.0, F.lit(TREND_DAYS))
    return [F.lit(1.0), days / 10, F.sin(angle), F.cos(angle)]


@F.pandas_udf(ArrayType(DoubleType()))
def _solved(products: pd.Series, targets: pd.Series) -> pd.Series:
    """Coefficients of each station from its sums of products."""
    if products.empty:
        return pd.Series([], dtype=object)
    right = np.stack(targets.to_numpy())
    size = right.shape[1]
    left = np.stack(products.to_numpy()).reshape(-1, size, size)
    ridge = np.diag([0.0] + [RIDGE] * (size - 1))
    return pd.Series(list(np.linalg.solve(left + ridge, right[..., None])[..., 0]))


def forecast_temperature(observations: DataFrame, as_of: str | dt.datetime, days: int = 7) -> DataFrame:
    """``station_id``, ``hour_start`` and ``temperature`` for every hour of the ``days``
    from ``as_of``, a whole hour.

    Covers each station with a temperature before ``as_of``; later rows have no influence.
    Stored zeros count. A station with few readings gets little more than their mean.
    """
    start = instant_literal(as_of)
    hours = hourly_means(observations.filter(F.col("observed_at") < start), ["temperature"])
    last = F.max("hour").over(Window.partitionBy("station_id"))
    hours = hours.filter("temperature IS NOT NULL").select("station_id", "hour", F.col("temperature") / 100.0, last).toDF(
        "station_id", "hour", "temperature", "last")
    terms = _terms(F.col("hour"), F.col("last"))
    weight = F.exp((F.col("hour") - F.col("last")) / (24 * MEMORY_DAYS))
    size = len(terms)
    sums = {(i, j): F.sum(weight * terms[i] * terms[j]).alias(f"p{i}{j}") for i in range(size) for j in range(i, size)}
    totals = hours.groupBy("station_id", "last").agg(
        *sums.values(), *(F.sum(weight * t * F.col("temperature")).alias(f"t{i}") for i, t in enumerate(terms)))
    products = F.array(*(f"p{min(i, j)}{max(i, j)}" for i in range(size) for j in range(size)))
    fitted = totals.select("station_id", "last", _solved(products, F.array(*(f"t{i}" for i in range(size)))).alias("fit"))
    first = F.floor(F.unix_seconds(start) / 3600)
    ahead = fitted.withColumn("hour", F.explode(F.sequence(first, first + (24 * days - 1))))
    value = sum((F.col("fit")[i] * t for i, t in enumerate(_terms(F.col("hour"), F.col("last")))), F.lit(0.0))
    return ahead.select(
        "station_id", F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"), F.round(value, 2).alias("temperature"))

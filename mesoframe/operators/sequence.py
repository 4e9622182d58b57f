"""Previous-row lookups along each station's time line, safe under skew.

A plain ``lag`` over ``Window.partitionBy(station)`` sends every row of a
station to one task; one busy station can hold a large share of all rows.
Instead the time line is cut into buckets (UTC hours):

1. an aggregate keeps the last row of every (station, bucket); partial
   aggregation collapses rows map-side, so only a handful of rows per
   partition and bucket are shuffled;
2. a window over that small relation (one row per station and bucket) hands
   each bucket's last row to the station's next non-empty bucket, as a
   synthetic row that sorts before the bucket's own rows;
3. real and synthetic rows are unioned and a window over (station, bucket)
   gives every row its predecessor; synthetic rows are then dropped.

The big relation is shuffled once, by (station, bucket), so a busy station
is spread over as many tasks as it has buckets, and no join back is needed.
The result is identical to the single-window ``lag``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def hour_bucket(time_col: str) -> Column:
    """The UTC hour of an instant, counted from 1970: small enough a bucket
    for one task, however busy a station is."""
    return F.floor(F.unix_seconds(F.col(time_col)) / F.lit(3600))


def with_previous(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    bucket: str | Sequence[str],
    values: Sequence[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prefix + v`` holding each value of the previous row of the key.

    Rows are ordered by ``order``, which must be unique within a key and
    agree with ``bucket`` (one column or several, compared in order: a later
    bucket never holds an earlier row).  The first row of each key gets
    nulls.
    """
    order = list(order)
    values = list(values)
    buckets = [bucket] if isinstance(bucket, str) else list(bucket)
    carried = list(dict.fromkeys(order + values))

    last = df.groupBy(key, *buckets).agg(
        F.max_by(F.struct(*carried), F.struct(*order)).alias("_seq_row")
    )
    following = Window.partitionBy(key).orderBy(*buckets)
    handed = last.select(
        key,
        *[F.lead(b).over(following).alias(b) for b in buckets],
        "_seq_row",
    ).filter(F.col(buckets[0]).isNotNull())
    synthetic = handed.select(
        key,
        *buckets,
        *[F.col("_seq_row")[c].alias(c) for c in carried],
        F.lit(True).alias("_seq_synthetic"),
    )

    real = df.withColumn("_seq_synthetic", F.lit(False))
    both = real.unionByName(synthetic, allowMissingColumns=True)
    inside = Window.partitionBy(key, *buckets).orderBy(*order)
    out = both
    for v in values:
        out = out.withColumn(prefix + v, F.lag(v).over(inside))
    return out.filter(~F.col("_seq_synthetic")).drop("_seq_synthetic")

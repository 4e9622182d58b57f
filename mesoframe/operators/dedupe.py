"""Natural-key deduplication and insert-if-absent against the stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mesoframe.schemas import OBSERVATION_COLUMNS

_PAYLOAD = [c for c in OBSERVATION_COLUMNS if c != "unique_key"]


def dedupe_first_wins(rows: DataFrame) -> DataFrame:
    """One row per unique_key: the first arrival by (response_seq, feature_pos).

    Later arrivals lose even when their values differ; keys compare as exact
    text.  An aggregate (not ``dropDuplicates``, which keeps an arbitrary row)
    picks the winner, and partial aggregation collapses repeats before the
    shuffle.
    """
    best = rows.groupBy("unique_key").agg(
        F.min_by(F.struct(*_PAYLOAD), F.struct("response_seq", "feature_pos")).alias(
            "_row"
        )
    )
    return best.select("unique_key", "_row.*").select(*OBSERVATION_COLUMNS)


def new_observations(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows of a deduplicated batch whose unique_key is not stored yet."""
    return batch.join(stored.select("unique_key"), "unique_key", "left_anti").select(
        *OBSERVATION_COLUMNS
    )


def mark_stored(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """A deduplicated batch with ``is_stored``; rows stored already keep only that.

    One relation then holds both the new rows and the counts of a load.
    """
    keys = stored.select(F.col("unique_key").alias("_stored_key")).withColumn("_found", F.lit(True))
    joined = batch.join(keys, F.col("unique_key") == F.col("_stored_key"), "left")
    found = F.col("_found").isNotNull()
    return joined.select(
        *(F.when(~found, F.col(c)).alias(c) for c in OBSERVATION_COLUMNS), found.alias("is_stored")
    )


def stored_in_dates(stored: DataFrame, first, last) -> DataFrame:
    """Stored rows limited to a date range.

    A key's date follows from its timestamp text, so rows outside the dates a
    batch covers cannot share a key with it; the predicate prunes partitions
    of a table partitioned by obs_date.
    """
    if first is None:
        return stored.limit(0)
    return stored.filter(F.col("obs_date").between(F.lit(first), F.lit(last)))


def stored_of_stations(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored rows of the stations a batch holds.

    A key begins with its station id, so rows of other stations cannot share
    a key with the batch.  The batch's distinct ids are few (one per
    station), so the semi-join is broadcast and filters the stored side
    before any shuffle, which matters when a load covers a small roster.
    """
    return stored.join(batch.select("station_id").distinct(), "station_id", "left_semi")

"""Upkeep of the stored table: correct readings, and merge small files.

Both rewrite only the dates that need it, through :mod:`mesoframe.operators.replace`,
so a stop at any point loses no row, and a second run changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mesoframe.operators.decode import decode_responses, feature_rows
from mesoframe.operators.dedupe import stored_in_dates
from mesoframe.operators.replace import deal_out, finish_replacements, replace_dates
from mesoframe.operators.stage import StagingArea
from mesoframe.schemas import MEASURES, OBSERVATION_COLUMNS
from mesoframe.session import path_exists
from mesoframe.sources.tables import read_observations

#: A date is kept in one file up to this size.
MAX_FILE_BYTES = 512 << 20


def stored_files(stored: DataFrame) -> DataFrame:
    """``obs_date``, ``path`` and ``bytes`` of every file of a table. No column is read."""
    return stored.select(
        "obs_date", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("bytes")
    ).distinct()


def _files_needed(max_file_bytes: int) -> Column:
    return F.ceil(F.sum("bytes") / F.lit(max_file_bytes)).cast("int")


def dates_to_merge(files: DataFrame, max_file_bytes: int) -> DataFrame:
    """Dates of which two files would fit in one, and into how many files they go.

    That is always fewer than they have, so repeated merging comes to an end.
    """
    by_size = Window.partitionBy("obs_date").orderBy("bytes", "path")
    two_smallest = F.sum(F.when(F.col("place") <= 2, F.col("bytes")))
    dates = files.withColumn("place", F.row_number().over(by_size)).groupBy("obs_date").agg(
        F.least(_files_needed(max_file_bytes), F.count("*") - 1).cast("int").alias("n_files"),
        two_smallest.alias("two_smallest"),
    )
    return dates.filter((F.col("n_files") > 0) & (F.col("two_smallest") <= max_file_bytes)).drop("two_smallest")


def _days(dates: DataFrame) -> list:
    """The dates as a list, to name the folders of a scan: one entry a day."""
    return [r["obs_date"] for r in dates.select("obs_date").distinct().collect()]


def compact_observations(spark: SparkSession, table_path: str, max_file_bytes: int = MAX_FILE_BYTES) -> int:
    """Merge the small files that repeated loads left in each date.

    Afterwards a date is one file, or several of which no two would fit in one of
    ``max_file_bytes``. Rows and columns stay as they are. Returns how many times a date
    was rewritten: 0 if there was nothing to merge. A missing table stays missing.
    """
    finish_replacements(spark, table_path)
    rewritten = 0
    while path_exists(spark, table_path):
        stored = read_observations(spark, table_path)
        with StagingArea(spark, "compaction") as area:
            dates = area.stage(dates_to_merge(stored_files(stored), max_file_bytes), "dates")
            days = _days(dates)
            if not days:
                break
            replace_dates(deal_out(stored.filter(F.col("obs_date").isin(days)), dates), table_path)
        rewritten += len(days)
    return rewritten


def newest_deliveries(responses: DataFrame) -> DataFrame:
    """The measures of every delivered ``unique_key`` from its newest delivery, in the
    struct ``newest``; missing ones are null. Copies of a response do not matter."""
    rows = feature_rows(decode_responses(responses, missing="null"))
    age = F.struct("fetched_at", "response_seq", "feature_pos")
    return rows.groupBy("unique_key").agg(
        F.max_by(F.struct(*MEASURES), age).alias("newest"), F.min("obs_date").alias("delivered_date"))


def correct_readings(
    spark: SparkSession, responses: DataFrame, table_path: str, max_file_bytes: int = MAX_FILE_BYTES
) -> int:
    """Give stored rows the measures of their newest delivery in ``responses``.

    A load keeps the first arrival of every key and stores missing measures as 0. Here
    later corrections count, and a measure that the newest delivery lacks becomes null.
    Newest is by fetch time, then ``response_seq``, then the place in the response, not
    by arrival. No row is added or removed, and rows that were never delivered stay.
    Returns the number of dates with a changed row; only those are rewritten.
    """
    finish_replacements(spark, table_path)
    if not path_exists(spark, table_path):
        return 0
    with StagingArea(spark, "corrections") as area:
        newest = area.stage(newest_deliveries(responses), "newest")
        first, last = newest.agg(F.min("delivered_date"), F.max("delivered_date")).first()
        stored = stored_in_dates(read_observations(spark, table_path), first, last)
        same = F.lit(True)
        for measure in MEASURES:
            same = same & F.col(measure).eqNullSafe(F.col(f"newest.{measure}"))
        # Short rows find what changes, so that whole rows move only once, to their file.
        changed = stored.select("unique_key", "obs_date", *MEASURES).join(newest, "unique_key").filter(~same)
        changes = area.stage(changed.select(
            "unique_key", "obs_date", *(F.col(f"newest.{m}").alias(f"new_{m}") for m in MEASURES)
        ).dropDuplicates(["unique_key", "obs_date"]), "changes")
        days = _days(changes)
        if not days:
            return 0
        stored = stored.filter(F.col("obs_date").isin(days))
        files = area.stage(
            stored_files(stored).groupBy("obs_date").agg(_files_needed(max_file_bytes).alias("n_files")), "files")
        changes = deal_out(changes, files).drop("obs_date").withColumn("is_changed", F.lit(True))
        corrected = deal_out(stored, files).join(changes, ["file", "unique_key"], "left").select(*(
            F.when(F.col("is_changed"), F.col(f"new_{c}")).otherwise(F.col(c)).alias(c) if c in MEASURES else c
            for c in OBSERVATION_COLUMNS
        ))
        replace_dates(corrected, table_path)
    return len(days)

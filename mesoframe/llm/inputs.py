"""Session settings and table readers shared by the corpus jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mesoframe import session

#: Rows of one Arrow batch. Texts may be very long, so batches stay small.
ARROW_ROWS = 500


def configure(spark: SparkSession) -> SparkSession:
    """Session settings that every corpus job relies on (idempotent)."""
    session.configure(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ARROW_ROWS))
    # Finished steps are kept as tables; what they shuffled can go at once.
    spark.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
    return spark


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One named Parquet table of a folder of tables."""
    configure(spark)
    return spark.read.parquet(session.table_path(tables_dir, name))

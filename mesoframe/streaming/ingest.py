"""Streaming loads of raw observation responses.

Responses are read as a stream in file order (``response_seq`` order when
files are written in arrival order).  Every micro-batch goes through the same
insert-if-absent load as a batch run, so the stored table itself is the
deduplication state: no key ever expires, the first arrival wins, and a
replayed micro-batch finds its rows already stored and appends nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mesoframe.operators.decode import decode_responses, reject_rows
from mesoframe.plans.ingest import load_observations
from mesoframe.schemas import REJECT_SCHEMA
from mesoframe.session import path_exists
from mesoframe.streaming.runner import run_available


def ingest_stream(
    responses: DataFrame,
    roster: DataFrame | None,
    table_path: str,
    quarantine_path: str,
    checkpoint: str,
    missing: str = "zero",
    history: DataFrame | None = None,
    rollup_path: str | None = None,
) -> None:
    """Load a stream of raw responses into ``table_path`` micro-batch by
    micro-batch; rejects of batch N go to ``quarantine_path/batch_id=N``.
    With ``rollup_path`` each micro-batch also refreshes the daily rollup
    for the dates it added rows to."""

    def load(batch: DataFrame, batch_id: int) -> None:
        load_observations(
            batch.sparkSession,
            batch,
            roster,
            table_path,
            f"{quarantine_path}/batch_id={batch_id}",
            missing,
            history,
            replace_rejects=True,
            rollup_path=rollup_path,
        )

    run_available(responses, checkpoint, load, output_mode="append")


def reject_counts_stream(
    responses: DataFrame, quarantine_path: str, counts_path: str, checkpoint: str
) -> DataFrame:
    """Quarantine rejects as they arrive and keep a running count per reason.

    Repeated deliveries of a response are dropped with streaming state keyed
    by (response_seq, feature_pos), so each reject is written and counted
    once.  Each micro-batch writes its new rejects and its per-reason counts
    into ``batch_id=N`` folders (replaced on replay); the running count is
    the sum over batches.
    """
    rejects = reject_rows(decode_responses(responses)).dropDuplicates(
        ["response_seq", "feature_pos"]
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        folder = f"{quarantine_path}/batch_id={batch_id}"
        batch.select(*REJECT_SCHEMA.fieldNames()).write.mode("overwrite").parquet(folder)
        written = spark.read.schema(REJECT_SCHEMA).parquet(folder)
        (
            written.groupBy("reason")
            .agg(F.count("*").alias("n_rejects"))
            .write.mode("overwrite")
            .parquet(f"{counts_path}/batch_id={batch_id}")
        )

    run_available(rejects, checkpoint, write, output_mode="append")
    spark = responses.sparkSession
    if not path_exists(spark, counts_path):
        return spark.createDataFrame([], "reason string, n_rejects bigint")
    counts = spark.read.schema("reason string, n_rejects bigint").parquet(counts_path)
    return counts.groupBy("reason").agg(F.sum("n_rejects").cast("bigint").alias("n_rejects"))


# --- equivalent SQL --------------------------------------------------------
# Final results equal the batch load and the batch reject report.


def _batch_sql():
    from mesoframe.plans import ingest as batch

    return batch.INGEST_OBSERVATIONS_SQL, batch.REJECT_SUMMARY_SQL


STREAMING_INGEST_SQL, _REJECT_SUMMARY_SQL = _batch_sql()

STREAMING_REJECT_COUNTS_SQL = f"""
WITH per_station AS ({_REJECT_SUMMARY_SQL})
SELECT reason, CAST(sum(n_rejects) AS BIGINT) AS n_rejects FROM per_station GROUP BY reason"""

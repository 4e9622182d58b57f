"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and works on what the stage before
it kept. ``run`` applies them to the ``documents`` table and writes every stage's
result to the shared folder, so a later stage never repeats an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mesoframe.llm import inputs, jobs, mixing, near_duplicates, packing, quality, secrets
from mesoframe.operators.stage import stage


def accept_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that read unlike trusted text of their language."""
    inputs.configure(spark)
    return quality.accepted_documents(docs, jobs.trusted_ids(spark, tables_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    inputs.configure(spark)
    return near_duplicates.without_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts, and bring their lengths up to date."""
    inputs.configure(spark)
    return secrets.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or thin the documents so that sources meet their target weights."""
    inputs.configure(spark)
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the documents in training sequences."""
    inputs.configure(spark)
    return packing.pack(jobs.with_tokens(docs))


STAGES = [
    ("quality classifier", accept_quality),
    ("near-duplicates", drop_near_duplicates),
    ("secret scan", redact_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns where each document goes."""
    docs = inputs.table(spark, tables_dir, "documents")
    for name, step in STAGES[:-1]:
        docs = stage(step(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)

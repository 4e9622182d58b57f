"""Corpus jobs over a folder of tables: ``job(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mesoframe.llm import (
    embedding_duplicates,
    mixing,
    near_duplicates,
    nearest,
    packing,
    prefix_trie,
    quality,
    repeated_lines,
    repeats,
    secrets,
    sharding,
)
from mesoframe.llm import token_counts as tokens
from mesoframe.llm.inputs import table


def vocabulary_path(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2,048 tokens."""
    return tokens.token_counts(table(spark, tables_dir, "documents"), vocabulary_path())


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of every document."""
    return mixing.taken_words(table(spark, tables_dir, "documents"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets found in every document."""
    return secrets.secret_report(table(spark, tables_dir, "documents"))


def shard_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A reproducible shuffle of all documents into eight shards."""
    return sharding.assign_shards(table(spark, tables_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, at a similarity of 0.85 or more."""
    return near_duplicates.near_duplicates(table(spark, tables_dir, "documents"), percent=85)


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate vectors of one label, at a cosine of 0.93 or more."""
    return embedding_duplicates.linked_vectors(table(spark, tables_dir, "embeddings"), least=0.93)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest of all vectors for every vector whose id 20 divides."""
    rows = table(spark, tables_dir, "embeddings")
    return nearest.nearest(rows, rows.filter("vec_id % 20 = 0"), k=20)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document without the 100-byte strings that occur earlier."""
    found = repeats.without_repeats(table(spark, tables_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def trusted_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents labelled as good and not toxic."""
    return table(spark, tables_dir, "labels").filter("quality = 1 AND toxic = 0").select("doc_id")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity of every document, and whether the classifier accepts it."""
    return quality.classified(table(spark, tables_dir, "documents"), trusted_ids(spark, tables_dir))


def with_tokens(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every row."""
    return docs.select("doc_id", tokens.token_count(F.col("text"), vocabulary_path()).alias("n_tokens"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document goes in sequences of 2,048, 4,096 or 8,192 tokens."""
    return packing.pack(with_tokens(table(spark, tables_dir, "documents")))


def lines_dropped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of every document, those dropped as repeated, and a digest of the rest."""
    found = repeated_lines.without_repeated_lines(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id", "lines.n_lines", "lines.n_dropped", F.sha2("lines.kept", 256).alias("kept_sha256"))


def conversation_trie(dialogues: DataFrame) -> DataFrame:
    """Shared beginnings of conversations, with a digest of those that end at each."""
    nodes = prefix_trie.conversation_nodes(dialogues)
    digests = prefix_trie.copy_digests(dialogues)
    return nodes.join(digests, "first_end", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved_chars").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )

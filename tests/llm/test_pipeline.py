"""The corpus pipeline keeps clean documents, also when sources are of equal size."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from mesoframe.session import fresh_path


def test_clean_documents_reach_the_sequences(spark):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(6)
    words = ["".join(rng.choices("aeiourstln", k=rng.randint(2, 8))) for _ in range(150)]
    texts = [" ".join(rng.choices(words, k=60)) for _ in range(60)]  # made-up prose
    texts[1] = texts[0]
    rows = [(i, t, "en", "ab"[i // 2 % 2], len(t)) for i, t in enumerate(texts)]
    folder = fresh_path(spark, "corpus")
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    placed = [r["doc_id"] for r in corpus_pipeline.run(spark, folder).select("doc_id").collect()]
    assert 1 not in placed and len(placed) >= 50
    # Weights of one and two for two sources: the second is repeated, the first thinned.
    second = [i for i in placed if i // 2 % 2]
    assert 1.2 < len(second) / (len(placed) - len(second)) < 3.3

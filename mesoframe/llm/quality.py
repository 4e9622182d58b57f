"""Quality classifier: perplexity under an n-gram model of trusted text.

The model predicts each character of a word from those before it. It is an
interpolated n-gram model with modified Kneser-Ney smoothing: counts are lowered
by one of three discounts, and what that frees goes to the next shorter n-gram,
which is counted by the number of different characters it follows.

Neither texts nor the model are gathered in one place. Documents are dealt into
batches by a hash. A batch asks for each n-gram that it holds once, the counts
are joined to those requests by n-gram, and the answers return to the batch,
where every document is scored. Documents of a language are rejected beyond a
high quantile of the perplexity of that language's trusted documents.

Text that repeats ordinary words reads well word by word. So each document is
scored a second time by a model that also learns which word follows which as it
reads the document. Repetition makes this adapted perplexity very low, and
documents far below that of trusted ones are rejected too.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mesoframe.operators.stage import stage

ORDER = 4
#: Characters that stand for the begin and the end of a word.
BEGIN, END = "\x02", "\x03"
#: About so many bytes of text make a batch.
BATCH_BYTES = 32_000_000
#: Share of a language's trusted documents that its threshold lets through.
QUANTILE = 0.99
#: How far beyond that quantile a document may lie. Junk lies far beyond; clean
#: documents with rare names or numbers do not.
MARGIN = 2.5
#: How many times lower than the opposite quantile the adapted perplexity may be.
LOW_MARGIN = 2
#: Probability of a character that trusted text never shows.
UNSEEN = 1e-6


def grams(word: str) -> list[str]:
    """One n-gram of full length for every character of a word and its end."""
    padded = BEGIN * (ORDER - 1) + word + END
    return [padded[i : i + ORDER] for i in range(len(word) + 1)]


def counted_grams(texts: pd.DataFrame, trusted_ids: set) -> dict[str, int]:
    """Every n-gram of a batch with its count in the trusted documents."""
    words, others = Counter(), set()
    for doc_id, text in zip(texts["doc_id"], texts["text"]):
        (words if doc_id in trusted_ids else others).update((text or "").split())
    found: dict[str, int] = dict.fromkeys((g for w in others for g in grams(w)), 0)
    for word, count in words.items():
        for gram in grams(word):
            found[gram] = found.get(gram, 0) + count
    return found


def adapted_score(words: list[str], known: dict[str, float]) -> float:
    """Log-probability of a text if its own word pairs so far are learnt from.

    ``known`` has the log-probability of each word by itself. The more often a
    word was followed by the same ones, the more its pairs count (Witten-Bell).
    """
    total, times, kinds, pairs, before = 0.0, {}, {}, {}, None
    for word in words:
        score, seen, again = known[word], times.get(before, 0), pairs.get((before, word), 0)
        if seen:
            different = kinds[before]
            if again:
                score = math.log((again + different * math.exp(score)) / (seen + different))
            else:
                score += math.log(different / (seen + different))
        total += score
        times[before] = seen + 1
        pairs[before, word] = again + 1
        if not again:
            kinds[before] = kinds.get(before, 0) + 1
        before = word
    return total


def discounts(counts: DataFrame) -> dict[int, tuple[float, float, float]]:
    """Discounts of counts 1, 2, and 3 or more, for each length of n-grams."""
    seen = {(r["n"], r["c"]): r["times"] for r in counts.filter("c <= 4").groupBy("n", "c").agg(
        F.count("*").alias("times")).collect()}
    found = {}
    for n in range(1, ORDER + 1):
        times = [max(seen.get((n, c), 0), 1) for c in range(1, 5)]
        share = times[0] / (times[0] + 2 * times[1])
        # Few n-grams can put a discount outside of its range.
        found[n] = tuple(
            min(max(c - (c + 1) * share * times[c] / times[c - 1], 0.1), c - 0.1) for c in (1, 2, 3))
    return found


def all_counts(highest: DataFrame) -> DataFrame:
    """Counts ``c`` of n-grams of every length ``n``: those of full length as
    they are, shorter ones by how many different characters they follow."""
    level = highest.withColumn("n", F.lit(ORDER))
    found = level
    for n in range(ORDER - 1, 0, -1):
        level = level.groupBy(F.substring("gram", 2, ORDER).alias("gram")).agg(F.count("*").alias("c"))
        level = level.withColumn("n", F.lit(n))
        found = found.unionByName(level)
    return found


def log_probabilities(wanted: DataFrame, counts: DataFrame) -> DataFrame:
    """``gram`` and ``score``, the log-probability of its last character."""
    lowered = discounts(counts)

    def discount(n: Column, c: Column) -> Column:
        by_length = F.lit(0.0)
        for length, (one, two, more) in lowered.items():
            value = F.when(c == 1, one).when(c == 2, two).otherwise(more)
            by_length = F.when(n == length, value).otherwise(by_length)
        return by_length

    less = discount(F.col("n"), F.col("c"))
    counts = counts.select("n", "gram", "c", less.alias("less"))
    context = F.expr("substring(gram, 1, n - 1)")
    contexts = counts.groupBy(F.col("n").alias("_n"), context.alias("_context")).agg(
        F.sum("c").alias("total"), F.sum("less").alias("freed"))
    asked = wanted.withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(ORDER)))).withColumn(
        "part", F.expr(f"substring(gram, {ORDER + 1} - n, n)"))
    matched = asked.join(
        counts.select(F.col("n").alias("_n"), F.col("gram").alias("_gram"), (F.col("c") - F.col("less")).alias("rest")),
        (F.col("n") == F.col("_n")) & (F.col("part") == F.col("_gram")), "left",
    ).drop("_n", "_gram").withColumn("context", F.expr("substring(part, 1, n - 1)"))
    matched = matched.join(
        contexts, (F.col("n") == F.col("_n")) & (F.col("context") == F.col("_context")), "left")
    levels = F.array_sort(F.collect_list(F.struct("n", F.coalesce("rest", F.lit(0.0)).alias("rest"), "total", "freed")))
    # A context that trusted text never shows leaves the shorter one's answer.
    chance = F.aggregate("levels", F.lit(UNSEEN), lambda p, x: F.when(x["total"].isNull(), p).otherwise(
        (x["rest"] + x["freed"] * p) / x["total"]))
    return matched.groupBy("gram").agg(levels.alias("levels")).select("gram", F.log(chance).alias("score"))


def perplexities(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``perplexity``, ``adapted`` perplexity and
    ``trusted`` for every row.

    ``trusted`` lists the ``doc_id`` of the documents that the model learns
    from; all of them are counted. Texts without words have no perplexity.
    """
    texts = docs.select("doc_id", "lang", "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    batches = max(1, math.ceil(size / BATCH_BYTES))
    # Rows without an id are never trusted, so their texts may deal them out.
    batch = F.pmod(F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id")), F.lit(batches)).cast("int").alias("batch")
    texts = texts.select("*", batch)
    listed = trusted.filter("doc_id IS NOT NULL").select("doc_id", F.lit("").alias("text")).distinct()
    listed = listed.select("doc_id", batch)

    def count(key: tuple, texts: pd.DataFrame, listed: pd.DataFrame) -> pd.DataFrame:
        found = counted_grams(texts, set(listed["doc_id"]))
        return pd.DataFrame({
            "batch": key[0], "gram": np.array(list(found), object), "c": np.array(list(found.values()), "int64")})

    held = stage(
        texts.groupBy("batch").cogroup(listed.groupBy("batch")).applyInPandas(count, "batch int, gram string, c long"),
        "grams",
    )
    totals = stage(held.groupBy("gram").agg(F.sum("c").alias("c")), "gram-counts")
    counts = stage(all_counts(totals.filter("c > 0")), "model-counts")
    scores = held.select("batch", "gram").join(log_probabilities(totals.select("gram"), counts), "gram")

    def score(texts: pd.DataFrame, scores: pd.DataFrame) -> pd.DataFrame:
        by_gram = dict(zip(scores["gram"], scores["score"]))

        class Words(dict):
            def __missing__(self, word: str) -> float:
                found = self[word] = sum(map(by_gram.__getitem__, grams(word)))
                return found

        known, plain, adapted = Words(), [], []
        for text in texts["text"]:
            words = (text or "").split()
            length = sum(map(len, words)) + len(words)
            plain.append(math.exp(-sum(map(known.__getitem__, words)) / length) if words else None)
            adapted.append(math.exp(-adapted_score(words, known) / length) if words else None)
        return pd.DataFrame({"doc_id": texts["doc_id"], "lang": texts["lang"].to_numpy(object),
                             "perplexity": plain, "adapted": adapted})

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = texts.groupBy("batch").cogroup(scores.groupBy("batch")).applyInPandas(
        score, f"doc_id {kind}, lang string, perplexity double, adapted double")
    marked = listed.select(F.col("doc_id").alias("_id"), F.lit(True).alias("trusted"))
    return stage(scored.join(marked, F.col("doc_id") == F.col("_id"), "left").drop("_id"), "perplexities")


def classified(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``perplexity``, its highest value ``threshold``,
    ``accepted``, the ``adapted`` perplexity, and its lowest value ``least_adapted``.

    Both limits come from the trusted documents of the same language; null is a
    language of its own. Documents are accepted where nothing speaks
    against them: texts without words, and languages without trusted documents.
    Repeated rows are judged alike; other columns are ignored.
    """
    scored = perplexities(docs, trusted)
    limits = stage(
        scored.filter("trusted").groupBy(F.col("lang").alias("_lang"))
        .agg((F.percentile_approx("perplexity", QUANTILE, 10_000) * MARGIN).alias("threshold"),
             (F.percentile_approx("adapted", 1 - QUANTILE, 10_000) / LOW_MARGIN).alias("least_adapted")),
        "thresholds",
    )
    judged = scored.join(limits, F.col("lang").eqNullSafe(F.col("_lang")), "left")
    within = (F.col("perplexity") <= F.col("threshold")) & (F.col("adapted") >= F.col("least_adapted"))
    accepted = F.coalesce(within, F.lit(True)).alias("accepted")
    return judged.select("doc_id", "lang", "perplexity", "threshold", accepted, "adapted", "least_adapted")


def accepted_documents(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``docs`` without the rejected ones. Rows that share an id go only if all
    are rejected; rows without an id stay."""
    rejected = classified(docs, trusted).groupBy("doc_id").agg(F.bool_or("accepted").alias("accepted"))
    return docs.join(rejected.filter("NOT accepted").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)

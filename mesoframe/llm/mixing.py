"""Mix sources to target weights by repeating or thinning their documents.

The words of every source are summed once. The sources' targets follow from
their weights, and each source's repetition rate is its target over its size. A
document is emitted floor(rate) times, plus one more time with a probability
equal to the rest, drawn from a seeded hash of the row. Few or uneven documents
would stray from the target, so the draws of a source are read against its
words: the documents drawn below its cut hold the wanted share of them.

Everything stays in DataFrame expressions, and the documents are not shuffled:
the table of sources is written out, so its size on disk decides how it is
joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mesoframe.operators.stage import stage

#: Weights of the sources in their order, repeated as often as needed.
WEIGHTS = (1.0, 2.0, 3.0)
#: No source gives more than so many times its own words.
MAX_REPEATS = 3
#: Steps into which the draws of a source are sorted to find its cut.
STEPS = 4096


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def drawn(seed: int) -> Column:
    """The row's draw, from 0 up to 1, by its id and text."""
    return F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(1 << 52)) / F.lit(float(1 << 52))


def source_targets(sources: DataFrame, weights=WEIGHTS, max_repeats=MAX_REPEATS) -> DataFrame:
    """``sources`` (``source``, ``source_size``) with the ``target`` of each.

    The targets share the sum of all sizes by weight. A source never exceeds
    ``max_repeats`` times its size; what it leaves is shared by the others by
    weight. With the sources in order of size per weight, running sums give the
    level at which this ends.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    total = Window.partitionBy()
    order = Window.orderBy("full", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    # What is left for this source and those after it, for one unit of weight.
    level = (F.sum("source_size").over(total) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / (
        F.sum("weight").over(total) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    return (
        sources.withColumn("weight", weight)
        .withColumn("most", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("full", F.col("most") / F.col("weight"))
        .withColumn("level", level)
        # The first source that the level does not fill sets it for the rest. From there on
        # the level only falls, so it is the highest of them, whatever the order of ties.
        .withColumn("level", F.max(F.when(F.col("level") < F.col("full"), F.col("level"))).over(total))
        .withColumn("target", F.least(F.col("most"), F.coalesce(F.col("level") * F.col("weight"), F.col("most"))))
        .select("source", "source_size", "target")
    )


def source_rates(docs: DataFrame, weights, max_repeats: float, seed: int) -> DataFrame:
    """One row per source: size, target, whole repeats, and the cut of draws."""
    step = F.floor(drawn(seed) * STEPS)
    steps = stage(
        docs.groupBy("source", step.alias("step")).agg(F.sum(word_count(F.col("text"))).alias("words")), "draws"
    )
    targets = source_targets(steps.groupBy("source").agg(F.sum("words").alias("source_size")), weights, max_repeats)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    running = Window.partitionBy("source").orderBy("step")
    rated = targets.select(
        F.col("source").alias("_source"), "source_size", "target", F.floor(rate).alias("repeats"),
        ((rate - F.floor(rate)) * F.col("source_size")).alias("wanted"),
    )
    below = F.col("until") - F.col("words")
    inside = F.col("step") + (F.col("wanted") - below) / F.col("words")
    return (
        steps.withColumn("until", F.sum("words").over(running))
        .join(rated, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("cut", F.when((F.col("wanted") > below) & (F.col("wanted") <= F.col("until")), inside / STEPS))
        .groupBy("_source")
        .agg(*(F.first(c).alias(c) for c in ("source_size", "target", "repeats")),
             F.coalesce(F.max("cut"), F.lit(0.0)).alias("cut"))
    )


def _rated(docs: DataFrame, weights, max_repeats: float, seed: int) -> DataFrame:
    """``docs`` with a column ``_mix`` that says how often each row is taken."""
    rates = stage(source_rates(docs, weights, max_repeats, seed), "source-rates")
    rates = rates.select("_source", F.struct("source_size", "target", "repeats", "cut").alias("_rate"))
    joined = docs.join(rates, F.col("source").eqNullSafe(F.col("_source")))
    copies = F.col("_rate.repeats") + (drawn(seed) < F.col("_rate.cut")).cast("long")
    return joined.withColumn("_mix", F.struct("_rate.source_size", "_rate.target", copies.alias("copies"))).drop(
        "_source", "_rate")


def taken_words(docs: DataFrame, weights=WEIGHTS, max_repeats=MAX_REPEATS, seed: int = 17) -> DataFrame:
    """What the mix takes of each row: ``doc_id``, ``size`` in words, its
    source's ``source_size`` and ``target``, ``copies``, and ``taken`` words.

    Null sources form one source, the last in order. Null texts have size 0;
    a source without any words is emitted once. Repeated rows draw alike, since
    the draw depends on the row's id and text only. An empty table stays empty.
    Other columns are ignored.
    """
    rated = _rated(docs.select("doc_id", "source", "text"), weights, max_repeats, seed)
    return rated.select("doc_id", word_count(F.col("text")).alias("size"), "_mix.*").withColumn(
        "taken", F.col("size") * F.col("copies"))


def mix(docs: DataFrame, weights=WEIGHTS, max_repeats=MAX_REPEATS, seed: int = 17) -> DataFrame:
    """The mixed corpus: each row of ``docs``, with all its columns, as often as
    it is taken. Odd rows are treated as in ``taken_words``."""
    rated = _rated(docs, weights, max_repeats, seed)
    copies = F.explode(F.array_repeat(F.lit(0), F.col("_mix.copies").cast("int")))
    return rated.withColumn("_copy", copies).select(*docs.columns)

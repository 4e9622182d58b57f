"""Drop lines that several documents share, except in the last document.

Lines are compared by a key: the line without white space at its ends, in lower
case. The keys seen so far lie in sorted runs on several levels. Documents come in
batches, those with the largest ids first. Each batch anti-joins the runs to leave
out keys that they already know as repeated, and adds the others as a run of its
own. When a level holds ``FANOUT`` runs, they are merged into one of the next level,
so a batch meets few runs, however many came before. The runs are bucketed by key:
only the batch is shuffled, never what is stored.

Everything stays in DataFrame expressions. Texts are read twice, to hash their lines
and to write what is left; in between there are only hashes.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mesoframe.operators.bucketed import drop_entry, write_bucketed
from mesoframe.operators.stage import StagingArea, stage

#: White space that does not count at the ends of a line.
BLANKS = " \t\n\x0b\x0c\r"
#: Runs of one level that are merged into one of the next.
FANOUT = 2

KEY = ["a", "b"]


def line_hashes(text: Column, least_chars: int) -> Column:
    """Sorted array of (a, b, at): a 128-bit hash and the place of every line
    whose key has ``least_chars`` code points or more."""
    keys = F.transform(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(BLANKS)))

    def hashed(key: Column, at: Column) -> Column:
        lower = F.translate(key, ascii_uppercase, ascii_lowercase)
        return F.when(F.length(key) >= least_chars, F.struct(
            F.xxhash64(lower).alias("a"), F.xxhash64(F.lit(1), lower).alias("b"), at.alias("at")))

    return F.sort_array(F.filter(F.transform(keys, hashed), lambda line: line.isNotNull()))


def hashed_lines(docs: DataFrame, least_chars: int) -> DataFrame:
    """One row per line: ``doc_id``, ``row`` (hash of the text), ``a``, ``b``, ``at``,
    and ``first``, which is 1 for one line of each key in a document, else 0."""
    lines = F.col("lines")

    def flagged(line: Column, i: Column) -> Column:
        before = F.get(lines, i - 1)
        again = (i > 0) & (before["a"] == line["a"]) & (before["b"] == line["b"])
        return F.struct("doc_id", "row", line["a"].alias("a"), line["b"].alias("b"), line["at"].alias("at"),
                        F.when(again, 0).otherwise(1).alias("first"))

    found = docs.select("doc_id", F.xxhash64("text").alias("row"), line_hashes(F.col("text"), least_chars).alias("lines"))
    return found.select(F.inline(F.transform(lines, flagged)))


class LineRuns:
    """Levelled runs of keys: ``a``, ``b``, ``n_docs`` and ``last_doc``."""

    def __init__(self, spark: SparkSession, area: StagingArea, least_docs: int):
        self.spark, self.area, self.least_docs = spark, area, least_docs
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = []
        self.names: list[str] = []

    def _write(self, rows: DataFrame) -> str:
        self.names.append(f"line_run_{self.area.root.rsplit('-', 1)[-1]}_{len(self.names)}")
        write_bucketed(rows, self.names[-1], f"{self.area.root}/{self.names[-1]}", KEY, self.buckets)
        return self.names[-1]

    def merged(self, names: list[str]) -> DataFrame:
        """The runs as one: documents are summed, and the largest id stays."""
        # Spark 4.1 unites the buckets of tables that arrive as rows, as after a filter. Those of
        # plain scans it only strings together, and their equal keys would not be added up.
        rows = reduce(DataFrame.unionByName, [self.spark.table(n).filter(F.col("n_docs") > 0) for n in names])
        return rows.groupBy(*KEY).agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))

    def add(self, batch: DataFrame) -> None:
        """Add the keys of a batch that no run knows as repeated, and compact."""
        for name in [name for level in self.levels for name in level]:
            settled = self.spark.table(name).filter(F.col("n_docs") >= self.least_docs)
            batch = batch.join(settled.hint("merge"), KEY, "left_anti")
        run = self._write(batch)
        for level in self.levels:
            level.append(run)
            if len(level) < FANOUT:
                return
            run = self._write(self.merged(level))
            level.clear()
        self.levels.append([run])

    def repeated(self) -> DataFrame:
        """Keys found in ``least_docs`` documents or more."""
        every = self.merged([name for level in self.levels for name in level])
        return every.filter(F.col("n_docs") >= self.least_docs)

    def forget(self) -> None:
        """Remove the runs' names from the catalog."""
        for name in self.names:
            drop_entry(self.spark, name)


def repeated_keys(lines: DataFrame, least_docs: int, batches: int) -> DataFrame:
    """Keys of ``lines`` in ``least_docs`` documents or more, with the last one.

    ``lines`` is divided by ``batch``; batch 0 has the largest ids."""
    with StagingArea(lines.sparkSession, "line-runs") as area:
        runs = LineRuns(lines.sparkSession, area, least_docs)
        for batch in range(batches):
            runs.add(lines.filter(F.col("batch") == batch).groupBy(*KEY).agg(
                F.sum("first").alias("n_docs"), F.max("doc_id").alias("last_doc")))
        found = stage(runs.repeated(), "repeated-lines")
        runs.forget()
    return found


def dropped_lines(docs: DataFrame, least_chars: int, least_docs: int, batches: int) -> DataFrame:
    """``_doc``, ``_row`` and the places (from 0, in order) of the lines that go."""
    shares = [i / batches for i in range(batches - 1, 0, -1)]
    bounds = docs.agg(F.percentile_approx("doc_id", shares, 1000)).first()[0] if shares else None
    batch = F.lit(batches - 1)
    for i, bound in reversed(list(enumerate(bounds or []))):
        batch = F.when(F.col("doc_id") > bound, i).otherwise(batch)
    lines = stage(hashed_lines(docs, least_chars).withColumn("batch", batch), "lines", "batch")
    repeated = repeated_keys(lines, least_docs, batches)
    # A line found in a large share of all documents makes a skewed join, which adaptive
    # execution splits over several tasks.
    found = lines.join(repeated, KEY)
    return found.filter(~F.col("doc_id").eqNullSafe(F.col("last_doc"))).groupBy(
        F.col("doc_id").alias("_doc"), F.col("row").alias("_row")).agg(F.sort_array(F.collect_set("at")).alias("_dropped"))


def without_repeated_lines(
    docs: DataFrame, least_chars: int = 20, least_docs: int = 3, batches: int = 4, name: str = "lines"
) -> DataFrame:
    """``docs`` with a column ``name`` holding ``n_lines`` (before), ``n_dropped`` and
    the ``kept`` text.

    A line goes if its key has ``least_chars`` code points or more and lies in
    ``least_docs`` documents or more, of which this one has not the largest id. All
    other lines stay as they are, joined by a line feed. Null and empty texts are one
    empty line. Every row is a document: rows with one id count each, and rows with the
    largest id all keep the line. Rows without an id count too, and lose the line to any
    row that has an id. Other columns pass through; one called ``name`` is replaced.
    ``batches`` changes how the work is cut up, not the result.
    """
    text = F.coalesce("text", F.lit(""))
    dropped = dropped_lines(docs.select("doc_id", text.alias("text")), least_chars, least_docs, batches)
    kept_columns = [c for c in docs.columns if c != name]
    joined = docs.select(*kept_columns).join(
        dropped, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.xxhash64(text) == F.col("_row")), "left")
    split = joined.withColumn("_lines", F.split(text, "\n", -1)).withColumn(
        "_dropped", F.coalesce("_dropped", F.array().cast("array<int>")))
    # The stretches between dropped lines, joined up again.
    starts = F.concat(F.array(F.lit(0)), F.transform("_dropped", lambda at: at + 1))
    ends = F.concat("_dropped", F.array(F.size("_lines")))
    stretches = F.zip_with(starts, ends, lambda start, end: F.slice("_lines", start + 1, end - start))
    kept = F.when(F.size("_dropped") == 0, text).otherwise(F.array_join(F.flatten(stretches), "\n"))
    return split.select(*kept_columns, F.struct(
        F.size("_lines").cast("long").alias("n_lines"), F.size("_dropped").cast("long").alias("n_dropped"),
        kept.alias("kept")).alias(name))

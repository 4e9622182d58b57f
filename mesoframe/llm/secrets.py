"""Find secrets in texts: known formats, and random-looking strings.

Known formats are regular expressions. Other secrets are found by entropy: a
window slides over every long candidate string, and the Shannon entropy of the
characters inside it is kept up to date by the counts of the two characters that
enter and leave. Strings of an allow-list are suppressed. All of it is DataFrame
expressions, so texts never leave the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kind, pattern, group whose length counts, and least length.
FORMATS = (
    (
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
#: Candidates for the entropy scan.
CANDIDATE = r"[A-Za-z0-9+/_=-]{24,}"
WINDOW = 24
#: A long candidate is scanned in pieces of so many characters.
PIECE = 128
#: Character class of a candidate, its alphabet, and the least bits per character
#: in some window. Letters count only if they change case again and again: other runs
#: are long words far more often than secrets.
CLASSES = (
    ("hexadecimal", r"^[0-9A-Fa-f]+$", 3.0),
    ("mixed", r"^(?=.*[0-9])(?=.*[A-Za-z])[A-Za-z0-9+/_=-]+$", 3.9),
    ("letters", r"^(?=(?:.*?[a-z][A-Z]){4})[A-Za-z]+$", 4.1),
)
#: Strings that look random and are public: UUIDs, documented examples, which say so at
#: their end, and names joined by strokes.
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"(?i)(example|sample|placeholder|changeme)(key)?$",
    r"^(?=.*[/_-])(?!.*//)[A-Za-z/_-]+$",
)


def located(text: Column, pattern: str, kind: str, group: int) -> Column:
    """Array of (start, end, kind, found, length of group) of all matches.

    The texts between the matches and the matches themselves alternate, so
    running sums of their lengths give the positions in code points.
    """
    gaps = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    inner = found if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    parts = F.arrays_zip(gaps.alias("gap"), found.alias("found"), inner.alias("inner"))
    empty = F.array().cast("array<struct<start:int,end:int,kind:string,found:string,size:int>>")
    start = F.struct(F.lit(0).alias("at"), empty.alias("spans"))

    def step(state: Column, part: Column) -> Column:
        begin = state["at"] + F.length(part["gap"])
        end = begin + F.length(part["found"])
        span = F.struct(
            begin.alias("start"), end.alias("end"), F.lit(kind).alias("kind"),
            part["found"].alias("found"), F.length(part["inner"]).alias("size"),
        )
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    # The last gap has no match after it.
    return F.aggregate(F.slice(parts, F.lit(1), F.size(found)), start, step, lambda s: s["spans"])


def format_spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Spans of one known format; matches that are too short are dropped."""
    spans = located(text, pattern, kind, group)
    return F.when(text.rlike(pattern), F.filter(spans, lambda s: s["size"] >= least))


def once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def highest_entropy(string: Column, window: int = WINDOW) -> Column:
    """The highest entropy, in bits per character, of any window of ``string``.

    With n characters in the window and a count c of each, the entropy is
    log2(n) - sum(c * log2(c)) / n. One step changes two of the counts, which
    are read off the window, so the sum is adjusted and never computed anew.
    """

    def weighted(count: Column) -> Column:
        return F.when(count > 1, count * F.log2(count)).otherwise(0.0)

    def count(part: Column, char: Column) -> Column:
        return (F.length(part) - F.length(F.replace(part, char, F.lit("")))).cast("double")

    first = F.substring(string, 1, window)
    chars = F.array_distinct(F.split(first, ""))
    initial = F.aggregate(chars, F.lit(0.0), lambda total, c: total + F.when(
        F.length(c) > 0, weighted(count(first, c))).otherwise(0.0))

    def slide(state: Column, at: Column) -> Column:
        # Characters at .. at+window-1 follow those of the window before.
        kept = F.substring(string, at, F.lit(window - 1))

        def others(char: Column) -> Column:
            """How often ``char`` occurs among the characters that stay."""
            return (F.lit(window - 1) - F.length(F.replace(kept, char, F.lit("")))).cast("double")

        counts = F.struct(
            others(F.substring(string, at - 1, F.lit(1))).alias("leaving"),
            others(F.substring(string, at + window - 1, F.lit(1))).alias("entering"),
        )
        total = once(counts, lambda n: (
            state["total"] - weighted(n["leaving"] + 1) + weighted(n["leaving"])
            + weighted(n["entering"] + 1) - weighted(n["entering"])
        ))
        return once(total, lambda t: F.struct(t.alias("total"), F.least(state["least"], t).alias("least")))

    places = F.when(F.length(string) > window, F.sequence(F.lit(2), F.length(string) - window + 1))
    start = F.struct(initial.alias("total"), initial.alias("least"))
    least = F.aggregate(F.coalesce(places, F.array().cast("array<int>")), start, slide, lambda s: s["least"])
    return F.lit(math.log2(window)) - least / window


def highest_entropy_in_pieces(string: Column, window: int = WINDOW) -> Column:
    """The same for strings of any length, in time that grows with the length.

    A character deep inside a long string takes long to reach, so it is cut into pieces.
    They overlap by one less than a window, so every window lies in one of them.
    """
    pieces = F.regexp_extract_all(string, F.lit(f"(?=(.{{{window},{PIECE}}})).{{1,{PIECE - window + 1}}}"), F.lit(1))
    whole = F.length(string) <= PIECE
    return F.when(whole, highest_entropy(string, window)).otherwise(
        F.array_max(F.transform(pieces, lambda piece: highest_entropy(piece, window))))


def entropy_spans(text: Column) -> Column:
    """Spans of candidates that look random in some window, unless allowed."""

    def random_looking(span: Column) -> Column:
        found = span["found"]
        allowed = F.lit(False)
        for pattern in ALLOWED:
            allowed = allowed | found.rlike(pattern)
        limit = F.lit(None).cast("double")
        for _, members, least in reversed(CLASSES):
            limit = F.when(found.rlike(members), F.lit(least)).otherwise(limit)
        return ~allowed & F.coalesce(
            F.when(limit.isNotNull(), highest_entropy_in_pieces(found) >= limit), F.lit(False)
        )

    spans = located(text, CANDIDATE, "entropy", 0)
    return F.when(text.rlike(CANDIDATE), F.filter(spans, random_looking))


def with_spans(docs: DataFrame, name: str = "spans") -> DataFrame:
    """``docs`` with an array of (start, rank, end, kind), in order.

    Positions count code points; the end is exclusive. A random-looking string
    inside a span of a known format is not reported again; one that goes beyond it is. Null and empty
    texts have no spans. An existing column called ``name`` is replaced.
    """
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    text = F.coalesce("text", F.lit(""))

    def ranked(spans: Column, rank: int) -> Column:
        return F.coalesce(F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")
        )), none)

    known = F.concat(*(ranked(format_spans(text, *f), i) for i, f in enumerate(FORMATS)))
    found = docs.withColumn(name, known).withColumn("_random", ranked(entropy_spans(text), len(FORMATS)))
    fresh = F.filter("_random", lambda r: ~F.exists(
        F.col(name), lambda k: (k["start"] <= r["start"]) & (r["end"] <= k["end"])))
    return found.withColumn(name, F.array_sort(F.concat(F.col(name), fresh))).drop("_random")


def span_text(spans: Column) -> Column:
    """The spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts per known format, a digest of their spans, and all spans."""
    spans = F.col("_spans")
    known = F.filter(spans, lambda s: s["kind"] != "entropy")

    def counted(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return with_spans(docs.select("doc_id", "text"), "_spans").select(
        "doc_id",
        *(counted(kind) for kind, *_ in FORMATS),
        F.sha2(span_text(known), 256).alias("base_sha256"),
        span_text(spans).alias("spans"),
    )


def redact(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret replaced by ``mark``; no row is dropped.

    A null text stays null. Overlapping spans are replaced together.
    """
    text = F.col("text")
    state = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(s: Column, span: Column) -> Column:
        # A span that begins inside the one before only extends it.
        gap = F.substring(text, s["at"] + 1, F.greatest(span["start"] - s["at"], F.lit(0)))
        fresh = (span["start"] >= s["at"]) | (s["at"] == 0)
        return F.struct(
            F.greatest(span["end"], s["at"]).alias("at"),
            F.when(fresh, F.concat(s["parts"], F.array(gap, F.lit(mark)))).otherwise(s["parts"]).alias("parts"),
        )

    clean = F.aggregate("_spans", state, step, lambda s: F.concat(
        F.array_join(s["parts"], ""), F.substring(text, s["at"] + 1, F.length(text))))
    found = with_spans(docs, "_spans")
    return found.withColumn("text", F.when(F.size("_spans") > 0, clean).otherwise(text)).select(*docs.columns)

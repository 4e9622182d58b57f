"""Token counts of whole texts from a compiled finite-state tokenizer.

A byte-pair vocabulary is compiled, on demand, into a deterministic transducer
over the byte symbols of one word piece. Every transition is annotated with the
tokens it emits, so counting is a walk over transitions: no merge loop runs.

A text is cut into chunks. Each chunk is summarised by a state map that says
what the chunk emits for whatever precedes and follows it, and the maps of
neighbouring chunks compose associatively. A prefix scan over them gives the
count of the whole text, also where one run of characters spans many chunks.

The vocabulary file is read once where the job is planned and travels with the
function, so workers need no copy of it.
"""

from __future__ import annotations

import gc
import json
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters of one chunk.
CHUNK_CHARS = 1 << 16
#: Remembered words per worker.
KNOWN_WORDS = 400_000
#: Compiled transitions per worker; they are forgotten when there are more.
TRANSITIONS = 300_000

_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_RUNS = regex.compile(f"[^{_SPACE}]+")
#: Separators that str.split() drops although the tokenizer reads them as text.
_TEXT_SEPARATORS = "\x1c\x1d\x1e\x1f"
_IS_SPACE = regex.compile(f"[{_SPACE}]")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class PieceTransducer:
    """Counts the tokens of one word piece.

    After i symbols the state holds, for every place where the next token may
    have started, the text since then, the token before it, and its token count
    relative to the tokens of the i symbols. Greedy merging encodes a text as
    t1..tn exactly if each neighbouring pair encodes as itself, so this decides
    which token ends at the next symbol.
    """

    def __init__(self, ranks: dict[tuple[str, str], int], tokens: set[str], end: str):
        self.ranks, self.tokens, self.end = ranks, tokens, end
        self.merges = {a + b: (rank, a, b) for (a, b), rank in reversed(ranks.items())}
        self.prefixes = {t[:i] for t in tokens for i in range(1, len(t))}
        self.symbols = byte_symbols()
        self.states: dict[tuple, tuple] = {}
        self.forget()

    def forget(self) -> None:
        """Empty the compiled transitions; they are rebuilt as texts need them."""
        # States refer to each other, so only this frees them at once.
        for _, moves, ends in self.states.values():
            moves.clear()
            ends.clear()
        self.stands: dict[tuple[str, str], bool] = {}
        self.moved = 0
        #: Per state: what it holds, its transitions, and what ends a piece there.
        self.first = ((("", "", 0),), {}, {})
        self.states = {self.first[0]: self.first}

    def pair_stands(self, left: str, right: str) -> bool:
        """True if ``left`` then ``right`` stays two tokens when merged.

        The merges that made both are undone from the last one back. The pair
        falls apart if, at some point, the symbols that meet in the middle would
        have been merged before that; of equal merges, the left one comes first.
        """
        known = self.stands.get((left, right))
        if known is not None:
            return known
        a, b, limit, stands = left, right, len(self.ranks), True
        while left:
            if self.ranks.get((a, b), limit) < limit:
                stands = False
                break
            rank_a, _, tail = self.merges.get(a, (-1, "", ""))
            rank_b, head, _ = self.merges.get(b, (-1, "", ""))
            if rank_a == rank_b == -1:
                break
            if rank_a > rank_b:
                a, limit = tail, rank_a
            else:
                b, limit = head, rank_b + 1
        self.stands[left, right] = stands
        return stands

    def last_token(self, held: tuple, symbol: str) -> tuple[str, int]:
        """The token that ends with ``symbol``, and the relative count with it."""
        for text, before, count in held:
            token = text + symbol
            if token in self.tokens and self.pair_stands(before, token):
                return token, count + 1
        raise ValueError(f"the vocabulary has no token for {symbol!r}")

    def move(self, state: tuple, symbol: str) -> tuple[tuple, int]:
        """The next state and the tokens emitted on the way."""
        held, moves, _ = state
        token, emitted = self.last_token(held, symbol)
        kept = [(t + symbol, b, c - emitted) for t, b, c in held if t + symbol in self.prefixes]
        entry = (*kept, ("", token, 0))
        self.moved += 1
        found = moves[symbol] = self.states.setdefault(entry, (entry, {}, {})), emitted
        return found

    def count(self, piece: str) -> int:
        """Tokens of one piece."""
        if self.moved > TRANSITIONS:
            self.forget()
        # Printable ASCII characters stand for themselves.
        symbols = piece if piece.isascii() and piece.isprintable() else [self.symbols[b] for b in piece.encode()]
        state, total = self.first, 0
        for symbol in symbols[:-1]:
            step = state[1].get(symbol) or self.move(state, symbol)
            state = step[0]
            total += step[1]
        last = symbols[-1]
        emitted = state[2].get(last)
        if emitted is None:
            emitted = state[2][last] = self.last_token(state[0], last + self.end)[1]
        return total + emitted


@dataclass(frozen=True)
class ChunkMap:
    """What a chunk emits for any neighbours: ``inner`` tokens of its closed
    words, and the open runs of characters at both ends. A chunk without white
    space has only ``head`` (``tail`` is None)."""

    head: str
    inner: int = 0
    tail: str | None = None


class WordCounts(dict):
    """Token counts of runs between white space, filled on demand."""

    def __init__(self, pieces: PieceTransducer):
        super().__init__({"": 0})
        self.pieces = pieces

    def __missing__(self, run: str) -> int:
        if run.isalpha():
            found = self.pieces.count(run)
        elif run[-1] in ".,;:" and run[-2:-1].isalpha():
            # Punctuation after a letter is a piece of its own.
            found = self[run[:-1]] + self.pieces.count(run[-1])
        else:
            found = sum(map(self.pieces.count, _PIECES.findall(run)))
        if len(self) < KNOWN_WORDS and len(run) < 100:
            self[run] = found
        return found

    def chunk_map(self, chunk: str) -> ChunkMap:
        odd = any(separator in chunk for separator in _TEXT_SEPARATORS)
        runs = _RUNS.findall(chunk) if odd else chunk.split()
        if len(runs) == 1 and len(runs[0]) == len(chunk):
            return ChunkMap(chunk)
        head = "" if not runs or _IS_SPACE.match(chunk[0]) else runs.pop(0)
        tail = "" if not runs or _IS_SPACE.match(chunk[-1]) else runs.pop()
        return ChunkMap(head, sum(map(self.__getitem__, runs)), tail)

    def then(self, left: ChunkMap, right: ChunkMap) -> ChunkMap:
        """The map of two neighbouring chunks; associative."""
        if left.tail is None:
            return ChunkMap(left.head + right.head, right.inner, right.tail)
        if right.tail is None:
            return ChunkMap(left.head, left.inner, left.tail + right.head)
        return ChunkMap(left.head, left.inner + self[left.tail + right.head] + right.inner, right.tail)


class TextCounter:
    """Counts the tokens of whole texts for one vocabulary file's content."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        model = spec["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        ranks = {pair: i for i, pair in enumerate(merges)}
        self.words = WordCounts(PieceTransducer(ranks, {*model["vocab"]}, model["end_of_word_suffix"]))
        self.special = [t["content"] for t in spec["added_tokens"]]

    def count(self, text: str | None) -> int:
        """Tokens of a text; a null text is empty. Strings of special tokens
        inside the text count as one token each."""
        if not text:
            return 0
        parts = [text]
        if any(token in text for token in self.special):
            parts = regex.split("|".join(map(regex.escape, self.special)), text)
        return len(parts) - 1 + sum(map(self.count_plain, parts))

    def count_plain(self, text: str) -> int:
        if not text.isascii():
            # Lower case goes character by character, without the final sigma.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        text = text.lower()
        chunks = (text[i : i + CHUNK_CHARS] for i in range(0, len(text), CHUNK_CHARS))
        whole = reduce(self.words.then, map(self.words.chunk_map, chunks), ChunkMap("", 0, ""))
        return self.words[whole.head] + whole.inner + self.words[whole.tail or ""]


@lru_cache(maxsize=1)
def text_counter(vocabulary: str) -> TextCounter:
    """The counter of a worker process, which keeps what earlier tasks compiled."""
    return TextCounter(vocabulary)


def token_count(text: Column, vocabulary_path: str) -> Column:
    """Tokens of a text column for a lower-casing byte-pair vocabulary file."""
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = file.read()

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = text_counter(vocabulary)
        # The transitions are many small objects that are never garbage, and
        # looking through them again and again takes longer than counting.
        gc.disable()
        try:
            for texts in batches:
                yield pd.Series([counter.count(t) for t in texts], dtype="int64")
        finally:
            gc.enable()

    return counted(F.coalesce(text, F.lit("")))


def token_counts(docs: DataFrame, vocabulary_path: str, limit: int = 2048) -> DataFrame:
    """Byte and token counts per row, and whether the tokens exceed ``limit``.

    A null text counts as empty. Repeated rows and null ids keep their own row;
    other columns are ignored.
    """
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), vocabulary_path).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)

"""Byte-level BPE by prefix tables.

A byte string has one BPE encoding, and each of its prefixes has one too. The encoding
of a prefix ends in one token only: the token t that ends there, such that t can follow
the last token of what lies before it. Two tokens can follow each other if encoding
their joined bytes gives the two again. So one pass over the bytes stores the last token
of every prefix, and walking back from the end reads off the encoding. The table stays
valid when bytes are appended, and after an edit it only changes near it.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Splits a text into the pieces that are encoded separately.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

NEVER = 1 << 62

#: Pieces, token pairs and words that a task remembers at a time, each.
REMEMBERED = 1_000_000
LONGEST_REMEMBERED = 100


class Vocabulary:
    """Tokens by rank, read from lines of base64 token and rank."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN) -> None:
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self.split = regex.compile(pattern).findall
        self._fits: dict[tuple[int, int], bool] = {}
        # Some tokens never come up, as their own bytes are encoded otherwise.
        merged = {rank: self.merge(token) for token, rank in ranks.items()}
        self.usable = {self.tokens[rank]: rank for rank, (ids, _) in merged.items() if ids == [rank]}
        self.halves = {rank: halves for rank, (ids, halves) in merged.items() if halves and ids == [rank]}
        self.endings = ahocorasick.Automaton()
        for token, rank in self.usable.items():
            self.endings.add_word(token.decode("latin-1"), (rank, len(token)))
        self.endings.make_automaton()
        self._words: dict[str, bytes] = {}
        self._pieces: dict[str, bytes] = {}

    @classmethod
    def read(cls, path: str, pattern: str = PATTERN) -> Vocabulary:
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in lines}, pattern)

    def merge(self, data: bytes) -> tuple[list[int], tuple[int, int] | None]:
        """BPE by its definition: join the lowest-ranked neighbours, again and again. Also returns the last two joined."""
        parts, halves = [data[i:i + 1] for i in range(len(data))], None
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(pairwise(parts)))
            if rank == NEVER:
                break
            halves = self.ranks[parts[at]], self.ranks[parts[at + 1]]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts], halves

    def fits(self, left: int, right: int) -> bool:
        """Whether ``right`` can follow ``left`` in an encoding."""
        known = self._fits.get((left, right))
        if known is None:
            if len(self._fits) >= REMEMBERED:
                self._fits.clear()
            known = self._fits[left, right] = not self._crosses(left, right)
        return known

    def _crosses(self, left: int, right: int) -> bool:
        """Whether two tokens' bytes, put together, would be joined across their border.

        Strings are joined in the order of ranks. So this goes back through what has ever met
        at the border, undoing whichever side was joined later. Two parts would have joined
        if their rank comes before that of what each of them became part of; at equal ranks
        the leftmost goes first.
        """
        left_end = right_end = NEVER
        while True:
            rank = self.ranks.get(self.tokens[left] + self.tokens[right], NEVER)
            if rank < left_end and rank <= right_end and rank != NEVER:
                return True
            if left in self.halves and (left > right or right not in self.halves):
                left_end, left = left, self.halves[left][1]
            elif right in self.halves:
                right_end, right = right, self.halves[right][0]
            else:
                return False


class PrefixTable:
    """The last token of every prefix of a byte string."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b"") -> None:
        self.vocabulary, self.data, self.last = vocabulary, b"", []
        self.append(data)

    def append(self, more: bytes) -> None:
        """Extends the string; what is stored stays as it is."""
        start = len(self.data)
        self.data += more
        self.last += [0] * len(more)
        for _ in self._fill(start):
            pass

    def _fill(self, start: int) -> Iterator[int]:
        """Stores the last token of every prefix longer than ``start``, one at a time, and returns their lengths."""
        v, last = self.vocabulary, self.last
        known, fits = v._fits.get, v.fits
        begin, done = max(0, start - v.longest), start
        # The automaton gives all tokens that end at a byte, one byte after another.
        for end, (token, length) in v.endings.iter(self.data[begin:].decode("latin-1")):
            end += begin + 1
            if end > done:
                before = end - length
                fit = not before or known((last[before - 1], token))
                if fit or fit is None and fits(last[before - 1], token):
                    last[end - 1], done = token, end
                    yield end

    def edit(self, start: int, end: int, new: bytes) -> int:
        """Replaces data[start:end]; returns how many prefixes were worked out anew.

        A prefix's last token depends on the entries that one token can reach back to.
        Once as many in a row equal the old ones, all later ones do.
        """
        old, shift = self.last, len(new) - (end - start)
        self.data = self.data[:start] + new + self.data[end:]
        self.last = old[:start] + [0] * len(new) + old[end:]
        same = 0
        for at in self._fill(start):
            same = same + 1 if at > start + len(new) and old[at - shift - 1] == self.last[at - 1] else 0
            if same >= self.vocabulary.longest:
                return at - start
        return len(self.data) - start

    def ids(self) -> list[int]:
        """The encoding, read backwards from the last prefix."""
        out, end = [], len(self.data)
        while end:
            out.append(self.last[end - 1])
            end -= len(self.vocabulary.tokens[out[-1]])
        return out[::-1]


def encode(text: str, vocabulary: Vocabulary) -> bytes:
    """The token ids of a whole text as little-endian 32-bit numbers.

    A single space or line break between two other characters always begins a piece.
    So words between them can be encoded one by one and remembered. Texts with other
    gaps are split into pieces as a whole.
    """
    words = vocabulary._words
    if len(words) > REMEMBERED:
        words.clear()
    if text and "\0" not in text:
        try:
            # \0 marks a word at the start of a line, which has no space before it.
            return b"".join([words.get(w) or _word(w, vocabulary)
                             for w in ("\0" + text.replace("\n", " \n \0")).split(" ")])
        except _Gap:
            pass
    return b"".join([_piece(p, vocabulary) for p in vocabulary.split(text)])


class _Gap(Exception):
    """White space that isn't a single space or line break between two other characters."""


def _word(word: str, vocabulary: Vocabulary) -> bytes:
    text = word
    if word != "\n":
        text = word.removeprefix("\0")
        if not text or text != text.strip():
            raise _Gap
        if text == word:
            text = " " + word
    ids = b"".join([_piece(p, vocabulary) for p in vocabulary.split(text)])
    if len(word) <= LONGEST_REMEMBERED:
        vocabulary._words[word] = ids
    return ids


def _piece(piece: str, vocabulary: Vocabulary) -> bytes:
    known = vocabulary._pieces
    ids = known.get(piece)
    if ids is None:
        data = piece.encode()
        token = vocabulary.usable.get(data)
        ids = np.array(PrefixTable(vocabulary, data).ids() if token is None else [token], "<u4").tobytes()
        if len(known) >= REMEMBERED // 2:
            known.clear()
        if len(data) <= LONGEST_REMEMBERED:
            known[piece] = ids
    return ids


@lru_cache(maxsize=2)
def _shared(name: str) -> Vocabulary:
    return Vocabulary.read(SparkFiles.get(name))


def ship(spark: SparkSession, path: str) -> str:
    """Sends a vocabulary file to all executors; returns the name that tasks read it by."""
    spark.sparkContext.addFile(path)
    return Path(path).name


def encoded(text: Column, name: str) -> Column:
    """Token ids of whole texts, as little-endian 32-bit numbers; null texts have none."""
    @F.pandas_udf("binary")
    def ids(texts: pd.Series) -> pd.Series:
        vocabulary = _shared(name)
        return pd.Series([encode(t, vocabulary) for t in texts], dtype="object")

    return ids(F.coalesce(text, F.lit("")))


def decoded(ids: Column, name: str) -> Column:
    """The bytes that token ids stand for."""
    @F.pandas_udf("binary")
    def data(column: pd.Series) -> pd.Series:
        token = _shared(name).tokens.__getitem__
        return pd.Series([b"".join(map(token, np.frombuffer(i, "<u4").tolist())) for i in column], dtype="object")

    return data(ids)


def decimal_digest(ids: Column) -> Column:
    """SHA-256 of the decimal ids joined by commas."""
    @F.pandas_udf("string")
    def digest(column: pd.Series) -> pd.Series:
        return pd.Series([hashlib.sha256(",".join(map(str, np.frombuffer(i, "<u4").tolist())).encode()).hexdigest()
                          for i in column], dtype="object")

    return digest(ids)


def encode_documents(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Adds ``ids`` (token ids of the whole ``text``) and ``n_tokens``; ``vocabulary`` is a path to rank lines."""
    name = ship(documents.sparkSession, vocabulary)
    return (documents.withColumn("ids", encoded(F.col("text"), name))
            .withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long")))

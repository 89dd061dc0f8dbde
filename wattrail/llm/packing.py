"""Packing of tokenised documents into training sequences with a controlled mixture.

Every source is a queue of tokens. Queues are served in quanta, in the order that
deficit round-robin gives: a queue earns credit with its share of all tokens, spends it
a quantum at a time, and carries the rest on to the next sequence. With shares in
proportion to the queues, the j-th quantum of a queue of n falls due at (j + 1/2) / n of
the whole run, so its place among all quanta is a sum over the queues. Every task can
therefore lay out its own documents, and the deficits carry across sequences and
partitions without anything being passed along.
"""

from __future__ import annotations

import json
import uuid
from array import array
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import regex
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wattrail.session import storage_dir

LENGTH = 2048
QUANTUM = 256
#: Sources beyond the largest so many share one queue.
QUEUES = 1000
#: Words whose ids a task remembers.
REMEMBERED = 1_000_000
ENCODE_ROWS = 256


#: Characters that neither normalisation nor white space can change but for their case: visible ASCII and Latin letters.
_PLAIN = regex.compile("[!-~\u00c0-\u024f]*")
#: Byte-level vocabularies write visible bytes as the character of that number, and all others as those from 256 on.
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_LETTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in set(_VISIBLE))}


class _Remembered(dict):
    """Values by key, each made when it is first asked for. Known ones are found without running any Python code."""

    def __init__(self, make: Callable[[str], bytes]) -> None:
        super().__init__()
        self.make = make

    def __missing__(self, key: str) -> bytes:
        value = self[key] = self.make(key)
        return value


class WordEncoder:
    """Token ids of words, for tokenizers that drop white space and never join what it separates.

    Each word is encoded once and remembered. A tokenizer that lower-cases, splits by a
    pattern and then works on bytes spends most of its time on the first two, word by word.
    For plain words these are done here, so that only pieces not seen before reach its model.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.words = _Remembered(self._word)
        self.pieces = _Remembered(self._piece)
        config = json.loads(Path(path).read_text())
        kinds = lambda part, steps: [s["type"] for s in (config[part] or {}).get(steps, ())]
        self.split = None
        if (kinds("normalizer", "normalizers"), kinds("pre_tokenizer", "pretokenizers")) == (["NFC", "Replace", "Lowercase"], ["Split", "ByteLevel"]):
            split, letters = config["pre_tokenizer"]["pretokenizers"]
            if split["behavior"] == "Removed" and split["invert"] and not letters["add_prefix_space"] and not letters["use_regex"]:
                self.split = regex.compile(split["pattern"]["Regex"]).findall

    def _piece(self, piece: str) -> bytes:
        letters = piece if piece.isascii() else piece.encode().decode("latin-1").translate(_LETTERS)
        return array("I", [t.id for t in self.tokenizer.model.tokenize(letters)]).tobytes()

    def _word(self, word: str) -> bytes:
        if self.split and (word.isascii() and word.isprintable() or _PLAIN.fullmatch(word)):
            pieces = self.split(word.lower())
            return self.pieces[pieces[0]] if len(pieces) == 1 else b"".join(map(self.pieces.__getitem__, pieces))
        [found] = self.tokenizer.encode_batch_fast([word], add_special_tokens=False)
        return np.array(found.ids, "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts as little-endian 32-bit numbers, without special tokens."""
        for memory in (self.words, self.pieces):
            if len(memory) > REMEMBERED:
                memory.clear()
        known = self.words.__getitem__
        return [b"".join(map(known, t.replace("\n", " ").split(" "))) for t in texts]


@lru_cache(maxsize=2)
def _encoder(name: str) -> WordEncoder:
    return WordEncoder(SparkFiles.get(name))


def tokenise(documents: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Tokenises whole texts and keeps them in the shared folder.

    Returns ``doc_id, source, part, first, n, ids``: the ids end with ``end_id``;
    ``doc_id`` is text, as pandas would round large numbers beside nulls. ``part`` numbers the task and ``first`` counts the tokens of the same source that the
    task wrote before. Null texts count as empty and null sources as one source.
    """
    spark = documents.sparkSession
    spark.sparkContext.addFile(tokenizer)
    name = Path(tokenizer).name
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(name)
        part, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            for at in range(0, len(batch), ENCODE_ROWS):
                rows = batch.iloc[at:at + ENCODE_ROWS]
                ids = [i + end for i in encoder.encode(rows["text"].tolist())]
                first = []
                for source, i in zip(rows["source"], ids, strict=True):
                    first.append(seen[source])
                    seen[source] += len(i) // 4
                yield pd.DataFrame({"doc_id": rows["doc_id"], "source": rows["source"], "part": part,
                                    "first": first, "n": [len(i) // 4 for i in ids], "ids": ids})

    path = f"{storage_dir(spark)}/tokens-{uuid.uuid4().hex}"
    (documents.select(F.col("doc_id").cast("string"), F.coalesce("source", F.lit("")).alias("source"), F.coalesce("text", F.lit("")).alias("text"))
     .mapInPandas(encode, "doc_id string, source string, part int, first long, n long, ids binary")
     .write.option("compression", "zstd").parquet(path))
    return spark.read.parquet(path)


def quantum_places(queue: np.ndarray, number: np.ndarray, quanta: np.ndarray) -> np.ndarray:
    """Places among all quanta of the ``number``-th ones of ``queue``; ``quanta`` counts each queue's.

    A quantum comes after all that fall due before it, and at the same moment after those
    of lower queues.
    """
    if int(quanta.max()) ** 2 * 4 >= 2**62:
        number, quanta = number.astype(object), quanta.astype(object)
    due, own, out = 2 * number + 1, quanta[queue], 0
    for other, n in enumerate(quanta):
        earlier = due * n - own
        before = np.where(queue > other, earlier // (2 * own) + 1, -(-earlier // (2 * own)))
        out = out + np.clip(before, 0, n)
    return np.asarray(out, np.int64)


def pieces(queue: np.ndarray, start: np.ndarray, n: np.ndarray, totals: np.ndarray, quantum: int, length: int) -> pd.DataFrame:
    """Cuts token ranges of queues into pieces and gives each its place in the whole run.

    Returns ``row`` (of the input), ``start`` (in that range), ``length`` and ``place``.
    What is left of each queue after its last full quantum goes to the end, so that the
    run has no gaps; where that crosses the end of a sequence of ``length``, it is cut.
    """
    quanta, rest = totals // quantum, totals % quantum
    first, last = start // quantum, (start + n - 1) // quantum
    count = last - first + 1
    row = np.repeat(np.arange(len(n)), count)
    number = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + first[row]
    begin = np.maximum(number * quantum, start[row])
    end = np.minimum((number + 1) * quantum, (start + n)[row])
    full = number < quanta[queue[row]]
    place = int(quanta.sum()) * quantum + (np.cumsum(rest) - rest)[queue[row]]
    if full.any():
        place[full] = quantum_places(queue[row][full], number[full], quanta) * quantum
    out = pd.DataFrame({"row": row, "start": begin - start[row], "length": end - begin, "place": place + begin - number * quantum})
    fits = np.minimum(out["length"], length - out["place"] % length)
    rest = out.assign(start=out["start"] + fits, place=out["place"] + fits, length=out["length"] - fits)
    return pd.concat([out.assign(length=fits), rest[rest["length"] > 0]], ignore_index=True)


def pack(documents: DataFrame, tokenizer: str, end_id: int = 1, length: int = LENGTH, quantum: int = QUANTUM) -> DataFrame:
    """Packs all documents into sequences of ``length`` tokens; only the last sequence isn't full.

    Returns one row per piece: ``doc_id, source, start`` (tokens of its document before
    it), ``length, ids`` (little-endian 32-bit), ``doc_tokens, sequence_id, offset``.
    ``quantum`` divides ``length``. Every token lies in exactly one piece, and every
    sequence holds each source's share of all tokens to within about a quantum. An empty
    document still has its end token; an empty table gives no rows.
    """
    spark = documents.sparkSession
    tokens = tokenise(documents, tokenizer, end_id)
    sums = tokens.groupBy("source", "part").agg(F.sum("n").alias("n"))
    by_source = [r["source"] for r in sums.groupBy("source").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "source").limit(QUEUES).collect()]
    own = F.array_position(F.array(*map(F.lit, by_source)), F.col("source")) if by_source else F.lit(0)
    before = Window.partitionBy("queue").orderBy("part", "source").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sums.withColumn("queue", own.cast("int"))
              .withColumn("base", F.coalesce(F.sum("n").over(before), F.lit(0))))
    # As a table its size is known, so Spark sends it to the tokens while it is small, not the tokens to it.
    path = f"{storage_dir(spark)}/starts-{uuid.uuid4().hex}"
    starts.write.parquet(path)
    starts = spark.read.parquet(path)
    totals = np.zeros(len(by_source) + 1, np.int64)
    for r in starts.groupBy("queue").agg(F.sum("n").alias("n")).collect():
        totals[r["queue"]] = r["n"]

    def lay_out(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), ENCODE_ROWS):
                rows = batch.iloc[at:at + ENCODE_ROWS].reset_index(drop=True)
                out = pieces(rows["queue"].to_numpy(np.int64), rows["at"].to_numpy(np.int64), rows["n"].to_numpy(np.int64), totals, quantum, length)
                ids = rows["ids"].tolist()
                out["ids"] = [ids[r][4 * s:4 * (s + n)] for r, s, n in zip(out["row"], out["start"], out["length"], strict=True)]
                out["sequence_id"], out["offset"] = out["place"] // length, out["place"] % length
                yield out.join(rows[["doc_id", "source", "n"]].rename(columns={"n": "doc_tokens"}), on="row")[COLUMNS]

    return (tokens.join(starts.select("source", "part", "queue", "base"), ["source", "part"])
            .select("doc_id", "source", "queue", (F.col("base") + F.col("first")).alias("at"), "n", "ids")
            .mapInPandas(lay_out, PIECE_SCHEMA).withColumn("doc_id", F.col("doc_id").cast("long")))


PIECE_SCHEMA = "doc_id string, source string, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
COLUMNS = [c.split()[0] for c in PIECE_SCHEMA.split(", ")]

"""Finds and removes every long byte string that a collection of texts holds more than once.

A family of suffix indexes of geometric sizes covers the texts. Each new batch gets its
own sorted suffix array, which is merged against every existing level to find long
matches; then levels of equal size merge, so each suffix is rewritten only a
logarithmic number of times.

A suffix array over every byte would be many times the size of the texts. The arrays
here hold the suffixes at anchors only: a window of ``MATCH`` bytes is anchored at its
``GRAM``-byte string of least hash, so equal windows have equal anchors, and about one
byte in 150 begins an anchor. Neighbouring windows with one anchor form a run. Runs
whose anchor occurs once hold no repeated window. Runs that are equal as a whole are
repeated as a whole. Only where runs with equal anchors differ are the windows
themselves compared.

All this works on words as well as on bytes: a text is then the array of its words'
hashes, and positions and lengths count words.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattrail.llm.rolling import running_sums, sliding_min, span_hash, window_hashes
from wattrail.session import storage_dir

MATCH = 400
GRAM = 100
BATCHES = 4
#: Windows of a text that are hashed at a time.
SLICE = 1 << 18
#: Differing runs of one anchor that one task compares, some 6 MB of text; more are spread over several.
TOGETHER = 8192
#: Runs that are cut out or compared at a time, unless one anchor has more.
AT_ONCE = 2048

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

RUN_SCHEMA = "doc_id long, anchor long, run long, start long, last long, periodic boolean"


def word_edges(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of all words in UTF-8 bytes. Chinese and Japanese characters, which no space parts, are words."""
    space = _SPACE[data]
    # U+3000 to U+9FFF: three bytes, the first from E3 to E9.
    alone = (data >= 0xE3) & (data <= 0xE9)
    after = np.zeros(len(data) + 3, bool)
    after[np.flatnonzero(alone) + 3] = True
    begins = ~space & (np.concatenate(([True], space[:-1])) | alone | after[:len(data)])
    starts = np.flatnonzero(begins)
    stops = np.flatnonzero(np.append(begins | space, True))
    return starts, stops[np.searchsorted(stops, starts, side="right")]


def items_of(text: str, words: bool) -> np.ndarray:
    """The bytes of a text, or the hashes of its words."""
    data = np.frombuffer(text.encode(), np.uint8)
    return span_hash(running_sums(data), *word_edges(data)) if words and len(data) else data.astype(np.uint64) if words else data


def _runs(data: np.ndarray, match: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: anchor, hash of all they hold, first and last window, periodicity."""
    sums = running_sums(data)
    grams = window_hashes(sums, gram)
    width = match - gram + 1
    least = sliding_min(grams, width)
    first = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    last = np.append(first[1:], len(least)) - 1
    # An anchor that occurs twice near by can make two windows of one run equal.
    size = last - first + width
    offset = np.cumsum(size) - size
    place = np.arange(size.sum()) + np.repeat(first - offset, size)
    times = np.add.reduceat((grams[place] == np.repeat(least[first], size)).astype(np.int32), offset)
    return least[first].view(np.int64), span_hash(sums, first, last + match).view(np.int64), first, last, times > 1


def anchored_runs(documents: DataFrame, match: int = MATCH, gram: int = GRAM, words: bool = False) -> DataFrame:
    """The runs of every whole text's windows."""
    def find(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                data = items_of(text, words)
                for at in range(0, len(data) - match + 1, SLICE):
                    anchor, run, first, last, periodic = _runs(data[at:at + SLICE + match - 1], match, gram)
                    out.append((np.full(len(first), doc_id), anchor, run, first + at, last + at, periodic))
            if out:
                yield pd.DataFrame(dict(zip(RUN_COLUMNS, map(np.concatenate, zip(*out, strict=True)), strict=True)))

    return documents.where(F.octet_length("text") >= match).select("doc_id", "text").mapInPandas(find, RUN_SCHEMA)


RUN_COLUMNS = [c.split()[0] for c in RUN_SCHEMA.split(", ")]


class SuffixFamily:
    """Sorted suffix arrays of 1, 2, 4, ... batches under one folder, as tables of anchors and their number."""

    def __init__(self, folder: str) -> None:
        self.folder = folder
        self.levels: list[tuple[int, DataFrame]] = []

    def _write(self, array: DataFrame) -> DataFrame:
        path = f"{self.folder}/array-{uuid.uuid4().hex}"
        array.sortWithinPartitions("anchor").write.parquet(path)
        return array.sparkSession.read.parquet(path)

    def add(self, runs: DataFrame) -> list[DataFrame]:
        """Indexes a batch; returns the anchors that it repeats, in itself and from each level."""
        new = self._write(runs.groupBy("anchor").agg(F.count("*").alias("n")))
        found = [new.where("n > 1").select("anchor")]
        found += [new.select("anchor").join(level.select("anchor"), "anchor") for _, level in self.levels]
        size = 1
        while self.levels and self.levels[-1][0] == size:
            _, other = self.levels.pop()
            new, size = self._write(new.unionByName(other).groupBy("anchor").agg(F.sum("n").alias("n"))), 2 * size
        self.levels.append((size, new))
        return found


def _equal_windows(runs: pd.DataFrame, match: int, words: bool = False) -> pd.DataFrame:
    """Compares the windows of differing runs.

    Returns spans of repeated windows. Windows of ``spread`` runs that are new here may
    still occur in other tasks: each comes back once, with its hash.
    """
    data = np.frombuffer(b"".join(runs["data"]), np.uint64 if words else np.uint8)
    length = runs["data"].map(len).to_numpy() // data.itemsize
    n = length - match + 1
    owner = np.repeat(np.arange(len(runs)), n)
    at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    hashes = window_hashes(running_sums(data, seed=2), match)[at + (np.cumsum(length) - length)[owner]].view(np.int64)
    _, first, which, times = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    repeated = times[which] > 1
    start = runs["start"].to_numpy()[owner] + at
    doc_id = runs["doc_id"].to_numpy()[owner]
    hit = np.flatnonzero(repeated)
    edge = np.flatnonzero((np.diff(owner[hit], prepend=-1) != 0) | (np.diff(start[hit], prepend=-2) != 1))
    begin, end = hit[edge], hit[np.append(edge[1:], len(hit)) - 1] if len(hit) else hit
    spans = pd.DataFrame({"doc_id": doc_id[begin], "start": start[begin], "end": start[end] + match, "hash": 0, "n": 2})
    first = first[runs["spread"].to_numpy()[owner[first]]]
    single = pd.DataFrame({"doc_id": doc_id[first], "start": start[first], "end": start[first] + match,
                           "hash": hashes[first], "n": np.where(repeated[first] | (runs["copies"].to_numpy()[owner[first]] > 1), 2, 1)})
    return pd.concat([spans.assign(open=False), single.assign(open=True)], ignore_index=True)


def _whole_parts(batches: Iterable[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    """Sorted runs in groups of about ``size``, cut where the anchor or its part changes."""
    held = None
    for batch in batches:
        batch = batch if held is None else pd.concat([held, batch], ignore_index=True)
        anchor, part = batch["anchor"].to_numpy(), batch["part"].to_numpy()
        edges = np.concatenate(([0], np.flatnonzero((anchor[1:] != anchor[:-1]) | (part[1:] != part[:-1])) + 1))
        at = 0
        while at < edges[-1]:
            following = edges[edges > at]
            end = following[max(0, np.searchsorted(following, at + size, side="right") - 1)]
            yield batch.iloc[at:end].reset_index(drop=True)
            at = end
        held = batch.iloc[at:]  # may go on in the next batch
    if held is not None:
        yield held.reset_index(drop=True)


def repeated_spans(documents: DataFrame, match: int = MATCH, gram: int = GRAM, batches: int = BATCHES,
                   words: bool = False) -> DataFrame:
    """``doc_id`` and ``spans`` of all bytes covered by a string of ``match`` bytes that starts anywhere else too.

    The other start may lie in the same text, and the strings may overlap. Spans are
    byte ranges, may overlap and come in no order. Texts without any have no row. Null
    texts and those shorter than ``match`` hold no such string. ``doc_id`` is unique but
    for rows repeated as a whole. With ``words``, all lengths and positions count words.
    """
    spark = documents.sparkSession
    folder = f"{storage_dir(spark)}/suffixes-{uuid.uuid4().hex}"

    def keep(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    runs = keep(anchored_runs(documents, match, gram, words), "runs")
    family, shared = SuffixFamily(folder), []
    for batch in range(batches):
        shared += family.add(runs.where(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == batch))
    anchors = shared[0]
    for more in shared[1:]:
        anchors = anchors.unionByName(more)
    periodic = runs.where("periodic").select("anchor")
    anchors = keep(anchors.unionByName(periodic).distinct(), "anchors")
    matched = keep(runs.join(anchors, "anchor", "left_semi"), "matched")

    kinds = keep(matched.groupBy("anchor", "run").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "start", "last", "periodic")).alias("one")), "kinds")
    whole = (matched.join(kinds.where("copies > 1").select("anchor", "run"), ["anchor", "run"])
             .select("doc_id", "start", (F.col("last") + match).alias("end")))

    numbers = keep(kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.max("one.periodic").alias("periodic"))
                   .where("kinds > 1 or periodic"), "numbers")
    differing = (kinds.join(numbers.select("anchor", "kinds"), "anchor")
                 .select("anchor", "copies", "one.*", (F.col("kinds") > TOGETHER).alias("spread"),
                         F.pmod(F.col("run"), F.ceil(F.col("kinds") / TOGETHER)).alias("part")))
    wanted = differing.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "part", "copies", "start", "last", "spread")).alias("runs"))

    def cut(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, runs in zip(batch["doc_id"], batch["text"], batch["runs"], strict=True):
                data = items_of(text, words)
                for r in (x if isinstance(x, dict) else x.asDict() for x in runs):
                    rows.append({**r, "doc_id": doc_id, "data": data[r["start"]:r["last"] + match].tobytes()})
                    if len(rows) == AT_ONCE:
                        yield pd.DataFrame(rows)[CUT_COLUMNS]
                        rows = []
            if rows:
                yield pd.DataFrame(rows)[CUT_COLUMNS]

    def compare(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for runs in _whole_parts(batches, AT_ONCE):
            yield _equal_windows(runs, match, words)

    # Rows repeated as a whole would give their runs twice.
    pieces = documents.select("doc_id", "text").join(wanted.hint("shuffle_hash"), "doc_id").mapInPandas(cut, CUT_SCHEMA)
    compared = keep(pieces.repartition("anchor", "part").sortWithinPartitions("anchor", "part")
                    .mapInPandas(compare, "doc_id long, start long, end long, hash long, n int, open boolean"), "compared")
    across = (compared.where("open").withColumn("n", F.sum("n").over(Window.partitionBy("hash"))).where("n > 1"))
    spans = whole.unionByName(compared.where("not open").select("doc_id", "start", "end")).unionByName(across.select("doc_id", "start", "end"))
    return spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


CUT_SCHEMA = "anchor long, part long, copies long, start long, last long, spread boolean, doc_id long, data binary"
CUT_COLUMNS = [c.split()[0] for c in CUT_SCHEMA.split(", ")]


def _merged(spans: Iterable, size: int) -> list[tuple[int, int]]:
    """Sorted spans without overlaps or touching ends."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], min(s["end"], size)) for s in spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def without_spans(text: Column, spans: Column, whole_characters: bool = False, words: bool = False) -> Column:
    """A struct of ``kept`` (the bytes outside all spans) and ``n_spans`` (runs of bytes that were removed).

    With ``whole_characters``, a character that is only partly covered stays. With
    ``words``, spans count words; the space between two words of a span goes with them.
    """
    @F.pandas_udf("kept binary, n_spans long")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        kept, number = [], []
        for text, own in zip(texts, spans, strict=True):
            data = text.encode()
            merged = _merged(own, len(data)) if own is not None else []
            if words and merged:
                starts, ends = word_edges(np.frombuffer(data, np.uint8))
                merged = [(int(starts[s]), int(ends[e - 1])) for s, e in merged]
            if whole_characters:
                inside = lambda at: at < len(data) and data[at] & 0xC0 == 0x80
                merged = [(next(i for i in range(s, s + 4) if not inside(i)), next(i for i in range(e, e - 4, -1) if not inside(i))) for s, e in merged]
            edges = [0, *(x for span in merged for x in span), len(data)]
            kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            number.append(len(merged))
        return pd.DataFrame({"kept": kept, "n_spans": number})

    return cut(F.coalesce(text, F.lit("")), spans)


def remove_repeats(documents: DataFrame, whole_characters: bool = False, words: int | None = None) -> DataFrame:
    """Adds ``kept`` and ``n_spans`` (see :func:`without_spans`) for every document's whole text.

    A repeated string has ``MATCH`` bytes or more; with ``words``, it has at least so many
    words, whatever their length and the white space between them.
    """
    # A missing id would turn all ids of its batch into rounded numbers. Texts without one get ids of their own here.
    made = F.xxhash64("text").bitwiseAND(F.lit(2**62 - 1)).bitwiseOR(F.lit(2**62))
    documents = documents.withColumns({"__own_id": F.col("doc_id"), "doc_id": F.coalesce("doc_id", made)})
    found = repeated_spans(documents, words, max(1, words // 4), words=True) if words else repeated_spans(documents)
    spans = found.withColumnRenamed("spans", "__spans")
    return (documents.join(spans.hint("shuffle_hash"), "doc_id", "left")
            .withColumn("__cut", without_spans(F.col("text"), F.col("__spans"), whole_characters, bool(words)))
            .withColumns({"kept": F.col("__cut.kept"), "n_spans": F.col("__cut.n_spans")})
            .withColumn("doc_id", F.col("__own_id")).drop("__cut", "__spans", "__own_id"))

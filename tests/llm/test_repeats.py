"""Removal of repeated strings against a count of all windows."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from wattrail.llm import repeats


def covered(texts, match):
    """Positions of each text under a window that occurs twice or more."""
    data = {i: (t or "").encode() for i, t in texts}
    windows = Counter(d[i:i + match] for _, t in texts for d in [(t or "").encode()] for i in range(len(d) - match + 1))
    return {i: {p for s in range(len(d) - match + 1) if windows[d[s:s + match]] > 1 for p in range(s, s + match)} for i, d in data.items()}


def found(spans):
    return {r["doc_id"]: {p for s in r["spans"] for p in range(s["start"], s["end"])} for r in spans.collect()}


@pytest.mark.parametrize("together", [500, 3])
def test_any_overlap_of_texts(spark, monkeypatch, together):
    monkeypatch.setattr(repeats, "TOGETHER", together)
    monkeypatch.setattr(repeats, "SLICE", 256)
    rng = random.Random(together)
    word = lambda n: "".join(rng.choices("abcdé ", k=n))
    shared = [word(60) for _ in range(4)]
    texts = [(0, None), (1, ""), (2, "x" * 300), (3, "abcdefg" * 60), (4, "short"), (5, word(700)), (6, "é" * 20)]
    for i in range(7, 60):
        parts = [word(rng.randint(0, 50)), rng.choice(shared)[rng.randint(0, 25):], word(rng.randint(0, 9)), rng.choice(shared)]
        texts.append((i, "".join(parts)))
    texts += [(60, texts[20][1]), (61, texts[20][1]), (62, texts[3][1] + "tail")]
    df = spark.createDataFrame(texts, "doc_id long, text string")
    want = {i: p for i, p in covered(texts, 40).items() if p}
    assert found(repeats.repeated_spans(df, match=40, gram=10)) == want


def test_documents(spark):
    df = spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").select("doc_id", "text", F.lit(1).alias("kept"))
    texts = {r["doc_id"]: r["text"] for r in df.collect()}
    want = covered(list(texts.items()), repeats.MATCH)
    for r in repeats.remove_repeats(df).collect():
        data, gone = (texts[r["doc_id"]] or "").encode(), want[r["doc_id"]]
        assert bytes(r["kept"]) == bytes(b for i, b in enumerate(data) if i not in gone)
        assert r["n_spans"] == sum(i - 1 not in gone for i in gone)
    assert repeats.remove_repeats(df.limit(0)).count() == 0


def test_partly_covered_characters_stay_when_asked(spark):
    df = spark.createDataFrame([("aéb", [(2, 3)]), ("aéb", [(0, 2)]), ("aéb", [(1, 4)]), (None, None)],
                               "text string, spans array<struct<start:long,end:long>>")
    kept = df.select(repeats.without_spans(F.col("text"), F.col("spans"), True)["kept"].cast("string")).collect()
    assert [r[0] for r in kept] == ["aéb", "éb", "a", ""]


def test_words_against_a_count_of_all_windows(spark):
    rng = random.Random(7)
    word = lambda n: [rng.choice(["a", "bc", "dé", "fgh"]) for _ in range(n)]
    shared = [word(15) for _ in range(3)]
    texts = {i: word(rng.randrange(12)) + rng.choice(shared)[rng.randrange(8):] + word(5) + rng.choice(shared) for i in range(40)}
    texts |= {40: ["la"] * 30, 41: [], 42: ["one"]}
    windows = Counter(tuple(t[i:i + 10]) for t in texts.values() for i in range(len(t) - 9))
    want = {i: {p for s in range(len(t) - 9) if windows[tuple(t[s:s + 10])] > 1 for p in range(s, s + 10)} for i, t in texts.items()}
    df = spark.createDataFrame([(i, " \n"[i % 2].join(t)) for i, t in texts.items()], "doc_id long, text string")
    assert found(repeats.repeated_spans(df, match=10, gram=3, words=True)) == {i: p for i, p in want.items() if p}


def test_documents_without_an_id(spark):
    text = "".join(chr(97 + (i * i * 7 + i // 3) % 26) for i in range(700))
    rows = [(None, text), (2**60 + 1, text), (None, None), (3, "short"), (None, "short")]
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    key = lambda r: (r[0] or 0, r[1])
    assert sorted(((r["doc_id"], len(r["kept"])) for r in found), key=key) == [(None, 0), (None, 0), (None, 5), (3, 5), (2**60 + 1, 0)]

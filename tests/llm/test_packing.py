"""Packing keeps every token once, leaves no gap and holds the mixture."""

import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tests.conftest import data_dir
from wattrail.llm import packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, source string, ids int"


def check(packed, texts, length):
    """Reassembles documents and sequences from the pieces."""
    own = Tokenizer.from_file(PATH)
    own.encode_special_tokens = True
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in packed.collect():
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"] > 0
        documents[r["doc_id"]].append((r["start"], ids))
        sequences[r["sequence_id"]].append((r["offset"], r["length"], r["source"]))
    for doc_id, text in texts.items():
        want = own.encode(text or "", add_special_tokens=False).ids + [1]
        assert sum((i for _, i in sorted(documents.pop(doc_id))), []) == want
    assert not documents and sorted(sequences) == list(range(len(sequences)))
    for number, parts in sequences.items():
        at = 0
        for offset, n, _ in sorted(parts):
            assert offset == at
            at += n
        assert at == length or number == len(sequences) - 1 and at < length
    return sequences


def test_real_documents(spark):
    df = spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").repartition(5)
    texts = {r["doc_id"]: r["text"] for r in df.collect()}
    sequences = check(packing.pack(df, PATH), texts, packing.LENGTH)
    share = defaultdict(int)
    for parts in sequences.values():
        for _, n, source in parts:
            share[source] += n
    total = sum(share.values())
    for source, n in share.items():
        served = 0
        for number in range(len(sequences) - 1):
            served += sum(k for _, k, s in sequences[number] if s == source)
            # Deficits are carried: at any time a source is within two quanta of its share, besides the tail.
            assert abs(served - n / total * (number + 1) * packing.LENGTH) <= 2 * packing.QUANTUM + len(share) * packing.QUANTUM * n / total


def test_odd_documents(spark):
    rows = [(1, None, "a", 0), (2, "", None, 0), (3, "x y\tz\u00a0w\x1cq É 's <|endoftext|> " * 300, "b", 0), (4, "same", "a", 0), (5, "same", "a", 0),
            (2**60 + 1, "one " * 40, "", 0), (None, "No id: Éa·b ʼn ½ ǅ ſ İ", "b", 0)]
    df = spark.createDataFrame(rows, SCHEMA)
    check(packing.pack(df, PATH, length=64, quantum=16), {r[0]: r[1] for r in rows}, 64)
    assert packing.pack(df.limit(0), PATH).count() == 0


def test_places_are_a_permutation():
    quanta = np.array([7, 1, 0, 20, 7])
    queue = np.repeat(np.arange(5), quanta)
    number = np.concatenate([np.arange(n) for n in quanta])
    assert sorted(packing.quantum_places(queue, number, quanta)) == list(range(35))
    large = np.array([2**40, 3 * 2**40])
    assert packing.quantum_places(np.array([0, 1]), np.array([2**39, 0]), large).tolist() == [2**39 + 3 * 2**39 + 1, 0]


def test_each_word_and_piece_is_encoded_once_when_first_asked_for():
    encoder = packing.WordEncoder(PATH)
    asked, make = [], encoder.words.make
    encoder.words.make = lambda word: asked.append(word) or make(word)
    texts = ["one two-one two\none", "two 中文 one", ""]
    expected = [np.array(encoder.tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert encoder.encode(texts) == expected and encoder.encode(texts) == expected
    assert sorted(asked) == sorted({"one", "two-one", "two", "中文", ""})

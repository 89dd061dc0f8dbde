"""Byte-level BPE against the tokenizer library of the same ranks, and its prefix table against plain encoding."""

import base64
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from tests.conftest import data_dir
from wattrail.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
ODD = ["", " ", "\n", "a", "  a", "a  b", "a \n b", "\n\na\n", "x\ty", "it's 'tis I'll", "\0a \0b", "a\0", "a\u00a0b \u00a0 c", "\x1c a\x1cb",
       "日本語 テキスト", "🙂🙂 é\u0301", "a" * 3000, " " * 300, "ab\r\ncd", "1234567 89", "<|endoftext|> #*$", "\u2028x \u3000y", "\x85 z\x85"]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.read(PATH)


@pytest.fixture(scope="module")
def library():
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(PATH, "rb"))}
    return tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_texts_encode_as_the_library_does(spark, vocabulary, library):
    texts = ODD + [r[0] or "" for r in spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").select("text").collect()]
    rng = random.Random(3)
    texts += ["".join(rng.choices(["a", "the", "é", " ", " ", "\n", ".", "'s", "7", "\t", "ß", "語"], k=30)) for _ in range(2000)]
    for text in texts:
        assert np.frombuffer(bpe.encode(text, vocabulary), "<u4").tolist() == library.encode_ordinary(text), repr(text[:80])


def test_appends_and_edits_keep_the_table_exact(vocabulary):
    rng = random.Random(5)
    word = lambda n: bytes(rng.choices(b"abcdethns ", k=n))
    for _ in range(100):
        table = bpe.PrefixTable(vocabulary, word(rng.randint(0, 300)))
        table.append(word(20))
        start = rng.randint(0, len(table.data))
        table.edit(start, min(len(table.data), start + rng.randint(0, 9)), word(rng.randint(0, 9)))
        fresh = bpe.PrefixTable(vocabulary, table.data)
        assert (table.last, table.ids()) == (fresh.last, fresh.ids())
    long = bpe.PrefixTable(vocabulary, word(5000))
    assert long.edit(100, 103, b"xy") < 500


def test_documents_round_trip(spark):
    rows = [(i, t, 7) for i, t in enumerate([*ODD, None])]
    df = bpe.encode_documents(spark.createDataFrame(rows, "doc_id long, text string, ids int"), PATH)
    found = df.withColumn("back", bpe.decoded(F.col("ids"), os.path.basename(PATH))).collect()
    assert [bytes(r["back"]).decode() for r in found] == [t or "" for _, t, _ in rows]
    assert all(r["n_tokens"] == len(r["ids"]) // 4 for r in found)

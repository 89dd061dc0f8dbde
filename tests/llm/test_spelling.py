"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter

import pytest

from wattrail.llm import spelling


def near(a: str, b: str) -> bool:
    """Whether one edit of one character makes ``b`` of ``a``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def by_pairs(counts: dict[str, int]) -> dict:
    out = {}
    for word, n in counts.items():
        others = [w for w in counts if near(word, w)]
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        out[word] = n, len(others), best if best and counts[best] >= 2 * n else None
    return out


@pytest.mark.parametrize("alphabet", ["ab", "abcé", "aà\U0001d4d0"])
def test_equals_the_comparison_of_all_pairs(spark, alphabet):
    rng = random.Random(len(alphabet))
    counts = Counter("".join(rng.choices(alphabet, k=rng.randint(3, 7))) for _ in range(1500))
    counts += Counter({"a" * 7: 5, "a" * 6: 300, "a" * 5: 900})  # a chain of forms
    words = spark.createDataFrame([(w, 1) for w, n in counts.items() for _ in range(n)], "word string, n int")
    found = {r["word"]: r for r in spelling.spelling_variants(words, min_length=4, min_count=3).collect()}
    want = by_pairs({w: n for w, n in counts.items() if len(w) >= 4 and n >= 3})
    assert {w: (r["n"], r["n_near"], r["form"]) for w, r in found.items()} == want
    for word, row in found.items():
        root = word
        while want[root][2]:
            root = want[root][2]
        assert row["root"] == root and row["form_n"] == (want[row["form"]][0] if row["form"] else None)
    assert found["a" * 7]["root"] == "a" * 5


def test_words_of_odd_texts(spark):
    rows = [(1, None), (2, ""), (3, "Straße ÀB naïve_x 12a"), (None, "Long-" * 50000), (3, "ÉTÉ×été")]
    words = spelling.text_words(spark.createDataFrame(rows, "doc_id long, text string"))
    counts = Counter((r["doc_id"], r["word"]) for r in words.collect())
    assert counts == {(3, "straße"): 1, (3, "Àb"): 1, (3, "naïve"): 1, (3, "x"): 1, (3, "a"): 1, (None, "long"): 50000, (3, "ÉtÉ×été"): 1}


def test_no_words(spark):
    df = spark.createDataFrame([(None,), ("",), ("rare",)], "word string")
    assert spelling.spelling_variants(df, min_length=0, min_count=2).count() == 0
    assert [tuple(r) for r in spelling.spelling_variants(df, min_length=0, min_count=1).collect()] == [("rare", 1, 0, None, None, "rare")]

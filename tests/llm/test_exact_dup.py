"""Exact duplicates against grouping whole texts in Python."""

import random
import re
from collections import defaultdict

from wattrail.llm import exact_dup

SCHEMA = "doc_id long, text string, kept string, lang string"


def test_equals_grouping_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(exact_dup, "LARGE_GROUPS", 2)
    monkeypatch.setattr(exact_dup, "BUCKETS", 64)
    rng = random.Random(4)
    start = "x" * exact_dup.PREFIX
    texts = ["", None, " ", "a b", "a\tb", "a \n\v b", "a b", start + "a", start + "b", start + "b", start + " b", "y" * 300000]
    texts += ["same text"] * 200 + ["".join(rng.choices("ab ", k=rng.randint(1, 6))) for _ in range(300)]
    order = rng.sample(range(2**60, 2**60 + len(texts)), len(texts))
    rows = list(zip(order, texts, ["old"] * len(texts), ["en"] * len(texts), strict=True))
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    want = {i: (min(ids), len(ids), i == min(ids), "en") for ids in groups.values() for i in ids}
    found = exact_dup.exact_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"], r["lang"]) for r in found.collect()} == want


def test_missing_and_repeated_ids(spark):
    rows = [(None, "a", "", ""), (2, "a", "", ""), (None, "b", "", ""), (3, "c", "", ""), (3, "c", "", ""), (3, "d", "", "")]
    found = exact_dup.exact_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r["doc_id"] or 0, r["keep_id"] or 0, r["group_size"], r["kept"]) for r in found) == [
        (0, 0, 1, True), (0, 2, 2, False), (2, 2, 2, True), (3, 3, 1, True), (3, 3, 2, True), (3, 3, 2, True)]
    assert exact_dup.exact_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0

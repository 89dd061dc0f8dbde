"""Top-k search against all inner products."""

import numpy as np

from tests.conftest import data_dir
from wattrail.llm import topk


def brute(rows, k):
    out = {}
    for q, v in rows.items():
        if q % 20 == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in rows.items() if i != q)
            out[q] = [(i, -s) for s, i in scores[:k]]
    return out


def found(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(out[r["query_id"]])
    return out


def test_equals_all_products(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK_ROWS", 16)
    monkeypatch.setattr(topk, "TASK_ROWS", 100)
    monkeypatch.setattr(topk, "TASK_QUERIES", 20)
    vectors = topk.quantise(spark.read.parquet(data_dir("sf0.001") + "/embeddings.parquet"))
    rows = {r["vec_id"]: r["v"] for r in vectors.collect()}
    assert found(topk.top_k(vectors.where("vec_id % 20 = 0"), vectors, 20)) == brute(rows, 20)


def test_ties_nulls_lengths_and_few_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, -0.01]), (20, [0.5, 0.5]), (3, [0.5, 0.5]), (2, [0.5, 0.5]), (4, None), (5, [nan, 1.0]), (6, [inf, 1.0]),
            (7, [None, 1.0]), (8, []), (9, [2.0]), (None, [1.0, 1.0]), (2, [0.5, 0.5]), (40, [3e5, -3e5])]
    vectors = topk.quantise(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    plain = {r["vec_id"]: list(r["v"]) for r in vectors.collect()}
    assert plain[0] == [64, -1] and sorted(plain) == [0, 2, 3, 9, 20, 40]
    padded = {i: v + [0] * (2 - len(v)) for i, v in plain.items()}
    assert found(topk.top_k(vectors.where("vec_id % 20 = 0"), vectors, 3)) == brute(padded, 3)
    assert topk.top_k(vectors.limit(0), vectors.limit(0)).count() == 0


def test_blocks_below_the_bound_are_not_scored(monkeypatch):
    rng = np.random.default_rng(1)
    near, far = rng.integers(50, 60, (40, 8)), rng.integers(-60, -50, (40, 8))
    scored = []
    monkeypatch.setattr(topk, "_product", lambda a, b, f=topk._product: (scored.append(len(b)), f(a, b))[1])
    topk.search_blocks(np.array([-1]), near[:1], [np.arange(40), np.arange(40, 80)], [near, far], 5)
    assert scored.count(40) == 1


def test_many_copies_of_one_vector_keep_the_smallest_ids(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK_ROWS", 8)
    rows = {i: [3, 3] if i % 3 else [i % 5, -1] for i in range(200)}
    vectors = spark.createDataFrame(list(rows.items()), "vec_id long, v array<long>")
    assert found(topk.top_k(vectors.where("vec_id % 20 = 0"), vectors, 7)) == brute(rows, 7)

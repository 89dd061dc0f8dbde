"""Exact top-k search by inner product with block-at-a-time pruning.

Vectors are quantised to integers and packed into blocks: ranges of an order that puts
similar vectors together. Each block keeps its forward index (the packed vectors) and,
for every dimension, its largest and smallest value. The sum over dimensions of the
query's value times the fitting extreme bounds every score in a block. Each query
scores its most promising blocks first; the k-th best score then rules out all blocks
whose bound lies below it, and only the others are scored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattrail.session import materialize

SCALE = 64
BLOCK_ROWS = 512
#: Vectors and queries that one task holds at a time, about.
TASK_ROWS = 8192
TASK_QUERIES = 2048
NOTHING = np.iinfo(np.int64).min

BLOCK_SCHEMA = "ids binary, vectors binary, kind string"


def quantise(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``v``: floor(scale * x) of every component, computed in double precision.

    Vectors that are null, empty or hold a null or non-finite component are left out. Of
    several vectors with one id, the smallest stays.
    """
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return (embeddings.where((F.size("embedding") > 0) & finite & F.col("vec_id").isNotNull())
            .select("vec_id", F.transform(x, lambda c: F.floor(c * F.lit(float(scale)))).alias("v"))
            .groupBy("vec_id").agg(F.min("v").alias("v")))


def _pack(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


def pack_blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Packs the vectors into blocks of at most ``rows``, neighbours in sign pattern together.

    The signs of the first 16 components order the vectors, so a block's extremes stay
    close. Sorted ranges are cut into blocks inside tasks; no task holds a range.
    """
    sign = F.aggregate(F.slice("v", 1, 16), F.lit(0), lambda a, c: a * 2 + F.when(c >= 0, 1).otherwise(0))

    def pack(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), rows):
                part = batch.iloc[at:at + rows]
                v = _pack(part["v"], max(map(len, part["v"])))
                kind = np.result_type(np.min_scalar_type(v.min()), np.min_scalar_type(v.max()), np.int8)
                yield pd.DataFrame({"ids": [part["vec_id"].to_numpy(np.int64).tobytes()],
                                    "vectors": [v.astype(kind).tobytes()], "kind": [kind.str]})

    return (vectors.withColumn("sign", sign).repartitionByRange("sign", "vec_id")
            .sortWithinPartitions("sign", "vec_id").select("vec_id", "v").mapInPandas(pack, BLOCK_SCHEMA))


def _unpack(blocks: pd.DataFrame) -> tuple[list[np.ndarray], list[np.ndarray]]:
    ids = [np.frombuffer(b, np.int64) for b in blocks["ids"]]
    vectors = [np.frombuffer(v, np.dtype(k)).reshape(len(i), -1).astype(np.int64)
               for v, k, i in zip(blocks["vectors"], blocks["kind"], ids, strict=True)]
    return ids, vectors


def _widen(m: np.ndarray, width: int) -> np.ndarray:
    """Missing dimensions count as 0."""
    return m if m.shape[1] == width else np.pad(m, ((0, 0), (0, width - m.shape[1])))


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """a @ b.T in integers; through doubles where those are exact, which is faster."""
    if float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1] < 2**53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


def search_blocks(query_ids: np.ndarray, queries: np.ndarray, ids: list[np.ndarray], blocks: list[np.ndarray],
                  k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of each query's k best vectors in these blocks; ``NOTHING`` fills missing places.

    Each query visits the blocks by falling bound and stops at the first whose bound is
    below its k-th best score. A block with an equal bound is scored only if it has a
    smaller id than the k-th best, so many copies of one vector cost little.
    """
    first_id = np.array([i.min() for i in ids])
    high, low = (np.stack([f(b, axis=0) for b in blocks]) for f in (np.max, np.min))
    bound = _product(np.maximum(queries, 0), high) + _product(np.minimum(queries, 0), low)
    order = np.argsort(-bound, axis=1, kind="stable")
    best = np.full((len(queries), k), NOTHING)
    best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    for place in range(len(blocks)):
        block = order[:, place]
        limit = bound[np.arange(len(queries)), block]
        if (limit < best[:, -1]).all():
            break
        open_ = np.flatnonzero((limit > best[:, -1]) | (limit == best[:, -1]) & (first_id[block] < best_ids[:, -1]))
        for b in np.unique(block[open_]):
            rows = open_[block[open_] == b]
            scores = _product(queries[rows], blocks[b])
            scores[query_ids[rows][:, None] == ids[b]] = NOTHING
            better = (scores >= best[rows, -1:]).any(axis=1)
            rows, scores = rows[better], scores[better]
            scores = np.concatenate((best[rows], scores), axis=1)
            whose = np.concatenate((best_ids[rows], np.broadcast_to(ids[b], (len(rows), len(ids[b])))), axis=1)
            top = np.lexsort((whose, ~scores))[:, :k]
            best[rows], best_ids[rows] = np.take_along_axis(scores, top, 1), np.take_along_axis(whose, top, 1)
    return best_ids, best


def _grouped(blocks: DataFrame, group: str, rows: int) -> tuple[DataFrame, int]:
    """The blocks, written once and dealt into groups of about ``rows`` vectors, and the number of groups."""
    blocks = materialize(blocks.withColumn("number", F.monotonically_increasing_id()))
    n_bytes = blocks.agg(F.sum(F.octet_length("ids"))).first()[0] or 0
    groups = -(-n_bytes // (8 * rows)) or 1
    return blocks.withColumn(group, F.pmod(F.xxhash64("number"), F.lit(groups)).cast("int")), groups


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 20) -> DataFrame:
    """Each query's ``k`` highest inner products with all vectors but those of its own id.

    Both inputs have ``vec_id`` and the integer vector ``v`` (see :func:`quantise`).
    Returns ``query_id, rank, vec_id, score``, ties to the smaller id; fewer than k rows
    where there are fewer vectors. Scores are exact while they fit into 64 bits, and
    shorter vectors count as padded with 0.

    Blocks of vectors and of queries are dealt into groups of about ``TASK_ROWS`` and
    ``TASK_QUERIES`` rows. A task holds one group of each, and sends on k rows for each
    query; a window then merges those.
    """
    asked, asked_groups = _grouped(pack_blocks(queries, BLOCK_ROWS), "asked", TASK_QUERIES)
    packed, parts = _grouped(pack_blocks(vectors, BLOCK_ROWS), "part", TASK_ROWS)
    # Every group of queries meets every group of vectors, so both sides are copied to the pairs' keys.
    left = asked.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    right = packed.withColumn("asked", F.explode(F.sequence(F.lit(0), F.lit(asked_groups - 1))))

    def search(q: pd.DataFrame, d: pd.DataFrame) -> pd.DataFrame:
        if q.empty or d.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        (query_ids, own), (ids, blocks) = _unpack(q), _unpack(d)
        width = max(m.shape[1] for m in (*own, *blocks))
        query_ids = np.concatenate(query_ids)
        found, scores = search_blocks(query_ids, np.concatenate([_widen(m, width) for m in own]), ids,
                                      [_widen(b, width) for b in blocks], k)
        there = scores != NOTHING
        return pd.DataFrame({"query_id": np.repeat(query_ids, there.sum(axis=1)), "vec_id": found[there], "score": scores[there]})

    found = (left.groupBy("asked", "part").cogroup(right.groupBy("asked", "part"))
             .applyInPandas(search, "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

"""Groups near-duplicate texts by weighted MinHash over TF-IDF shingles.

A text's five-word shingles are weighted by how often it has them and by their inverse
document frequency. Improved consistent weighted sampling draws, for each of a number of
hash functions, one shingle and a quantised weight; two texts draw the same with a
probability equal to their weighted Jaccard similarity. Rows of draws form bands, and
texts that agree on a band are compared in full.

Document frequencies are counted for hashed shingles, so their table has a fixed size.
What is no more frequent than a usual shingle weighs 1, and each doubling beyond that
takes an equal part of the weight, down to almost nothing for what all texts share.
Near copies of a text count as about one text. Otherwise an edit, which no other text
has, would weigh far more than the rest of a text with many copies, and pull them apart.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattrail.llm.rolling import mix, running_sums, span_hash
from wattrail.operators.spatial import connected_components
from wattrail.session import storage_dir

WORDS = 5
SIMILARITY = 0.8
#: 12 bands of 3 draws: two texts of similarity 0.8 agree on one with probability 0.9998.
BANDS, ROWS = 12, 3
#: Further texts without any of the shingles, so that few texts don't make a shingle common.
PRIOR = 1000
TOGETHER = 64
TURNS = 2
#: A set's parities count shingles apart that weigh at least so much, each in so many words of 64 bits.
PARITY_WEIGHTS, PARITY_WORDS = (1, 0.8, 0.6), 16
#: Counts of hashed shingles travel in blocks.
BUCKETS, BLOCK = 1 << 20, 1 << 10
#: One text in the counts, which hold whole numbers.
ONE = 1 << 16
#: Shingles that are drawn from at a time.
CHUNK = 4096

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_FACTORS = np.array([pow(0xBF58476D1CE4E5B9, i, 2**64) for i in range(1, WORDS + 1)], np.uint64)


def shingles(text: str) -> np.ndarray:
    """Hashes of all runs of five words, A-Z in lower case, in order; a shorter text is one shingle, an empty one none."""
    data = np.frombuffer(text.encode().lower(), np.uint8)
    space = np.concatenate(([True], _SPACE[data], [True]))
    edges = np.flatnonzero(space[1:] != space[:-1])
    if not len(edges):
        return np.empty(0, np.uint64)
    words = span_hash(running_sums(data), edges[::2], edges[1::2])
    n = max(1, len(words) - WORDS + 1)
    out = np.zeros(n, np.uint64)
    for i, factor in enumerate(_FACTORS[:len(words)]):
        out += words[i:i + n] * factor
    return mix(out)


def _buckets(found: np.ndarray) -> np.ndarray:
    """The places of hashes in a table of counts; the first place is left free."""
    return (found % np.uint64(BUCKETS - 1)).astype(np.int64) + 1


def _idf(found: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return idf[_buckets(found)] if len(idf) else np.ones(len(found), np.float32)


def _weights(found: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles and their TF-IDF weights."""
    kinds, times = np.unique(found, return_counts=True)
    return kinds, times.astype(np.float32) * _idf(kinds, idf)


_SEEDS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))[:, None]


def draws(kinds: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """One draw for each hash function by improved consistent weighted sampling, as hashes of shingle and step."""
    best, out = np.full(len(_SEEDS), np.inf, np.float32), np.zeros(len(_SEEDS), np.uint64)
    for at in range(0, len(kinds), CHUNK):
        shingle, log_weight = kinds[at:at + CHUNK], np.log(weights[at:at + CHUNK])
        one = mix(shingle ^ _SEEDS)
        two = mix(one + _SEEDS)
        # Five uniform numbers in (0, 1): two for each gamma variable and one offset.
        part = lambda bits, shift: ((bits >> np.uint64(shift)) & np.uint64(0xFFFFF)).astype(np.float32) * np.float32(2**-20) + np.float32(2**-21)
        r = -np.log(part(one, 44) * part(one, 24))
        log_c = np.log(-np.log(part(two, 44) * part(two, 24)))
        beta = part(one, 4)
        step = np.floor(log_weight / r + beta)
        log_a = log_c - r * (step - beta + 1)
        pick = np.argmin(log_a, axis=1)
        rows = np.arange(len(pick))
        least = log_a[rows, pick]
        better = least < best
        best[better] = least[better]
        out[better] = mix(shingle[pick] + step[rows, pick].astype(np.int64).view(np.uint64) * np.uint64(0x94D049BB133111EB))[better]
    return out


def _totals(texts: DataFrame, places: Callable[[np.ndarray], tuple[np.ndarray, int]]) -> np.ndarray:
    """A table of counts, to which each text with a word adds an amount at the places that its shingles give."""
    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for found in map(shingles, batch["text"]):
                if len(found):
                    at, amount = places(found)
                    totals[np.unique(at)] += amount
        blocks = totals.reshape(-1, BLOCK)
        used = np.flatnonzero(blocks.any(axis=1))
        yield pd.DataFrame({"block": used, "totals": [blocks[i].tobytes() for i in used]})

    def add(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {}
        for batch in batches:
            for block, totals in zip(batch["block"], batch["totals"], strict=True):
                sums[block] = sums.get(block, 0) + np.frombuffer(totals, np.int64)
        yield pd.DataFrame({"block": list(sums), "totals": [x.tobytes() for x in sums.values()]})

    schema, out = "block long, totals binary", np.zeros((BUCKETS // BLOCK, BLOCK), np.int64)
    for block, totals in texts.mapInPandas(count, schema).repartition("block").mapInPandas(add, schema).collect():
        out[block] = np.frombuffer(totals, np.int64)
    return out.ravel()


def inverse_frequencies(documents: DataFrame) -> np.ndarray:
    """The inverse document frequency of every hashed shingle, 1 at most; empty if no text has a word.

    Texts that have the same smallest shingle, by either of two orders, share one count.
    Near copies nearly always do, while texts with a passage in common often don't.
    """
    texts = documents.select("text")
    least = lambda found: _buckets(mix(found ^ _SEEDS[:2]).min(axis=1))
    crowds = _totals(texts, lambda found: (least(found), 1))
    if not crowds.any():
        return np.empty(0, np.float32)
    # The first place counts all texts.
    counts = _totals(texts, lambda found: (np.append(_buckets(found), 0), max(1, ONE // int(crowds[least(found)].max()))))
    n, usual = counts[0] + PRIOR * ONE, max(ONE, np.median(counts[1:][counts[1:] > 0]))
    doublings = np.floor(np.log2(np.maximum(counts / usual, 1)))
    return np.maximum(0.05, 1 - doublings / np.log2(n / usual)).astype(np.float32)


def sketch(documents: DataFrame, idf: np.ndarray) -> DataFrame:
    """``doc_id``, ``text_hash``, ``weight`` and ``bands`` of every text with a word. Equal word sequences have equal hashes."""
    def draw(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights = (np.uint64(0xD1342543DE82EF95) ** np.arange(1, ROWS + 1, dtype=np.uint64))
        for batch in batches:
            ids, hashes, totals, bands = [], [], [], []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                found = shingles(text)
                if len(found):
                    order = np.arange(1, len(found) + 1, dtype=np.uint64)
                    ids.append(doc_id)
                    hashes.append([int(x) for x in (mix(found * (2 * order + np.uint64(1))).sum().view(np.int64), mix(found + order).sum().view(np.int64))])
                    kinds, own = _weights(found, idf)
                    totals.append(float(own.sum(dtype=np.float64)))
                    bands.append(mix((draws(kinds, own).reshape(BANDS, ROWS) * weights).sum(axis=1)).view(np.int64))
            yield pd.DataFrame({"doc_id": ids, "text_hash": hashes, "weight": totals, "bands": bands})

    return documents.mapInPandas(draw, "doc_id long, text_hash array<long>, weight double, bands array<long>")


def weighted_sets(documents: DataFrame, idf: np.ndarray) -> DataFrame:
    """``doc_id`` and its shingles as sorted 32-bit numbers, one for each time; ``weights`` only where one isn't 1.

    ``parity`` has a bit for each remainder of these numbers: whether an odd number of
    shingles has it. Two sets differ by at least as many shingles as bits. Each of
    ``PARITY_WEIGHTS`` has bits of its own, so these also give a least weight of the difference.
    """
    bits, least = 64 * PARITY_WORDS, -np.array(PARITY_WEIGHTS)

    def gather(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            items, weights, parity = [], [], []
            for text in batch["text"]:
                found = np.sort(shingles(text))
                first = np.flatnonzero(np.concatenate(([True], found[1:] != found[:-1])))
                time = np.arange(len(found)) - np.repeat(first, np.diff(np.append(first, len(found))))
                item = (mix(found + time.astype(np.uint64)) >> np.uint64(32)).astype(np.uint32)
                order = np.argsort(item)
                items.append(item[order].tobytes())
                own = _idf(found, idf)
                weights.append(own[order].tobytes() if (own < 1).any() else None)
                place = np.searchsorted(least, -own) * bits + item % bits
                odd = np.bincount(place, minlength=len(least) * bits)[:len(least) * bits] % 2 == 1
                parity.append(np.packbits(odd).view(np.int64))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "items": items, "weights": weights, "parity": parity})

    return documents.mapInPandas(gather, "doc_id long, items binary, weights binary, parity array<long>")


def weighted_jaccard(a: bytes, a_weights: bytes | None, b: bytes, b_weights: bytes | None) -> float:
    """Shared weight over joint weight of two of these sets."""
    x, y = np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)
    at = np.minimum(np.searchsorted(x, y), len(x) - 1)
    same = x[at] == y
    if a_weights is None and b_weights is None:
        shared = int(same.sum())
        return shared / (len(x) + len(y) - shared)
    v = np.frombuffer(a_weights, np.float32) if a_weights else np.ones(len(x))
    w = np.frombuffer(b_weights, np.float32) if b_weights else np.ones(len(y))
    shared = float(w[same].sum())
    return shared / (float(v.sum()) + float(w.sum()) - shared)


def parity_words(parity: Column) -> list[Column]:
    """All words of a set's parities, never null."""
    return [F.coalesce(F.get(parity, F.lit(i)), F.lit(0)) for i in range(len(PARITY_WEIGHTS) * PARITY_WORDS)]


def least_difference(a: list[Column], b: list[Column]) -> Column:
    """What two sets with these words of parities differ by in weight, at least."""
    bits = [F.bit_count(x.bitwiseXOR(y)) for x, y in zip(a, b, strict=True)]
    return sum(sum(bits[i * PARITY_WORDS:(i + 1) * PARITY_WORDS]) * F.lit(float(weight)) for i, weight in enumerate(PARITY_WEIGHTS))


def near_duplicates(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id`` and ``class_id`` of every document: the smallest id of those it is linked to, directly or not.

    Two texts are linked if their similarity is at least ``similarity``. Texts with equal
    words are linked always. A null text, or one without words, is alone in its class.
    ``doc_id`` is unique but for repeated rows, which come back once.

    Texts that agree on a band share a bucket. Its members are compared with the lightest
    one, which settles most: where texts share a template, the one that adds least to it
    is closest to all others. Then members of different classes are compared, all of them
    in buckets of up to ``TOGETHER`` texts. Larger ones are first divided by a second band,
    another one in each of ``TURNS`` turns, to join their classes with few comparisons.
    What is left apart in them is compared too. No pair is formed of members whose parities
    prove that they differ too much. So no link within a bucket is lost, and few pairs are formed.
    """
    spark = documents.sparkSession
    folder = f"{storage_dir(spark)}/near-{uuid.uuid4().hex}"

    def keep(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    idf = inverse_frequencies(texts)
    sketches = keep(sketch(texts, idf), "sketches")
    # Of equal texts one goes on.
    firsts = keep(sketches.groupBy("text_hash").agg(F.min("doc_id").alias("first"), F.min("weight").alias("weight"), F.min("bands").alias("bands")), "firsts")
    places = firsts.select(F.col("first").alias("doc_id"), "weight", F.posexplode("bands").alias("band", "key"))
    crowds = keep(places.groupBy("band", "key").agg(F.min(F.struct("weight", "doc_id")).alias("leader"), F.count("*").alias("n")).where("n > 1"), "crowds")
    members = keep(places.join(crowds, ["band", "key"])
                   .join(firsts.select(F.col("first").alias("doc_id"), "bands"), "doc_id"), "members")
    sets = keep(weighted_sets(texts.join(members.select("doc_id").distinct().hint("shuffle_hash"), "doc_id", "left_semi"), idf), "sets")

    @F.pandas_udf("double")
    def jaccard(a: pd.Series, a_weights: pd.Series, b: pd.Series, b_weights: pd.Series) -> pd.Series:
        return pd.Series([weighted_jaccard(*x) for x in zip(a, a_weights, b, b_weights, strict=True)], dtype="float64")

    def links(pairs: DataFrame, name: str) -> DataFrame:
        """The pairs that are similar enough."""
        a, b = (sets.select(*(F.col(c).alias(f"{side}_{c}") for c in ("doc_id", "items", "weights"))) for side in "ab")
        both = pairs.join(a, F.col("a") == F.col("a_doc_id")).join(b, F.col("b") == F.col("b_doc_id"))
        close = jaccard("a_items", "a_weights", "b_items", "b_weights") >= similarity
        return keep(both.where(close).select("a", "b"), name)

    # Neither weight can exceed the joint weight, nor the shared weight either of them.
    alike = lambda x, y: F.least(x, y) >= F.greatest(x, y) * (similarity - 1e-6)
    # Texts of this similarity differ by no more than this part of their weights.
    near = lambda x, y, x_words, y_words: alike(x, y) & (least_difference(x_words, y_words) <= (x + y) * ((1 - similarity) / (1 + similarity) + 1e-6))
    pair = lambda x, y: (F.least(x, y).alias("a"), F.greatest(x, y).alias("b"))
    tried = keep(members.where((F.col("doc_id") != F.col("leader.doc_id")) & alike(F.col("weight"), F.col("leader.weight")))
                 .select(*pair("leader.doc_id", "doc_id")).distinct(), "pairs-0")
    first_links = links(tried, "links-0")

    def classes(edges: DataFrame) -> DataFrame:
        nodes = edges.select(F.col("a").alias("pid")).unionByName(edges.select(F.col("b").alias("pid"))).distinct()
        return connected_components(nodes, edges).withColumnRenamed("node", "doc_id")

    def joined(labels: DataFrame, more: DataFrame, name: str) -> DataFrame:
        """The labels after further links; only the classes that these join are labelled anew."""
        new = (more.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
               .join(labels, "doc_id", "left_anti").withColumn("label", F.col("doc_id")))
        own = keep(labels.unionByName(new), f"nodes-{name}")
        a, b = (own.select(F.col("doc_id").alias(side), F.col("label").alias(f"{side}_label")) for side in "ab")
        between = keep(more.join(a, "a").join(b, "b").select(F.col("a_label").alias("a"), F.col("b_label").alias("b")).distinct(), f"between-{name}")
        roots = classes(between).select(F.col("doc_id").alias("label"), F.col("label").alias("root"))
        return keep(own.join(roots, "label", "left").select("doc_id", F.coalesce("root", "label").alias("label")), f"labels-{name}")

    def labelled(labels: DataFrame) -> DataFrame:
        return members.join(labels, "doc_id", "left").withColumn("label", F.coalesce("label", "doc_id"))

    labels, parities = classes(first_links), sets.select("doc_id", "parity")
    for turn in range(1, TURNS + 1):
        # Members of a large bucket that agree on a second band, another one in every turn, form a group.
        draw = F.xxhash64("doc_id", F.lit(turn))
        second = F.when(F.col("n") > TOGETHER, F.get("bands", (F.col("band") + turn) % BANDS))
        one, group = F.struct("doc_id", "label", "weight", "parity"), ["band", "key", "second"]
        placed = labelled(labels).join(parities, "doc_id").withColumn("second", F.coalesce(second, F.lit(0)))
        # Only small groups are gathered; the members of a large one never meet in one row.
        mixed = keep(placed.groupBy(group).agg(
                         F.count("*").alias("size"), F.min("label").alias("low"), F.max("label").alias("high"),
                         F.min_by(one, F.struct("weight", "doc_id")).alias("least"), F.min_by(one, draw).alias("drawn"))
                     .where("low < high").drop("low", "high"), f"mixed-{turn}")
        small = (placed.join(mixed.where(F.col("size") <= TOGETHER).select(group), group).groupBy(group)
                 .agg(F.collect_set(one).alias("others")).select("others", F.explode("others").alias("one")))
        crowded = (placed.join(mixed.where(F.col("size") > TOGETHER).select(*group, "least", "drawn"), group)
                   .select(F.array("least", "drawn").alias("others"), one.alias("one")))
        mixed = small.unionByName(crowded)
        partners = F.filter("others", lambda x: (x["label"] != F.col("one.label")) & near(
            x["weight"], F.col("one.weight"), parity_words(x["parity"]), parity_words(F.col("one.parity"))))
        pairs = (mixed.select("one", F.explode(partners).alias("other"))
                 .select(*pair("one.doc_id", "other.doc_id")).distinct())
        pairs = keep(pairs.join(tried, ["a", "b"], "left_anti"), f"pairs-{turn}")
        more = links(pairs, f"links-{turn}")
        if more.isEmpty():
            break
        tried = tried.unionByName(pairs)
        labels = joined(labels, more, str(turn))

    large = labelled(labels).where(F.col("n") > TOGETHER).select("band", "key", "doc_id", "label", "weight")
    mixed = large.groupBy("band", "key").agg(F.count_distinct("label").alias("labels")).where("labels > 1")
    apart = keep(large.join(mixed, ["band", "key"]).join(parities, "doc_id"), "apart")
    # This compares most often, and single columns are read much faster than arrays.
    words = [word.alias(f"word_{i}") for i, word in enumerate(parity_words(F.col("parity")))]
    x, y = (apart.select("band", "key", "doc_id", "label", "weight", *words).alias(side) for side in "xy")
    x_words, y_words = ([F.col(f"{side}.word_{i}") for i in range(len(words))] for side in "xy")
    pairs = (x.join(y, (F.col("x.band") == F.col("y.band")) & (F.col("x.key") == F.col("y.key")) & (F.col("x.doc_id") < F.col("y.doc_id"))
                    & (F.col("x.label") != F.col("y.label")) & near(F.col("x.weight"), F.col("y.weight"), x_words, y_words))
             .select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct())
    more = links(keep(pairs.join(tried, ["a", "b"], "left_anti"), "pairs-last"), "links-last")
    if not more.isEmpty():
        labels = joined(labels, more, "last")

    known = (sketches.select("doc_id", "text_hash").join(firsts.select("text_hash", "first"), "text_hash")
             .join(labels.select(F.col("doc_id").alias("first"), "label"), "first", "left")
             .select("doc_id", F.coalesce("label", "first").alias("class_id")))
    return (documents.select("doc_id").distinct().join(known.distinct(), "doc_id", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id")))

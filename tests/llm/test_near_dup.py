"""Near-duplicate classes against all pairs of small tables, and the sampler against true similarities."""

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from wattrail.llm import near_dup
from wattrail.llm.near_dup import draws, near_duplicates, weighted_jaccard


def words(rng, n):
    return ["".join(rng.choices("abcdefghij", k=5)) for _ in range(n)]


def jaccard(a, b):
    x, y = (Counter(tuple(t.lower().split()[i:i + 5]) for i in range(max(1, len(t.split()) - 4))) for t in (a, b))
    return sum((x & y).values()) / sum((x | y).values())


def classes(texts):
    """Components of all pairs with similarity 0.8 or more."""
    label = {i: i for i in texts}
    filled = {i: t for i, t in texts.items() if t and t.split()}
    for a in sorted(filled):
        for b in sorted(filled):
            if a < b and label[a] != label[b] and (filled[a].split() == filled[b].split() or jaccard(filled[a], filled[b]) >= 0.8):
                low, high = sorted((label[a], label[b]))
                label = {i: low if x == high else x for i, x in label.items()}
    return label


def test_draws_agree_as_often_as_weights_overlap():
    rng = np.random.default_rng(1)
    agree, true = [], []
    for _ in range(300):
        kinds = np.sort(rng.integers(0, 2**63, 60, dtype=np.uint64))
        a, b = (rng.uniform(0.1, 4, 60).astype(np.float32) for _ in "ab")
        b[:40] = a[:40]
        agree.append((draws(kinds, a) == draws(kinds, b)).mean())
        true.append(np.minimum(a, b).sum() / np.maximum(a, b).sum())
    assert abs(np.mean(agree) - np.mean(true)) < 0.02


def test_classes_equal_all_pairs(spark):
    rng = random.Random(2)
    texts = {0: None, 1: "", 2: "  \n", 3: "one", 4: "One", 5: "one two", 6: "a b c d e f", 7: "a b c d e g"}
    for _ in range(12):
        base = words(rng, 120)
        for _ in range(rng.choice([1, 2, 15])):
            own = list(base)
            for _ in range(rng.choice([0, 1, 2, 4, 12])):
                own[rng.randrange(120)] = "edit" + str(rng.random())
            texts[len(texts)] = " ".join(own)
    shared = words(rng, 60)
    for _ in range(20):  # a passage in common makes no copies
        texts[len(texts)] = " ".join(shared + words(rng, 60))
    rows = [(i, t, "x", 1) for i, t in texts.items()] + [(3, "one", "x", 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, class_id string, n int")
    found = near_duplicates(df).collect()
    assert len(found) == len(texts)
    assert {r["doc_id"]: r["class_id"] for r in found} == classes(texts)
    assert near_duplicates(df.limit(0)).count() == 0


def test_what_most_texts_share_weighs_less(spark, monkeypatch):
    monkeypatch.setattr(near_dup, "PRIOR", 2)
    rng = random.Random(3)
    line = words(rng, 5)
    df = spark.createDataFrame([(i, " ".join(words(rng, 10) + (line if i else []))) for i in range(20)], "doc_id long, text string").repartition(3)
    idf = near_dup.inverse_frequencies(df)
    weight = float(near_dup._idf(near_dup.shingles(" ".join(line)), idf)[0])
    # Texts with the same smallest shingle, by either order, share one count.
    least = [[int(near_dup.mix(near_dup.shingles(r["text"]) ^ seed).min()) for seed in near_dup._SEEDS[:2, 0]] for r in df.orderBy("doc_id").collect()]
    times = Counter(x for both in least for x in both)
    shares = [1 / max(times[x] for x in both) for both in least]
    assert (idf[1:] < 1).sum() == 1 and abs(weight - (1 - np.floor(np.log2(sum(shares[1:]))) / np.log2(sum(shares) + 2))) < 1e-4
    sets = near_dup.weighted_sets(df.where("doc_id in (1, 2)"), idf).collect()
    (a, v), (b, w) = ((r["items"], r["weights"]) for r in sets)
    assert abs(weighted_jaccard(a, v, b, w) - weight / (20 + weight)) < 1e-6


def test_every_shingle_weighs_by_its_document_frequency(spark):
    """Lines that 40 and 8 of 400 texts share weigh less than what one text has, the more frequent one least."""
    rng = random.Random(3)
    often, seldom = words(rng, 5), words(rng, 5)
    texts = [" ".join(words(rng, 60) + often * (i < 40) + seldom * (i % 50 == 0)) for i in range(400)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    idf = near_dup.inverse_frequencies(df)
    of = lambda line: float(near_dup._idf(near_dup.shingles(" ".join(line)), idf)[0])
    assert abs(of(often) - (1 - 5 / np.log2(1400))) < 1e-3 and abs(of(seldom) - (1 - 3 / np.log2(1400))) < 1e-3
    assert of(texts[1].split()[:5]) == 1
    sets = near_dup.weighted_sets(df.where("doc_id in (1, 2)"), idf).collect()
    (a, v), (b, w) = ((r["items"], r["weights"]) for r in sets)
    joint = sum(np.frombuffer(x, np.float32).sum() for x in (v, w)) - of(often)
    assert abs(weighted_jaccard(a, v, b, w) - of(often) / joint) < 1e-6


def test_near_copies_count_as_about_one_text(spark):
    rng = random.Random(4)
    base, texts = words(rng, 200), []
    for _ in range(300):
        own = list(base)
        own[rng.randrange(200)] = words(rng, 1)[0]
        texts.append(" ".join(own))
    idf = near_dup.inverse_frequencies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert near_dup._idf(near_dup.shingles(" ".join(base)), idf).min() > 0.7


def test_large_buckets_lose_no_link(spark, monkeypatch):
    """Texts with one template and more or less of their own: only the lightest are close to the others."""
    monkeypatch.setattr(near_dup, "TOGETHER", 4)
    rng = random.Random(5)
    template, edited = words(rng, 200), words(rng, 150)
    texts = {i: " ".join(template + words(rng, rng.randrange(2, 70))) for i in range(60)}
    for i in range(60, 110):
        own = list(edited)
        for _ in range(rng.randrange(1, 6)):
            own[rng.randrange(150)] = words(rng, 1)[0]
        texts[i] = " ".join(own)
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r["doc_id"]: r["class_id"] for r in near_duplicates(df).collect()} == classes(texts)


def test_parities_never_exceed_the_difference(spark):
    rng = random.Random(6)
    base = words(rng, 300)
    df = spark.createDataFrame([(i, " ".join(base[:i * 20] + words(rng, 40))) for i in range(16)], "doc_id long, text string")
    rows = near_dup.weighted_sets(df, {}).collect()
    for a in rows:
        for b in rows:
            bits = sum(((x ^ y) % 2**64).bit_count() for x, y in zip(a["parity"], b["parity"], strict=True))
            assert bits <= len(set(np.frombuffer(a["items"], np.uint32)) ^ set(np.frombuffer(b["items"], np.uint32)))


def test_no_row_gathers_a_large_group(spark, monkeypatch):
    """Copies with a few edits each share most bands, so their groups are far larger than TOGETHER."""
    monkeypatch.setattr(near_dup, "TOGETHER", 4)
    gather = F.collect_set
    monkeypatch.setattr(near_dup.F, "collect_set", lambda c: F.when(F.size(gather(c)) <= 4, gather(c)).otherwise(F.raise_error(F.lit("large group in one row"))))
    rng = random.Random(8)
    base = words(rng, 200)
    texts = {}
    for i in range(60):
        own = list(base)
        for _ in range(rng.randrange(1, 4)):
            own[rng.randrange(200)] = words(rng, 1)[0]
        texts[i] = " ".join(own)
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r["doc_id"]: r["class_id"] for r in near_duplicates(df).collect()} == classes(texts)


def test_few_pairs_are_formed_of_texts_that_differ(spark, monkeypatch, tmp_path):
    """Texts with a template in common agree on bands, but each has too much of its own to be close to another."""
    monkeypatch.setattr(near_dup, "TOGETHER", 4)
    monkeypatch.setattr(near_dup, "PRIOR", 2)
    monkeypatch.setattr(near_dup, "storage_dir", lambda spark: str(tmp_path))
    rng = random.Random(9)
    template = words(rng, 100)
    texts = []
    for _ in range(80):
        own = list(template)
        for at in rng.sample(range(0, 100, 10), 4):
            own[at] = words(rng, 1)[0]
        texts.append(" ".join(own))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    near_duplicates(df).count()
    tried = spark.read.parquet(*map(str, tmp_path.glob("near-*/pairs-[1-9l]*"))).count()
    assert tried < 80


def test_parities_give_a_least_weight_of_the_difference(spark):
    rng = random.Random(10)
    base = words(rng, 200)
    df = spark.createDataFrame([(i, " ".join(base[:i * 20] + words(rng, 40))) for i in range(10)], "doc_id long, text string")
    idf = np.random.default_rng(10).uniform(0.3, 1, near_dup.BUCKETS).astype(np.float32)
    sets = near_dup.weighted_sets(df, idf)
    a, b = sets.alias("a"), sets.alias("b")
    least = near_dup.least_difference(*(near_dup.parity_words(F.col(f"{side}.parity")) for side in "ab"))
    found = 0
    for r in a.crossJoin(b).select("a.items", "a.weights", F.col("b.items").alias("other"), F.col("b.weights").alias("other_weights"), least.alias("least")).collect():
        x, y = (dict(zip(np.frombuffer(i, np.uint32), np.frombuffer(w, np.float32), strict=True)) for i, w in ((r["items"], r["weights"]), (r["other"], r["other_weights"])))
        apart = sum(w for i, w in (x | y).items() if (i in x) != (i in y))
        assert r["least"] <= apart + 1e-3
        found += r["least"] > apart / 2
    assert found >= 90

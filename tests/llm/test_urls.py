"""URL parts and rules against plain Python, and the models on held-out hosts."""

import math
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from wattrail.llm import urls
from wattrail.llm.queries import URL_RULES


def test_parts_rules_and_odd_urls(spark):
    cases = {
        "https://A.Example.NET/en/1?x#y": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/de/1": ("example.net", "/de/1", "net/", "block"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "http://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
        "http://x.net": ("x.net", "", None, "allow"),
        "http://x.org/fr/?q=http://z.net/": ("x.org", "/fr/", "org/fr/", "allow"),
        "http://É.ORG#a/b": ("É.org", "", None, "allow"),
        "nothing": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"), "a://b://c/d": ("b:", "//c/d", None, "allow"),
    }
    df = spark.createDataFrame([(u, "clash") for u in [*cases, ""]], "url string, host string")
    rows = urls.filter_urls(df, URL_RULES).collect()
    assert len(rows) == len(cases) + 1
    assert {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in rows} == cases
    assert urls.filter_urls(df.limit(0), URL_RULES).count() == 0


def made_urls(n_good, n_bad):
    """URLs made up for the test: hosts of harmless or of unwanted syllables."""
    rng = random.Random(1)
    word = lambda parts: "".join(rng.choices(parts, k=3))
    make = lambda bad: f"https://{word(['win', 'bet', 'xxx', 'pill']) if bad else word(['the', 'ron', 'ble', 'an'])}.example.com/{rng.randint(1, 999)}"
    return [(make(bad), bool(bad)) for bad in [0] * n_good + [1] * n_bad]


def test_model_tells_unseen_urls_apart(spark):
    rows = made_urls(3000, 300)
    unknown = dict(rows[1::2])
    df = spark.createDataFrame(rows[::2] + [(u, None) for u in unknown], "url string, rejected boolean")
    scores = urls.score_urls(df)
    threshold = urls.threshold_of(scores)
    found = {"https://" + bytes(r["data"]).decode(): r["url_score"] > threshold for r in scores.where("rejected is null").collect()}
    assert len(found) > 1000
    assert sum(found[u] != unknown[u] for u in found) <= 0.01 * len(found)


def plain_score(data, learned):
    """The mean log-likelihood ratio of a byte string by two models counted in dictionaries."""
    pad = urls.START * urls.ORDER
    models = []
    for label in (1, 0):
        follow = defaultdict(Counter)
        for text in (pad + d for d, own in learned if own == label):
            for i in range(len(pad), len(text)):
                for order in range(urls.ORDER + 1):
                    follow[text[i - order:i]][text[i]] += 1
        models.append(follow)

    def probability(follow, context, byte):
        shorter = probability(follow, context[1:], byte) if context else 1 / 256
        seen = follow.get(context)
        return (seen[byte] + len(seen) * shorter) / (seen.total() + len(seen)) if seen else shorter

    text = pad + data
    ratios = [math.log(probability(models[0], text[i - urls.ORDER:i], text[i]) / probability(models[1], text[i - urls.ORDER:i], text[i]))
              for i in range(len(pad), len(text))]
    return sum(ratios) / len(ratios)


def test_scores_against_plain_models(spark):
    rows = made_urls(60, 20) + [("http://x/\u043c\u0438\u0440", False), ("http://x/\u0434\u043e\u043c", True), ("ftp://a", None), ("a", True),
                                ("://" + "long/" * 4000, None), (None, False), ("http://", True)] + [("http://same.example/", False)] * 9
    scores = urls.score_urls(spark.createDataFrame(rows, "url string, rejected boolean")).collect()
    assert len(scores) == len({u.split("://", 1)[1].lower() for u, _ in rows if u and "://" in u} - {""})
    learned = [(bytes(r["data"]), int(r["rejected"])) for r in scores if not r["held_out"] and r["rejected"] is not None]
    for r in scores:
        assert abs(r["url_score"] - plain_score(bytes(r["data"]), learned)) < 2e-6
    by_data = {bytes(r["data"]).decode(): r["url_score"] for r in scores}
    assert by_data["x/\u043c\u0438\u0440"] != by_data["x/\u0434\u043e\u043c"]


def test_given_labels_decide(spark):
    df = spark.createDataFrame([(u, bad, "clash") for u, bad in made_urls(2000, 400)], "url string, bad boolean, n string")
    judged = urls.filter_urls(df, (), rejected=F.col("bad"))
    assert judged.where((F.col("verdict") == "block") != F.col("bad")).count() <= 12
    assert judged.where("n = 'clash'").count() == 2400

"""URL filter: host and path rules first, then the likelihood ratio of two character models.

One variable-order Markov model is counted over accepted URLs and one over rejected
ones, as a Spark table of byte strings: every byte that occurs after every context of
up to ``ORDER`` bytes. The table grows with the URLs. Each order's estimate is smoothed
with that of the next shorter context, so a byte is judged by the longest context that
the model has seen. A URL's score is the mean over its bytes, found by joining them
with the table.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattrail.session import materialize

ORDER = 6
#: Stands before a URL's first byte; UTF-8 has no such byte.
START = b"\xff"
LABELS = ("accepted", "rejected")
#: Byte strings and URLs that are matched by broadcast, the most frequent ones; all others are too rare to crowd a task.
COMMON = 1 << 16


class UrlRule(NamedTuple):
    """Applies to ``host`` and its subdomains, for paths that begin with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


#: Words in host names that mark a page as unwanted, where no better labels are given.
REJECTED_HOST_WORDS = ("adult", "ads", "bets", "casino", "pills", "porn", "spam", "viagra")


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Iterable[UrlRule]) -> Column:
    """The longest rule that fits as a struct of name and verdict, or null."""
    found = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                    F.struct(F.lit(r.name).alias("name"), F.lit(r.verdict).alias("verdict")))
             for r in sorted(rules, key=lambda r: -len(r.name))]
    return F.coalesce(*found, F.lit(None).cast("struct<name: string, verdict: string>"))


def host_words(url: Column, words: Sequence[str] = REJECTED_HOST_WORDS) -> Column:
    """Whether one of the words stands between marks or digits in the URL's host."""
    return host_of(url).rlike(r"(^|[.\-_0-9])(" + "|".join(words) + r")([.\-_0-9]|$)")


def modelled(url: Column) -> Column:
    """The bytes that the models see: all after ``://`` in lower case; null if there is no such thing."""
    at = F.locate("://", url)
    return F.when(at > 0, F.encode(F.lower(F.substr(url, at + 3)), "UTF-8"))


def _join_by_frequency(rows: DataFrame, table: DataFrame, key: str, most: int = COMMON) -> DataFrame:
    """Inner join with a table of distinct keys and ``n``, how many of ``rows`` have each; no task gets all rows of a frequent one."""
    common = F.broadcast(table.orderBy(F.desc("n"), key).limit(most).drop("n"))
    rest = rows.join(common.select(key), key, "left_anti").join(table.drop("n"), key)
    return rows.join(common, key).unionByName(rest)


def _byte_strings(urls: DataFrame) -> DataFrame:
    """One row for each byte of ``data``: the byte after its ``ORDER`` predecessors, as ``gram``."""
    size, width = F.octet_length("data"), F.lit(ORDER + 1)
    first = F.concat(F.lit(bytearray(START * ORDER)), F.substr("data", F.lit(1), F.lit(ORDER)))
    cut = lambda at: F.when(at > ORDER, F.substr("data", at - ORDER, width)).otherwise(F.substr(first, at, width))
    return urls.withColumn("gram", F.explode(F.transform(F.sequence(F.lit(1), size), cut))).drop("data")


def likelihood_ratios(counted: DataFrame) -> DataFrame:
    """``gram``, ``n`` and ``ratio``: how much likelier its last byte is after the others in rejected URLs, as a logarithm.

    ``counted`` has every ``gram`` with ``n`` and its number in ``accepted`` and
    ``rejected`` URLs, either of which may be 0. Smoothing is by Witten and Bell: the
    more kinds of bytes follow a context, the more weight the shorter one has.
    """
    shorter = None
    for order in range(ORDER + 1):
        level = counted if order == ORDER else (
            counted.groupBy(F.substr("gram", F.lit(ORDER + 1 - order)).alias("gram")).agg(*(F.sum(c).alias(c) for c in ("n", *LABELS))))
        # At most 256 bytes follow a context.
        context = Window.partitionBy(F.substr("gram", F.lit(1), F.lit(order)))
        level = level.withColumns({f"{c}_seen": F.sum(c).over(context) for c in LABELS} | {
            f"{c}_kinds": F.sum((F.col(c) > 0).cast("int")).over(context) for c in LABELS})
        if order:
            level = level.withColumn("suffix", F.substr("gram", F.lit(2))).join(shorter, "suffix")
        else:
            level = level.withColumns({f"{c}_shorter": F.lit(1 / 256) for c in LABELS})
        estimate = lambda c: F.when(F.col(f"{c}_seen") > 0, (F.col(c) + F.col(f"{c}_kinds") * F.col(f"{c}_shorter"))
                                    / (F.col(f"{c}_seen") + F.col(f"{c}_kinds"))).otherwise(F.col(f"{c}_shorter"))
        level = level.select("gram", "n", *(estimate(c).alias(f"{c}_shorter") for c in LABELS))
        shorter = level.drop("n").withColumnRenamed("gram", "suffix")
    return level.select("gram", "n", (F.log("rejected_shorter") - F.log("accepted_shorter")).alias("ratio"))


def score_urls(urls: DataFrame) -> DataFrame:
    """Scores every distinct URL by both models: ``data``, ``n``, ``rejected``, ``held_out`` and ``url_score``.

    ``urls`` has ``url`` and ``rejected``, null where that isn't known. The models learn
    from nine tenths of the labelled URLs; the rest is ``held_out``. Each URL counts
    once, however often it occurs, so that no busy page rules a model; it is rejected if
    any of its rows is. URLs without anything after ``://`` are left out. The score is the
    mean log-likelihood ratio per byte: positive resembles rejected URLs.
    """
    own = (urls.select(modelled(F.col("url")).alias("data"), "rejected").where(F.octet_length("data") > 0)
           .groupBy("data").agg(F.count("*").alias("n"), F.max("rejected").alias("rejected"))
           .withColumns({"held_out": F.pmod(F.xxhash64("data"), F.lit(10)) == 0, "at": F.monotonically_increasing_id()}))
    own = materialize(own)
    learned = {"accepted": F.col("label") == 0, "rejected": F.col("label") == 1}
    counted = (_byte_strings(own.select("data", F.when(~F.col("held_out"), F.col("rejected").cast("int")).alias("label")))
               .groupBy("gram").agg(F.count("*").alias("n"), *(F.count_if(is_it).alias(c) for c, is_it in learned.items())))
    ratios = materialize(likelihood_ratios(materialize(counted)))
    scores = (_join_by_frequency(_byte_strings(own.select("data", "at")), ratios, "gram")
              .groupBy("at").agg(F.round(F.avg("ratio"), 6).alias("url_score")))
    return materialize(own.join(scores, "at").drop("at"))


def threshold_of(scores: DataFrame, false_rejects: float = 0.001) -> float:
    """The score that at most this share of the held-out accepted URLs exceed, but never less than 0.

    With one label missing there is nothing to tell apart, and no score exceeds the threshold.
    """
    labels = scores.where("not held_out and rejected is not null").select("rejected").distinct().count()
    if labels < 2:
        return float("inf")
    # Scores are compared in steps of 0.01, so the tally has a bounded number of rows.
    tally = (scores.where("held_out and not rejected")
             .groupBy(F.ceil(F.col("url_score") * 100).cast("int").alias("step")).count().orderBy(F.desc("step")).collect())
    allowed = false_rejects * sum(r["count"] for r in tally)
    for row in tally:
        allowed -= row["count"]
        if allowed < 0:
            return max(0.0, row["step"] / 100)
    return 0.0


def filter_urls(pages: DataFrame, rules: Sequence[UrlRule], rejected: Column | None = None) -> DataFrame:
    """Adds ``host``, ``path``, ``rule``, ``url_score`` and ``verdict`` (allow or block) for column ``url``.

    The longest fitting rule decides. The models decide the rest. They learn from all
    URLs for which ``rejected``, a condition on the columns of ``pages``, is true or
    false; without it, from :func:`host_words`. A null URL, or one without ``://``, has
    an empty host and path and a score of 0, and is allowed. Columns of these names are
    replaced.
    """
    label = host_words(F.col("url")) if rejected is None else rejected
    scores = score_urls(pages.select("url", label.alias("rejected")))
    threshold = threshold_of(scores)
    data = modelled(F.col("url"))
    known = scores.select(F.sha2("data", 256).alias("__key"), "n", F.col("url_score").alias("__score"))
    has_score = F.coalesce(F.octet_length(data) > 0, F.lit(False))
    judged = (_join_by_frequency(pages.where(has_score).withColumn("__key", F.sha2(data, 256)), known, "__key").drop("__key")
              .unionByName(pages.where(~has_score).withColumn("__score", F.lit(0.0))))
    judged = judged.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    return judged.withColumn("__rule", matching_rule(F.col("host"), F.col("path"), rules)).withColumns({
        "rule": F.col("__rule.name"),
        "url_score": F.col("__score"),
        "verdict": F.coalesce(F.col("__rule.verdict"), F.when(
            (F.col("host") != "") & (F.col("__score") > threshold), "block").otherwise("allow")),
    }).drop("__rule", "__score")

"""Text quality rules: measures of a whole text and a table of thresholds, compiled into Spark expressions."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"\x20\x09-\x0D"
WINDOW = 8

#: Frequent function words by language.
STOP_WORDS = {
    "en": "a an and are as at be by for from has he in is it its of on or that the this to was were will with",
    "fr": "au aux avec ce ces dans de des du elle en est et il la le les mais ne ou par pas pour que qui sur un une",
    "de": "als auch auf das dem den der des die ein eine für ich im in ist mit nicht sich sie und von war wie zu zum",
    "es": "al como con de del el en es la las lo los no para por que se su un una y",
}


class Rule(NamedTuple):
    """A text passes if ``low <= measure <= high``; None leaves a side open. A text without the measure passes."""

    measure: str
    low: float | None = None
    high: float | None = None


#: Production thresholds. A text that breaks any of them is rejected.
RULES = (
    Rule("n_words", low=20),
    Rule("repeat_ratio", high=0.30),
    Rule("mean_word_chars", low=2, high=14),
    Rule("symbol_ratio", high=0.06),
    Rule("same_word_ratio", high=0.30),
    Rule("stop_word_ratio", low=0.04),
    Rule("dup_line_ratio", high=0.50),
)


def measure_texts(df: DataFrame, text: str = "text", lang: str | None = None) -> DataFrame:
    """Adds the counts of each whole text and the ratios that rules refer to.

    Words are runs of anything but space, tab, line breaks, vertical tab and form feed.
    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (characters of
    ``#*$%&|<>``), ``n_lines`` (lines with a word), ``n_dup_lines`` (those equal to an
    earlier one), ``n_repeat_words`` (words within 8-word windows that the text holds
    twice or more), ``n_same_words`` (equal to the word before) and ``n_stop_words``. A
    null text counts as empty: every count is 0,
    and so is every ratio. Columns of these names are replaced.

    ``lang`` names a column of language codes, if there is one. Texts in a language
    without a list of stop words then have null for ``stop_word_ratio``. Those whose
    language is null are measured by the words of all lists, like the rest.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    every_list = sorted(set(" ".join(STOP_WORDS.values()).split()))
    listed = F.coalesce(F.get(F.split(F.lower(lang), "[-_]"), 0).isin(list(STOP_WORDS)), F.lit(True)) if lang else F.lit(True)
    words, windows, pairs = F.col("__words"), F.col("__windows"), F.col("__pairs")
    df = df.withColumn("__words", F.array_remove(F.split(whole, f"[{SPACE}]+"), ""))
    lines = F.filter(F.split(whole, "\n"), lambda x: x.rlike(f"[^{SPACE}]"))
    df = df.withColumns({
        "__lines": lines,
        "__windows": F.when(F.size(words) > WINDOW, F.transform(
            F.sequence(F.lit(1), F.size(words) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(words, i, WINDOW)))),
    })
    # Only texts that repeat a window sort their windows; equal ones then stand side by side.
    df = df.withColumn("__pairs", F.when(
        F.size(F.array_distinct(windows)) < F.size(windows),
        F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))))
    repeated = F.filter(pairs, lambda x, i: F.coalesce(x["hash"] == F.get(pairs, i - 1)["hash"], F.lit(False))
                        | F.coalesce(x["hash"] == F.get(pairs, i + 1)["hash"], F.lit(False)))
    covered = F.aggregate(
        F.array_sort(F.transform(repeated, lambda x: x["at"])),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, at: F.struct((a["n"] + at + WINDOW - F.greatest(a["end"], at)).alias("n"), (at + WINDOW).alias("end")),
        lambda a: a["n"])
    df = df.withColumns({
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.array_join(words, "")).cast("long"),
        "n_symbols": F.regexp_count(whole, F.lit("[#*$%&|<>]")).cast("long"),
        "n_lines": F.size("__lines").cast("long"),
        "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
        "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long"),
        "n_same_words": F.size(F.filter(words, lambda w, i: F.coalesce(w == F.get(words, i - 1), F.lit(False)))).cast("long"),
        "n_stop_words": F.size(F.filter(words, lambda w: F.lower(w).isin(every_list))).cast("long"),
    }).drop("__words", "__lines", "__windows", "__pairs")
    ratio = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return df.withColumns({
        "repeat_ratio": ratio("n_repeat_words", "n_words"),
        "mean_word_chars": ratio("word_chars", "n_words"),
        "same_word_ratio": ratio("n_same_words", "n_words"),
        "symbol_ratio": ratio("n_symbols", "word_chars"),
        "stop_word_ratio": F.when(listed, ratio("n_stop_words", "n_words")),
        "dup_line_ratio": ratio("n_dup_lines", "n_lines"),
    })


def passes(rules: tuple[Rule, ...] = RULES) -> Column:
    """The table of thresholds as one condition over the columns of :func:`measure_texts`."""
    out = F.lit(True)
    for rule in rules:
        if rule.low is not None:
            out = out & F.coalesce(F.col(rule.measure) >= rule.low, F.lit(True))
        if rule.high is not None:
            out = out & F.coalesce(F.col(rule.measure) <= rule.high, F.lit(True))
    return out

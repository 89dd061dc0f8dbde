"""Groups spelling variants: words of a corpus that differ by one character, under the form that is used most.

A permuterm index holds every rotation of a word whose end is marked. If one character
is edited, some rotation puts it last, and all that comes before it stays the same. So
the words that differ in that place share a prefix: those with another character there
have it as all but their rotation's last character, and the word without any has it as
a whole rotation. With all rotations sorted by these prefixes, neighbours lie together.
A group holds at most one word for each character of the alphabet and one without.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattrail.session import materialize

#: Letters of Western European languages.
WORD = "[A-Za-zÀ-ÿ]+"
#: Marks a word's end; no word holds it.
END = "\0"
MIN_LENGTH = 5
MIN_COUNT = 3
#: How many times as common as a variant its form must be.
DOMINANCE = 2


def text_words(documents: DataFrame, pattern: str = WORD) -> DataFrame:
    """One row for each word of every whole text: ``doc_id`` and ``word``, with A-Z in lower case."""
    found = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    return (documents.select("doc_id", F.explode(found).alias("word"))
            .withColumn("word", F.translate("word", string.ascii_uppercase, string.ascii_lowercase)))


def count_words(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n`` of the distinct words that are long and common enough."""
    return (words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= min_count))


def rotations(words: DataFrame) -> DataFrame:
    """The rotations of every word, each by the ``prefix`` that its neighbours share.

    ``whole`` rotations are prefixes themselves. The others lack their last character; of
    several equal characters in a row only the ``first`` counts as left out, so that a
    word meets its neighbour once.
    """
    word, size = F.col("word"), F.length("word")

    def turned(at: Column, skip: int) -> Column:
        return F.concat(F.substr(word, at + 1 + skip, size), F.lit(END), F.substr(word, F.lit(1), at))

    letter = lambda at: F.substr(word, at, F.lit(1))
    whole = F.transform(F.sequence(F.lit(0), size), lambda at: F.struct(
        turned(at, 0).alias("prefix"), F.lit(True).alias("whole"), F.lit(True).alias("first")))
    edited = F.transform(F.sequence(F.lit(0), size - 1), lambda at: F.struct(
        turned(at, 1).alias("prefix"), F.lit(False).alias("whole"), ((at == 0) | (letter(at + 1) != letter(at))).alias("first")))
    return words.select("word", "n", F.inline(F.concat(whole, edited)))


def near_words(words: DataFrame) -> DataFrame:
    """For every ``word`` with a neighbour: how many it has (``n_near``), and the most common one (``near``, ``near_n``).

    Neighbours differ by exactly one inserted, deleted or replaced character. Ties go to
    the first in code-point order. ``words`` holds distinct, non-empty words and their ``n``.
    """
    group = F.collect_list(F.struct((-F.col("n")).alias("order"), "word", "whole", "first")).over(Window.partitionBy("prefix"))
    differ = lambda other: (other["word"] != F.col("word")) & (~(other["whole"] | F.col("whole")) | other["first"] & F.col("first"))
    others = F.transform(F.filter("group", differ), lambda other: F.struct(other["order"], other["word"]))
    found = (rotations(words).withColumn("group", group).where(F.size("group") > 1)
             .select("word", others.alias("others")).where(F.size("others") > 0))
    return (found.groupBy("word").agg(F.sum(F.size("others")).alias("n_near"), F.min(F.array_min("others")).alias("best"))
            .select("word", "n_near", F.col("best.word").alias("near"), (-F.col("best.order")).alias("near_n")))


def last_forms(forms: DataFrame) -> DataFrame:
    """Follows ``word`` to ``form`` as far as it goes; ``root`` is where that ends.

    Each round doubles the steps. Forms are ever more common, so a chain has few steps and no circle.
    """
    roots = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialize(roots.join(further, "root", "left"))
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.where("next is not null").isEmpty():
            return roots


def spelling_variants(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT,
                      dominance: float = DOMINANCE) -> DataFrame:
    """Groups the distinct words among ``words``, one row for each occurrence, by spelling.

    Returns ``word, n, n_near, form, form_n, root``. A word's form is its most common
    neighbour, if that occurs at least ``dominance`` times as often; else null. The root
    is what the forms lead to in the end, or the word itself. Null and empty words, and
    those too short or rare, are left out; an empty table gives no rows.
    """
    counted = materialize(count_words(words, max(1, min_length), min_count))
    near = near_words(counted)
    is_form = F.col("near_n") >= dominance * F.col("n")
    joined = materialize(counted.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("near")).alias("form"), F.when(is_form, F.col("near_n")).alias("form_n")))
    roots = last_forms(joined.where("form is not null"))
    return joined.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))

"""Text measures against plain Python."""

import re

from tests.conftest import data_dir
from wattrail.llm.quality import Rule, measure_texts, passes

ODD = [None, "", " \n\t", "a b", "a  b\n\na  b\n x\n x", "one two three four five six seven eight " * 3, "w " * 40, "\u00a0 é\u2003x #*$%&|<>",
       "a b c d e f g h i a b c d e f g h", "x\x0by\x0cz", "\ra b\r\na b\r", "ß" * 5000 + " a"]


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = {w for w in windows if windows.count(w) > 1} if len(set(windows)) < len(windows) else ()
    covered = {j for i, w in enumerate(windows) if w in often for j in range(i, i + 8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_measures(spark):
    rows = [(r["doc_id"], r["text"]) for r in spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").collect()]
    rows += [(-1 - i, t) for i, t in enumerate(ODD)]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as n_words")
    found = measure_texts(df).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert {r[0]: tuple(r)[1:] for r in found} == {i: plain(t) for i, t in rows}


def test_rules(spark):
    df = spark.createDataFrame([(1, 0.5), (2, 0.5), (9, 0.5), (2, 0.9)], "a int, b double")
    assert df.where(passes((Rule("a", 2, 5), Rule("b", high=0.5)))).count() == 1
    assert df.where(passes(())).count() == 4


def test_texts_without_a_stop_word_list(spark):
    russian = " ".join(f"слово{i}" for i in range(40))
    df = spark.createDataFrame([(1, russian, "ru"), (2, russian, None), (3, russian, "en"), (4, "of " * 3 + russian, "en-GB"), (5, "a b", "ru"), (6, None, "ru")],
                               "id int, text string, lang string")
    kept = measure_texts(df, lang="lang").where(passes()).select("id").collect()
    assert {r["id"] for r in kept} == {1, 4}
    assert measure_texts(df).where(passes()).count() == 1

"""Chat formatting reads back exactly, whatever the texts hold. All turns are made up for the tests."""

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from wattrail.llm.chat import MARKS, OTHER, Turn, parse, render
from wattrail.llm.queries import chat_digests

PARTS = st.sampled_from(["\\", "<", "[", " ", "\n", "a", "é", *(m.strip() for pair in MARKS.values() for m in pair),
                         *(m.strip() for m in OTHER), r"[\INST]", r"<\\/s>", *(m for pair in MARKS.values() for m in pair)])
TEXTS = st.lists(PARTS, max_size=8).map("".join)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.sampled_from([*MARKS, ""]), TEXTS), TEXTS), max_size=4))
def test_any_conversation_reads_back(turns):
    assert parse("".join(render(r, t) for r, t in turns)) == [Turn(*t) for t in turns]


def test_digests_cover_nulls_ties_and_marks(spark):
    rows = [(1, 1, "assistant", "b\\"), (1, 0, "user", "</s>[INST] ok [/INST]"), (1, 2, None, None),
            (2, 0, "assistant", "é"), (2, 0, "assistant", "é"), (3, None, "user", "")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r for r in chat_digests(df.selectExpr("*", "1 as formatted")).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert found[1]["turns_sha256"] == sha("user\n</s>[INST] ok [/INST]\nassistant\nb\\\n\n\n")
    assert (found[1]["n_turns"], found[1]["loss_chars"], found[1]["loss_sha256"]) == (3, 2, sha("b\\"))
    assert (found[2]["n_turns"], found[2]["loss_sha256"]) == (2, sha("éé"))
    assert found[3]["loss_chars"] == 0
    assert chat_digests(df.limit(0)).count() == 0

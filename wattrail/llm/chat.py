"""Chat formatting that reads back exactly.

A conversation becomes one text of marked turns. The grammar is regular, so one regular
expression parses it. Texts may hold the marks themselves: each turn is parsed again
right after it is written, and where the parse differs from the source, the conflicting
strings are escaped until it doesn't.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The marks around the text of each role; any other role is named in its mark.
MARKS = {
    "system": ("<<SYS>> ", " <</SYS>>"),
    "user": ("[INST] ", " [/INST]"),
    "assistant": ("<s> ", " </s>"),
}
OTHER = ("<<ROLE>> ", " <<TEXT>> ", " <</ROLE>>")
CONTROL = re.compile(r"([\[<])(\\*)(INST\]|/INST\]|s>|/s>|<SYS>>|</SYS>>|<ROLE>>|<TEXT>>|</ROLE>>)")
TURN = re.compile(
    r"<<SYS>> (?P<system>.*?) <</SYS>>|\[INST\] (?P<user>.*?) \[/INST\]|<s> (?P<assistant>.*?) </s>"
    r"|<<ROLE>> (?P<role>.*?) <<TEXT>> (?P<text>.*?) <</ROLE>>", re.DOTALL)


class Turn(NamedTuple):
    role: str
    text: str


def escape(text: str) -> str:
    """Puts one more backslash after the first character of every control string, escaped ones included."""
    return CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    """Takes that backslash away again."""
    return CONTROL.sub(lambda m: m[1] + m[2][1:] + m[3], text)


def parse(formatted: str) -> list[Turn] | None:
    """The turns of a formatted text, or None if it isn't a sequence of marked turns."""
    turns, at = [], 0
    while at < len(formatted):
        found = TURN.match(formatted, at)
        if not found:
            return None
        role = found.lastgroup if found["role"] is None else unescape(found["role"])
        turns.append(Turn(role, unescape(found["text"] if found["role"] is not None else found[found.lastgroup])))
        at = found.end()
    return turns


def render(role: str, text: str) -> str:
    """One marked turn that parses back to exactly this role and text."""
    for shown_role, shown in ((role, text), (escape(role), escape(text))):
        if role in MARKS:
            start, end = MARKS[role]
            out = start + shown + end
        else:
            out = OTHER[0] + shown_role + OTHER[1] + shown + OTHER[2]
        if parse(out) == [Turn(role, text)]:
            return out
    raise ValueError("an escaped turn doesn't parse back")


def format_turns(conversations: DataFrame) -> DataFrame:
    """Adds ``formatted``, the marked text of each turn; a conversation's text is its turns' joined in order.

    Null roles and texts count as empty. Rows keep their other columns. Turns are
    written one by one, so a conversation may have any length.
    """
    @F.pandas_udf("string")
    def mark(roles: pd.Series, texts: pd.Series) -> pd.Series:
        return pd.Series([render(r, t) for r, t in zip(roles, texts, strict=True)], dtype="object")

    return conversations.withColumn(
        "formatted", mark(F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))))


def fold_turns(formatted: DataFrame, start, step, finish, schema: str) -> DataFrame:
    """Folds each conversation's parsed turns in order, holding one turn and one state at a time.

    ``start()`` makes a state, ``step(state, turn, formatted)`` returns the next and
    ``finish(conv_id, state)`` the output row. Equal turn numbers go by the formatted text.
    """
    def fold(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state, rows = None, None, []
        for batch in batches:
            for conv_id, text in zip(batch["conv_id"], batch["formatted"], strict=True):
                if state is None or conv_id != current:
                    if state is not None:
                        rows.append(finish(current, state))
                    current, state = conv_id, start()
                for turn in parse(text):
                    state = step(state, turn, text)
            if rows:
                yield pd.DataFrame(rows)
                rows = []
        if state is not None:
            yield pd.DataFrame([finish(current, state)])

    return (formatted.select("conv_id", "turn", "formatted").repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "formatted").mapInPandas(fold, schema))


def loss_text(turn: Turn) -> str:
    """The part of a turn that a model is trained to produce."""
    return turn.text if turn.role == "assistant" else ""

"""Chat formatting: one training example per assistant turn.

An example holds all turns before an assistant turn as context and this turn as its end,
and only the reply's text is trainable. Turns are written as

    <|role|>text<|end|>

Strings in a text that a chat model could take for control marks get a backslash behind
their first character; the same rule backwards restores the text exactly. In a role, "|>" gets
one too.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

END = "<|end|>"
ROWS = 256          # examples per batch sent on; their contexts may be long
BATCH_CHARS = 16_000_000

# The marks used here and those of other common chat templates.
_marks = r"\||/?s>|</?SYS>>|/?INST\]|/?start_of_turn>|/?end_of_turn>"
_control = re.compile(rf"([<\[])(\\*)(?={_marks})")
_escaped = re.compile(rf"([<\[])\\(\\*)(?={_marks})")
_closing = re.compile(r"\|(\\*)(?=>)")
_escaped_closing = re.compile(r"\|\\(\\*)(?=>)")
_turn = re.compile(r"<\|(.*?)\|>(.*?)<\|end\|>", re.DOTALL)

EXAMPLE = "conv_id long, example long, text string, loss_start long, loss_end long"


def escape(text: str) -> str:
    return _control.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _escaped.sub(r"\1\2", text)


def _head(role: str) -> str:
    return f"<|{_closing.sub(r'|\\\1', escape(role))}|>"


def _role(written: str) -> str:
    return unescape(_escaped_closing.sub(r"|\1", written))


def parse_turns(text: str) -> list[tuple[str, str]]:
    """The (role, text) of each turn in a formatted text."""
    return [(_role(role), unescape(said)) for role, said in _turn.findall(text)]


def _expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Examples from turns that come sorted by conversation and turn."""
    rows: list[tuple] = []
    chars = 0
    conv, context, number, open_turns = None, "", 0, False

    def frame() -> pd.DataFrame:
        return pd.DataFrame(rows, columns=["conv_id", "example", "text", "loss_start", "loss_end"])

    for batch in batches:
        for next_conv, role, said in zip(batch["conv_id"], batch["role"], batch["text"]):
            if next_conv != conv:
                if open_turns:
                    rows.append((conv, number, context, 0, 0))
                conv, context, number, open_turns = next_conv, "", 0, False
            head, said = _head(role), escape(said)
            start = len(context) + len(head)
            context = f"{context}{head}{said}{END}"
            open_turns = role != "assistant"
            if not open_turns:
                rows.append((conv, number, context, start, start + len(said)))
                number += 1
                chars += len(context)
            if len(rows) >= ROWS or chars > BATCH_CHARS:
                yield frame()
                rows, chars = [], 0
    if open_turns:
        rows.append((conv, number, context, 0, 0))
    yield frame()


def format_chats(turns: DataFrame) -> DataFrame:
    """(conv_id, example, text, loss_start, loss_end): an example for every assistant turn.

    `turns` has the columns conv_id (long, not null), turn, role and text; others are not
    read. Characters `loss_start` to `loss_end` of `text` are the escaped reply, the only
    trainable part. Turns after the last assistant turn, or all turns if there is none,
    give a last example without a trainable part, so no turn is lost. Rows go by `turn`, a
    null one last; equal ones by role and text. A null role or text is empty. Repeated
    rows are repeated turns. An empty table gives no examples. The size of the output
    grows with the square of a conversation's length, as every example repeats its context.
    """
    ready = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
    return (ready.repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_last(), "role", "text")
            .mapInPandas(_expand, EXAMPLE))


def _describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per conversation from its examples, which follow each other in order."""
    conv, text, trained, loss_chars, chars = None, "", hashlib.sha256(), 0, 0

    def summary() -> tuple:
        digest, found = hashlib.sha256(), parse_turns(text)
        for role, said in found:
            digest.update(f"{role}\n{said}\n".encode())
        return conv, len(found), digest.hexdigest(), loss_chars, trained.hexdigest(), chars

    for batch in batches:
        rows = []
        for next_conv, example, start, end in zip(batch["conv_id"], batch["text"],
                                                  batch["loss_start"], batch["loss_end"]):
            if next_conv != conv:
                if conv is not None:
                    rows.append(summary())
                conv, trained, loss_chars, chars = next_conv, hashlib.sha256(), 0, 0
            reply = unescape(example[start:end])
            trained.update(reply.encode())
            text, loss_chars, chars = example, loss_chars + len(reply), chars + len(example)
        yield pd.DataFrame(rows, columns=SUMMARY_COLUMNS)
    if conv is not None:
        yield pd.DataFrame([summary()], columns=SUMMARY_COLUMNS)


SUMMARY_COLUMNS = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]


def check_chats(turns: DataFrame) -> DataFrame:
    """Format `turns` and read the examples back: per conversation the number and digest of
    its turns (role, newline, text, newline each), the length and digest of all trainable
    text, and the length of all examples."""
    return format_chats(turns).mapInPandas(
        _describe, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                   "loss_sha256 string, formatted_chars long")

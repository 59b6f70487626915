"""Rebuilds conversations from their event log and renders them as training text.

Each event belongs to a message of a conversation and has a sequence number:

* ``delta`` adds its text to the message, as streamed answers do,
* ``edit`` replaces what the message said so far,
* ``regenerate`` discards it, and the following deltas say it anew.
"""

from __future__ import annotations

import hashlib
import re

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"

# Strings that some chat template treats as control: <| opens ChatML marks, the others are Llama marks.
_CONTROL = r"(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """Puts a backslash into every control string, behind those that are there already."""
    return F.regexp_replace(text, r"([<\[])(\\*+)" + _CONTROL, r"$1\\$2$3")


_ESCAPED = re.compile(r"([<\[])\\(\\*)" + _CONTROL)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def final_messages(events: DataFrame) -> DataFrame:
    """``conv_id``, ``message``, ``role`` and ``text`` after all events.

    ``events`` has ``conv_id``, ``message`` (its place in the conversation),
    ``seq``, ``kind``, ``role`` and ``text``. Null texts add nothing, unknown
    kinds count as deltas, and events with equal numbers apply in order of kind
    and text. The last role named is the message's role.
    """
    event = F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"), "role")
    messages = events.groupBy("conv_id", "message").agg(F.array_sort(F.collect_list(event)).alias("events"))
    def restarts(e: Column) -> Column:
        return F.coalesce(e["kind"].isin("edit", "regenerate"), F.lit(False))

    last = F.array_max(F.transform("events", lambda e, i: F.when(restarts(e), i).otherwise(0)))
    kept = F.slice("events", last + 1, F.size("events"))
    text = F.array_join(F.transform(kept, lambda e: F.when(F.coalesce(e["kind"] == "regenerate", F.lit(False)), "").otherwise(e["text"])), "")
    role = F.element_at(F.filter(F.transform("events", lambda e: e["role"]), lambda r: r.isNotNull()), -1)
    role = F.when(F.exists("events", lambda e: e["role"].isNotNull()), role).otherwise("")
    return messages.select("conv_id", "message", role.alias("role"), text.alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """``conv_id``, ``formatted`` (the conversation as text) and ``loss_spans``.

    Turns are marked in ChatML, and control strings inside texts are escaped.
    The spans (code points, end exclusive) are the assistant's texts, the only
    part that training learns to write.
    """
    role = F.regexp_replace(F.regexp_replace("role", "%", "%25"), "\n", "%0A")
    head = F.concat(F.lit(START), escape(role), F.lit("\n"))
    turns = messages.select("conv_id", "message", "role", head.alias("head"), escape(F.col("text")).alias("body"))
    turn = F.concat("head", "body", F.lit(END))
    before = Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, -1)
    begin = F.coalesce(F.sum(F.length(turn).cast("long")).over(before), F.lit(0)) + F.length("head")
    span = F.when(F.col("role") == "assistant", F.struct(begin.alias("start"), (begin + F.length("body")).alias("end")))
    turns = turns.select("conv_id", "message", turn.alias("turn"), span.alias("span"))
    rows = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("message", "turn", "span"))).alias("turns"))
    return rows.select(
        "conv_id",
        F.array_join(F.transform("turns", lambda t: t["turn"]), "").alias("formatted"),
        F.filter(F.transform("turns", lambda t: t["span"]), lambda s: s.isNotNull()).alias("loss_spans"),
    )


def parse(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a rendered conversation."""
    turns = []
    for turn in formatted.split(END)[:-1]:
        role, _, text = turn.removeprefix(START).partition("\n")
        turns.append((unescape(role).replace("%0A", "\n").replace("%25", "%"), unescape(text)))
    return turns


def read_back(rendered: DataFrame) -> DataFrame:
    """Checks rendered conversations by reading them: the number of turns and
    of characters under the loss, and checksums of both texts."""

    @F.pandas_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string")
    def summary(formatted: pd.Series, loss_spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, spans in zip(formatted, loss_spans):
            turns = parse(text)
            loss = "".join(unescape(text[s["start"] : s["end"]]) for s in spans)
            said = "".join(f"{role}\n{said}\n" for role, said in turns)
            rows.append((len(turns), _sha256(said), len(loss), _sha256(loss)))
        return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256"])

    read = rendered.select("conv_id", F.length("formatted").cast("long").alias("formatted_chars"), summary("formatted", "loss_spans").alias("read"))
    return read.select("conv_id", "read.*", "formatted_chars")


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()

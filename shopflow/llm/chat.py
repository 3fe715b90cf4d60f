"""Formats conversations as training text and marks what the model learns from.

A template is any function from a list of ``(role, text)`` turns to a string.
What it does with a turn is found by watching it: it renders the first turn,
the first two and so on, and what each step adds is that turn's span. Rendering
the turn with one placeholder character for a text shows where in the span the
text lies. A template that changes what it wrote for earlier turns, as some do
to trim old answers, gives itself away because a rendering no longer begins
with the one before it; such conversations are marked and have no spans.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
PLACEHOLDER = "\ue000"

MARKS = {"user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>"), "system": ("[SYS]", "[/SYS]")}
OTHER, OTHER_END = "[ROLE]", "[/ROLE]"
_REST = r"(/?(?:INST\]|SYS\]|ROLE\]|s>))"
_TURN = re.compile("|".join(f"{re.escape(a)}(?P<{role}>.*?){re.escape(b)}" for role, (a, b) in MARKS.items())
                   + r"|\[ROLE\](?P<name>.*?)\[ROLE\](?P<other>.*?)\[/ROLE\]", re.DOTALL)


def escape(text: str) -> str:
    """Puts a backslash after the first character of each control string, and
    of each that already has some there, so none is left and all come back."""
    return re.sub(r"([<\[])(\\*)" + _REST, r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return re.sub(r"([<\[])\\(\\*)" + _REST, r"\1\2\3", text)


def instruction_template(turns: list[Turn]) -> str:
    """Marks each turn by role; roles without marks of their own are named."""
    parts = []
    for role, text in turns:
        start, end = MARKS.get(role, (f"{OTHER}{escape(role)}{OTHER}", OTHER_END))
        parts.append(start + escape(text) + end)
    return "".join(parts)


def read_turns(formatted: str) -> list[Turn]:
    """The turns that ``instruction_template`` wrote."""
    found = []
    for turn in _TURN.finditer(formatted):
        role = turn.lastgroup
        found.append((unescape(turn["name"]), unescape(turn["other"])) if role == "other" else (role, unescape(turn[role])))
    return found


def spans(turns: list[Turn], template: Callable[[list[Turn]], str]) -> tuple[str, list[dict] | None]:
    """The rendered conversation and where each turn and its text lie in it;
    None for the spans if the template rewrites earlier turns."""
    before, found = template([]), []
    for k, (role, _) in enumerate(turns):
        after = template(turns[:k + 1])
        probe = template([*turns[:k], (role, PLACEHOLDER)])
        place = probe.find(PLACEHOLDER, len(before))
        if not after.startswith(before) or not probe.startswith(before) or place < 0:
            return template(turns), None
        end = len(after) - (len(probe) - place - 1)
        found.append({"role": role, "start": len(before), "end": len(after), "text_start": place, "text_end": end})
        before = after
    return before, found


def format_conversations(conversations: DataFrame, template: Callable[[list[Turn]], str] = instruction_template) -> DataFrame:
    """One row per ``conv_id``: ``formatted``, ``rewrites_history`` and
    ``spans``, in characters from 0, of which those of assistant texts are what
    the model learns from.

    Turns are taken in the order of ``turn``, ties by role and text, and
    repeated rows stay. A NULL role or text is an empty one; turns without a
    number come first, and rows without a ``conv_id`` are one conversation. A
    conversation must fit into a task's memory, as its formatted text does.
    """
    kind = conversations.schema["conv_id"].dataType.simpleString()
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    span = "struct<role: string, start: long, end: long, text_start: long, text_end: long>"

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.list_(pa.struct([("role", pa.string()), *((x, pa.int64()) for x in ("start", "end", "text_start", "text_end"))]))
        for batch in batches:
            rows = [spans([(t["role"], t["text"]) for t in row.as_py()], template) for row in batch.column(1)]
            yield pa.record_batch({"conv_id": batch.column(0), "formatted": [text for text, _ in rows],
                                   "rewrites_history": [found is None for _, found in rows],
                                   "spans": pa.array([found for _, found in rows], kinds)})

    return grouped.mapInArrow(formatted, f"conv_id {kind}, formatted string, rewrites_history boolean, spans array<{span}>")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """What can be read back from each formatted conversation: the number and a
    digest of its turns, the length and a digest of all text that the model
    learns from, and the formatted length."""
    result = format_conversations(conversations)
    kind = conversations.schema["conv_id"].dataType.simpleString()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hexed = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in batches:
            rows = []
            for conv_id, text, found in zip(*(batch.column(k).to_pylist() for k in range(3))):
                turns = read_turns(text)
                loss = "".join(unescape(text[s["text_start"]:s["text_end"]]) for s in found if s["role"] == "assistant")
                rows.append({"conv_id": conv_id, "n_turns": len(turns), "turns_sha256": hexed("".join(f"{a}\n{b}\n" for a, b in turns)),
                             "loss_chars": len(loss), "loss_sha256": hexed(loss), "formatted_chars": len(text)})
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    return result.select("conv_id", "formatted", "spans").mapInArrow(
        digests, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")

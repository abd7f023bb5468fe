"""Chat formatting with any template, by rendering growing prefixes of a conversation.

The template is a black box: a function from turns to one string. Rendering each
prefix and comparing it with the one before shows where the last turn lies, and
whether the template changed what it had written earlier (some drop old
reasoning, or move a system prompt). Two renderings that differ in one character
of a turn's text show where that text lies within the turn. From these places
follows the loss mask: the texts of the assistant.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: str) -> str:
    """Break every ``<|`` with a backslash; texts that already look so get one more."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def marked_turns(turns: list[Turn]) -> str:
    """Each turn as start mark, role, line break, text, end mark, line break."""
    return "".join(
        f"{START}{escape(role.replace('%', '%25').replace(chr(10), '%0A'))}\n{escape(text)}{END}\n" for role, text in turns
    )


def parse_marked_turns(formatted: str) -> list[Turn]:
    """The turns that ``marked_turns`` made ``formatted`` from."""
    turns, done = [], 0
    for m in re.finditer(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", formatted, re.DOTALL):
        if m.start() != done:
            break
        done = m.end()
        turns.append((unescape(m[1]).replace("%0A", "\n").replace("%25", "%"), unescape(m[2])))
    if done != len(formatted):
        raise ValueError(f"no turn at character {done}")
    return turns


def render_with_spans(turns: list[Turn], template: Template) -> tuple[str, list[tuple[int, int] | None], int | None]:
    """(formatted conversation, place of each turn's text, first turn that changed earlier output).

    A turn whose output a later turn changed has no place. Places count code points.
    Each turn renders everything up to it three times, so the time grows with the
    square of the number of turns: seconds for a thousand turns, minutes for ten thousand.
    """
    before, spans, ends, rewriting = template([]), [], [], None
    for i, (role, text) in enumerate(turns):
        now = template(turns[: i + 1])
        if not now.startswith(before):
            rewriting = i if rewriting is None else rewriting
            same = len(os.path.commonprefix([before, now]))
            spans = [s if end <= same else None for s, end in zip(spans, ends, strict=True)]
        probe, other = (template([*turns[:i], (role, mark)]) for mark in "01")
        # The prefix is known to be equal as far as both outputs begin with ``before``.
        known = len(before) if probe.startswith(before) and other.startswith(before) else 0
        start = known + len(os.path.commonprefix([probe[known:], other[known:]]))
        if start == len(probe):
            spans.append(None)  # the template leaves this text out
        else:
            spans.append((start, len(now) - (len(probe) - start - 1)))
        ends.append(len(now))
        before = now
    return before, spans, rewriting


def _format(batches: Iterator[pa.RecordBatch], template: Template) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = {"formatted": [], "loss_spans": [], "rewriting_turn": []}
        for turns in batch.column("turns"):
            pairs = [(t["role"] or "", t["text"] or "") for t in turns.as_py()]
            formatted, spans, rewriting = render_with_spans(pairs, template)
            columns["formatted"].append(formatted)
            columns["loss_spans"].append([
                {"start": s[0], "end": s[1]} for s, (role, _) in zip(spans, pairs, strict=True) if s and role == "assistant"
            ])
            columns["rewriting_turn"].append(rewriting)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("conv_id"), pa.array(columns["formatted"], pa.string()),
                pa.array(columns["loss_spans"], pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                pa.array(columns["rewriting_turn"], pa.int32()),
            ],
            names=["conv_id", *columns],
        )


def format_conversations(turns: DataFrame, template: Template = marked_turns) -> DataFrame:
    """One formatted string for each conversation of ``turns`` (``conv_id, turn, role, text``).

    Turns are ordered by ``turn``, ties by role and text; repeated rows are
    repeated turns, and rows with a null ``conv_id`` are one conversation. Null
    roles and texts are empty. Returns ``conv_id, formatted, loss_spans`` (the
    assistant's texts in it, escaped as the template does) and ``rewriting_turn``
    (position of the first turn that made the template change earlier output).
    """
    ordered = F.array_sort(F.collect_list(F.struct("turn", "role", "text")))
    conversations = turns.groupBy("conv_id").agg(ordered.alias("turns"))
    return conversations.select(F.col("conv_id").cast("long").alias("conv_id"), "turns").mapInArrow(
        lambda batches: _format(batches, template),
        "conv_id long, formatted string, loss_spans array<struct<start:int,end:int>>, rewriting_turn int",
    )


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        turns, loss = [], []
        for formatted, spans in zip(batch.column("formatted"), batch.column("loss_spans"), strict=True):
            text = formatted.as_py()
            turns.append([{"role": role, "text": t} for role, t in parse_marked_turns(text)])
            loss.append("".join(unescape(text[s["start"] : s["end"]]) for s in spans.as_py()))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("conv_id"), batch.column("formatted"),
                pa.array(turns, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
                pa.array(loss, pa.string()),
            ],
            names=["conv_id", "formatted", "turns", "loss_text"],
        )


def read_conversations(formatted: DataFrame) -> DataFrame:
    """``turns`` and ``loss_text`` (what the loss mask covers, unescaped) of conversations formatted with marked turns."""
    return formatted.select("conv_id", "formatted", "loss_spans").mapInArrow(
        _read_back, "conv_id long, formatted string, turns array<struct<role:string,text:string>>, loss_text string"
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations, read them back and sum up what was read as lengths and digests."""
    read = read_conversations(format_conversations(turns))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )

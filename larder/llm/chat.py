"""Conversations as training text, in a template that can be read back without loss."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Opening and closing mark of each role's turns; any other role is named inside its turn.
MARKS = {"system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")}
OTHER = ("<<TURN>>", "<</TURN>>")
NAMED = "<<AS>>"
ROLE_OF = {opening: role for role, (opening, _) in MARKS.items()}
CLOSING = dict([*MARKS.values(), OTHER])
CONTROL = "|".join(re.escape(mark) for pair in [*MARKS.values(), OTHER, (NAMED,)] for mark in pair)
# A control string counts as one only without a backslash before it.
MARK = re.compile(rf"(\\*)({CONTROL})")

Turn = tuple[str, str]


def escape(text: str) -> str:
    return MARK.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return MARK.sub(lambda m: m[1][1:] + m[2], text)


def parse(text: str) -> list[tuple[str, str, int, int]]:
    """Role, text, and place of the text, of each turn of a formatted conversation.

    Grammar: turn = opening " " [role " <<AS>> "] text " " closing. Raises ValueError for anything else.
    """
    turns, at = [], 0
    marks = ((m.start(2), m[2]) for m in MARK.finditer(text) if not m[1])
    for begin, opening in marks:
        if begin != at or opening not in CLOSING:
            raise ValueError(f"no turn begins at {at}")
        start, role = begin + len(opening) + 1, ROLE_OF.get(opening)
        stop, mark = next(marks, (0, ""))
        if role is None and mark == NAMED:
            role = unescape(text[start : stop - 1])
            start = stop + len(NAMED) + 1
            stop, mark = next(marks, (0, ""))
        if mark != CLOSING[opening] or role is None or stop <= start:
            raise ValueError(f"the turn at {begin} does not end")
        turns.append((role, unescape(text[start : stop - 1]), start, stop - 1))
        at = stop + len(mark)
    if at != len(text):
        raise ValueError(f"no turn begins at {at}")
    return turns


def render_turn(role: str, text: str) -> str:
    opening, closing = MARKS.get(role, OTHER)
    name = "" if role in MARKS else f"{role} {NAMED} "
    return f"{opening} {name}{text} {closing}"


def format_turn(role: str, text: str) -> str:
    """The turn as it parses back to itself: plain if possible, or else with control strings escaped."""
    written = (role, text)
    while True:
        turn = render_turn(*written)
        try:
            if [read[:2] for read in parse(turn)] == [(role, text)]:
                return turn
        except ValueError:
            pass
        escaped = (role if role in MARKS else escape(written[0]), escape(written[1]))
        if escaped == written:
            raise ValueError("a turn can't be written so that it reads back")
        written = escaped


def format_conversations(turns: DataFrame, id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One training text for each conversation, with the places of what the model is to learn.

    Turns stand in order of ``turn`` (ties: by role, then text; null first). Each is rendered, parsed again and
    compared with its source, and its control strings are escaped where the two differ. A null text or role is
    empty. Repeated rows are turns of their own, rows without an id form one conversation, an empty table gives
    none, and other columns are not read. A conversation is one value, so it has to fit into a task's memory.

    Returns the id, ``formatted``, and ``loss_spans``: start and stop, in characters of ``formatted``, of each
    assistant text.
    """

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for conv_id, rows in zip(batch.column(0), batch.column(1)):
                formatted = "".join(format_turn(r["role"], r["text"]) for r in rows.as_py())
                spans = [{"start": start, "stop": stop} for role, _, start, stop in parse(formatted) if role == "assistant"]
                columns = [pa.array([conv_id.as_py()], conv_id.type), pa.array([formatted]), pa.array([spans], SPANS)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "formatted", "loss_spans"])

    empty = F.lit("")
    row = F.struct(F.col(turn).alias("turn"), F.coalesce(F.col(role), empty).alias("role"), F.coalesce(F.col(text), empty).alias("text"))
    whole = turns.select(F.col(id).alias("id"), row.alias("row")).groupBy("id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    kind = turns.schema[id].dataType.simpleString()
    return whole.mapInArrow(render, f"id {kind}, formatted string, loss_spans array<struct<start:bigint,stop:bigint>>").withColumnRenamed("id", id)


SPANS = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
DIGESTS = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


def conversation_digests(formatted: DataFrame, id: str = "conv_id") -> DataFrame:
    """What formatted conversations hold, read back from them: turns, and the text under the loss mask."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1), batch.column(2)):
                text = text.as_py()
                found = parse(text)
                turns = "".join(f"{role}\n{content}\n" for role, content, _, _ in found)
                loss = "".join(unescape(text[s["start"] : s["stop"]]) for s in spans.as_py())
                rows.append((len(found), hashlib.sha256(turns.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest(), len(text)))
            if rows:
                kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
                columns = [batch.column(0), *(pa.array(c, t) for c, t in zip(zip(*rows), kinds))]
                yield pa.RecordBatch.from_arrays(columns, [id, *(c.split()[0] for c in DIGESTS.split(", "))])

    kind = formatted.schema[id].dataType.simpleString()
    return formatted.select(id, "formatted", "loss_spans").mapInArrow(read, f"`{id}` {kind}, {DIGESTS}")

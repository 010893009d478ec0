"""Chats for training, rebuilt from their event logs.

A log holds messages and what happened to them afterwards: streamed pieces,
edits and regenerations. Folding a log gives the final messages, and each is
rendered into a template that marks turns and what the model is trained on.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<turn>", "</turn>"
TURN = re.compile(r"<turn>((?:[^\\\n]++|\\.)*+)\n((?:[^\\<]++|\\.|<(?!/?turn>))*+)</turn>\n", re.S)


def fold_events(events: DataFrame) -> DataFrame:
    """The final messages of all conversations, one row each.

    ``events`` has ``conv_id``, ``seq`` (order within the conversation),
    ``message_id``, ``event``, ``role`` and ``text``. A ``message`` event opens
    a message, ``delta`` adds to its text, and ``edit`` and ``regenerate``
    replace it, so that only later deltas still count. Returns ``conv_id``,
    ``seq`` (of the message's first event), ``message_id``, ``role`` (the first
    one given) and ``text``.

    Logs are partitioned by conversation and message, so that a conversation of
    any length is spread over tasks. Missing roles and texts count as empty, a
    missing ``seq`` comes first,
    events with equal ``seq`` are taken in the order of their event names and
    texts, and an unknown event fails the job.
    """
    known = F.col("event").isin("message", "delta", "edit", "regenerate")
    events = events.select(
        "conv_id", "seq", "message_id", "role", F.coalesce("text", F.lit("")).alias("text"),
        F.when(known, F.col("event")).otherwise(F.raise_error(F.concat(F.lit("unknown event: "), F.coalesce("event", F.lit("null"))))).alias("event"))
    # "delta" sorts before the others, which would replace it at the same place.
    log = F.sort_array(F.collect_list(F.struct("seq", (F.col("event") == "delta").alias("adds"), "event", "text")))
    folded = events.groupBy("conv_id", "message_id").agg(
        F.min("seq").alias("seq"), F.min_by("role", F.when(F.col("role").isNotNull(), F.struct("seq", "role"))).alias("role"), log.alias("log"))
    last_reset = F.array_max(F.transform("log", lambda e, i: F.when(~e["adds"], i).otherwise(0)))
    parts = F.transform(F.slice("log", last_reset + 1, F.size("log")), lambda e: e["text"])
    return folded.select("conv_id", "seq", "message_id", F.coalesce("role", F.lit("")).alias("role"),
                         F.array_join(parts, "").alias("text"))


def render(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Add each message's ``formatted`` text and its loss span.

    A conversation's training text is its ``formatted`` parts in the order of
    ``seq`` and ``message_id``. They stay separate rows, so that no
    conversation has to fit into one value. Backslashes and turn marks inside
    roles and texts are escaped with a backslash, and ``read_turn`` undoes it.
    ``loss_start`` and ``loss_end`` (characters within ``formatted``) cover the
    text of the trained role and are NULL for others.
    """
    escaped = lambda column, pattern: F.regexp_replace(column, pattern, r"\\$0")
    role, text = escaped("role", r"[\\\n]"), escaped("text", r"\\|</?turn>")
    head = F.concat(F.lit(START), role, F.lit("\n"))
    trained = F.col("role") == trained_role
    return messages.select(
        "*", F.concat(head, text, F.lit(f"{END}\n")).alias("formatted"),
        F.when(trained, F.length(head)).alias("loss_start"),
        F.when(trained, F.length(head) + F.length(text)).alias("loss_end"))


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of one rendered message."""
    turn = TURN.fullmatch(formatted)
    if not turn:
        raise ValueError("not a rendered turn")
    return unescape(turn[1]), unescape(turn[2])


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)

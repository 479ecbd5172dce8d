"""Chat formatting from event logs: fold each conversation's events into its final
messages, then render them as one training text with a loss mask.

A log has one row per event: ``conv_id``, ``seq``, ``event``, ``message_id``, ``role`` and
``text``. ``message`` opens a turn with its first text, ``delta`` appends streamed text,
``edit`` replaces the turn's text and ``regenerate`` discards it, so that later deltas
build it anew. An event changes the turn last opened under its ``message_id``, or the
turn last opened before it where that is null. Only built-in expressions are used, and
one shuffle by conversation serves every step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "### ", "</turn>\n"


def fold(events: DataFrame) -> DataFrame:
    """Final messages of each conversation: ``conv_id``, ``turn`` (from 0), ``role``, ``text``.

    Events are taken in order of ``seq``; equal ``seq`` are ordered by message, event,
    role and text, nulls first, so repeated rows stay separate events and reruns agree.
    Null text counts as empty. Changes that come before any turn is open have no effect.
    """
    log = events.select(
        "conv_id", "seq", "message_id", F.lower("event").alias("event"), "role", F.coalesce("text", F.lit("")).alias("text")
    )
    order = Window.partitionBy("conv_id").orderBy("seq", "message_id", F.col("event") != "message", "event", "role", "text")
    opened = F.when(F.col("event") == "message", F.col("at"))
    named = Window.partitionBy("conv_id", "message_id").orderBy("at")
    log = log.withColumn("at", F.row_number().over(order))
    log = log.withColumn("latest", F.last(opened, True).over(Window.partitionBy("conv_id").orderBy("at")))
    log = log.withColumn("named", F.last(opened, True).over(named))
    log = log.withColumn("turn", F.when(F.col("message_id").isNull(), F.col("latest")).otherwise(F.col("named")))
    parts = F.array_sort(F.collect_list(F.struct("at", "text")))
    restart = F.max(F.when(F.col("event") != "delta", F.col("at")))
    text = F.when(F.col("event") == "regenerate", F.lit("")).otherwise(F.col("text"))
    turns = (
        log.filter("turn is not null").withColumn("text", text).groupBy("conv_id", "turn")
        .agg(F.max(F.when(F.col("event") == "message", F.col("role"))).alias("role"), restart.alias("restart"), parts.alias("parts"))
    )
    kept = F.filter("parts", lambda p: p["at"] >= F.col("restart"))
    return turns.select("conv_id", "turn", "role", F.array_join(F.transform(kept, lambda p: p["text"]), "").alias("text"))


def escape(text: Column) -> Column:
    """Text in which neither turn mark can occur: a backslash follows each ``<`` and ``#``
    and doubles each backslash."""
    return F.replace(F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<"), F.lit("<\\")), F.lit("#"), F.lit("#\\"))


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.replace(F.replace(F.replace(text, F.lit("#\\"), F.lit("#")), F.lit("<\\"), F.lit("<")), F.lit("\\\\"), F.lit("\\"))


def render(turns: DataFrame, learn: str = "assistant") -> DataFrame:
    """One training text per conversation: ``conv_id``, ``formatted`` and ``loss_mask``.

    Each turn is ``### <role>``, a line feed, its escaped text and ``</turn>``. The mask
    lists what the loss covers, the texts of role ``learn``: the number of the turn, and
    start and length in characters within that rendered turn. A null role is written as
    empty.
    """
    role = F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit("#n"))
    head = F.concat(F.lit(OPEN), role, F.lit("\n"))
    turns = turns.select("conv_id", "turn", F.concat(head, escape(F.col("text")), F.lit(CLOSE)).alias("body"),
                         F.when(F.col("role") == learn, F.length(head)).alias("start"))
    packed = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "body", "start"))).alias("turns"))
    spans = F.transform("turns", lambda t, i: F.struct(
        i.alias("turn"), t["start"].alias("start"), (F.length(t["body"]) - t["start"] - len(CLOSE)).alias("length")))
    return packed.select("conv_id", F.array_join(F.transform("turns", lambda t: t["body"]), "").alias("formatted"),
                         F.filter(spans, lambda s: s["start"].isNotNull()).alias("loss_mask"))


def parse(rendered: DataFrame) -> DataFrame:
    """Read training texts back: adds ``turns`` (role and text of each) and ``learned``, the
    text under the loss mask."""
    bodies = F.split("formatted", CLOSE)
    read = rendered.withColumn("bodies", F.slice(bodies, 1, F.size(bodies) - 1))
    role = lambda b: unescape(F.replace(F.substring_index(F.substring(b, len(OPEN) + 1, 2147483647), "\n", 1), F.lit("#n"), F.lit("\n")))
    text = lambda b: unescape(F.substring(b, F.locate("\n", b) + 1, F.length(b)))
    spans = F.transform("loss_mask", lambda s: unescape(F.substring(F.get("bodies", s["turn"]), s["start"] + 1, s["length"])))
    return read.withColumns({
        "turns": F.transform("bodies", lambda b: F.struct(role(b).alias("role"), text(b).alias("text"))),
        "learned": F.array_join(spans, ""),
    }).drop("bodies")


def conversation_events(turns: DataFrame) -> DataFrame:
    """Stored turns (``conv_id``, ``turn``, ``role``, ``text``) as a log in which each row opens a message."""
    return turns.select("conv_id", F.col("turn").alias("seq"), F.lit("message").alias("event"),
                        F.lit(None).cast("string").alias("message_id"), "role", "text")


def digests(rendered: DataFrame) -> DataFrame:
    """Size and digests of each training text, all read back from it: the turns, the text
    under the loss mask and the length."""
    read = parse(rendered)
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Fold, render and read back all conversations of a table of turns."""
    return digests(render(fold(conversation_events(turns))))

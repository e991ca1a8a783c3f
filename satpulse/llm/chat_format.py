"""Render chats as text with marked turns, checked by reading them back.

Every turn becomes ``<|im_start|>role\\ntext<|im_end|>\\n``.  A deterministic parser reads the
result back.  Where the turns it finds differ from the source, because a text holds control
strings of its own, those texts are escaped and the chat is rendered again.  Everything runs in
Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Line break inside a role; ``<|`` cannot come from an escaped text.
_BREAK = "<|n|>"


def escape(text: Column) -> Column:
    """``text`` without any ``<|``: a backslash more in each ``<|``, ``<\\|``, ``<\\\\|`` and so on."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def render(turns: Column) -> Column:
    """The chat as text, from an array of structs with ``role`` and ``text``."""
    return F.array_join(
        F.transform(turns, lambda t: F.concat(F.lit(START), t["role"], F.lit("\n"), t["text"], F.lit(END + "\n"))), ""
    )


def parse(formatted: Column) -> Column:
    """The turns of a rendered chat, with the place of each text in characters.

    A piece that doesn't start with a start mark, or holds another mark, gives a null turn.
    """

    def turn(piece: Column) -> Column:
        head = F.substring_index(piece, "\n", 1)
        own = F.substring(piece, F.length(head) + 2, F.length(piece))
        marks = F.regexp_count(piece, F.lit(r"<\|im_(start|end)\|>"))
        sound = piece.startswith(START) & (marks == 1) & F.contains(piece, F.lit("\n"))
        role = unescape(F.replace(F.substring(head, F.lit(len(START) + 1), F.length(head)), F.lit(_BREAK), F.lit("\n")))
        return F.when(sound, F.struct(role.alias("role"), unescape(own).alias("text"), (F.length(head) + 1).alias("skip"), F.length(own).alias("length")))

    pieces = F.split(formatted, r"<\|im_end\|>\n")
    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def _plain(turns: Column) -> Column:
    return F.transform(turns, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))


def _escaped(turns: Column) -> Column:
    return F.transform(
        turns,
        lambda t: F.struct(
            F.replace(escape(t["role"]), F.lit("\n"), F.lit(_BREAK)).alias("role"), escape(t["text"]).alias("text")
        ),
    )


def format_chats(rows: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` of ``rows`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``formatted`` is the rendered chat, and ``loss_mask`` lists the character ranges that a model
    learns from: the texts of the assistant.  Turns are ordered by ``turn``, null first, then by
    role and text; repeated rows stay.  A null role or text is empty, and null is a chat of its
    own.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = rows.groupBy("conv_id").agg(_plain(F.array_sort(F.collect_list(turn))).alias("turns"))
    first = chats.withColumn("formatted", render(F.col("turns")))
    same = F.coalesce(_plain(parse(F.col("formatted"))) == F.col("turns"), F.lit(False))
    checked = first.withColumn("formatted", F.when(same, F.col("formatted")).otherwise(render(_escaped(F.col("turns")))))
    return checked.select("conv_id", "formatted").withColumn("loss_mask", loss_mask(parse(F.col("formatted"))))


def loss_mask(parsed: Column) -> Column:
    """Character ranges of the assistant's texts, from the parsed turns of a chat."""

    def add(acc: Column, t: Column) -> Column:
        start = acc["at"] + t["skip"]
        span = F.struct(start.alias("start"), (start + t["length"]).alias("stop"))
        masks = F.when(t["role"] == "assistant", F.concat(acc["masks"], F.array(span))).otherwise(acc["masks"])
        return F.struct((start + t["length"] + len(END) + 1).alias("at"), masks.alias("masks"))

    none = F.array().cast("array<struct<start:int,stop:int>>")
    return F.aggregate(parsed, F.struct(F.lit(0).alias("at"), none.alias("masks")), add, lambda acc: acc["masks"])


def chat_report(rows: DataFrame) -> DataFrame:
    """Sizes and digests of the chats, all read back from the rendered text and its loss mask."""
    chats = format_chats(rows).withColumn("turns", parse(F.col("formatted")))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    formatted = F.col("formatted")
    learned = F.array_join(
        F.transform("loss_mask", lambda m: unescape(F.substring(formatted, m["start"] + 1, m["stop"] - m["start"]))), ""
    )
    return chats.withColumn("learned", learned).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )

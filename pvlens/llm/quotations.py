"""Rebuild conversations from messages that quote what they answer.

Each line's quote level is the number of ``>`` before it.  The lines a message quotes are
hashed without case and punctuation and looked up among what earlier messages wrote
themselves.  So is the quoted text together with the first turns that it quotes in turn,
which tells apart messages that wrote the same.  The nearest quote level that leads to a
message, there the longest context, and then the most quoted letters give the one answered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pvlens.llm.stored import stored

_MARKS = r"^(?:>[ \t]?)++"
#: Quoted turns that are looked up together with a message's own text, one by one.
CONTEXT_TURNS = 3


def quote_level(line: Column) -> Column:
    """How many quote marks stand before the line."""
    return F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 0), "[^>]", ""))


def without_quotes(text: Column) -> Column:
    """What the message adds to the lines it quotes."""
    return F.btrim(F.array_join(F.filter(_lines(text), lambda line: ~line.startswith(">")), "\n"), F.lit(" \t\r\n"))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), r"\r?\n")


def _plain(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def _passage(text: Column, level: Column, context: Column) -> Column:
    return F.struct(level.cast("int").alias("level"), context.cast("int").alias("context"), _plain(text).alias("words"))


def _passages(lines: Column, level) -> Column:
    """Level and words of each line."""
    return F.transform(lines, lambda line: _passage(line, level(line), F.lit(0)))


def _contexts(lines: Column) -> Column:
    """The text without quotes, with one quoted turn, with two and so on, and as a whole.

    ``context`` is twice the number of quoted turns, and one more where that is all the text.
    """
    depth = F.array_max(F.transform(lines, quote_level))
    until = lambda turns: F.array_join(F.filter(lines, lambda line: quote_level(line) <= turns), "\n")
    parts = [F.when(depth >= n, _passage(until(n), F.lit(1), F.lit(2 * n))) for n in range(CONTEXT_TURNS + 1)]
    return F.array(*parts, F.when(depth > 0, _passage(F.array_join(lines, "\n"), F.lit(1), 2 * depth + 1)))


def answered_messages(messages: DataFrame) -> DataFrame:
    """``message_id`` and ``reply_to`` of the messages whose quotes lead to an earlier one."""
    lines = _lines(F.col("text"))
    own = F.filter(lines, lambda line: ~line.startswith(">"))
    quoted = F.filter(lines, lambda line: line.startswith(">"))
    inner = F.transform(quoted, lambda line: F.regexp_replace(line, r"^>[ \t]?", ""))
    one = lambda _: F.lit(1)
    worded = lambda *passages: F.explode(F.array_distinct(F.filter(F.concat(*passages), lambda p: p.words != ""))).alias("passage")
    key = F.xxhash64("passage.context", "passage.words").alias("hash")

    #: A passage that several messages wrote belongs to the first, so a common line links each quote once.
    holders = (
        messages.select("sent", "message_id", worded(_passages(own, one), _contexts(lines)))
        .groupBy(key).agg(F.min(F.struct("sent", "message_id")).alias("holder"))
    )
    quotes = messages.select("sent", "message_id", worded(_passages(quoted, quote_level), _contexts(inner))).select(
        "sent", "message_id", "passage.level", "passage.context", F.length("passage.words").alias("letters"), key
    )
    return (
        quotes.join(holders, "hash").where(F.col("holder") < F.struct("sent", "message_id"))
        .groupBy("message_id", F.col("holder.message_id").alias("reply_to"))
        .agg(F.min("level").alias("level"), F.max("context").alias("context"), F.sum("letters").alias("letters"))
        .groupBy("message_id").agg(F.max(F.struct(-F.col("level"), "context", "letters", "reply_to")).alias("best"))
        .select("message_id", "best.reply_to")
    )


def first_messages(replies: DataFrame) -> DataFrame:
    """``message_id``, ``reply_to``, the ``root`` its replies lead back to, and the ``depth`` below it.

    Every round doubles how far back each message looks.  Messages that answer each
    other in a circle, as repeated ids can make them, are roots.
    """
    steps = F.when(F.col("reply_to").isNotNull(), 1).otherwise(0)
    links = stored(replies.select("*", F.coalesce("reply_to", "message_id").alias("root"), steps.alias("depth"), steps.alias("more")), "replies")
    moving, before = links.where("more > 0").count(), None
    while moving not in (0, before):
        above = links.select(F.col("message_id").alias("root"), F.col("root").alias("higher"), F.col("depth").alias("more"))
        moved = links.where("more > 0").drop("more").join(above, "root").select(
            "message_id", "reply_to", F.col("higher").alias("root"), (F.col("depth") + F.col("more")).alias("depth"), "more"
        )
        links = stored(links.where("more = 0").union(moved), "replies")
        before, moving = moving, links.where("more > 0").count()
    circle = F.col("more") > 0
    return links.select(
        "message_id", F.when(~circle, F.col("reply_to")).alias("reply_to"),
        F.when(circle, F.col("message_id")).otherwise(F.col("root")).alias("root"), F.when(circle, 0).otherwise(F.col("depth")).alias("depth"),
    )


def conversations_from_quotes(messages: DataFrame) -> DataFrame:
    """Every message without its quotes, placed in its conversation.

    Reads ``message_id``, ``sent`` (any orderable type) and ``text``; other columns are
    left out.  Returns ``conversation_id`` (the message that began it), ``depth`` (0 for
    that one), ``message_id``, ``reply_to`` and ``text``.  Sorted by conversation, depth
    and id, every message comes after the one it answers.  A message that quotes nothing
    known begins a conversation; so does one with a null id or time.  Rows that repeat
    an id take the same place, which the quotes of all of them decide.
    """
    messages = messages.select("message_id", "sent", "text")
    dated = messages.where("message_id IS NOT NULL AND sent IS NOT NULL")
    ids = messages.where("message_id IS NOT NULL").select("message_id").distinct()
    replies = ids.join(answered_messages(dated), "message_id", "left")
    placed = first_messages(replies)
    return messages.join(placed, "message_id", "left").select(
        F.coalesce("root", "message_id").alias("conversation_id"), F.coalesce("depth", F.lit(0)).alias("depth"), "message_id",
        "reply_to", without_quotes(F.col("text")).alias("text"),
    )

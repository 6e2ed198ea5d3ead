"""Conversations from messages that quote one another.

A reply marks what it quotes with ``>`` at the start of the line, and quotes within quotes with
more of them. Quoted passages are normalised, hashed and looked up among the passages that
earlier messages wrote themselves, which gives each reply the message it answers. Messages are
then put in reply order, each with its own words only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.llm.storage import stored
from platewise.operators.numbering import number_rows

# Passages are matched in chunks of so many rows.
CHUNK_ROWS = 10_000
_QUOTE = r"^((?:[ \t]*>)+)"
# What mail programs write above a quote, over one or two lines: English, German, French, Spanish.
_INTRODUCTION = (r"(?m)^((?:[ \t]*>)*+)[ \t]*+(?:On|Am|Le|El) [^\n]{1,200}?(?:\n\1[ \t]*+[^\n]{0,200}?)?"
                 r"(?:wrote|schrieb[^\n:]{0,200}|a écrit|escribió) ?:[ \t\r]*+\n(?:\1[ \t\r]*+\n)?(?=\1[ \t]*+>)")


def _leveled(text: Column) -> Column:
    """The lines of a text as structs of quote level and text without the quote marks.

    A line that introduces a quote ("On Monday Ann wrote:") belongs to no one's words and is left out.
    """
    def line(x: Column) -> Column:
        marks = F.regexp_extract(x, _QUOTE, 1)
        return F.struct(F.length(F.regexp_replace(marks, r"[^>]", "")).alias("level"),
                        F.regexp_replace(x, _QUOTE + " ?", "").alias("body"))
    return F.transform(F.split(F.regexp_replace(F.coalesce(text, F.lit("")), _INTRODUCTION, ""), r"\r?\n"), line)


def own_text(text: Column) -> Column:
    """What a message says itself: its lines without any quote mark."""
    lines = F.filter(_leveled(text), lambda x: x["level"] == 0)
    return F.regexp_replace(F.array_join(F.transform(lines, lambda x: x["body"]), "\n"), r"^\s+|\s+$", "")


def passages(messages: DataFrame) -> DataFrame:
    """(scope, message_id, sent, level, passage, size): the paragraphs of each quote level.

    Lines of one level belong together even if an answer stands between them; blank lines
    divide them into paragraphs. A passage is the hash of a paragraph in lower case with single spaces.
    """
    levels = F.array_distinct(F.transform("lines", lambda x: x["level"]))
    of_level = lambda n: F.array_join(F.transform(F.filter("lines", lambda x: x["level"] == n),
                                                  lambda x: F.trim(x["body"])), "\n")
    return (messages.select("scope", "message_id", "sent", _leveled(F.col("text")).alias("lines"))
            .select("scope", "message_id", "sent", "lines", F.explode(levels).alias("level"))
            .select("scope", "message_id", "sent", "level",
                    F.explode(F.split(of_level(F.col("level")), r"\n\s*\n")).alias("paragraph"))
            .select("scope", "message_id", "sent", "level",
                    F.trim(F.lower(F.regexp_replace("paragraph", r"\s+", " "))).alias("paragraph"))
            .filter(F.col("paragraph") != "")
            .select("scope", "message_id", "sent", "level", F.xxhash64("paragraph").alias("passage"),
                    F.length("paragraph").alias("size")))


def last_writers(found: DataFrame) -> DataFrame:
    """The quotes among ``passages``, each with ``writer``: the latest message that wrote the passage before.

    ``writer`` is (sent, message_id), or null if nobody did. Rows without a date or an id have no
    place in the order. Sorted rows are dealt out in chunks, and each chunk takes over the last writer
    of the chunks before, so a passage that very many messages repeat is no burden to a single task.
    """
    writes = F.col("level") == 0
    dated = found.filter(F.col("sent").isNotNull() & F.col("message_id").isNotNull())
    # At one time quotes come before writers, which are then not earlier.
    rows = stored(number_rows(dated, [F.col("scope"), F.col("passage"), F.col("sent"), writes, F.col("message_id")],
                              "place", spread_ties=True)
                  .withColumn("chunk", F.floor(F.col("place") / CHUNK_ROWS))
                  .withColumn("written", F.when(writes, F.struct("sent", "message_id"))), "written-passages")
    in_chunk = Window.partitionBy("scope", "passage", "chunk").orderBy("place")
    before = Window.partitionBy("scope", "passage").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = stored(rows.groupBy("scope", "passage", "chunk").agg(F.max("written").alias("written"))
                     .withColumn("carried", F.max("written").over(before)).filter("carried IS NOT NULL")
                     .select(F.col("scope").alias("of"), F.col("passage").alias("known"), F.col("chunk").alias("into"),
                             "carried"), "carried-writers")
    quoted = rows.withColumn("last", F.max("written").over(in_chunk)).filter(~writes)
    same = F.col("scope").eqNullSafe(F.col("of")) & (F.col("passage") == F.col("known")) & (F.col("chunk") == F.col("into"))
    return (quoted.join(carried, same, "left")
            .select("scope", "message_id", "sent", "level", "passage", "size",
                    F.coalesce("last", "carried").alias("writer")))


def link_replies(messages: DataFrame) -> DataFrame:
    """(message_id, parent_id) for each message that quotes an earlier one of its scope.

    A quoted passage belongs to the latest earlier message that wrote it. Of several messages quoted,
    the one with the lowest quote level is answered, then the one with the longest passage, then the latest.
    Where an id was used at several times, the first one counts for all of its rows, so links only ever
    lead back in time.
    """
    first = (messages.filter("message_id IS NOT NULL").groupBy(F.col("message_id").alias("of"))
             .agg(F.min("sent").alias("first")))
    found = passages(messages)
    dated = found.join(first, found["message_id"] == first["of"]).withColumn("sent", F.col("first"))
    return (last_writers(stored(dated.drop("of", "first"), "passages"))
            .filter(F.col("writer.message_id") != F.col("message_id"))
            .groupBy("message_id")
            .agg(F.max(F.struct(-F.col("level"), "size", "writer.sent", "writer.message_id"))["message_id"]
                 .alias("parent_id")))


def reply_order(messages: DataFrame, links: DataFrame) -> DataFrame:
    """(message_id, parent_id, thread_id, depth): each message's first message, and how far it is.

    Every message points to its parent, then to its parent's parent, and so on in doubled
    steps, so a chain of n replies takes about log2 n rounds. Messages that have reached
    their first message sit out the rounds that longer chains still need.
    """
    ids = messages.filter(F.col("message_id").isNotNull()).select("message_id").distinct()
    moving = stored(ids.join(links, "message_id", "left")
                    .select("message_id", "parent_id", F.coalesce("parent_id", "message_id").alias("thread_id"),
                            F.col("parent_id").isNotNull().cast("int").alias("depth"),
                            F.col("parent_id").isNotNull().alias("moves")), "threads")
    settled = moving.filter(~F.col("moves"))
    moving = moving.filter("moves")
    while moving.take(1):
        ahead = settled.union(moving).filter("depth > 0").select(
            F.col("message_id").alias("at"), F.col("thread_id").alias("next"), F.col("depth").alias("steps"))
        step = stored(moving.join(ahead, moving["thread_id"] == ahead["at"], "left")
                      .select("message_id", "parent_id", F.coalesce("next", "thread_id").alias("thread_id"),
                              (F.col("depth") + F.coalesce("steps", F.lit(0))).alias("depth"),
                              F.col("next").isNotNull().alias("moves")), "threads")
        settled, moving = settled.union(step.filter(~F.col("moves"))), step.filter("moves")
    return settled.drop("moves")


def build_conversations(messages: DataFrame) -> DataFrame:
    """Reply-ordered conversations of (scope, message_id, sent, role, text), one row per message.

    Returns thread_id (the first message), turn (from 0 in reply order), message_id, parent_id,
    depth, role and content, the message's own words. An answer always comes after what it
    answers; answers to one depth come as they were sent. Messages that quote nothing known
    start a conversation. Rows without an id are left out, as nothing can name them; rows that
    share an id share its turn. A null text is empty.
    """
    sent = messages.groupBy("message_id").agg(F.min("sent").alias("sent"))
    order = reply_order(messages, link_replies(messages)).join(sent, "message_id")
    # Only ids are sorted; the words join them afterwards.
    numbered = number_rows(order, [F.col("thread_id"), F.col("depth"), F.col("sent"), F.col("message_id")], "place")
    firsts = numbered.groupBy("thread_id").agg(F.min("place").alias("first"))
    turns = numbered.join(firsts, "thread_id").withColumn("turn", F.col("place") - F.col("first"))
    return (messages.select("message_id", "role", own_text(F.col("text")).alias("content"))
            .join(turns, "message_id")
            .select("thread_id", "turn", "message_id", "parent_id", "depth", "role", "content"))

"""Conversations from messages that quote each other, linked by what they quote.

Quoted lines start with one ``>`` per level.  Own and quoted passages are normalised
and hashed; a quoted passage points to the last message before that wrote it, so
greetings that many messages share do not tie their conversations together.  A message
answers the one that wrote most of what it quotes at the lowest level.  Chains of
answers are followed by doubling, each only until it reaches its first message.  The
result holds each message's own words only, in the order of the replies.
"""

from __future__ import annotations

import re

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from growthlens.functions.ordering import range_position
from growthlens.llm.components import cut_lineage
from growthlens.session import ship_package

_QUOTE = re.compile(r"((?:[ \t]?>)+)[ \t]?(.*)")
_SAID = re.compile(r"On .{1,200} wrote:\s*")


def quote_levels(text: str) -> list[tuple[int, list[str]]]:
    """The passages of a message in order: quote level (0: the author's own) and lines.

    The line that introduces a quotation belongs to no passage.
    """
    out: list[tuple[int, list[str]]] = []
    for line in text.splitlines():
        m = _QUOTE.fullmatch(line)
        level, words = (m[1].count(">"), m[2]) if m else (0, line)
        if level and out and out[-1][0] < level and out[-1][1] and _SAID.fullmatch(out[-1][1][-1]):
            out[-1][1].pop()
        if not out or out[-1][0] != level:
            out.append((level, []))
        out[-1][1].append(words)
    return [(level, lines) for level, lines in out if any(x.strip() for x in lines)]


def _keys(lines: list[str]) -> dict[int, int]:
    """Hash and size of a normalised passage and of each of its lines."""
    return {xxhash.xxh64_intdigest(x) - (1 << 63): len(x) for part in [" ".join(lines), *lines] if (x := " ".join(part.lower().split()))}


def _passages(batches):
    for batch in batches:
        found = [(i, *part) for i, t in zip(batch["message_id"].to_pylist(), batch["text"].to_pylist())
                 for part in dict.fromkeys((level, k, n) for level, lines in quote_levels(t or "") for k, n in _keys(lines).items())]
        columns = zip(*found) if found else [()] * 4
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64()))],
                              ["message_id", "level", "key", "size"])


def _own_words(batches):
    for batch in batches:
        own = ["\n".join("\n".join(lines).strip() for level, lines in quote_levels(t or "") if level == 0) for t in batch["text"].to_pylist()]
        yield pa.record_batch([batch["message_id"], pa.array(own, pa.string())], ["message_id", "text"])


def last_authors(parts: DataFrame) -> DataFrame:
    """Each quoted passage of ``parts`` with ``parent_id``, the last message before it that wrote that passage.

    parts: ``message_id``, ``level``, ``key``, ``size`` and ``block``, which numbers ranges of
    ``message_id`` in rising order.  A passage that very many messages share is searched
    block by block, so no task holds all its rows.
    """
    wrote = F.max(F.when(F.col("level") == 0, F.col("message_id")))
    earlier = Window.partitionBy("key", "block").orderBy("message_id").rangeBetween(Window.unboundedPreceding, -1)
    blocks = Window.partitionBy("key").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = (parts.groupBy("key", "block").agg(wrote.alias("last"))
              .select("key", "block", F.max("last").over(blocks).alias("before")))
    return (parts.withColumn("near", wrote.over(earlier)).filter("level > 0").join(before, ["key", "block"])
            .withColumn("parent_id", F.coalesce("near", "before")).filter("parent_id is not null")
            .select("message_id", "level", "size", "parent_id"))


def first_messages(links: DataFrame) -> DataFrame:
    """Per linked message the first one of its chain, ``top``, and the number of ``steps`` to it.

    links: ``message_id`` and a smaller ``parent_id``.
    """
    answered = links.select(F.col("message_id").alias("parent_id"), F.lit(True).alias("open"))
    chains = cut_lineage(links.join(answered, "parent_id", "left").select(
        "message_id", F.col("parent_id").alias("top"), F.lit(1).cast("long").alias("steps"), F.coalesce("open", F.lit(False)).alias("open")))
    while chains.filter("open").limit(1).count():
        above = chains.toDF("top", "next", "more", "on")
        longer = chains.filter("open").join(above, "top").select("message_id", "next", F.col("steps") + F.col("more"), "on")
        chains = cut_lineage(chains.filter("not open").union(longer))
    return chains.drop("open")


def conversations(messages: DataFrame) -> DataFrame:
    """Every message in its conversation, without quotations.

    messages: ``message_id`` (long, rising in the order of sending) and ``text``; other
    columns are ignored, and of rows that repeat an identifier one is used.  Returns
    ``conversation_id`` (its first message), ``position`` (from 0), ``message_id``,
    ``parent_id`` (null for a first message), ``depth`` and ``text``.  A message that
    quotes nothing known starts a conversation; a null text counts as empty.  Messages
    without an identifier have no place in the order and are left out.
    """
    ship_package(messages.sparkSession)
    rows = messages.filter("message_id is not null").select("message_id", "text").dropDuplicates(["message_id"])
    found = rows.mapInArrow(_passages, "message_id long, level int, key long, size long")
    parts = cut_lineage(found.repartitionByRange("message_id").withColumn("block", F.spark_partition_id()))
    likely = last_authors(parts).groupBy("message_id", "parent_id").agg(F.min("level").alias("level"), F.sum("size").alias("size"))
    parents = likely.groupBy("message_id").agg(F.max(F.struct(-F.col("level"), "size", "parent_id"))["parent_id"].alias("parent_id"))
    links = cut_lineage(parents)
    chains = first_messages(links)
    own = rows.mapInArrow(_own_words, "message_id long, text string")
    out = (own.join(links, "message_id", "left").join(chains, "message_id", "left")
           .select(F.coalesce("top", "message_id").alias("conversation_id"), "message_id", "parent_id",
                   F.coalesce("steps", F.lit(0)).alias("depth"), "text"))
    return range_position(out, ["message_id"], ["conversation_id"]).select(
        "conversation_id", "position", "message_id", "parent_id", "depth", "text")

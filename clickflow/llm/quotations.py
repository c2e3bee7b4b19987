"""Conversations rebuilt from the passages that messages quote.

A reply carries the text it answers behind ``>`` marks, and what that answered behind further ones.
Passages are brought to one form and hashed.  A message answers the latest earlier one that wrote what
it quotes; the text quoted behind two marks tells equal passages in different places apart.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.llm.components import stored

_MARKS = re.compile(r"(?:\s?>)*", re.ASCII)
_LINE_ENDS = re.compile(r"\r\n|\r|\n")
_PASSAGE = pa.struct([("level", pa.int32()), ("hash", pa.int64()), ("answers", pa.int64()), ("size", pa.int32())])


def _passage(lines: list[str]) -> tuple[int | None, int]:
    """Hash and length of a passage in lower case with single spaces; no hash without any text."""
    plain = " ".join(" ".join(lines).lower().split())
    digest = blake2b(plain.encode("utf-8", "replace"), digest_size=8).digest()
    return (int.from_bytes(digest, "little", signed=True) if plain else None), len(plain)


def read_message(text: str) -> tuple[str, list[tuple[int, int, int | None, int]]]:
    """A message's own text, and its passages: level, hash, hash of what it answers, and length.

    The level is 0 for own text and 1 for quoted text.  Each paragraph is a passage, and so is all text of
    a level together.  A paragraph answers the last one before it that has one more mark.
    """
    levels: list[list[str]] = [[], [], []]
    paragraphs: list[tuple[int, list[str]]] = []
    open_level = None
    for line in _LINE_ENDS.split(text):
        marks = _MARKS.match(line).group()
        level, rest = marks.count(">"), line[len(marks):]
        if level < 3:
            levels[level].append(rest if level else line)
        if not rest.strip():
            open_level = None
        elif level == open_level:
            paragraphs[-1][1].append(rest)
        else:
            paragraphs.append((level, [rest]))
            open_level = level
    whole = [_passage(lines) for lines in levels]
    found = {(level, whole[level][0], whole[level + 1][0], whole[level][1]) for level in range(2)}
    last: dict[int, int | None] = {}
    for level, lines in paragraphs:
        last[level], size = _passage(lines)
        if level < 2:
            found.add((level, last[level], last.get(level + 1), size))
    return "\n".join(levels[0]), [p for p in found if p[1] is not None]


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        read = [read_message(t or "") for t in batch.column("text").to_pylist()]
        passages = [[dict(zip(("level", "hash", "answers", "size"), p)) for p in found] for _, found in read]
        yield pa.record_batch([batch.column("message_id"), batch.column("author"), batch.column("span"), pa.array([own for own, _ in read], pa.string()),
                               pa.array(passages, pa.list_(_PASSAGE))], ["message_id", "author", "span", "own", "passages"])


def _answered(messages: DataFrame) -> DataFrame:
    """``message_id`` and ``parent`` of the messages whose quotations are found in an earlier one.

    The latest earlier message with a passage is looked up within its span of ids and, failing that,
    in the spans before, so a passage that very many messages hold is spread over tasks.
    """
    each = messages.select("message_id", "span", F.explode("passages").alias("p")).select("message_id", "span", "p.*")
    # Every passage is looked up by itself and together with what it answers.
    keys = F.array(F.struct(F.col("hash").alias("key"), F.lit(False).alias("placed")),
                   F.struct(F.xxhash64("hash", F.coalesce("answers", F.lit(0))).alias("key"), F.lit(True).alias("placed")))
    each = each.withColumn("k", F.explode(keys)).select("*", "k.*").drop("k")
    written = F.when(F.col("level") == 0, F.col("message_id"))
    before = Window.partitionBy("key", "span").orderBy("message_id").rangeBetween(Window.unboundedPreceding, -1)
    asked = each.withColumn("near", F.max(written).over(before)).filter("level = 1")
    spans = each.filter("level = 0").groupBy("key", "span").agg(F.max("message_id").alias("last"))
    marks = spans.unionByName(each.filter("level = 1").select("key", "span", F.lit(None).cast("long").alias("last")).distinct())
    marks = marks.groupBy("key", "span").agg(F.max("last").alias("last"))
    earlier = marks.select("key", "span", F.max("last").over(
        Window.partitionBy("key").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)).alias("far"))
    found = asked.join(earlier, ["key", "span"]).withColumn("parent", F.coalesce("near", "far")).filter("parent is not null")
    best = F.struct(F.col("placed") & F.col("answers").isNotNull(), "size", "placed", "parent")
    return found.groupBy("message_id").agg(F.max(best).alias("best")).select("message_id", "best.parent")


def _reply_levels(links: DataFrame) -> DataFrame:
    """``message_id``, ``root`` and ``level`` (links up to the root) from ``message_id`` and ``parent``.

    Each round doubles the distance that a message looks up.  Messages that have met their root are
    settled and take no further part but as an answer to others.
    """
    settled = links.filter("parent is null").select("message_id", F.col("message_id").alias("root"), F.lit(0).cast("long").alias("level"))
    looking = links.filter("parent is not null").select("message_id", F.col("parent").alias("root"), F.lit(1).cast("long").alias("level"))
    while True:
        above = settled.withColumn("done", F.lit(True)).union(looking.withColumn("done", F.lit(False)))
        above = above.select(F.col("message_id").alias("above"), F.col("root").alias("top"), F.col("level").alias("more"), "done")
        further = stored(looking.join(above, looking.root == above.above)
                         .select("message_id", F.col("top").alias("root"), (F.col("level") + F.col("more")).alias("level"), "done"),
                         "reply-levels")
        settled = settled.union(further.filter("done").drop("done"))
        looking = further.filter("not done").drop("done")
        if looking.isEmpty():
            return settled


def link_quotations(messages: DataFrame) -> DataFrame:
    """Reply-ordered conversations: each message without quotations, with what it answers.

    ``messages`` has ``message_id`` (unique, growing with time), ``author`` and ``text``.  Returns
    ``conversation_id`` (the id of its first message), ``level`` (replies between the two),
    ``message_id``, ``parent``, ``author`` and ``text``; in order of the first three columns a
    conversation reads in order of its replies.  When several earlier messages fit a quotation, one that
    answers the same text is preferred, and then the latest.  A message whose quotation comes from
    elsewhere begins a conversation, as do null and empty texts.  Rows without an id are left out; of
    repeated ids the smallest text counts.
    """
    one = (messages.filter("message_id is not null").groupBy(F.col("message_id").cast("long").alias("message_id"))
           .agg(F.min(F.struct(F.col("text").cast("string").alias("text"), F.col("author").cast("string").alias("author"))).alias("row"))
           .select("message_id", "row.*"))
    spans = one.repartitionByRange("message_id").withColumn("span", F.spark_partition_id())
    passage = "struct<level:int,hash:long,answers:long,size:int>"
    read = stored(spans.mapInArrow(_read, f"message_id long, author string, span int, own string, passages array<{passage}>"), "quotations")
    linked = stored(read.join(_answered(read), "message_id", "left")
                    .select("message_id", "author", F.trim("own").alias("text"), "parent"), "linked-messages")
    return (linked.join(_reply_levels(linked), "message_id")
            .select(F.col("root").alias("conversation_id"), "level", "message_id", "parent", "author", "text"))

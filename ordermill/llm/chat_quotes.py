"""Replies that quote earlier messages, turned into threads without quotes.

Lines that start with ``>`` are quotations; each further ``>`` is one level
deeper.  The normalised text of every quoted line and paragraph is hashed and
looked up among those that earlier messages of the conversation wrote
themselves.  A message replies to the one that most of its outermost quotations
come from; where those are unknown, the next level decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.stored import stored

_MARKS = re.compile(r"[ \t]*>(?:[ \t]*>)*[ \t]?")
#: Turns whose links one task follows by itself.
BLOCK = 4096


def split_quotes(text: str | None) -> tuple[str, list[tuple[int, str]]]:
    """The text without quoted lines, and the quoted ones as (level, line).  Only line feeds end a line."""
    own, quoted = [], []
    for line in (text or "").split("\n"):
        if marks := _MARKS.match(line):
            quoted.append((marks.group().count(">"), line[marks.end():]))
        else:
            own.append(line)
    return "\n".join(own).strip(), quoted


def normal(line: str) -> str:
    return " ".join(line.lower().split())


def passages(lines: list[str]) -> list[str]:
    """The normalised lines, and each paragraph of several lines as one, so that a text wrapped anew is still known."""
    out, paragraph = [], []
    for line in [*map(normal, lines), ""]:
        if line:
            out.append(line)
            paragraph.append(line)
        else:
            if len(paragraph) > 1:
                out.append(" ".join(paragraph))
            paragraph = []
    return out


def starts(links: DataFrame) -> DataFrame:
    """Where the chain of links from each turn ends: conv_id, turn, ``start``.

    ``links`` has conv_id, turn and ``back``, an earlier turn, once for each
    turn.  A task follows the links inside a block of turns; only chains that
    leave their block are joined further, each round doubling how far they see.
    """
    def follow(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for conv_id, block, found in zip(frame["conv_id"], frame["block"], frame["found"]):
                start = {}
                for link in found:
                    start[link["turn"]] = start.get(link["back"], link["back"])
                out += [(conv_id, turn, s, s // BLOCK < block) for turn, s in start.items()]
            yield pd.DataFrame(out, columns=["conv_id", "turn", "start", "open"])

    blocks = (links.groupBy("conv_id", F.floor(F.col("turn") / BLOCK).alias("block"))
              .agg(F.array_sort(F.collect_list(F.struct("turn", "back"))).alias("found")))
    seen = stored(blocks.mapInPandas(follow, "conv_id long, turn long, start long, open boolean"), "chains")
    while not seen.filter("open").isEmpty():
        further = seen.select("conv_id", F.col("turn").alias("start"), F.col("start").alias("before"), F.col("open").alias("more"))
        moved = (seen.filter("open").join(further, ["conv_id", "start"], "left")
                 .select("conv_id", "turn", F.coalesce("before", "start").alias("start"), F.coalesce("more", F.lit(False)).alias("open")))
        seen = stored(seen.filter("not open").union(moved), "chains")
    return seen.drop("open")


def threads(messages: DataFrame) -> DataFrame:
    """Every message with ``content`` (its own words), ``reply_to``, ``thread`` and ``branch``, all turns of its conversation, and quote counts.

    ``messages`` needs conv_id, turn, role and text; other columns are ignored.
    Sorted by conv_id, thread, branch and turn, the rows are the conversation in
    reply order: the first reply to a message continues its branch, and every
    later one starts a branch, named by its turn.  ``reply_to`` is null where
    nothing known is quoted; such a message starts a thread.  The outermost
    level with a known quotation decides, so a reply to a missing message joins
    the thread of what that one quoted.  A line that several earlier messages
    wrote belongs to the first of them, and the earliest message wins a tie.
    ``quoted_lines`` counts quotations of any level, ``deepest`` is their
    highest level.  A null text is empty.  Rows that repeat a turn are all kept;
    links lead to the turn.  No messages give no rows.
    """
    def parse(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            parts = [split_quotes(t) for t in frame.pop("text")]
            frame["content"] = [own for own, _ in parts]
            frame["own_lines"] = [passages(own.split("\n")) for own, _ in parts]
            frame["quotes"] = [[{"level": level, "line": x} for level in sorted({at for at, _ in quoted})
                                for x in passages([line for at, line in quoted if at == level])] for _, quoted in parts]
            frame["quoted_lines"] = [len(quoted) for _, quoted in parts]
            frame["deepest"] = [max((level for level, _ in quoted), default=0) for _, quoted in parts]
            yield frame

    schema = ("conv_id long, turn long, role string, content string, own_lines array<string>, quotes array<struct<level: long, line: string>>, quoted_lines long, deepest long")
    rows = stored(messages.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), F.col("role").cast("string").alias("role"),
                                  F.col("text").cast("string").alias("text")).mapInPandas(parse, schema), "messages")
    # one row per line and conversation, however often it is repeated
    origins = rows.select("conv_id", "turn", F.explode("own_lines").alias("line")).groupBy("conv_id", F.xxhash64("line").alias("line")).agg(F.min("turn").alias("origin"))
    quotes = rows.select("conv_id", "turn", F.inline("quotes")).groupBy("conv_id", "turn", "level", F.xxhash64("line").alias("line")).agg(F.count("*").alias("n"))
    votes = quotes.join(origins, ["conv_id", "line"]).filter("origin < turn").groupBy("conv_id", "turn", "level", "origin").agg(F.sum("n").alias("n"))
    replies = stored(votes.groupBy("conv_id", "turn").agg(F.min(F.struct("level", (-F.col("n")).alias("fewest"), "origin"))["origin"].alias("back")), "replies")
    first = replies.groupBy("conv_id", "back").agg(F.min("turn").alias("turn"))
    links = (replies.join(starts(replies).withColumnRenamed("start", "thread"), ["conv_id", "turn"])
             .join(starts(first).withColumnRenamed("start", "branch"), ["conv_id", "turn"], "left"))
    return (rows.join(links, ["conv_id", "turn"], "left")
            .select("conv_id", F.coalesce("thread", "turn").alias("thread"), F.coalesce("branch", "turn").alias("branch"), "turn", "role", "content",
                    F.col("back").alias("reply_to"), "quoted_lines", "deepest"))

"""Turning reply trees into training conversations.

Messages point to the message they answer.  Iterated self-joins enumerate every path
from a root to a leaf: tables of ancestors 1, 2, 4, 8 ... steps up are joined with
themselves to build the next, then applied from the largest to the smallest, so a path
of n messages takes about 2 log n joins.  The branches of a tree are ranked by score, and
each chosen path is written as one conversation with the spans the loss applies to.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from buildscope.llm.corpus import stored

START, END, BREAK = "<|im_start|>", "<|im_end|>", "<|nl|>"
LEARNED_ROLE = "assistant"


def escape(text: str) -> str:
    """Make ``<|`` impossible by putting a backslash after the ``<``; see ``unescape``."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """Exact inverse of ``escape``."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def write_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """Format (role, text) turns; also the (start, end) characters of the learned texts."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head = f"{START}{escape(role).replace(chr(10), BREAK)}\n"
        body = escape(text)
        if role == LEARNED_ROLE:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, f"{END}\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Exact inverse of ``write_turns``."""
    turns = []
    for piece in formatted.split(START)[1:]:
        role, _, body = piece.partition("\n")
        turns.append((unescape(role.replace(BREAK, "\n")), unescape(body[:-len(END) - 1])))
    return turns


def reply_paths(messages: DataFrame) -> DataFrame:
    """Every root-to-leaf path of ``messages(message_id, parent_id)``.

    Returns (leaf_id, message_id, up): each message of the path that ends in the leaf,
    ``up`` steps above it.  A message whose parent is null or missing is a root.
    Messages that answer each other in a loop, and the replies to them, have no
    root and are on no path.  message_id must be unique and not null.
    """
    nodes = messages.select("message_id", "parent_id")
    present = nodes.select(F.col("message_id").alias("parent_id"))
    step = stored(nodes.join(present, "parent_id").select(
        F.col("message_id").alias("low"), F.col("parent_id").alias("high")), "replies")
    leaves = nodes.select("message_id").join(step.select(F.col("high").alias("message_id")),
                                             "message_id", "left_anti")
    ladder, edges, reach = [], step.count(), 1
    while edges and reach <= edges:  # no path in a tree is longer than its edges
        ladder.append(step)
        step = stored(step.alias("a").join(step.alias("b"), F.col("a.high") == F.col("b.low"))
                      .select("a.low", "b.high"), "ancestors")
        reach *= 2
        if step.isEmpty():
            break
    else:
        leaves = leaves.join(step.select(F.col("low").alias("message_id")), "message_id", "left_anti")
    paths = leaves.select(F.col("message_id").alias("leaf_id"), "message_id", F.lit(0).alias("up"))
    for power in range(len(ladder) - 1, -1, -1):
        higher = paths.join(ladder[power], F.col("message_id") == F.col("low")).select(
            "leaf_id", F.col("high").alias("message_id"), (F.col("up") + (1 << power)).alias("up"))
        paths = stored(paths.unionByName(higher), "paths")
    return paths


def _format(turns: pa.Array) -> pa.Array:
    out = []
    for conversation in turns.to_pylist():
        text, spans = write_turns([(t["role"] or "", t["text"] or "") for t in conversation])
        out.append({"formatted": text, "loss_spans": [{"start": a, "end": b} for a, b in spans]})
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    return pa.array(out, pa.struct([("formatted", pa.string()), ("loss_spans", pa.list_(span))]))


def format_reply_trees(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The best ``branches`` paths of each reply tree, each as one conversation.

    ``messages`` has message_id, parent_id, role, text and score.  Branches are ranked by
    their mean score (null counts as 0), then length, then leaf id.  Returns root_id,
    leaf_id, branch (from 1), n_turns, formatted and loss_spans (character offsets of
    the assistant texts in ``formatted``).  Null roles and texts count as empty.  See
    ``reply_paths`` for roots and loops; an empty table gives an empty result.
    """
    turns = (reply_paths(messages).join(messages.select("message_id", "role", "text", "score"), "message_id")
             .groupBy("leaf_id").agg(
                 F.max_by("message_id", "up").alias("root_id"),
                 F.avg(F.coalesce("score", F.lit(0.0))).alias("score"), F.count(F.lit(1)).alias("n_turns"),
                 F.sort_array(F.collect_list(F.struct((-F.col("up")).alias("at"), "role", "text"))).alias("turns")))
    rank = F.row_number().over(Window.partitionBy("root_id").orderBy(
        F.desc("score"), F.desc("n_turns"), "leaf_id"))
    chosen = turns.withColumn("branch", rank).where(F.col("branch") <= branches)
    return chosen.withColumn("out", F.arrow_udf(
        _format, "formatted string, loss_spans array<struct<start:int,end:int>>")(F.col("turns"))).select(
        "root_id", "leaf_id", "branch", "n_turns", "out.formatted", "out.loss_spans")


def threads_of_turns(turns: DataFrame) -> DataFrame:
    """Messages of linear conversations ``(conv_id, turn, role, text)``, as reply trees.

    Each row answers the row before it by turn; ties are ordered by role and text, and
    null turns come first.  message_id is a struct of conv_id and the place from 0.
    """
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")) - 1
    placed = turns.select("conv_id", "role", "text", place.alias("place"))
    return placed.select(
        F.struct("conv_id", "place").alias("message_id"),
        F.when(F.col("place") > 0, F.struct("conv_id", (F.col("place") - 1).alias("place"))).alias("parent_id"),
        "role", "text", F.lit(0.0).alias("score"))


def _digest(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = []
    for text, marks in zip(texts.to_pylist(), spans.to_pylist()):
        learned = "".join(unescape(text[m["start"]:m["end"]]) for m in marks)
        turns = read_turns(text)
        said = "".join(f"{role}\n{body}\n" for role, body in turns)
        rows.append({"n_turns": len(turns), "turns_sha256": hashlib.sha256(said.encode()).hexdigest(),
                     "loss_chars": len(learned), "loss_sha256": hashlib.sha256(learned.encode()).hexdigest(),
                     "formatted_chars": len(text)})
    return pa.array(rows, pa.struct([
        ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
        ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]))


def digest_conversations(formatted: Column, loss_spans: Column) -> Column:
    """Read formatted conversations back and digest what they hold.

    Struct of n_turns, turns_sha256 (role, newline, text, newline for each turn),
    loss_chars and loss_sha256 (all text under the loss spans) and formatted_chars.
    """
    return F.arrow_udf(_digest, "n_turns long, turns_sha256 string, loss_chars long, "
                                "loss_sha256 string, formatted_chars long")(formatted, loss_spans)

"""Training conversations from trees of replies.

People answer a message in several ways, so messages form trees.  Every way from
a first message down to an unanswered one is a possible conversation.  The ways
are found by joining the reply table with itself: each join doubles the distance
over which a message knows its forerunner, so even a thread of a million replies
takes twenty joins.  The best ways of a tree are written in a chat template.

Template: each turn is ``<turn role>``, the text and ``</turn>``, then a line feed.
Backslashes and angle brackets within roles and texts are escaped, so no text
can open or close a turn, and every text can be read back exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtide.llm.store import stored

_ESCAPES = {"\\": "\\\\", "<": "\\l", ">": "\\g"}
_PLAIN = {escape: char for char, escape in _ESCAPES.items()}
_TURN = re.compile(r"<turn ([^<>]*)>([^<>]*)</turn>\n")


class Turn(NamedTuple):
    role: str
    text: str


def escape(text: str) -> str:
    return re.sub(r"[\\<>]", lambda found: _ESCAPES[found[0]], text)


def unescape(text: str) -> str:
    return re.sub(r"\\.", lambda found: _PLAIN[found[0]], text)


def write_turns(turns: list[Turn], learned: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """The conversation in the template, and its loss mask: the places of all ``learned`` texts."""
    parts, mask, at = [], [], 0
    for role, text in turns:
        opening, body = f"<turn {escape(role)}>", escape(text)
        if role == learned:
            mask.append((at + len(opening), at + len(opening) + len(body)))
        parts += [opening, body, "</turn>\n"]
        at += len(opening) + len(body) + len("</turn>\n")
    return "".join(parts), mask


def read_turns(conversation: str) -> list[Turn]:
    """The turns of a conversation in the template; anything between turns is an error."""
    turns, at = [], 0
    for found in _TURN.finditer(conversation):
        if found.start() != at:
            break
        turns.append(Turn(unescape(found[1]), unescape(found[2])))
        at = found.end()
    if at != len(conversation):
        raise ValueError(f"no turn at character {at} of a conversation")
    return turns


def reply_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The best root-to-leaf paths of every tree of ``messages(tree_id, message_id, parent_id, score)``.

    Returns tree_id, leaf_id, branch (from 1), branch_score, message_id and steps (0
    at the leaf), one row per message of a path.  Branches rank by the sum of
    their messages' scores, then by leaf_id; null scores count as 0.  A message
    whose parent is null or missing starts a tree's path.  Message ids must be
    unique within a tree.  Replies in a circle are an error.
    """
    nodes = messages.select("tree_id", "message_id", F.coalesce("score", F.lit(0)).cast("double").alias("total"), "parent_id")
    parents = nodes.select("tree_id", F.col("message_id").alias("parent_id"), F.lit(True).alias("known"))
    state = stored(nodes.join(parents, ["tree_id", "parent_id"], "left").select(
        "tree_id", "message_id", "total", F.when(F.col("known"), F.col("parent_id")).alias("up")), "replies")
    answered = state.where("up is not null").select("tree_id", F.col("up").alias("message_id"))
    leaves = state.select("tree_id", "message_id").join(answered, ["tree_id", "message_id"], "left_anti")

    # ``up`` is the forerunner 2^k replies above, and ``total`` the score of all messages before it.
    levels, n = [], state.count()
    while not (climbing := state.where("up is not null")).isEmpty():
        if 1 << len(levels) > n:
            raise ValueError("messages that answer each other in a circle")
        levels.append(climbing.select("tree_id", "message_id", "up"))
        above = state.select("tree_id", F.col("message_id").alias("up"), F.col("total").alias("more"), F.col("up").alias("next"))
        state = stored(climbing.join(above, ["tree_id", "up"]).select(
            "tree_id", "message_id", (F.col("total") + F.col("more")).alias("total"), F.col("next").alias("up")).union(state.where("up is null")), "replies")

    best = Window.partitionBy("tree_id").orderBy(F.desc("total"), "message_id")
    paths = leaves.join(state, ["tree_id", "message_id"]).withColumn("branch", F.row_number().over(best)).where(
        F.col("branch") <= branches).select(
        "tree_id", F.col("message_id").alias("leaf_id"), "branch", F.col("total").alias("branch_score"), "message_id", F.lit(0).alias("steps"))
    for k, jumps in reversed(list(enumerate(levels))):
        here = F.struct("message_id", "steps")
        there = F.struct(F.col("up").alias("message_id"), (F.col("steps") + (1 << k)).alias("steps"))
        paths = paths.join(jumps, ["tree_id", "message_id"], "left").select(
            "tree_id", "leaf_id", "branch", "branch_score",
            F.explode(F.when(F.col("up").isNull(), F.array(here)).otherwise(F.array(here, there))).alias("m")).select(
            "tree_id", "leaf_id", "branch", "branch_score", "m.*")
    return paths


def _written(learned: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [write_turns([Turn(t["role"], t["text"]) for t in turns.as_py()], learned) for turns in batch.column("turns")]
            yield batch.drop_columns(["turns"]).append_column("conversation", pa.array([x[0] for x in found], pa.string())).append_column(
                "loss_mask", pa.array([[{"start": a, "end": b} for a, b in x[1]] for x in found],
                                      pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))))
    return run


def format_reply_trees(messages: DataFrame, branches: int = 1, learned: str = "assistant") -> DataFrame:
    """The best ``branches`` ways through every reply tree as conversations.

    ``messages`` has tree_id, message_id, parent_id, role, text and score; see
    ``reply_paths`` for how ways are found and ranked.  Returns tree_id, branch,
    branch_score, conversation and loss_mask, the places (start, end) of all texts of
    the ``learned`` role, in characters.  Null roles and texts count as empty.
    """
    said = messages.select("tree_id", "message_id", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = reply_paths(messages, branches).join(said, ["tree_id", "message_id"]).groupBy("tree_id", "branch", "branch_score").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("steps")).alias("place"), "role", "text"))).alias("turns"))
    kind = messages.schema["tree_id"].dataType.simpleString()
    return turns.mapInArrow(_written(learned), f"tree_id {kind}, branch int, branch_score double, conversation string, "
                                               "loss_mask array<struct<start:int,end:int>>")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("conversation").to_pylist()
        turns = [[turn._asdict() for turn in read_turns(text)] for text in texts]
        learned = [unescape("".join(text[x["start"]:x["end"]] for x in mask)) for text, mask in zip(texts, batch.column("loss_mask").to_pylist())]
        yield batch.append_column("turns", pa.array(turns, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))).append_column(
            "learned_text", pa.array(learned, pa.string()))


def read_conversations(conversations: DataFrame) -> DataFrame:
    """``conversations`` with turns (role, text) and learned_text, the text under the loss mask, both unescaped."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in conversations.schema.fields)
    return conversations.mapInArrow(_read, f"{columns}, turns array<struct<role:string,text:string>>, learned_text string")


def chains(turns: DataFrame) -> DataFrame:
    """Plain conversations ``turns(conv_id, turn, role, text)`` as reply trees with one branch each.

    Rows follow one another by turn; those of equal turn by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = turns.select(F.col("conv_id").alias("tree_id"), F.row_number().over(order).alias("message_id"), "role", "text")
    return numbered.withColumn("parent_id", F.col("message_id") - 1).withColumn("score", F.lit(0.0))

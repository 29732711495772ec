"""Conversations from reply trees, formatted for training."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.session import shared_dir

START, END, LINE = "<|im_start|>", "<|im_end|>", "<|line|>"
LEARNED_ROLE = "assistant"
_KEY = ["tree_id", "message_id"]


def escape(text: str | None) -> str:
    """The text with a backslash put into whatever could be taken for a control
    string: ``<|`` becomes ``<\\|``, and one more is added where some are."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text or "")


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def format_turns(turns: list[tuple[str | None, str | None]]) -> tuple[str, list[int], list[int]]:
    """The conversation as one string, and where the texts to learn begin and
    end in it. Null roles and texts count as empty."""
    parts, starts, ends, at = [], [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role).replace('\n', LINE)}\n", escape(text)
        if role == LEARNED_ROLE:
            starts.append(at + len(head))
            ends.append(at + len(head) + len(body))
        parts += [head, body, END, "\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(parts), starts, ends


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of every turn of a formatted conversation."""
    turns = []
    for turn in formatted.split(START)[1:]:
        role, _, text = turn.partition("\n")
        turns.append((unescape(role.replace(LINE, "\n")), unescape(text[: text.rindex(END)])))
    return turns


def learned_texts(formatted: str, starts: list[int], ends: list[int]) -> list[str]:
    """The texts under the loss mask, as they were before formatting."""
    return [unescape(formatted[start:end]) for start, end in zip(starts, ends)]


def as_replies(conversations: DataFrame) -> DataFrame:
    """Reply trees of plain conversations: each row answers the one before it,
    by turn, then role and text. Needs conv_id, turn, role and text."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    at = F.row_number().over(order).cast("long")
    return conversations.select(F.col("conv_id").alias("tree_id"), at.alias("message_id"), "role", "text").select(
        *_KEY,
        F.when(F.col("message_id") > 1, F.col("message_id") - 1).alias("parent_id"),
        "role",
        "text",
        F.lit(0.0).alias("score"),
    )


def best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """(tree_id, leaf_id, place, role, text): the messages on the best paths.

    ``messages`` has tree_id, message_id, parent_id, role, text and score, each
    message once. A path runs from a root, whose parent is null or missing, to
    a message without replies. Paths rank by mean score (null counts as 0),
    then smaller leaf; ``place`` counts from 0 at the leaf. Messages that answer
    each other in a circle have no root and are on no path. Messages without a
    tree_id form a tree of their own.

    Every turn doubles the distance over which messages know their ancestors,
    so a thread of n messages takes log2(n) self-joins.
    """
    shared_dir(messages.sparkSession)
    # A null in a struct equals another one, in joins too.
    messages = messages.withColumn("tree_id", F.struct("tree_id"))
    nodes = messages.select(*_KEY, "parent_id", F.coalesce("score", F.lit(0.0)).alias("score"))
    known = nodes.select("tree_id", F.col("message_id").alias("parent_id"), F.lit(True).alias("there"))
    reach = (
        nodes.join(known, ["tree_id", "parent_id"], "left")
        .select(*_KEY, F.when(F.col("there"), F.col("parent_id")).alias("up"), "score", F.lit(1).cast("long").alias("length"))
        .checkpoint()
    )
    longest = reach.groupBy("tree_id").count().agg(F.max("count")).first()[0] or 0
    jumps = []
    while reach.where("up is not null").limit(1).count() and 1 << len(jumps) <= longest:
        jumps.append(reach.select(*_KEY, "up"))
        further = reach.select(
            "tree_id", F.col("message_id").alias("up"), F.col("up").alias("next"), F.col("score").alias("more"), F.col("length").alias("by")
        )
        reach = (
            reach.join(further, ["tree_id", "up"], "left")
            .select(
                *_KEY,
                F.col("next").alias("up"),
                (F.col("score") + F.coalesce("more", F.lit(0.0))).alias("score"),
                (F.col("length") + F.coalesce("by", F.lit(0))).alias("length"),
            )
            .checkpoint()
        )
    parents = nodes.select("tree_id", F.col("parent_id").alias("message_id")).distinct()
    leaves = reach.where("up is null").join(parents, _KEY, "left_anti")
    rank = F.row_number().over(Window.partitionBy("tree_id").orderBy(F.desc(F.col("score") / F.col("length")), "message_id"))
    path = leaves.withColumn("rank", rank).where(F.col("rank") <= branches)
    path = path.select(*_KEY, F.col("message_id").alias("leaf_id"), F.lit(0).cast("long").alias("place"))
    for step, jump in reversed(list(enumerate(jumps))):
        here = F.struct("message_id", "place")
        there = F.struct(F.col("up").alias("message_id"), (F.col("place") + (1 << step)).alias("place"))
        stops = F.when(F.col("up").isNull(), F.array(here)).otherwise(F.array(here, there))
        path = path.join(jump, _KEY, "left").select("tree_id", "leaf_id", F.inline(stops))
    return path.join(messages.select(*_KEY, "role", "text"), _KEY).select("tree_id.tree_id", "leaf_id", "place", "role", "text")


def format_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """(tree_id, leaf_id, formatted, loss_starts, loss_ends): one conversation
    per chosen path, which has to fit into memory as the string that it is."""

    @F.pandas_udf("formatted string, loss_starts array<int>, loss_ends array<int>")
    def write(paths: pd.Series) -> pd.DataFrame:
        rows = [format_turns([(turn["role"], turn["text"]) for turn in path]) for path in paths]
        return pd.DataFrame(rows, columns=["formatted", "loss_starts", "loss_ends"])

    turn = F.struct((-F.col("place")).alias("from_root"), "role", "text")
    return (
        best_branches(messages, branches)
        .groupBy("tree_id", "leaf_id")
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .select("tree_id", "leaf_id", write("turns").alias("chat"))
        .select("tree_id", "leaf_id", "chat.*")
    )

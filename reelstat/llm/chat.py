"""Format reply trees as conversations: one per chosen path from the first message to a last reply."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from reelstat.functions.shipping import ship_package
from reelstat.llm.tables import written

START, END = "### ", "</turn>"
TURN = re.compile(r"### ([^\n]*):\n((?:[^\\<]|\\.|<(?!/turn>))*+)</turn>\n", re.S)


def escape(text: str) -> str:
    """Put a backslash before every backslash and control string."""
    return re.sub(r"\\|###|</turn>", lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return re.sub(r"\\(\\|###|</turn>)", r"\1", text)


def format_turns(turns: list[tuple[str, str]], learn: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """The conversation as one text, and the spans of the texts that a loss covers (code points, end exclusive)."""
    out, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role).replace('\n', '\\n')}:\n", escape(text)
        if role == learn:
            spans.append((at + len(head), at + len(head) + len(body)))
        out += [head, body, END, "\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(out), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation."""
    role = re.compile(r"\\(\\|###|</turn>|n)")
    return [(role.sub(lambda r: "\n" if r[1] == "n" else r[1], m[1]), unescape(m[2])) for m in TURN.finditer(formatted)]


def reply_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """``tree_id, branch, depth, role, text`` of the ``branches`` best paths of every reply tree.

    ``messages`` has ``tree_id, message_id, parent_id, role, text, score``. A
    message without a parent in its tree starts paths, one without replies
    ends one. Paths rank by their mean score (null: 0), ties by the last
    message's id. Joins of the table with itself double the known ancestors
    each round, so a thread of n messages takes log2(n) rounds. Exact copies
    of a message count once; messages in a loop or below one have no path. Messages with a
    null ``tree_id`` form one tree.
    """
    # As a field of a struct, a null id equals another one in joins.
    nodes = written(messages.select(F.struct("tree_id").alias("tree_id"), "message_id", "parent_id", "role", "text", "score").dropDuplicates(["tree_id", "message_id"]), "messages")
    ids = nodes.select("tree_id", F.col("message_id").alias("parent_id"))
    up = written(nodes.join(ids, ["tree_id", "parent_id"]).select("tree_id", F.col("message_id").alias("node"), F.col("parent_id").alias("above")), "ancestors")
    largest = nodes.groupBy("tree_id").count().agg(F.max("count")).first()[0] or 0
    ups = [up]
    while not ups[-1].isEmpty() and 1 << len(ups) - 1 < largest:
        further = ups[-1].select("tree_id", F.col("node").alias("above"), F.col("above").alias("next"))
        ups.append(written(ups[-1].join(further, ["tree_id", "above"]).select("tree_id", "node", F.col("next").alias("above")), "ancestors"))
    # More ancestors than messages: these lie in a loop or below one.
    rooted = nodes.select("tree_id", F.col("message_id").alias("node")).join(ups[-1], ["tree_id", "node"], "left_anti")
    leaves = rooted.join(up.select("tree_id", F.col("above").alias("node")), ["tree_id", "node"], "left_anti")
    path = leaves.select("tree_id", F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("back"))
    for k, up in enumerate(ups[:-1]):
        path = written(path.unionByName(path.join(up, ["tree_id", "node"]).select("tree_id", "leaf", F.col("above").alias("node"), (F.col("back") + (1 << k)).alias("back"))), "paths")
    full = path.join(nodes.withColumnRenamed("message_id", "node"), ["tree_id", "node"])
    rank = F.row_number().over(W.partitionBy("tree_id").orderBy(F.desc("worth"), "leaf"))
    ranked = full.groupBy("tree_id", "leaf").agg(F.avg(F.coalesce("score", F.lit(0.0))).alias("worth"), F.max("back").alias("length")).withColumn("branch", rank)
    chosen = full.join(ranked.filter(F.col("branch") <= branches), ["tree_id", "leaf"])
    return chosen.select("tree_id.tree_id", "branch", (F.col("length") - F.col("back")).alias("depth"), "role", "text")


def format_trees(messages: DataFrame, branches: int = 1, learn: str = "assistant") -> DataFrame:
    """``tree_id, branch, formatted, loss``: the chosen paths of :func:`reply_paths` as texts with loss spans.

    Each turn reads ``### role:``, its text and ``</turn>``; control strings
    inside texts are escaped and :func:`read_turns` restores them. Null roles
    and texts are empty; a null ``tree_id`` stays null.
    """

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            done = [format_turns([(t["role"], t["text"]) for t in turns], learn) for turns in part["turns"]]
            yield part[["tree_id", "branch"]].assign(formatted=[f for f, _ in done], loss=[[{"start": a, "end": b} for a, b in s] for _, s in done])

    ship_package()
    turn = F.struct("depth", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    paths = reply_paths(messages, branches).groupBy("tree_id", "branch").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    # As text, since pandas would round large ids next to a null one.
    rows = paths.withColumn("tree_id", F.col("tree_id").cast("string")).mapInPandas(run, "tree_id string, branch int, formatted string, loss array<struct<start: long, end: long>>")
    return rows.withColumn("tree_id", F.col("tree_id").cast("long"))


def threads(conversations: DataFrame) -> DataFrame:
    """Plain conversations (``conv_id, turn, role, text``) as trees in which each row replies to the one before it; rows with a null ``conv_id`` are one conversation."""
    number = F.row_number().over(W.partitionBy("conv_id").orderBy("turn", "role", "text")).cast("long")
    rows = conversations.select("conv_id", "role", "text", number.alias("message_id"))
    return rows.select(F.col("conv_id").alias("tree_id"), "message_id", (F.col("message_id") - 1).alias("parent_id"), "role", "text", F.lit(0.0).alias("score"))


def read_back(formatted: DataFrame) -> DataFrame:
    """Check columns read from formatted conversations alone: digests of their turns and of the text under the loss."""

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            turns = [read_turns(f) for f in part["formatted"]]
            loss = ["".join(unescape(f[s["start"] : s["end"]]) for s in spans) for f, spans in zip(part["formatted"], part["loss"], strict=True)]
            yield pd.DataFrame({
                "tree_id": part["tree_id"],
                "n_turns": [len(t) for t in turns],
                "turns": ["".join(f"{role}\n{text}\n" for role, text in t) for t in turns],
                "loss": loss,
                "formatted_chars": [len(f) for f in part["formatted"]],
            })

    ship_package()
    rows = formatted.withColumn("tree_id", F.col("tree_id").cast("string")).mapInPandas(run, "tree_id string, n_turns long, turns string, loss string, formatted_chars long")
    return rows.select(F.col("tree_id").cast("long"), "n_turns", F.sha2("turns", 256).alias("turns_sha256"), F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")

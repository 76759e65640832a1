"""Chat transcripts from reply trees, with built-in DataFrame functions only.

Messages name the message they answer.  Repeated self-joins follow the replies
up from every leaf: each round doubles the number of steps a join climbs, so a
thread of any depth takes as many rounds as its depth has binary digits.  The
branches of a tree are ranked by score, and each chosen path becomes one
conversation in a chat template.

Template: ``<|im_start|>role``, line break, text, ``<|im_end|>``, line break.
Control strings inside texts get a backslash after their bracket, and one more
if they have some already, so that they can be restored exactly.

Defined results: null roles and texts are empty; a message whose parent is
missing starts a tree; messages on a circle of replies, or below one, belong to
no path; equal scores rank by leaf; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import work_dir

TURN, END = "<|im_start|>", "<|im_end|>\n"
CONTROL = r"(\||/?s>|/?INST\]|/?SYS>>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2$3")


def _stored(df: DataFrame, name: str) -> DataFrame:
    """Written to the shared work folder and read again, which ends the plan that made it."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def reply_paths(messages: DataFrame) -> DataFrame:
    """Every root-to-leaf path of messages ``(id, parent)``: ``leaf``, ``id`` and ``up``, the steps from the leaf."""
    nodes = _stored(messages.select("id", F.col("parent")), "messages")
    replies = nodes.join(nodes.select(F.col("id").alias("parent")).distinct(), "parent", "left_semi")
    jump = _stored(replies.select("id", F.col("parent").alias("above")), "jump-0")
    leaves = nodes.select("id").join(nodes.select(F.col("parent").alias("id")), "id", "left_anti")
    paths = [leaves.select(F.col("id").alias("leaf"), "id", F.lit(0).cast("bigint").alias("up"))]
    steps, most = 1, nodes.count()
    while steps <= most and not jump.isEmpty():
        climbed = [p.join(jump, "id").select("leaf", F.col("above").alias("id"), (F.col("up") + steps).alias("up")) for p in paths]
        for part in climbed[1:]:
            climbed[0] = climbed[0].union(part)
        paths.append(_stored(climbed[0], f"paths-{steps}"))
        further = jump.select("id", F.col("above").alias("middle")).join(
            jump.select(F.col("id").alias("middle"), "above"), "middle").select("id", "above")
        steps *= 2
        jump = _stored(further, f"jump-{steps}")
    found = paths[0]
    for part in paths[1:]:
        found = found.union(part)
    if steps > most:
        # Only replies in a circle climb further than there are messages.
        found = found.join(jump.select(F.col("id").alias("leaf")), "leaf", "left_anti")
    return found


def format_replies(messages: DataFrame, best: int | None = None) -> DataFrame:
    """One conversation per chosen path of ``messages (tree, id, parent, role, text, score)``.

    The branches of a tree rank by the mean score of their messages; ``best``
    keeps only that many.  Columns: ``tree``, ``leaf``, ``rank``, ``formatted``
    and ``loss``, the spans (``start`` from 1, ``length``) of assistant texts.
    """
    content = messages.select(
        "tree", "id", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
    turns = reply_paths(messages).join(content, "id")
    turns = turns.withColumn("head", F.concat(F.lit(TURN), F.url_encode("role"), F.lit("\n"))).withColumn("body", escape("text"))
    turns = turns.withColumn("piece", F.concat("head", "body", F.lit(END)))
    before = F.sum(F.length("piece")).over(
        Window.partitionBy("leaf").orderBy(F.desc("up")).rowsBetween(Window.unboundedPreceding, -1))
    turns = turns.withColumn("start", F.coalesce(before, F.lit(0)) + F.length("head") + 1)
    span = F.struct("start", F.length("body").cast("bigint").alias("length"))
    branches = turns.groupBy("leaf").agg(
        F.first("tree").alias("tree"),
        F.avg("score").alias("score"),
        F.array_sort(F.collect_list(F.struct((-F.col("up")).alias("at"), "piece"))).alias("pieces"),
        F.array_sort(F.collect_list(F.when(F.col("role") == "assistant", span))).alias("loss"),
    )
    ranked = branches.withColumn("rank", F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("score"), "leaf")))
    if best is not None:
        ranked = ranked.where(F.col("rank") <= best)
    return ranked.select("tree", "leaf", "rank", F.array_join("pieces.piece", "").alias("formatted"), "loss")


def read_turns(formatted: Column) -> Column:
    """The turns (``role``, ``text``) of a formatted conversation, as they were before formatting."""
    pieces = F.split(formatted, r"<\|im_end\|>\n")
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), lambda p: F.struct(
        F.url_decode(F.substring_index(F.substr(p, F.lit(len(TURN) + 1)), "\n", 1)).alias("role"),
        unescape(F.substr(p, F.locate("\n", p) + 1)).alias("text")))


def loss_text(formatted: Column, loss: Column) -> Column:
    """The texts under the loss mask, restored and joined without anything between."""
    return F.array_join(F.transform(loss, lambda s: unescape(F.substr(formatted, s["start"].cast("int"), s["length"].cast("int")))), "")


def threads(conversations: DataFrame) -> DataFrame:
    """Conversations of numbered turns as reply trees without branches: every turn answers the one before."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    turns = conversations.select("conv_id", "role", "text", F.row_number().over(order).alias("n"))
    return turns.select(
        F.col("conv_id").alias("tree"), F.struct("conv_id", "n").alias("id"),
        F.when(F.col("n") > 1, F.struct("conv_id", (F.col("n") - 1).alias("n"))).alias("parent"),
        "role", "text", F.lit(None).cast("double").alias("score"))

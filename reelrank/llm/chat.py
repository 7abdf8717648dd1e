r"""Formats reply trees as training conversations.

A tree of messages holds one conversation for each leaf: the messages from the root to
it.  The paths are found by iterative self-joins that double the known distance in each
round, so a thread of a thousand replies takes ten rounds.  The branches of a tree are
ranked by score and each chosen path is formatted as one conversation.

The template marks turns as ``<|im_start|>role\ntext<|im_end|>\n``.  Where a role or text holds
something that reads like a control string, of this or other common templates, a backslash
goes after its first character, and one more where backslashes already stand there, so the
original can always be restored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.common import stored

START, END = "<|im_start|>", "<|im_end|>\n"
LEARNED_ROLE = "assistant"  # only these texts count in the training loss
# What follows the first character of a control string: <|, <s>, </s>, <<SYS>>, [INST] and the like.
CONTROL_TAIL = r"(?=\||/?s>|<|/?INST\]|/?SYS)"


def escape(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"([<\[])(\\*)" + CONTROL_TAIL, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL_TAIL, "$1$2")


def _doubled(jump: DataFrame) -> DataFrame:
    """Twice as many steps up from each message; those that pass the root are gone."""
    second = jump.select("tree", F.col("node").alias("up"), F.col("up").alias("next"))
    return stored(jump.join(second, ["tree", "up"]).select("tree", "node", F.col("next").alias("up")), "jumps")


def _without_circles(links: DataFrame) -> DataFrame:
    """``links (tree, node, up)`` without those on a circle that lead to the same or a larger node.

    Messages that never reach a root end up on a circle.  Each doubling loses some message below a
    root and some place off the circles, until only circles are left and both counts stay.
    """
    if links.where("up >= node").isEmpty():
        return links
    jump, mark, now = links, None, ()
    while now != mark:
        mark, jump = now, _doubled(jump)
        now = tuple(jump.agg(F.count("*"), F.count_distinct("tree", "up")).first())
    circles = jump.select("tree", F.col("up").alias("node"), F.lit(True).alias("circle")).distinct()
    return stored(links.join(circles, ["tree", "node"], "left").where("circle IS NULL OR up < node")
                  .select("tree", "node", "up"), "jumps")


def paths(messages: DataFrame) -> DataFrame:
    """``(tree, leaf, node, above)`` for every message on the path to each leaf.

    ``messages`` has ``tree``, ``node`` (a long, unique in its tree) and ``parent``.  ``above``
    counts the steps from the leaf up.  A parent that is null or missing makes the reply
    a root, and so does one on a circle with its reply that is not smaller.
    """
    nodes = messages.select("tree", "node", "parent")
    known = nodes.select("tree", F.col("node").alias("parent"))
    jump = _without_circles(stored(nodes.join(known, ["tree", "parent"], "left_semi")
                                   .select("tree", "node", F.col("parent").alias("up")), "jumps"))
    replied = jump.select("tree", F.col("up").alias("node")).distinct()
    found = stored(nodes.join(replied, ["tree", "node"], "left_anti")
                   .select("tree", F.col("node").alias("leaf"), "node",
                           F.lit(0).cast("long").alias("above")), "paths")
    step = 1
    while not jump.isEmpty():
        further = (found.join(jump, ["tree", "node"])
                   .select("tree", "leaf", F.col("up").alias("node"),
                           (F.col("above") + step).alias("above")))
        found = stored(found.union(further), "paths")
        jump = _doubled(jump)
        step *= 2
    return found


def format_branches(messages: DataFrame, branches: int | None = None) -> DataFrame:
    """``(tree, leaf, rank, score, turns, formatted)``: one conversation per chosen path.

    ``messages`` has ``tree`` (string), ``node``, ``parent``, ``role``, ``text`` and ``score``.  A path
    scores the mean of its messages, null as 0; ties go to the smaller leaf.  ``branches``
    is how many of a tree's best paths are formatted, all if None.  Null roles and texts
    count as empty.  An empty table gives no rows.
    """
    texts = messages.select("tree", "node", F.coalesce("score", F.lit(0.0)).alias("score"),
                            F.concat(F.lit(START), F.regexp_replace(escape(F.col("role")), "\n", " "),
                                     F.lit("\n"), escape(F.col("text")), F.lit(END)).alias("turn"))
    way = paths(messages)
    if branches is not None:
        rated = (way.join(texts.select("tree", "node", "score"), ["tree", "node"])
                 .groupBy("tree", "leaf").agg(F.avg("score").alias("score")))
        best = (rated.groupBy("tree").agg(F.expr(
            f"slice(array_sort(collect_list(struct(-score AS low, leaf))), 1, {branches})").alias("b")))
        way = way.join(best.select("tree", F.explode("b.leaf").alias("leaf")), ["tree", "leaf"])
    made = (way.join(texts, ["tree", "node"]).groupBy("tree", "leaf")
            .agg(F.avg("score").alias("score"), F.count("*").alias("turns"),
                 F.array_sort(F.collect_list(F.struct((-F.col("above")).alias("at"), "turn"))).alias("t")))
    return made.select("tree", "leaf", "score", "turns",
                       F.array_join("t.turn", "").alias("formatted"))


def parse(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of ``(role, text)``, unescaped."""
    turns = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda t: t != "")
    body = lambda t: F.substring(t, F.lit(len(START) + 1), F.length(t))
    return F.transform(turns, lambda t: F.struct(
        unescape(F.regexp_extract(body(t), r"^([^\n]*)", 1)).alias("role"),
        unescape(F.regexp_replace(body(t), r"^[^\n]*\n", "")).alias("text")))


def threads(rows: DataFrame, tree_col: str = "conv_id", order_col: str = "turn") -> DataFrame:
    """A table of conversations as trees in which each row replies to the one before.

    Rows without a position come first; equal positions are ordered by role and text,
    and repeated rows stay.
    """
    from pyspark.sql import Window
    order = Window.partitionBy(tree_col).orderBy(order_col, "role", "text")
    return rows.select(F.coalesce(F.col(tree_col).cast("string"), F.lit("")).alias("tree"),
                       F.row_number().over(order).cast("long").alias("node"),
                       "role", "text", F.lit(0.0).alias("score")).withColumn("parent", F.col("node") - 1)


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Each formatted conversation's turns and learned text, as read back from the output.

    ``loss_chars`` and ``loss_sha256`` describe the texts that count in the training loss.
    """
    made = format_branches(stored(threads(rows), "threads"))
    turns = made.select("tree", "formatted", parse(F.col("formatted")).alias("turns"))
    learned = F.array_join(F.transform(F.filter("turns", lambda t: t.role == LEARNED_ROLE),
                                       lambda t: t.text), "")
    said = F.array_join(F.transform("turns", lambda t: F.concat(
        t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return turns.select(F.when(F.col("tree") != "", F.col("tree")).cast("long").alias("conv_id"),
                        F.size("turns").cast("long").alias("n_turns"),
                        F.sha2(said, 256).alias("turns_sha256"),
                        F.length(learned).cast("long").alias("loss_chars"),
                        F.sha2(learned, 256).alias("loss_sha256"),
                        F.length("formatted").cast("long").alias("formatted_chars"))

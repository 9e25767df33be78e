"""Training conversations from reply trees.

Messages point to the message they answer.  Every path from a tree's root to a
leaf is a possible conversation; the best-scored ones are formatted as text,
with the stretches a model should learn to write.

Ancestors are found by repeated self-joins that double the distance each time,
so a reply chain of a thousand messages takes ten joins.  Only DataFrame
functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsight.session import checkpoint_root

OPEN, CLOSE = "<turn>", "</turn>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Take every control string out of a text; :func:`unescape` restores the text exactly."""
    return F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&lt;"), F.lit("<")), F.lit("&amp;"), F.lit("&"))


def _role(role: Column) -> Column:
    return F.replace(escape(role), F.lit("\n"), F.lit("&nl;"))


def _jumps(messages: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Links ``(tree, node, up)`` over 1, 2, 4, ... replies, and ``(tree, node, total, steps)`` down from the root."""
    known = messages.select("tree", F.col("node").alias("parent"), F.col("node").alias("up")).distinct()
    linked = messages.join(known, ["tree", "parent"], "left").select(
        "tree", "node", "up", F.col("score").alias("total"), F.lit(1).alias("steps")).checkpoint()
    jumps, done, waiting = [], linked.filter("up is null"), linked.count()
    while True:
        linked = linked.filter("up is not null")
        left = linked.count()
        if left == 0 or left == waiting:  # what never gets nearer to a root answers itself in a circle
            return jumps, done.drop("up").checkpoint()
        waiting = left
        jumps.append(linked.select("tree", "node", "up"))
        above = linked.unionByName(done).select(
            "tree", F.col("node").alias("up"), F.col("up").alias("next"), F.col("total").alias("more"),
            F.col("steps").alias("further"))
        linked = linked.join(above, ["tree", "up"]).select(
            "tree", "node", F.col("next").alias("up"), (F.col("total") + F.col("more")).alias("total"),
            (F.col("steps") + F.col("further")).alias("steps")).checkpoint()
        done = done.unionByName(linked.filter("up is null"))


def best_paths(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """The messages of the ``per_tree`` best root-to-leaf paths of every reply tree.

    ``messages``: ``tree``, ``node`` (unique in its tree), ``parent``, ``role``, ``text``, ``score``.  A path's score is
    the sum of its messages' scores (null counts 0); of equal paths the longer, then the one with the smallest leaf
    comes first.  A message whose parent is null or missing starts a path.  Messages that answer each other in a
    circle are on no path.  Messages whose tree is null form one tree of their own.  Returns ``tree``, ``branch``
    (1 for the best), ``position`` (1 for the root), ``role``, ``text``.
    """
    checkpoint_root(messages.sparkSession)
    # A struct around the tree is never null, so the joins below match null trees as well.
    messages = messages.withColumn("score", F.coalesce(F.col("score").cast("double"), F.lit(0.0))).withColumn(
        "tree", F.struct("tree"))
    jumps, totals = _jumps(messages.select("tree", "node", "parent", "score"))
    answered = messages.filter("parent is not null").select("tree", F.col("parent").alias("node")).distinct()
    order = Window.partitionBy("tree").orderBy(F.desc("total"), F.desc("steps"), "node")
    paths = totals.join(answered, ["tree", "node"], "left_anti").withColumn(
        "branch", F.row_number().over(order)).filter(F.col("branch") <= per_tree).select(
        "tree", "branch", "node", F.col("steps").alias("position"))
    for k, jump in reversed(list(enumerate(jumps))):
        further = paths.join(jump, ["tree", "node"]).select(
            "tree", "branch", F.col("up").alias("node"), (F.col("position") - 2 ** k).alias("position"))
        paths = paths.unionByName(further).checkpoint()
    return paths.join(messages.select("tree", "node", "role", "text"), ["tree", "node"]).select(
        F.col("tree.tree").alias("tree"), "branch", "position", "role", "text")


def format_paths(paths: DataFrame) -> DataFrame:
    """One row per path: ``formatted`` text and ``learned``, the stretches a model learns to write.

    ``learned`` lists ``(start, length)`` in code points, one for the text of each assistant turn.  Null roles and texts
    are empty.  Control strings inside texts are escaped, so turns can be read back exactly.
    """
    role, text = _role(F.coalesce("role", F.lit(""))), escape(F.coalesce("text", F.lit("")))
    head = F.concat(F.lit(OPEN), role, F.lit("\n"))
    turns = paths.select("tree", "branch", F.struct(
        "position", head.alias("head"), text.alias("text"),
        F.coalesce(F.col("role") == LEARNED_ROLE, F.lit(False)).alias("learn")).alias("turn"))
    placed = Window.partitionBy("tree", "branch").orderBy("turn.position").rowsBetween(Window.unboundedPreceding, -1)
    size = F.length("turn.head") + F.length("turn.text") + len(CLOSE)
    start = F.coalesce(F.sum(size).over(placed), F.lit(0)) + F.length("turn.head")
    grouped = turns.withColumn("start", start).groupBy("tree", "branch").agg(F.array_sort(F.collect_list(F.struct(
        "turn.position", "turn.head", "turn.text", "turn.learn", "start"))).alias("turns"))
    return grouped.select(
        "tree", "branch",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["text"], F.lit(CLOSE))), "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["learn"]), lambda t: F.struct(
            t["start"].cast("int").alias("start"), F.length(t["text"]).alias("length"))).alias("learned"))


def read_turns(formatted: Column) -> Column:
    """Turns ``(role, text)`` of a formatted conversation."""
    parts = F.split(formatted, CLOSE)
    turns = F.slice(parts, F.lit(1), F.size(parts) - 1)

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        return F.struct(
            unescape(F.replace(F.substr(role, F.lit(len(OPEN) + 1)), F.lit("&nl;"), F.lit("\n"))).alias("role"),
            unescape(F.substr(part, F.length(role) + 2)).alias("text"))

    return F.transform(turns, turn)


def learned_text(formatted: Column, learned: Column) -> Column:
    """All text under the learned stretches, unescaped, in order."""
    return F.array_join(F.transform(learned, lambda s: unescape(F.substr(
        formatted, s["start"] + 1, s["length"]))), "")


def conversation_trees(conversations: DataFrame) -> DataFrame:
    """Linear conversations ``(conv_id, turn, role, text)`` as reply trees: each turn answers the one before.

    Turns that share a number follow each other by role and text, null turns come first.  Turns without a ``conv_id``
    form one conversation, whose tree is null.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    node = F.row_number().over(order)
    return conversations.select(F.col("conv_id").alias("tree"), node.alias("node"), "role", "text").select(
        "tree", "node", F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"), "role", "text",
        F.lit(0.0).alias("score"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation and read it back: number of turns and digests of all and of the learned text."""
    formatted = format_paths(best_paths(conversation_trees(conversations)))
    back = formatted.select(F.col("tree").alias("conv_id"), read_turns(F.col("formatted")).alias("turns"),
                            learned_text(F.col("formatted"), F.col("learned")).alias("loss"),
                            F.length("formatted").cast("long").alias("formatted_chars"))
    flat = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(flat, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")

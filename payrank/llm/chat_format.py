"""Chat transcripts from reply trees.

Messages form trees: each names the message it answers.  Iterative self-joins double
the distance that every message knows upwards until all reach a root; each leaf then
stands for one root-to-leaf path.  Paths of a tree are ranked by score and the
chosen ones are written as one conversation each, with marks around every turn:

    <|im_start|>role\\ntext<|im_end|>\\n

A mark that occurs inside a text gets a backslash after its "<", and loses it when read
back, so any text survives the round trip.  Only DataFrame and SQL expressions run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrank.llm.stored import stored

START, END = "<|im_start|>", "<|im_end|>"


def messages_of_conversations(conversations: DataFrame) -> DataFrame:
    """Turn rows (conv_id, turn, role, text) as messages that answer the turn before.

    Turns are numbered by turn, then role and text, so repeated turns all stay, in a
    fixed order.  Null conversation ids form one conversation.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return conversations.select("conv_id", "role", "text", F.row_number().over(order).alias("message_id")).select(
        F.struct("conv_id").alias("tree"), "message_id",
        F.when(F.col("message_id") > 1, F.col("message_id") - 1).alias("parent_id"),
        "role", "text", F.lit(0.0).alias("score"))


def best_paths(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """(tree, leaf_id, rank, message_id, position) for the best root-to-leaf paths.

    messages(tree, message_id, parent_id, score): parent_id is null for a root, and
    message_id is unique in its tree.  A path scores the sum of its messages' scores
    (null: 0); ties go to the smaller leaf_id.  A message whose parent is missing starts a
    path of its own; messages that answer each other in a circle have no root and no path.

    Each round doubles the distance that messages know upwards.  Trees whose messages all
    know their root leave the rounds, so a long conversation costs the short ones nothing.
    """
    links = stored(messages.select("tree", "message_id", "parent_id", F.coalesce("score", F.lit(0.0)).alias("score")),
                   "reply-links")
    known = links.select("tree", F.col("message_id").alias("parent_id"), F.lit(True).alias("known"))
    answered = links.select("tree", F.col("parent_id").alias("message_id"), F.lit(True).alias("answered")).distinct()
    # ancestor: the message 2^round steps up; depth and total: messages below it and their scores
    lines = stored(links.join(known, ["tree", "parent_id"], "left").join(answered, ["tree", "message_id"], "left").select(
        "tree", "message_id", F.when(F.col("known"), F.col("parent_id")).alias("ancestor"), F.lit(1).cast("long").alias("depth"),
        F.col("score").alias("total"), F.col("answered").isNull().alias("leaf"), F.lit(True).alias("moved")), "reply-lines")
    longest, steps = links.count(), []
    leaves = lines.filter("leaf and ancestor is null")
    while 2 ** len(steps) <= longest:
        below = lines.filter("ancestor is not null")
        if below.isEmpty():
            break
        steps.append(below.select("tree", "message_id", "ancestor"))
        upper = lines.select("tree", F.col("message_id").alias("ancestor"), F.col("ancestor").alias("next"),
                             F.col("depth").alias("more"), F.col("total").alias("added"))
        moved = below.join(upper, ["tree", "ancestor"]).select(
            "tree", "message_id", F.col("next").alias("ancestor"), (F.col("depth") + F.col("more")).alias("depth"),
            (F.col("total") + F.col("added")).alias("total"), "leaf", "moved")
        rooted = lines.filter("ancestor is null").join(below.select("tree").distinct(), "tree", "left_semi")
        lines = stored(moved.unionByName(rooted.withColumn("moved", F.lit(False))), "reply-lines")
        leaves = leaves.unionByName(lines.filter("leaf and moved and ancestor is null"))
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("total"), "message_id"))
    paths = stored(leaves.withColumn("rank", rank).filter(F.col("rank") <= per_tree).select(
        "tree", F.col("message_id").alias("leaf_id"), "rank", "message_id", (F.col("depth") - 1).alias("position")), "paths")
    # from the leaf up, longest steps first: every distance is one sum of powers of two
    for k in reversed(range(len(steps))):
        higher = paths.join(steps[k], ["tree", "message_id"]).select(
            "tree", "leaf_id", "rank", F.col("ancestor").alias("message_id"), (F.col("position") - 2**k).alias("position"))
        paths = stored(paths.unionByName(higher), "paths")
    return paths


def escaped(text: Column) -> Column:
    """Text in which no mark can start: one backslash more between "<" and "|"."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: str) -> str:
    """SQL expression that undoes `escaped`."""
    return rf"regexp_replace({text}, '<\\\\(\\\\*)\\|', '<$1|')"


def format_paths(messages: DataFrame, paths: DataFrame) -> DataFrame:
    """One conversation per path: tree, leaf_id, formatted.

    Null texts and roles are written as empty ones; a line break in a role becomes %0A.
    """
    role = F.regexp_replace(F.regexp_replace(F.coalesce("role", F.lit("")), "%", "%25"), "\n", "%0A")
    turn = F.concat(F.lit(START), escaped(role), F.lit("\n"), escaped(F.coalesce("text", F.lit(""))), F.lit(END + "\n"))
    turns = paths.join(messages.select("tree", "message_id", turn.alias("turn")), ["tree", "message_id"])
    return turns.groupBy("tree", "leaf_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("position", "turn"))), lambda x: x["turn"]), "")
        .alias("formatted"))


def read_back(formatted: DataFrame) -> DataFrame:
    """Add turns(role, text) parsed from `formatted`; the exact inverse of the format."""
    role = "replace(replace(" + unescaped("substring_index(t, '\\n', 1)") + ", '%0A', '\\n'), '%25', '%')"
    text = unescaped(f"substring(t, locate('\\n', t) + 1, length(t) - locate('\\n', t) - {len(END) + 1})")
    return formatted.withColumn("turns", F.expr(
        f"transform(slice(split(formatted, '<\\\\|im_start\\\\|>'), 2, 1000000000), t -> struct({role} as role, {text} as text))"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and describe each from its written form.

    n_turns, turns_sha256 (role and text lines of all turns), loss_chars and loss_sha256
    (what the assistant says, the part a model learns from), formatted_chars.
    """
    messages = stored(messages_of_conversations(conversations), "messages")
    written = stored(format_paths(messages, best_paths(messages)), "chats")
    said = "array_join(transform(filter(turns, t -> t.role = 'assistant'), t -> t.text), '')"
    return read_back(written).selectExpr(
        "tree.conv_id", "cast(size(turns) as long) as n_turns",
        r"sha2(array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), ''), 256) as turns_sha256",
        f"cast(length({said}) as long) as loss_chars", f"sha2({said}, 256) as loss_sha256",
        "cast(length(formatted) as long) as formatted_chars")

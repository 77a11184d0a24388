"""Format the best branches of reply trees as conversations, with a loss mask over the assistant's words.

Turns read ``<s>text</s>`` for the assistant and ``[INST role]text[/INST]`` for
anyone else.  Inside roles and texts the signs ``\\ < [ ]`` are written as
``\\s \\l \\b \\r``, so no text can imitate a turn, and reading gives it back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gigscope.session import new_run_dir

ASSISTANT = "assistant"
ESCAPES = [("\\", "\\s"), ("<", "\\l"), ("[", "\\b"), ("]", "\\r")]


def escape(text: Column) -> Column:
    for sign, written in ESCAPES:
        text = F.replace(text, F.lit(sign), F.lit(written))
    return text


def unescape(text: Column) -> Column:
    for sign, written in reversed(ESCAPES):
        text = F.replace(text, F.lit(written), F.lit(sign))
    return text


def best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The messages on the ``branches`` best root-to-leaf paths of each tree: ``conv_id``, ``branch``, ``id``, ``place``.

    ``messages`` has ``conv_id``, ``id``, ``parent`` and ``score``.  ``place`` counts
    from 0 at the root.  A path's score is the sum over its messages, null counting
    as 0; ties go to the smaller last id.  A message whose parent is null or missing
    is a root.  Replies in a circle belong to no path.

    Self-joins double how far up every message points until all have met their
    root.  The chosen leaves then walk the same pointers, longest first, and reach
    each message above them once, so no row ever holds a whole path.
    """
    spark, folder = messages.sparkSession, new_run_dir(messages.sparkSession, "reply-trees")
    nodes = messages.select("conv_id", "id", "parent", F.coalesce("score", F.lit(0.0)).cast("double").alias("score"))
    known = nodes.select("conv_id", F.col("id").alias("parent"), F.lit(True).alias("known"))
    replied = nodes.where("parent is not null").select("conv_id", F.col("parent").alias("id"), F.lit(True).alias("replied")).distinct()
    reach = nodes.join(known, ["conv_id", "parent"], "left").join(replied, ["conv_id", "id"], "left").select(
        "conv_id", "id", F.when(F.col("known"), F.col("parent")).alias("up"), "score",
        F.when(F.col("known"), 1).otherwise(0).cast("long").alias("depth"), F.col("replied").isNull().alias("leaf"))
    levels, total = [], 0
    while True:
        reach.write.parquet(f"{folder}/{len(levels)}")
        levels.append(spark.read.parquet(f"{folder}/{len(levels)}"))
        open_ends, rows = levels[-1].agg(F.count("up"), F.count("*")).first()
        total = max(total, rows)
        settled = reduce(DataFrame.unionByName, [level.where("up is null") for level in levels])
        if not open_ends or 2 ** (len(levels) - 1) > total:
            break
        below = levels[-1].where("up is not null")
        above = settled.unionByName(below).select(
            "conv_id", F.col("id").alias("up"), F.col("up").alias("next"), F.col("score").alias("extra"), F.col("depth").alias("more"))
        reach = below.join(above, ["conv_id", "up"]).select(
            "conv_id", "id", F.col("next").alias("up"), (F.col("score") + F.col("extra")).alias("score"),
            (F.col("depth") + F.col("more")).alias("depth"), "leaf")
    order = Window.partitionBy("conv_id").orderBy(F.desc("score"), "id")
    paths = settled.where("leaf").withColumn("branch", F.row_number().over(order)) \
        .where(F.col("branch") <= branches).select("conv_id", "branch", "id", F.col("depth").alias("place"))
    for step in reversed(range(len(levels) - 1)):
        jumps = levels[step].where("up is not null").select("conv_id", "id", "up")
        here = F.struct("id", "place")
        there = F.struct(F.col("up").alias("id"), (F.col("place") - 2 ** step).alias("place"))
        both = F.when(F.col("up").isNull(), F.array(here)).otherwise(F.array(here, there))
        paths = paths.join(jumps, ["conv_id", "id"], "left").select("conv_id", "branch", F.inline(both))
    return paths


def format_trees(messages: DataFrame, branches: int = 1) -> DataFrame:
    """One row per chosen path: ``conv_id``, ``branch``, ``formatted`` and ``loss`` (start and length, in characters).

    ``messages`` has ``conv_id``, ``id`` (distinct in its tree), ``parent``, ``role``,
    ``text`` and ``score``.  Null roles and texts count as empty; further columns
    are ignored.
    """
    turns = best_paths(messages, branches)
    role, text = (escape(F.coalesce(c, F.lit(""))) for c in ("role", "text"))
    ours = F.coalesce(F.col("role") == ASSISTANT, F.lit(False))
    written = messages.select(
        "conv_id", "id", text.alias("body"), F.when(ours, "<s>").otherwise(F.concat(F.lit("[INST "), role, F.lit("]"))).alias("open"),
        F.when(ours, "</s>").otherwise("[/INST]").alias("close"), ours.alias("ours"))
    pieces = turns.join(written, ["conv_id", "id"]).withColumn("piece", F.concat("open", "body", "close"))
    earlier = Window.partitionBy("conv_id", "branch").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    placed = pieces.withColumn("start", F.coalesce(F.sum(F.length("piece")).over(earlier), F.lit(0)) + F.length("open"))
    turn = F.struct("place", "piece", "ours", F.col("start").cast("int").alias("start"), F.length("body").alias("length"))
    joined = placed.groupBy("conv_id", "branch").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return joined.select(
        "conv_id", "branch", F.array_join(F.col("turns.piece"), "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["ours"]),
                    lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length"))).alias("loss"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of role and text."""
    def read(turn: Column) -> Column:
        head = F.instr(turn, F.lit("]"))
        ours = F.startswith(turn, F.lit("<s>"))
        role = F.when(ours, ASSISTANT).otherwise(unescape(F.substr(turn, F.lit(7), head - 7)))
        text = F.when(ours, F.substr(turn, F.lit(4), F.length(turn) - 7)).otherwise(
            F.substr(turn, head + 1, F.length(turn) - head - 7))
        return F.struct(role.alias("role"), unescape(text).alias("text"))

    return F.transform(F.array_remove(F.split(formatted, r"(?=<s>|\[INST )"), ""), read)


def read_loss(formatted: Column, loss: Column) -> Column:
    """The text under the loss mask, as written by the assistant, joined without gaps."""
    return F.array_join(F.transform(loss, lambda s: unescape(F.substr(formatted, s["start"] + 1, s["length"]))), "")


def chains(rows: DataFrame) -> DataFrame:
    """Messages of plain conversations: every turn answers the one before it.

    Rows go by ``turn``, and by role and text where a turn repeats.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    place = F.row_number().over(order).cast("long")
    return rows.select("conv_id", place.alias("id"), "role", "text", F.lit(0.0).alias("score")) \
        .withColumn("parent", F.when(F.col("id") > 1, F.col("id") - 1))

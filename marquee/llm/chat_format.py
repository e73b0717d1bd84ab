"""Cut conversations into training texts of bounded length.

Running totals of tokens divide a conversation into windows that begin and end with whole
turns.  Each window opens with the conversation's system turn and with a few tokens' worth of
the turns just before it.  Only assistant turns that are new in a window are learned from.
Every turn reads ``<|role|>``, a line feed, its text and ``</s>``; control strings inside texts
get a backslash, which ``unescaped`` takes away again.  All steps are Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUDGET = 1024  # tokens in a window
HISTORY = 128  # tokens before the window from which turns are repeated
BLOCK = 256  # turns whose running totals one task takes at a time

END = "</s>\n"
# Control strings of common chat templates, without their first character.
_CONTROL = r"(?=\||/?s>|/?INST\]|</?SYS>>)"


def escaped(text: Column) -> Column:
    """``text`` with one more backslash inside every control string."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1$2\\")


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2")


def word_tokens(text: Column) -> Column:
    """Words and single signs; a stand-in for the tokenizer that the texts are meant for."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]")).cast("long")


def _running_totals(turns: DataFrame) -> DataFrame:
    """``turns`` with the tokens before each in its conversation, as ``start``.

    Totals run over blocks of turns and then inside each block, so that no task needs a whole
    conversation.
    """
    turns = turns.withColumn("block", F.floor(F.coalesce(F.col("turn"), F.lit(-1 << 63)) / BLOCK))
    blocks = turns.groupBy("conv_id", "block").agg(F.sum("tokens").alias("tokens"))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(F.col("conv_id").alias("of"), F.col("block").alias("at"), F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    placed = turns.withColumn("start", F.coalesce(F.sum("tokens").over(inside), F.lit(0))).withColumn("place", F.row_number().over(inside.rowsBetween(Window.unboundedPreceding, 0)))
    same = F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at"))
    return placed.join(offsets, same).withColumn("start", F.col("start") + F.col("offset")).drop("of", "at", "offset")


def _formatted(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"), turn["text"], F.lit(END))


def training_windows(conversations: DataFrame, budget: int = BUDGET, history: int = HISTORY, tokens=word_tokens) -> DataFrame:
    """Windows of ``conversations`` (conv_id, turn, role, text), in rows of turns.

    Returns conv_id, window (ascending, with gaps), n_repeated (turns at its beginning that an
    earlier window has too), formatted, and loss: the parts of the formatted text to learn
    from, as structs of begin (from 0) and length in characters.

    ``tokens`` counts the tokens of a text column; an empty text counts as one.  A window stays within the budget unless it
    holds a single new turn; turns are never cut.  Turns with the same number are ordered by
    role and text, null first; null roles and texts are empty, and repeated rows are turns of
    their own.  Rows without a conversation form one.
    """
    turns = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.regexp_replace(escaped(F.coalesce("role", F.lit(""))), r"\|(\\*)>", r"|$1\\>").alias("role"),
        escaped(F.coalesce("text", F.lit(""))).alias("text"),
        F.greatest(tokens(F.coalesce("text", F.lit(""))), F.lit(1)).alias("tokens"),
    )
    turns = _running_totals(turns)
    place = F.struct("block", "place").alias("place")
    system = turns.filter("role = 'system'").groupBy(F.col("conv_id").alias("of")).agg(
        F.min(F.struct(place, "role", "text", "tokens")).alias("system")
    )
    turns = turns.join(system, F.col("conv_id").eqNullSafe(F.col("of")), "left").drop("of")

    # New turns that begin in one step of the running total share a window.  The last of them may
    # reach beyond the step; if it is longer than a step, it has a window of its own.
    step = F.greatest(F.lit(1), F.floor((budget - F.coalesce("system.tokens", F.lit(0))) / 2) - history)
    turns = turns.withColumn("step", step).withColumn("cell", F.floor(F.col("start") / F.col("step")))
    own = 2 * F.col("cell") + (F.col("tokens") > F.col("step")).cast("long")
    near = (F.col("start") >= (F.col("cell") + 1) * F.col("step") - history) & (F.col("tokens") <= history)
    copies = F.array(F.struct(own.alias("window"), F.lit(True).alias("new")), F.struct((2 * F.col("cell") + 2).alias("window"), F.lit(False).alias("new")))
    dealt = turns.withColumn("copy", F.explode(F.when(near, copies).otherwise(F.slice(copies, 1, 1))))
    turn = F.struct(F.col("copy.new").alias("new"), place, "role", "text")
    windows = (
        dealt.groupBy("conv_id", F.col("copy.window").alias("window"))
        .agg(F.array_sort(F.collect_list(turn)).alias("turns"), F.first("system").alias("system"), F.max("copy.new").alias("any_new"))
        .filter("any_new")
    )
    opening = F.struct(F.lit(False).alias("new"), F.col("system.place").alias("place"), F.col("system.role").alias("role"), F.col("system.text").alias("text"))
    missing = F.col("system").isNotNull() & (F.col("system.place") < F.col("turns")[0]["place"])
    windows = windows.withColumn("turns", F.when(missing, F.concat(F.array(opening), "turns")).otherwise(F.col("turns")))
    marked = F.aggregate(
        "turns",
        F.struct(F.lit(0).alias("length"), F.array().cast("array<struct<begin:int,length:int>>").alias("loss")),
        lambda done, t: F.struct(
            (done["length"] + F.length(_formatted(t))).alias("length"),
            F.when(
                t["new"] & (t["role"] == "assistant"),
                F.concat(done["loss"], F.array(F.struct((done["length"] + F.length(t["role"]) + 5).alias("begin"), F.length(t["text"]).alias("length")))),
            ).otherwise(done["loss"]).alias("loss"),
        ),
        lambda done: done["loss"],
    )
    return windows.select(
        "conv_id",
        "window",
        F.size(F.filter("turns", lambda t: ~t["new"])).alias("n_repeated"),
        F.array_join(F.transform("turns", _formatted), "").alias("formatted"),
        marked.alias("loss"),
    )


def read_turns(formatted: Column) -> Column:
    """Turns of a formatted text, as an array of structs of role and text."""

    def parsed(turn: Column) -> Column:
        role = F.substring_index(turn, "|>\n", 1)
        text = F.substr(turn, F.length(role) + 4)
        return F.struct(
            unescaped(F.regexp_replace(F.substr(role, F.lit(3)), r"\|(\\*)\\>", "|$1>")).alias("role"), unescaped(text).alias("text")
        )

    return F.transform(F.filter(F.split(formatted, END, -1), lambda turn: turn != ""), parsed)

"""Training windows of conversations within a token budget.

Windows are cut between turns, by prefix sums of the turns' tokens. Each one
starts with the conversation's system turn and repeats some of the turns
before it. Loss is taken on assistant texts only, and on each only in the window
where it is new.

A turn is written as ``<|im_start|>role``, a line feed, its text, ``<|im_end|>``
and a line feed. Control strings begin with ``<|``; a text's own ``<|`` gets a
backslash in between (``<\\|``, and one more for each that is there already), so
no text can end or start a turn and every text can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUDGET = 2048
HISTORY = 512
START, END, BREAK = "<|im_start|>", "<|im_end|>\n", "<|br|>"
_MARKER_TOKENS = 4
_WORD = r"[^\x20\x09-\x0D]+"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_windows(conversations: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """The windows of all ``conversations`` (conv_id, turn, role, text).

    Returns conv_id, window (from 1), text, n_repeated (turns at its start that
    were in an earlier window), n_tokens (words, and four for the marks of a
    turn) and loss: (start, length) of each span of text under the loss mask,
    in characters from 1. New turns of a window start within half a budget of
    each other; at most ``history`` tokens of whole turns are repeated, so only
    a turn of over a quarter of the budget, or a long system turn, can take a
    window past it. Turns are never cut. Null roles and texts are empty. Turns of
    the same number are ordered by role and text, and repeated rows are turns
    like others. A conversation without rows has no window.
    """
    turns = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = turns.withColumn("tokens", F.regexp_count("text", F.lit(_WORD)) + _MARKER_TOKENS)
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    turns = turns.withColumn("number", F.row_number().over(in_order)).withColumn("end", F.sum("tokens").over(so_far))
    turns = turns.drop("turn").withColumn("cut", F.floor((F.col("end") - F.col("tokens")) / F.lit(budget // 2)))
    by_number = Window.partitionBy("conv_id").orderBy("number")
    turns = turns.withColumn("new", (F.col("cut") != F.lag("cut", 1, -1).over(by_number)).cast("int"))
    turns = turns.withColumn("window", F.sum("new").over(by_number.rowsBetween(Window.unboundedPreceding, 0)))
    turns = turns.withColumn("last", F.max("window").over(Window.partitionBy("conv_id")))
    turns = turns.withColumn("window_end", F.max("end").over(Window.partitionBy("conv_id", "window")))

    system = (F.col("number") == 1) & (F.col("role") == "system")
    again = (F.col("window") < F.col("last")) & (F.col("window_end") - F.col("end") + F.col("tokens") <= history)
    until = F.when(system, F.col("last")).when(again, F.col("window") + 1).otherwise(F.col("window"))
    placed = turns.withColumn("into", F.explode(F.sequence("window", until)))
    head = F.concat(F.lit(START), F.replace(escape(F.col("role")), F.lit("\n"), F.lit(BREAK)), F.lit("\n"))
    placed = placed.select(
        "conv_id",
        F.col("into").alias("window"),
        "number",
        "tokens",
        (F.col("into") > F.col("window")).alias("repeated"),
        (F.col("role") == "assistant").alias("answer"),
        head.alias("head"),
        escape(F.col("text")).alias("body"),
    ).withColumn("piece", F.concat("head", "body", F.lit(END)))
    before = Window.partitionBy("conv_id", "window").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    start = F.sum(F.length("piece")).over(before) - F.length("piece") + F.length("head") + 1
    span = F.when(F.col("answer") & ~F.col("repeated"), F.struct(start.cast("int").alias("start"), F.length("body").alias("length")))
    windows = placed.withColumn("span", span).groupBy("conv_id", "window").agg(
        F.array_sort(F.collect_list(F.struct("number", "piece"))).alias("pieces"),
        F.array_sort(F.collect_list("span")).alias("loss"),
        F.sum(F.col("repeated").cast("int")).alias("n_repeated"),
        F.sum("tokens").alias("n_tokens"),
    )
    return windows.select("conv_id", "window", F.array_join("pieces.piece", "").alias("text"), "n_repeated", "n_tokens", "loss")


def read_windows(windows: DataFrame) -> DataFrame:
    """Read formatted windows back: conv_id, window, turns (role and text of each new turn) and loss_text (all text under the mask)."""
    pieces = F.split("text", r"<\|im_end\|>\n")
    new = F.slice(pieces, F.col("n_repeated").cast("int") + 1, F.size(pieces) - 1 - F.col("n_repeated").cast("int"))

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        return F.struct(
            unescape(F.replace(F.substr(role, F.lit(len(START) + 1)), F.lit(BREAK), F.lit("\n"))).alias("role"),
            unescape(F.substr(piece, F.length(role) + 2)).alias("text"),
        )

    masked = F.transform("loss", lambda s: unescape(F.substr(F.col("text"), s["start"], s["length"])))
    return windows.select("conv_id", "window", F.transform(new, turn).alias("turns"), F.array_join(masked, "").alias("loss_text"))

"""Conversations as training texts of bounded length, with a loss mask.

A conversation is cut between turns into windows that fit a token budget.  Each
window starts with the system turn and a few turns from the window before; these
repeats are outside the loss mask, so every assistant text is learned once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUDGET = 4096
HISTORY = 512
SYSTEM = 512  # part of the budget that is left for the system turn
START, END = "<|im_start|>", "<|im_end|>\n"
LINE = "<|n|>"  # a line feed inside a role
PART = 256  # turns summed at a time, so that a very long conversation spreads over tasks


def escape(text: Column) -> Column:
    """Put a backslash into every ``<|``, and one more where backslashes are already between the two."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def about_tokens(text: Column) -> Column:
    """Number of tokens at four bytes each, and four for the marks around a turn."""
    return F.ceil(F.octet_length(text) / 4) + 4


def _before(rows: DataFrame, **amounts: Column) -> DataFrame:
    """Add the sums of ``amounts`` over the earlier turns of the conversation."""
    part, order, earlier = F.floor(F.col("turn") / PART), ["turn", "role", "text"], (Window.unboundedPreceding, -1)
    rows = rows.withColumns({"_part": F.coalesce(part, F.lit(-1))} | {f"_{n}": a for n, a in amounts.items()})
    parts = rows.groupBy("conv_id", "_part").agg(*(F.sum(f"_{n}").alias(f"_{n}") for n in amounts))
    inside = Window.partitionBy("conv_id", "_part").orderBy(*order).rowsBetween(*earlier)
    across = Window.partitionBy("conv_id").orderBy("_part").rowsBetween(*earlier)
    total = lambda name, over: F.coalesce(F.sum(f"_{name}").over(over), F.lit(0))
    parts = parts.select(F.col("conv_id").alias("_conv"), F.col("_part").alias("_p"), *(total(n, across).alias(f"_of_{n}") for n in amounts))
    return (
        rows.withColumns({n: total(n, inside) for n in amounts})
        .join(parts, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("_part") == F.col("_p")))
        .withColumns({n: F.col(n) + F.col(f"_of_{n}") for n in amounts})
        .drop("_conv", "_p", "_part", *(f"_{n}" for n in amounts), *(f"_of_{n}" for n in amounts))
    )


def format_chats(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY, system: int = SYSTEM, tokens=about_tokens) -> DataFrame:
    """(conv_id, turn, role, text) rows -> (conv_id, window, text, repeated, loss), one row per window.

    ``text`` is the formatted window, ``repeated`` the number of turns at its start that
    other windows have as well, ``loss`` the (start, length) ranges of assistant texts,
    in code points, that are learned.  ``tokens`` estimates a text's tokens.  A window
    stays within ``budget`` unless a single turn or the system turn is too long; a turn
    is never cut.  Null texts and roles count as empty, a null conv_id is a conversation
    of its own, turns of one number are ordered by role and text, and repeated rows are
    turns like others.  Other columns are dropped.
    """
    room = budget - history - system
    turns = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))).withColumn("tokens", tokens(F.col("text")))
    large = F.col("tokens") > room / 2
    placed = _before(turns, start=F.col("tokens"), larger=large.cast("int"), place=F.lit(1))
    # Turns that end in the same half of the room, with no large turn between them, fit one window.
    half = F.floor((F.col("start") + F.col("tokens") - 1) / F.lit(room // 2))
    placed = placed.withColumn("_span", F.struct("larger", large.alias("large"), F.when(~large, half).alias("half")))
    spans = placed.groupBy("conv_id", "_span").agg(F.min("start").alias("_from"), F.min("place").alias("window"))
    following = Window.partitionBy("conv_id").orderBy("window")
    spans = spans.select(F.col("conv_id").alias("_conv"), F.col("_span").alias("_s"), "window",
                         F.lead("window").over(following).alias("_next"), F.lead("_from").over(following).alias("_until"))
    placed = placed.join(spans, F.col("conv_id").eqNullSafe(F.col("_conv")) & F.col("_span").eqNullSafe(F.col("_s")))

    # The first system turn goes to the start of every later window, recent turns to the next one only.
    first = placed.filter("role = 'system'").groupBy("conv_id").agg(F.min(F.struct("place", "window", "text")).alias("_first"))
    first = first.select(F.col("conv_id").alias("_of"), "_first")
    uses = F.array(F.struct(F.col("window").alias("window"), F.lit(False).alias("again")),
                   F.struct(F.col("_next").alias("window"), F.lit(True).alias("again")))
    recent = F.col("_next").isNotNull() & (F.col("_until") - F.col("start") <= history)
    shown = placed.select("conv_id", "place", "role", "text", F.explode(F.when(recent, uses).otherwise(F.slice(uses, 1, 1))).alias("_use"))
    shown = shown.select("conv_id", "place", "role", "text", "_use.*")
    shown = shown.join(first, F.col("conv_id").eqNullSafe(F.col("_of")), "left")
    shown = shown.filter(~F.col("again") | F.col("_first").isNull() | (F.col("place") != F.col("_first.place")))
    head = shown.filter("not again and place = window and window > _first.window").select(
        "conv_id", F.lit(-1).cast("bigint").alias("place"), F.lit("system").alias("role"), F.col("_first.text").alias("text"), "window", F.lit(True).alias("again"))
    shown = shown.select(*head.columns).unionByName(head)

    opening = F.concat(F.lit(START), F.regexp_replace(escape(F.col("role")), "\n", LINE), F.lit("\n"))
    shown = shown.withColumns({"_open": opening, "_text": escape(F.col("text"))}).withColumn("_turn", F.concat("_open", "_text", F.lit(END)))
    at = F.coalesce(F.sum(F.length("_turn")).over(
        Window.partitionBy("conv_id", "window").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    learned = (F.col("role") == "assistant") & ~F.col("again")
    shown = shown.withColumn("_loss", F.when(learned, F.struct((at + F.length("_open")).alias("start"), F.length("_text").alias("length"))))
    return (
        shown.groupBy("conv_id", "window")
        .agg(F.array_sort(F.collect_list(F.struct("place", "_turn"))).alias("_turns"), F.sum(F.col("again").cast("int")).alias("repeated"),
             F.array_sort(F.collect_list("_loss")).alias("loss"))
        .select("conv_id", "window", F.array_join("_turns._turn", "").alias("text"), "repeated", "loss")
    )


def read_chats(windows: DataFrame) -> DataFrame:
    """Add ``turns``, (role, text) of each turn that a window shows first, and ``learned``, the texts under its loss mask."""
    parts = F.split("text", r"<\|im_end\|>\n")
    fresh = F.slice(parts, F.col("repeated").cast("int") + 1, F.size(parts) - 1 - F.col("repeated").cast("int"))
    role = lambda part: F.substring_index(F.substr(part, F.lit(len(START) + 1)), "\n", 1)
    turns = F.transform(fresh, lambda part: F.struct(
        unescape(F.regexp_replace(role(part), r"<\|n\|>", "\n")).alias("role"),
        unescape(F.substr(part, F.length(role(part)) + len(START) + 2)).alias("text")))
    learned = F.transform("loss", lambda r: unescape(F.substr("text", r["start"].cast("int") + 1, r["length"])))
    return windows.withColumns({"turns": turns, "learned": learned})

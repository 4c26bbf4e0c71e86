"""Chat formatting of preference pairs: one shared prompt and two masked completions.

Everything runs as DataFrame expressions inside Spark, without Python workers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

OPEN, CLOSE, END = "<|", "|>\n", "<|end|>\n"


def _render(turns: Column) -> Column:
    """Each turn as a role marker, its text and an end marker."""
    return F.array_join(F.transform(turns, _turn), "")


def _turn(turn: Column) -> Column:
    return F.concat(F.lit(OPEN), F.coalesce(turn["role"], F.lit("")), F.lit(CLOSE), F.coalesce(turn["text"], F.lit("")), F.lit(END))


def _mask(turns: Column) -> Column:
    """Where a completion is learned from: the text and end marker of each assistant turn."""
    lengths = F.transform(turns, lambda t: F.struct(
        F.length(_turn(t)).alias("all"), F.length(F.concat(F.lit(OPEN), F.coalesce(t["role"], F.lit("")), F.lit(CLOSE))).alias("head"),
        F.coalesce(t["role"] == "assistant", F.lit(False)).alias("use")))
    spans = F.aggregate(
        lengths, F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("out")),
        lambda a, x: F.struct((a["at"] + x["all"]).alias("at"), F.concat(a["out"], F.when(x["use"], F.array(F.struct(
            (a["at"] + x["head"]).alias("start"), (a["at"] + x["all"]).alias("end")))).otherwise(F.slice(a["out"], 1, 0))).alias("out")))
    return spans["out"]


def shared_turns(one: Column, other: Column) -> Column:
    """The number of turns at the start of both conversations that are equal in role and text."""
    both = F.least(F.size(one), F.size(other))
    steps = F.when(both > 0, F.sequence(F.lit(1), both)).otherwise(F.array().cast("array<int>"))
    return F.aggregate(steps, F.lit(0), lambda n, i: F.when((n == i - 1) & F.get(one, i - 1).eqNullSafe(F.get(other, i - 1)), i).otherwise(n))


def format_preferences(pairs: DataFrame, chosen_col: str = "chosen", rejected_col: str = "rejected") -> DataFrame:
    """Format pairs of a preferred and a rejected conversation for preference training.

    Both columns are arrays of turns with ``role`` and ``text``. The longest run of turns that
    both start with becomes the prompt, rendered once; the rest of each becomes its completion.
    The masks list the (start, end) parts of a completion, in characters, that count for the
    loss: what the assistant says, with the marker that ends it.

    Keeps the other columns and adds ``shared_turns``, ``prompt``, ``chosen``, ``rejected``,
    ``chosen_mask`` and ``rejected_mask`` (replacing columns of these names). A null role or
    text is rendered empty, and a null conversation has no turns. Equal conversations give two
    empty completions. Repeated rows stay; an empty table gives no rows."""
    none = F.array().cast("array<struct<role:string,text:string>>")
    turns = {c: F.transform(F.coalesce(F.col(c), none), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))) for c in (chosen_col, rejected_col)}
    made = {"shared_turns", "prompt", "chosen", "rejected", "chosen_mask", "rejected_mask"}
    kept = [F.col(c) for c in pairs.columns if c not in made | {chosen_col, rejected_col}]
    split = pairs.select(*kept, turns[chosen_col].alias("__chosen"), turns[rejected_col].alias("__rejected")).withColumn(
        "shared_turns", shared_turns(F.col("__chosen"), F.col("__rejected")))
    rest = lambda c: F.slice(c, F.col("shared_turns") + 1, F.size(c))
    return split.select(
        *kept, "shared_turns", _render(F.slice("__chosen", F.lit(1), F.col("shared_turns"))).alias("prompt"),
        *[f(rest(c)).alias(name + suffix) for f, suffix in ((_render, ""), (_mask, "_mask")) for c, name in (("__chosen", "chosen"), ("__rejected", "rejected"))])

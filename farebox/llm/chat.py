"""Conversations as training examples, one for each reply."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, BREAK = "<|im_start|>", "<|im_end|>\n", "<|br|>"


def escape(text: Column) -> Column:
    """The text with a backslash more in every ``<|``, ``<\\|``, ..., so that none reads as a mark."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def training_examples(turns: DataFrame) -> DataFrame:
    """An example for every assistant turn, with all turns before it as context.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Returns ``conv_id``,
    ``example`` (from 0), ``is_last``, ``text``, and ``loss_start`` and ``loss_end``:
    the code points of ``text`` that may be trained on, which are the reply alone.
    Turns after the last reply make a last example with nothing to train on, so that
    the examples hold the whole conversation. Null texts and roles are empty. Turns
    with one number are ordered by role and text, and all are kept; rows without a
    conversation id form one conversation.
    """
    role = F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit(BREAK))
    body = escape(F.coalesce("text", F.lit("")))
    marked = turns.select("conv_id", F.struct("turn", "role", "text", F.concat(F.lit(START), role, F.lit("\n"), body, F.lit(END)).alias("marked"), F.length(body).alias("chars")).alias("row"))
    whole = marked.groupBy("conv_id").agg(F.array_sort(F.collect_list("row")).alias("rows"))
    count = F.size("rows")
    numbered = F.transform("rows", lambda row, i: F.struct(i.alias("i"), (F.coalesce(row["role"], F.lit("")) == "assistant").alias("reply"), row["chars"].alias("chars")))
    targets = F.filter(numbered, lambda row: row["reply"] | (row["i"] == count - 1))
    each = whole.select("conv_id", "rows", F.posexplode(targets).alias("example", "target"))
    text = F.array_join(F.transform(F.slice("rows", 1, F.col("target.i") + 1), lambda row: row["marked"]), "")
    end = F.length("text") - F.when(F.col("target.reply"), len(END)).otherwise(0)
    return (
        each.select("conv_id", "example", (F.col("target.i") == count - 1).alias("is_last"), text.alias("text"), "target")
        .withColumn("loss_end", end)
        .withColumn("loss_start", F.col("loss_end") - F.when(F.col("target.reply"), F.col("target.chars")).otherwise(0))
        .select("conv_id", "example", "is_last", "text", "loss_start", "loss_end")
    )


def read_turns(text: str | Column) -> Column:
    """The turns of an example's text, as an array of ``role`` and ``text``."""
    text = F.col(text) if isinstance(text, str) else text
    parts = F.filter(F.split(text, r"<\|im_end\|>\n"), lambda part: part != "")
    inner = F.transform(parts, lambda part: F.substring(part, F.lit(len(START) + 1), F.length(part)))
    role = lambda part: F.substring_index(part, "\n", 1)
    return F.transform(inner, lambda part: F.struct(
        unescape(F.replace(role(part), F.lit(BREAK), F.lit("\n"))).alias("role"),
        unescape(F.substring(part, F.length(role(part)) + 2, F.length(part))).alias("text"),
    ))


def trained_text(text: str = "text") -> Column:
    """The original text under an example's loss."""
    return unescape(F.substring(F.col(text), F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")))

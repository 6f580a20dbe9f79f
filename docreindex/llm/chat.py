"""Format conversations into one training text each, with the spans that count towards the loss.

Turns are collected, sorted and concatenated by Spark expressions only.
Neighbouring turns of one role share a block.  Blocks and turns are marked by
control strings; the same strings inside a role or text are escaped, so the
conversation can be read back exactly and no text can forge a turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, SAYS, NEXT, CLOSE = "<|turn|>", "<|says|>", "<|next|>", "<|end|>"
#: strings that this template or other common ones treat as control strings
CONTROLS = ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")


def escaped(text: Column) -> Column:
    """``text`` with a backslash doubled and one set behind the first character of each control string."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for c in CONTROLS:
        text = F.replace(text, F.lit(c), F.lit(c[0] + "\\" + c[1:]))
    return text


def unescaped(text: Column) -> Column:
    """The text that :func:`escaped` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def formatted(turns: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """One row ``conv_id, formatted, loss_spans`` for each conversation of ``turns(conv_id, turn, role, text)``.

    ``loss_spans`` lists ``(start, length)`` in code points of ``formatted``, one for each turn of
    ``loss_role``.  Turns stand by ``turn``, then role, then text; a null turn comes first; repeated rows
    are turns of their own.  A null role or text is empty.  Rows without ``conv_id`` form one conversation.
    """
    blank = lambda c: escaped(F.coalesce(F.col(c), F.lit("")))
    said = F.sort_array(F.collect_list(F.struct("turn", blank("role").alias("role"), blank("text").alias("text"))))
    # each turn with the mark before its text: a new block, or the next turn of the same role
    before = lambda i: F.get("said", i - 1)["role"]
    marked = F.transform("said", lambda t, i: F.struct(
        F.when((i > 0) & (before(i) == t["role"]), F.lit(NEXT)).otherwise(F.concat(
            F.when(i > 0, F.lit(CLOSE)).otherwise(F.lit("")), F.lit(OPEN), t["role"], F.lit(SAYS))).alias("mark"),
        t["text"].alias("text"), (t["role"] == loss_role).alias("counts")))
    lengths = F.transform("marked", lambda t: F.struct(
        F.length(t["mark"]).alias("mark"), F.length(t["text"]).alias("text"), t["counts"].alias("counts")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    spans = F.aggregate("lengths", start, lambda acc, t: F.struct(
        (acc["at"] + t["mark"] + t["text"]).alias("at"),
        F.when(t["counts"], F.concat(acc["spans"], F.array(F.struct(
            (acc["at"] + t["mark"]).alias("start"), t["text"].alias("length"))))).otherwise(acc["spans"]).alias("spans")),
        lambda acc: acc["spans"])
    return (turns.groupBy("conv_id").agg(said.alias("said")).withColumn("marked", marked).withColumn("lengths", lengths)
            .select("conv_id", F.concat(F.array_join(F.transform(
                "marked", lambda t: F.concat(t["mark"], t["text"])), ""), F.lit(CLOSE)).alias("formatted"),
                spans.alias("loss_spans")))


def read_back(chats: DataFrame) -> DataFrame:
    """Recover ``turns`` (role and text) and ``loss_texts`` from :func:`formatted` output alone."""
    blocks = F.transform(F.filter(F.split("formatted", r"<\|turn\|>"), lambda b: b != ""),
                         lambda b: F.split(F.regexp_replace(b, r"<\|end\|>$", ""), r"<\|says\|>"))
    turns = F.flatten(F.transform(blocks, lambda b: F.transform(F.split(b[1], r"<\|next\|>"), lambda t: F.struct(
        unescaped(b[0]).alias("role"), unescaped(t).alias("text")))))
    losses = F.transform("loss_spans", lambda s: unescaped(F.substr("formatted", s["start"] + 1, s["length"])))
    return chats.withColumns({"turns": turns, "loss_texts": losses})

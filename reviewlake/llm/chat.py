"""Write conversations as training text with marked turns, in Spark expressions only.

A message is ``<|im_start|>role<|im_sep|>text<|im_end|>``.  Neighbouring turns of
one role become one message whose texts are parted by ``<|im_sep|>``.  What a
text holds of control strings is broken by a backslash after its first
character, so it can neither end a turn nor start one; ``read_back`` undoes this.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, PART, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# Strings that chat templates and public tokenizers treat as control tokens.
CONTROL = (START, PART, END, "<|endoftext|>", "<|startoftext|>", "<s>", "</s>", "<unk>", "[INST]", "[/INST]")
_REST = "(?=" + "|".join(re.escape(c[1:]) for c in CONTROL) + ")"


def escape(text: Column) -> Column:
    """``text`` without control strings: each gets one backslash more after its first character."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _REST, r"$1\\$2")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _REST, "$1$2")


def format_conversations(turns: DataFrame, learn_from: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row per ``conv_id``: ``formatted``, the training text, and ``segments``, its loss mask.

    ``segments`` cuts ``formatted`` into texts with a flag that says whether the
    loss counts there: in the texts of the roles ``learn_from``, not in marks.
    Turns are ordered by ``turn``, equal ones by role and text, nulls first.
    A null role or text is empty; rows with a null ``conv_id`` are one
    conversation; repeated rows are turns of their own.  Other columns are ignored.
    """
    texts = turns.select("conv_id", "turn", *[F.coalesce(escape(F.col(c)), F.lit("")).alias(c) for c in ("role", "text")])
    ordered = texts.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    # Each turn beside the roles before and after it; a null role stands at both ends.
    roles, edge = F.col("turns.role"), F.array(F.lit(None).cast("string"))
    before = F.slice(F.concat(edge, roles), 1, F.size("turns"))
    after = F.concat(F.slice(roles, 2, F.size("turns")), edge)
    beside = ordered.select("conv_id", F.arrays_zip(F.col("turns"), before.alias("before"), after.alias("after")).alias("turns"))

    def segments(x: Column) -> Column:
        role, other = x["turns"]["role"], F.lit(False)
        head = F.when(role.eqNullSafe(x["before"]), F.lit(PART)).otherwise(F.concat(F.lit(START), role, F.lit(PART)))
        tail = F.when(role.eqNullSafe(x["after"]), F.lit("")).otherwise(F.lit(END))
        cut = [(head, other), (x["turns"]["text"], role.isin(*learn_from)), (tail, other)]
        return F.array(*[F.struct(text.alias("text"), loss.alias("loss")) for text, loss in cut])

    made = beside.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"))
    return made.select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")


def read_back(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of (role, text)."""
    quoted = [re.escape(mark) for mark in (START, PART, END)]
    messages = F.filter(F.split(formatted, quoted[2]), lambda m: m != "")

    def turns(message: Column) -> Column:
        parts = F.split(F.substring(message, len(START) + 1, 1 << 30), quoted[1])
        return F.transform(F.slice(parts, 2, F.size(parts)), lambda text: F.struct(unescape(parts[0]).alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(messages, turns))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns`` and read them back: lengths and digests of all turns and of what the loss counts in."""
    made = format_conversations(turns).select(
        "conv_id",
        read_back(F.col("formatted")).alias("turns"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "").alias("learned"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    written = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return made.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(written, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )

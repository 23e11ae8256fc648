"""Chat examples for training: one for every assistant turn, with all turns before it as context.

Only the reply of an example is trainable; its place is given as code points.  Turns after the last
reply make one more example without a trainable part, so that no turn is lost.

A turn is ``<|im_start|>``, the role, ``<|im_sep|>``, the text, ``<|im_end|>``.  Control strings inside
a role or text get one more backslash after their first character, which ``unescape`` takes away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: What follows the first character of control strings in common chat templates.
_RESTS = (r"\|im_start\|>|\|im_sep\|>|\|im_end\|>|\|endoftext\|>|s>|/s>|<SYS>>|</SYS>>|INST\]|/INST\]")


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)({_RESTS})", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({_RESTS})", "$1$2$3")


def examples(conversations: DataFrame) -> DataFrame:
    """Examples of every conversation: conv_id, example, last, formatted, loss_start, loss_chars.

    Turns are in order of turn, then role and text where turns repeat.  Null roles and texts are
    empty; rows without a conv_id are one conversation.  ``example`` counts from 0, ``last`` marks
    the example that holds the whole conversation, and an example without a reply has loss_chars 0.
    """
    role, text = (F.coalesce(x, F.lit("")) for x in ("role", "text"))
    head = F.concat(F.lit(START), escape(role), F.lit(MIDDLE))
    turn = F.struct("turn", role.alias("role"), text.alias("raw"), head.alias("head"), escape(text).alias("text"))
    whole = lambda x: F.concat(x["head"], x["text"], F.lit(END))
    ends = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda i:
                    (F.get("turns", i - 1)["role"] == "assistant") | (i == F.size("turns")))
    reply = F.get("turns", F.col("until") - 1)
    trained = reply["role"] == "assistant"
    return (conversations.select("conv_id", turn.alias("turn")).groupBy("conv_id")
            .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
            .select("conv_id", "turns", F.posexplode(ends).alias("example", "until"))
            .select("conv_id", "example", (F.col("until") == F.size("turns")).alias("last"),
                    F.array_join(F.transform(F.slice("turns", F.lit(1), F.col("until")), whole), "").alias("formatted"),
                    F.when(trained, F.length(reply["text"])).otherwise(0).cast("long").alias("loss_chars"))
            .withColumn("loss_start", F.length("formatted") - len(END) - F.col("loss_chars")))


def turns_of(formatted: Column) -> Column:
    """The turns of a formatted example, as role and text."""
    return F.transform(F.slice(F.split(formatted, r"<\|im_start\|>"), 2, 1 << 30), lambda x: F.struct(
        unescape(F.substring_index(x, MIDDLE, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(x, MIDDLE, -1), END, 1)).alias("text")))


def digests(made: DataFrame) -> DataFrame:
    """What the examples of each conversation say, read back from them.

    turns_sha256 is over role, line feed, text, line feed of every turn; loss_sha256 over all
    trainable text in order.
    """
    said = F.array_join(F.transform(turns_of(F.col("formatted")), lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    part = unescape(F.substring("formatted", F.col("loss_start") + 1, F.col("loss_chars")))
    each = made.select(
        "conv_id", "example", F.length("formatted").alias("chars"), part.alias("part"),
        F.when(F.col("last"), F.struct(F.size(turns_of(F.col("formatted"))).cast("long").alias("n"), F.sha2(said, 256).alias("sha"))).alias("whole"))
    return (each.groupBy("conv_id").agg(F.max("whole").alias("whole"), F.sum("chars").alias("formatted_chars"),
                                        F.sort_array(F.collect_list(F.struct("example", "part"))).alias("parts"))
            .withColumn("loss", F.array_join("parts.part", ""))
            .select("conv_id", F.col("whole.n").alias("n_turns"), F.col("whole.sha").alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars"))

"""Formatting conversations as training examples: one for every reply, with the turns before it as context."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A backslash, and the two characters that marks are made of, become a backslash and a letter.
ESCAPES = (("\\", "\\b"), ("<", "\\l"), (">", "\\g"))


def escaped(text: Column) -> Column:
    """The text without `<` or `>`, so it can't hold a mark. `unescaped` gives back exactly the same text."""
    for plain, code in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescaped(text: Column) -> Column:
    for plain, code in reversed(ESCAPES):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def format_replies(conversations: DataFrame, reply_role: str = "assistant") -> DataFrame:
    """One example for every turn of `reply_role`: all turns up to it as `text`, of which only the reply is trained on.

    A turn is written as `<turn ROLE>TEXT</turn>`. `loss_start` (from 0) and `loss_chars` mark the reply's escaped text.
    `example` counts a conversation's examples from 0. Turns after the last reply, or of a conversation without one,
    come in a last example of all turns with no loss, so the examples hold every turn; its `is_whole` is true, as is that
    of a last reply with nothing after it.

    Null roles and texts count as empty, null turns come first, and turns with one number are ordered by role and text.
    A conversation is one row here, as its last example holds all of it. Other columns are ignored.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    written = lambda t: F.concat(F.lit("<turn "), escaped(t["role"]), F.lit(">"), escaped(t["text"]), F.lit("</turn>"))
    ended = lambda t: F.struct(t["role"].alias("role"), F.length(escaped(t["text"])).alias("chars"), written(t).alias("written"))
    whole = (conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
             .select("conv_id", F.transform("turns", ended).alias("turns")))
    last = F.size("turns") - 1
    targets = F.filter(F.sequence(F.lit(0), last), lambda i: (F.get("turns", i)["role"] == reply_role) | (i == last))
    upto = F.slice("turns", 1, F.col("at") + 1)
    target = F.get("turns", F.col("at"))
    trained = target["role"] == reply_role
    closing = len("</turn>")
    return (whole.select("conv_id", "turns", F.posexplode(targets).alias("example", "at"))
            .select("conv_id", "example", F.array_join(F.transform(upto, lambda t: t["written"]), "").alias("text"),
                    (F.col("at") == last).alias("is_whole"),
                    F.when(trained, target["chars"]).otherwise(0).alias("loss_chars"))
            .withColumn("loss_start", F.length("text") - closing - F.col("loss_chars")))


def read_turns(text: Column) -> Column:
    """The turns of a formatted text as an array of role and text."""
    parts = F.filter(F.split(text, "</turn>"), lambda p: p != "")
    role_end = lambda p: F.instr(p, ">")
    return F.transform(parts, lambda p: F.struct(
        unescaped(F.substring(p, F.lit(len("<turn ") + 1), role_end(p) - len("<turn ") - 1)).alias("role"),
        unescaped(F.substring(p, role_end(p) + 1, F.length(p))).alias("text")))


def loss_text(text: Column, start: Column, chars: Column) -> Column:
    """What is trained on in a formatted text, unescaped."""
    return unescaped(F.substring(text, start + 1, chars))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Per conversation, read back from its examples: the number and hash of its turns, the length and hash of all text
    that is trained on, and the length of all examples together."""
    turn_text = F.array_join(F.transform(read_turns(F.col("text")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read = examples.select(
        "conv_id", F.length("text").cast("long").alias("chars"),
        F.struct("example", loss_text(F.col("text"), F.col("loss_start"), F.col("loss_chars")).alias("text")).alias("loss"),
        F.when(F.col("is_whole"), F.size(read_turns(F.col("text")))).cast("long").alias("n_turns"),
        F.when(F.col("is_whole"), F.sha2(turn_text, 256)).alias("turns_sha256"))
    trained = F.array_join(F.transform(F.sort_array("losses"), lambda x: x["text"]), "")
    return (read.groupBy("conv_id")
            .agg(F.max("n_turns").alias("n_turns"), F.max("turns_sha256").alias("turns_sha256"),
                 F.collect_list("loss").alias("losses"), F.sum("chars").alias("formatted_chars"))
            .select("conv_id", "n_turns", "turns_sha256", F.length(trained).cast("long").alias("loss_chars"),
                    F.sha2(trained, 256).alias("loss_sha256"), "formatted_chars"))

"""Chat conversations as training examples, one for each assistant reply.

Every reply becomes the end of an example of its own, with all turns before it
as context, and only that reply is trained on. Markers delimit turns; marker
strings inside texts are escaped, so a formatted example can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINED_ROLE = "assistant"
TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>\n"


def escaped(text: Column) -> Column:
    """``text`` without any marker: a backslash doubles, and one goes between < and |. Null is empty."""
    doubled = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.replace(doubled, F.lit("<|"), F.lit("<\\|"))


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_replies(conversations: DataFrame) -> DataFrame:
    """(conv_id, example, text, loss_start, loss_length) for each assistant reply of ``conversations``.

    Takes one row for each turn (conv_id, turn, role, text), ordered by turn,
    then role and text. The loss span, in characters from 0, covers the escaped
    text of the example's last turn. A conversation that doesn't end with a
    reply has a last example with all its turns and an empty span, so nothing
    is lost. Null roles and texts are empty, repeated rows are turns of their
    own, and rows without conv_id form one conversation.
    """
    parts = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(parts)).alias("turns"))
    shown = turns.select(
        "conv_id",
        F.transform("turns", lambda t: t["role"] == TRAINED_ROLE).alias("trained"),
        F.transform("turns", lambda t: F.length(escaped(t["text"]))).alias("sizes"),
        F.transform(
            "turns", lambda t: F.concat(F.lit(TURN), escaped(t["role"]), F.lit(SAYS), escaped(t["text"]), F.lit(END))
        ).alias("shown"),
    )
    n = F.size("shown")
    ends = F.filter(F.sequence(F.lit(1), n), lambda i: F.get("trained", i - 1) | (i == n))
    examples = shown.select("*", F.posexplode(ends).alias("example", "upto"))
    text = F.array_join(F.slice("shown", 1, F.col("upto")), "")
    is_reply = F.get("trained", F.col("upto") - 1)
    return examples.select(
        "conv_id",
        "example",
        text.alias("text"),
        (F.length(text) - len(END) - F.get("sizes", F.col("upto") - 1)).alias("loss_start"),
        F.when(is_reply, F.get("sizes", F.col("upto") - 1)).otherwise(0).alias("loss_length"),
    )


def read_turns(text: Column) -> Column:
    """The turns of a formatted example as an array of (role, text)."""

    def turn(shown: Column) -> Column:
        role, rest = F.split_part(shown, F.lit(SAYS), F.lit(1)), F.split_part(shown, F.lit(SAYS), F.lit(2))
        return F.struct(
            unescaped(role).alias("role"), unescaped(F.split_part(rest, F.lit(END), F.lit(1))).alias("text")
        )

    return F.transform(F.slice(F.split(text, r"<\|turn\|>"), 2, 1 << 30), turn)


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Each conversation as its formatted examples hold it: turns, trained text and size.

    Turns are read from the last example, which has them all; trained text is
    what the loss spans cover, unescaped and in order.
    """
    loss = unescaped(F.substring(F.col("text"), F.col("loss_start") + 1, F.col("loss_length")))
    whole = examples.groupBy("conv_id").agg(
        read_turns(F.max_by("text", "example")).alias("turns"),
        F.array_sort(F.collect_list(F.struct("example", loss.alias("loss")))).alias("losses"),
        F.sum(F.length("text").cast("bigint")).alias("formatted_chars"),
    )
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.array_join(F.col("losses.loss"), "")
    return whole.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length(trained).cast("bigint").alias("loss_chars"),
        F.sha2(trained, 256).alias("loss_sha256"),
        "formatted_chars",
    )

"""Prefix-target expansion of chats: one training example per assistant reply.

Every assistant turn becomes an example whose context is all earlier turns and
whose only trainable part is that reply.  Turns are written as
``<|turn|>role<|text|>text<|end|>``.  Control strings that occur inside a role
or text get one backslash after their first character, which
:func:`unescaped` takes out again, so a text can never end its own turn.

Built from DataFrame functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"

#: What follows the first character of a control string: markers such as <|end|>, and the
#: sentence, instruction and system marks of widely used chat templates.
_REST = r"(?=\|[A-Za-z_]{1,40}\|>|/?s>|</?SYS>>|/?INST\])"
_ONE_TURN = r"(?s)<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>"


def escaped(text: Column) -> Column:
    """``text`` with every control string broken by a backslash."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _REST, r"$1\\$2")


def unescaped(text: Column) -> Column:
    """The inverse of :func:`escaped`."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _REST, r"$1$2")


def expand_replies(turns: DataFrame, keep_rest: bool = False) -> DataFrame:
    """One row per assistant turn of ``turns`` (conv_id, turn, role, text).

    Columns: conv_id, example (from 1, in order of turns), examples (their number in the
    conversation), n_turns (turns in the text), text, loss_start (code points before the reply)
    and loss_chars (length of the reply as written).

    With ``keep_rest`` a conversation that does not end with a reply gets one more example with all
    its turns and nothing to train on, so that no turn is missing from the result.

    Turns are ordered by turn, then role, then text; a null turn comes first.  Null roles and texts
    are empty; repeated rows are repeated turns; rows with a null conv_id form one conversation.
    Other columns are ignored.
    """
    written = F.concat(F.lit(TURN), escaped(F.col("role")), F.lit(TEXT))
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ).select("conv_id", F.struct("turn", "role", "text", written.alias("head"), escaped(F.col("text")).alias("body")).alias("t"))
    chats = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    last = F.size("t")
    ends = F.filter(F.sequence(F.lit(1), last), lambda i: F.element_at("t", i)["role"] == "assistant")
    if keep_rest:
        ends = F.when(F.element_at("t", -1)["role"] == "assistant", ends).otherwise(F.concat(ends, F.array(last)))
    examples = chats.select("conv_id", "t", F.size(ends).alias("examples"), F.posexplode(ends).alias("at", "end"))
    reply = F.element_at("t", F.col("end"))
    context = F.array_join(
        F.transform(F.slice("t", 1, F.col("end") - 1), lambda t: F.concat(t["head"], t["body"], F.lit(END))), ""
    )
    return examples.select(
        "conv_id",
        (F.col("at") + 1).alias("example"),
        "examples",
        F.col("end").alias("n_turns"),
        F.concat(context, reply["head"]).alias("before"),
        reply["body"].alias("body"),
        (reply["role"] == "assistant").alias("is_reply"),
    ).select(
        "conv_id",
        "example",
        "examples",
        "n_turns",
        F.concat("before", "body", F.lit(END)).alias("text"),
        F.length("before").cast("long").alias("loss_start"),
        F.when(F.col("is_reply"), F.length("body")).otherwise(0).cast("long").alias("loss_chars"),
    )


def read_back(examples: DataFrame) -> DataFrame:
    """Per conversation, what the examples of :func:`expand_replies` (with ``keep_rest``) say.

    Columns: conv_id, n_turns, turns_sha256 (role, line feed, text, line feed of every turn),
    loss_chars and loss_sha256 (all trainable text, in order), formatted_chars (all examples).
    """
    found = F.expr(f"regexp_extract_all(text, r'{_ONE_TURN}', 0)")
    said = F.transform(
        found,
        lambda t: F.concat(
            unescaped(F.regexp_extract(t, _ONE_TURN, 1)), F.lit("\n"), unescaped(F.regexp_extract(t, _ONE_TURN, 2)), F.lit("\n")
        ),
    )
    whole = F.col("example") == F.col("examples")
    trained = unescaped(F.substring("text", F.col("loss_start") + 1, F.col("loss_chars")))
    per_example = examples.select(
        "conv_id",
        "example",
        F.when(whole, F.size(found)).alias("n_turns"),
        F.when(whole, F.sha2(F.array_join(said, ""), 256)).alias("turns_sha256"),
        trained.alias("trained"),
        F.length("text").alias("chars"),
    )
    texts = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", "trained"))), lambda x: x["trained"]), "")
    return (
        per_example.groupBy("conv_id")
        .agg(
            F.max("n_turns").cast("long").alias("n_turns"),
            F.max("turns_sha256").alias("turns_sha256"),
            texts.alias("trained"),
            F.sum("chars").alias("formatted_chars"),
        )
        .select(
            "conv_id",
            "n_turns",
            "turns_sha256",
            F.length("trained").cast("long").alias("loss_chars"),
            F.sha2("trained", 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )

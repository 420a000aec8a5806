"""Chat transcripts as training examples, one for each assistant reply.

Prefix-target expansion: every assistant turn becomes an example of its own. All
turns before it are context, and only that reply's text is trainable, so each
reply is learnt once, with the context that it had. The loss mask of an example
is one span of code points, ``[loss_start, loss_start + loss_length)``.

An example's text is a sequence of turns, ``<|im_start|>role\\ntext<|im_end|>\\n``.
Texts and roles cannot imitate these marks: ``<`` and ``|`` with any run of ``^``
and ``~`` between them get one more ``^``, which reading takes out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
ASSISTANT = "assistant"


def escape(text: Column) -> Column:
    """Text that holds no template mark, from which ``unescape`` gets the original back."""
    return F.regexp_replace(text, r"<([\^~]*)\|", r"<^$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\^([\^~]*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    # A role ends at its line's end, so a line break inside one is written as <~|.
    return F.replace(escape(role), F.lit("\n"), F.lit("<~|"))


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(role, F.lit("<~|"), F.lit("\n")))


def format_replies(turns: DataFrame) -> DataFrame:
    """Expand conversations (``conv_id, turn, role, text``, one row a turn) into training examples.

    Returns ``conv_id, n_context, text, loss_start, loss_length``: one row for
    each assistant turn, ``n_context`` being the number of turns before it.
    Turns that follow the last reply are kept in one more example without a
    trainable part, as are conversations without any reply.

    Null roles and texts count as empty, null turn numbers come first, rows with
    the same turn number follow each other by role and text, and rows whose
    ``conv_id`` is null form one conversation. Extra columns are left out.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    written = ordered.select(
        "conv_id",
        F.transform(
            "turns",
            lambda t: F.struct(
                (t["role"] == ASSISTANT).alias("reply"),
                F.concat(F.lit(START), _escape_role(t["role"]), F.lit("\n")).alias("head"),
                escape(t["text"]).alias("body"),
            ),
        ).alias("turns"),
    )
    last = F.size("turns") - 1
    targets = written.select("conv_id", "turns", F.posexplode("turns").alias("n_context", "target")).where(
        F.col("target.reply") | (F.col("n_context") == last)
    )
    context = F.array_join(
        F.transform(F.slice("turns", F.lit(1), F.col("n_context")), lambda t: F.concat(t["head"], t["body"], F.lit(END))), ""
    )
    start = F.concat(context, F.col("target.head"))
    return targets.select(
        "conv_id",
        "n_context",
        F.concat(start, F.col("target.body"), F.lit(END)).alias("text"),
        F.char_length(start).alias("loss_start"),
        F.when(F.col("target.reply"), F.char_length("target.body")).otherwise(0).alias("loss_length"),
    )


def read_turns(text: Column) -> Column:
    """The turns written in an example's text: an array of (role, text)."""
    parts = F.filter(F.split(text, r"<\|im_end\|>\n"), lambda p: p != "")
    return F.transform(
        parts,
        lambda p: F.struct(
            _unescape_role(F.substr(F.substring_index(p, "\n", 1), F.lit(len(START) + 1))).alias("role"),
            unescape(F.substr(p, F.instr(p, "\n") + 1)).alias("text"),
        ),
    )


def summarise_examples(examples: DataFrame) -> DataFrame:
    """Read examples back, a row for each conversation.

    ``turns_sha256`` covers role, line break, text and line break of every turn,
    ``loss_sha256`` and ``loss_chars`` all trainable text in order, and
    ``formatted_chars`` counts what the examples hold in all.
    """
    target = unescape(F.substr("text", F.col("loss_start") + 1, F.col("loss_length")))
    per_conversation = examples.groupBy("conv_id").agg(
        F.max_by("text", "n_context").alias("longest"),
        F.array_sort(F.collect_list(F.struct("n_context", target.alias("text")))).alias("targets"),
        F.sum(F.char_length("text")).cast("long").alias("formatted_chars"),
    )
    read = per_conversation.select(
        "conv_id",
        read_turns(F.col("longest")).alias("turns"),
        F.array_join("targets.text", "").alias("loss_text"),
        "formatted_chars",
    )
    spoken = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(spoken, ""), 256).alias("turns_sha256"),
        F.char_length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )

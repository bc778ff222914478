"""Turn conversations into training examples, one per assistant reply.

Every assistant turn becomes an example of its own: all turns before it are
context, and only that reply is trained on.  Turns are marked as
``<|im_start|>role``, a line break, the text and ``<|im_end|>``.  A text that
itself holds such a mark is escaped: every ``<|``, also one already escaped,
gets one more backslash between its two characters, so no text can open or close
a turn and unescaping returns it exactly.  Everything runs in Spark's own
functions.

Defined cases: a null text or role is empty text; rows with the same turn number
are ordered by role, then text, and all are kept; rows with a null
``conv_id`` form one conversation.  Turns after the last reply have no target,
so they come out as one example with nothing to train on.  A conversation
is handled in one task, since a reply's context is the whole conversation so far.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def reply_examples(conversations: DataFrame) -> DataFrame:
    """Expand ``conv_id, turn, role, text`` rows into one example per reply.

    Returns ``conv_id``, ``example`` (index of its last turn), ``formatted`` (the
    whole training text) and the trained characters as ``loss_start`` and
    ``loss_chars`` (code points of ``formatted``; zero characters for a tail without
    a reply).
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = conversations.select("conv_id", turn.alias("t")).groupBy("conv_id").agg(
        F.sort_array(F.collect_list("t")).alias("turns"))
    formatted = turns.select(
        "conv_id",
        F.transform("turns", lambda t: F.concat(F.lit(START), F.url_encode(t["role"]), F.lit("\n"),
                                                escape(t["text"]), F.lit(END))).alias("pieces"),
        F.transform("turns", lambda t: t["role"]).alias("roles"))
    last = F.filter(F.sequence(F.lit(0), F.size("roles") - 1),
                    lambda i: (F.get("roles", i) == "assistant") | (i == F.size("roles") - 1))
    examples = formatted.select("conv_id", "pieces", "roles", F.explode(last).alias("example"))
    head = len(f"{START}assistant\n")
    return (examples.select(
        "conv_id", "example", (F.get("roles", "example") == "assistant").alias("reply"),
        F.array_join(F.slice("pieces", 1, F.col("example")), "").alias("context"),
        F.get("pieces", "example").alias("target"))
        .select("conv_id", "example", F.concat("context", "target").alias("formatted"),
                (F.length("context") + head).alias("loss_start"),
                F.when(F.col("reply"), F.length("target") - head - len(END)).otherwise(0).alias("loss_chars")))


def read_back(examples: DataFrame) -> DataFrame:
    """Recover each conversation from its examples.

    Returns ``conv_id``, ``turns`` (role and text, unescaped, in order; read from the
    longest example), ``trained`` (the unescaped text under every loss mask, in
    order) and ``formatted_chars`` (all characters written).
    """
    marked = F.col("formatted").substr(F.col("loss_start") + 1, F.col("loss_chars"))
    per = examples.groupBy("conv_id").agg(
        F.max_by("formatted", "example").alias("whole"),
        F.sort_array(F.collect_list(F.struct("example", unescape(marked).alias("text")))).alias("parts"),
        F.sum(F.length("formatted")).cast("long").alias("formatted_chars"))
    pieces = F.filter(F.split("whole", r"<\|im_start\|>"), lambda p: p != "")
    return per.select(
        "conv_id",
        F.transform(pieces, lambda p: F.struct(
            F.url_decode(F.substring_index(p, "\n", 1)).alias("role"),
            unescape(p.substr(F.instr(p, "\n") + 1, F.length(p) - F.instr(p, "\n") - len(END))).alias("text"))
        ).alias("turns"),
        F.array_join(F.transform("parts", lambda p: p["text"]), "").alias("trained"), "formatted_chars")


def conversation_digests(examples: DataFrame) -> DataFrame:
    """One row per conversation with digests of what its examples hold."""
    script = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_back(examples).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(script, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2(F.col("trained"), 256).alias("loss_sha256"),
        "formatted_chars")

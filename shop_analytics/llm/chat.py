"""Chat formatting with Spark expressions only, and its exact reverse.

A formatted conversation looks like this, where ``<|im_sep|>`` stands between
texts of adjacent turns of the same role::

    <|im_start|>user
    first text<|im_sep|>second text<|im_end|>
    <|im_start|>assistant
    answer<|im_end|>

Inside texts and roles ``<|`` becomes ``<||``. So a control string never comes
from a text, and taking one bar away gives the text back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END, LINE_IN_ROLE = "<|im_start|>", "<|im_sep|>", "<|im_end|>", "<|im_line|>"


def _escape(text: Column) -> Column:
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def _unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One formatted text per conversation of ``turns`` (conv_id, turn, role, text).

    Turns stand in ascending order, a null turn first; rows that share a turn
    number all stay, ordered by role and text. A null role or text counts as
    empty. Other columns are ignored, and an empty table gives no rows. A
    conversation becomes one value, so all its turns meet in one task.
    """
    rows = turns.select(
        "conv_id",
        F.struct(
            "turn",
            F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
            F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        ).alias("turn"),
    )
    sorted_turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))

    def formatted(turn: Column, i: Column) -> Column:
        # Positions outside the array give null, which differs from every role.
        before, after = (F.try_element_at("turns", at)["role"] for at in (F.when(i > 0, i), i + 2))
        role = F.replace(_escape(turn["role"]), F.lit("\n"), F.lit(LINE_IN_ROLE))
        head = F.when(before.eqNullSafe(turn["role"]), SEPARATOR).otherwise(F.concat(F.lit(START), role, F.lit("\n")))
        tail = F.when(after.eqNullSafe(turn["role"]), "").otherwise(END + "\n")
        return F.concat(head, _escape(turn["text"]), tail)

    return sorted_turns.select("conv_id", F.array_join(F.transform("turns", formatted), "").alias("formatted"))


def parse_conversations(conversations: DataFrame) -> DataFrame:
    """Reads (conv_id, formatted) back: ``turns`` with role and text, in order, unmerged."""
    blocks = F.slice(F.split("formatted", r"<\|im_start\|>"), 2, F.length("formatted") + 1)

    def turns_of(block: Column) -> Column:
        role = F.substring_index(block, "\n", 1)
        texts = F.substr(block, F.length(role) + 2, F.length(block) - F.length(role) - 2 - len(END))
        role = _unescape(F.replace(role, F.lit(LINE_IN_ROLE), F.lit("\n")))
        return F.transform(
            F.split(texts, r"<\|im_sep\|>"), lambda text: F.struct(role.alias("role"), _unescape(text).alias("text"))
        )

    return conversations.select("conv_id", "formatted", F.flatten(F.transform(blocks, turns_of)).alias("turns"))


def digest_conversations(turns: DataFrame) -> DataFrame:
    """Formats conversations and sums up what their formatted texts say.

    Per conversation: its number of turns, a digest of all roles and texts, the
    length and digest of what the loss covers (the assistant's texts) and the
    length of the formatted text.
    """
    parsed = parse_conversations(format_conversations(turns))
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.transform(F.filter("turns", lambda t: t["role"] == "assistant"), lambda t: t["text"])
    parsed = parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join(said, "").alias("said"),
        F.array_join(learned, "").alias("learned"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    return parsed.select(
        "conv_id",
        "n_turns",
        F.sha2("said", 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )

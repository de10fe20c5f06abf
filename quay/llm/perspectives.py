"""Training dialogues from conversations of several people: each participant in turn is the assistant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quay.operators.stats import null_safe_join, running_sum

SYSTEM = "system"
NOBODY = "unknown"


def turn_opening(role: Column, name: Column) -> Column:
    """The line that opens a turn: its role, and for other people their name."""
    return F.concat(F.lit("<|"), role, F.lit("|>"), F.when(role == "user", F.concat(F.lit(" "), name)).otherwise(""), F.lit("\n"))


TURN_END = "<|end|>\n"


def plain(text: Column) -> Column:
    """Text that cannot be taken for a turn mark."""
    return F.replace(text, F.lit("<|"), F.lit("< |"))


def rotate_perspectives(turns: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn", speaker_col: str = "speaker", text_col: str = "text") -> DataFrame:
    """Render every conversation once per participant, with that one as assistant and the others as named users.

    Returns one row per conversation, ``perspective`` (the participant) and
    turn: ``position`` characters before it, ``role``, ``rendered`` text, and
    from ``learn_from`` to ``learn_to`` (exclusive) the characters of the whole
    dialogue to learn from: the assistant's words and the end mark. Joined in
    the order of ``position``, the rendered turns are the dialogue.

    Speakers named "system" instruct and get no perspective. Null texts are
    empty, null speakers are "unknown", turns without a conversation form one
    of their own. Repeated rows count once; ties of ``turn`` go by speaker and
    text. Dialogues are not gathered in one place, so their length has no limit.
    """
    rows = turns.select(F.col(conversation_col).alias("conversation"), F.col(turn_col).alias("turn"), F.coalesce(F.col(speaker_col), F.lit(NOBODY)).alias("speaker"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text")).distinct()
    people = rows.filter(F.col("speaker") != SYSTEM).select("conversation", F.col("speaker").alias("perspective")).distinct()
    views = null_safe_join(rows, people, ["conversation"])
    role = F.when(F.col("speaker") == SYSTEM, SYSTEM).when(F.col("speaker") == F.col("perspective"), "assistant").otherwise("user")
    views = views.withColumn("role", role).withColumn("opening", turn_opening(F.col("role"), plain(F.col("speaker"))))
    views = views.withColumn("rendered", F.concat("opening", plain(F.col("text")), F.lit(TURN_END)))
    placed = running_sum(views, ["conversation", "perspective"], ["turn", "speaker", "text"], F.length("rendered").cast("bigint"), "end")
    learns = F.col("role") == "assistant"
    return placed.select(
        F.col("conversation").alias(conversation_col), "perspective", F.col("turn").alias(turn_col), (F.col("end") - F.length("rendered")).alias("position"), "role", "rendered",
        F.when(learns, F.col("end") - F.length("rendered") + F.length("opening")).alias("learn_from"), F.when(learns, F.col("end") - 1).alias("learn_to"))

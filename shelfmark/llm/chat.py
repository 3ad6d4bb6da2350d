"""Dialogues rendered from the perspective of each participant, with built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS_PER_ROW = 1024


def _plain(text: Column) -> Column:
    """Text in which nothing can be taken for a turn marker."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def rotate_perspectives(turns: DataFrame, instruction_role: str = "system") -> DataFrame:
    """Render every conversation once for each speaker, who becomes the assistant.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` (the speaker) and ``text``.
    The other speakers are named users; turns of ``instruction_role`` stay
    instructions and nobody's perspective.  Returns ``conv_id``, ``part``,
    ``speaker``, ``n_turns``, ``text`` and ``mask``: consecutive spans of the
    text as (``n_chars``, ``trained``), where only what the speaker says,
    with its end marker, is trained.

    Exactly repeated rows count once.  A null role is the speaker ``unknown``;
    a null text is empty; null turns come first.  Conversations are cut every
    ``TURNS_PER_ROW`` turn numbers, so one of any length stays in rows of
    bounded size; a part is rendered for the speakers that it has.  One with
    instructions only has no perspective and gives no row.
    """
    name = F.coalesce("role", F.lit("unknown"))
    said = F.struct("turn", name.alias("role"), _plain(F.col("text")).alias("text"))
    part = F.floor(F.coalesce("turn", F.lit(0)) / TURNS_PER_ROW).alias("part")
    dialogues = turns.groupBy("conv_id", part).agg(F.sort_array(F.collect_set(said)).alias("turns"))
    speakers = F.array_distinct(F.transform("turns", lambda t: t["role"]))
    speakers = F.array_sort(F.filter(speakers, lambda s: s != instruction_role))
    views = dialogues.withColumn("speaker", F.explode(speakers))

    def head(t: Column) -> Column:
        user = F.concat(F.lit("user name="), F.regexp_replace(t["role"], r"[\s<>|]+", "_"))
        role = F.when(t["role"] == F.col("speaker"), "assistant").when(t["role"] == instruction_role, "system")
        return F.concat(F.lit("<|start|>"), role.otherwise(user), F.lit("\n"))

    def spans(t: Column) -> Column:
        return F.array(
            F.struct(F.length(head(t)).alias("n_chars"), F.lit(False).alias("trained")),
            F.struct((F.length(t["text"]) + 8).alias("n_chars"), (t["role"] == F.col("speaker")).alias("trained")),
        )

    rendered = F.transform("turns", lambda t: F.concat(head(t), t["text"], F.lit("<|end|>\n")))
    return views.select(
        "conv_id", "part", "speaker", F.size("turns").alias("n_turns"),
        F.array_join(rendered, "").alias("text"), F.flatten(F.transform("turns", spans)).alias("mask"),
    )

"""Chat formatting that rotates a dialogue's perspective over its speakers.

For every participant the dialogue is rendered once with that speaker as the
assistant and all others as named users; only the assistant's own turns are
marked for training.  Everything is built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NARRATORS = ("system",)
OPEN, CLOSE = "<|start|>", "<|end|>"


def _plain(value: Column) -> Column:
    """Text that can't be mistaken for the template's own markers."""
    return F.replace(F.coalesce(value, F.lit("")), F.lit("<|"), F.lit("< |"))


def rotate_perspectives(turns: DataFrame, *, dialogue: str = "conv_id", order: str = "turn", speaker: str = "role", text: str = "text", narrators: tuple[str, ...] = NARRATORS, part_turns: int | None = None) -> DataFrame:
    """One row for each dialogue and participant, or for each part of a dialogue if
    ``part_turns`` says how many turn numbers one rendered part spans.

    Columns: ``dialogue`` under its own name, ``part``, ``perspective`` (the
    speaker rendered as assistant), ``n_turns``, ``text`` (the rendered
    dialogue) and ``masks``: for every turn the ``first`` character (from 0)
    and number of ``chars`` of its content with the closing marker, and whether
    to ``train`` on it.

    Every participant of the dialogue gets each of its parts, also those in
    which they are silent.  A part opens with the narrators' turns of all
    earlier parts, so instructions hold throughout; these count in ``n_turns``.

    Turns go by number, then speaker, then text; equal rows count once.  Turns
    without a number come first; if dialogues are cut, they form a part of their
    own, numbered null, which opens with the narrators' turns of all others.  A turn without
    a speaker is told by ``unknown``, who is no participant, like narrators,
    whose turns stay ``system``.  A null text is rendered as an empty one.  A
    dialogue without any participant gives no row.
    """
    told = F.struct(F.col(order).alias("turn"), F.col(speaker).alias("speaker"), F.col(text).alias("text"))
    parts = turns.select(F.col(dialogue).alias("dialogue"), (F.floor(F.col(order) / part_turns) if part_turns else F.lit(0).cast("bigint")).alias("part"), told.alias("told"))
    everyone = parts.groupBy("dialogue").agg(F.collect_set(F.struct("part")).alias("parts"), F.collect_set("told.speaker").alias("speakers"))
    long = everyone.where(F.size("parts") > 1)
    members = long.select("dialogue", F.explode("parts.part").alias("part"), "speakers")
    narrated = parts.where(F.col("told.speaker").isin(*narrators) & F.col("part").isNotNull()).withColumnRenamed("part", "own")
    later = narrated.join(long.select("dialogue", F.explode("parts.part").alias("part")), "dialogue").where("part IS NULL OR part > own")
    rows = parts.unionByName(later.select("dialogue", "part", F.col("told").alias("before")), allowMissingColumns=True).unionByName(members, allowMissingColumns=True)
    whole = rows.groupBy("dialogue", "part").agg(*(F.array_sort(F.collect_set(c)).alias(c) for c in ("before", "told")), F.first("speakers", ignorenulls=True).alias("speakers"))
    present = F.filter(F.coalesce("speakers", F.array_distinct("told.speaker")), lambda x: x.isNotNull())
    speakers = F.array_sort(F.array_except(present, F.array(*map(F.lit, narrators)).cast("array<string>")))
    seen = whole.select("dialogue", "part", F.concat("before", "told").alias("told"), F.explode(speakers).alias("perspective"))

    def head(turn: Column) -> Column:
        own, narrated = turn["speaker"].eqNullSafe(F.col("perspective")), turn["speaker"].isin(*narrators)
        named = F.concat(F.lit("user name="), _plain(F.coalesce(turn["speaker"], F.lit("unknown"))))
        return F.concat(F.lit(OPEN), F.when(own, "assistant").when(narrated, "system").otherwise(named), F.lit("\n"))

    def piece(turn: Column) -> Column:
        return F.struct(head(turn).alias("head"), F.concat(_plain(turn["text"]), F.lit(CLOSE)).alias("body"), turn["speaker"].eqNullSafe(F.col("perspective")).alias("train"))

    def mask(done: Column, one: Column) -> Column:
        first = done["at"] + F.length(one["head"])
        chars = F.length(one["body"])
        entry = F.struct(first.alias("first"), chars.alias("chars"), one["train"].alias("train"))
        return F.struct((first + chars + 1).alias("at"), F.concat(done["masks"], F.array(entry)).alias("masks"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<first:int,chars:int,train:boolean>>").alias("masks"))
    pieces = seen.select("dialogue", "part", "perspective", F.transform("told", piece).alias("pieces"))
    rendered = F.array_join(F.transform("pieces", lambda x: F.concat(x["head"], x["body"], F.lit("\n"))), "")
    return pieces.select(F.col("dialogue").alias(dialogue), "part", "perspective", F.size("pieces").alias("n_turns"), rendered.alias("text"), F.aggregate("pieces", start, mask, lambda x: x["masks"]).alias("masks"))

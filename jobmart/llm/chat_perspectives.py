"""Render dialogues once from the view of each of their speakers.

In each rendering one speaker is the assistant whose words are learned, and all
others are users with names. System messages stay as they are and are no
speaker's. Marks for training cover the assistant's messages and their ends.

What people write can't open or end a turn: a space parts the first two
characters of a turn mark inside a message or name ("< |im_end|>"), and line
breaks in names become spaces.

Long dialogues come in parts of a fixed number of turns, so no row or task has
to hold a conversation of unbounded length. Where turn numbers are missing or
repeat, so that such a part would hold more messages than turns, the dialogue is
cut by the places of its messages instead. Only built-in Spark SQL is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobmart.llm.corpus import read_corpus
from jobmart.session import cut_lineage

SYSTEM = "system"
#: Turns in a part, and the most messages; most dialogues have one part.
PART_TURNS = 256
START, END = "<|im_start|>", "<|im_end|>\n"
#: What both turn marks begin with, and how it is written inside messages and names.
MARK, PARTED_MARK = "<|im_", "< |im_"


def unmarked(text: F.Column) -> F.Column:
    """The text without turn marks."""
    return F.replace(text, F.lit(MARK), F.lit(PARTED_MARK))


def parts_by_place(rows: DataFrame, part_turns: int) -> DataFrame:
    """``rows`` with the part of each message, counted by its place in the dialogue.

    The rows are sorted across all tasks, and equal messages may be in several,
    so no task has to hold a dialogue or a turn. Only the numbers of messages
    that each task has of a dialogue are added up in one place.
    """
    order = ["conv_id", "turn", "speaker", "text", "tie"]
    ranges = rows.withColumn("tie", F.monotonically_increasing_id()).repartitionByRange(*order)
    # The upper bits of these numbers are the task's, and the lower ones count its rows.
    placed = cut_lineage(
        ranges.sortWithinPartitions(*order).drop("tie").withColumn("at", F.monotonically_increasing_id())
    ).withColumn("task", F.shiftright("at", 33))
    before = Window.partitionBy("conv_id").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        placed.groupBy("conv_id", "task")
        .agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("size"))
        .select("conv_id", "task", (F.coalesce(F.sum("size").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    )
    part = F.floor((F.col("at") + F.col("shift")) / part_turns)
    return placed.join(blocks, ["conv_id", "task"]).select(*rows.columns, part.alias("part"))


def perspectives(
    messages: DataFrame,
    part_turns: int = PART_TURNS,
    conv_id: str = "conv_id",
    turn: str = "turn",
    speaker: str = "role",
    text: str = "text",
) -> DataFrame:
    """(conv_id, assistant, part, n_messages, text, learned) for every speaker and part of a dialogue.

    ``learned`` lists the (start, end) of the characters to learn from, end
    exclusive; a part in which the speaker is silent has none. Messages of one
    turn follow by speaker and text, and repeated ones are repeated. A null
    text is an empty message, a null speaker is called "unknown", a null turn
    comes first, and rows with a null conv_id are left out, as are other
    columns and dialogues with system messages alone.
    """
    rows = messages.where(F.col(conv_id).isNotNull()).select(
        F.col(conv_id).alias("conv_id"),
        F.col(turn).alias("turn"),
        F.coalesce(F.col(speaker), F.lit("unknown")).alias("speaker"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    speakers = rows.where(F.col("speaker") != SYSTEM).select("conv_id", F.col("speaker").alias("assistant")).distinct()
    by_turn = rows.withColumn("part", F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(0)))
    sizes = by_turn.groupBy("conv_id", "part").count()
    crowded = cut_lineage(sizes.where(F.col("count") > part_turns).select("conv_id").distinct())
    cut = by_turn.join(crowded, "conv_id", "left_anti")
    if not crowded.isEmpty():
        cut = cut.unionByName(parts_by_place(rows.join(crowded, "conv_id", "left_semi"), part_turns))
    parts = cut.groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_list(F.struct("turn", "speaker", "text"))).alias("messages")
    )
    rendered = parts.join(speakers, "conv_id").withColumn(
        "messages",
        F.transform(
            "messages",
            lambda m: F.struct(
                (m["speaker"] == F.col("assistant")).alias("own"),
                F.when(m["speaker"] == SYSTEM, F.lit(f"{START}{SYSTEM}\n"))
                .when(m["speaker"] == F.col("assistant"), F.lit(f"{START}assistant\n"))
                .otherwise(F.concat(F.lit(f"{START}user name="), F.translate(unmarked(m["speaker"]), "\r\n", "  "), F.lit("\n")))
                .alias("head"),
                F.concat(unmarked(m["text"]), F.lit(END)).alias("body"),
            ),
        ),
    )
    span = "struct<start: bigint, end: bigint>"

    def step(seen: F.Column, m: F.Column) -> F.Column:
        start = seen["at"] + F.length(m["head"])
        end = start + F.length(m["body"])
        own = F.array_append(seen["spans"], F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(m["own"], own).otherwise(seen["spans"]).alias("spans"))

    nothing = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(f"array<{span}>").alias("spans"))
    return rendered.select(
        "conv_id",
        "assistant",
        "part",
        F.size("messages").alias("n_messages"),
        F.array_join(F.transform("messages", lambda m: F.concat(m["head"], m["body"])), "").alias("text"),
        F.aggregate("messages", nothing, step, lambda seen: seen["spans"]).alias("learned"),
    )


def dialogue_perspectives(spark: SparkSession, root: str) -> DataFrame:
    """All conversations, rendered for each of their speakers."""
    return perspectives(read_corpus(spark, root, "conversations"))

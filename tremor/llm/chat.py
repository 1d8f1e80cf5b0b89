"""Chat formatting: every dialogue from the view of each of its speakers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.llm.common import read
from tremor.operators.ordered import running_aggregate

NARRATOR = "system"  # sets the scene and takes no part


def _header(speaker: Column, view: Column) -> Column:
    name = F.regexp_replace(speaker, r"[\s|<>]+", "_")
    return (
        F.when(speaker == NARRATOR, F.lit("<|system|>"))
        .when(speaker == view, F.lit("<|assistant|>"))
        .otherwise(F.concat(F.lit("<|user name="), name, F.lit("|>")))
    )


def _trained_spans(messages: Column) -> Column:
    """Character ranges of the assistant's words and end marks, in one pass."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(done: Column, m: Column) -> Column:
        first = done["at"] + F.length(m["header"]) + 1
        end = first + F.length(m["content"]) + 1
        own = F.when(m["trained"], F.array(F.struct(first.alias("start"), end.alias("end"))))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.coalesce(own, F.array())).alias("spans"))

    return F.aggregate(messages, start, step, lambda done: done["spans"])


def perspectives(turns: DataFrame, max_chars: int | None = 200_000) -> DataFrame:
    """Render each dialogue once for every speaker, who becomes the assistant.

    The others become users under their own names; the narrator's messages stay
    system messages and get no view of their own.  `trained_spans` marks the
    characters to learn from: the assistant's messages, each with its closing
    line break.

    Turns go by `turn`, then by speaker and text; repeated rows stay.  A null
    speaker is called `unknown`, a null text is empty, and rows without a
    dialogue id form one dialogue.  A dialogue in which only the narrator speaks
    gives no row.  Dialogues over `max_chars` are cut between turns into
    numbered parts, so even one that holds a third of all turns is rendered in
    rows of bounded size; with `max_chars=None` every dialogue stays whole.
    """
    messages = turns.select(
        F.col("conv_id"),
        F.col("turn"),
        F.coalesce("role", F.lit("unknown")).alias("speaker"),
        F.coalesce("text", F.lit("")).alias("content"),
        F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("dialogue"),
    )
    messages = messages.withColumn("chars", F.length("content") + F.length("speaker") + 20)
    messages = messages.withColumn("row", F.monotonically_increasing_id())
    placed = running_aggregate(
        messages, ["turn", "speaker", "content", "row"], "chars", "sum", "before", group_by=["dialogue"], exclusive=True
    ).withColumn("part", F.floor(F.coalesce("before", F.lit(0)) / max_chars) if max_chars else F.lit(0))
    views = placed.filter(F.col("speaker") != NARRATOR).select("dialogue", F.col("speaker").alias("participant")).distinct()
    message = F.struct(
        "turn",
        "speaker",
        "content",
        "row",
        _header(F.col("speaker"), F.col("participant")).alias("header"),
        ((F.col("speaker") == F.col("participant")) & (F.col("speaker") != NARRATOR)).alias("trained"),
    )
    rendered = (
        placed.join(views, "dialogue")
        .groupBy("dialogue", "participant", "part")
        .agg(F.first("conv_id").alias("conv_id"), F.array_sort(F.collect_list(message)).alias("messages"))
    )
    lines = F.transform("messages", lambda m: F.concat(m["header"], F.lit("\n"), m["content"], F.lit("\n")))
    return rendered.select(
        "conv_id",
        "participant",
        F.col("part").cast("int").alias("part"),
        F.size("messages").alias("n_messages"),
        F.array_join(lines, "").alias("text"),
        _trained_spans(F.col("messages")).alias("trained_spans"),
    )


def speaker_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored conversations, rendered for each speaker."""
    return perspectives(read(spark, data_dir, "conversations"))

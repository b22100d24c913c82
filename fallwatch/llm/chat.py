"""Chat formatting by perspective rotation.

Every dialogue is rendered once for each participant.  In a participant's
version their turns are the assistant's, the others are users with names,
and the loss spans cover the participant's words only, so a model learns each
voice in turn.  System messages keep their role and are never learned.

Long dialogues are cut into parts.  Each part opens with what it needs from
earlier ones: the system messages so far and the message it replies to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fallwatch.sources.tables import read_table

TURNS_PER_PART = 128
SYSTEM = "system"
UNKNOWN = "unknown"
START, END = "<|im_start|>", "<|im_end|>"


def _head(role: Column, speaker: Column) -> Column:
    """Opening of a message as seen by ``speaker``."""
    label = (F.when(role == SYSTEM, F.lit(SYSTEM)).when(role == speaker, F.lit("assistant"))
             .otherwise(F.concat(F.lit("user name="), role)))
    return F.concat(F.lit(START), label, F.lit("\n"))


def _render(messages: Column, speaker: Column) -> Column:
    return F.array_join(F.transform(messages, lambda m: F.concat(_head(m["role"], speaker), m["text"], F.lit(f"{END}\n"))), "")


def _spans(messages: Column, speaker: Column, at: Column) -> Column:
    """Character spans (start, end) of the speaker's own texts in messages rendered from character ``at`` on."""
    tail = len(END) + 1
    empty = F.array().cast("array<struct<start:int,end:int>>")

    def step(state: Column, m: Column) -> Column:
        start = state["at"] + F.length(_head(m["role"], speaker))
        end = start + F.length(m["text"])
        own = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + tail).alias("at"),
                        F.when(m["role"] == speaker, F.concat(state["spans"], own)).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(messages, F.struct(at.alias("at"), empty.alias("spans")), step, lambda s: s["spans"])


def _unnumbered(given: DataFrame, turns_per_part: int) -> DataFrame:
    """Messages without a turn number, dealt to parts by a hash; equal ones are counted first and then told apart."""
    counted = given.groupBy("conv_id", "role", "text").agg(F.count("*").alias("n"))
    totals = counted.groupBy(F.col("conv_id").alias("_conv")).agg(F.sum("n").alias("total"))
    copies = counted.join(totals, counted["conv_id"].eqNullSafe(F.col("_conv"))).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.col("n"))))
    parts = F.ceil(F.col("total") / turns_per_part)
    return copies.select("conv_id", (F.pmod(F.xxhash64("role", "text", "copy"), parts) - parts + 1).alias("part"),
                         F.struct(F.lit(-1).cast(given.schema["turn"].dataType).alias("turn"), "role", "text").alias("message"))


def rotate_perspectives(conversations: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """One row per dialogue part and participant of the dialogue.

    Returns ``conv_id``, ``part``, ``speaker``, ``n_turns``, ``text``, ``context_end`` and ``loss_spans``.
    A part covers ``turns_per_part`` turn numbers, so no dialogue is gathered whole, however long.  The first
    ``context_end`` characters repeat earlier messages and are never learned; what follows them, part by
    part, is the whole dialogue.

    Exactly repeated messages with a turn number count once.  Messages without one are all kept and come first,
    in parts of about ``turns_per_part`` messages (numbered up to 0) and in no meaningful order.  Equal turn
    numbers go by role and text.  A missing role is ``unknown``, a missing text empty.  A dialogue of system
    messages only has no speaker.  Template markers inside texts and roles are broken up with a space.
    """
    def plain(name: str, missing: str) -> Column:
        return F.regexp_replace(F.coalesce(name, F.lit(missing)), r"<\|(?=im_(start|end)\|>)", "< |").alias(name)

    given = conversations.select("conv_id", "turn", plain("role", UNKNOWN), plain("text", ""))
    numbered = given.where("turn IS NOT NULL").distinct().select(
        "conv_id", F.floor(F.greatest("turn", F.lit(0)) / turns_per_part).alias("part"), F.struct("turn", "role", "text").alias("message"))
    messages = numbered.unionByName(_unnumbered(given.where("turn IS NULL"), turns_per_part))
    role = F.col("message.role")
    parts = messages.groupBy("conv_id", "part").agg(F.array_sort(F.collect_list("message")).alias("messages"))
    dialogues = messages.groupBy(F.col("conv_id").alias("_conv")).agg(
        F.collect_set(F.when(role != SYSTEM, role)).alias("speakers"),
        F.array_sort(F.collect_set(F.when(role == SYSTEM, F.col("message")))).alias("instructions"))
    # One message per part, so that ordering the parts of a long dialogue moves little.
    previous = messages.groupBy(F.col("conv_id").alias("_before"), F.col("part").alias("_part")).agg(
        F.max("message").alias("last")).withColumn(
        "last", F.lag("last").over(Window.partitionBy("_before").orderBy("_part"))).where("last IS NOT NULL")
    joined = (parts.join(dialogues, parts["conv_id"].eqNullSafe(F.col("_conv")))
              .join(previous, parts["conv_id"].eqNullSafe(F.col("_before")) & (parts["part"] == F.col("_part")), "left"))
    earlier = F.filter("instructions", lambda m: m["turn"] < F.col("messages")[0]["turn"])
    context = F.when(F.col("last.role") != SYSTEM, F.concat(earlier, F.array("last"))).otherwise(earlier)
    seen_by = F.coalesce("speaker", F.lit(""))
    rotated = (joined.select("conv_id", "part", "messages", context.alias("context"), F.explode_outer("speakers").alias("speaker"))
               .withColumn("opening", _render(F.col("context"), seen_by)))
    return rotated.select(
        "conv_id", "part", "speaker", F.size("messages").alias("n_turns"),
        F.concat("opening", _render(F.col("messages"), seen_by)).alias("text"), F.length("opening").alias("context_end"),
        _spans(F.col("messages"), seen_by, F.length("opening")).alias("loss_spans"))


def conversation_perspectives(spark: SparkSession, base_dir: str) -> DataFrame:
    """``rotate_perspectives`` over the stored conversations."""
    return rotate_perspectives(read_table(spark, base_dir, "conversations"))

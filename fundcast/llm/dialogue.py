"""Chat training examples from conversations of any number of speakers, one per speaker's perspective."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Marks around a message in the rendered text.
START, END = "<|im_start|>", "<|im_end|>"


def rotate_perspectives(messages: DataFrame, conversation: str = "conv_id", turn: str = "turn", speaker: str = "role",
                        text: str = "text") -> DataFrame:
    """One row per conversation and speaker in it: the whole dialogue with that speaker as the assistant.

    The other speakers appear as users with their names; ``system`` messages
    give context and have no perspective.  ``train_spans`` are the character
    ranges (end exclusive) of ``rendered`` to learn from: the assistant's words
    and end marks.  A conversation's text lies in one row, so it must fit a task.

    Repeated rows count once.  Messages of one turn are ordered by speaker and
    text; those without a turn number come last.  Rows without a conversation
    are one conversation.  A NULL speaker is named ``unknown``, a NULL text is
    empty.  Marks inside a text are broken by a space.
    """
    said = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"<\|(im_start|im_end)\|>", "< |$1|>")
    message = F.struct(F.col(turn).isNull().alias("unplaced"), F.col(turn).alias("turn"), F.coalesce(speaker, F.lit("unknown")).alias("speaker"),
                       said.alias("said"))
    dialogues = messages.select(F.col(conversation).alias("conversation"), message.alias("m")).groupBy("conversation").agg(
        F.sort_array(F.collect_set("m")).alias("messages"))
    speakers = F.array_remove(F.array_distinct("messages.speaker"), "system")
    shown = dialogues.select("conversation", "messages", F.explode(speakers).alias("perspective")).select(
        "conversation", "perspective", F.posexplode("messages").alias("at", "m"))
    own = F.col("m.speaker") == F.col("perspective")
    role = F.when(F.col("m.speaker") == "system", "system").when(own, "assistant").otherwise(F.concat(F.lit("user name="), "m.speaker"))
    parts = shown.select("conversation", "perspective", "at", own.alias("own"), F.concat(F.lit(START), role, F.lit("\n")).alias("head"),
                         F.concat("m.said", F.lit(END)).alias("body"))
    size = F.char_length("head") + F.char_length("body") + 1
    # Running sums give every message's place, whatever the number of messages.
    ends = F.sum(size).over(Window.partitionBy("conversation", "perspective").orderBy("at"))
    span = F.when(F.col("own"), F.struct((ends - F.char_length("body") - 1).cast("int").alias("start"), (ends - 1).cast("int").alias("end")))
    return parts.select("conversation", "perspective", F.struct("at", F.concat("head", "body", F.lit("\n")).alias("text"), span.alias("span")).alias(
        "part")).groupBy("conversation", "perspective").agg(F.sort_array(F.collect_list("part")).alias("parts")).select(
        F.col("conversation").alias(conversation), "perspective", F.size("parts").alias("n_messages"),
        F.array_join("parts.text", "").alias("rendered"), F.array_compact("parts.span").alias("train_spans"))

"""Render conversations as training dialogues, once with each participant as the assistant.

From a participant's perspective, their own turns are ``assistant`` messages and contribute to the loss. Other
participants' turns are ``user`` messages that include the speaker's name and are masked out of the loss.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskwatch.llm.pieces import PieceModel
from deskwatch.llm.tasks import Columns, add_arrow_columns, broadcast_model
from deskwatch.operators.joins import salted_join, broadcast_or_salted_join
from deskwatch.operators.ordering import with_running_totals

SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"
PART_BYTES = 2**17

# Bytes each turn adds to a part on top of its text and speaker.
_TURN_OVERHEAD_BYTES = 64
# Long conversations are distributed across tasks, with this many parts per task.
_PARTS_PER_TASK = 16
_SPANS_SCHEMA = "array<struct<start:int,end:int>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Message format: ``opening``, role, newline, content, ``closing``, newline."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"

    def defused(self, text: Column) -> Column:
        """Escape template markers by inserting a space after their first character, to prevent message injection."""
        for marker in (self.opening, self.closing):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}"))
        return text

    def message(self, turn: Column, perspective: Column) -> Column:
        """Render a turn as ``header`` and ``body``, with ``learned`` set if the body contributes to the loss."""
        speaker = turn["speaker"]
        name = self.defused(
            F.regexp_replace(F.coalesce(speaker, F.lit(UNKNOWN_SPEAKER)), r"\s", "_")
        )
        is_assistant = speaker.eqNullSafe(perspective)
        user_role = F.concat(F.lit("user name="), name)
        role = (
            F.when(is_assistant, "assistant")
            .when(speaker == SYSTEM, SYSTEM)
            .otherwise(user_role)
        )
        return F.struct(
            F.concat(F.lit(self.opening), role, F.lit("\n")).alias("header"),
            F.concat(self.defused(turn["text"]), F.lit(self.closing)).alias("body"),
            is_assistant.alias("learned"),
        )


def _group_turns(turns: DataFrame, part: Column) -> DataFrame:
    """Group by conversation and ``part``, collecting the deduplicated ``turns`` into a sorted array."""
    turn = F.struct(F.isnull("turn").alias("unnumbered"), "turn", "speaker", "text")
    return turns.groupBy("conv_id", part.alias("part")).agg(
        F.sort_array(F.collect_set(turn)).alias("turns")
    )


def _conversation_key() -> Column:
    """Build a non-null join key from ``conv_id``."""
    return F.to_json(F.struct("conv_id"))


def _build_short_views(turns: DataFrame) -> DataFrame:
    """Build views of single-part conversations, taking the participants directly from that part."""
    participants = F.filter(
        F.array_distinct(F.col("turns")["speaker"]), lambda name: name != SYSTEM
    )
    return _group_turns(turns, F.lit(0).cast("long")).withColumn(
        "perspective", F.explode(participants)
    )


def _build_long_views(turns: DataFrame, part_bytes: int) -> DataFrame:
    """Build views of conversations that need splitting. Range partitioning avoids loading one into a single task."""
    order_by = [F.asc_nulls_last("turn"), "speaker", "text"]
    running_totals = with_running_totals(
        turns.distinct(), ["conversation"], order_by, ["size"]
    )
    part = F.floor((F.col("running_size") - F.col("size")) / part_bytes)
    parts = _group_turns(running_totals, part).withColumn(
        "conversation", _conversation_key()
    )
    participant_turns = turns.where(F.col("speaker") != SYSTEM)
    participants = participant_turns.select(
        "conversation", F.col("speaker").alias("perspective")
    ).distinct()
    return salted_join(
        parts, participants, "conversation", rows_per_salt=_PARTS_PER_TASK
    ).drop("conversation")


def _build_views(turns: DataFrame, part_bytes: int) -> DataFrame:
    """Return each ``part`` with its ``turns``, once for every ``perspective`` in the whole conversation."""
    size = F.octet_length(F.concat_ws("", "speaker", "text")) + _TURN_OVERHEAD_BYTES
    sized_turns = turns.withColumns({"conversation": _conversation_key(), "size": size})
    totals = sized_turns.groupBy("conversation").agg(F.sum("size").alias("total"))
    joined = broadcast_or_salted_join(
        sized_turns, totals.where(F.col("total") > part_bytes), "conversation", "left"
    )
    short_conv_turns = joined.where(F.isnull("total"))
    long_conv_turns = joined.where(F.isnotnull("total"))
    return _build_short_views(short_conv_turns).unionByName(
        _build_long_views(long_conv_turns, part_bytes)
    )


def _compute_loss_spans(messages: Column) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["size"] + F.octet_length(message["header"])
        end = start + F.octet_length(message["body"])
        with_span = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(message["learned"], with_span).otherwise(acc["spans"])
        return F.struct((end + 1).alias("size"), spans.alias("spans"))

    initial = F.struct(
        F.lit(0).alias("size"), F.array().cast(_SPANS_SCHEMA).alias("spans")
    )
    return F.aggregate(messages, initial, accumulate_spans)["spans"]


def render_perspectives(
    turns: DataFrame,
    speaker_col: str = "role",
    template: ChatTemplate = ChatTemplate(),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Render ``(conv_id, turn, <speaker_col>, text)`` rows once per participant. Other columns are ignored.

    Returns ``conv_id``, ``part``, ``perspective``, ``n_turns``, the rendered ``text`` and its ``loss_spans``: the
    UTF-8 byte ranges of the participant's own message contents, including the closing markers.

    Conversations are split at turn boundaries into parts of about ``part_bytes``, numbered in ascending order, so
    a conversation need not fit in one task. Turns are never split. Every part is rendered for every participant in
    the conversation, with no loss spans if they have no turn in it, so concatenating a participant's texts in
    ``part`` order gives their full dialogue.

    Turns are deduplicated and ordered by number (nulls last), speaker and text. Null text is treated as empty.
    ``system`` turns remain system messages, and a null speaker becomes the user ``unknown``. Neither gets a
    perspective, so a conversation with no other speaker produces no rows. Rows with a null ``conv_id`` form one
    conversation.
    """
    normalized = turns.select(
        "conv_id",
        "turn",
        F.col(speaker_col).alias("speaker"),
        F.nvl("text", F.lit("")).alias("text"),
    )
    views = _build_views(normalized, part_bytes)
    views = views.withColumn(
        "messages",
        F.transform("turns", lambda turn: template.message(turn, F.col("perspective"))),
    )
    lines = F.transform(
        "messages",
        lambda message: F.concat(message["header"], message["body"], F.lit("\n")),
    )
    return views.select(
        "conv_id",
        "part",
        "perspective",
        F.size("turns").alias("n_turns"),
        F.array_join(lines, "").alias("text"),
        _compute_loss_spans(F.col("messages")).alias("loss_spans"),
    )


def with_loss_mask(dialogues: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize the rendered ``text`` into ``ids`` and add a ``loss_mask`` marking tokens that start in a loss span."""
    model_broadcast = broadcast_model(dialogues.sparkSession, model)

    def encode(texts: pa.Array, spans: pa.Array) -> Columns:
        columns = {"ids": [], "loss_mask": []}
        for (ids, token_offsets), loss_spans in zip(
            model_broadcast.value.encode_batch(texts), spans.to_pylist()
        ):
            span_bounds = [
                bound
                for span in loss_spans or ()
                for bound in (span["start"], span["end"])
            ]
            columns["ids"].append(ids)
            columns["loss_mask"].append(
                np.searchsorted(span_bounds, token_offsets[:-1], side="right") % 2 == 1
            )
        return columns

    return add_arrow_columns(
        dialogues,
        encode,
        ["text", "loss_spans"],
        "ids array<int>, loss_mask array<boolean>",
    )

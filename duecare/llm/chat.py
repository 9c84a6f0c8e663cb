"""Render each conversation from every participant's perspective. Runs entirely in the JVM.

In a participant's perspective, their own turns take the assistant role and count towards the
training loss. Other participants become named users, and system turns are unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecare.llm.arrays import prefix_sums
from duecare.operators.relational import with_columns_computed_once, lookup
from duecare.sources.folders import materialize


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``start``, a header, a newline, the text, ``end`` and a trailing newline."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    assistant_header: str = "assistant"
    user_header: str = "user name="
    system_header: str = "system"

    def defused(self, text: Column) -> Column:
        """Escape turn markers by inserting a space, so the text can't inject another turn."""
        for marker in (self.start, self.end):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[:1]} {marker[1:]}"))
        return text


def render_speaker_perspectives(
    turns: DataFrame,
    speaker_col: str = "role",
    system_speaker: str = "system",
    template: ChatTemplate = ChatTemplate(),
    max_turns: int = 512,
) -> DataFrame:
    """Render dialogues from ``turns`` (``conv_id``, ``turn``, ``text`` and ``speaker_col``).

    Returns ``conv_id``, ``perspective``, ``first_turn``, ``tie_break``, ``n_turns``, the rendered
    ``text``, ``loss_spans`` and ``n_loss_chars``. Each span holds the ``start`` and exclusive
    ``end`` character offsets of one of the participant's own messages, including its end marker.

    A conversation of up to ``max_turns`` rows produces one row per participant. Longer ones are
    split into chunks of at most roughly that many turns. Concatenating the chunks in order of
    ``first_turn`` (nulls last) and ``tie_break`` reconstructs the full dialogue.

    Rows are deduplicated. Ties on turn number are broken by content hash, and null turn numbers
    sort last. Null text is treated as empty, a null speaker as ``unknown``, and rows with a null
    ``conv_id`` as a single conversation. Conversations with only system turns produce no rows.
    """
    speaker = F.coalesce(F.col(speaker_col).cast("string"), F.lit("unknown"))
    text = F.make_valid_utf8(F.coalesce(F.col("text"), F.lit("")))
    turns = turns.select(
        # Wrap the id in a struct to make the join key null-safe.
        F.struct("conv_id").alias("conversation"),
        F.col("turn").cast("bigint"),
        speaker.alias("speaker"),
        text.alias("text"),
        F.xxhash64(speaker, text).alias("tie_break"),
    )
    chunked_turns = _with_conversation_chunks(turns, max_turns)
    turn_struct = F.struct(
        F.isnull("turn").alias("unnumbered"), "turn", "tie_break", "speaker", "text"
    )
    chunk_key = ["conversation", "part"]
    chunks = chunked_turns.groupBy(chunk_key).agg(
        F.sort_array(F.collect_set(turn_struct)).alias("turns")
    )

    # Compute perspectives without the text column, so the text is shuffled only once.
    speakers = turns.select(
        "conversation", F.col("speaker").alias("perspective")
    ).distinct()
    participants = speakers.filter(F.col("perspective") != system_speaker)
    perspectives = lookup(
        chunked_turns.select(chunk_key).distinct(),
        participants,
        "conversation",
        "inner",
    )

    rendered = F.transform(
        "turns", lambda turn: _render_turn(turn, system_speaker, template)
    )
    dialogues = with_columns_computed_once(
        chunks.join(perspectives, chunk_key), rendered=rendered
    )
    return dialogues.select(
        "conversation.conv_id",
        "perspective",
        F.col("turns")[0]["turn"].alias("first_turn"),
        F.col("turns")[0]["tie_break"].alias("tie_break"),
        F.size("turns").alias("n_turns"),
        F.array_join("rendered.text", "").alias("text"),
        _compute_loss_spans(F.col("rendered")).alias("loss_spans"),
        F.aggregate("rendered.loss_chars", F.lit(0), lambda acc, x: acc + x).alias(
            "n_loss_chars"
        ),
    )


def _with_conversation_chunks(turns: DataFrame, max_turns: int) -> DataFrame:
    """Add a ``part`` chunk key that buckets long conversations by turn number range.

    If a single turn number has too many rows, buckets are split further by hash range.
    """
    turn_counts = turns.groupBy("conversation", "turn").count()
    sizes = turn_counts.groupBy("conversation").agg(
        F.sum("count").alias("n_rows"), F.max("count").alias("most_tied")
    )
    long_conversations = materialize(
        sizes.filter(F.col("n_rows") > max_turns), "long-conversations"
    )
    turn_numbers_per_chunk = F.greatest(
        F.floor(max_turns / F.col("most_tied")), F.lit(1)
    )
    n_hash_buckets = F.ceil(F.col("most_tied") / max_turns)
    is_long = F.col("n_rows").isNotNull()
    turn_number = F.col("turn").cast("decimal(20)")
    chunk_id = F.struct(
        F.when(
            is_long, turn_number - F.pmod(turn_number, turn_numbers_per_chunk)
        ).alias("numbers"),
        F.floor((F.col("tie_break") / 2.0**64 + 0.5) * n_hash_buckets).alias("hashes"),
    )
    return lookup(turns, long_conversations, "conversation").withColumn(
        "part", chunk_id
    )


def _render_turn(turn: Column, system_speaker: str, template: ChatTemplate) -> Column:
    is_assistant = turn["speaker"] == F.col("perspective")
    speaker_name = F.translate(template.defused(turn["speaker"]), "\r\n", "  ")
    header = (
        F.when(is_assistant, template.assistant_header)
        .when(turn["speaker"] == system_speaker, template.system_header)
        .otherwise(F.concat(F.lit(template.user_header), speaker_name))
    )
    body = F.concat(template.defused(turn["text"]), F.lit(template.end))
    return F.struct(
        F.concat(F.lit(template.start), header, F.lit("\n"), body, F.lit("\n")).alias(
            "text"
        ),
        F.when(is_assistant, F.length(body)).otherwise(0).alias("loss_chars"),
    )


def _compute_loss_spans(rendered: Column) -> Column:
    def build_span(turn: Column, turn_end: Column) -> Column:
        end = turn_end - len("\n")
        return F.struct((end - turn["loss_chars"]).alias("start"), end.alias("end"))

    turn_ends = prefix_sums(F.transform(rendered, lambda turn: F.length(turn["text"])))
    return F.filter(
        F.zip_with(rendered, turn_ends, build_span),
        lambda span: span["start"] < span["end"],
    )
